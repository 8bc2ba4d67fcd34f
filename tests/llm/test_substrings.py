import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from kinfold.check_sql import build_check_sql
from kinfold.llm import substrings
from kinfold.llm.substrings import remove_repeated_passages, repeated_passage_report
from tests.compare import assert_same_table, rows
from tests.llm.texts import (
    sort_nulls_first,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split,
)


def reference_substring_removal(corpus: list[tuple], window: int) -> list[tuple]:
    tokenized = [split(text) for _, text, *_ in corpus]
    ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    cleaned = []
    for row, words, doc_ngrams in zip(corpus, tokenized, ngrams):
        repeated_positions = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        cleaned.append(
            (
                row[0],
                [word for i, word in enumerate(words) if i not in repeated_positions],
                len(repeated_positions),
            )
        )
    return sort_nulls_first(cleaned)


@pytest.mark.parametrize(
    ("window", "bucket_size"), [(35, 2048), (35, 1), (12, 3), (2, 50)]
)
def test_removal_matches_brute_force_regardless_of_bucket_size(
    documents, window, bucket_size
):
    rng = random.Random(window)
    shared_passages = [
        generate_text(900 + length, length) for length in (34, 35, 36, 90)
    ]
    overlapping_texts = [
        generate_text(100 + i, i)
        + rng.choice(shared_passages)
        + generate_text(200 + i, i % 7)
        for i in range(60)
    ]
    whitespace_variants = [
        generate_text(300 + i, 9)
        + generate_text(400 + i // 2, 35).replace(" ", "\t " * (1 + i % 2))
        for i in range(20)
    ]
    small_vocab_texts = [" ".join(rng.choices("ab", k=400)) for _ in range(5)]
    corpus = make_edge_case_rows() + make_document_rows(
        *overlapping_texts,
        *whitespace_variants,
        *small_vocab_texts,
        generate_text(77, 40) + "apart " + generate_text(77, 40),
    )

    cleaned = remove_repeated_passages(
        documents(*corpus), window, bucket_size
    ).collect()
    actual = [
        (row.doc_id, split(row.text), sum(end - start for start, end in row.repeats))
        for row in cleaned
    ]
    assert sort_nulls_first(actual) == reference_substring_removal(corpus, window)


def test_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir(0.01)}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(build_check_sql("repeated_passage_report")).to_arrow_table()
    assert any(expected["n_removed"].to_pylist())
    assert_same_table(
        repeated_passage_report(spark, sample_dir(0.01)).toArrow(), expected
    )


def test_preserves_whitespace_and_columns_without_broadcast(documents, as_if_large):
    docs = documents(
        *make_document_rows(" é\n\na b  c\td\n", "a b c", "left  alone\n", None)
    )
    cleaned = remove_repeated_passages(docs, window=3)
    assert cleaned.columns == [*docs.columns, "repeats"]
    assert rows(cleaned, "doc_id", "text", "repeats", "key") == [
        (0, " é\n\nd\n", [(1, 4)], "mine"),
        (1, "", [(0, 3)], "mine"),
        (2, "left  alone\n", [], "mine"),
        (3, None, [], "mine"),
    ]


def test_distinguishes_windows_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        substrings, "_rolling_hashes", lambda ids, width: np.zeros(len(ids), np.uint64)
    )
    order, group_starts = substrings._sort_windows(
        np.array([1, 2, 1, 2, 3]), np.arange(4), 2
    )
    assert sorted(sorted(group) for group in np.split(order, group_starts[1:])) == [
        [0, 2],
        [1],
        [3],
    ]
