import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from kinfold.llm.language_model import train_language_model
from kinfold.llm.quality import TEXT_METRICS, assess_quality
from tests.compare import group_by_key, get_physical_plan, rows
from tests.llm.texts import (
    sort_nulls_first,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split,
)

NGRAM_ORDER = 4


def extract_ngrams(text: str | None) -> list[bytes]:
    padded = b"\xfe" * (NGRAM_ORDER - 1) + (text or "").encode() + b"\xff"
    return [padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)]


def reference_kneser_ney(texts):
    """Return an interpolated modified Kneser-Ney probability function using the textbook recursion."""
    counts = {
        NGRAM_ORDER: Counter(ngram for text in texts for ngram in extract_ngrams(text))
    }
    discounts = {}
    counts_by_context = defaultdict(list)
    for order in range(NGRAM_ORDER, 0, -1):
        n, counts[order - 1] = Counter(counts[order].values()), Counter()
        for k in (1, 2, 3):
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] and n[1]
                else 0
            )
            discounts[order, k] = estimate if 0 < estimate < k else k / 2
        for ngram, count in counts[order].items():
            counts_by_context[ngram[:-1]].append(count)
            counts[order - 1][ngram[1:]] += count if ngram[1:2] == b"\xfe" else 1

    @cache
    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 255
        context_counts = counts_by_context[ngram[:-1]]
        count = counts[len(ngram)][ngram]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discounts[len(ngram), min(c, 3)] for c in context_counts)
        return (
            count
            - discounts.get((len(ngram), min(count, 3)), 0)
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


@pytest.fixture(scope="module")
def model(documents):
    return train_language_model(
        documents(*make_edge_case_rows()), NGRAM_ORDER, shard_entries=500
    )


def test_reference_model_probabilities_sum_to_one():
    probability = reference_kneser_ney([generate_text(1, 200)])
    for context in (b"men", b"zzz", b"\xfe\xfe\xfe"):
        assert sum(
            probability(context + bytes([next_byte]))
            for next_byte in range(256)
            if next_byte != 254
        ) == pytest.approx(1)


def test_broadcast_and_sharded_perplexities_match_reference(documents, model):
    unseen = [
        (90, "Quite NEW words, 123", "en", ""),
        (91, generate_text(7, 30), "fr", ""),
        (92, "no model", "xx", ""),
    ]
    rows_by_lang = group_by_key(make_edge_case_rows(), lambda row: row[2])
    reference_models = {
        lang: reference_kneser_ney([row[1] for row in rows_by_lang.get(lang, [])])
        for lang in [*rows_by_lang, "xx"]
    }
    expected = [
        (
            doc_id,
            math.exp(
                -sum(
                    math.log(reference_models[lang](ngram))
                    for ngram in extract_ngrams(text)
                )
                / len(extract_ngrams(text))
            ),
        )
        for doc_id, text, lang, _ in make_edge_case_rows() + unseen
    ]
    docs = documents(*make_edge_case_rows(), *unseen)
    broadcast = model.score(docs, "doc_id")
    sharded = model.score(docs, "doc_id", broadcast_entries=0)
    assert "Exchange" not in get_physical_plan(broadcast) and model.shard_count > 3
    assert rows(broadcast) == [
        (doc_id, pytest.approx(value, rel=1e-5))
        for doc_id, value in sort_nulls_first(expected)
    ]
    assert rows(sharded) == rows(broadcast)


def test_text_metrics_match_brute_force(documents, model):
    def compute_metrics(text: str) -> tuple:
        words, lines = split(text), text.split("\n")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated_positions = {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
        num_duplicate_lines = sum(
            bool(split(line)) and line in lines[:i] for i, line in enumerate(lines)
        )
        failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        return (
            len(words),
            len("".join(words)),
            sum(c in "#*$%&|<>" for c in text),
            num_duplicate_lines,
            len(repeated_positions),
            failed,
        )

    repeated_passage = generate_text(3, 15)
    borderline = [
        repeated_passage + generate_text(4, length) + repeated_passage
        for length in (69, 70)
    ]
    corpus = make_edge_case_rows() + make_document_rows(
        "a|b <c>\n \n \na|b <c>\na|b <c> ",
        generate_text(5, 19),
        generate_text(5, 20),
        *borderline
    )
    result = assess_quality(documents(*corpus), model=model)
    expected = [(doc_id, *compute_metrics(text or "")) for doc_id, text, *_ in corpus]
    assert rows(result, "doc_id", *TEXT_METRICS, "base_failed") == sort_nulls_first(
        expected
    )
    assert result.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_rejects_high_and_low_perplexity_outliers_per_language(documents):
    rng = random.Random(0)

    def generate_noise() -> str:
        return " ".join("".join(rng.choices("bcdfghjpqvwxy", k=6)) for _ in range(300))

    low_perplexity_text = " ".join(
        rng.choices(["mentment", "mentble", "blement", "bleble"], k=300)
    )
    texts = [
        *[generate_text(seed, 300) for seed in range(60)],
        generate_noise(),
        low_perplexity_text,
    ]
    corpus = (
        make_document_rows(*texts)
        + [(100 + i, generate_noise(), "zz", "web") for i in range(12)]
        + [(200, generate_noise(), "rare", "")]
    )
    assert rows(
        assess_quality(documents(*corpus)).filter("NOT kept"), "doc_id", "base_failed"
    ) == [
        (60, False),
        (61, False),
    ]
