import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kinfold.llm.syncmers import (
    Syncmers,
    align_pairs,
    compare_texts,
    fingerprint_documents,
)
from tests.compare import rows
from tests.llm.texts import (
    sort_nulls_first,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split,
)


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 1), (3, 2)])
def test_anchors_are_closed_syncmers(frame, documents, k, s):
    words = split(generate_text(1, 300))
    smers = frame(
        "at int, run array<string>",
        *[(i, words[i : i + s]) for i in range(len(words) - s + 1)]
    )
    smer_hashes = [value for _, value in rows(smers.select("at", F.hash("run")))]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(words) - k + 1)]
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]

    (row,) = fingerprint_documents(
        documents(*make_document_rows(" ".join(words))), Syncmers(k, s)
    ).collect()
    assert [anchor.position for anchor in row.anchors] == expected
    assert max(next_pos - pos for pos, next_pos in zip(expected, expected[1:])) <= k - s


def test_short_texts_have_one_anchor_and_blank_texts_have_none(documents):
    fingerprints = fingerprint_documents(
        documents(*make_document_rows(None, " ", "a b", "a\n b", "b a"))
    )
    null, blank, short, spaced, reordered = (
        anchors for _, anchors in rows(fingerprints, "doc_id", "anchors")
    )
    assert null == blank == [] and short == spaced != reordered and len(short) == 1


def test_embedded_passage_retains_anchors_and_aligns_at_offset(frame, documents):
    passage = generate_text(5, 100)
    fingerprints = fingerprint_documents(
        documents(
            *make_document_rows(
                passage,
                generate_text(6, 17) + passage + generate_text(7, 40),
                generate_text(8, 99),
            )
        )
    )
    anchors = fingerprints.filter("doc_id = 0").first().anchors
    aligned = align_pairs(
        fingerprints,
        frame("first_id long, second_id long", (0, 1), (0, 1), (0, 2), (None, 1)),
    )
    assert rows(aligned) == [
        (0, 1, 17, len(anchors), anchors[0].position, anchors[-1].position)
    ]


def test_computes_jaccard_similarity_of_anchors_for_edge_case_rows(documents):
    variants = {
        "same": col("text"),
        "half": expr("left(text, length(text) DIV 2)"),
        "other": lit(generate_text(0, 99)),
    }
    compared = compare_texts(
        documents(*make_edge_case_rows()).withColumns(variants), list(variants)
    ).collect()
    assert sort_nulls_first(row[:4] for row in compared) == sort_nulls_first(
        make_edge_case_rows()
    )
    for row in compared:
        full_hashes, half_hashes = (
            set(re.findall(r":(\w+)", fp)) or {None}
            for fp in (row.fingerprint, row.half_fingerprint)
        )
        assert (row.near_same, row.near_other, row.same_fingerprint, row.key) == (
            1,
            0,
            row.fingerprint,
            "mine",
        )
        assert row.near_half == pytest.approx(
            len(full_hashes & half_hashes) / len(full_hashes | half_hashes)
        )
        assert len(set(split(row.text))) < 100 or 0.3 < row.near_half < 0.7
