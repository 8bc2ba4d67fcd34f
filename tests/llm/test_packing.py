import os
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinfold.llm.configurations import _round_solution, choose_configurations
from kinfold.llm.packing import pack_documents, pack_pieces, packing_layout
from kinfold.llm.tokens import TOKENIZER_FILE, Encoder
from tests.archives import session_settings
from tests.compare import group_by_key
from tests.llm.texts import sort_nulls_first, make_edge_case_rows

TEXT_FRAGMENTS = [
    *" \n\t'.,-aZé×1😀語\x85\x1c\N{NO-BREAK SPACE}\N{EM SPACE}",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(
        Path(os.environ["TOKENIZER_DIR"], request.param).read_text(encoding="utf-8")
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_chunks(tokenizer, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text, *_ in make_edge_case_rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        chunks += [
            (doc_id, i, start, end - start, pack_token_ids(ids[start:end]))
            for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
        ]
    return chunks


def validate_and_count_sequences(layout, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = group_by_key(layout, lambda row: row.sequence_id)
    for chunks in sequences.values():
        ends = [0, *sorted(row.offset + row.length for row in chunks)]
        assert (
            sorted(row.offset for row in chunks) == ends[:-1] and ends[-1] <= capacity
        )
    return len(sequences)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=20)
        | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=4,
    )
)
@example(["", " " * 3000 + "a", "ab" * 3000, ""])
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    expected = [
        pack_token_ids(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder.encode([text.encode() for text in texts]) == expected


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**12), min_size=1, max_size=24))
def test_packing_plan_preserves_chunk_counts(counts):
    packed_counts = Counter()
    for configuration, num_sequences in choose_configurations(
        np.array([0, *counts])
    ).items():
        assert num_sequences > 0 and 0 < sum(configuration) <= len(counts)
        for length in configuration:
            packed_counts[length] += num_sequences
    assert packed_counts == Counter(dict(enumerate(counts, start=1)))


def test_linear_program_outperforms_best_fit():
    counts = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 1000
    )
    assert _round_solution({}, counts, 0).total() == 11_000
    assert choose_configurations(counts).total() <= 9_050


def test_edge_case_rows_are_chunked_and_packed_without_loss(documents, tokenizer):
    expected = reference_chunks(tokenizer, 1024)
    layout = packing_layout(documents(*make_edge_case_rows())).collect()
    assert sort_nulls_first(row[:5] for row in layout) == sort_nulls_first(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert (
        validate_and_count_sequences(layout, 1024)
        <= sum(row[3] for row in expected) / 1024 + 3
    )


def test_sequences_unpack_to_original_chunks(documents, tokenizer):
    actual = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in pack_documents(
            documents(*make_edge_case_rows()), capacity=100
        ).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 100])
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        (row[0], row[4]) for row in reference_chunks(tokenizer, 100)
    )


def test_packs_equal_length_chunks_across_partitions(spark):
    chunks = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 4, 3) AS length", "1 AS rank"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            validate_and_count_sequences(pack_pieces(chunks, 10).collect(), 10) == 2000
        )


def test_rejects_oversized_and_null_length_chunks(frame):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            frame("doc_id long, piece int, length long", (1, 0, 11), (2, 0, None)), 10
        )
