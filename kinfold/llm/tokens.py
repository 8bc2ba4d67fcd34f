"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tokenizers import Tokenizer

from kinfold.llm.batches import concat_ranges, map_batches, text_batches, to_utf8
from kinfold.llm.corpus import field_ddl, text_or_empty

TOKENIZER_FILE = "byte_bpe_50k.json"
ID_BYTES = 4
# Each worker clears its cache of encoded words once it exceeds this many entries.
WORD_CACHE_SIZE = 1 << 19
# Longer words are not worth caching, and tiktoken would take quadratic time to encode them.
MAX_WORD_LENGTH = 256

# Pre-tokenizer settings for standard byte-level BPE, and the equivalent regex.
BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _word_starts(text: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes where a byte-level tokenizer always starts a new word, regardless of wider context.

    These are spaces after a visible one- or two-byte character, and ASCII punctuation after an ASCII letter.
    """
    previous = text[:-1]
    current = text[1:]
    starts = np.zeros(len(text), bool)
    after_visible = (previous > 0x20) & (previous < 0x7F)
    after_visible[1:] |= (previous[:-1] > 0xC2) & (previous[:-1] < 0xE0)
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    starts[1:] = after_visible & (current == ord(" ")) | after_letter & (
        current > ord(" ")
    ) & (current < ord("0"))
    return starts


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to merge ranks. Return None unless this is a standard byte-level BPE with ids in merge order."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or definition["normalizer"]
        or not BYTE_LEVEL_PRE_TOKENIZER.items() <= splitter.items()
    ):
        return None
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    # Visible Latin-1 characters map to their own byte values; other bytes use code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): rank for token, rank in tokens
    }


class Encoder:
    """Encodes text into the same token ids as a Hugging Face `tokenizers` tokenizer.

    Standard byte-level BPE encodes each word independently, so in that case ids are cached per word and computed
    with tiktoken's faster implementation of the same merges.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        ranks = _merge_ranks(json.loads(self.tokenizer.to_str()))
        self.merger = ranks and Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text, without adding special tokens."""
        fast_path = [
            self.merger and not any(token in text for token in self.added)
            for text in texts
        ]
        fast_ids = iter(
            self._encode_by_words(
                [text for text, use_fast in zip(texts, fast_path) if use_fast]
            )
        )
        return [
            next(fast_ids) if use_fast else self._encode_whole(text)
            for text, use_fast in zip(texts, fast_path)
        ]

    def _encode_whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def _learn(self, word: bytes) -> bytes:
        if len(word) > MAX_WORD_LENGTH:
            return self._encode_whole(word)
        ids = self.known[word] = _pack_ids(self.merger.encode_ordinary(word.decode()))
        return ids

    def _encode_by_words(self, texts: list[bytes]) -> list[bytes]:
        joined = b"".join(texts)
        text_ends = np.cumsum([0, *map(len, texts)])
        is_boundary = np.append(_word_starts(np.frombuffer(joined, np.uint8)), True)
        is_boundary[text_ends] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()

        if len(self.known) > WORD_CACHE_SIZE:
            self.known.clear()
        encoded_words = [
            self.known.get(word) or self._learn(word)
            for word in to_utf8(words.dictionary)
        ]
        ids = pa.array(encoded_words, pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[
            np.searchsorted(offsets, text_ends)
        ].tolist()
        return [
            ids.buffers()[2][start:end].to_pybytes()
            for start, end in zip(ends, ends[1:])
        ]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[tuple]:
    eos_bytes = _pack_ids([end_id])
    for batch in text_batches(batches):
        encoded_docs = [
            ids + eos_bytes
            for ids in _get_encoder(definition.value).encode(to_utf8(batch["text"]))
        ]
        token_counts = np.array([len(ids) // ID_BYTES for ids in encoded_docs])
        piece_counts = -(-token_counts // capacity)
        rows, piece_indices = np.repeat(
            np.arange(len(batch)), piece_counts
        ), concat_ranges(piece_counts)
        ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
        starts = np.maximum(ends - capacity, 0)
        ids = [
            encoded_docs[row][start * ID_BYTES : end * ID_BYTES]
            for row, start, end in zip(rows, starts, ends)
        ]
        yield batch["doc_id"].take(rows), piece_indices, starts, ends - starts, ids


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` tokens are split: the first piece holds the remainder and the rest are
    full. `ids` holds little-endian uint32 values. A null or empty text yields one piece containing only `end_id`,
    and duplicate rows yield duplicate pieces. The tokenizer file is read on the driver and broadcast to executors.
    It defaults to `TOKENIZER_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    return map_batches(
        docs.select("doc_id", text_or_empty().alias("text")),
        partial(
            _tokenize_batches, definition=definition, capacity=capacity, end_id=end_id
        ),
        f"{field_ddl(docs, 'doc_id')}, piece int, start long, length long, ids binary",
    )
