"""Exact substring deduplication: remove repeated passages from a corpus by counting word windows.

A window's minimiser is the minimum hash of its short word n-grams, so identical windows have the same minimiser and
adjacent windows usually do too. Adjacent windows that share a minimiser are compressed into one string, a
super-k-mer, and shuffled to that minimiser's bucket, where sorting groups identical windows. Hashes are used only
for partitioning and sorting; equality is checked on the words themselves.

A skewed minimiser with too many super-k-mers for one bucket is salted across several. Each salted bucket emits its
distinct windows for a second aggregation across buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from kinfold.llm.batches import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    bounded_slices,
    concat_ranges,
    map_batches,
    map_texts,
    run_lengths,
    run_starts,
    text_batches,
    to_utf8,
    rebatch_by_group,
)
from kinfold.llm.corpus import (
    field_ddl,
    join_decisions,
    read_documents,
    row_key,
    text_or_empty,
    words,
)
from kinfold.operators.skew import join_small_side
from kinfold.workspace import materialize

MINIMISER_WORDS = 4
# Super-k-mers are too short to compress well individually, so they share a dictionary trained on sampled excerpts.
EXCERPTS = 4096
EXCERPT_CHARACTERS = 400
DICTIONARY_BYTES = 1 << 15


@dataclass(frozen=True)
class _SuperKmers:
    """The super-k-mers of a batch of texts, stored as parallel arrays.

    Each has a source row, a word offset in its text (`starts`) and in the flattened `words` list (`firsts`),
    a window count and a minimiser.
    """

    words: list[bytes]
    rows: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray
    windows: np.ndarray
    minimisers: np.ndarray


def _rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values by repeatedly doubling the hashed span."""
    hashes, span = values.astype(np.uint64), 1
    while span < width:
        step = min(span, width - span)
        mixed = hashes[:-step] * GOLDEN_RATIO_64
        hashes = ((mixed ^ (mixed >> np.uint64(29))) + hashes[step:]) * GOLDEN_RATIO_64
        span = span + step
    return hashes


def _rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _extract_super_kmers(texts: pa.Array, window: int) -> _SuperKmers:
    word_lists = [text.split() for text in to_utf8(texts)]
    all_words = list(chain.from_iterable(word_lists))
    counts = np.fromiter(map(len, word_lists), np.int64)
    ngram_size = min(MINIMISER_WORDS, window)
    hashes = _rolling_hashes(
        np.fromiter(map(xxh3_64_intdigest, all_words), np.uint64), ngram_size
    )
    minimisers = _rolling_minima(hashes, window - ngram_size + 1).view(np.int64)

    windows_per_text = np.maximum(counts - window + 1, 0)
    rows = np.repeat(np.arange(len(word_lists)), windows_per_text)
    starts = concat_ranges(windows_per_text)
    offsets = (np.cumsum(counts) - counts)[rows] + starts
    # Repetitive text can keep the same minimiser indefinitely, so cap each run at `window` windows.
    run_positions = concat_ranges(
        run_lengths(run_starts(rows, minimisers[offsets]), len(rows))
    )
    heads = np.flatnonzero(run_positions % window == 0)
    window_counts = run_lengths(heads, len(rows))
    return _SuperKmers(
        all_words,
        rows[heads],
        starts[heads],
        offsets[heads],
        window_counts,
        minimisers[offsets[heads]],
    )


def _count_minimisers(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple]:
    for batch in text_batches(batches):
        yield np.unique(
            _extract_super_kmers(batch["text"], window).minimisers, return_counts=True
        )


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a Zstandard dictionary on a sample of the corpus. It affects only shuffle size, not results."""
    excerpt = substring("text", length("text") / 2, EXCERPT_CHARACTERS).cast("binary")
    sample = (
        texts.select(xxhash64("key").alias("lot"), excerpt.alias("excerpt"))
        .orderBy("lot")
        .limit(EXCERPTS)
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, to_utf8(sample.toArrow()["excerpt"]), k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train a dictionary.
        return b""


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch], window: int, dictionary: bytes
) -> Iterator[tuple]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, write_dict_id=False
    ).compress
    for batch in text_batches(batches):
        super_kmers = _extract_super_kmers(batch["text"], window)
        spans = zip(
            super_kmers.firsts.tolist(),
            (super_kmers.firsts + super_kmers.windows + window - 1).tolist(),
        )
        packed = [
            compress(b" ".join(super_kmers.words[start:end])) for start, end in spans
        ]
        yield super_kmers.minimisers, batch["key"].take(
            super_kmers.rows
        ), super_kmers.starts, packed


def _sort_windows(
    word_ids: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group identical windows among those at `offsets`, and each group's start index."""
    hashes = _rolling_hashes(word_ids, window)[offsets]
    windows = sliding_window_view(word_ids, window)
    order = np.argsort(hashes)
    ties = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    if np.array_equal(windows[offsets[order[ties]]], windows[offsets[order[ties + 1]]]):
        return order, run_starts(hashes[order])
    order = np.lexsort(windows[offsets].T)
    return order, run_starts(*windows[offsets[order]].T)


def _count_bucket(
    batch: pa.RecordBatch, super_kmers: list[bytes], window: int
) -> Iterator[tuple]:
    """Yield the word ranges of repeated windows, then the distinct windows that need a cross-bucket count.

    `batch` must contain complete buckets.
    """
    word_lists = pc.split_pattern(pa.array(super_kmers, pa.binary()), b" ")
    all_words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(batch)), counts - window + 1)
    positions = concat_ranges(counts - window + 1)
    offsets = (np.cumsum(counts) - counts)[rows] + positions
    starts = batch["start"].to_numpy()[rows] + positions
    order, group_starts = _sort_windows(
        all_words.dictionary_encode().indices.to_numpy(), offsets, window
    )
    occurrences = run_lengths(group_starts, len(order))

    repeated = np.sort(order[np.repeat(occurrences > 1, occurrences)])
    runs = run_starts(rows[repeated], repeated - np.arange(len(repeated)))
    heads = repeated[runs]
    ends = starts[heads] + run_lengths(runs, len(repeated)) + window - 1
    yield batch["key"].take(rows[heads]), starts[heads], ends, pa.nulls(
        len(heads), pa.binary()
    )

    salted = order[group_starts][
        batch["part"].to_numpy()[rows[order[group_starts]]] > 0
    ]
    window_words = all_words.take((offsets[salted, None] + np.arange(window)).ravel())
    window_texts = pc.binary_join(
        pa.ListArray.from_arrays(np.arange(len(salted) + 1) * window, window_words),
        b" ",
    )
    yield batch["key"].take(rows[salted]), starts[salted], starts[
        salted
    ] + window, window_texts


def _count_windows(
    batches: Iterator[pa.RecordBatch], window: int, dictionary: bytes
) -> Iterator[tuple]:
    decompress = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    for batch, buckets in rebatch_by_group(batches, ["minimiser", "part"]):
        super_kmers = list(map(decompress, to_utf8(batch["packed"])))
        for chunk in bounded_slices(
            np.bincount(buckets, list(map(len, super_kmers))).astype(np.int64),
            SLICE_BYTES,
        ):
            rows = slice(*np.searchsorted(buckets, [chunk.start, chunk.stop]))
            yield from _count_bucket(batch[rows], super_kmers[rows], window)


def _merge_ranges(ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges in a sorted array."""

    def merge_range(acc: Column, current: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last.end, current.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(current.start <= last.end, merged).otherwise(
            array_append(acc, current)
        )

    return aggregate(
        ranges, array().cast("array<struct<start: int, end: int>>"), merge_range
    )


def _find_repeats(docs: DataFrame, window: int, bucket_size: int) -> DataFrame:
    """Return the repeated word ranges (`repeats`) per `key`, omitting keys that have none."""
    texts = docs.select(row_key("text"), text_or_empty().alias("text"))
    key_ddl = field_ddl(texts, "key")
    dictionary = _build_compression_dictionary(texts)
    counts = map_batches(
        texts.select("text"),
        partial(_count_minimisers, window=window),
        "minimiser long, count long",
    )
    salt_counts = counts.groupBy("minimiser").agg(
        ceil(F.sum("count") / bucket_size).alias("parts")
    )

    pack = partial(_pack_super_kmers, window=window, dictionary=dictionary)
    packed = map_batches(
        texts, pack, f"minimiser long, {key_ddl}, start int, packed binary"
    )
    salted = join_small_side(
        packed, materialize(salt_counts.filter("parts > 1")), ["minimiser"], "left"
    ).selectExpr(
        *packed.columns, "coalesce(pmod(xxhash64(key, start), parts) + 1, 0) AS part"
    )
    buckets = salted.repartition("minimiser", "part").sortWithinPartitions(
        "minimiser", "part"
    )
    count_windows = partial(_count_windows, window=window, dictionary=dictionary)
    spans = materialize(
        map_batches(
            buckets, count_windows, f"{key_ddl}, start int, end int, wording binary"
        )
    )

    candidates = spans.filter("wording IS NOT NULL").withColumn(
        "buckets", count("*").over(Window.partitionBy("wording"))
    )
    ranges = spans.filter("wording IS NULL").unionByName(
        candidates.filter("buckets > 1").drop("buckets")
    )
    return ranges.groupBy("key").agg(
        _merge_ranges(sort_array(collect_set(struct("start", "end")))).alias("repeats")
    )


def _remove_word_ranges(text: bytes, repeats: list[dict]) -> bytes:
    """Remove the given word ranges and their trailing whitespace from `text`."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[span[field]] for span in repeats for field in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _remove_repeats_batch(texts: pa.Array, repeats: pa.Array) -> list[bytes | None]:
    return [
        ranges and _remove_word_ranges(text, ranges)
        for text, ranges in zip(to_utf8(texts), repeats.to_pylist())
    ]


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, bucket_size: int = 2048
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that occurs more than once, within or across documents.

    Repeats are detected on the input and all occurrences are removed; the remaining text keeps its formatting.
    Adds `repeats`, the removed word ranges (zero-based, end exclusive). Null texts and texts shorter than `window`
    are unchanged. Duplicate rows count as repeats of each other. `bucket_size`, measured in super-k-mers, limits
    memory use and does not affect the result.
    """
    joined = join_decisions(
        docs, row_key("text"), _find_repeats(docs, window, bucket_size), "left"
    )
    affected_text = when(isnotnull("repeats"), col("doc.text")).otherwise("")
    text = coalesce(
        map_texts(_remove_repeats_batch, "string", affected_text, col("repeats")),
        "doc.text",
    )
    updated_doc = (
        col("doc")
        .withField("text", text)
        .withField("repeats", coalesce("repeats", array()))
    )
    return joined.select(updated_doc.alias("doc")).select("doc.*")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and removed word counts, and the SHA-256 hash of its remaining words."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = aggregate(
        "repeats", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.withColumns(
        {"kept": words(text_or_empty()), "n_removed": n_removed}
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )
