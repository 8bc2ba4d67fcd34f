"""Byte n-gram language models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams of every document and estimates one model per language. In an interpolated model, the
log-probability of a byte is a sum over the suffixes of its n-gram: a gain for each observed suffix, and a
back-off cost for each observed context. Every n-gram is also the context of the next byte, so the model
needs a single weight per n-gram, and a text is scored with independent n-gram lookups.
The model can therefore be hash-sharded into sorted arrays. Small models are broadcast; for larger ones, lookups
are shuffled to the shards. Weights are integers, so both strategies give identical scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kinfold.llm.batches import (
    GOLDEN_RATIO_64,
    map_batches,
    map_texts,
    run_lengths,
    run_starts,
    text_batches,
    to_utf8,
)
from kinfold.llm.corpus import field_ddl, row_key, text_or_empty
from kinfold.operators.skew import SALTS_PER_PARTITION, join_small_side
from kinfold.session import get_shuffle_partitions
from kinfold.workspace import materialize

# Sentinel bytes that never occur in UTF-8. Texts are left-padded with BEGIN and terminated with END.
BEGIN, END = 0xFE, 0xFF
ALPHABET_SIZE = 255
# An n-gram and a row index are packed into one 63-bit sort key.
MAX_ORDER, ROW_BITS = 5, 23
# Fixed-point scale for weights, which are natural logarithms.
WEIGHT_UNIT = 1 << 20
SHARD_ENTRIES = 1 << 17
# Maximum number of entries in a broadcast model, at 12 bytes per entry.
BROADCAST_ENTRIES = 1 << 22
# Number of partial counts that a task buffers before flushing.
COUNT_BUFFER_ENTRIES = 1 << 20


def _language_hash() -> Column:
    return xxhash64("lang").alias("language")


def _extract_ngrams(
    texts: pa.Array, languages: pa.Array, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each language with its sorted, integer-encoded n-grams and their source row indices.

    A text's first n-gram is all padding and serves as the context of its first byte.
    """
    languages = languages.to_numpy()
    for language in np.unique(languages):
        rows = np.flatnonzero(languages == language)
        padded = [
            bytes([BEGIN]) * order + text + bytes([END])
            for text in to_utf8(texts.take(rows))
        ]
        symbols = np.frombuffer(b"".join(padded), np.uint8)
        row_ids = np.repeat(rows, list(map(len, padded)))
        keys = np.zeros(len(symbols) - order + 1, np.int64)
        for offset in range(order):
            keys <<= 8
            keys |= symbols[offset : offset + len(keys)]
        keys <<= ROW_BITS
        keys |= row_ids[: len(keys)]
        keys = np.sort(keys[row_ids[: len(keys)] == row_ids[order - 1 :]])
        yield int(language), keys >> ROW_BITS, keys & ((1 << ROW_BITS) - 1)


def _hash_ngrams(
    language: int | np.ndarray, sizes: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    """Hash the last `sizes` bytes of each n-gram. Hashes are collision-free within a language."""
    marker = np.int64(1) << (8 * sizes.astype(np.int64))
    return (ngrams & (marker - 1) | marker) * GOLDEN_RATIO_64.view(np.int64) + language


def _suffix_hashes(language: int, ngrams: np.ndarray, order: int) -> np.ndarray:
    return _hash_ngrams(language, np.arange(1, order + 1)[:, None], ngrams)


def _shard_ids(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> 32) % shards


def _lookup_weights(
    hashes: np.ndarray, weights: np.ndarray, query_hashes: np.ndarray
) -> np.ndarray:
    """Look up the weight of each query hash in the sorted `hashes`, returning 0 for missing ones."""
    if not len(hashes):
        return np.zeros(query_hashes.shape, np.int64)
    indices = np.minimum(np.searchsorted(hashes, query_hashes), len(hashes) - 1)
    return np.where(hashes[indices] == query_hashes, weights[indices], 0).astype(
        np.int64
    )


def _tally(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[tuple]:
    """Pre-aggregate n-gram counts within a task."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.Array]:
        table = (
            pa.concat_tables(tables)
            .group_by(["language", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return [table[name].combine_chunks() for name in ("language", "gram", "n_sum")]

    buffer = []
    for batch in text_batches(batches):
        for language, ngrams, _ in _extract_ngrams(
            batch["text"], batch["language"], order
        ):
            starts = run_starts(ngrams)
            counts = run_lengths(starts, len(ngrams))
            buffer.append(
                pa.table(
                    {
                        "language": np.full(len(starts), language),
                        "gram": ngrams[starts],
                        "n": counts,
                    }
                )
            )
        if sum(map(len, buffer)) > COUNT_BUFFER_ENTRIES:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _adjusted_counts(docs: DataFrame, order: int) -> DataFrame:
    """Count each `gram` of `size` bytes, using raw counts at the highest order and continuation counts below it."""
    texts = docs.select(text_or_empty().alias("text"), _language_hash())
    partials = map_batches(
        texts, partial(_tally, order=order), "language long, gram long, count long"
    )
    totals = (
        partials.filter(f"gram & 255 != {BEGIN}")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    levels = [materialize(totals).withColumn("size", lit(order))]
    for size in range(order - 1, 0, -1):
        suffixes = levels[-1].withColumn("gram", expr(f"gram & {(1 << 8 * size) - 1}"))
        # Only padding precedes the start of a text, so those n-grams keep their raw counts.
        count = expr(
            f"sum(if(shiftright(gram, {8 * size - 8}) = {BEGIN}, count, 1)) AS count"
        )
        levels.append(
            suffixes.groupBy("language", "gram")
            .agg(count)
            .withColumn("size", lit(size))
        )
    return materialize(reduce(DataFrame.unionByName, levels))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate discounts for counts of 0, 1, 2 and 3+, falling back to half the count if the data is too sparse."""
    counts_of_counts = [
        count_if(col("count") == k).alias(f"n{k}") for k in (1, 2, 3, 4)
    ]
    discounts = []
    for k in (1, 2, 3):
        estimate = expr(
            f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        )
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)
        )
    summary = counts.groupBy("language", "size").agg(*counts_of_counts)
    return summary.select(
        "language", "size", array(lit(0.0), *discounts).alias("discounts")
    )


def _smooth_counts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`own`) and its context's back-off weight (`left`)."""
    alphabet = (
        counts.filter("size = 1")
        .groupBy("language")
        .agg(collect_list("gram").alias("seen"))
    )
    unseen_sql = f"array_except(sequence(0L, 255L), seen || array({BEGIN}L))"
    unseen = alphabet.selectExpr(
        "language", f"explode({unseen_sql}) AS gram", "0L AS count", "1 AS size"
    )
    joined = join_small_side(
        counts.unionByName(unseen),
        materialize(_estimate_discounts(counts)),
        ["language", "size"],
    )
    # A context has at most 255 rows. Sum them in a fixed order so that reruns are bit-for-bit reproducible.
    window = Window.partitionBy("language", "size", shiftright("gram", 8)).orderBy(
        "gram"
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    discount = expr("discounts[CAST(least(count, 3) AS INT)]")
    total = F.sum("count").over(window)
    probability = (col("count") - discount) / total
    backoff = F.sum(discount).over(window) / total
    return materialize(
        joined.select(
            "language", "size", "gram", probability.alias("own"), backoff.alias("left")
        )
    )


def _compute_weights(smoothed: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's weight: its log gain over backing off, plus its back-off cost as a context."""
    levels = [smoothed.filter("size = 1").withColumn("shorter", lit(1 / ALPHABET_SIZE))]
    for size in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "language", "gram AS suffix", "own + left * shorter AS shorter"
        )
        level = smoothed.filter(col("size") == size).withColumn(
            "suffix", expr(f"gram & {(1 << 8 * size - 8) - 1}")
        )
        levels.append(level.join(lower_order, ["language", "suffix"]).drop("suffix"))
    # Every byte has a unigram entry, so the back-off cost of the empty context is included there.
    gains = reduce(DataFrame.unionByName, levels).selectExpr(
        "language",
        "size",
        "gram",
        "log1p(own / left / shorter) + if(size = 1, ln(left), 0) AS gain",
    )
    costs = smoothed.filter("size > 1").selectExpr(
        "language",
        "size - 1 AS size",
        "shiftright(gram, 8) AS gram",
        "ln(left) AS cost",
    )
    weight = expr(
        f"CAST(round((coalesce(max(gain), 0) + coalesce(max(cost), 0)) * {WEIGHT_UNIT}) AS INT) AS weight"
    )
    return (
        gains.unionByName(costs, allowMissingColumns=True)
        .groupBy("language", "size", "gram")
        .agg(weight)
    )


def _hash_entries(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[tuple]:
    for batch in batches:
        hashes = _hash_ngrams(
            *(batch[name].to_numpy() for name in ("language", "size", "gram"))
        )
        yield _shard_ids(hashes, shards), hashes, batch["weight"]


def _build_lookups(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[tuple]:
    """Emit one row per text and shard, with the hashes to look up and their occurrence counts."""
    for batch in text_batches(batches):
        for row in range(len(batch)):
            record = batch.slice(row, 1)
            ((language, ngrams, _),) = _extract_ngrams(
                record["text"], record["language"], order
            )
            hashes, counts = np.unique(
                _suffix_hashes(language, ngrams, order), return_counts=True
            )
            by_shard = np.argsort(_shard_ids(hashes, shards), kind="stable")
            shard_ids = _shard_ids(hashes[by_shard], shards)
            starts = run_starts(shard_ids)
            lists = [
                pa.ListArray.from_arrays([*starts, len(shard_ids)], arr[by_shard])
                for arr in (hashes, counts)
            ]
            yield shard_ids[starts], batch["key"].take(
                np.full(len(starts), row)
            ), *lists


def _resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Sum the weights for each lookup row. Each shard's model row (null key) must be sorted before its lookups."""
    current_shard, hashes, weights = None, None, None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_lookup = batch["key"].is_valid().to_numpy(zero_copy_only=False)
        starts = run_starts(shard_ids, is_lookup)
        for start, length in zip(starts, run_lengths(starts, len(batch))):
            rows = batch.slice(start, length)
            flat_hashes = rows["hashes"].flatten().to_numpy()
            if not is_lookup[start]:
                current_shard = shard_ids[start]
                hashes = flat_hashes
                weights = rows["weights"].flatten().to_numpy()
            elif shard_ids[start] == current_shard:
                weighted_counts = (
                    _lookup_weights(hashes, weights, flat_hashes)
                    * rows["counts"].flatten().to_numpy()
                )
                row_offsets = run_starts(
                    pc.list_parent_indices(rows["hashes"]).to_numpy()
                )
                yield rows["shard"], rows["key"], np.add.reduceat(
                    weighted_counts, row_offsets
                )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `shards` has one row per `shard` id, with sorted `hashes` and their `weights`."""

    shards: DataFrame
    shard_count: int
    order: int

    def score(
        self,
        docs: DataFrame,
        *columns: Column | str,
        broadcast_entries: int = BROADCAST_ENTRIES,
    ) -> DataFrame:
        """Return the selected columns and each text's per-byte `perplexity` in its `lang`, including the end marker.

        Null is treated as a separate language. Languages missing from the model get a uniform byte distribution.
        """
        entry_count = self.shards.agg(F.sum(F.size("hashes"))).first()[0] or 0
        passthrough = [
            struct(*columns).alias("row"),
            (octet_length(text_or_empty()) + 1).alias("symbols"),
        ]
        sum_weights = (
            self._weigh_in_place
            if entry_count <= broadcast_entries
            else self._weigh_at_shards
        )
        perplexity = expr(
            f"{ALPHABET_SIZE} * exp(-coalesce(weight, 0) / {WEIGHT_UNIT} / symbols) AS perplexity"
        )
        return sum_weights(docs, passthrough).select("row.*", perplexity)

    def _weigh_in_place(self, docs: DataFrame, passthrough: list[Column]) -> DataFrame:
        table, order = self.shards.toArrow(), self.order
        hashes, weights = (
            pc.list_flatten(table[name]).to_numpy() for name in ("hashes", "weights")
        )
        by_hash = np.argsort(hashes, kind="stable")
        model = docs.sparkSession.sparkContext.broadcast(
            (hashes[by_hash], weights[by_hash])
        )

        def sum_weights(texts: pa.Array, languages: pa.Array) -> np.ndarray:
            totals = np.zeros(len(texts), np.int64)
            for language, ngrams, rows in _extract_ngrams(texts, languages, order):
                starts = run_starts(ngrams)
                scores = _lookup_weights(
                    *model.value, _suffix_hashes(language, ngrams[starts], order)
                ).sum(axis=0)
                np.add.at(
                    totals, rows, np.repeat(scores, run_lengths(starts, len(ngrams)))
                )
            return totals

        return docs.select(
            *passthrough,
            map_texts(sum_weights, "long", text_or_empty(), _language_hash()).alias(
                "weight"
            ),
        )

    def _weigh_at_shards(self, docs: DataFrame, passthrough: list[Column]) -> DataFrame:
        key = row_key("lang", "text")
        texts = docs.select(key, text_or_empty().alias("text"), _language_hash())
        lookup_fn = partial(_build_lookups, order=self.order, shards=self.shard_count)
        key_ddl = field_ddl(texts, "key")
        lookups = map_batches(
            texts,
            lookup_fn,
            f"shard long, {key_ddl}, hashes array<long>, counts array<long>",
        )
        # Salt the lookups and replicate each shard per salt, to spread the load evenly across partitions.
        num_salts = math.ceil(
            SALTS_PER_PARTITION
            * get_shuffle_partitions(docs.sparkSession)
            / self.shard_count
        )
        salted = self.shards.withColumn(
            "copy", explode(sequence(lit(0), lit(num_salts - 1)))
        ).unionByName(
            lookups.withColumn("copy", pmod(F.hash("key"), lit(num_salts))),
            allowMissingColumns=True,
        )
        partitioned = salted.repartition("shard", "copy").sortWithinPartitions(
            "shard", isnotnull("key")
        )
        shard_totals = map_batches(
            partitioned, _resolve_lookups, f"shard long, {key_ddl}, weight long"
        )
        totals = (
            shard_totals.distinct().groupBy("key").agg(F.sum("weight").alias("weight"))
        )
        return docs.select(key, *passthrough).join(totals, "key", "left")


def train_language_model(
    docs: DataFrame, order: int = 4, shard_entries: int = SHARD_ENTRIES
) -> LanguageModel:
    """Train one model per `lang` on the full text of its documents, without sampling or pruning."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be 1 to {MAX_ORDER}")
    smoothed = _smooth_counts(_adjusted_counts(docs, order))
    shards = max(math.ceil(smoothed.count() / shard_entries), 1)
    hash_fn = partial(_hash_entries, shards=shards)
    entries = map_batches(
        _compute_weights(smoothed, order), hash_fn, "shard long, hash long, weight int"
    )
    grouped = entries.groupBy("shard").agg(
        sort_array(collect_list(struct("hash", "weight"))).alias("entries")
    )
    shard_arrays = grouped.selectExpr(
        "shard", "entries.hash AS hashes", "entries.weight AS weights"
    )
    return LanguageModel(materialize(shard_arrays), shards, order)
