"""SimHash near-duplicate detection using an inverted index of positional bytes and a count filter.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes, so one of their two halves holds
at least half that many matches. The index is therefore partitioned into blocks, one per such combination of byte
positions and values. Within a block, the posting lists of the remaining positions give each pair's number of
matching bytes. Candidates with at least 8 - d matches are then verified by exact Hamming distance. Blocking causes
no false negatives, and unrelated fingerprints are rarely compared.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, lower, lpad
from xxhash import xxh64_intdigest

from kinfold.llm.batches import (
    bounded_slices,
    concat_ranges,
    map_batches,
    map_texts,
    run_lengths,
    run_starts,
    to_utf8,
    rebatch_by_group,
)
from kinfold.llm.corpus import join_decisions, read_documents, row_key, text_or_empty
from kinfold.operators.components import connected_components
from kinfold.operators.skew import join_skewed, join_small_side
from kinfold.workspace import materialize

BYTES, SEED = 8, 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column after lowercasing ASCII letters.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text shorter than `shingle_words`
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(
        lambda texts: [
            _compute_fingerprint(doc, shingle_words) for doc in to_utf8(texts)
        ],
        "long",
        text,
    )


def _block_masks(max_distance: int) -> list[int]:
    """Return byte-aligned masks such that any two fingerprints within `max_distance` match on at least one."""
    mask_bytes = (BYTES - max_distance + 1) // 2
    subsets = [
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, mask_bytes)
    ]
    return [
        int.from_bytes(
            bytes(255 * (pos in subset) for pos in range(BYTES)), signed=True
        )
        for subset in subsets
    ]


def _refine_masks(max_distance: int) -> Column:
    """Split the bits outside `mask` into `max_distance + 1` groups and return the mask extended by each group.

    By the pigeonhole principle, fingerprints within `max_distance` match on at least one group.
    """
    free_bits = "filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)"
    bit_group = (
        f"filter({free_bits}, (bit, index) -> index % {max_distance + 1} = hand)"
    )
    refined_mask = (
        f"aggregate({bit_group}, mask, (wider, bit) -> wider | shiftleft(1L, bit))"
    )
    return expr(f"transform(sequence(0, {max_distance}), hand -> {refined_mask})")


def _assign_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Assign fingerprints to blocks keyed by (`mask`, `bits`) so that every pair within `max_distance` shares one.

    Blocks larger than `block_size` are split repeatedly. Each iteration fixes more bits, so only a few are needed.
    """
    masks = array(*[lit(mask).cast("long") for mask in _block_masks(max_distance)])
    entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    assigned = []
    keys = ["mask", "bits"]
    while True:
        entries = entries.withColumn("bits", expr("fingerprint & mask"))
        sizes = entries.groupBy(*keys).count().filter(col("count") > block_size)
        oversized = materialize(
            sizes.select(*keys, _refine_masks(max_distance).alias("finer"))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, entries)
        assigned.append(
            join_small_side(entries, oversized.select(*keys), keys, "left_anti")
        )
        refined = join_small_side(entries, oversized, keys).selectExpr(
            "fingerprint", "explode(finer) AS mask"
        )
        entries = materialize(refined.distinct())


def _find_near_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, blocks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return each block's fingerprint pairs within `max_distance` as a (2, n) array. Blocks must be complete."""
    count = len(fingerprints)
    values = fingerprints.view(np.uint8).reshape(count, BYTES)
    fixed = masks.view(np.uint8).reshape(count, BYTES) == 255
    rows, positions = np.nonzero(~fixed)
    index_keys = (blocks[rows] * BYTES + positions) * 256 + values[rows, positions]
    index_keys, postings = np.divmod(np.sort(index_keys * count + rows), count)

    ranks = concat_ranges(run_lengths(run_starts(index_keys), len(index_keys)))
    posting_indices = np.repeat(np.arange(len(index_keys)), ranks)
    pair_keys = np.sort(
        postings[posting_indices] * count
        + postings[posting_indices - 1 - concat_ranges(ranks)]
    )
    starts = run_starts(pair_keys)
    left, right = np.divmod(pair_keys[starts], count)
    is_candidate = (
        run_lengths(starts, len(pair_keys)) + fixed.sum(axis=1)[left]
        >= BYTES - max_distance
    )

    pairs = np.stack(
        [fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]]
    )
    return pairs[
        :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
    ]


def _to_star_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce `pairs` to one edge per non-root node, pointing to the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _link_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int, block_size: int
) -> Iterator[tuple]:
    for batch, blocks in rebatch_by_group(batches, ["mask", "bits"]):
        fingerprints = batch["fingerprint"].to_numpy()
        masks = batch["mask"].to_numpy()
        for block_slice in bounded_slices(np.bincount(blocks) ** 2, block_size**2):
            rows = slice(
                *np.searchsorted(blocks, [block_slice.start, block_slice.stop])
            )
            yield _to_star_edges(
                _find_near_pairs(
                    fingerprints[rows], masks[rows], blocks[rows], max_distance
                )
            )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 512
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < BYTES or block_size < 2**max_distance:
        raise ValueError(
            f"max_distance must be 0 to {BYTES - 1}, and block_size at least 2 to that power"
        )
    entries = _assign_blocks(fingerprints, max_distance, block_size)
    index = entries.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return map_batches(
        index,
        partial(_link_blocks, max_distance=max_distance, block_size=block_size),
        "a long, b long",
    )


def _cluster_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the key of its cluster's representative as `leader`."""
    hashed = materialize(
        docs.select(
            row_key("text"),
            simhash(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    min_key = expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS best")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(min_key, F.count("*").alias("rows"))
    )

    components = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance)
    )
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labelled.filter("rows > 1 OR component IS NOT NULL")
    members = materialize(
        duplicates.selectExpr(
            "fingerprint", "coalesce(component, fingerprint) AS component", "best"
        )
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("best").key.alias("leader"))
    )
    lookup = materialize(
        join_skewed(members, representatives, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    return join_skewed(hashed, lookup, ["fingerprint"], "left").withColumn(
        "leader", coalesce("leader", "key")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits. They are deduplicated first, so exact
    copies add no linking cost. Null texts and texts with no words have fingerprint 0 and are linked as usual.
    Duplicate rows are preserved, and `component_id` is null only if every id in the component is null.
    """
    clusters = _cluster_near_duplicates(docs, shingle_words, max_distance)
    return clusters.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with the same id and text are either all kept or all dropped.
    """
    duplicate_keys = (
        _cluster_near_duplicates(docs, shingle_words, max_distance)
        .filter("key != leader")
        .select("key")
    )
    return join_decisions(docs, row_key("text"), duplicate_keys, "left_anti").select(
        "doc.*"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicate_groups(read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
