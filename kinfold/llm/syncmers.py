"""Document fingerprinting with closed syncmers (Edgar, 2021), using only native Spark expressions.

A k-mer (k consecutive words) is an anchor if its first or last s-mer has the minimum hash. Selection depends only
on those k words, so an edit affects only the anchors it overlaps, and any k - s consecutive k-mers include an
anchor. A fingerprint lists a text's anchors with their positions, which supports both comparison and alignment.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from kinfold.functions.names import as_column, quote
from kinfold.llm.corpus import text_or_empty, words
from kinfold.operators.skew import join_skewed


@dataclass(frozen=True)
class Syncmers:
    """Selects closed syncmers of `k` words by their s-mers of `s` words, with a density of about 2 / (k - s + 1)."""

    k: int = 8
    s: int = 2

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")

    def anchors(self, text: Column) -> Column:
        """Return the word `position` and `hash` of each anchor in a non-null text column.

        A text too short to contain an anchor is treated as a single anchor. A text with no words has none.
        """

        def extract_anchors(tokens: Column) -> Column:
            hashes = transform(
                tokens,
                lambda _, i: F.hash(
                    *[get(tokens, i + offset) for offset in range(self.s)]
                ),
            )
            fallback = array(
                struct(lit(0).alias("position"), F.hash(tokens).alias("hash"))
            )
            selected = _let(
                _let(hashes, self._closed),
                lambda arr: when(size(arr) > 0, arr).otherwise(fallback),
            )
            return when(size(tokens) > 0, selected).otherwise(array())

        return _let(words(text), extract_anchors)

    def _closed(self, hashes: Column) -> Column:
        def get_smer_hashes(i: Column) -> list[Column]:
            return [hashes[i + offset] for offset in range(self.k - self.s + 1)]

        def is_closed_syncmer(i: Column) -> Column:
            first, *middle, last = get_smer_hashes(i)
            return least(first, last) <= least(*middle, last) if middle else lit(True)

        starts = when(
            size(hashes) >= self.k, sequence(lit(0), size(hashes) - self.k)
        ).otherwise(array())
        selected = F.filter(starts, is_closed_syncmer)
        return transform(
            selected,
            lambda i: struct(
                i.alias("position"), F.hash(*get_smer_hashes(i)).alias("hash")
            ),
        )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Add an `anchors` column. Identical word sequences get identical anchors; null or empty texts get none."""
    return docs.withColumn("anchors", syncmers.anchors(text_or_empty()))


def format_fingerprint(anchors: Column) -> Column:
    """Format anchors as comma-separated `position:hash` pairs, with hashes in hexadecimal."""
    uint32_mask = lit(2**32 - 1)
    formatted = transform(
        anchors,
        lambda x: concat_ws(":", x.position, F.hex(x.hash.bitwiseAND(uint32_mask))),
    )
    return array_join(formatted, ",")


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, ignoring positions, or 1 if both are empty."""
    intersection = array_intersect(left.hash, right.hash)
    union = array_union(left.hash, right.hash)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def align_pairs(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Align each (`first_id`, `second_id`) document pair using the `doc_id` and `anchors` in `fingerprints`.

    Matches anchors that occur exactly once in each text. Returns one row per pair and `shift` (the word offset of
    the second text relative to the first), with the number of matched `anchors` and the positions of the
    `first_anchor` and `last_anchor` in the first text.
    """
    sides = pairs.select("first_id", "second_id").distinct()
    sides = sides.selectExpr(
        "*", "posexplode(array(first_id, second_id)) AS (side, doc_id)"
    )
    joined = join_skewed(sides, fingerprints.select("doc_id", "anchors"), ["doc_id"])
    anchor_stats = (
        joined.selectExpr("*", "inline(anchors)")
        .groupBy("first_id", "second_id", "hash")
        .agg(
            count("*").alias("uses"),
            expr("min(position) FILTER (WHERE side = 0) AS here"),
            expr("min(position) FILTER (WHERE side = 1) AS there"),
        )
    )
    unique_matches = anchor_stats.withColumn("shift", expr("there - here")).filter(
        "uses = 2 AND shift IS NOT NULL"
    )
    return unique_matches.groupBy("first_id", "second_id", "shift").agg(
        count("*").alias("anchors"),
        F.min("here").alias("first_anchor"),
        F.max("here").alias("last_anchor"),
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Compare each row's `text` with the texts in `other_cols`, such as revisions or suspected sources.

    Adds `fingerprint`, plus `<name>_fingerprint` and `near_<name>` (similarity to `text`) for each other column.
    Null texts are treated as empty, and duplicate rows are preserved.
    """
    anchors = [
        syncmers.anchors(coalesce(as_column(name), lit("")))
        for name in ["text", *other_cols]
    ]
    with_anchors = df.select(struct("*").alias("row"), array(*anchors).alias("anchors"))
    text_anchors, *other_anchors = (
        col("anchors")[index] for index in range(len(anchors))
    )
    row = col("row").withField("fingerprint", format_fingerprint(text_anchors))
    for name, other in zip(other_cols, other_anchors):
        row = row.withField(quote(f"{name}_fingerprint"), format_fingerprint(other))
        row = row.withField(
            quote(f"near_{name}"), anchor_similarity(text_anchors, other)
        )
    return with_anchors.select(row.alias("row")).select("row.*")
