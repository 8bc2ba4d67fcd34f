"""Mixing sources to target weights by systematic sampling, using only native Spark expressions.

Within each source, a cumulative sum of expected copy counts, shifted by one random offset, assigns each document
an interval. A document is emitted once per integer in its interval, so its copy count is the expected count
rounded up or down. Because documents are sorted by size, each source deviates from its target by less than its
largest document. All sampling decisions are made on one narrow row per document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kinfold.llm.corpus import (
    WORD_PATTERN,
    join_decisions,
    read_documents,
    row_key,
    text_or_empty,
)
from kinfold.operators.ordering import with_position
from kinfold.operators.skew import join_small_side
from kinfold.workspace import materialize

# Expected copy counts are summed as decimals, so the result is exact regardless of order.
COPIES_TYPE = "decimal(22, 14)"


@dataclass(frozen=True)
class Mixture:
    """Mixture settings: `total` times the corpus word count, allocated by `weights`, up to `max_epochs` per source.

    `weights` is either a mapping by source, where unlisted sources get 0, or a sequence assigned round-robin to the
    sources in code point order, nulls last. `seed` determines the random offsets.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("origin.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_position(sources, [col("origin.source").asc_nulls_last()])
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    ).drop("position")


def _compute_targets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute `source_size` and `target` per `origin`, allocating the word budget by weighted water-filling."""
    totals = sizes.groupBy("origin").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )
    sources = materialize(_with_weights(totals, mixture.weights))
    cap = col("source_size") * float(mixture.max_epochs)
    scale = 0.0
    prev_capped_count = None
    while True:
        is_capped = col("weight") * scale > cap
        capped_count, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 14)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.select(
                "origin",
                "source_size",
                least(col("weight") * scale, cap).alias("target"),
            )
        prev_capped_count = capped_count
        scale = max(
            scale,
            (mixture.total * total_words - mixture.max_epochs * capped_words)
            / float(uncapped_weight),
        )


def _with_prefix_sums(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `reached`, the inclusive cumulative sum of `expected` within each `origin`.

    Rows are range-partitioned, so a large source is summed in parallel and then offset by the preceding partitions'
    totals. The partitioning is materialized first, so that executor loss cannot change the boundaries between steps.
    """
    partitioned = materialize(
        df.repartitionByRange("origin", *order).withColumn(
            "range", spark_partition_id()
        )
    )
    totals = partitioned.groupBy("origin", "range").agg(
        F.sum("expected").alias("total")
    )
    preceding_window = (
        Window.partitionBy("origin")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_total = F.sum("total").over(preceding_window).cast("decimal(34, 14)")
    offsets = materialize(
        totals.select("origin", "range", preceding_total.alias("before"))
    )
    local_window = (
        Window.partitionBy("origin", "range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = join_small_side(partitioned, offsets, ["origin", "range"])
    return joined.withColumn(
        "reached", coalesce("before", lit(0)) + F.sum("expected").over(local_window)
    )


def _plan_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute `copies` per `key`. `rows` counts the key's duplicates; `origin` is a non-null struct of the source."""
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    projected = docs.select(
        row_key("source", "text"), struct("source").alias("origin"), size.alias("size")
    )
    sizes = materialize(
        projected.groupBy(*projected.columns).agg(count("*").alias("rows"))
    )

    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)),
        lit(float(mixture.max_epochs)),
    )
    doc_rates = join_small_side(
        sizes, _compute_targets(sizes, mixture), ["origin"]
    ).withColumns(
        {"expected": rate.cast(COPIES_TYPE), "lot": xxhash64(lit(mixture.seed), "key")}
    )
    offset = (
        pmod(xxhash64(lit(mixture.seed), "origin"), lit(10**12)) / 10**12
    ).cast(COPIES_TYPE)
    interval_end = col("reached") + offset
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("int")
    return _with_prefix_sums(doc_rates, ["size", "lot", "key"]).withColumn(
        "copies", copies
    )


def plan_mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return each row's `doc_id`, `size` in words, its source's `source_size` and `target`, words `taken` and `copies`.

    The excess from capped sources is redistributed to the others by weight. Null is treated as a separate source,
    null text has size 0, and a source with no words gets no copies. Rows with the same id, source and text each get
    the same number of copies. The result is deterministic for a given input and seed.
    """
    exploded = _plan_copies(docs, mixture).withColumn(
        "row", explode(sequence(lit(1), "rows"))
    )
    return exploded.selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Resample the corpus, emitting each row unchanged with the copy count given by `plan_mix`."""
    copy_counts = (
        _plan_copies(docs, mixture).filter("copies != 1").select("key", "copies")
    )
    joined = join_decisions(docs, row_key("source", "text"), copy_counts, "left")
    return joined.selectExpr(
        "doc", "explode(array_repeat(0, coalesce(copies, 1)))"
    ).select("doc.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count that the default mixture samples from each document, with its source's size and target."""
    return plan_mix(read_documents(spark, data_dir))
