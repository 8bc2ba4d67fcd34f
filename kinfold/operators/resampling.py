"""Bootstrap resampling within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    floor,
    get,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from kinfold.operators.ordering import row_number_within_group
from kinfold.session import get_cpu_bound_partitions

# Maximum number of sampling units per block, which bounds the size of the collected arrays.
BLOCK_SIZE = 1024


def bootstrap_sums(
    units: DataFrame,
    keys: Sequence[str],
    unit_id: str,
    values: Sequence[str],
    replicates: int,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Resample each group with replacement to its original size, and sum `values` per group and `replicate`.

    `unit_id` is an integer column that is unique within a group; one value may be null. `units` is read twice.

    Sampling has two stages: draw a block with probability proportional to its size, then a unit within it. Only
    the draw counts per block are shuffled, never individual draws. Random numbers are hashes of the columns
    that identify a draw, so task retries are deterministic.
    """
    bucket = expr(f"coalesce(floor({unit_id} / {block_size}), -1L << 62)")
    indexed = row_number_within_group(units, keys, bucket, [unit_id]).withColumn(
        "block", expr(f"slot DIV {block_size}")
    )
    indexed = indexed.repartition(
        get_cpu_bound_partitions(units.sparkSession), *keys, "block"
    )
    blocks = indexed.groupBy(*keys, "block").agg(
        sort_array(collect_list(struct("slot", *values))).alias("units")
    )

    def draw_index(upper_bound: str, stage: int, *id_columns: str):
        return pmod(
            xxhash64(lit(seed), lit(stage), *keys, *id_columns), expr(upper_bound)
        )

    drawn_slot = draw_index("group_size", 1, "slot", "replicate")
    draw_counts = (
        indexed.withColumn("replicate", expr(f"explode(sequence(1, {replicates:d}))"))
        .withColumn("block", floor(drawn_slot / block_size))
        .groupBy(*keys, "block", "replicate")
        .agg(count("*").cast("int").alias("draws"))
        .groupBy(*keys, "block")
        .agg(collect_list(struct("replicate", "draws")).alias("quotas"))
    )
    drawn_unit = get(
        "units", draw_index("size(units)", 2, "block", "replicate", "draw").cast("int")
    )
    return (
        blocks.join(draw_counts.hint("merge"), [*keys, "block"])
        .select(*keys, "block", "units", inline("quotas"))
        .withColumn("draw", expr("explode(sequence(1, draws))"))
        .select(*keys, "replicate", drawn_unit.alias("drawn"))
        .groupBy(*keys, "replicate")
        .agg(*[F.sum(f"drawn.{name}").alias(name) for name in values])
    )
