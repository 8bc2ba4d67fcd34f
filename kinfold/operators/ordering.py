"""Sort, number and deduplicate rows without ever shuffling a whole group to a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from kinfold.functions.names import ColumnOrName, as_column, quote
from kinfold.functions.periods import parse_start_year
from kinfold.operators.skew import with_join_hint
from kinfold.workspace import checkpoint

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """A sort column, compared as text or as a number. Nulls sort last."""

    column: str
    numeric: bool = False
    descending: bool = False

    def order(self) -> Column:
        """Return the key as a Spark sort expression."""
        value = as_column(self.column)
        if self.numeric:
            value = value.try_cast("double")
        return value.desc_nulls_last() if self.descending else value.asc_nulls_last()


def sort_rows(df: DataFrame, keys: Sequence[SortKey | ColumnOrName]) -> DataFrame:
    """Sort globally by `keys`, each a `SortKey`, a column name or a Spark sort expression."""
    return df.orderBy(
        *[key.order() if isinstance(key, SortKey) else as_column(key) for key in keys]
    )


def with_position(
    df: DataFrame, keys: Sequence[SortKey | ColumnOrName], name: str = "position"
) -> DataFrame:
    """Sort globally and add a one-based row number. The output partitions follow the same order.

    Each range partition numbers its own rows; only one count per partition is collected. The sorted
    rows are checkpointed, so a lost executor cannot shift the ranges between counting and numbering.
    """
    numbered = checkpoint(
        sort_rows(df, keys).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright(_id, {ROW_NUMBER_BITS}) AS INT)"
    sizes = dict(numbered.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return numbered.withColumn(
        name, expr(f"{offset_sql} + (_id & {(1 << ROW_NUMBER_BITS) - 1})")
    ).drop("_id")


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group. Spark applies the limit within each task before the shuffle."""
    window = Window.partitionBy(*map(quote, keys)).orderBy(*map(as_column, order))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(f"_rank <= {n:d}")
        .drop("_rank")
    )


def distinct_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Deduplicate to the first row per key, treating nulls as equal. Without `order`, return only the distinct keys."""
    return (
        first_n_per_group(df, keys, order)
        if order
        else df.select(*map(quote, keys)).distinct()
    )


def latest_per_group(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    tiebreakers: Sequence[ColumnOrName] = (),
    name: str = "start_year",
) -> DataFrame:
    """Return the row with the latest period start year per group. Rows with no parsable start year are dropped."""
    with_start_year = df.withColumn(name, parse_start_year(period)).filter(
        as_column(name).isNotNull()
    )
    return first_n_per_group(
        with_start_year, keys, [as_column(name).desc(), *tiebreakers]
    )


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the greatest `order` per key. `order` must be unique per key, except in exact duplicates.

    Rows are partially aggregated before the shuffle: by hashing if all values are fixed-width, else by sorting.
    """
    fields = [field for field in df.schema if field.name not in keys]
    if not all(
        isinstance(field.dataType, NumericType | BooleanType | TimestampType)
        for field in fields
    ):
        return first_n_per_group(df, keys, [as_column(order).desc()])
    latest = [
        expr(f"max_by({quote(field.name)}, {quote(order)}) AS {quote(field.name)}")
        for field in fields
    ]
    return df.groupBy(*map(quote, keys)).agg(*latest).select(*map(quote, df.columns))


def row_number_within_group(
    df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str]
) -> DataFrame:
    """Add `slot`, the zero-based row number within each group, and `group_size`.

    `bucket` splits a group into ranges that are numbered separately and then offset. It must be non-null
    and non-decreasing with respect to `order`. `df` is read twice.
    """
    bucketed = df.withColumn("_band", bucket)
    group_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*keys, "_band")
        .agg(count("*").alias("_rows"))
        .select(
            *keys,
            "_band",
            (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
                "_offset"
            ),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*keys, "_band").orderBy(*order)
    )
    numbered = bucketed.withColumn("slot", bucket_row_number).join(
        with_join_hint(offsets), [*keys, "_band"]
    )
    return numbered.select(
        *df.columns, expr("_offset + slot - 1 AS slot"), "group_size"
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `order` and `values` columns, or null for a group's first row.

    `bucket` is as in `row_number_within_group`; a bucket's first row takes the last row of the previous bucket.
    """
    bucketed = df.withColumns({"_band": bucket, "_row": struct(*order, *values)})
    boundary_lag = lag("_last").over(Window.partitionBy(*keys).orderBy("_band"))
    boundaries = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.max("_row").alias("_last"))
        .withColumn("_last", boundary_lag)
    )
    row_lag = lag("_row").over(Window.partitionBy(*keys, "_band").orderBy(*order))
    joined = bucketed.withColumn("previous", row_lag).join(
        with_join_hint(boundaries), [*keys, "_band"]
    )
    return joined.select(*df.columns, coalesce("previous", "_last").alias("previous"))


def forward_fill(
    df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str], name: str
) -> DataFrame:
    """Fill a column's nulls with the group's previous non-null value. `bucket` is as in `row_number_within_group`."""
    bucketed = df.withColumn("_band", bucket)
    latest = max_by(name, when(isnotnull(name), struct(*order))).alias("_last")
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = (
        bucketed.groupBy(*keys, "_band")
        .agg(latest)
        .withColumn("_last", last("_last", True).over(preceding))
    )
    window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = bucketed.withColumn(name, last(name, True).over(window)).join(
        with_join_hint(boundaries), [*keys, "_band"]
    )
    return joined.withColumn(name, coalesce(name, "_last")).select(*df.columns)
