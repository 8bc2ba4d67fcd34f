"""Grouped sums, ratios and flags. Each is a single aggregation, with partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    bool_or,
    count,
    count_if,
    expr,
    try_divide,
    when,
)

from kinfold.functions.cells import MISSING_VALUE, as_flag
from kinfold.functions.names import Condition, as_expression, quote
from kinfold.operators.columns import union_branches

Ratios = Mapping[str, tuple[str, str]]


def sum_sql(value: str, scale: int | None = None) -> str:
    """Build a SQL expression that sums doubles.

    Values that are multiples of `1 / scale` are summed as whole numbers, so the result is exact and
    independent of row order.
    """
    return (
        f"sum({value})" if scale is None else f"sum(rint({value} * {scale})) / {scale}"
    )


def sum_by(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], scale: int | None = None
) -> DataFrame:
    """Sum numeric or numeric-string columns per group, ignoring non-numeric strings."""
    sums = [
        f"{sum_sql(f'try_cast({name} AS DOUBLE)', scale)} AS {name}"
        for name in map(quote, columns)
    ]
    return df.groupBy(*map(quote, keys)).agg(*map(expr, sums))


def with_ratios(df: DataFrame, ratios: Ratios) -> DataFrame:
    """Add ratio columns from a mapping of name to (numerator, denominator). Division by zero yields null."""
    return df.withColumns(
        {
            name: try_divide(quote(numer), quote(denom))
            for name, (numer, denom) in ratios.items()
        }
    )


def ratio_of_sums(
    df: DataFrame,
    keys: Sequence[str],
    ratios: Ratios,
    columns: Sequence[str] = (),
    scale: int | None = None,
) -> DataFrame:
    """Roll counts up to a coarser grain and recompute the ratios from the sums.

    `columns` are also summed, and come first in the result.
    """
    sum_columns = dict.fromkeys(
        [*columns, *[name for pair in ratios.values() for name in pair]]
    )
    return with_ratios(sum_by(df, keys, list(sum_columns), scale), ratios)


def weighted_counts(
    df: DataFrame,
    keys: Sequence[str],
    weight: str,
    weighted: Mapping[str, Condition],
    unweighted: Mapping[str, Condition] | None = None,
    scale: int | None = None,
) -> DataFrame:
    """Compute per-group row counts for the `unweighted` conditions and weight sums for the `weighted` ones."""
    conditions = {f"_share_{i}": cond for i, cond in enumerate(weighted.values())}
    weight_column = F.col(quote(weight))
    df = df.withColumns(
        {
            name: when(as_expression(cond), weight_column)
            for name, cond in conditions.items()
        }
    )
    counts = [
        count_if(as_expression(cond)).alias(name)
        for name, cond in (unweighted or {}).items()
    ]
    sums = [
        expr(f"coalesce({sum_sql(col, scale)}, 0) AS {quote(name)}")
        for name, col in zip(weighted, conditions)
    ]
    return df.groupBy(*map(quote, keys)).agg(*counts, *sums)


def flag_any_by(
    df: DataFrame, universe: DataFrame, keys: Sequence[str], **conditions: Condition
) -> DataFrame:
    """Add a flag per condition to `universe` (one row per key): 1 if any matching `df` row satisfies it, else 0."""
    flags = df.groupBy(*map(quote, keys)).agg(
        *[F.max(as_flag(cond)).alias(name) for name, cond in conditions.items()]
    )
    return universe.join(flags, list(keys), "left").fillna(0, list(conditions))


def count_by_source(keys: Sequence[str], sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key found in any source, with a row count column for each source."""
    keys = [quote(key) for key in keys]
    tagged = [
        df.selectExpr(*keys, f"{index} AS _source")
        for index, df in enumerate(sources.values())
    ]
    counts = [
        expr(f"count_if(_source = {index}) AS {quote(name)}")
        for index, name in enumerate(sources)
    ]
    return union_branches(*tagged).groupBy(*keys).agg(*counts)


def summarize_data_presence(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    missing_value: str = MISSING_VALUE,
) -> DataFrame:
    """Count `rows` per group and set `has_data` if any value differs from `missing_value`. Blanks count as data."""
    present_values = array_remove(array(*map(quote, columns)), missing_value)
    return df.groupBy(*map(quote, keys)).agg(
        count("*").alias("rows"),
        bool_or(array_size(present_values) > 0).alias("has_data"),
    )
