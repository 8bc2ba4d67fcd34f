"""Nearest-match joins that avoid comparing every left row with every candidate in its group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, isnull, last, struct

from kinfold.functions.cells import MISSING_VALUE
from kinfold.functions.names import quote
from kinfold.operators.columns import union_branches
from kinfold.operators.lookups import JoinKeys, lookup_or_default, align_join_keys
from kinfold.operators.routing import route_first_match


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: JoinKeys,
    left_on: str,
    right_on: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the nearest right row in each series (a bidirectional as-of join).

    A series is the right rows that share `by` and `per`, with one row per position. Ties go to the lower
    position, and there is no distance limit. Left rows with a null position or no matching series are dropped.

    Left rows are unioned with each series, and window functions find their neighbours. Each series is sorted
    in a single task, so deduplicate `left` by position first if many rows share one.
    """
    series_keys = [*by, *per]
    right = align_join_keys(right, by).filter(f"{quote(right_on)} IS NOT NULL")
    values = [quote(name) for name in right.columns if name not in series_keys]
    observations = right.select(
        *series_keys, col(quote(right_on)).alias("_at"), struct(*values).alias("_seen")
    )
    probes = left.filter(f"{quote(left_on)} IS NOT NULL").join(
        right.select(*series_keys).distinct(), list(by)
    )
    merged = union_branches(probes.withColumn("_at", col(quote(left_on))), observations)

    def find_neighbour(direction):
        window = Window.partitionBy(*series_keys).orderBy(
            direction("_at"), isnull("_seen")
        )
        return last("_seen", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    above_is_closer = f"_below IS NULL OR _above.{quote(right_on)} - _at < _at - _below.{quote(right_on)}"
    return (
        merged.withColumns(
            {"_below": find_neighbour(asc), "_above": find_neighbour(desc)}
        )
        .filter("_seen IS NULL")
        .withColumn("_nearest", expr(f"if({above_is_closer}, _above, _below)"))
        .select(*map(quote, left.columns), *per, "_nearest.*")
    )


def match_exact_then_nearest(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    position: str,
    value: str,
    limit: int,
    default: str = MISSING_VALUE,
) -> DataFrame:
    """Attach the `value` of the nearest candidate in each left row's block, if its distance is below `limit`.

    `position` must be an integer on both sides. Ties go to the smallest value. Adds `distance` and `match_kind`
    (`exact`, `nearest` or `none`). Unmatched rows get `default` as their value.

    Each candidate is exploded to the few positions within range, so the match runs as an equi-join.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1, which allows exact matches only")
    position_sql = quote(position)
    value_sql = quote(value)
    candidates = (
        right.groupBy(*block, position_sql)
        .agg(F.min(value_sql).alias(value))
        .withColumn("_step", expr(f"explode(sequence({1 - limit}, {limit - 1}))"))
        .selectExpr(
            *block,
            f"{position_sql} + _step AS {position_sql}",
            value_sql,
            "abs(_step) AS distance",
        )
    )
    matched = lookup_or_default(
        left, candidates, [*block, position], ["distance", value], {value: default}
    )
    return route_first_match(
        matched,
        {"exact": "distance = 0", "nearest": "distance > 0"},
        "none",
        name="match_kind",
    )
