"""Lookup joins that attach at most one row, or one array, to each left row and so never fan out.

`on` lists the join keys shared by both sides, or maps left names to right names. Null keys never
match. The right side is reduced to one row per key before the join. A large left side is also checked for
hot keys; if it is expensive to compute, pass a cheaper DataFrame with the same key distribution as `like`.
"""

from collections.abc import Callable, Mapping, Sequence
from heapq import nlargest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    get,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from kinfold.functions.names import ColumnOrName, Condition, as_column, quote
from kinfold.operators.columns import rename_and_copy, union_branches
from kinfold.operators.ordering import distinct_by
from kinfold.operators.routing import first_match
from kinfold.operators.skew import (
    with_join_hint,
    is_large,
    join_skewed,
    join_small_side,
)

JoinKeys = Sequence[str] | Mapping[str, str]

# Maximum number of IN-list values and of range predicates in a pushdown filter. With many more ranges, the
# filter's generated code becomes too large for the JVM to compile.
LISTED_VALUES, LISTED_RANGES = 20_000, 12
# Largest IN list worth pushing down to a table that may not be sorted by the filter column.
MAX_PRUNING_VALUES = 1000


def align_join_keys(right: DataFrame, on: JoinKeys) -> DataFrame:
    """Rename the right side's join keys to match the left side."""
    renames = (
        {r_key: l_key for l_key, r_key in on.items() if l_key != r_key}
        if isinstance(on, Mapping)
        else {}
    )
    if not renames:
        return right
    return rename_and_copy(right.drop(*(set(renames.values()) - set(renames))), renames)


def _conflicting_columns(
    left: DataFrame, right: DataFrame, on: JoinKeys, prefer: str
) -> list[str]:
    if prefer not in ("left", "right"):
        raise ValueError(f"prefer must be 'left' or 'right', not {prefer!r}")
    return [name for name in right.columns if name in left.columns and name not in on]


def _join_lookup(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str,
    prefer: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    conflicts = _conflicting_columns(left, right, on, prefer)
    output_columns = dict.fromkeys([*left.columns, *right.columns])
    if prefer == "left":
        right = right.drop(*conflicts)
    else:
        left = left.drop(*conflicts)
    return join_skewed(left, right, list(on), how, like).select(
        *map(quote, output_columns)
    )


def lookup_merge(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    order: Sequence[ColumnOrName],
    prefer: str = "left",
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to the first right row per key, by `order`. Unmatched rows are dropped unless `how` is "left".

    If a column exists on both sides, it is taken from the side named by `prefer`.
    """
    return _join_lookup(
        left,
        distinct_by(align_join_keys(right, on), list(on), order),
        on,
        how,
        prefer,
        like,
    )


def lookup_or_default(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    order: Sequence[ColumnOrName],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Left join with `lookup_merge` and fill unmatched rows with `defaults`. Nulls in matched rows are preserved."""
    merged = lookup_merge(
        left, right.withColumn("_found", lit(True)), on, order, how="left"
    )
    filled = {
        name: when(col("_found"), as_column(name)).otherwise(value)
        for name, value in defaults.items()
    }
    return merged.withColumns(filled).drop("_found")


def merge_accumulate(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    on: JoinKeys,
    order: str,
    prefer: str = "left",
    count: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Merge sparse right rows into each left row, taking the first non-null value of each column by `order`.

    Unmatched rows are dropped. If both sides have a value, the `prefer` side takes precedence. `count` names
    an output column for the number of distinct `order` values merged.
    """
    sparse = union_branches(*[align_join_keys(right, on) for right in right_dfs])
    value_columns = [
        quote(name) for name in sparse.columns if name not in on and name != order
    ]
    agg_exprs = [
        expr(f"min_by({v}, if({v} IS NULL, NULL, {quote(order)})) AS {v}")
        for v in value_columns
    ]
    if count:
        agg_exprs.insert(0, count_distinct(quote(order)).alias(count))
    aggregated = sparse.groupBy(*map(quote, on)).agg(*agg_exprs)
    right_aliases = {
        name: f"_right_{name}"
        for name in _conflicting_columns(left, aggregated, on, prefer)
    }
    merged = _join_lookup(
        left, rename_and_copy(aggregated, right_aliases), on, "inner", like=like
    )
    precedence = {
        name: (name, alias) if prefer == "left" else (alias, name)
        for name, alias in right_aliases.items()
    }
    coalesced = {name: coalesce(*map(quote, pair)) for name, pair in precedence.items()}
    return merged.withColumns(coalesced).drop(*right_aliases.values())


def merge_collect(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    name: str,
    order: Sequence[ColumnOrName] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Attach all matching right rows as an array of structs, sorted ascending by `order`; empty if none match.

    Each array is held in a single row, so use this only for keys with few rows, such as births per mother.
    Keys missing from the left side are filtered out before the arrays are built.
    """
    right = join_skewed(
        align_join_keys(right, on),
        left.select(*map(quote, on)),
        list(on),
        "left_semi",
        like,
    )
    item = struct(
        *[quote(column) for column in right.columns if column not in on]
    ).alias("item")
    entry = struct(
        *[as_column(key).alias(f"key_{i}") for i, key in enumerate(order)], item
    )
    collected = right.groupBy(*map(quote, on)).agg(
        sort_array(collect_list(entry))["item"].alias(name)
    )
    merged = left.join(with_join_hint(collected), list(on), "left")
    return merged.select(
        *map(quote, left.columns), coalesce(quote(name), array()).alias(name)
    )


def build_pushdown_filter(keys_df: DataFrame, column: str) -> str:
    """Build a SQL predicate for Parquet pushdown that matches every value of an integer column in `keys_df`.

    Ranges, split at the widest gaps, skip files and pages by min/max statistics, and the IN list skips row groups
    by dictionary filtering. If there are too many values to list, low bits are dropped until few enough remain.
    """
    name = quote(column)
    for shift in range(0, 64, 4):
        rows = (
            keys_df.selectExpr(f"shiftright(bigint({name}), {shift})")
            .dropna()
            .distinct()
            .take(LISTED_VALUES + 1)
        )
        if len(rows) <= LISTED_VALUES:
            break
    values = sorted(value for (value,) in rows)
    if not values:
        return "false"
    gaps = {
        i: values[i] - values[i - 1]
        for i in range(1, len(values))
        if values[i] - values[i - 1] > 1
    }
    split_indices = sorted(nlargest(LISTED_RANGES - 1, gaps, key=gaps.get))
    ranges = " OR ".join(
        f"{name} >= {values[start] << shift}L AND {name} <= {(values[end - 1] + 1 << shift) - 1}L"
        for start, end in zip([0, *split_indices], [*split_indices, len(values)])
    )
    if shift or len(split_indices) == len(gaps):
        return f"({ranges})"
    return f"({name} IN ({', '.join(f'{value}L' for value in values)}) AND ({ranges}))"


def prune_scan(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Prune a large scan with an IN filter before joining it to `keys_df` on an integer column.

    Only applied when there are few distinct keys. A long list would prune little and add a cost to every row.
    """
    if not is_large(df) or not isinstance(
        keys_df.schema[column].dataType, IntegralType
    ):
        return df
    values = (
        keys_df.select(quote(column)).dropna().distinct().take(MAX_PRUNING_VALUES + 1)
    )
    if len(values) > MAX_PRUNING_VALUES:
        return df
    return df.filter(
        f"{quote(column)} IN ({', '.join(str(value) for (value,) in values) or 'NULL'})"
    )


def semi_filter(
    left: DataFrame, right: DataFrame, on: JoinKeys, keep_matched: bool = True
) -> DataFrame:
    """Semi join `left` to a much smaller table, or anti join if `keep_matched` is False."""
    keys = distinct_by(align_join_keys(right, on), list(on))
    if keep_matched:
        filtered = join_small_side(
            prune_scan(left, keys, keys.columns[0]), keys, list(on), "left_semi"
        )
    else:
        filtered = join_small_side(left, keys, list(on), "left_anti")
    return filtered.select(*map(quote, left.columns))


def tier_by_existence(
    dimension: DataFrame,
    facts: DataFrame,
    on: JoinKeys,
    tiers: Mapping[str, Condition],
    default: str,
    name: str = "tier",
) -> DataFrame:
    """Label each dimension row with the first tier that has a matching fact, or with `default` if none does."""
    tier_index = first_match(dict(enumerate(tiers.values())))
    best_tiers = (
        align_join_keys(facts, on)
        .groupBy(*map(quote, on))
        .agg(F.min(tier_index).alias("_tier"))
    )
    label = coalesce(get(lit(list(tiers)), "_tier"), lit(default))
    return (
        _join_lookup(dimension, best_tiers, on, "left")
        .withColumn(name, label)
        .drop("_tier")
    )


def carry_forward(
    new: DataFrame,
    old: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    order: str,
    fallback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Copy `columns`, including nulls, from the first matching row in a previous version of the table.

    `fallback` adds columns of inferred values, which are set to null in rows that matched the previous version.
    """
    previous = old.select(
        *on, *columns, as_column(order).alias("_order"), lit(True).alias("_carried")
    )
    merged = lookup_merge(new, previous, on, ["_order"], prefer="right", how="left")
    with_fallback = fallback(merged)
    fallback_columns = [
        name for name in with_fallback.columns if name not in merged.columns
    ]
    is_unmatched = col("_carried").isNull()
    fallback_exprs = {
        name: when(is_unmatched, as_column(name)) for name in fallback_columns
    }
    return with_fallback.withColumns(fallback_exprs).drop("_order", "_carried")
