"""Reconciliation reports that compare the keys and values of two tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from kinfold.functions.names import ColumnOrName, quote
from kinfold.operators.aggregates import count_by_source
from kinfold.operators.lookups import JoinKeys, lookup_merge, align_join_keys
from kinfold.operators.routing import route_first_match


def match_report(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Reconcile two tables, returning one row per key found in either.

    `<name>_rows` is the key's row count on each side, and `status` is `matched` or `<name>_only`. Keys
    containing a null never match and get the status `null_key`.
    """
    left_count_col, right_count_col = (f"{name}_rows" for name in names)
    counts = count_by_source(
        list(on), {left_count_col: left, right_count_col: align_join_keys(right, on)}
    )
    status_conditions = {
        "null_key": " OR ".join(f"{quote(key)} IS NULL" for key in on),
        f"{names[0]}_only": f"{quote(right_count_col)} = 0",
        f"{names[1]}_only": f"{quote(left_count_col)} = 0",
    }
    return route_first_match(counts, status_conditions, "matched", name="status")


def mismatch_report(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    compare: Mapping[str, str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the left rows that match a right row by key but differ in any pair of compared columns.

    Comparison is null-safe: a null equals only another null. A compared right column whose name
    conflicts with a left column is returned as `<name>_right`.
    """
    renames = {
        r_col: f"{r_col}_right" for r_col in compare.values() if r_col in left.columns
    }
    all_equal = " AND ".join(
        f"{quote(l_col)} <=> {quote(renames.get(r_col, r_col))}"
        for l_col, r_col in compare.items()
    )
    return lookup_merge(left, right.withColumnsRenamed(renames), on, order).filter(
        f"NOT ({all_equal})"
    )
