"""Join-based updates. Each function returns the updated target table.

`source` is deduplicated by key, keeping the first row by `order`. Fields missing from either side are ignored.
If `marker` is set, a column of that name flags the rows that matched a source row. The target is shuffled only
if the source is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from kinfold.functions.names import ColumnOrName, quote
from kinfold.operators.columns import align_to_schema
from kinfold.operators.ordering import first_n_per_group
from kinfold.operators.skew import join_small_side


def _update_from_source(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order: Sequence[ColumnOrName],
    marker: str | None,
    keep_unmatched: bool,
) -> DataFrame:
    fields = [
        name
        for name in fields
        if name in source.columns and name in target.columns and name not in keys
    ]
    new_values = struct(*map(quote, fields)).alias("_new")
    lookup = first_n_per_group(source, keys, order).select(
        *map(quote, keys), new_values
    )
    column_exprs = {name: quote(name) for name in target.columns}
    for name in fields:
        column_exprs[name] = (
            f"if(_new IS NULL, {quote(name) if keep_unmatched else 'NULL'}, _new.{quote(name)})"
        )
    if marker:
        column_exprs[marker] = "_new IS NOT NULL"
    joined = join_small_side(target, lookup, keys, "left")
    return joined.selectExpr(
        *[f"{sql} AS {quote(name)}" for name, sql in column_exprs.items()]
    )


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order: Sequence[ColumnOrName],
    marker: str | None = None,
) -> DataFrame:
    """Update `fields` in matched rows with the source values, including nulls. Unmatched rows are unchanged."""
    return _update_from_source(
        target, source, keys, fields, order, marker, keep_unmatched=True
    )


def overwrite_from_lookup(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order: Sequence[ColumnOrName],
    marker: str | None = None,
) -> DataFrame:
    """Overwrite `fields` in every row with the source values, setting them to null in unmatched rows."""
    return _update_from_source(
        target, source, keys, fields, order, marker, keep_unmatched=False
    )


def replace_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    order: Sequence[ColumnOrName],
    marker: str | None = None,
) -> DataFrame:
    """Replace all rows for each matched key with one source row. Columns outside `keys` and `fields` become null.

    Keys that exist only in the source are not inserted.
    """
    source_columns = [name for name in source.columns if name in keys or name in fields]
    lookup = first_n_per_group(source, keys, order).select(*map(quote, source_columns))
    unmatched = join_small_side(target, lookup, keys, "left_anti").select(
        *map(quote, target.columns)
    )
    replacements = join_small_side(
        target.select(*map(quote, keys)), lookup, keys
    ).distinct()
    if marker:
        unmatched = unmatched.withColumn(marker, lit(False))
        replacements = replacements.withColumn(marker, lit(True))
    return append_rows(unmatched, replacements)


def append_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append all source rows to the target by column name, filling columns missing from the source with null."""
    return target.unionByName(align_to_schema(target, source))
