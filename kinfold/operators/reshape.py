"""Pivot, unpivot and explode operators. Pivot values are passed explicitly to avoid an extra pass over the data."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, posexplode, when
from pyspark.sql.types import StructType

from kinfold.functions.names import quote


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    pattern: str,
    name: str = "name",
    value: str = "value",
) -> DataFrame:
    """Unpivot the columns whose names fully match the regex `pattern`, keeping null values.

    `name` holds the pattern's first capture group if it has one, otherwise the column name.
    """
    matches = [
        match for column in df.columns if (match := re.fullmatch(pattern, column))
    ]
    if not matches:
        raise ValueError(f"No column fits {pattern!r}")
    value_columns = [
        expr(f"{quote(match[0])} AS {quote(match[1 if match.re.groups else 0])}")
        for match in matches
    ]
    return df.unpivot([quote(column) for column in ids], value_columns, name, value)


def pivot_with_provenance(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    value: str,
    provenance: str,
    pivot_values: Sequence[str],
    suffix: str = "_year_used",
) -> DataFrame:
    """Pivot to one row per key, with a value column and a provenance column for each of `pivot_values`.

    Columns are named after the lowercased pivot value, with `suffix` appended for provenance. The input must
    have at most one row per key and pivot value.
    """
    wide = (
        df.groupBy(*keys)
        .pivot(name, list(pivot_values))
        .agg(F.max(value), F.max(provenance))
    )
    return wide.toDF(
        *keys,
        *[
            f"{column.lower()}{col_suffix}"
            for column in pivot_values
            for col_suffix in ("", suffix)
        ],
    )


def pivot_labels(
    spec: DataFrame,
    key: str,
    names: Sequence[str],
    name: str = "var_name",
    label: str = "label",
    order: str = "row_id",
) -> DataFrame:
    """Pivot each variable's first label into `<variable>_label`, with one row per key that has any of `names`."""
    variable, sort_key = col(name), col(order)
    labels = [
        min_by(label, when(variable == var, sort_key)).alias(f"{var.lower()}_label")
        for var in names
    ]
    return spec.filter(variable.isin(*names)).groupBy(key).agg(*labels)


def explode_list(
    df: DataFrame, column: str, index: str | None = None, prefer: str = "element"
) -> DataFrame:
    """Explode an array to one row per element, optionally adding its zero-based position as the column `index`.

    Struct fields are flattened into columns; `prefer` (`element` or `parent`) resolves name conflicts.
    """
    if prefer not in ("element", "parent"):
        raise ValueError(f"prefer must be 'element' or 'parent', not {prefer!r}")
    element_type = df.schema[column].dataType.elementType
    parent = {name: quote(name) for name in df.columns if name != column}
    if isinstance(element_type, StructType):
        element = {name: f"_element.{quote(name)}" for name in element_type.names}
    else:
        element = {column: "_element"}
    projection = {
        **parent,
        **({index: "_index"} if index else {}),
        **element,
        **(parent if prefer == "parent" else {}),
    }
    exploded = df.select("*", posexplode(quote(column)).alias("_index", "_element"))
    return exploded.selectExpr(
        *[f"{source} AS {quote(name)}" for name, source in projection.items()]
    )
