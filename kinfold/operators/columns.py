"""Select, rename and derive columns, and union DataFrames with different schemas."""

from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from kinfold.functions.names import as_column, as_expression, quote


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ValueError if any column is missing, for operations where Spark would silently ignore it."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise ValueError(f"No such columns: {missing}; there are {df.columns}")


def project(
    df: DataFrame, keep: Sequence[str] = ("*",), drop: Sequence[str] = ()
) -> DataFrame:
    """Select the columns that match a `keep` glob (such as `h32*`) and no `drop` glob, in the order of `keep`."""
    matched = dict.fromkeys(
        name for pattern in keep for name in df.columns if fnmatchcase(name, pattern)
    )
    return df.select(
        *[
            quote(name)
            for name in matched
            if not any(fnmatchcase(name, pattern) for pattern in drop)
        ]
    )


def rename_and_copy(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    copy: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename and copy columns from old-to-new name mappings. Uses a single projection, so names can be swapped."""
    rename, copy = rename or {}, copy or {}
    if not rename and not copy:
        return df
    require_columns(df, [*rename, *copy])
    pairs = [(name, rename.get(name, name)) for name in df.columns] + list(copy.items())
    return df.selectExpr(*[f"{quote(old)} AS {quote(new)}" for old, new in pairs])


def derive_columns(df: DataFrame, **expressions: Column | str) -> DataFrame:
    """Add or replace columns from Columns or SQL strings, in order, so each can reference earlier ones."""
    for name, expression in expressions.items():
        df = df.withColumn(name, as_expression(expression))
    return df


def column_order(keys: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Deduplicate and order `columns`: keys first, in key order, then the rest alphabetically."""
    return [key for key in dict.fromkeys(keys) if key in columns] + sorted(
        set(columns) - set(keys)
    )


def conform_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    absent: str | None = None,
) -> DataFrame:
    """Select `keys` and `columns` in `column_order`, filling any missing column with the string `absent`."""
    existing = set(df.columns)
    names = column_order(keys, [*keys, *columns])
    return df.select(
        *[
            quote(n) if n in existing else lit(absent).cast("string").alias(n)
            for n in names
        ]
    )


def qualified_name(table: str, column: str) -> str:
    """Return a column's table-prefixed name, which disambiguates variables shared by records in a flat extract."""
    return f"{table}_{column}"


def qualify_columns(df: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column with the table name, except those in `keep`."""
    return df.toDF(
        *[name if name in keep else qualified_name(table, name) for name in df.columns]
    )


def union_branches(*branches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), branches
    )


def align_to_schema(target: DataFrame, source: DataFrame) -> DataFrame:
    """Cast `source` to the schema of `target`, filling missing columns with null and dropping extra ones."""
    columns = {
        name: as_column(name) if name in source.columns else lit(None)
        for name in target.columns
    }
    return source.select(
        *[
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in target.schema
        ]
    )
