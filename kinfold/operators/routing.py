"""Route, filter and classify rows using conditions, value mappings and keyword rules."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    endswith,
    get,
    lit,
    lower,
    startswith,
    when,
)

from kinfold.functions.cells import is_true
from kinfold.functions.names import ColumnOrName, Condition, as_column, as_expression
from kinfold.operators.columns import derive_columns


def split_where(df: DataFrame, condition: Condition) -> tuple[DataFrame, DataFrame]:
    """Split `df` into matching and non-matching rows. A null condition counts as false, so no row is lost."""
    is_match = is_true(condition)
    return df.filter(is_match), df.filter(~is_match)


def first_match(routes: Mapping[object, Condition], default: object = None) -> Column:
    """Build a CASE expression that returns the first route whose condition is true, or `default`."""
    case_expr = when(lit(False), None)
    for route, condition in routes.items():
        case_expr = case_expr.when(as_expression(condition), route)
    return case_expr.otherwise(default)


def route_first_match(
    df: DataFrame,
    routes: Mapping[str, Condition],
    default: str | None = None,
    name: str = "route",
) -> DataFrame:
    """Label each row with the first route whose condition it satisfies."""
    return df.withColumn(name, first_match(routes, default))


def drop_blank_values(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Drop rows where `column` is null or an empty string."""
    return df.filter(as_column(column).cast("string") != "")


def map_values(
    df: DataFrame,
    column: str,
    mapping: Mapping,
    default: object = "",
    name: str | None = None,
) -> DataFrame:
    """Recode a column using `mapping`, in place or into column `name`. Null and unmapped values get `default`."""
    codes = lit(list(mapping))
    values = lit([default, *mapping.values()])
    index = coalesce(array_position(codes, as_column(column)), lit(0)).cast("int")
    return df.withColumn(name or column, get(values, index))


@dataclass(frozen=True)
class KeywordRule:
    """A rule that assigns `labels` to text matching any of its keywords.

    Keywords are matched literally against the lowercased text, except `ends_with_exactly`, which is case-sensitive.
    """

    labels: Mapping[str, str]
    contains: Sequence[str] = ()
    starts_with: Sequence[str] = ()
    ends_with: Sequence[str] = ()
    ends_with_exactly: Sequence[str] = ()

    def fits(self, text: Column, lower_text: Column) -> Column:
        """Return whether any keyword matches, given the original text and its lowercased form."""
        conditions = [
            *[F.contains(lower_text, lit(keyword)) for keyword in self.contains],
            *[startswith(lower_text, lit(keyword)) for keyword in self.starts_with],
            *[endswith(lower_text, lit(keyword)) for keyword in self.ends_with],
            *[endswith(text, lit(keyword)) for keyword in self.ends_with_exactly],
        ]
        return reduce(operator.or_, conditions, lit(False))


def classify_by_keywords(
    df: DataFrame, column: str, rules: Sequence[KeywordRule], default: Mapping[str, str]
) -> DataFrame:
    """Add label columns from the first rule that matches the text, falling back to `default`."""
    text = as_column(column)
    lower_text = col("_lowered")
    rule_index = first_match(
        {i: rule.fits(text, lower_text) for i, rule in enumerate(rules)}, len(rules)
    )
    label_sets = [*[rule.labels for rule in rules], default]
    label_columns = {
        name: get(lit([labels[name] for labels in label_sets]), "_rule")
        for name in default
    }
    return derive_columns(
        df, _lowered=lower(text), _rule=rule_index, **label_columns
    ).drop("_lowered", "_rule")
