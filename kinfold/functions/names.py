"""Helpers for raw column names from source files, which may contain literal dots, spaces and backticks."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str
Condition = Column | str


def quote(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert an exact column name to a Column. Columns are returned unchanged."""
    return col(quote(column)) if isinstance(column, str) else column


def as_expression(expression: Condition) -> Column:
    """Parse a SQL string into a Column. Columns are returned unchanged."""
    return expr(expression) if isinstance(expression, str) else expression
