"""Expressions that parse the string cells of survey records into numbers, flags and keys.

Jobs apply these to dozens of columns at once, so the most heavily used are also available as SQL strings:
passing Spark one string to parse is much cheaper than making hundreds of Column calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from kinfold.functions.names import Condition, as_expression, quote

# Placeholders used in extracts for a variable missing from a survey, and for a record with no matching row.
MISSING_VALUE = "N/A"
UNMATCHED_VALUE = "None"

# Sparse map column holding only the cells present in a row's source file, keyed by variable index.
PACKED_CELLS = "_cells"

# A woman's key is her household key followed by a roster line number of this fixed width.
ROSTER_LINE_WIDTH = 3

# Sample weights are stored as integers scaled by this factor.
WEIGHT_SCALE = 1_000_000


def parse_int_sql(cell: str) -> str:
    """Build SQL that parses 1 to 9 digits, optionally space-padded, as an integer. Other values yield null."""
    is_single_digit = f"octet_length({cell}) = 1 AND {cell} >= '0' AND {cell} <= '9'"
    return rf"CASE WHEN ({is_single_digit}) OR {cell} RLIKE r'\A *[0-9]{{1,9}} *\z' THEN CAST({cell} AS INT) END"


def parse_int(name: str) -> Column:
    """Parse the named column as an integer: `1`, ` 1` and `01` yield 1; `?`, `N/A` and `1.0` yield null."""
    return expr(parse_int_sql(quote(name)))


def parse_int_columns(*names: str) -> list[Column]:
    """Parse each named column as `parse_int` does, preserving the column names."""
    return [expr(f"{parse_int_sql(quote(name))} AS {quote(name)}") for name in names]


def is_yes_sql(cell: str, compact: bool = False) -> str:
    """Build SQL that tests whether a cell parses to 1. Single-character cells, the common case, skip the regex.

    `compact` omits that fast path, which halves Spark's generated code. Use it when testing dozens of columns per
    row: the JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is many times slower.
    """
    regex_match = rf"{cell} RLIKE r'\A *0{{0,8}}1 *\z'"
    return (
        regex_match
        if compact
        else f"if(octet_length({cell}) = 1, ascii({cell}) = ascii('1'), {regex_match})"
    )


def has_valid_keys(*names: str) -> Column:
    """Return true unless any key column is null, empty, only spaces or `N/A`. Never returns null."""
    quoted_names = map(quote, names)
    return expr(
        " AND ".join(
            f"{c} IS NOT NULL AND trim({c}) != '' AND {c} != '{MISSING_VALUE}'"
            for c in quoted_names
        )
    )


def drop_last_chars(name: str, num_chars: int) -> Column:
    """Drop the last `num_chars` characters of the named column. Shorter values become empty strings."""
    return expr(f"substring({quote(name)}, 1, length({quote(name)}) - {num_chars})")


def household_key(name: str = "caseid") -> Column:
    """Extract the household key from a woman's key, preserving padding."""
    return drop_last_chars(name, ROSTER_LINE_WIDTH)


def is_true(condition: Condition) -> Column:
    """Coalesce a null condition to false, so that the result and its negation cover every row."""
    return coalesce(as_expression(condition), lit(False))


def as_flag(condition: Condition) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return is_true(condition).cast("int")


def zero_if_tiny(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within `tolerance` of zero with zero to remove floating-point noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clip_to_unit(value: Column) -> Column:
    """Clip `value` to [0, 1], preserving nulls."""
    return when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)
