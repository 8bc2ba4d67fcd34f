"""Parsers for fieldwork periods such as `2000`, `2008-09` or `2008-2009`."""

from pyspark.sql import Column
from pyspark.sql.functions import length, pmod, struct, substring_index, when

from kinfold.functions.names import ColumnOrName, as_column
from kinfold.functions.text import regex_group


def parse_year_range(period: ColumnOrName) -> Column:
    """Parse a period into a struct of `year_from` and `year_to`, both null for invalid input.

    A two-digit end year resolves to the first year on or after the start year that ends in those digits.
    """
    text = regex_group(period, r"\A *([0-9]{4}(?:-[0-9]{2}|-[0-9]{4})?) *\z")
    start = substring_index(text, "-", 1).cast("int")
    end = substring_index(text, "-", -1).cast("int")
    is_abbreviated = length(text) == len("2008-09")
    year_to = when(is_abbreviated, start + pmod(end - start, 100)).otherwise(end)
    return struct(start.alias("year_from"), year_to.alias("year_to"))


def parse_start_year(period: ColumnOrName) -> Column:
    """Parse the leading number of a period, ignoring any suffix. Returns null if there is no leading number."""
    return regex_group(as_column(period), r"\A([0-9]{1,9})(?![0-9])").cast("int")
