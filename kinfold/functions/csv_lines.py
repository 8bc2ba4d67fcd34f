"""Strict parsing of CSV lines whose field count is not known in advance.

`from_csv` requires a fixed schema and silently repairs stray quotes, but malformed lines must be detected here.
All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_size,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from kinfold.functions.names import ColumnOrName, as_column

QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
FIELD = f'(?:"{QUOTED_TEXT}"|[^",]*+)'
VALID_LINE = rf"\A{FIELD}(?:,{FIELD})*+\z"
# Multiline records: the opening line ends inside a quoted field; the closing line starts inside one.
OPENING_LINE = rf'\A(?:{FIELD},)*+"{QUOTED_TEXT}\z'
CLOSING_LINE = rf'\A{QUOTED_TEXT}"(?:,{FIELD})*+\z'
FIELD_AFTER_COMMA = f',"?+((?<="){QUOTED_TEXT}|[^,]*+)"?+'


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields and strip their outer quotes. Call `unescape` on the fields you keep.

    Returns null unless every field either contains no quotes or is fully quoted with its inner quotes doubled.
    """
    line = as_column(line)
    regex_fields = regexp_extract_all(concat(lit(","), line), lit(FIELD_AFTER_COMMA), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(VALID_LINE), regex_fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return replace(field, lit('""'), lit('"'))


def parse_header(line: ColumnOrName) -> Column:
    """Parse a header line into column names, stripping any byte-order mark. Returns null if it is malformed."""
    line = regexp_replace(as_column(line), r"\A\x{FEFF}", "")
    return transform(split_fields(line), unescape)


def position_in_header(header: ColumnOrName, name: Column) -> Column:
    """Return the zero-based index of the last occurrence of `name` in the header, or null if it is absent."""
    header = as_column(header)
    position_from_end = array_position(reverse(header), name)
    return when(position_from_end > 0, array_size(header) - position_from_end).cast(
        "int"
    )
