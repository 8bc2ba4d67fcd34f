"""Text functions for labels, codes and templates."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sha2,
    sort_array,
    struct,
    substring,
    translate,
    trim,
    upper,
    when,
)

from kinfold.functions.names import ColumnOrName, as_column

CASE_CONVERTERS = {
    "upper": upper,
    "lower": lower,
    "ascii_upper": lambda text: translate(
        text, string.ascii_lowercase, string.ascii_uppercase
    ),
    "ascii_lower": lambda text: translate(
        text, string.ascii_uppercase, string.ascii_lowercase
    ),
}


def change_case(text: ColumnOrName, mode: str) -> Column:
    """Convert the case of a string. The `ascii_` modes leave non-ASCII letters unchanged, as path matching requires."""
    if mode not in CASE_CONVERTERS:
        raise ValueError(f"mode must be one of {sorted(CASE_CONVERTERS)}, not {mode!r}")
    return CASE_CONVERTERS[mode](as_column(text))


def normalize_label(label: ColumnOrName) -> Column:
    """Lowercase and trim a label, collapsing repeated spaces."""
    return trim(regexp_replace(change_case(label, "lower"), " {2,}", " "))


def is_non_blank(label: ColumnOrName) -> Column:
    """Return whether a label is non-empty after trimming spaces."""
    return trim(as_column(label)) != ""


def word_set(text: ColumnOrName) -> Column:
    """Return the distinct alphanumeric tokens of a string as a sorted array."""
    words = regexp_extract_all(as_column(text), lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(array_distinct(words))


def hash_text(text: ColumnOrName) -> Column:
    """Return the first 128 bits of a string's SHA-256 hash, for use as a compact join or grouping key."""
    return substring(sha2(as_column(text), 256), 1, 32)


def regex_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match. Returns null, not an empty string, if there is no match."""
    text = as_column(text)
    return when(rlike(text, lit(pattern)), regexp_extract(text, pattern, group))


def regex_search(text: ColumnOrName, pattern: str, groups: int = 0) -> Column:
    """Return the first match, ignoring ASCII case, as a struct of `matched`, `text` and the first `groups` captures."""
    text, pattern = as_column(text), f"(?i){pattern}"
    matched = coalesce(rlike(text, lit(pattern)), lit(False))
    captures = array(
        *[regexp_extract(text, pattern, group) for group in range(1, groups + 1)]
    )
    return struct(
        matched.alias("matched"),
        regex_group(text, pattern, 0).alias("text"),
        when(matched, captures.cast("array<string>")).alias("groups"),
    )


def element_or_null(items: ColumnOrName, index: Column | int) -> Column:
    """Return the array element at a zero-based index, or null if the index is out of bounds."""
    return get(as_column(items), index)


def slice_code(
    code: ColumnOrName, fields: dict[str, tuple[int, int]]
) -> dict[str, Column]:
    """Split a code into fixed-width fields for `withColumns`. Bounds are zero-based and inclusive."""
    code = as_column(code)
    return {
        name: substring(code, first + 1, last - first + 1)
        for name, (first, last) in fields.items()
    }


def char_code(text: ColumnOrName) -> Column:
    """Return the code point of the first character, or -1 for an empty string."""
    text = as_column(text)
    return when(text == "", -1).otherwise(F.ascii(text))


def char_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference between the first code points of two strings."""
    return F.abs(char_code(left) - char_code(right))


def fill_template(template: str, **values: Column | str | int) -> Column:
    """Replace each `{name}` in `template` with a Column or constant. Returns null if any substituted value is null."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is not None:
            parts.append(lit(values[name]).cast("string"))
    return concat(*parts)
