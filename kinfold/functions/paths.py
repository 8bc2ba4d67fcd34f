"""Helpers for parsing archive paths and the file codes (`<survey number>.<survey name>`) they contain."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    substring_index,
    when,
)

from kinfold.functions.names import ColumnOrName, as_column
from kinfold.functions.text import regex_group

FILE_CODE_PATTERN = r"([0-9]+)\.([A-Za-z0-9_]+)"


def ensure_trailing_slash(directory: str) -> str:
    """Return the directory path with exactly one trailing slash."""
    return directory.rstrip("/") + "/"


def literal_pattern(text: str) -> str:
    """Escape `text` so that a regex matches it literally."""
    return "".join(c if c.isalnum() or not c.isascii() else "\\" + c for c in text)


def glob_to_regex(glob: str) -> str:
    """Convert a glob to a regex. `*` and `?` do not match path separators."""
    first, *rest = [
        "[^/]".join(map(literal_pattern, part.split("?"))) for part in glob.split("*")
    ]
    # Every `*` but the last matches lazily inside an atomic group to avoid catastrophic backtracking on long names.
    return (
        first
        + "".join(f"(?>[^/]*?{part})" for part in rest[:-1])
        + "".join(f"[^/]*{last}" for last in rest[-1:])
    )


def matches_glob(text: ColumnOrName, glob: str) -> Column:
    """Return whether the whole string matches a glob, ignoring ASCII case because archives mix `.csv` and `.CSV`."""
    return rlike(as_column(text), lit(rf"(?i)\A{glob_to_regex(glob)}\z"))


def strip_file_scheme(uri: Column) -> Column:
    """Strip the `file:` scheme that Spark adds to local paths."""
    return regexp_replace(uri, r"\Afile:/+", "/")


def file_name(path: ColumnOrName = "path") -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(as_column(path), "/", -1)


def parent_folder(path: ColumnOrName = "path") -> Column:
    """Return the path up to and including the last slash, or an empty string if there is no slash."""
    return regexp_extract(as_column(path), r"(?s)\A(.*/)", 1)


def file_extension(name: ColumnOrName) -> Column:
    """Return the extension after the last dot, or null if there is no dot."""
    name = as_column(name)
    return when(name.contains("."), substring_index(name, ".", -1))


def root_name(name: ColumnOrName) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(as_column(name), r"\.[^.]*\z", "")


def extract_record_type(path: ColumnOrName = "path") -> Column:
    """Extract the record type from between the last two dots of a CSV file path."""
    return regex_group(path, r"\.([^.]*)\.(?i:csv)\z")


def survey_number(name: ColumnOrName) -> Column:
    """Return the leading survey number of a file code or file name, or null if there is none."""
    return regex_group(name, r"\A([0-9]{1,18})\.").cast("bigint")


def survey_name(file_code: ColumnOrName = "file_code") -> Column:
    """Strip the leading survey number from a file code, giving the format used in older sheets."""
    return regexp_replace(as_column(file_code), r"\A[0-9]+\.", "")
