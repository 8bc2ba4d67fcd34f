"""Parse records from the raw lines of CSV files whose headers vary by survey.

`lines` is a DataFrame of `survey_id`, `path`, `line_no` and `line`. Headers are reduced to a small table of
field positions per file and joined to the lines, so one scan handles any number of layouts and no file has
to fit in one task. A line is valid if it is well-formed CSV with as many fields as its file's header.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from kinfold.functions.cells import PACKED_CELLS
from kinfold.functions.csv_lines import (
    parse_header,
    position_in_header,
    split_fields,
    unescape,
)
from kinfold.functions.paths import ensure_trailing_slash, extract_record_type
from kinfold.operators.routing import route_first_match
from kinfold.operators.skew import repartition_for_tasks, join_growing_side, task_count
from kinfold.sources.listing import RECORD_FOLDERS, choose_by_folder_priority
from kinfold.sources.tables import save_table

FILE_KEY = ["survey_id", "path"]
HEADER_LINE = 1
# Number of consecutive lines of a file kept together when repartitioning.
RUN_LINES = 4096

# Rejection reasons and their conditions. The first match is reported.
REJECT_REASONS = {
    "no_header": "expected_fields IS NULL",
    "bad_quotes": "found_fields = 0",
    "too_few_fields": "found_fields < expected_fields",
    "too_many_fields": "found_fields > expected_fields",
}
REJECT_COLUMNS = [
    "survey_id",
    "path",
    "line_no",
    "line",
    "reason",
    "expected_fields",
    "found_fields",
]
REJECT_SCHEMA = "survey_id bigint, path string, line_no bigint, line string, reason string, expected_fields int, found_fields int"


def prefilter_lines(lines: DataFrame, records: Sequence[str]) -> DataFrame:
    """Keep lines that may belong to `records`, using a predicate that can be pushed down to skip Parquet row groups."""
    path = F.col("path")
    return lines.filter(
        reduce(operator.or_, [path.contains(f".{record}.") for record in records])
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `record_name` and `header` array, which is null if missing or invalid."""
    candidates = lines.selectExpr(
        *FILE_KEY, f"if(line_no = {HEADER_LINE}, line, NULL) AS line"
    ).distinct()
    # With a plain `max`, Spark would optimize away the `distinct` and sort every line instead of two rows per file.
    header_agg = max_by(struct("line", "path"), struct("line"))
    # Take the path from the aggregate, or Spark would push later file name filters down to every line.
    files = (
        candidates.groupBy(*FILE_KEY)
        .agg(header_agg.alias("file"))
        .select("survey_id", "file.*")
    )
    return files.select(
        *FILE_KEY,
        extract_record_type().alias("record_name"),
        parse_header("line").alias("header"),
    )


def choose_record_files(
    lines: DataFrame,
    records: Sequence[str] | None = None,
    folders: Sequence[str] = RECORD_FOLDERS,
) -> DataFrame:
    """Return `hits` in the first matching folder per survey and record type, plus `path` and `header` if unique."""
    files = parse_file_headers(
        lines if records is None else prefilter_lines(lines, records)
    )
    record = F.col("record_name")
    files = files.filter(
        record.isNotNull() if records is None else record.isin(*records)
    )
    predicates = [
        F.col("path").startswith(ensure_trailing_slash(folder)) for folder in folders
    ]
    return choose_by_folder_priority(files, ["survey_id", "record_name"], predicates)


def chosen_files(
    lines: DataFrame,
    records: Sequence[str] | None = None,
    folders: Sequence[str] = RECORD_FOLDERS,
) -> DataFrame:
    """Return the file to read for each survey and record type, excluding ambiguous matches."""
    return choose_record_files(lines, records, folders).filter("hits = 1").drop("hits")


def bind_columns(
    files: DataFrame, variables: Sequence[str] | Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add the header `positions` of `variables`, given as one list for all files or one list per record type."""
    if isinstance(variables, Mapping):
        name_arrays = array(*[lit(list(names)) for names in variables.values()])
        requested = try_element_at(
            map_from_arrays(lit(list(variables)), name_arrays), "record_name"
        )
    else:
        requested = lit(list(variables)).cast("array<string>")
    return files.withColumn(
        "positions",
        transform(requested, lambda name: position_in_header("header", name)),
    )


def _normalise_field(
    field: Column, absent: str | None, blank: str | None = ""
) -> Column:
    value = coalesce(unescape(field), lit(absent))
    return value if blank == "" else when(field == "", lit(blank)).otherwise(value)


def get_bound_field(
    index: int, absent: str | None = None, blank: str | None = ""
) -> Column:
    """Return the field for the variable bound at `index`, or `absent` if not in the header, or `blank` if empty."""
    return _normalise_field(
        expr(f"get(fields, get(positions, {index}))"), absent, blank
    )


def _join_file_metadata(lines: DataFrame, files: DataFrame) -> DataFrame:
    layouts = files.withColumn("expected_fields", array_size("header")).drop("header")
    # Split lines after the join, which may shuffle them. Wrapping the split in a generator stops Spark from
    # re-evaluating it for each downstream predicate. Malformed lines get an empty array.
    fields = explode(array(coalesce(split_fields("line"), array())))
    parsed = join_growing_side(lines, layouts, FILE_KEY).withColumn("fields", fields)
    return parsed.withColumn("found_fields", array_size("fields"))


def good_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the valid data lines of `files`, with their `fields` and all columns of `files` except `header`."""
    return _join_file_metadata(lines, files).filter(
        f"line_no != {HEADER_LINE} AND found_fields = expected_fields"
    )


def validate_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return all lines of `files` except valid headers, with a rejection `reason` that is null for valid lines."""
    data_lines = _join_file_metadata(lines, files).filter(
        f"line_no != {HEADER_LINE} OR expected_fields IS NULL"
    )
    validated = route_first_match(data_lines, REJECT_REASONS, name="reason")
    return validated.withColumn(
        "found_fields",
        expr("if(expected_fields IS NULL, NULL, nullif(found_fields, 0))"),
    )


def read_records(
    lines: DataFrame,
    files: DataFrame,
    variables: Sequence[str],
    absent: str | None = None,
    blank: str | None = None,
) -> DataFrame:
    """Parse the valid lines of `files` into rows with a lower-case column per variable, matched by header name.

    Each row inherits the other columns of its row in `files`. Variables take precedence on name collisions.
    """
    variable_cols = {
        name.lower(): get_bound_field(index, absent, blank)
        for index, name in enumerate(variables)
    }
    inherited_cols = [
        name for name in files.columns if name != "header" and name not in variable_cols
    ]
    valid_lines = good_lines(lines, bind_columns(files, variables))
    return valid_lines.select(
        *inherited_cols,
        "line_no",
        *[col.alias(name) for name, col in variable_cols.items()],
    )


def read_referenced_files(
    df: DataFrame, path_col: str, lines: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Read the file referenced by each row's `path_col`, adding that row's columns to every record."""
    headers = parse_file_headers(lines).drop("record_name")
    references = df.withColumn("path", F.col(path_col)).drop("survey_id", "header")
    return read_records(lines, headers.join(references, "path"), variables)


def stage_records(
    lines: DataFrame,
    files: DataFrame,
    variables: Mapping[str, Sequence[str]],
    path: str,
    absent: str | None = None,
    packed_records: Sequence[str] = (),
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Parse several record types in one pass and return a DataFrame per type, plus the rejected lines.

    The requested fields are staged at `path`, partitioned by record type, so no line is parsed twice. They are
    stored as a single map of the fields present in the file, which keeps both the rows and the parsing code small
    for any number of variables. Record types in `packed_records` also include that map as `PACKED_CELLS`.
    """
    entries_sql = "filter(transform(positions, (place, slot) -> struct(slot, place)), pair -> pair.place IS NOT NULL)"
    layouts = bind_columns(files, variables).withColumn(
        "positions", map_from_entries(expr(entries_sql))
    )
    validated = validate_lines(prefilter_lines(lines, list(variables)), layouts)
    reject_cols_sql = ", ".join(
        name for name in REJECT_COLUMNS if name not in ("survey_id", "line_no")
    )
    parsed = validated.select(
        expr("if(reason IS NULL, concat('record-', record_name), 'rejected') AS part"),
        "survey_id",
        "line_no",
        transform_values(
            "positions", lambda _, position: unescape(get("fields", position))
        ).alias(PACKED_CELLS),
        expr(f"if(reason IS NULL, NULL, struct({reject_cols_sql})) AS reject"),
    )
    # A task writing to multiple partitions sorts all its rows, so avoid giving it a whole input split of short lines.
    shuffle_keys = ["part", "survey_id", expr(f"line_no DIV {RUN_LINES}")]
    staged = save_table(
        repartition_for_tasks(parsed, task_count(lines), shuffle_keys),
        path,
        partition_by=["part"],
    )

    def select_record_rows(record: str) -> DataFrame:
        columns = [
            coalesce(expr(f"{PACKED_CELLS}[{index}]"), lit(absent)).alias(name.lower())
            for index, name in enumerate(variables[record])
        ]
        if record in packed_records:
            columns.append(PACKED_CELLS)
        return staged.filter(F.col("part") == f"record-{record}").select(
            "survey_id", "line_no", *columns
        )

    rejected = (
        staged.filter("part = 'rejected'")
        .select("survey_id", "line_no", "reject.*")
        .select(*REJECT_COLUMNS)
    )
    return {record: select_record_rows(record) for record in variables}, rejected
