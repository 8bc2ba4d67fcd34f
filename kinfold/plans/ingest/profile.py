"""Data quality profiling of raw record files: malformed lines, header drift and missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode, posexplode_outer

from kinfold.functions.cells import MISSING_VALUE, parse_int
from kinfold.operators.aggregates import summarize_data_presence
from kinfold.operators.columns import derive_columns
from kinfold.sources.archive import Archive
from kinfold.sources.listing import RECORD_FOLDERS
from kinfold.sources.record_lines import (
    REJECT_COLUMNS,
    bind_columns,
    get_bound_field,
    validate_lines,
    chosen_files,
    parse_file_headers,
    good_lines,
    prefilter_lines,
)
from kinfold.sources.tables import save_table
from kinfold.workspace import materialize, resolve_output_folder

RECORD_FILE_KEY = ["survey_id", "record_name"]

OPTIONAL_VARIABLES = {
    "RECH2": ["HV227", "HV270"],
    "RECH3": ["HV270", "SH02"],
    "REC11": ["V157"],
    "REC41": ["M19"],
    "RECML": ["ML0"],
}


def record_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every raw line against its file's header, and write rejects with a reason to `line_quarantine`."""
    lines = Archive(spark, data_dir).record_lines
    rejected = validate_lines(
        lines, parse_file_headers(lines).drop("record_name")
    ).filter("reason IS NOT NULL")
    return save_table(
        rejected.select(*REJECT_COLUMNS),
        f"{resolve_output_folder(spark, output_dir)}/line_quarantine",
    )


def header_drift_report(
    spark: SparkSession, data_dir: str, folders: Sequence[str] = RECORD_FOLDERS
) -> DataFrame:
    """Compare each record file's header with its dictionary, and report missing, extra and reordered columns."""
    archive = Archive(spark, data_dir)
    expected_headers = (
        archive.record_spec.groupBy(*RECORD_FILE_KEY, "var_name")
        .agg(F.min("row_id").alias("row_id"))
        .groupBy(*RECORD_FILE_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(row_id, var_name))).var_name AS declared"
            )
        )
    )
    files = chosen_files(archive.record_lines, folders=folders).filter(
        "header IS NOT NULL"
    )
    # A duplicate column name is read from its last position, so keep the last occurrence when deduplicating.
    comparison = derive_columns(
        files.join(expected_headers, RECORD_FILE_KEY, "left"),
        declared="coalesce(declared, array())",
        found="reverse(array_distinct(reverse(header)))",
    )
    return comparison.selectExpr(
        *RECORD_FILE_KEY,
        "path",
        "sort_array(array_except(declared, found)) AS missing_names",
        "sort_array(array_except(found, declared)) AS extra_names",
        "array_intersect(declared, found) != array_intersect(found, declared) AS reordered",
    )


def tables_with_data(
    spark: SparkSession,
    data_dir: str,
    variables: Mapping[str, Sequence[str]] = OPTIONAL_VARIABLES,
    folders: Sequence[str] = RECORD_FOLDERS,
) -> DataFrame:
    """Flag the survey files that have data for any requested variable, so that an extract can skip the rest.

    A blank value counts as data; a variable that is missing from the header, or is `N/A` in every row, does not.
    """
    lines = prefilter_lines(Archive(spark, data_dir).record_lines, list(variables))
    files = materialize(chosen_files(lines, list(variables), folders))
    field_exprs = {
        f"cell_{i}": get_bound_field(i, MISSING_VALUE)
        for i in range(max(len(names) for names in variables.values()))
    }
    responses = good_lines(lines, bind_columns(files, variables)).withColumns(
        field_exprs
    )
    data_presence = summarize_data_presence(
        responses, RECORD_FILE_KEY, list(field_exprs)
    )
    return files.join(data_presence, RECORD_FILE_KEY, "left").selectExpr(
        *RECORD_FILE_KEY,
        "coalesce(rows, 0) AS good_lines",
        "has_data IS TRUE AS has_data",
    )


def variable_fill_profile(
    spark: SparkSession, data_dir: str, folders: Sequence[str] = RECORD_FOLDERS
) -> DataFrame:
    """Profile the completeness of every column in every record file, to show which questions were answered."""
    lines = Archive(spark, data_dir).record_lines
    files = materialize(chosen_files(lines, folders=folders))
    columns = (
        files.select(
            *RECORD_FILE_KEY, posexplode("header").alias("position", "var_name")
        )
        .groupBy(*RECORD_FILE_KEY, "var_name")
        .agg(F.max("position").alias("position"))
    )
    # Valid lines always have a field. `posexplode_outer` avoids a non-empty check that would split each line again.
    field_stats = (
        good_lines(lines, files)
        .select(*RECORD_FILE_KEY, posexplode_outer("fields").alias("position", "field"))
        .withColumn("number", parse_int("field"))
        .groupBy(*RECORD_FILE_KEY, "position")
        .agg(
            count("*").alias("lines"),
            expr("count_if(trim(field) = '') AS blank"),
            count("number").alias("numbers"),
            expr("count_if(number = 1) AS ones"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )
    profile = columns.join(field_stats, [*RECORD_FILE_KEY, "position"], "left").fillna(
        0, ["lines", "blank", "numbers", "ones"]
    )
    count_exprs = [
        "lines",
        "blank",
        "numbers",
        "lines - blank - numbers AS other",
        "ones",
    ]
    return profile.selectExpr(
        *RECORD_FILE_KEY, "var_name", *count_exprs, "min_number", "max_number"
    )
