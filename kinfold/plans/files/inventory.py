"""Archive inventory: file metadata, record file resolution and missing downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from kinfold.functions.paths import file_extension
from kinfold.functions.text import change_case, element_or_null, regex_search
from kinfold.operators.columns import derive_columns
from kinfold.operators.routing import first_match
from kinfold.sources.archive import Archive
from kinfold.sources.listing import (
    RECORD_FOLDERS,
    flag_existing,
    filter_listing,
    locate_record_files,
    build_expected_records,
    with_path_parts,
)

# Matches the file code at the start of a file name. The survey number is capped at 18 digits to fit a bigint.
SURVEY_FILE_NAME_PATTERN = r"\A([0-9]{1,18})\.([A-Za-z0-9_]+)"


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file in the archive, with its folder, name, extension, survey and record."""
    files = derive_columns(
        with_path_parts(filter_listing(Archive(spark, data_dir).file_listing)),
        code=regex_search("file_name", SURVEY_FILE_NAME_PATTERN, groups=2),
        file_code="code.text",
        survey_number=element_or_null(col("code.groups"), 0).cast("bigint"),
        survey_name=change_case(element_or_null(col("code.groups"), 1), "upper"),
        record_name=when(
            col("extension") == "csv", change_case(file_extension("root_name"), "upper")
        ),
    )
    path_columns = ["path", "folder", "file_name", "root_name", "extension"]
    return files.select(
        *path_columns,
        "file_code",
        "survey_number",
        "survey_name",
        "record_name",
        "size_bytes",
        "modified_at"
    )


def resolve_record_files(
    spark: SparkSession,
    data_dir: str,
    records: Sequence[str] = ("REC01", "REC21", "REC41", "REC43", "RECH2", "RECH3"),
    folders: Sequence[str] = RECORD_FOLDERS,
) -> DataFrame:
    """Find the file to read for each downloaded survey and record, or report it as missing or ambiguous."""
    archive = Archive(spark, data_dir)
    return locate_record_files(
        archive.file_listing,
        build_expected_records(archive.downloads, records),
        folders,
    )


def missing_download_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the download log with the file listing, marking each file `present`, `empty`, `missing` or `failed`."""
    archive = Archive(spark, data_dir)
    attempts = archive.downloads.select(
        "survey_id", "file_name", "row_id", "output_path", "fetched_at"
    ).distinct()
    flagged_attempts = flag_existing(
        attempts,
        "output_path",
        archive.file_listing,
        "listed",
        has_content="has_content",
    )
    status_rules = {
        "present": "bool_or(has_content)",
        "empty": "bool_or(listed)",
        "missing": "count(output_path) > 0",
    }
    return flagged_attempts.groupBy("survey_id", "file_name").agg(
        count("*").alias("attempts"),
        first_match(status_rules, "failed").alias("status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
