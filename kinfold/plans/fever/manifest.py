"""Manifest of each survey's input files and case definition for the fever pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, substring_index

from kinfold.functions.cells import MISSING_VALUE
from kinfold.functions.paths import FILE_CODE_PATTERN, ensure_trailing_slash, file_name
from kinfold.functions.text import fill_template, regex_group
from kinfold.operators.lookups import lookup_merge
from kinfold.operators.routing import route_first_match, split_where
from kinfold.plans.fever.symptoms import MAX_AGE
from kinfold.plans.flags.judgements import REVIEWED, filter_sheet_rows
from kinfold.plans.scope import get_file_listing
from kinfold.plans.selection.availability import compute_data_availability
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import write_csv
from kinfold.sources.listing import (
    DICTIONARY,
    DOWNLOADS_FOLDER,
    SPECS_FOLDER,
    join_matching_files,
    filter_listing,
)
from kinfold.workspace import materialize, resolve_output_folder

FEVER_RECORDS = ("REC01", "REC21", "REC43")


def screen_health_files(
    archive: Archive, records_dir: str, availability: DataFrame
) -> DataFrame:
    """List a folder's health record files with their file codes and, if ineligible, a `skipped_for` reason."""
    files = filter_listing(archive.file_listing, "*REC43.csv", records_dir).select(
        col("path").alias("source_path"),
        regex_group(file_name(), rf"\A{FILE_CODE_PATTERN}", 0).alias("file_code"),
    )
    reviewed_codes = (
        filter_sheet_rows(archive.flag_sheets, REVIEWED)
        .select("file_code", "sheet")
        .distinct()
    )
    availability = availability.select("file_code", "survey_id", "has_fever_data")
    files = files.withColumn("folder", lit(ensure_trailing_slash(records_dir))).join(
        reviewed_codes, "file_code", "left"
    )
    enriched_files = lookup_merge(
        files, availability, ["file_code"], ["survey_id"], how="left"
    )
    skip_conditions = {
        "no_file_code": "file_code IS NULL",
        "not_reviewed": "sheet IS NULL",
        "not_profiled": "survey_id IS NULL",
    }
    return route_first_match(enriched_files, skip_conditions, name="skipped_for")


def build_manifest_rows(
    eligible_files: DataFrame,
    listing: DataFrame,
    specs_dir: str = SPECS_FOLDER,
    downloads_dir: str = DOWNLOADS_FOLDER,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Build the manifest rows for the files that passed screening."""
    file_code = col("file_code")
    gps_dir = fill_template(
        "{folder}{number}",
        folder=ensure_trailing_slash(downloads_dir),
        number=substring_index(file_code, ".", 1),
    )
    files_with_gps = join_matching_files(
        eligible_files.withColumn("gps", gps_dir),
        "gps",
        "*.shp",
        listing,
        "shapefile",
        first_only=True,
    )

    def build_input_path(folder: Column | str, suffix: str) -> Column:
        return fill_template(
            "{folder}{code}.{ending}", folder=folder, code=file_code, ending=suffix
        )

    return files_with_gps.select(
        "source_path",
        "file_code",
        expr("1 - has_fever_data AS use_ari"),
        coalesce("shapefile", lit(MISSING_VALUE)).alias("shapefile"),
        *[
            build_input_path(col("folder"), f"{record}.CSV").alias(
                f"{record.lower()}_path"
            )
            for record in FEVER_RECORDS
        ],
        build_input_path(ensure_trailing_slash(specs_dir), f"{DICTIONARY}.csv").alias(
            "spec_path"
        ),
        lit(max_age).alias("max_age"),
    )


def fever_input_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    records_dir: str = "/data/tables/",
    specs_dir: str = SPECS_FOLDER,
    downloads_dir: str = DOWNLOADS_FOLDER,
    max_age: int = MAX_AGE,
    listing_root: str | None = None,
) -> DataFrame:
    """List the record files, data dictionary, GPS file and case definition of each reviewed survey.

    `records_dir`, `specs_dir` and `downloads_dir` are paths in the archive's file listing, or under
    `listing_root` on disk. Writes skipped files to the `fever_surveys_not_run` CSV report.
    """
    archive = Archive(spark, data_dir)
    archive = archive.with_tables(file_listing=get_file_listing(archive, listing_root))
    screened_files = materialize(
        screen_health_files(archive, records_dir, compute_data_availability(archive))
    )
    eligible_files, skipped_files = split_where(screened_files, "skipped_for IS NULL")
    report_path = f"{resolve_output_folder(spark, output_dir)}/fever_surveys_not_run"
    write_csv(skipped_files, report_path, ["source_path", "file_code", "skipped_for"])
    return build_manifest_rows(
        eligible_files, archive.file_listing, specs_dir, downloads_dir, max_age
    )
