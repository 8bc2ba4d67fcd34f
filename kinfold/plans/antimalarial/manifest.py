"""Input manifests for the antimalarial jobs, whose files are named by a six-character survey code.

A code consists of a country (2 characters), a file type (2), a phase and a version. GPS files are released on
their own schedule, so a survey may have to fall back to the nearest version within the same phase.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, col, explode, left, length, lit, when

from kinfold.functions.paths import ensure_trailing_slash, file_name, root_name
from kinfold.functions.text import (
    change_case,
    char_code,
    fill_template,
    regex_group,
    slice_code,
)
from kinfold.operators.nearest import match_exact_then_nearest
from kinfold.plans.fever.symptoms import MAX_AGE
from kinfold.plans.scope import get_file_listing
from kinfold.plans.selection.availability import get_file_codes
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import write_csv
from kinfold.sources.listing import (
    DICTIONARY,
    SPECS_FOLDER,
    flag_existing,
    filter_listing,
)
from kinfold.workspace import materialize, resolve_output_folder

# Folder containing copies of the record files, named by survey code only.
NAMED_FOLDER = "/data/named/"
CODE_LENGTH = 6
# Start and end index (inclusive) of each part of a survey code.
NAME_PARTS = {"country": (0, 1), "phase": (4, 4), "version": (5, 5)}
# Versions this far apart, such as `9` and `A`, belong to different surveys within a phase.
VERSION_DISTANCE_LIMIT = 8

SUMMARY_RECORDS = ("REC01", "REC21", "REC43", "RECML")
BY_CHILD_INPUTS = (
    "REC01",
    "REC11",
    "REC21",
    "REC43",
    "RECML",
    "RECH0",
    "RECH1",
    "RECH2",
    DICTIONARY,
)


def _with_name_parts(files: DataFrame, name: Column) -> DataFrame:
    return files.withColumns(slice_code(name, NAME_PARTS)).withColumn(
        "version", char_code("version")
    )


def _input_path(folder: Column | str, input_name: Column | str) -> Column:
    return fill_template(
        "{folder}{code}.{input}.csv",
        folder=folder,
        code=col("survey_code"),
        input=input_name,
    )


def _run_settings(max_age: int) -> list[Column]:
    """Return the run settings as literal columns.

    Surveys only ask about antimalarials after a fever, so acute respiratory infection (ARI) is never used as a proxy.
    """
    return [lit(max_age).alias("max_age"), lit(0).alias("use_ari")]


def survey_codes(spec: DataFrame) -> DataFrame:
    """Extract each `survey_code` from the text after the file code's first dot, keeping only six-character codes."""
    code = change_case(regex_group("file_code", r"(?s)\.(.*)"), "upper").alias(
        "survey_code"
    )
    return (
        get_file_codes(spec)
        .select("survey_id", code)
        .filter(length("survey_code") == CODE_LENGTH)
    )


def named_surveys(listing: DataFrame, records_dir: str) -> DataFrame:
    """List the `source_path` and `survey_code` (the file name prefix) of each health record file in `records_dir`."""
    code = left(change_case(file_name(), "upper"), lit(CODE_LENGTH)).alias(
        "survey_code"
    )
    return filter_listing(listing, "*REC43.csv", records_dir).select(
        col("path").alias("source_path"), code
    )


def gps_files(listing: DataFrame, gps_dir: str | None = None) -> DataFrame:
    """List the `path` and `gps_name` of GPS shapefiles with a full code, recursively under `gps_dir` if given."""
    shapefiles = filter_listing(listing, "??????*.shp")
    if gps_dir is not None:
        shapefiles = shapefiles.filter(
            col("path").startswith(ensure_trailing_slash(gps_dir))
        )
    return shapefiles.select(
        "path", change_case(root_name(file_name()), "upper").alias("gps_name")
    )


def match_gps_names(surveys: DataFrame, shapefiles: DataFrame) -> DataFrame:
    """Match each `survey_code` to the nearest `gps_name` of its country and phase, with `distance` and `match_kind`."""
    return match_exact_then_nearest(
        _with_name_parts(surveys, col("survey_code")),
        _with_name_parts(shapefiles, col("gps_name")),
        block=["country", "phase"],
        position="version",
        value="gps_name",
        limit=VERSION_DISTANCE_LIMIT,
    )


def match_gps_files(
    listing: DataFrame, records_dir: str, gps_dir: str | None = None
) -> DataFrame:
    """List each health record file in `records_dir` with its survey code and closest matching GPS file."""
    return match_gps_names(
        named_surveys(listing, records_dir), gps_files(listing, gps_dir)
    )


def antimalarial_input_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    records_dir: str = NAMED_FOLDER,
    specs_dir: str = SPECS_FOLDER,
    gps_dir: str | None = None,
    max_age: int = MAX_AGE,
    listing_root: str | None = None,
) -> DataFrame:
    """List each survey's record files, data dictionary and GPS file (matched exactly or by nearest version).

    Directory arguments are paths in the archive's file listing, or under `listing_root` on disk. The whole listing
    is searched for GPS files unless `gps_dir` is given. Writes the `surveys_without_gps` CSV report.
    """
    listing = get_file_listing(Archive(spark, data_dir), listing_root)
    surveys = materialize(match_gps_files(listing, records_dir, gps_dir))
    report_path = f"{resolve_output_folder(spark, output_dir)}/surveys_without_gps"
    write_csv(
        surveys.filter("match_kind = 'none'"),
        report_path,
        ["source_path", "survey_code"],
    )
    return surveys.select(
        "source_path",
        "survey_code",
        "gps_name",
        "match_kind",
        col("distance").alias("version_distance"),
        *[
            _input_path(ensure_trailing_slash(records_dir), record).alias(
                f"{record.lower()}_path"
            )
            for record in SUMMARY_RECORDS
        ],
        _input_path(ensure_trailing_slash(specs_dir), DICTIONARY).alias("spec_path"),
        *_run_settings(max_age),
    )


def antimalarial_by_child_manifest(
    spark: SparkSession,
    data_dir: str,
    records_dir: str = NAMED_FOLDER,
    specs_dir: str = SPECS_FOLDER,
    gps_dir: str | None = None,
    max_age: int = MAX_AGE,
    listing_root: str | None = None,
) -> DataFrame:
    """List the nine input files that the by-child run requires for each survey, and flag whether they all exist."""
    listing = get_file_listing(Archive(spark, data_dir), listing_root)
    surveys = (
        match_gps_files(listing, records_dir, gps_dir)
        .select("survey_code", "gps_name")
        .distinct()
    )
    input_name = col("input_name")
    folder = when(input_name == DICTIONARY, ensure_trailing_slash(specs_dir)).otherwise(
        ensure_trailing_slash(records_dir)
    )
    inputs = surveys.withColumn("input_name", explode(lit(list(BY_CHILD_INPUTS))))
    return flag_existing(
        inputs.withColumn("input_path", _input_path(folder, input_name)),
        "input_path",
        listing,
    ).select(
        "survey_code",
        "input_name",
        "input_path",
        "present",
        bool_and("present").over(Window.partitionBy("survey_code")).alias("runnable"),
        "gps_name",
        *_run_settings(max_age),
    )
