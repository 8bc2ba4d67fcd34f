"""Select surveys eligible for the fever study: those that report cases and come from malaria-endemic countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, desc

from kinfold.operators.lookups import tier_by_existence
from kinfold.operators.ordering import distinct_by, latest_per_group
from kinfold.operators.routing import route_first_match
from kinfold.operators.skew import join_skewed
from kinfold.plans.selection.availability import (
    HAS_CASES,
    compute_data_availability,
    load_or_compute_availability,
)
from kinfold.plans.selection.countries import with_country
from kinfold.session import run_in_parallel
from kinfold.sources.archive import COLUMN_TYPES, Archive
from kinfold.sources.csv_files import materialize_csv, write_csv
from kinfold.workspace import materialize, resolve_output_folder

# The log has one row per file and attempt. These columns are identical across all rows of a download.
DOWNLOAD_KEY = [
    "survey_id",
    "country",
    "short_code",
    "survey_years",
    "info_url",
    "data_url",
]

ELIGIBLE_COLUMNS = [
    "file_code",
    "country",
    "survey_years",
    "survey_id",
    "short_code",
    "iso3",
]
ELIGIBLE_SCHEMA = ", ".join(
    f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in ELIGIBLE_COLUMNS
)


def screen_downloads(archive: Archive, availability: DataFrame) -> DataFrame:
    """Return distinct downloads with their country, file code and, if ineligible, a `dropped_for` reason."""
    downloads = with_country(
        distinct_by(archive.downloads, DOWNLOAD_KEY), archive.countries
    )
    surveys_with_cases = availability.filter(HAS_CASES).select("survey_id", "file_code")
    joined = join_skewed(
        downloads, surveys_with_cases, ["survey_id"], "left", like=archive.downloads
    )
    exclusion_rules = {
        "unknown_code": "iso3 IS NULL",
        "not_endemic": "NOT endemic",
        "no_cases": "file_code IS NULL",
    }
    return route_first_match(joined, exclusion_rules, name="dropped_for")


def select_surveys(
    archive: Archive, availability: DataFrame | None = None
) -> DataFrame:
    """Return the eligible downloads. There is no year filter, and a survey logged under two URLs appears twice."""
    screened = screen_downloads(
        archive,
        compute_data_availability(archive) if availability is None else availability,
    )
    return screened.filter("dropped_for IS NULL").select(*ELIGIBLE_COLUMNS)


def eligible_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    availability_dir: str | None = None,
) -> DataFrame:
    """Select the downloaded surveys that come from endemic countries and contain fever or respiratory cases.

    Reads the availability summary from `availability_dir`, or computes and saves one first. Writes the CSVs
    `eligible_surveys` and `dropped_surveys`.
    """
    archive = Archive(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    availability = load_or_compute_availability(
        spark, data_dir, output_root, availability_dir
    )
    dropped = screen_downloads(archive, availability).filter("dropped_for IS NOT NULL")
    report = distinct_by(
        dropped, ["survey_id", "country", "short_code", "iso3", "dropped_for"]
    )
    eligible, _ = run_in_parallel(
        spark,
        lambda: materialize_csv(
            select_surveys(archive, availability), f"{output_root}/eligible_surveys"
        ),
        lambda: write_csv(report, f"{output_root}/dropped_surveys"),
    )
    return eligible


def latest_survey_per_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each country's eligible survey with the latest start year. Writes the CSV `latest_surveys`."""
    tiebreakers = [desc("survey_id"), "survey_years", "short_code"]
    latest = latest_per_group(
        select_surveys(Archive(spark, data_dir)),
        ["country"],
        "survey_years",
        tiebreakers,
    )
    latest = latest.select(
        "country", "file_code", "survey_years", "start_year", "survey_id", "short_code"
    )
    return materialize_csv(
        latest, f"{resolve_output_folder(spark, output_dir)}/latest_surveys"
    )


def endemic_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each endemic country by its most recent eligible survey: `Post2000`, `Pre2000` or `None`."""
    archive = Archive(spark, data_dir)
    surveys = materialize(
        select_surveys(archive).select("iso3", "survey_id", "survey_years")
    )
    endemic = archive.countries.filter("endemic").select("iso3", "short_name")
    tiers = {"Post2000": "startswith(survey_years, '2')", "Pre2000": "true"}
    counts = surveys.groupBy("iso3").agg(count_distinct("survey_id").alias("surveys"))
    labelled = tier_by_existence(
        endemic, surveys, ["iso3"], tiers, "None", name="coverage"
    )
    return labelled.join(counts, "iso3", "left").fillna(0, ["surveys"])
