"""Resolve the country and years of each survey in the download log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinfold.functions.cells import is_true
from kinfold.functions.periods import parse_year_range
from kinfold.functions.text import normalize_label
from kinfold.operators.columns import union_branches
from kinfold.operators.lookups import lookup_merge, tier_by_existence
from kinfold.operators.ordering import distinct_by
from kinfold.operators.reconcile import mismatch_report
from kinfold.operators.routing import route_first_match
from kinfold.sources.archive import Archive

# A short code shared by several countries resolves to the first one in this sort order.
COUNTRY_TIEBREAK_ORDER = ["iso3"]


def with_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `iso3` and `endemic` for each row's `short_code`; both are null if the code is unknown."""
    country_lookup = countries.select("short_code", "iso3", "endemic")
    return lookup_merge(
        df, country_lookup, ["short_code"], COUNTRY_TIEBREAK_ORDER, how="left"
    )


def build_catalog(archive: Archive) -> DataFrame:
    """Build a catalog with one row per survey, using its first entry in the download log."""
    downloads = archive.downloads.select(
        "survey_id", "country", "short_code", "survey_years", "row_id"
    )
    surveys = with_country(
        distinct_by(downloads, ["survey_id"], ["row_id"]), archive.countries
    )
    return surveys.withColumn("period", parse_year_range("survey_years")).select(
        "survey_id", "country", "short_code", "iso3", "survey_years", "period.*"
    )


def get_surveys_with_country_year(archive: Archive) -> DataFrame:
    """Return the catalog's surveys that have both a known country and an end year."""
    return build_catalog(archive).filter("iso3 IS NOT NULL AND year_to IS NOT NULL")


def survey_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the download log to one row per survey, with its country codes and parsed year range."""
    return build_catalog(Archive(spark, data_dir))


def country_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List surveys whose country name differs from the lookup table's; `cosmetic` if only case or spacing differ."""
    archive = Archive(spark, data_dir)
    downloads = distinct_by(archive.downloads, ["survey_id", "short_code", "country"])
    country_names = archive.countries.select("short_code", "iso3", "short_name")
    mismatches = mismatch_report(
        downloads,
        country_names,
        ["short_code"],
        {"country": "short_name"},
        COUNTRY_TIEBREAK_ORDER,
    )
    return mismatches.withColumn(
        "cosmetic", is_true(normalize_label("country") == normalize_label("short_name"))
    )


def survey_country_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the download log with the country list: how each code resolves, and which countries are used."""
    archive = Archive(spark, data_dir)
    downloads = with_country(
        distinct_by(archive.downloads, ["survey_id", "short_code"]), archive.countries
    )
    surveys = route_first_match(
        downloads,
        {"unknown_code": "iso3 IS NULL", "endemic": "endemic"},
        "not_endemic",
        "status",
    )
    countries = tier_by_existence(
        archive.countries,
        downloads,
        ["iso3"],
        {"used": "true"},
        "unused",
        name="status",
    )
    combined = union_branches(
        surveys.withColumn("side", lit("survey")),
        countries.withColumn("side", lit("country")),
    )
    return combined.select("side", "survey_id", "short_code", "iso3", "status")
