"""Country indicators matched to each survey by the year nearest to the end of its fieldwork."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from kinfold.operators.nearest import nearest_join
from kinfold.operators.reshape import pivot_with_provenance
from kinfold.operators.routing import route_first_match
from kinfold.operators.skew import join_small_side
from kinfold.plans.indicators.series import unpivot_indicators, read_indicator_files
from kinfold.plans.selection.countries import (
    build_catalog,
    get_surveys_with_country_year,
)
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import materialize_csv, write_csv
from kinfold.workspace import materialize, resolve_output_folder

# The indicators of the fever study, by file name, in the order of their output columns.
STUDY_INDICATORS = (
    "Electricity",
    "GDP",
    "GDPGrowth",
    "GDPpercap",
    "GNIpercap",
    "HealthExpercap",
    "HealthExPub",
    "HealthExTotal",
    "Literacy",
    "PregWomenCare",
    "PrimaryComplete",
    "RuralPop",
    "UrbanPop",
    "CommHlthWrkrs",
    "DPT",
    "NurseMidwives",
)

SURVEY_COLUMNS = ["country", "survey_id", "year_to", "short_code", "iso3"]
SURVEY_SCHEMA = (
    "country string, survey_id bigint, year_to int, short_code string, iso3 string"
)
SURVEY_INDICATORS_SCHEMA = f"{SURVEY_SCHEMA}, " + ", ".join(
    f"{name} double, {name}_year_used int" for name in map(str.lower, STUDY_INDICATORS)
)

COUNTRY_YEAR_KEY = ["iso3", "year_to"]


def find_nearest_observations(
    country_years: DataFrame, observations: DataFrame
) -> DataFrame:
    """Find each indicator's nearest `year` and its `value` for every row with an `iso3` and a `year_to`."""
    return nearest_join(
        country_years,
        observations,
        {"iso3": "country_code"},
        "year_to",
        "year",
        per=["indicator"],
    )


def attach_indicators(
    archive: Archive, indicators: Sequence[str] = STUDY_INDICATORS
) -> DataFrame:
    """Return one row per survey that has any of the indicators, with each indicator's value and source year.

    The nearest-year join runs on distinct country and end-year pairs, so surveys sharing a pair are matched once.
    """
    surveys = get_surveys_with_country_year(archive).select(*SURVEY_COLUMNS)
    observations = unpivot_indicators(archive.indicators).filter(
        col("indicator").isin(*indicators)
    )
    nearest = find_nearest_observations(
        surveys.select(*COUNTRY_YEAR_KEY).distinct(), observations
    )
    wide = pivot_with_provenance(
        nearest, COUNTRY_YEAR_KEY, "indicator", "value", "year", indicators
    )
    return join_small_side(surveys, wide, COUNTRY_YEAR_KEY).select(
        *SURVEY_COLUMNS, *wide.columns[len(COUNTRY_YEAR_KEY) :]
    )


def survey_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    indicators: Sequence[str] = STUDY_INDICATORS,
    indicator_files: str | None = None,
) -> DataFrame:
    """Join each survey to the nearest-year value of each indicator, breaking ties by the earlier year.

    Reads the wide CSV files at `indicator_files`, if given, instead of the archive's copy. Writes the
    CSVs `survey_indicators` and `surveys_without_indicators`.
    """
    archive = Archive(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    if indicator_files is not None:
        archive = archive.with_tables(
            indicators=read_indicator_files(spark, indicator_files)
        )
    enriched_surveys = materialize_csv(
        attach_indicators(archive, indicators), f"{output_root}/survey_indicators"
    )
    unmatched_surveys = build_catalog(archive).join(
        enriched_surveys, "survey_id", "left_anti"
    )
    reasons = {
        "unknown_country": "iso3 IS NULL",
        "unreadable_period": "year_to IS NULL",
    }
    report = route_first_match(
        unmatched_surveys, reasons, "no_observations", name="reason"
    )
    write_csv(report, f"{output_root}/surveys_without_indicators")
    return enriched_surveys


def indicator_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps between survey years and each indicator's nearest observations, to assess its usability."""
    archive = Archive(spark, data_dir)
    observations = materialize(unpivot_indicators(archive.indicators))
    country_years = materialize(
        get_surveys_with_country_year(archive)
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(count("*").alias("surveys"))
    )
    survey_count = country_years.agg(F.sum("surveys")).first()[0] or 0

    gap_conditions = {
        "same_year": "gap = 0",
        "earlier": "year < year_to",
        "later": "year > year_to",
        "over_five_years": "gap > 5",
    }
    gaps = (
        find_nearest_observations(country_years, observations)
        .withColumn("gap", expr("abs(year - year_to)"))
        .groupBy("indicator")
        .agg(
            *[
                expr(f"sum(if({condition}, surveys, 0)) AS {name}")
                for name, condition in gap_conditions.items()
            ],
            expr("sum(gap * surveys) / sum(surveys) AS mean_gap"),
            F.max("gap").alias("max_gap"),
        )
    )
    report = (
        observations.select("indicator")
        .distinct()
        .join(gaps, "indicator", "left")
        .fillna(0, list(gap_conditions))
    )
    no_value_expr = f"{survey_count}L - same_year - earlier - later AS no_value"
    return report.selectExpr(
        "indicator",
        f"{survey_count}L AS surveys",
        no_value_expr,
        *gap_conditions,
        "mean_gap",
        "max_gap",
    )
