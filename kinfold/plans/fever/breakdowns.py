"""Treatment seeking by source of care, by socioeconomic subgroup and over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank, shiftright, struct

from kinfold.functions.cells import WEIGHT_SCALE, zero_if_tiny
from kinfold.operators.aggregates import sum_sql, weighted_counts, with_ratios
from kinfold.operators.columns import derive_columns
from kinfold.operators.ordering import distinct_by, with_previous_row
from kinfold.operators.routing import map_values
from kinfold.plans.fever.outcomes import classify_children
from kinfold.plans.fever.summaries import CASE_COUNTS, compute_rates_from_archive
from kinfold.plans.fever.symptoms import SOURCE_VARIABLES, explode_sources
from kinfold.plans.selection.countries import get_surveys_with_country_year
from kinfold.sources.archive import Archive
from kinfold.workspace import materialize

RESIDENCES = {1: "town", 2: "countryside"}
WEALTH_QUINTILES = {quintile: str(quintile) for quintile in range(1, 6)}

# Surveys with the same country and year are sorted in buckets of at most 2 ** SURVEY_BAND_BITS.
SURVEY_BAND_BITS = 20


def treatment_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, case count, weighted share and rank of each source of care per survey.

    A child is counted under every source visited, so a survey's shares can sum to more than 1.
    """
    archive = Archive(spark, data_dir)
    variable_key = ["survey_id", "var_name"]
    cases = classify_children(archive).filter("is_case = 1")
    combination_counts = materialize(
        weighted_counts(
            cases,
            ["survey_id", "sources"],
            "weight",
            {"weight": "true"},
            {"cases": "true"},
            WEIGHT_SCALE,
        )
    )
    weight_sum = expr(sum_sql("weight", WEIGHT_SCALE))
    source_counts = explode_sources(combination_counts).groupBy(*variable_key)
    source_counts = source_counts.agg(
        F.sum("cases").alias("cases"), weight_sum.alias("weighted_cases")
    )
    totals = combination_counts.groupBy("survey_id").agg(weight_sum.alias("all_cases"))

    labels = archive.record_spec.filter(col("var_name").isin(SOURCE_VARIABLES))
    labels = distinct_by(
        labels.select(*variable_key, "label", "row_id"), variable_key, ["row_id"]
    )
    labelled_df = source_counts.join(labels, variable_key, "left")
    return with_ratios(
        labelled_df.join(totals, "survey_id"),
        {"share": ("weighted_cases", "all_cases")},
    ).select(
        "survey_id",
        "var_name",
        "label",
        "cases",
        "weighted_cases",
        "share",
        rank()
        .over(Window.partitionBy("survey_id").orderBy(desc("cases")))
        .alias("source_rank"),
    )


def treatment_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each survey's treatment rates by residence and wealth, with `all` marking the subtotals."""
    cases = classify_children(
        Archive(spark, data_dir), mother_numbers=["v025", "v190"]
    ).filter("is_case = 1")
    cases = map_values(cases, "v025", RESIDENCES, "unknown", name="residence")
    cases = map_values(cases, "v190", WEALTH_QUINTILES, "unknown", name="wealth")
    group_keys = ["survey_id", "residence", "wealth"]
    subgroup_counts = weighted_counts(
        cases, group_keys, "weight", CASE_COUNTS, {"cases": "true"}, WEIGHT_SCALE
    )

    grouping_sets = [
        group_keys,
        ["survey_id", "residence"],
        ["survey_id", "wealth"],
        ["survey_id"],
    ]
    sum_exprs = [expr(sum_sql(name, WEIGHT_SCALE)).alias(name) for name in CASE_COUNTS]
    totals = subgroup_counts.groupingSets(grouping_sets, *group_keys).agg(
        F.sum("cases").alias("cases"), *sum_exprs
    )
    rates = {
        f"{treatment_type}_treat_prop": (f"{treatment_type}_treat_count", "fever_count")
        for treatment_type in ("full", "any")
    }
    return with_ratios(totals.fillna("all", group_keys[1:]), rates).select(
        *group_keys, "cases", "fever_count", *rates
    )


def treatment_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the share of cases with any treatment between a country's consecutive surveys."""
    archive = Archive(spark, data_dir)
    rate_column = "fever_any_treat_prop"
    rates = (
        compute_rates_from_archive(archive)
        .filter(f"{rate_column} IS NOT NULL")
        .join(get_surveys_with_country_year(archive), "survey_id")
    )
    rates = materialize(rates.select("survey_id", "iso3", "year_to", rate_column))
    sort_bucket = struct(
        "year_to", shiftright("survey_id", SURVEY_BAND_BITS).alias("run")
    )
    return derive_columns(
        with_previous_row(
            rates, ["iso3"], sort_bucket, ["year_to", "survey_id"], [rate_column]
        ),
        previous_survey_id="previous.survey_id",
        previous_prop=f"previous.{rate_column}",
        years_between="year_to - previous.year_to",
        change=zero_if_tiny(expr(f"{rate_column} - previous_prop")),
        change_per_year="try_divide(change, years_between)",
    ).drop("previous")
