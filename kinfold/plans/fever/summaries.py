"""Weighted fever and treatment aggregates at cluster, regional and national level."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import WEIGHT_SCALE
from kinfold.operators.aggregates import ratio_of_sums, weighted_counts, with_ratios
from kinfold.plans.fever.outcomes import classify_children
from kinfold.plans.fever.symptoms import MAX_AGE
from kinfold.plans.selection.availability import get_file_codes
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import read_stored_csv, materialize_csv, write_per_survey
from kinfold.workspace import materialize, resolve_output_folder

# Maps each weighted count column to the predicate selecting the children it includes.
CASE_COUNTS = {
    "fever_count": "is_case = 1",
    "full_treat_count": "full_treat = 1",
    "any_treat_count": "any_treat = 1",
}
COUNTS = {"total_children": "true", "total_young": "young = 1", **CASE_COUNTS}
UNWEIGHTED_COUNTS = dict(
    zip(
        ["children", "young_children", "cases", "full_treated", "any_treated"],
        COUNTS.values(),
    )
)

REGIONAL_PROPORTIONS = {
    "fever_occurrence_prop": ("fever_count", "total_young"),
    "fever_full_treat_prop": ("full_treat_count", "fever_count"),
    "young_full_treat_prop": ("full_treat_count", "total_young"),
    "fever_any_treat_prop": ("any_treat_count", "fever_count"),
    "young_any_treat_prop": ("any_treat_count", "total_young"),
}
NATIONAL_PROPORTIONS = {
    name: REGIONAL_PROPORTIONS[name]
    for name in (
        "fever_full_treat_prop",
        "fever_any_treat_prop",
        "fever_occurrence_prop",
    )
}

REGIONAL_SCHEMA = "survey_id bigint, region int, " + ", ".join(
    f"{n} double" for n in [*COUNTS, *REGIONAL_PROPORTIONS]
)
NATIONAL_SCHEMA = "survey_id bigint, file_code string, " + ", ".join(
    f"{n} double" for n in [*COUNTS, *NATIONAL_PROPORTIONS]
)


def summarise_by_cluster(children: DataFrame) -> DataFrame:
    """Compute unweighted and weighted counts per sample cluster. Null clusters form their own group."""
    return weighted_counts(
        children,
        ["survey_id", "cluster"],
        "weight",
        CASE_COUNTS,
        UNWEIGHTED_COUNTS,
        WEIGHT_SCALE,
    )


def summarise_by_region(children: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute weighted counts and proportions by region and `extra_keys`. Null regions form their own group."""
    counts = weighted_counts(
        children,
        ["survey_id", "region", *extra_keys],
        "weight",
        COUNTS,
        scale=WEIGHT_SCALE,
    )
    return with_ratios(counts, REGIONAL_PROPORTIONS)


def compute_national_rates(regional: DataFrame) -> DataFrame:
    """Roll up to one row per survey. Proportions use the summed counts, so region boundaries do not affect them."""
    return ratio_of_sums(
        regional, ["survey_id"], NATIONAL_PROPORTIONS, list(COUNTS), WEIGHT_SCALE
    )


def build_national_summary(regional: DataFrame, record_spec: DataFrame) -> DataFrame:
    """Compute national rates and add each survey's file code."""
    national = compute_national_rates(regional).join(
        get_file_codes(record_spec), "survey_id", "left"
    )
    return national.select("survey_id", "file_code", *COUNTS, *NATIONAL_PROPORTIONS)


def compute_rates_from_archive(archive: Archive) -> DataFrame:
    """Compute national rates directly from the record tables."""
    counts = weighted_counts(
        classify_children(archive), ["survey_id"], "weight", COUNTS, scale=WEIGHT_SCALE
    )
    return with_ratios(counts, NATIONAL_PROPORTIONS)


def _load_child_outcomes(
    spark: SparkSession, data_dir: str, outcomes_dir: str | None, max_age: int
) -> DataFrame:
    return (
        spark.read.parquet(outcomes_dir)
        if outcomes_dir
        else classify_children(Archive(spark, data_dir), max_age)
    )


def cluster_fever_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outcomes_dir: str | None = None,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Compute fever and treatment counts per sample cluster for mapping. Writes `cluster_fever` (one CSV per survey).

    Reads child outcomes from `outcomes_dir` if given; otherwise computes them from the archive.
    """
    clusters = materialize(
        summarise_by_cluster(
            _load_child_outcomes(spark, data_dir, outcomes_dir, max_age)
        )
    )
    write_per_survey(
        clusters, f"{resolve_output_folder(spark, output_dir)}/cluster_fever"
    )
    return clusters


def regional_fever_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    outcomes_dir: str | None = None,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Summarise fever and care seeking by region for reviewed surveys. Writes `regional_fever` (one CSV per survey).

    Reads child outcomes from `outcomes_dir` if given; otherwise computes them from the archive.
    """
    regional = materialize(
        summarise_by_region(
            _load_child_outcomes(spark, data_dir, outcomes_dir, max_age)
        )
    )
    write_per_survey(
        regional, f"{resolve_output_folder(spark, output_dir)}/regional_fever"
    )
    return regional


def national_fever_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regional_dir: str | None = None,
) -> DataFrame:
    """Roll the regional CSV files up to one row per survey. Writes the `national_fever` CSV.

    Reads the regional files from `regional_dir` if given; otherwise generates them first.
    """
    output_root = resolve_output_folder(spark, output_dir)
    if regional_dir is None:
        regional_fever_summary(spark, data_dir, output_root)
    regional = read_stored_csv(
        spark,
        regional_dir or f"{output_root}/regional_fever",
        REGIONAL_SCHEMA,
        small_files=True,
    )
    return materialize_csv(
        build_national_summary(regional, Archive(spark, data_dir).record_spec),
        f"{output_root}/national_fever",
    )
