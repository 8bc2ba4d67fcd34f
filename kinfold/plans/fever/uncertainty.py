"""Standard errors and confidence intervals for survey treatment rates, with clusters as the sampling unit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    expr,
    percentile,
    stddev_samp,
    try_divide,
)

from kinfold.functions.cells import WEIGHT_SCALE, clip_to_unit, zero_if_tiny
from kinfold.operators.columns import derive_columns
from kinfold.operators.resampling import bootstrap_sums
from kinfold.operators.skew import join_small_side
from kinfold.plans.fever.outcomes import classify_children
from kinfold.plans.fever.summaries import summarise_by_cluster
from kinfold.sources.archive import Archive
from kinfold.workspace import materialize

# The z-score and percentile bounds for a 95% confidence interval.
Z_95 = 1.96
PERCENTILES_95 = (0.025, 0.975)


def compute_cluster_weights(archive: Archive) -> DataFrame:
    """Compute weighted `cases` and `treated` counts per cluster, in whole millionths so that sums are exact."""
    clusters = summarise_by_cluster(classify_children(archive)).selectExpr(
        "survey_id",
        "cluster",
        f"rint(fever_count * {WEIGHT_SCALE}) AS cases",
        f"rint(any_treat_count * {WEIGHT_SCALE}) AS treated",
    )
    return materialize(clusters)


def compute_survey_rates(clusters: DataFrame) -> DataFrame:
    """Compute the cluster count and treatment rate for each survey with a non-zero weighted case count."""
    rates = clusters.groupBy("survey_id").agg(
        count("*").alias("clusters"),
        expr("try_divide(sum(treated), sum(cases)) AS any_treat_prop"),
    )
    return rates.filter("any_treat_prop IS NOT NULL")


def treatment_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard error and 95% confidence interval of each survey's treatment rate by Taylor linearisation.

    Strata are ignored. Both estimates are null for a survey with a single cluster.
    """
    clusters = compute_cluster_weights(Archive(spark, data_dir))
    # Square each residual individually: the expanded one-pass formula suffers catastrophic cancellation
    # when residuals are near zero.
    error_sql = "sqrt(try_divide(clusters, clusters - 1) * sum(pow(treated - any_treat_prop * cases, 2))) / sum(cases)"
    standard_errors = (
        join_small_side(clusters, compute_survey_rates(clusters), ["survey_id"])
        .groupBy("survey_id", "clusters", "any_treat_prop")
        .agg(zero_if_tiny(expr(error_sql)).alias("standard_error"))
    )
    rate = col("any_treat_prop")
    margin = col("standard_error") * Z_95
    return derive_columns(
        standard_errors,
        ci_low=clip_to_unit(rate - margin),
        ci_high=clip_to_unit(rate + margin),
    )


def bootstrap_treatment_error(
    spark: SparkSession, data_dir: str, replicates: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate the uncertainty of each survey's treatment rate by resampling whole clusters with replacement.

    Replicates with no cases are skipped. Results are deterministic for a given input and seed.
    """
    clusters = compute_cluster_weights(Archive(spark, data_dir))
    replicate_sums = bootstrap_sums(
        clusters, ["survey_id"], "cluster", ["cases", "treated"], replicates, seed
    )
    rate = try_divide("treated", "cases")
    # Round off floating-point noise, which depends on the order in which replicates are aggregated.
    bootstrap_stats = replicate_sums.groupBy("survey_id").agg(
        F.round(stddev_samp(rate), 12).alias("standard_error"),
        percentile(rate, list(PERCENTILES_95)).alias("bounds"),
    )
    bounds = {
        "ci_low": clip_to_unit(array_min("bounds")),
        "ci_high": clip_to_unit(array_max("bounds")),
    }
    return (
        compute_survey_rates(clusters)
        .join(bootstrap_stats, "survey_id")
        .withColumns(bounds)
        .drop("bounds")
    )
