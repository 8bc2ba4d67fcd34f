"""Sample size estimates, weight quantiles and weight calibration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from kinfold.functions.cells import WEIGHT_SCALE, household_key, parse_int
from kinfold.operators.aggregates import sum_by
from kinfold.operators.columns import union_branches
from kinfold.operators.skew import join_small_side
from kinfold.plans.records import get_latest_numeric_records, has_valid_key
from kinfold.session import get_cpu_bound_partitions
from kinfold.sources.archive import HOUSEHOLD_KEY, WOMAN_KEY, Archive
from kinfold.workspace import materialize

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8% and are nearly exact for small counts.
SKETCH_BITS = 14

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

MARGINS = ("region", "residence")


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct mothers and households in each survey's births; a null `survey_id` marks the total.

    Only sketches are shuffled. Keys in different surveys identify different people, so the archive total is
    the sum of the per-survey estimates.
    """
    births = Archive(spark, data_dir).births.filter(has_valid_key(WOMAN_KEY))

    def estimate_distinct_count(key):
        # Hash the key first because HLL sketches ignore empty strings.
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64("survey_id", key), SKETCH_BITS)
        )

    survey_counts = births.groupBy("survey_id").agg(
        count("*").alias("birth_rows"),
        estimate_distinct_count("caseid").alias("mothers"),
        estimate_distinct_count(household_key()).alias("households"),
    )
    totals = survey_counts.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in survey_counts.columns[1:]]
    )
    return union_branches(survey_counts, totals)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the women's weights to detect outliers; a null `survey_id` marks archive-wide rows."""
    women = get_latest_numeric_records(
        Archive(spark, data_dir).women, WOMAN_KEY, "v005"
    ).filter("v005 IS NOT NULL")
    quantiles = percentile_approx(
        "v005", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    rollup_df = women.rollup("survey_id").agg(
        count("*").alias("respondents"), quantiles.alias("v005")
    )
    quantiles_df = rollup_df.withColumn("percentile", lit(list(PERCENTILES)))
    quantiles_df = quantiles_df.select(
        "survey_id", "respondents", inline(arrays_zip("percentile", "v005"))
    )
    return quantiles_df.selectExpr(
        "survey_id", "percentile", "respondents", f"v005 / {WEIGHT_SCALE} AS weight"
    )


def raking_factors(women: DataFrame, households: DataFrame, passes: int) -> DataFrame:
    """Compute the `factor` per survey, region and residence that rakes women's weights to the household margins.

    Iterative proportional fitting applies the same factor to all women in a cell, so it runs on cell totals
    (a few dozen rows per survey). Every pass reuses the same partitioning.
    """
    survey_window = Window.partitionBy("survey_id")
    households = households.withColumnRenamed("weight", "households")
    combined_df = union_branches(women.withColumnRenamed("weight", "start"), households)
    cell_totals = materialize(
        sum_by(combined_df, ["survey_id", *MARGINS], ["start", "households"])
    )
    scale = F.sum("start").over(survey_window) / F.sum("households").over(survey_window)
    cell_totals = cell_totals.repartition(
        get_cpu_bound_partitions(cell_totals.sparkSession), "survey_id"
    ).withColumn("scale", scale)
    margin_windows = {name: Window.partitionBy("survey_id", name) for name in MARGINS}
    targets = {
        f"{name}_target": F.sum("households").over(window) * col("scale")
        for name, window in margin_windows.items()
    }
    cell_totals = cell_totals.withColumns({**targets, "raked": col("start")}).filter(
        "start IS NOT NULL"
    )

    passthrough_columns = ["survey_id", *MARGINS, "start", *targets]
    for _ in range(passes):
        for name in MARGINS:
            adjustment_sql = f"coalesce({name}_target / sum(raked) OVER (PARTITION BY survey_id, {name}), 1)"
            cell_totals = cell_totals.selectExpr(
                *passthrough_columns, f"raked * {adjustment_sql} AS raked"
            )
    return cell_totals.selectExpr("survey_id", *MARGINS, "raked / start AS factor")


def rake_survey_weights(
    spark: SparkSession, data_dir: str, passes: int = 20
) -> DataFrame:
    """Calibrate the women's weights to match the household distributions by region and by residence.

    No adjustment is applied for a region or residence that has no households.
    """
    archive = Archive(spark, data_dir)

    def get_weighted_records(
        df: DataFrame, key: tuple[str, ...], prefix: str
    ) -> DataFrame:
        weight, region, residence = (
            parse_int(f"{prefix}{code}") for code in ("005", "024", "025")
        )
        columns = {
            "weight": weight.cast("double"),
            "region": region,
            "residence": residence,
        }
        return (
            get_latest_numeric_records(df, key, **columns).filter("weight > 0").dropna()
        )

    women = materialize(get_weighted_records(archive.women, WOMAN_KEY, "v"))
    factors = materialize(
        raking_factors(
            women, get_weighted_records(archive.households, HOUSEHOLD_KEY, "hv"), passes
        )
    )
    return join_small_side(women, factors, ["survey_id", *MARGINS]).selectExpr(
        *WOMAN_KEY,
        f"weight / {WEIGHT_SCALE} AS weight",
        f"weight * factor / {WEIGHT_SCALE} AS raked_weight",
    )
