"""The study's final table of national results joined to country indicators, and the correlations between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit

from kinfold.operators.columns import derive_columns, project
from kinfold.operators.reshape import unpivot_columns
from kinfold.plans.fever.outcomes import classify_children
from kinfold.plans.fever.summaries import (
    NATIONAL_SCHEMA,
    compute_rates_from_archive,
    build_national_summary,
    summarise_by_region,
)
from kinfold.plans.indicators.nearest_year import (
    STUDY_INDICATORS,
    SURVEY_INDICATORS_SCHEMA,
    attach_indicators,
)
from kinfold.session import run_in_parallel
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import read_stored_csv, materialize_csv, write_csv
from kinfold.workspace import resolve_output_folder

OUTCOMES = {"full": "fever_full_treat_prop", "any": "fever_any_treat_prop"}


def join_national_indicators(national: DataFrame, indicators: DataFrame) -> DataFrame:
    """Inner join the tables on `survey_id`, ordering columns as survey metadata, results, then indicators."""
    joined = national.join(indicators, "survey_id")
    return project(
        joined, ["country", "survey_id", "short_code", "iso3", "year_to", "*"]
    )


def national_with_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    national_dir: str | None = None,
    indicators_dir: str | None = None,
) -> DataFrame:
    """Build the study's final table by joining each survey's national results to its nearest-year indicators.

    Reads the CSVs in `national_dir` and `indicators_dir`. If either is omitted, it is computed and written first.
    Writes the CSVs `national_with_indicators` and `national_without_indicators`.
    """
    archive = Archive(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)

    def load_or_build_national() -> DataFrame:
        if national_dir is not None:
            return read_stored_csv(spark, national_dir, NATIONAL_SCHEMA)
        regional = summarise_by_region(classify_children(archive))
        return materialize_csv(
            build_national_summary(regional, archive.record_spec),
            f"{output_root}/national_fever",
        )

    def load_or_build_indicators() -> DataFrame:
        if indicators_dir is not None:
            return read_stored_csv(spark, indicators_dir, SURVEY_INDICATORS_SCHEMA)
        return materialize_csv(
            attach_indicators(archive), f"{output_root}/survey_indicators"
        )

    national, indicators = run_in_parallel(
        spark, load_or_build_national, load_or_build_indicators
    )
    result, _ = run_in_parallel(
        spark,
        lambda: materialize_csv(
            join_national_indicators(national, indicators),
            f"{output_root}/national_with_indicators",
        ),
        lambda: write_csv(
            national.join(indicators, "survey_id", "left_anti"),
            f"{output_root}/national_without_indicators",
        ),
    )
    return result


def indicator_treatment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator with each national treatment rate, and fit the least-squares line.

    Surveys are weighted equally. The statistics are null with fewer than three surveys or a constant variable.
    """
    archive = Archive(spark, data_dir)
    indicator_names = [name.lower() for name in STUDY_INDICATORS]
    surveys = compute_rates_from_archive(archive).join(
        attach_indicators(archive), "survey_id"
    )
    points = unpivot_columns(
        surveys,
        list(OUTCOMES.values()),
        "|".join(indicator_names),
        name="indicator",
        value="x",
    )
    points = unpivot_columns(
        points, ["indicator", "x"], r"fever_(\w+)_treat_prop", name="outcome", value="y"
    ).dropna()
    moments = points.groupBy("indicator", "outcome").agg(
        count("*").alias("surveys"),
        expr(
            "if(count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y), covar_pop(x, y), NULL) AS covariance"
        ),
        *[
            expr(f"{moment}({axis}) AS {moment}_{axis}")
            for moment in ("avg", "stddev_pop")
            for axis in "xy"
        ],
    )
    regressions = derive_columns(
        moments,
        correlation="try_divide(covariance, stddev_pop_x * stddev_pop_y)",
        slope="try_divide(covariance, stddev_pop_x * stddev_pop_x)",
        intercept="avg_y - slope * avg_x",
    )
    pairs = spark.range(1).select(explode(lit(indicator_names)).alias("indicator"))
    pairs = pairs.withColumn("outcome", explode(lit(list(OUTCOMES))))
    report = pairs.join(regressions, pairs.columns, "left").fillna(0, ["surveys"])
    return report.select(*pairs.columns, "surveys", "correlation", "slope", "intercept")
