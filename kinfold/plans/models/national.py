"""Predict treatment seeking in unsurveyed countries from national indicators."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from kinfold.functions.cells import clip_to_unit
from kinfold.operators.ordering import last_row_per_key
from kinfold.operators.reshape import pivot_with_provenance
from kinfold.plans.fever.summaries import compute_rates_from_archive
from kinfold.plans.indicators.nearest_year import attach_indicators
from kinfold.plans.indicators.series import SERIES_KEY, unpivot_indicators
from kinfold.sources.archive import Archive
from kinfold.workspace import materialize

MODEL_INDICATORS = ("GDPpercap", "UrbanPop", "DPT")
# `ln` returns null for non-positive values.
PREDICTORS = ("ln(gdppercap)", "urbanpop", "dpt")
OUTCOME = "fever_any_treat_prop"

# Predictors count as linearly dependent if their correlation matrix has an eigenvalue below this.
RANK_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], outcome: str
) -> tuple[int, Column]:
    """Fit an OLS model and return the row count and a prediction expression (null if the fit is not unique).

    A single aggregation computes the means and covariances that the fit needs. MLlib's solver is not used
    because it silently picks one of many solutions when the predictors are collinear.
    """
    terms = [*predictors, outcome]
    covariances = ", ".join(f"covar_pop({x}, {y})" for x in predictors for y in terms)
    moments = df.selectExpr(
        "count(*) AS size",
        f"{' AND '.join(f'min({x}) < max({x})' for x in predictors)} AS varied",
        f"array({', '.join(f'avg({term})' for term in terms)}) AS means",
        f"array({covariances}) AS covariances",
    ).first()
    no_fit = moments.size, lit(None).cast("double")
    if moments.size <= len(predictors) or not moments.varied:
        return no_fit

    cov_matrix = np.reshape(moments.covariances, (len(predictors), len(terms)))
    stddevs = np.sqrt(np.diag(cov_matrix))
    correlations = cov_matrix[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < RANK_TOLERANCE:
        return no_fit
    slopes = np.linalg.solve(correlations, cov_matrix[:, -1] / stddevs) / stddevs
    effects = [
        (expr(x) - mean) * float(slope)
        for x, mean, slope in zip(predictors, moments.means, slopes)
    ]
    return moments.size, sum(effects, lit(moments.means[-1]))


def predict_national_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress national treatment seeking on income, urbanisation and vaccination, and score endemic countries.

    Predictions use the latest value of each indicator, whether or not the country was `surveyed`.
    """
    archive = Archive(spark, data_dir)
    rates = compute_rates_from_archive(archive).select("survey_id", OUTCOME)
    surveys = rates.join(attach_indicators(archive, MODEL_INDICATORS), "survey_id")
    train_df = materialize(
        surveys.filter(
            " AND ".join(f"{term} IS NOT NULL" for term in [*PREDICTORS, OUTCOME])
        )
    )
    train_size, prediction = fit_least_squares(train_df, PREDICTORS, OUTCOME)

    indicators = unpivot_indicators(archive.indicators).filter(
        col("indicator").isin(*MODEL_INDICATORS)
    )
    latest = last_row_per_key(indicators, SERIES_KEY, "year").withColumnRenamed(
        "country_code", "iso3"
    )
    features = pivot_with_provenance(
        latest, ["iso3"], "indicator", "value", "year", MODEL_INDICATORS
    )
    surveyed = train_df.select("iso3", lit(True).alias("surveyed")).distinct()
    return (
        archive.countries.filter("endemic")
        .join(surveyed, "iso3", "left")
        .join(features, "iso3", "left")
        .select(
            "iso3",
            isnotnull("surveyed").alias("surveyed"),
            lit(train_size).cast("bigint").alias("training_surveys"),
            clip_to_unit(prediction).alias("predicted_prop"),
        )
    )
