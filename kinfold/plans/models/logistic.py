"""Weighted logistic regression: rows with identical features and labels are aggregated and weighted by count."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from kinfold.functions.cells import is_true
from kinfold.operators.columns import union_branches
from kinfold.workspace import checkpoint

# Every Nth cluster or survey is held out of training for evaluation.
HOLDOUT_MODULUS = 5


def held_out(group_col: str) -> Column:
    """Return whether a row's cluster or survey is in the holdout set. Splitting by group prevents data leakage."""
    return is_true(col(group_col) % HOLDOUT_MODULUS == 0)


def count_training_examples(
    df: DataFrame, feature_cols: Sequence[Column | str]
) -> DataFrame:
    """Count training `examples` per combination of features and `actual` label, excluding the holdout set.

    Adds a pseudocount of 0.5 per class, with null features, so that the model can be fitted on any input.
    """
    grouped = df.filter("NOT held_out AND actual IS NOT NULL").groupBy(
        *feature_cols, "actual"
    )
    prior = df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS actual", "0.5D AS examples"
    )
    return union_branches(
        grouped.agg(count("*").cast("double").alias("examples")), prior
    )


def fit_logistic(counts_df: DataFrame, l2_penalty: float) -> LogisticRegressionModel:
    """Fit an L2-regularised logistic regression of `actual` on `features`, weighted by `examples`."""
    estimator = LogisticRegression(
        labelCol="actual",
        weightCol="examples",
        family="binomial",
        regParam=l2_penalty,
        maxIter=50,
        tol=1e-5,
    )
    return estimator.fit(
        checkpoint(counts_df.select("features", "actual", "examples").hint("rebalance"))
    )


def with_factor_probability(
    df: DataFrame, factors: Mapping[str, Sequence[int]], l2_penalty: float = 1e-4
) -> DataFrame:
    """Fit `actual` on categorical factors and add each row's predicted `probability`. `df` is read twice.

    The listed codes of each factor are one-hot encoded; unlisted codes and nulls encode as all zeros. This bounds
    the training table size regardless of row count, and scoring is a plain SQL expression.
    """
    factor_cols = [
        when(col(name).isin(*codes), col(name)).alias(name)
        for name, codes in factors.items()
    ]
    terms = [
        f"double({name} <=> {code})"
        for name, codes in factors.items()
        for code in codes
    ]
    features = array_to_vector(expr(f"array({', '.join(terms)})"))
    model = fit_logistic(
        count_training_examples(df, factor_cols).withColumn("features", features),
        l2_penalty,
    )
    weighted_sum = " + ".join(
        f"{term} * {coef:.17e}D" for term, coef in zip(terms, model.coefficients)
    )
    return df.withColumn(
        "probability",
        expr(f"1 / (1 + exp(-({model.intercept:.17e}D + {weighted_sum})))"),
    )
