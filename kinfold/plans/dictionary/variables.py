"""Cross-survey variable catalog and label drift detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    levenshtein,
    sort_array,
)

from kinfold.operators.dictionary import with_wording
from kinfold.operators.ordering import distinct_by
from kinfold.sources.archive import SYMPTOM_COLUMNS, Archive

# Prefix of the normalized label for a question that the survey did not ask.
NOT_ASKED_PREFIX = "na -"


def most_common_labels(labels: DataFrame) -> DataFrame:
    """Return each variable's distinct label count (`wordings`) and most common label (`usual_label`).

    Ties resolve to the lexicographically smallest label. The input has one row per survey, variable and label.
    """
    label_counts = labels.groupBy("var_name", "wording").agg(
        count("*").alias("surveys")
    )
    return label_counts.groupBy("var_name").agg(
        count("*").alias("wordings"),
        expr("min(struct(-surveys, wording)).wording AS usual_label"),
    )


def variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per variable with its survey count, record types, width range and label statistics."""
    spec = Archive(spark, data_dir).record_spec
    survey_counts = spec.groupBy("var_name").agg(
        count_distinct("survey_id").alias("surveys")
    )
    layouts = (
        spec.select("var_name", "record_name", "len")
        .distinct()
        .groupBy("var_name")
        .agg(
            sort_array(collect_set("record_name")).alias("records"),
            F.min("len").alias("min_len"),
            F.max("len").alias("max_len"),
        )
    )
    label_stats = most_common_labels(
        with_wording(spec).select("survey_id", "var_name", "wording").distinct()
    )
    return (
        survey_counts.join(layouts, "var_name")
        .join(label_stats, "var_name", "left")
        .fillna(0, ["wordings"])
    )


def label_drift_report(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = tuple(map(str.upper, SYMPTOM_COLUMNS)),
) -> DataFrame:
    """List the surveys whose fever or cough question labels differ from the most common ones, for manual review."""
    spec = Archive(spark, data_dir).record_spec.filter(col("var_name").isin(*variables))
    first_labels = distinct_by(
        spec.select("survey_id", "var_name", "label", "row_id"),
        ["survey_id", "var_name"],
        ["row_id"],
    )
    normalized_labels = with_wording(first_labels)
    # Safe to broadcast: there is one row per requested variable, regardless of the number of surveys.
    joined_df = normalized_labels.join(
        broadcast(most_common_labels(normalized_labels)), "var_name"
    )
    return joined_df.filter("wording != usual_label").select(
        "survey_id",
        "var_name",
        "wording",
        "usual_label",
        levenshtein("wording", "usual_label").alias("edit_distance"),
        col("wording").startswith(NOT_ASKED_PREFIX).alias("not_asked"),
    )
