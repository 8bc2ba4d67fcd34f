"""Text classifier, trained on past judgements, for question labels that name a source of full treatment."""

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, isnotnull

from kinfold.functions.cells import as_flag
from kinfold.functions.text import normalize_label, is_non_blank, word_set
from kinfold.operators.skew import join_small_side
from kinfold.plans.flags.judgements import REVIEWED, parse_judgements
from kinfold.plans.models.logistic import (
    fit_logistic,
    held_out,
    count_training_examples,
)
from kinfold.sources.archive import Archive
from kinfold.sources.filesystem import list_complete_subfolders
from kinfold.workspace import resolve_output_folder

# Feature hashing keeps the model size independent of the vocabulary.
NUM_WORD_FEATURES = 1 << 15
L2_PENALTY = 0.01


def _with_word_features(df: DataFrame) -> DataFrame:
    words_df = df.withColumn(
        "words", coalesce(word_set(normalize_label("label")), array())
    )
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_WORD_FEATURES
    ).transform(words_df)


def _list_saved_models(spark: SparkSession, models_dir: str) -> list[str]:
    """List fully saved models, oldest first. Checks `data` because the coefficients are written last."""
    return [
        f"{models_dir}/{name}"
        for name in list_complete_subfolders(spark, models_dir, inner="data")
    ]


def score_questions(
    questions: DataFrame, model: LogisticRegressionModel | str
) -> DataFrame:
    """Add the `probability` that each row's `label` indicates full treatment, and the `predicted` flag.

    `model` is a fitted model or the models directory written by `learn_question_flags`, in which case the latest
    model is loaded. Each distinct label is scored once.
    """
    if isinstance(model, str):
        model_paths = _list_saved_models(questions.sparkSession, model)
        if not model_paths:
            raise FileNotFoundError(f"No model is stored in {model}")
        model = LogisticRegressionModel.load(model_paths[-1])
    scored = model.transform(_with_word_features(questions.select("label").distinct()))
    probabilities = scored.select(
        "label", vector_to_array(col("probability"))[1].alias("probability")
    )
    return join_small_side(questions, probabilities, ["label"], "left").select(
        *questions.columns,
        "probability",
        as_flag("probability >= 0.5").alias("predicted"),
    )


def learn_question_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a bag-of-words classifier on reviewed labels to replace the keyword heuristic, and score the sheet.

    Every fifth survey is held out. Saves the model under `question_flag_models` for use by `score_questions`.
    """
    questions = parse_judgements(Archive(spark, data_dir).flag_sheets, REVIEWED).select(
        "row_id",
        "survey_id",
        "var_name",
        held_out("survey_id").alias("held_out"),
        expr("if(full_treat IN (0, 1), full_treat, NULL) AS actual"),
        "label",
    )
    questions = questions.filter(isnotnull("survey_id") & is_non_blank("label"))
    model = fit_logistic(
        _with_word_features(count_training_examples(questions, ["label"])), L2_PENALTY
    )
    model.save(
        f"{resolve_output_folder(spark, output_dir)}/question_flag_models/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    )
    return score_questions(questions, model).drop("label")
