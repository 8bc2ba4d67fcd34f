"""Review sheet generation: carry forward previous judgements and fall back to keyword guesses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kinfold.functions.paths import survey_name
from kinfold.operators.lookups import carry_forward, semi_filter
from kinfold.operators.routing import KeywordRule, classify_by_keywords, map_values
from kinfold.plans.flags.judgements import (
    EARLIER,
    REVIEWED,
    parse_judgements,
    filter_sheet_rows,
    filter_source_questions,
)
from kinfold.plans.selection.eligibility import ELIGIBLE_SCHEMA, select_surveys
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import read_stored_csv, materialize_csv
from kinfold.workspace import resolve_output_folder

# Keyword rules for question labels, in priority order: no care or not asked, informal care, formal care.
# The first matching rule applies.
GUESS_RULES = (
    KeywordRule(
        {"full_guess": "No", "any_guess": "No"},
        contains=["no treatment"],
        starts_with=["na -"],
        ends_with_exactly=["NA"],
    ),
    KeywordRule(
        {"full_guess": "No", "any_guess": "?"},
        contains=[
            "homeopathic",
            "shop",
            "market",
            "traditional",
            "friend",
            "church",
            "kiosk",
            "religious",
        ],
    ),
    KeywordRule(
        {"full_guess": "Yes", "any_guess": "Yes"},
        contains=["hospital", "government", "ngo", "welfare"],
    ),
)
DEFAULT_GUESS = {"full_guess": "?", "any_guess": "?"}

QUESTION_COLUMNS = (
    "row_id survey_id file_code record_name record_type_value var_name label start_pos len occurrences field_type"
).split()


def guess_flags(questions: DataFrame) -> DataFrame:
    """Add `full_guess` and `any_guess` based on keywords in each label."""
    return classify_by_keywords(questions, "label", GUESS_RULES, DEFAULT_GUESS)


def review_sheet(
    archive: Archive, eligible_surveys: DataFrame, drop_rejected: bool = False
) -> DataFrame:
    """Return the eligible surveys' care source questions, each with its previous judgement or else a keyword guess.

    `drop_rejected` excludes questions whose `any_guess` is "No".
    """
    questions = semi_filter(
        filter_source_questions(archive.record_spec).select(*QUESTION_COLUMNS),
        eligible_surveys,
        ["survey_id"],
    )
    previous_sheet = filter_sheet_rows(archive.flag_sheets, EARLIER).withColumnRenamed(
        "file_code", "survey_name"
    )
    sheet = carry_forward(
        questions.withColumn("survey_name", survey_name()),
        previous_sheet,
        on=["survey_name", "var_name"],
        columns=["full_treat", "any_treat", "note"],
        order="row_id",
        fallback=guess_flags,
    )
    if drop_rejected:
        sheet = sheet.filter("any_guess IS DISTINCT FROM 'No'")
    return sheet.select(
        *QUESTION_COLUMNS, "full_guess", "note", "any_guess", "any_treat", "full_treat"
    )


def question_flag_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    eligible_dir: str | None = None,
    drop_rejected: bool = False,
) -> DataFrame:
    """Build the sheet that analysts use to review each care source. Writes the `review_sheet` CSV.

    Reads the eligible surveys from `eligible_dir` if given; otherwise selects and writes them first.
    """
    archive = Archive(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    if eligible_dir is None:
        eligible_surveys = materialize_csv(
            select_surveys(archive), f"{output_root}/eligible_surveys"
        )
    else:
        eligible_surveys = read_stored_csv(spark, eligible_dir, ELIGIBLE_SCHEMA)
    return materialize_csv(
        review_sheet(archive, eligible_surveys, drop_rejected),
        f"{output_root}/review_sheet",
    )


def keyword_guess_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of keyword guesses against final judgements, with each verdict's share per guess."""
    guesses = guess_flags(
        parse_judgements(Archive(spark, data_dir).flag_sheets, REVIEWED)
    )
    unpivoted = guesses.selectExpr(
        "stack(2, 'full', full_guess, full_treat, 'any', any_guess, any_treat) AS (target, guess, verdict)"
    )
    verdicts = map_values(unpivoted, "verdict", {1: "Yes", 0: "No"}, "Open")
    counts = verdicts.groupBy("target", "guess", "verdict").agg(
        count("*").alias("questions")
    )
    total_per_guess = F.sum("questions").over(Window.partitionBy("target", "guess"))
    return counts.withColumn("share", col("questions") / total_per_guess)
