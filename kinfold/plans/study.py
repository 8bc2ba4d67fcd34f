"""End-to-end fever study pipeline, from the archive's tables to the final table, as one restartable job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from kinfold.operators.aggregates import count_by_source
from kinfold.operators.routing import route_first_match
from kinfold.plans.fever.outcomes import OUTCOME_COLUMNS, classify_children
from kinfold.plans.fever.summaries import build_national_summary, summarise_by_region
from kinfold.plans.fever.symptoms import MAX_AGE
from kinfold.plans.flags.judgements import (
    REVIEWED,
    compute_sheet_hash,
    apply_reviewed_sheet,
)
from kinfold.plans.flags.sheet import QUESTION_COLUMNS, review_sheet
from kinfold.plans.indicators.national import join_national_indicators
from kinfold.plans.indicators.nearest_year import attach_indicators
from kinfold.plans.selection.availability import compute_data_availability
from kinfold.plans.selection.eligibility import DOWNLOAD_KEY, select_surveys
from kinfold.plans.stages import Stages
from kinfold.session import run_in_parallel
from kinfold.sources.archive import (
    BIRTH_KEY,
    HEALTH_KEY,
    SOURCE_COLUMNS,
    SYMPTOM_COLUMNS,
    WOMAN_KEY,
    Archive,
)
from kinfold.sources.csv_files import write_csv
from kinfold.sources.filesystem import is_complete
from kinfold.workspace import materialize, resolve_output_folder

CHILDREN = "study/child_outcomes"
NATIONAL = "study/national_fever"

REQUIRED_COLUMNS = {
    "births": ["row_id", *BIRTH_KEY, "b8"],
    "women": ["row_id", *WOMAN_KEY, "v001", "v005", "v024"],
    "child_health": ["row_id", *HEALTH_KEY, *SYMPTOM_COLUMNS, *SOURCE_COLUMNS],
    "flag_sheets": [
        "row_id",
        "sheet",
        "survey_id",
        "file_code",
        "var_name",
        "full_treat",
        "any_treat",
        "note",
    ],
    "record_spec": QUESTION_COLUMNS,
    "downloads": ["row_id", *DOWNLOAD_KEY],
    "countries": ["iso3", "short_code", "endemic"],
    "indicators": ["file_name", "line_no", "country_code"],
}


def run_stages(archive: Archive, output_dir: str, max_age: int) -> dict[str, DataFrame]:
    """Run any incomplete or stale stages of the study in `output_dir`, and return the saved tables."""
    archive.check(REQUIRED_COLUMNS)
    stages = Stages(archive.spark, output_dir)
    outcome_stages = stages.depending_on(compute_sheet_hash(archive, REVIEWED), max_age)

    def run_selection() -> dict[str, DataFrame]:
        availability = stages.table(
            "study/availability", lambda: compute_data_availability(archive)
        )
        eligible = stages.table(
            "study/eligible_surveys", lambda: select_surveys(archive, availability)
        )
        questions = stages.table(
            "study/review_sheet", lambda: review_sheet(archive, eligible)
        )
        stages.output("review_sheet", partial(write_csv, questions))
        return {
            "availability": availability,
            "eligible": eligible,
            "question": questions,
        }

    def run_summaries() -> dict[str, DataFrame]:
        children = outcome_stages.table(
            CHILDREN,
            lambda: classify_children(archive, max_age).select(*OUTCOME_COLUMNS),
        )
        regional = outcome_stages.table(
            "study/regional_fever", lambda: summarise_by_region(children)
        )
        national = outcome_stages.table(
            NATIONAL, lambda: build_national_summary(regional, archive.record_spec)
        )
        return {"regional": regional, "national": national}

    run_indicators = partial(
        stages.table, "study/survey_indicators", lambda: attach_indicators(archive)
    )
    selection, summaries, indicators = run_in_parallel(
        archive.spark, run_selection, run_summaries, run_indicators
    )
    final_df = outcome_stages.table(
        "study/national_with_indicators",
        lambda: join_national_indicators(summaries["national"], indicators),
    )
    outcome_stages.output("national_with_indicators", partial(write_csv, final_df))
    return {**selection, **summaries, "indicator": indicators, "final": final_df}


def fever_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet_csv: str | None = None,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Run every stage of the fever study, and return per-survey row counts for each stage's output.

    Each stage is saved as a table under `study` and read back by downstream stages. `sheet_csv` is the path to a
    completed review sheet. Rerunning with the same `output_dir` recomputes only incomplete stages and those
    affected by a changed sheet or age limit; use a new `output_dir` for new data.
    """
    archive = apply_reviewed_sheet(Archive(spark, data_dir), sheet_csv)
    tables = run_stages(archive, resolve_output_folder(spark, output_dir), max_age)
    outputs = {f"{name}_rows": table for name, table in tables.items()}
    counts = count_by_source(
        ["survey_id"],
        {**outputs, "logged": archive.downloads, "described": archive.record_spec},
    )
    return counts.filter("logged > 0 OR described > 0").select("survey_id", *outputs)


def _load_run_outcomes(
    spark: SparkSession, output_dir: str, run_name: str
) -> tuple[DataFrame, DataFrame]:
    """Load a saved study's treatment rates and treated children, with columns named after `run_name`."""
    rate_exprs = [
        f"fever_{kind}_treat_prop AS {run_name}_{kind}_prop" for kind in ("full", "any")
    ]
    rates = spark.read.parquet(f"{output_dir}/{NATIONAL}").selectExpr(
        "survey_id", f"true AS in_{run_name}", *rate_exprs
    )
    children = spark.read.parquet(f"{output_dir}/{CHILDREN}").selectExpr(
        *BIRTH_KEY, f"2 * full_treat + any_treat AS {run_name}"
    )
    return rates, children.filter(f"{run_name} > 0")


def apply_returned_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    sheet_csv: str | None = None,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Apply a completed review sheet to a finished fever study, and report how each survey's treatment rates changed.

    Updates the study in `output_dir` using `sheet_csv`, or the archive's sheet by default. Only the stages that
    depend on the sheet and the age limit are recomputed, and only if either has changed.
    """
    archive = apply_reviewed_sheet(Archive(spark, data_dir), sheet_csv)
    if not all(
        is_complete(spark, f"{output_dir}/{stage}") for stage in (CHILDREN, NATIONAL)
    ):
        raise FileNotFoundError(
            f"{output_dir} holds no finished study; run fever_study_run first"
        )
    old_rates, old_children = map(
        materialize, _load_run_outcomes(spark, output_dir, "old")
    )
    published = run_stages(archive, output_dir, max_age)["final"].selectExpr(
        "survey_id", "true AS published"
    )
    new_rates, new_children = _load_run_outcomes(spark, output_dir, "new")

    reclassified = old_children.join(new_children, list(BIRTH_KEY), "full").filter(
        "old IS DISTINCT FROM new"
    )
    surveys = old_rates.join(new_rates, "survey_id", "full")
    surveys = surveys.join(
        reclassified.groupBy("survey_id").count(), "survey_id", "left"
    ).join(published, "survey_id", "left")
    status_rules = {
        "added": "in_old IS NULL",
        "dropped": "in_new IS NULL",
        "changed": "count > 0",
    }
    return route_first_match(surveys, status_rules, "same", name="status").select(
        "survey_id",
        "status",
        expr("if(in_old AND in_new, coalesce(count, 0), NULL) AS reclassified"),
        *old_rates.columns[2:],
        *new_rates.columns[2:],
        isnotnull("published").alias("published"),
    )
