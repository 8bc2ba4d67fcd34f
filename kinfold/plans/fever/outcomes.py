"""Per-child age, illness and treatment flags, with sampling weights.

A case is a young child with fever. Surveys that report no fever at all use acute respiratory infection (ARI)
instead. A case had full or any treatment if care was sought at a source with that flag on the review sheet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kinfold.functions.cells import WEIGHT_SCALE, as_flag
from kinfold.operators.aggregates import flag_any_by
from kinfold.operators.columns import derive_columns
from kinfold.operators.skew import join_small_side
from kinfold.plans.fever.symptoms import (
    FEVER,
    MAX_AGE,
    RESPIRATORY_INFECTION,
    source_bit,
    source_bitmask,
)
from kinfold.plans.flags.judgements import (
    REVIEWED,
    get_reviewed_surveys,
    parse_judgements,
    apply_reviewed_sheet,
)
from kinfold.plans.records import get_births_with_health, join_mothers
from kinfold.plans.scope import filter_archive
from kinfold.sources.archive import BIRTH_KEY, Archive
from kinfold.sources.tables import save_table
from kinfold.workspace import materialize, resolve_output_folder

OUTCOME_COLUMNS = [
    *BIRTH_KEY,
    "region",
    "cluster",
    "weight",
    "use_ari",
    "young",
    "is_case",
    "full_treat",
    "any_treat",
]


def survey_rules(archive: Archive) -> DataFrame:
    """Return each reviewed survey's case definition and its care source bitmasks for full and any treatment."""
    judgements = parse_judgements(archive.flag_sheets, REVIEWED).withColumn(
        "bit", source_bit()
    )
    rules = judgements.groupBy("survey_id").agg(
        expr("bit_or(if(full_treat = 1, bit, 0)) AS full_sources"),
        expr("bit_or(if(any_treat = 1, bit, 0)) AS any_sources"),
    )
    rules = flag_any_by(
        archive.child_health, rules, ["survey_id"], has_fever_data=FEVER
    )
    return rules.selectExpr(
        "survey_id", "1 - has_fever_data AS use_ari", "full_sources", "any_sources"
    )


def classify_children(
    archive: Archive, max_age: int = MAX_AGE, mother_numbers: Sequence[str] = ()
) -> DataFrame:
    """Classify the latest record of each birth in a reviewed survey whose mother has a sampling weight.

    Returns `OUTCOME_COLUMNS` plus the age `b8`, the `sources` bitmask and the `mother_numbers` columns.
    Unreviewed surveys are filtered out before any shuffle.
    """
    health_columns = {
        "fever": expr(FEVER),
        "ari": expr(RESPIRATORY_INFECTION),
        "sources": source_bitmask(),
    }
    rules = survey_rules(archive)
    # Materialize the survey list so it is computed once for all three tables, and so the broadcast decision
    # uses its own size rather than that of the review sheets.
    archive = filter_archive(
        archive, materialize(get_reviewed_surveys(archive, REVIEWED))
    )
    children = get_births_with_health(archive, ["b8"], health_columns)
    weighted_children = join_mothers(
        children, archive, "v005", "v024", "v001", *mother_numbers
    ).filter("v005 IS NOT NULL")
    children_with_rules = join_small_side(
        weighted_children, rules, ["survey_id"], like=archive.births
    )
    return derive_columns(
        children_with_rules.withColumnsRenamed({"v024": "region", "v001": "cluster"}),
        weight=f"v005 / {WEIGHT_SCALE}",
        young=as_flag(col("b8") < max_age),
        is_case=as_flag("young = 1 AND if(use_ari = 1, ari, fever)"),
        full_treat=as_flag("is_case = 1 AND sources & full_sources != 0"),
        any_treat=as_flag("is_case = 1 AND sources & any_sources != 0"),
    )


def child_fever_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_age: int = MAX_AGE,
    sheet_csv: str | None = None,
) -> DataFrame:
    """Classify each child by age, illness and treatment. Writes the `child_outcomes` table used by the summaries.

    `sheet_csv` is the path to a completed review sheet that overrides the archive's judgements.
    """
    archive = apply_reviewed_sheet(Archive(spark, data_dir), sheet_csv)
    children = classify_children(archive, max_age).select(*OUTCOME_COLUMNS)
    return save_table(
        children, f"{resolve_output_folder(spark, output_dir)}/child_outcomes"
    )
