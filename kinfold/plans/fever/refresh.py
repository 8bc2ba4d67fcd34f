"""Incremental refresh of stored regional results, recomputing only the surveys that changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from kinfold.plans.fever.outcomes import classify_children
from kinfold.plans.fever.summaries import summarise_by_region
from kinfold.plans.scope import filter_archive
from kinfold.sources.archive import Archive
from kinfold.sources.tables import VersionedTable
from kinfold.workspace import materialize, resolve_output_folder

REFRESHED_SCHEMA = (
    "survey_id bigint, region int, total_young double, fever_count double, full_treat_count double, "
    "any_treat_count double, previous_fever_count double, refreshed boolean"
)


def refresh_surveys(
    table: VersionedTable, archive: Archive, changed_surveys: DataFrame
) -> None:
    """Replace the stored rows of `changed_surveys`. Other surveys are filtered out at the scan, before any shuffle."""
    recomputed = summarise_by_region(
        classify_children(filter_archive(archive, changed_surveys))
    )
    baseline = table.read().selectExpr(
        "survey_id AS stored_survey", "region AS stored_region", "previous_fever_count"
    )
    updates = recomputed.join(
        baseline, expr("survey_id = stored_survey AND region <=> stored_region"), "left"
    )
    table.merge(updates.withColumn("refreshed", lit(True)), clear=changed_surveys)


def refresh_changed_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute regional results only for surveys with new corrections.

    Maintains and returns the `regional_results` table, initialised from the first batch of health records.
    `previous_fever_count` holds the count from that initial load. The `corrections_seen` checkpoint tracks
    processed corrections and is written last, so later runs skip them and an interrupted run is reprocessed.
    """
    archive = Archive(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    table = VersionedTable(
        spark, f"{output_root}/regional_results", REFRESHED_SCHEMA, ["survey_id"]
    )
    if not table.exists():
        initial_archive = archive.with_tables(
            child_health=archive.child_health.filter("batch = 0")
        )
        regional = summarise_by_region(classify_children(initial_archive))
        table.replace(
            regional.selectExpr(
                "*", "fever_count AS previous_fever_count", "false AS refreshed"
            )
        )

    corrections = archive.child_health.filter("batch != 0").groupBy("survey_id")
    correction_stats = corrections.agg(
        count("*").alias("corrections"), F.max("row_id").alias("last_row_id")
    )
    checkpoint = VersionedTable(
        spark, f"{output_root}/corrections_seen", correction_stats.schema, ["survey_id"]
    )
    changed_surveys = materialize(
        correction_stats.join(checkpoint.read(), correction_stats.columns, "left_anti")
    )
    if not changed_surveys.isEmpty():
        refresh_surveys(table, archive, changed_surveys)
        checkpoint.merge(changed_surveys)
    return table.read()
