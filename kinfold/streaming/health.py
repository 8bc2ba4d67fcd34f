"""Streaming tables built from health records, where any row may correct or duplicate an earlier one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from kinfold.functions.cells import WEIGHT_SCALE, parse_int_columns
from kinfold.operators.columns import derive_columns, project
from kinfold.operators.ordering import last_row_per_key
from kinfold.operators.routing import split_where
from kinfold.operators.skew import with_join_hint
from kinfold.plans.fever.symptoms import MAX_AGE
from kinfold.plans.records import get_births_with_mothers, has_valid_key
from kinfold.sources.archive import HEALTH_KEY, SYMPTOM_COLUMNS, Archive
from kinfold.sources.tables import VersionedTable
from kinfold.streaming.live import (
    LiveTable,
    add_to_totals,
    foreach_batch_sink,
    period_partition_sql,
)
from kinfold.workspace import resolve_output_folder, new_scratch_folder

MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000

# Running totals are kept in whole millionths so that adding and retracting a weight causes no rounding error.
CONTRIBUTION_TYPE = "struct<region: int, millionths: double, fever: int>"
CONTRIBUTIONS_SCHEMA = f"survey_id bigint, caseid string, hidx string, row_id bigint, share {CONTRIBUTION_TYPE}, previous_share {CONTRIBUTION_TYPE}"
FEVER_TOTALS_SCHEMA = (
    "survey_id bigint, region int, children bigint, answered_millionths double, fever_millionths double, "
    "answered_weight double, fever_weight double, fever_prop double"
)


def get_newer_records(
    batch_df: DataFrame, table: VersionedTable, version: int
) -> DataFrame:
    """Return the batch's latest row per key if it is newer than any stored row, which is attached as `replaced`."""
    stored_df = table.read(before=version, only=batch_df).select(
        *table.keys, struct("*").alias("replaced")
    )
    latest_df = last_row_per_key(batch_df, table.keys, "row_id").join(
        with_join_hint(stored_df), table.keys, "left"
    )
    return latest_df.filter("replaced IS NULL OR row_id > replaced.row_id")


def live_health_records(health_df: DataFrame, folder: str) -> LiveTable:
    """Build `latest_health` from a stream of health records. Invalid keys go to `latest_health_quarantine`."""
    df = health_df.select(*HEALTH_KEY, "row_id", *SYMPTOM_COLUMNS, "batch", "loaded_at")
    latest_table = VersionedTable(
        df.sparkSession, f"{folder}/latest_health", df.schema, HEALTH_KEY
    )
    quarantine_table = VersionedTable(
        df.sparkSession, f"{folder}/latest_health_quarantine", df.schema, ["row_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_where(batch_df, has_valid_key(HEALTH_KEY))
        quarantine_table.merge(invalid_df.distinct(), batch_id)
        latest_table.merge(
            get_newer_records(valid_df, latest_table, batch_id), batch_id
        )

    return foreach_batch_sink(df, latest_table, process_batch)


def stream_health_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each child's latest health record. A row that arrives after its own correction is ignored."""
    health_df = Archive(spark, data_dir).stream("child_health", files_per_batch)
    return live_health_records(
        health_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


def _compute_contribution_deltas(contributions_df: DataFrame) -> DataFrame:
    """Convert new `fever_shares` rows to regional deltas that add each contribution and retract the previous one."""
    additions_df, retractions_df = (
        contributions_df.filter(f"{column} IS NOT NULL").selectExpr(
            "survey_id",
            f"{column}.region",
            f"{sign}L AS children",
            f"{sign} * {column}.millionths AS answered_millionths",
            f"{sign} * {column}.millionths * {column}.fever AS fever_millionths",
        )
        for column, sign in (("share", 1), ("previous_share", -1))
    )
    return additions_df.unionByName(retractions_df)


def live_regional_fever(
    health_df: DataFrame, children_df: DataFrame, folder: str
) -> LiveTable:
    """Build `live_regional_fever` from a stream of health records.

    `children_df` holds the health key, `region` and weight in `millionths` of each eligible child. Each
    child's current contribution is stored in `fever_shares` so that a correction can retract it.
    """
    contributions_table = VersionedTable(
        health_df.sparkSession,
        f"{folder}/fever_shares",
        CONTRIBUTIONS_SCHEMA,
        HEALTH_KEY,
    )
    totals_table = VersionedTable(
        health_df.sparkSession,
        f"{folder}/live_regional_fever",
        FEVER_TOTALS_SCHEMA,
        ["survey_id"],
    )
    eligible_table = VersionedTable(
        health_df.sparkSession,
        new_scratch_folder(health_df.sparkSession),
        children_df.schema,
        HEALTH_KEY,
    )
    eligible_table.replace(children_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        eligible_df = eligible_table.read(only=batch_df)
        updates_df = derive_columns(
            get_newer_records(batch_df, contributions_table, batch_id).join(
                with_join_hint(eligible_df), list(HEALTH_KEY), "left"
            ),
            share="if(h22 IN (0, 1) AND millionths IS NOT NULL, struct(region, millionths, h22), NULL)",
            previous_share="replaced.share",
        )
        contributions_table.merge(updates_df, batch_id)
        deltas_df = _compute_contribution_deltas(contributions_table.changes(batch_id))
        regional_totals_df = derive_columns(
            add_to_totals(
                totals_table, deltas_df, ["survey_id", "region"], batch_id
            ).filter("children > 0"),
            answered_weight=f"answered_millionths / {WEIGHT_SCALE}",
            fever_weight=f"fever_millionths / {WEIGHT_SCALE}",
            fever_prop="try_divide(fever_weight, answered_weight)",
        )
        totals_table.merge(regional_totals_df, batch_id, clear=deltas_df)

    responses_df = health_df.filter(has_valid_key(HEALTH_KEY)).select(
        *HEALTH_KEY, "row_id", *parse_int_columns("h22")
    )
    writer = foreach_batch_sink(responses_df, totals_table, process_batch).writer
    return LiveTable(
        writer, lambda: project(totals_table.read(), drop=["*_millionths"])
    )


def stream_regional_fever_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    max_age: int = MAX_AGE,
) -> DataFrame:
    """Maintain the weighted fever prevalence among young children per region, applying corrections."""
    archive = Archive(spark, data_dir)
    eligible_df = get_births_with_mothers(archive, ["b8"], ["v005", "v024"]).filter(
        col("b8") < max_age
    )
    children_df = eligible_df.selectExpr(
        "survey_id", "caseid", "bidx AS hidx", "v024 AS region", "v005 AS millionths"
    )
    health_df = archive.stream("child_health", files_per_batch)
    return live_regional_fever(
        health_df, children_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


def live_load_volume(health_df: DataFrame, folder: str) -> LiveTable:
    """Build `daily_load_volume` from a stream of health records. `load_receipts` holds the deduplication state."""
    spark = health_df.sparkSession
    group_keys = ["survey_id", "day_start"]
    # Truncate relative to the epoch to get UTC days regardless of the session time zone.
    day_start_sql = f"timestamp_micros(unix_micros(loaded_at) - pmod(unix_micros(loaded_at), {MICROSECONDS_PER_DAY}))"
    df = health_df.withColumn("unusable", ~has_valid_key(HEALTH_KEY))
    df = df.selectExpr(
        "row_id",
        "survey_id",
        f"{day_start_sql} AS day_start",
        "batch > 0 AS correction",
        "unusable",
    )
    receipt_schema = df.selectExpr("*", "1L AS copies", "true AS seen_before").schema
    partition_sql = period_partition_sql(
        f"unix_micros(day_start) DIV {MICROSECONDS_PER_DAY}"
    )
    receipts_table = VersionedTable(
        spark, f"{folder}/load_receipts", receipt_schema, part=partition_sql
    )
    metrics = {
        "received": "copies",
        "distinct_rows": "bigint(NOT seen_before)",
        "corrections": "bigint(NOT seen_before AND correction)",
        "unusable": "bigint(NOT seen_before AND unusable)",
    }
    volume_schema = "survey_id bigint, day_start timestamp, " + ", ".join(
        f"{name} bigint" for name in metrics
    )
    volume_table = VersionedTable(
        spark, f"{folder}/daily_load_volume", volume_schema, group_keys
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = receipts_table.read(before=batch_id, only=batch_df).filter(
            "NOT seen_before"
        )
        counts_df = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies"))
        flagged_df = counts_df.join(
            with_join_hint(seen_df.selectExpr("row_id", "true AS seen_before")),
            "row_id",
            "left",
        )
        receipts_table.merge(flagged_df.fillna(False, ["seen_before"]), batch_id)
        deltas_df = receipts_table.changes(batch_id).selectExpr(
            *group_keys, *[f"{sql} AS {name}" for name, sql in metrics.items()]
        )
        volume_table.merge(
            add_to_totals(volume_table, deltas_df, group_keys, batch_id), batch_id
        )

    return foreach_batch_sink(df, volume_table, process_batch)


def stream_daily_load_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor load volume by survey and UTC day: rows received, distinct rows, corrections and invalid keys."""
    health_df = Archive(spark, data_dir).stream("child_health", files_per_batch)
    return live_load_volume(
        health_df, resolve_output_folder(spark, output_dir)
    ).catch_up()
