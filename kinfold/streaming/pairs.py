"""Stream-stream join of births and health records, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kinfold.operators.columns import union_branches
from kinfold.operators.skew import with_join_hint, left_join_many
from kinfold.plans.records import has_valid_key
from kinfold.sources.archive import BIRTH_KEY, HEALTH_KEY, Archive
from kinfold.sources.tables import VersionedTable
from kinfold.streaming.live import (
    LiveTable,
    append_sink,
    foreach_batch_sink,
    period_partition_sql,
)
from kinfold.workspace import materialize, resolve_output_folder

# A birth and a health record belong to the same load if their load times differ by at most this many hours.
PAIR_WINDOW_HOURS = 168
# Bucket load times by the window length, so that a row can only match in its own or an adjacent bucket.
WEEK_BUCKET_SQL = f"unix_seconds(loaded_at) DIV {PAIR_WINDOW_HOURS * 3600}"


def _within_pair_window_sql(birth_ts: str, health_ts: str) -> str:
    interval = f"INTERVAL {PAIR_WINDOW_HOURS} HOURS"
    return f"{health_ts} >= {birth_ts} - {interval} AND {health_ts} <= {birth_ts} + {interval}"


def _join_births_to_health(births_df: DataFrame, health_df: DataFrame) -> DataFrame:
    key_condition = " AND ".join(f"birth.{name} = health.{name}" for name in BIRTH_KEY)
    join_condition = expr(
        f"{key_condition} AND {_within_pair_window_sql('birth.loaded_at', 'health.loaded_at')}"
    )
    return (
        births_df.alias("birth")
        .join(health_df.alias("health"), join_condition)
        .selectExpr(
            "birth.row_id AS birth_row_id",
            "health.row_id AS health_row_id",
            *[f"birth.{name}" for name in [*BIRTH_KEY, "b8"]],
            "health.h22",
            "health.h31",
        )
    )


def _explode_adjacent_weeks(df: DataFrame) -> DataFrame:
    return df.withColumn("week", expr("explode(sequence(week - 1, week + 1))"))


def join_pairs_by_week(births_df: DataFrame, health_df: DataFrame) -> DataFrame:
    """Join stored rows in the same or adjacent weeks, splitting skewed (child, week) keys across tasks."""
    join_keys = [*BIRTH_KEY, "week"]
    births_df = _explode_adjacent_weeks(
        births_df.selectExpr(
            *join_keys, "row_id AS birth_row_id", "loaded_at AS birth_at", "b8"
        )
    )
    health_df = health_df.selectExpr(
        *join_keys, "row_id AS health_row_id", "loaded_at AS health_at", "h22", "h31"
    )
    return left_join_many(births_df, health_df, join_keys).filter(
        _within_pair_window_sql("birth_at", "health_at")
    )


def _join_pairs_with_history(
    births_df: DataFrame, health_df: DataFrame, path: str
) -> LiveTable:
    """Join each batch's new rows to each other and to their surveys' stored rows from the same or adjacent weeks."""
    union_df = union_branches(
        births_df.withColumn("is_birth", lit(True)),
        health_df.withColumn("is_birth", lit(False)),
    )
    union_df = union_df.withColumn("week", expr(WEEK_BUCKET_SQL))
    arrivals_table = VersionedTable(
        union_df.sparkSession,
        f"{path}_arrivals",
        union_df.schema,
        part=period_partition_sql("week"),
    )
    pairs_table = VersionedTable(
        union_df.sparkSession, path, _join_births_to_health(births_df, health_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = arrivals_table.read(
            before=batch_id, only=_explode_adjacent_weeks(batch_df)
        )
        if batch_id > 0:
            history_df = materialize(history_df)
        arrivals_table.merge(
            batch_df.distinct().join(
                with_join_hint(history_df), ["is_birth", "row_id"], "left_anti"
            ),
            batch_id,
        )
        new_df = arrivals_table.changes(batch_id)
        new_birth_pairs_df = join_pairs_by_week(
            new_df.filter("is_birth"),
            history_df.unionByName(new_df).filter("NOT is_birth"),
        )
        old_birth_pairs_df = join_pairs_by_week(
            history_df.filter("is_birth"), new_df.filter("NOT is_birth")
        )
        pairs_table.merge(new_birth_pairs_df.unionByName(old_birth_pairs_df), batch_id)

    return foreach_batch_sink(union_df, pairs_table, process_batch)


def live_birth_health_pairs(
    births_df: DataFrame,
    health_df: DataFrame,
    folder: str,
    max_delay: str | None = None,
) -> LiveTable:
    """Build `birth_health_pairs` from streams of births and health records.

    By default, late data is never dropped. If the sources guarantee a `max_delay`, such as "60 days", Spark's
    native stream-stream join is used instead, with watermarks to evict old state.
    """
    path = f"{folder}/birth_health_pairs"
    births_df = births_df.filter(has_valid_key(BIRTH_KEY)).select(
        "row_id", *BIRTH_KEY, "b8", "loaded_at"
    )
    health_df = health_df.filter(has_valid_key(HEALTH_KEY)).withColumnRenamed(
        "hidx", "bidx"
    )
    health_df = health_df.select("row_id", *BIRTH_KEY, "h22", "h31", "loaded_at")
    if max_delay is None:
        return _join_pairs_with_history(births_df, health_df, path)
    health_df = health_df.withWatermark("loaded_at", max_delay).dropDuplicates(
        ["row_id", "loaded_at"]
    )
    return append_sink(
        _join_births_to_health(
            births_df.withWatermark("loaded_at", max_delay), health_df
        ),
        path,
    )


def stream_birth_health_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Join each birth to the same child's health records that were loaded within a week of it."""
    archive = Archive(spark, data_dir)
    births_df, health_df = (
        archive.stream(table, files_per_batch) for table in ("births", "child_health")
    )
    return live_birth_health_pairs(
        births_df, health_df, resolve_output_folder(spark, output_dir), max_delay
    ).catch_up()
