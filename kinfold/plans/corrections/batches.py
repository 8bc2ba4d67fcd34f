"""Merge batches of health records into one row per child."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kinfold.functions.cells import parse_int_columns
from kinfold.operators.columns import union_branches
from kinfold.operators.lookups import merge_accumulate
from kinfold.operators.routing import route_first_match, split_where
from kinfold.operators.skew import repartition_for_tasks, join_skewed, task_count
from kinfold.plans.records import (
    get_latest_numeric_records,
    has_valid_key,
    deduplicate_by_key,
)
from kinfold.session import run_in_parallel
from kinfold.sources.archive import (
    BIRTH_KEY,
    HEALTH_KEY,
    SOURCE_COLUMNS,
    SYMPTOM_COLUMNS,
    Archive,
    get_table_schema,
)
from kinfold.sources.tables import VersionedTable, save_table
from kinfold.workspace import resolve_output_folder, new_scratch_folder

ANSWER_COLUMNS = [*SYMPTOM_COLUMNS, *SOURCE_COLUMNS]
LOG_COUNTS = ["rejected", "superseded", "inserted", "updated", "unchanged"]
LOG_SCHEMA = "survey_id bigint, batch int, " + ", ".join(
    f"{name} bigint" for name in LOG_COUNTS
)
# Number of consecutive `row_id`s kept in the same partition when batches are repartitioned.
RUN_ROWS = 4096


class HealthStore:
    """Versioned tables for child health records, rejected rows and the batch log.

    `health_records` holds one row per child, `health_quarantine` the rejected rows, and `health_batch_log`
    the committed batches. Each batch is written to all three under the same version. The log is written
    last, so an interrupted batch is completed by the next run and never applied twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.records = VersionedTable(
            spark,
            f"{folder}/health_records",
            get_table_schema("child_health"),
            HEALTH_KEY,
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/health_quarantine", self.records.schema
        )
        self.log = VersionedTable(spark, f"{folder}/health_batch_log", LOG_SCHEMA)

    def pending_batches(self, health_df: DataFrame) -> list[int]:
        """Return the unapplied batch numbers in order. Raise ValueError if one precedes an applied batch."""
        applied = {
            row.batch for row in self.log.read().select("batch").distinct().collect()
        }
        pending = sorted(
            {row.batch for row in health_df.select("batch").distinct().collect()}
            - applied
        )
        if pending and applied and pending[0] < max(applied):
            raise ValueError(
                f"Batch {pending[0]} arrived after batch {max(applied)} had been applied"
            )
        return pending

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert one batch, replacing the entire stored row with the latest row for each key."""
        version = self.log.next_version()
        valid_df, rejected_df = split_where(batch_df, has_valid_key(HEALTH_KEY))
        run_in_parallel(
            batch_df.sparkSession,
            lambda: self.quarantine.merge(rejected_df.distinct(), version),
            lambda: self.records.merge(
                deduplicate_by_key(valid_df, HEALTH_KEY, task_count(batch_df)), version
            ),
        )
        self.log.merge(self._tally(batch_df, version), version)

    def _tally(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Count the distinct rows of the batch stored as `version`, by survey and merge outcome."""
        upserted_df = self.records.changes(version)
        answers_sql = f"struct({', '.join(ANSWER_COLUMNS)})"
        previous_df = self.records.read(before=version, only=upserted_df).selectExpr(
            *HEALTH_KEY, f"{answers_sql} AS before"
        )
        outcome_conditions = {
            "inserted": "before IS NULL",
            "unchanged": f"before = {answers_sql}",
        }
        incoming_df = batch_df.selectExpr(
            "survey_id", "batch", "row_id", "'delivered' AS fate"
        )
        joined_df = join_skewed(
            upserted_df, previous_df, HEALTH_KEY, "left", tasks=task_count(upserted_df)
        )
        outcomes = union_branches(
            repartition_for_tasks(
                incoming_df, task_count(batch_df), ["row_id"]
            ).distinct(),
            self.quarantine.changes(version).withColumn("fate", lit("rejected")),
            route_first_match(joined_df, outcome_conditions, "updated", "fate"),
        )
        count_exprs = {name: f"count_if(fate = '{name}')" for name in LOG_COUNTS}
        count_exprs["superseded"] = (
            "count_if(fate = 'delivered') - count_if(fate != 'delivered')"
        )
        return outcomes.groupBy("survey_id", "batch").agg(
            *[expr(f"{sql} AS {name}") for name, sql in count_exprs.items()]
        )


def upsert_health_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending health record batches into a `HealthStore` in order, and log each batch's change counts."""
    health_df = Archive(spark, data_dir).child_health
    store = HealthStore(spark, resolve_output_folder(spark, output_dir))
    pending = store.pending_batches(health_df)
    # Partition the staged data by batch so that applying one batch does not scan the others.
    staging_dir = new_scratch_folder(spark)
    partition_exprs = [expr(f"row_id DIV {RUN_ROWS}")]
    save_table(
        repartition_for_tasks(
            health_df.filter(col("batch").isin(pending)),
            task_count(health_df),
            partition_exprs,
        ),
        staging_dir,
        ["batch"],
    )
    for batch in pending:
        batch_df = (
            spark.read.schema(health_df.schema)
            .option("basePath", staging_dir)
            .parquet(f"{staging_dir}/batch={batch}")
        )
        store.apply(batch_df.select(*health_df.columns))
    cumulative_window = Window.partitionBy("survey_id").orderBy("batch")
    return store.log.read().withColumn(
        "stored_rows", F.sum("inserted").over(cumulative_window)
    )


def accumulate_sparse_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all of a child's health records into the birth row, using later records only to fill nulls."""
    archive = Archive(spark, data_dir)
    births = get_latest_numeric_records(archive.births, BIRTH_KEY, "b8")
    answers = archive.child_health.select(
        *HEALTH_KEY, "row_id", *parse_int_columns(*SYMPTOM_COLUMNS)
    )
    join_keys = dict(zip(BIRTH_KEY, HEALTH_KEY))
    return merge_accumulate(
        births,
        [answers],
        join_keys,
        order="row_id",
        count="deliveries",
        like=archive.births,
    )
