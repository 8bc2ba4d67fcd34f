"""Three join-update strategies for applying a batch of corrections to a stored table of answers.

The table is initialized from the first batch of health records. For duplicate keys in a correction batch,
the first row is used. All three strategies are idempotent, and none inserts new keys.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinfold.operators.updates import (
    overwrite_from_lookup,
    replace_matched,
    update_matched,
)
from kinfold.plans.records import has_valid_key
from kinfold.sources.archive import HEALTH_KEY, Archive
from kinfold.sources.tables import VersionedTable
from kinfold.workspace import resolve_output_folder

STORED_COLUMNS = ["row_id", *HEALTH_KEY, "h22", "h31", "h31b"]
CORRECTED_FIELDS = ("h22", "h31")


def apply_delivery(
    health_df: DataFrame,
    path: str,
    update_fn: Callable[..., DataFrame],
    batch: int,
    fields: Sequence[str],
) -> DataFrame:
    """Apply one batch to the table at `path` with a join-update, and return the updated table.

    Only keys matched by this batch or the previous one are rewritten, unless the strategy affects every row.
    """
    missing_columns = sorted(
        (set(fields) & set(health_df.columns)) - set(STORED_COLUMNS)
    )
    if missing_columns:
        raise ValueError(
            f"The table holds no {', '.join(missing_columns)}; it has {', '.join(STORED_COLUMNS)}"
        )
    initial_df = (
        health_df.filter("batch = 0")
        .select(*STORED_COLUMNS)
        .distinct()
        .withColumn("matched", lit(False))
    )
    batch_df = health_df.filter(
        (col("batch") == batch) & has_valid_key(HEALTH_KEY)
    ).select(*STORED_COLUMNS)
    apply_updates = partial(
        update_fn,
        source=batch_df,
        keys=HEALTH_KEY,
        fields=fields,
        order=["row_id"],
        marker="matched",
    )

    table = VersionedTable(health_df.sparkSession, path, initial_df.schema, HEALTH_KEY)
    if not table.exists():
        table.replace(apply_updates(initial_df))
    elif update_fn is overwrite_from_lookup:
        table.replace(apply_updates(table.read()))
    else:
        affected_keys = batch_df.select(*HEALTH_KEY).unionByName(
            table.read().filter("matched").select(*HEALTH_KEY)
        )
        table.merge(apply_updates(table.read(only=affected_keys)))
    return table.read()


def update_matched_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: int = 1,
    fields: Sequence[str] = CORRECTED_FIELDS,
) -> DataFrame:
    """Update matched rows in `updated_answers` from a batch, including nulls; leave unmatched rows unchanged."""
    path = f"{resolve_output_folder(spark, output_dir)}/updated_answers"
    return apply_delivery(
        Archive(spark, data_dir).child_health, path, update_matched, batch, fields
    )


def overwrite_answers_from_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: int = 1,
    fields: Sequence[str] = CORRECTED_FIELDS,
) -> DataFrame:
    """Overwrite `fields` in `overwritten_answers` from a batch, setting them to null in unmatched rows."""
    path = f"{resolve_output_folder(spark, output_dir)}/overwritten_answers"
    return apply_delivery(
        Archive(spark, data_dir).child_health,
        path,
        overwrite_from_lookup,
        batch,
        fields,
    )


def replace_matched_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: int = 1,
    fields: Sequence[str] = CORRECTED_FIELDS,
) -> DataFrame:
    """Replace all rows for each matched key in `replaced_answers` with a single corrected row."""
    path = f"{resolve_output_folder(spark, output_dir)}/replaced_answers"
    return apply_delivery(
        Archive(spark, data_dir).child_health,
        path,
        replace_matched,
        batch,
        ["row_id", *fields],
    )
