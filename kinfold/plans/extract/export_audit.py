"""Reconcile a CSV export with its source table before delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, to_json, xxhash64

from kinfold.functions.text import regex_group
from kinfold.operators.columns import union_branches
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import read_stored_csv, write_per_survey
from kinfold.sources.listing import list_files
from kinfold.workspace import resolve_output_folder


def _survey_checksums(df: DataFrame, prefix: str) -> DataFrame:
    """Compute each survey's row count and an order-independent checksum (the sum of its row hashes)."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20, 0)")
    return df.groupBy("survey_id").agg(
        count("*").alias(f"{prefix}_rows"), F.sum(row_hash).alias(f"{prefix}_hash")
    )


def audit_record_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    table: str = "households",
) -> DataFrame:
    """Count each survey's exported files and rows, and flag it `intact` if its checksum matches the source table.

    Audits the export in `export_dir`, or writes one first if none is given. Only per-survey aggregates are shuffled.
    """
    source_df = Archive(spark, data_dir).table(table).replace("", None)
    if export_dir is None:
        export_dir = f"{resolve_output_folder(spark, output_dir)}/{table}_export"
        write_per_survey(source_df, export_dir)
    survey_id = (
        regex_group("folder", r"/survey=(-?[0-9]+)/\z")
        .try_cast("bigint")
        .alias("survey_id")
    )
    metrics = union_branches(
        list_files(spark, export_dir, "*.csv")
        .groupBy(survey_id)
        .agg(count("*").alias("files")),
        _survey_checksums(source_df, "table"),
        _survey_checksums(
            read_stored_csv(spark, export_dir, source_df.schema), "exported"
        ),
    )
    count_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("files", "table_rows", "exported_rows")
    ]
    return metrics.groupBy("survey_id").agg(
        *count_exprs, expr("max(table_hash) <=> max(exported_hash) AS intact")
    )
