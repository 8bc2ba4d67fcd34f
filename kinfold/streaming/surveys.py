"""Streaming tables that track survey downloads, input file readiness and case data availability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_extract

from kinfold.functions.cells import as_flag
from kinfold.functions.paths import FILE_CODE_PATTERN, file_name
from kinfold.functions.text import change_case
from kinfold.plans.fever.manifest import FEVER_RECORDS
from kinfold.plans.fever.symptoms import FEVER, RESPIRATORY_INFECTION
from kinfold.plans.selection.countries import with_country
from kinfold.plans.selection.eligibility import DOWNLOAD_KEY
from kinfold.sources.archive import Archive
from kinfold.sources.listing import DICTIONARY, filter_listing
from kinfold.sources.tables import VersionedTable
from kinfold.streaming.live import LiveTable, foreach_batch_sink, upsert_sink
from kinfold.workspace import resolve_output_folder

FEVER_INPUTS = (DICTIONARY, *FEVER_RECORDS)


def live_new_downloads(
    downloads_df: DataFrame, countries_df: DataFrame, folder: str
) -> LiveTable:
    """Build `new_survey_downloads` from a stream of the download log.

    The table doubles as the deduplication state, and each batch reads only its own surveys from it.
    `dropDuplicates` would also work, but shuffles every duplicate.
    """
    endemic_df = (
        with_country(downloads_df.select(*DOWNLOAD_KEY), countries_df)
        .filter("endemic")
        .drop("endemic")
    )
    table = VersionedTable(
        endemic_df.sparkSession,
        f"{folder}/new_survey_downloads",
        endemic_df.schema,
        part="survey_id",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.distinct().subtract(table.read(before=batch_id, only=batch_df)),
            batch_id,
        )

    return foreach_batch_sink(endemic_df, table, process_batch)


def stream_new_survey_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit each download from an endemic country once, deduplicating the log's per-file and retry entries."""
    archive = Archive(spark, data_dir)
    downloads_df = archive.stream("downloads", files_per_batch)
    return live_new_downloads(
        downloads_df, archive.countries, resolve_output_folder(spark, output_dir)
    ).catch_up()


def live_readiness(listing_df: DataFrame, folder: str) -> LiveTable:
    """Build `survey_readiness` from a file listing stream. Empty files are treated as missing."""
    name_col = file_name()
    pattern = rf"\A({FILE_CODE_PATTERN})\.(?i:({'|'.join(FEVER_INPUTS)})\.csv)\z"
    files_df = (
        filter_listing(listing_df)
        .filter((col("size_bytes") > 0) & name_col.rlike(pattern))
        .select(
            regexp_extract(name_col, pattern, 1).alias("file_code"),
            change_case(regexp_extract(name_col, pattern, 4), "ascii_upper").alias(
                "input"
            ),
            "modified_at",
        )
    )
    arrival_exprs = [
        expr(f"min(if(input = '{name.upper()}', modified_at, NULL)) AS {name}")
        for name in FEVER_INPUTS
    ]
    missing_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in FEVER_INPUTS
    )
    arrival_times_sql = ", ".join(FEVER_INPUTS)
    arrivals_df = files_df.groupBy("file_code").agg(*arrival_exprs)
    readiness_df = arrivals_df.withColumn(
        "missing_inputs", expr(f"array_compact(array({missing_sql}))")
    )
    readiness_df = readiness_df.selectExpr(
        "file_code",
        "missing_inputs",
        f"least({arrival_times_sql}) AS first_seen_at",
        f"if(size(missing_inputs) = 0, greatest({arrival_times_sql}), NULL) AS ready_at",
    )
    return upsert_sink(readiness_df, f"{folder}/survey_readiness", ["file_code"])


def stream_survey_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track file arrivals and report each survey's missing fever pipeline inputs, or when it became ready."""
    listing_df = Archive(spark, data_dir).stream("file_listing", files_per_batch)
    return live_readiness(
        listing_df, resolve_output_folder(spark, output_dir)
    ).catch_up()


def live_fever_availability(health_df: DataFrame, folder: str) -> LiveTable:
    """Build `live_availability` from a stream of health records, using only min and max aggregates."""
    has_fever = F.max(as_flag(FEVER))
    flags_df = health_df.groupBy("survey_id").agg(
        has_fever.alias("has_fever_data"),
        F.max(as_flag(RESPIRATORY_INFECTION)).alias("has_ari_data"),
        (1 - has_fever).alias("use_ari"),
        expr(f"min(if({FEVER}, loaded_at, NULL)) AS first_fever_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return upsert_sink(flags_df, f"{folder}/live_availability", ["survey_id"])


def stream_fever_availability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each survey's fever and respiratory flags, which determine its case definition."""
    health_df = Archive(spark, data_dir).stream("child_health", files_per_batch)
    return live_fever_availability(
        health_df, resolve_output_folder(spark, output_dir)
    ).catch_up()
