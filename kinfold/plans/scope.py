"""Select a run's input: all surveys or a subset, read from the archive's tables or directly from raw files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from kinfold.operators.aggregates import count_by_source
from kinfold.operators.columns import align_to_schema
from kinfold.operators.lookups import semi_filter
from kinfold.sources.archive import LOADED_RECORDS, Archive, get_file_variables
from kinfold.sources.listing import list_files
from kinfold.sources.raw_files import read_record_lines
from kinfold.sources.record_lines import chosen_files, stage_records
from kinfold.workspace import materialize, new_scratch_folder

Surveys = Sequence[int] | DataFrame | None

# Input tables for the child-level studies.
CHILD_TABLES = ("births", "women", "child_health")


def to_survey_df(spark: SparkSession, surveys: Surveys) -> DataFrame | None:
    """Convert a survey selection to a DataFrame of `survey_id`. None means all surveys and is returned as is."""
    if surveys is None:
        return None
    if isinstance(surveys, DataFrame):
        return surveys.select("survey_id").dropna()
    ids = explode(lit(list(surveys)).cast("array<bigint>"))
    return spark.range(1, numPartitions=1).select(ids.alias("survey_id"))


def filter_by_surveys(df: DataFrame, surveys: Surveys) -> DataFrame:
    """Filter rows to `surveys`, given as IDs or a DataFrame with `survey_id`. None keeps all rows."""
    if surveys is None:
        return df
    if isinstance(surveys, DataFrame):
        return semi_filter(df, surveys, ["survey_id"])
    return df.filter(col("survey_id").isin(list(surveys)))


def filter_archive(archive: Archive, surveys: Surveys) -> Archive:
    """Return the archive with its births, women and child health tables filtered to the given surveys."""
    return archive.with_tables(
        **{
            name: filter_by_surveys(archive.table(name), surveys)
            for name in CHILD_TABLES
        }
    )


def with_raw_records(
    archive: Archive, surveys: DataFrame, folders: Sequence[str]
) -> tuple[Archive, DataFrame]:
    """Like `filter_archive`, but surveys with no loaded births fall back to valid lines from their selected files.

    Also returns `surveys` with an `origin` column: `table` or `file`.
    """
    loaded = (
        archive.births.select("survey_id").distinct().withColumn("origin", lit("table"))
    )
    origins = materialize(
        surveys.join(loaded, "survey_id", "left").fillna("file", ["origin"])
    )
    variables = {
        record_type: get_file_variables(table)
        for record_type, table in LOADED_RECORDS.items()
        if table in CHILD_TABLES
    }
    lines = filter_by_surveys(archive.record_lines, origins.filter("origin = 'file'"))
    files = materialize(chosen_files(lines, list(variables), folders))
    staged_records, _ = stage_records(
        lines, files, variables, new_scratch_folder(archive.spark)
    )

    filtered_archive = filter_archive(archive, origins.filter("origin = 'table'"))
    tables = {}
    for record_type, df in staged_records.items():
        table = filtered_archive.table(LOADED_RECORDS[record_type])
        tables[LOADED_RECORDS[record_type]] = table.union(
            align_to_schema(table, df.withColumnRenamed("line_no", "row_id"))
        )
    return filtered_archive.with_tables(**tables), origins


def build_coverage_report(
    inputs: Mapping[str, DataFrame], results: DataFrame
) -> DataFrame:
    """Report whether each survey in any of the named inputs was `summarised`, and which inputs it `lacks`."""
    missing_inputs_sql = ", ".join(f"if({name} = 0, '{name}', NULL)" for name in inputs)
    counts = count_by_source(["survey_id"], {**inputs, "results": results})
    return counts.selectExpr(
        "survey_id",
        "results > 0 AS summarised",
        f"concat_ws(' ', {missing_inputs_sql}) AS lacks",
    )


def load_raw_lines(
    archive: Archive, surveys: Surveys, csv_folders: Sequence[str] = ()
) -> DataFrame:
    """Load the selected surveys' raw lines from `csv_folders` if given, otherwise from the archive."""
    if not csv_folders:
        return filter_by_surveys(archive.record_lines, surveys)
    return filter_by_surveys(read_record_lines(archive.spark, csv_folders), surveys)


def get_file_listing(archive: Archive, listing_root: str | None) -> DataFrame:
    """List the files currently under `listing_root` if given, otherwise return the archive's listing."""
    return (
        archive.file_listing
        if listing_root is None
        else list_files(archive.spark, listing_root)
    )
