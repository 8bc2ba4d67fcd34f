"""Export records as per-survey CSVs, a globally sorted dataset, or nested household records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from kinfold.functions.cells import household_key, parse_int
from kinfold.operators.lookups import merge_collect
from kinfold.operators.ordering import SortKey, with_position
from kinfold.operators.skew import join_skewed
from kinfold.plans.records import current_births, get_latest_numeric_records
from kinfold.sources.archive import BIRTH_KEY, HOUSEHOLD_KEY, WOMAN_KEY, Archive
from kinfold.sources.csv_files import read_stored_csv, write_csv, write_per_survey
from kinfold.sources.tables import save_table
from kinfold.workspace import materialize, resolve_output_folder


def export_records_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "members",
) -> DataFrame:
    """Export a record table as one CSV per survey, and return the data read back from the files.

    Values are preserved, including key padding, except that empty strings become null. Overwrites `<table>_export`.
    """
    source_df = Archive(spark, data_dir).table(table)
    path = f"{resolve_output_folder(spark, output_dir)}/{table}_export"
    write_per_survey(source_df.replace("", None), path)
    return read_stored_csv(spark, path, source_df.schema)


def sorted_birth_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all births sorted by survey and mother, oldest child first, with a 1-based `position`.

    Writes `sorted_births`. Reading its CSV files in filename order preserves the sort order.
    """
    births = Archive(spark, data_dir).births.select(
        "row_id", *BIRTH_KEY, "b3", "b4", "b5"
    )
    sort_keys = [
        "survey_id",
        SortKey("caseid"),
        SortKey("birth_index", descending=True),
        "row_id",
    ]
    sorted_births = with_position(
        births.withColumn("birth_index", parse_int("bidx")), sort_keys
    ).select("position", *births.columns)
    write_csv(
        sorted_births,
        f"{resolve_output_folder(spark, output_dir)}/sorted_births",
        keep_order=True,
    )
    return sorted_births


def nested_household_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one nested record per household, containing an array of women, each with an array of births.

    Uses the latest record per key and drops orphaned records. Writes `nested_households`.
    """
    archive = Archive(spark, data_dir)
    births = current_births(
        archive, born=parse_int("b3"), sex=parse_int("b4"), alive=parse_int("b5")
    )
    women = get_latest_numeric_records(archive.women, WOMAN_KEY, age=parse_int("v012"))
    households = get_latest_numeric_records(
        archive.households, HOUSEHOLD_KEY, region=parse_int("hv024")
    )

    raw_women = archive.women.withColumn("hhid", household_key())
    women = women.withColumn("hhid", household_key())
    matched_women = materialize(
        join_skewed(women, households, HOUSEHOLD_KEY, "left_semi", like=raw_women)
    )
    birth_sort_keys = [isnull(parse_int("bidx")), parse_int("bidx")]
    women_with_births = merge_collect(
        matched_women, births, WOMAN_KEY, "births", birth_sort_keys, like=archive.births
    )
    nested_households = merge_collect(
        households, women_with_births, HOUSEHOLD_KEY, "women", like=matched_women
    )
    return save_table(
        nested_households,
        f"{resolve_output_folder(spark, output_dir)}/nested_households",
    )
