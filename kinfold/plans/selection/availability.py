"""Identify surveys with data on fever or respiratory infection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinfold.operators.aggregates import flag_any_by
from kinfold.operators.ordering import distinct_by
from kinfold.operators.reshape import pivot_labels
from kinfold.plans.fever.symptoms import FEVER, RESPIRATORY_INFECTION
from kinfold.sources.archive import SYMPTOM_COLUMNS, Archive
from kinfold.sources.csv_files import read_stored_csv, materialize_csv
from kinfold.workspace import resolve_output_folder

AVAILABILITY_SCHEMA = (
    "survey_id bigint, file_code string, has_fever_data int, has_ari_data int, "
    "h22_label string, h31_label string, h31b_label string, h31c_label string"
)
HAS_CASES = "has_fever_data = 1 OR has_ari_data = 1"


def get_file_codes(record_spec: DataFrame) -> DataFrame:
    """Return each survey's file code from the first row of its data dictionary."""
    return distinct_by(
        record_spec.select("survey_id", "file_code", "row_id"),
        ["survey_id"],
        ["row_id"],
    ).drop("row_id")


def compute_data_availability(archive: Archive, keep_all: bool = False) -> DataFrame:
    """For each survey with a data dictionary, flag which illnesses are reported and add the question labels.

    Surveys with no cases and none of the symptom questions are dropped. `keep_all` retains them, and adds
    `has_health_records` to distinguish an empty health file from one without cases.
    """
    conditions = {"has_fever_data": FEVER, "has_ari_data": RESPIRATORY_INFECTION}
    if keep_all:
        conditions["has_health_records"] = "true"
    flags = flag_any_by(
        archive.child_health,
        get_file_codes(archive.record_spec),
        ["survey_id"],
        **conditions,
    )
    labels = pivot_labels(
        archive.record_spec, "survey_id", [name.upper() for name in SYMPTOM_COLUMNS]
    )
    profile = flags.join(labels.withColumn("asked", lit(True)), "survey_id", "left")
    return (profile if keep_all else profile.filter(f"asked OR {HAS_CASES}")).drop(
        "asked"
    )


def fever_data_availability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile which surveys contain fever or respiratory infection data. Writes the CSV `availability`."""
    return materialize_csv(
        compute_data_availability(Archive(spark, data_dir)),
        f"{resolve_output_folder(spark, output_dir)}/availability",
    )


def load_or_compute_availability(
    spark: SparkSession, data_dir: str, output_dir: str, availability_dir: str | None
) -> DataFrame:
    """Load the availability summary from `availability_dir` if given, otherwise compute and save it in `output_dir`."""
    if availability_dir is None:
        return fever_data_availability(spark, data_dir, output_dir)
    return read_stored_csv(spark, availability_dir, AVAILABILITY_SCHEMA)
