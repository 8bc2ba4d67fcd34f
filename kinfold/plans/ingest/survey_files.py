"""Ingest every field of delivered record files and dictionaries, overwriting surveys that are redelivered."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, transform

from kinfold.functions.csv_lines import unescape
from kinfold.operators.ordering import distinct_by
from kinfold.operators.skew import with_join_hint, join_growing_side
from kinfold.plans.ingest.delivery import (
    DICTIONARY_HEADER,
    conform_to_schema,
    read_dictionaries,
)
from kinfold.session import run_in_parallel
from kinfold.sources.archive import get_table_schema
from kinfold.sources.listing import DICTIONARY, choose_by_folder_priority
from kinfold.sources.raw_files import read_delivered_lines
from kinfold.sources.record_lines import (
    REJECT_SCHEMA,
    validate_lines,
    parse_file_headers,
)
from kinfold.sources.tables import VersionedTable
from kinfold.workspace import materialize, resolve_output_folder

RECORD_KEY = ["survey_id", "record_name"]
RECORD_SCHEMA = "survey_id bigint, record_name string"


class SurveyStore:
    """The versioned tables `record_files` (headers), `records` (all fields), `dictionaries` and `rejected_rows`."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_survey_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, f"{folder}/{name}", schema, ["survey_id"])

        self.files = make_survey_table(
            "record_files", f"{RECORD_SCHEMA}, path string, header array<string>"
        )
        self.records = make_survey_table(
            "records", f"{RECORD_SCHEMA}, line_no bigint, fields array<string>"
        )
        self.dictionaries = make_survey_table(
            "dictionaries", get_table_schema("record_spec")
        )
        self.rejected = VersionedTable(
            spark,
            f"{folder}/rejected_rows",
            f"owner string, {REJECT_SCHEMA}",
            ["owner"],
        )

    def take_in(
        self, lines: DataFrame, dictionary_header: Mapping[str, str] = DICTIONARY_HEADER
    ) -> None:
        """Overwrite all stored data for the surveys in `lines`. A rejected row's `owner` is its survey ID,
        or its file path if the file name has no survey ID.
        """
        delivered_files = materialize(parse_file_headers(lines))
        headers = delivered_files.dropna(subset=RECORD_KEY)
        files = materialize(
            choose_by_folder_priority(headers, RECORD_KEY, [lit(True)])
            .filter("hits = 1")
            .drop("hits")
        )
        is_dictionary = col("record_name") == DICTIONARY
        dictionaries, dictionary_rejects = read_dictionaries(
            lines, files.filter(is_dictionary), dictionary_header
        )

        validated = validate_lines(lines, files.filter(~is_dictionary))
        records = validated.filter("reason IS NULL").withColumn(
            "fields", transform("fields", unescape)
        )
        reason_expr = "if(survey_id IS NULL OR record_name IS NULL, 'unknown_file_name', 'ambiguous_file') AS reason"
        skipped_files = delivered_files.join(
            with_join_hint(files.select("path")), "path", "left_anti"
        ).selectExpr("path", reason_expr)
        skipped_lines = join_growing_side(lines, materialize(skipped_files), ["path"])
        rejected = validated.filter("reason IS NOT NULL")
        for other_rejects in (dictionary_rejects, skipped_lines):
            rejected = rejected.unionByName(other_rejects, allowMissingColumns=True)

        owner = expr("coalesce(string(survey_id), path)")
        updates_by_table = {
            self.files: files.filter(~is_dictionary),
            self.records: records,
            self.dictionaries: conform_to_schema(
                dictionaries.withColumn("row_id", col("line_no")), "record_spec"
            ),
        }
        run_in_parallel(
            lines.sparkSession,
            partial(
                self.rejected.merge,
                rejected.withColumn("owner", owner),
                clear=lines.select(owner.alias("owner")),
            ),
            *[
                partial(table.merge, df, clear=headers)
                for table, df in updates_by_table.items()
            ],
        )

    def account(self) -> DataFrame:
        """Return the `field_type` and the `records`, `multiline` and `characters` counts per file and variable."""
        fields = self.records.read().select(
            *RECORD_KEY, posexplode("fields").alias("place", "field")
        )
        metrics = {
            "records": "count(*)",
            "multiline": r"count_if(contains(field, '\n'))",
            "characters": "sum(length(field))",
        }
        field_stats = fields.groupBy(*RECORD_KEY, "place").agg(
            *[expr(f"{sql} AS {name}") for name, sql in metrics.items()]
        )
        variable_key = [*RECORD_KEY, "var_name"]
        columns = self.files.read().select(
            *RECORD_KEY, posexplode("header").alias("place", "var_name")
        )
        columns = columns.groupBy(*variable_key).agg(F.max("place").alias("place"))
        field_types = distinct_by(
            self.dictionaries.read(), variable_key, ["row_id"]
        ).select(*variable_key, "field_type")
        profile = columns.join(with_join_hint(field_types), variable_key, "left").join(
            with_join_hint(field_stats), [*RECORD_KEY, "place"], "left"
        )
        return profile.fillna(0, list(metrics)).select(
            *variable_key, "field_type", *metrics
        )


def import_survey_files(
    spark: SparkSession,
    delivered_dir: str,
    output_dir: str | None = None,
    dictionary_header: Mapping[str, str] = DICTIONARY_HEADER,
) -> DataFrame:
    """Import a folder of record files and dictionaries into a `SurveyStore`, and return a profile of the store.

    Files are named `<survey number>.<name>.<record>.csv`. Nothing is written if a dictionary is missing a required
    column. Reimporting a survey overwrites its rows and leaves other surveys unchanged.
    """
    store = SurveyStore(spark, resolve_output_folder(spark, output_dir))
    store.take_in(read_delivered_lines(spark, delivered_dir), dictionary_header)
    return store.account()
