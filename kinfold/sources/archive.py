"""Schemas and readers for survey archive tables, each a Parquet file or folder named `<table>.parquet`."""

import string
from collections.abc import Iterable
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kinfold.operators.skew import read_with_bounded_splits
from kinfold.sources.filesystem import exists

# Maps each loaded record type to its table. Other record types exist only as raw lines.
LOADED_RECORDS = {
    "RECH0": "households",
    "RECH1": "members",
    "REC01": "women",
    "REC21": "births",
    "REC43": "child_health",
}

HOUSEHOLD_KEY = ("survey_id", "hhid")
MEMBER_KEY = ("survey_id", "hhid", "hvidx")
WOMAN_KEY = ("survey_id", "caseid")
BIRTH_KEY = ("survey_id", "caseid", "bidx")
HEALTH_KEY = ("survey_id", "caseid", "hidx")

# Symptoms are fever, cough, fast breathing and chest problems. Each source of care has one yes/no column.
SYMPTOM_COLUMNS = ("h22", "h31", "h31b", "h31c")
SOURCE_COLUMNS = tuple(f"h32{letter}" for letter in string.ascii_lowercase)

# Default year columns of the indicator table. Reads use whichever years are present in the data.
INDICATOR_YEARS = range(1960, 2015)

# Columns not listed here default to string.
COLUMN_TYPES = {
    "row_id": "bigint",
    "survey_id": "bigint",
    "line_no": "bigint",
    "size_bytes": "bigint",
    "cluster": "bigint",
    "region": "bigint",
    "longitude": "double",
    "latitude": "double",
    "batch": "int",
    "start_pos": "int",
    "len": "int",
    "endemic": "boolean",
    "loaded_at": "timestamp",
    "fetched_at": "timestamp",
    "modified_at": "timestamp",
    "value_labels": "array<struct<code: string, meaning: string>>",
}

TABLE_COLUMNS = {
    "households": "row_id survey_id hhid hv001 hv005 hv009 hv024 hv025 hv040".split(),
    "members": "row_id survey_id hhid hvidx hv101 hv103 hv104 hv105 hv112".split(),
    "women": "row_id survey_id caseid v001 v003 v005 v008 v012 v022 v024 v025 v106 v190".split(),
    "births": "row_id survey_id caseid bidx b0 b3 b4 b5 b7 b8 b16 loaded_at".split(),
    "child_health": [
        "row_id",
        *HEALTH_KEY,
        *SYMPTOM_COLUMNS,
        *SOURCE_COLUMNS,
        "batch",
        "loaded_at",
    ],
    "record_lines": "path line_no survey_id line".split(),
    "record_spec": (
        "row_id survey_id file_code record_name record_type_value record_label item_type var_name label "
        "start_pos len occurrences field_type value_labels"
    ).split(),
    "flag_sheets": "row_id sheet survey_id file_code record_name var_name label full_treat any_treat note".split(),
    "downloads": (
        "row_id survey_id country survey_years short_code info_url data_url download_url file_name output_path "
        "fetched_at"
    ).split(),
    "file_listing": "path entry_type size_bytes modified_at owner_name".split(),
    "countries": "iso3 short_name official_name iso2 short_code endemic pf_endemic pv_endemic".split(),
    "indicators": [
        *"file_name line_no country_name country_code indicator_name indicator_code".split(),
        *[f"y{year}" for year in INDICATOR_YEARS],
    ],
    "variable_request": "record_name var_name len".split(),
    "cluster_points": "row_id survey_id path cluster longitude latitude".split(),
    "region_boundaries": "row_id survey_id region geometry".split(),
}


def get_table_schema(table: str) -> str:
    """Return the declared schema of an archive table as a DDL string."""
    return ", ".join(
        f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in TABLE_COLUMNS[table]
    )


def get_file_variables(table: str) -> list[str]:
    """Return a record table's variable names as they appear in its source file headers."""
    return [name.upper() for name in TABLE_COLUMNS[table] if name not in COLUMN_TYPES]


def _table_property(table: str) -> cached_property:
    def load(archive: "Archive") -> DataFrame:
        def read(spark: SparkSession) -> DataFrame:
            return spark.read.schema(get_table_schema(table)).parquet(
                archive.path(table)
            )

        return (
            read_with_bounded_splits(archive.spark, read)
            if table in LOADED_RECORDS.values()
            else read(archive.spark)
        )

    return cached_property(load)


class Archive:
    """Exposes a folder's tables as DataFrame attributes. All except `indicators` use their declared schemas."""

    households = _table_property("households")
    members = _table_property("members")
    women = _table_property("women")
    births = _table_property("births")
    child_health = _table_property("child_health")
    record_lines = _table_property("record_lines")
    record_spec = _table_property("record_spec")
    flag_sheets = _table_property("flag_sheets")
    downloads = _table_property("downloads")
    file_listing = _table_property("file_listing")
    countries = _table_property("countries")
    variable_request = _table_property("variable_request")
    cluster_points = _table_property("cluster_points")
    region_boundaries = _table_property("region_boundaries")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    @cached_property
    def indicators(self) -> DataFrame:
        """The indicator table, read with schema merging to include the year columns of every file."""
        return self.spark.read.option("mergeSchema", True).parquet(
            self.path("indicators")
        )

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def with_tables(self, **tables: DataFrame) -> "Archive":
        """Return a view of the archive with the named tables overridden by the given DataFrames."""
        unknown_tables = sorted(set(tables) - set(TABLE_COLUMNS))
        if unknown_tables:
            raise ValueError(f"No such tables: {unknown_tables}")
        view = Archive(self.spark, self.data_dir)
        vars(view).update(vars(self), **tables)
        return view

    def table(self, name: str, columns: Iterable[str] = ()) -> DataFrame:
        """Return a table by name. If any of `columns` is undeclared, infer the full schema from the files."""
        if set(columns) <= set(TABLE_COLUMNS[name]):
            return getattr(self, name)
        return self.spark.read.parquet(self.path(name))

    def check(self, required: dict[str, Iterable[str]]) -> None:
        """Raise one error listing all missing tables and columns. Missing declared columns otherwise read as null."""
        errors = []
        for table, columns in required.items():
            try:
                missing_columns = sorted(
                    set(columns)
                    - set(self.spark.read.parquet(self.path(table)).columns)
                )
            except AnalysisException as error:
                errors.append(f"{table} cannot be read ({error.getCondition()})")
            else:
                if missing_columns:
                    errors.append(f"{table} lacks {', '.join(missing_columns)}")
        if errors:
            raise ValueError(
                f"The archive at {self.data_dir} is incomplete: {'; '.join(errors)}"
            )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and newly arriving files."""
        if not exists(self.spark, self.path(table)):
            raise FileNotFoundError(self.path(table))
        reader = self.spark.readStream.schema(get_table_schema(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source requires a folder or a glob, and a table may be a single file.
        # Copied files keep their original modification times, so no file should be skipped based on age.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.data_dir}/{{{table}.parquet}}"
        )
