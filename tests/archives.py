"""Helpers for building small test archives and reading job output."""

import csv
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinfold.sources.archive import COLUMN_TYPES, TABLE_COLUMNS
from kinfold.sources.tables import VersionedTable

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    COLUMN_TYPES["value_labels"]: pa.list_(
        pa.struct([("code", pa.string()), ("meaning", pa.string())])
    ),
}


def to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def append_to_table(folder, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to an archive table. Omitted columns are null."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[COLUMN_TYPES.get(name, "string")])
            for name in TABLE_COLUMNS[table]
        ]
    )
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write under a name that Spark ignores, then rename, so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), path / "_arriving")
    (path / "_arriving").rename(path / f"part-{len(list(path.iterdir())):03d}.parquet")


def write_archive(folder, **tables: list[dict]) -> str:
    """Write an archive with the given tables. Omitted tables are empty."""
    for table in TABLE_COLUMNS:
        append_to_table(folder, table, tables.get(table, []))
    return str(folder)


def make_file_lines(survey_id: int, path: str, *lines: str) -> list[dict]:
    """Build the `record_lines` rows for one file."""
    return [
        dict(survey_id=survey_id, path=path, line_no=line_no, line=line)
        for line_no, line in enumerate(lines, start=1)
    ]


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def list_csv_files(folder) -> list[Path]:
    return sorted(Path(folder).rglob("*.csv"))


def read_csv_rows(folder) -> list[dict]:
    """Read the rows of all CSV files under a folder, in path order, independently of Spark."""
    rows = []
    for path in list_csv_files(folder):
        with path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(version_folder: str, written: bool = False):
    """Inject and expect a failure just before a `VersionedTable` writes a version, or just after if `written`."""
    original_write = VersionedTable._write

    def failing_write(table, df, version, kind):
        should_fail = version_folder in table._folder(version, kind)
        if written or not should_fail:
            original_write(table, df, version, kind)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(VersionedTable, "_write", failing_write), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def counted_reads(spark):
    """Yield a function that returns the number of rows Spark tasks have read from files since the block began."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()

    def count_input_records() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        stages = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
        tracked_stages = [
            stage
            for stage in stages
            if spark.sparkContext.statusTracker().getStageInfo(stage)
        ]
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage).inputRecords()
            for stage in tracked_stages
        )

    yield count_input_records
