"""Test that broadcast sizes and per-task input stay bounded as the archive grows."""

import csv
import gzip
import re
import shutil
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from kinfold.check_sql import build_check_sql, has_check_sql
from kinfold.jobs import JOBS
from kinfold.operators import skew
from kinfold.plans.corrections.batches import HealthStore
from kinfold.plans.records import get_latest_records
from kinfold.sources.archive import HEALTH_KEY, LOADED_RECORDS, Archive
from kinfold.sources.record_lines import parse_file_headers
from tests.archives import write_files, session_settings, write_archive
from tests.compare import assert_matches_sql, get_physical_plan, recorded_plans, rows
from tests.odd_archive import generate_edge_case_tables

# Exceeds the session's shuffle partition count.
NUM_TASKS = 12
RECORD_BROADCAST_PATTERN = r"BroadcastHashJoin \[[^\]]*(?:caseid|hhid)"
# Match the last partitioning column of an unsalted shuffle on the full record key.
BY_WOMAN, BY_CHILD = r"caseid#[0-9]+(?=, [0-9])", r"[bh]idx#[0-9]+(?=, [0-9])"


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write the edge-case archive with records redistributed over equal-sized families to remove key skew."""
    tables = generate_edge_case_tables(seed=1)
    survey_ids = sorted({row["survey_id"] for row in tables["births"]})
    for name in ("households", "members", "women", "births", "child_health"):
        source_rows, tables[name] = tables[name], []
        for i, (survey_id, household, record_index) in enumerate(
            product(survey_ids, range(60), "12")
        ):
            keys = dict(
                hhid=f"{household:12}",
                caseid=f"{household:12}  1",
                hvidx=record_index,
                bidx=record_index,
                hidx=record_index,
            )
            tables[name].append(
                {
                    **source_rows[i % len(source_rows)],
                    **keys,
                    "survey_id": survey_id,
                    "row_id": i,
                }
            )
    return write_archive(tmp_path_factory.mktemp("even"), **tables)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed edge-case archive: copy each record under one mother's key, half of them for one child."""
    tables = generate_edge_case_tables(seed=1)
    survey_id = min(row["survey_id"] for row in tables["births"])
    for name in ("women", "births", "child_health"):
        first_id = max(row["row_id"] for row in tables[name]) + 1
        for i, row in enumerate(list(tables[name])):
            child_index = str(i) if i % 2 else "1"
            keys = dict(
                survey_id=survey_id,
                caseid=f"{999:12}  1",
                bidx=child_index,
                hidx=child_index,
            )
            tables[name].append({**row, **keys, "row_id": first_id + i})
    tables["women"][-1].update(v001="1", v005="1000000", v008="1320")
    return write_archive(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture
def looking_small(spark, monkeypatch):
    """Treat no table as tiny, while all remain within Spark's default auto-broadcast threshold."""
    monkeypatch.setattr(skew, "TINY_INPUT_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        yield


@pytest.fixture
def small_tasks(even_dir, as_if_large, monkeypatch):
    """Return a function that sets the per-task input size so the given table needs `NUM_TASKS` tasks."""

    def set_task_input_bytes(table: str, data_dir: str = even_dir) -> None:
        table_bytes = sum(
            path.stat().st_size for path in Path(data_dir, f"{table}.parquet").iterdir()
        )
        monkeypatch.setattr(skew, "TASK_INPUT_BYTES", table_bytes // NUM_TASKS)

    return set_task_input_bytes


@pytest.fixture
def short_scans(spark, as_if_large, monkeypatch):
    """Limit scan splits to 32 KB where Spark would otherwise read a whole table in one task."""
    monkeypatch.setattr(skew, "SCAN_INPUT_BYTES", 32 * 1024, raising=False)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def write_records(spark, data_dir, table: str, num_rows: int) -> Archive:
    """Write an archive with one file of sequentially numbered records, in row groups of 1,000."""
    archive = Archive(spark, data_dir)
    records_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS row_id", "xxhash64(id) AS survey_id"
    )
    records_df.write.option("parquet.block.row.count.limit", 1_000).parquet(
        archive.path(table)
    )
    return archive


def count_rows_per_partition(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def get_shuffle_partition_counts(plans: str, key_pattern: str) -> list[int]:
    """Return the partition count of each shuffle whose keys match `key_pattern`."""
    return [
        int(count)
        for count in re.findall(
            rf"Exchange hashpartitioning\(.*{key_pattern}.*, ([0-9]+)\), ", plans
        )
    ]


def run_and_collect_plans(spark, job_name: str, data_dir: str) -> str:
    """Run a job, check the result against its reference SQL if it has any, and return all its physical plans."""
    with recorded_plans() as plans:
        result_df = JOBS[job_name](spark, data_dir)
    plans.append(get_physical_plan(result_df))
    if has_check_sql(job_name):
        assert_matches_sql(result_df, data_dir, build_check_sql(job_name))
    return "\n".join(plans)


def test_small_file_size_does_not_trigger_record_broadcast(
    spark, even_dir, looking_small
):
    assert not re.findall(
        RECORD_BROADCAST_PATTERN,
        run_and_collect_plans(spark, "antimalarial_child_analysis", even_dir),
    )


def test_import_does_not_broadcast_metadata_of_unknown_size(
    spark, tmp_path, looking_small
):
    dictionary_csv = "FileCode,RecordName,Name,FMETYPE\n1.a,REC01,A,text\n"
    input_dir = write_files(
        tmp_path,
        {"1.a.REC01.csv": 'A\n"x\ny"\n', "1.a.FlatRecordSpec.csv": dictionary_csv},
    )
    with recorded_plans() as plans:
        summary_df = JOBS["import_survey_files"](spark, input_dir)
    assert "BroadcastHashJoin" not in "".join([*plans, get_physical_plan(summary_df)])
    assert rows(summary_df) == [(1, "REC01", "A", "text", 1, 1, 3)]


def test_parses_headers_without_sorting_all_lines(frame):
    lines_df = frame(
        "survey_id bigint, path string, line_no bigint, line string",
        *[
            (1, "repeated", 1, "A,B"),
            (1, "repeated", 1, "A,B"),
            (1, "repeated", 2, "z,z"),
        ],
        *[
            (1, "two headers", 1, "B"),
            (1, "two headers", 1, "A"),
            (1, "two headers", 1, None),
        ],
        *[
            (2, "headless", 2, "x"),
            (2, "blank", 2, "x"),
            (2, "blank", 1, ""),
            (None, "no survey", 1, "C"),
        ],
    )
    headers_df = parse_file_headers(lines_df)
    assert (
        re.findall("HashAggregate|Sort ", get_physical_plan(headers_df))[-1]
        == "HashAggregate"
    )
    assert [
        tuple(row)
        for row in headers_df.select("path", "survey_id", "header")
        .orderBy("path")
        .collect()
    ] == [
        ("blank", 2, [""]),
        ("headless", 2, None),
        ("no survey", None, ["C"]),
        ("repeated", 1, ["A", "B"]),
        ("two headers", 1, ["B"]),
    ]


def test_large_micro_batch_keys_are_not_broadcast(
    spark, even_dir, looking_small, monkeypatch
):
    monkeypatch.setattr(skew, "SKEW_CHECK_BYTES", 0)
    monkeypatch.setattr(skew, "GROWING_SIDE_BYTES", 100)
    assert not re.findall(
        RECORD_BROADCAST_PATTERN,
        run_and_collect_plans(spark, "stream_regional_fever_counts", even_dir),
    )


JOBS_BY_MOTHER = [
    "birth_intervals",
    "under_five_mortality",
    "indicator_treatment_correlation",
    "predict_national_treatment",
    "treatment_trend_by_country",
    "infant_death_risk_model",
]


@pytest.mark.parametrize("name", JOBS_BY_MOTHER)
def test_shuffle_partitions_scale_with_births_table_size(
    spark, even_dir, small_tasks, name
):
    small_tasks("births")
    partition_counts = get_shuffle_partition_counts(
        run_and_collect_plans(spark, name, even_dir), r"(?<=\()survey_id\S* caseid"
    )
    assert partition_counts and min(partition_counts) >= NUM_TASKS


@pytest.mark.parametrize("table", LOADED_RECORDS.values())
def test_scan_partitions_scale_with_row_count(spark, tmp_path, short_scans, table):
    for num_rows in (10_000, 60_000):
        partition_sizes = count_rows_per_partition(
            write_records(spark, tmp_path / str(num_rows), table, num_rows).table(table)
        )
        assert sum(partition_sizes) == num_rows and max(partition_sizes) <= 4_000


def test_small_scan_splits_preserve_session_and_config(spark, tmp_path, short_scans):
    archive = write_records(spark, tmp_path, "births", 10_000)
    # The corrupt file is synthetic test data.
    write_files(tmp_path, {"births.parquet/damaged.parquet": "not Parquet"})
    with session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        original_conf = spark.conf.getAll
        partition_sizes = count_rows_per_partition(archive.births)
        assert (
            archive.births.sparkSession is spark and spark.conf.getAll == original_conf
        )
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) <= 4_000
    plan = get_physical_plan(archive.births.filter("row_id = 1").select("row_id"))
    assert (
        "EqualTo(row_id,1)" in plan
        and "ReadSchema: struct<row_id:bigint>" in plan
        and "Union" not in plan
    )


def test_scan_respects_smaller_session_split_size(spark, tmp_path, short_scans):
    archive = write_records(spark, tmp_path, "births", 10_000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert count_rows_per_partition(archive.births) == [1_000] * 10


def test_treatment_trend_matches_sql_with_small_scan_splits(
    spark, even_dir, tmp_path, short_scans
):
    archive = Archive(spark, shutil.copytree(even_dir, tmp_path / "archive"))
    job_name = "treatment_trend_by_country"
    (births_path,) = Path(archive.path("births")).iterdir()
    pq.write_table(pq.read_table(births_path), births_path, row_group_size=5)
    assert len(count_rows_per_partition(archive.births)) > 1
    assert_matches_sql(
        JOBS[job_name](spark, archive.data_dir),
        archive.data_dir,
        build_check_sql(job_name),
    )


SKEWED_KEY_JOBS = {
    "predict_national_treatment": [BY_CHILD, BY_WOMAN],
    "treatment_trend_by_country": [BY_CHILD, BY_WOMAN],
    "infant_death_risk_model": [BY_CHILD, BY_WOMAN],
    "under_five_mortality": [BY_CHILD, BY_WOMAN],
    "birth_intervals": [BY_CHILD],
}


@pytest.mark.parametrize("name", SKEWED_KEY_JOBS)
def test_shuffle_partitions_scale_despite_key_skew(
    spark, crowded_dir, small_tasks, name
):
    small_tasks("births", crowded_dir)
    plans = run_and_collect_plans(spark, name, crowded_dir)
    for key_pattern in SKEWED_KEY_JOBS[name]:
        assert max(get_shuffle_partition_counts(plans, key_pattern)) >= NUM_TASKS


def test_upsert_partitions_scale_with_batch_size(spark, even_dir, small_tasks):
    small_tasks("child_health")
    plans = run_and_collect_plans(spark, "upsert_health_batches", even_dir)
    assert min(get_shuffle_partition_counts(plans, r"row_id\S* div")) >= NUM_TASKS
    assert (
        max(get_shuffle_partition_counts(plans, r"(?<=\()survey_id\S* caseid"))
        >= NUM_TASKS
    )


def test_upsert_partitions_scale_despite_key_skew(
    spark, crowded_dir, small_tasks, tmp_path
):
    small_tasks("child_health", crowded_dir)
    health_df = Archive(spark, crowded_dir).child_health
    store = HealthStore(spark, str(tmp_path))
    with recorded_plans() as plans:
        store.apply(health_df)
    (dedup_plan,) = [plan for plan in plans if "WindowGroupLimit" in plan]
    assert max(get_shuffle_partition_counts(dedup_plan, BY_CHILD)) >= NUM_TASKS
    assert rows(store.records.read(), "row_id") == rows(
        get_latest_records(health_df, HEALTH_KEY), "row_id"
    )
