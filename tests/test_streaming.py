"""Test that streaming results match batch results regardless of micro-batch boundaries, input order or restarts."""

from datetime import datetime, timedelta, timezone

import pytest

from kinfold.check_sql import build_check_sql
from kinfold.jobs import JOBS
from kinfold.sources.archive import Archive
from kinfold.streaming.pairs import WEEK_BUCKET_SQL, join_pairs_by_week
from kinfold.streaming.surveys import live_fever_availability
from tests.archives import counted_reads, append_to_table, stopping_at, write_archive
from tests.compare import assert_matches_sql, get_physical_plan, rows
from tests.odd_archive import generate_edge_case_tables

# Job name -> (streaming source tables, last table written in each micro-batch).
STREAMS = {
    "stream_fever_availability": (["child_health"], "live_availability"),
    "stream_health_upsert": (["child_health"], "latest_health"),
    "stream_regional_fever_counts": (["child_health"], "live_regional_fever"),
    "stream_daily_load_volume": (["child_health"], "daily_load_volume"),
    "stream_birth_health_pairs": (["births", "child_health"], "birth_health_pairs"),
    "stream_new_survey_downloads": (["downloads"], "new_survey_downloads"),
    "stream_survey_readiness": (["file_listing"], "survey_readiness"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_batches_and_failures_before_and_after_write(
    spark, tmp_path, name
):
    tables, (source_tables, result_table) = (
        generate_edge_case_tables(seed=2),
        STREAMS[name],
    )
    data_dir = write_archive(
        tmp_path / "data",
        **{**tables, **{table: tables[table][::3] for table in source_tables}},
    )

    def run_job():
        return JOBS[name](spark, data_dir, f"{tmp_path}/out", files_per_batch=1)

    def append_batch_and_run(batch_index: int):
        for table in source_tables:
            append_to_table(data_dir, table, tables[table][batch_index::3])
        return run_job()

    with stopping_at(f"/{result_table}/00000000", written=True):
        run_job()
    with stopping_at(f"/{result_table}/00000001"):
        append_batch_and_run(1)
    assert_matches_sql(append_batch_and_run(2), data_dir, build_check_sql(name))


@pytest.mark.parametrize(
    "name",
    ["stream_health_upsert", "stream_birth_health_pairs", "stream_daily_load_volume"],
)
def test_batch_with_late_row_avoids_full_history_scan(spark, tmp_path, name):
    def make_row(index: int, row_id: int) -> dict:
        loaded_at = datetime(2015, 6, 1, tzinfo=timezone.utc) + timedelta(
            days=index // 200
        )
        return dict(
            row_id=row_id,
            survey_id=index // 50,
            caseid=str(index),
            bidx="1",
            hidx="1",
            loaded_at=loaded_at,
        )

    history = [make_row(index, index) for index in range(150_000)]
    data_dir = write_archive(
        tmp_path / "data", child_health=history, births=history[:10]
    )
    JOBS[name](spark, data_dir, f"{tmp_path}/out")
    append_to_table(
        data_dir,
        "child_health",
        [make_row(5, 200_000), make_row(149_999, 200_001), history[7]],
    )
    with counted_reads(spark) as get_read_count:
        result_df = JOBS[name](spark, data_dir, f"{tmp_path}/out")
    assert 0 < get_read_count() < len(history) / 5
    assert_matches_sql(
        result_df.filter("survey_id = 0"),
        data_dir,
        f"{build_check_sql(name)} WHERE survey_id = 0",
    )


def test_pair_join_salts_skewed_key_and_matches_only_within_adjacent_weeks(
    spark, as_if_large
):
    column_exprs = [
        "1 AS survey_id",
        "'m' AS caseid",
        "'1' AS bidx",
        "'' AS b8",
        "'' AS h22",
        "'' AS h31",
    ]
    events_df = spark.range(200).selectExpr(
        "id AS row_id",
        *column_exprs,
        "timestamp_seconds(id % 2 * 9999999) AS loaded_at",
    )
    pairs_df = join_pairs_by_week(
        *[events_df.selectExpr("*", f"{WEEK_BUCKET_SQL} AS week")] * 2
    )
    assert all(
        key in get_physical_plan(pairs_df)
        for key in ("week", "_left_salt", "_right_salt")
    )
    assert pairs_df.count() == 2 * 100 * 100


def test_correction_can_remove_survey_from_regional_counts(spark, tmp_path):
    child_key = dict(survey_id=1, caseid="m", bidx="1", hidx="1")
    tables = dict(
        births=[dict(child_key, row_id=1, b8="2")],
        women=[dict(child_key, row_id=1, v005="500000")],
    )
    data_dir = write_archive(tmp_path / "data", **tables)

    def append_answer_and_run(row_id: int, fever_answer: str):
        append_to_table(
            data_dir, "child_health", [dict(child_key, row_id=row_id, h22=fever_answer)]
        )
        return rows(
            JOBS["stream_regional_fever_counts"](spark, data_dir, f"{tmp_path}/out")
        )

    assert append_answer_and_run(5, "1") == [(1, None, 1, 0.5, 0.5, 1.0)]
    assert append_answer_and_run(6, "8") == []


def test_invalid_keys_are_quarantined(spark, odd_dir, tmp_path):
    JOBS["stream_health_upsert"](spark, odd_dir, str(tmp_path))
    keys = set(rows(Archive(spark, odd_dir).child_health, "row_id", "caseid", "hidx"))
    invalid_ids = [
        (row_id,)
        for row_id, *key in keys
        if any(not (value or "").strip(" ") or value == "N/A" for value in key)
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/latest_health_quarantine/*"), "row_id"
    ) == sorted(invalid_ids)


def test_watermarked_join_keeps_all_rows_within_max_delay(spark, odd_dir):
    name = "stream_birth_health_pairs"
    assert_matches_sql(
        JOBS[name](spark, odd_dir, max_delay="100 days"), odd_dir, build_check_sql(name)
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    row = dict(
        row_id=1,
        survey_id=1,
        h22="0",
        loaded_at=datetime(2015, 6, 1, tzinfo=timezone.utc),
    )
    data_dir = write_archive(tmp_path / "data", child_health=[row])
    live_table = live_fever_availability(
        Archive(spark, data_dir).stream("child_health"), f"{tmp_path}/out"
    )
    query = live_table.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(live_table.read(), "use_ari") == [(1,)]
        append_to_table(data_dir, "child_health", [dict(row, row_id=2, h22="1")])
        query.processAllAvailable()
        assert rows(live_table.read(), "use_ari") == [(0,)]
    finally:
        query.stop()
