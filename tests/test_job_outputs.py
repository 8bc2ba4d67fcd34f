"""Tests for job output files and rerun behaviour."""

from dataclasses import replace
from operator import itemgetter

import pytest

from kinfold.check_sql import build_check_sql
from kinfold.jobs import JOBS
from kinfold.plans.corrections.batches import HealthStore
from kinfold.plans.selection.availability import compute_data_availability
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import write_csv
from tests.archives import (
    list_csv_files,
    read_csv_rows,
    append_to_table,
    make_file_lines,
    write_files,
    stopping_at,
    write_archive,
)
from tests.compare import assert_matches_sql, rows, run_check_sql


def get_modification_times(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Run a job on the edge-case archive, writing to `tmp_path`, and compare the result with its check SQL."""

    def run_and_validate(name: str, **settings):
        result_df = JOBS[name](spark, odd_dir, str(tmp_path), **settings)
        assert_matches_sql(result_df, odd_dir, build_check_sql(name))
        return result_df

    return run_and_validate


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    mother_id = "           1  2"
    household_id = "           1"
    lines = [
        *make_file_lines(
            1,
            "/data/tables/1.A.REC21.csv",
            "CASEID,BIDX",
            f"{mother_id},1",
            f"{mother_id},2",
            "cut",
        ),
        *make_file_lines(
            1, "/data/updates/1.A.REC43.csv", "H22,HIDX,CASEID", f',1,"{mother_id}"'
        ),
        *make_file_lines(
            2, "/data/tables/2.B.REC21.csv", "BIDX,CASEID", f"1,{mother_id}"
        ),
        *make_file_lines(2, "/data/tables/2.B.REC43.csv", "CASEID,HIDX,H22"),
        *make_file_lines(2, "/data/tables/2.C.REC43.csv", "CASEID,HIDX,H22"),
        *make_file_lines(
            2, "/data/tables/2.B.RECH2.csv", "HHID,HV270", f"{household_id},4"
        ),
    ]
    return write_archive(tmp_path_factory.mktemp("raw"), record_lines=lines)


def test_sorted_export_is_ordered_by_file_name(run, tmp_path):
    birth_count = run("sorted_birth_export").count()
    assert [int(row["position"]) for row in read_csv_rows(tmp_path)] == list(
        range(1, birth_count + 1)
    )


def test_audit_detects_modified_value(spark, odd_dir, tmp_path):
    initial_audit = JOBS["audit_record_export"](spark, odd_dir, str(tmp_path)).collect()
    assert (
        sum(row.exported_rows for row in initial_audit)
        == Archive(spark, odd_dir).households.count()
    )
    assert all(row.intact and row.files == 1 for row in initial_audit)

    (file,) = list_csv_files(tmp_path / "households_export" / "survey=2")
    file.write_bytes(file.read_bytes().replace(b"  ", b" ", 1))
    second_audit_df = JOBS["audit_record_export"](
        spark, odd_dir, export_dir=f"{tmp_path}/households_export"
    )
    assert rows(second_audit_df.filter("NOT intact"), "survey_id") == [(2,)]


def test_selection_stages_read_upstream_outputs(run, tmp_path):
    run("fever_data_availability")
    run("eligible_surveys", availability_dir=f"{tmp_path}/availability")
    sheet_df = run("question_flag_sheet", eligible_dir=f"{tmp_path}/eligible_surveys")
    assert {
        row["dropped_for"] for row in read_csv_rows(tmp_path / "dropped_surveys")
    } == {
        "unknown_code",
        "not_endemic",
        "no_cases",
    }
    assert len(list_csv_files(tmp_path / "review_sheet")) == 1
    notes = {
        int(row["row_id"]): row["note"]
        for row in read_csv_rows(tmp_path / "review_sheet")
    }
    assert notes == {
        row_id: note or "" for row_id, note in rows(sheet_df, "row_id", "note")
    }


def test_fever_stages_read_upstream_outputs(run, tmp_path):
    run("child_fever_outcomes")
    run("regional_fever_summary", outcomes_dir=f"{tmp_path}/child_outcomes")
    national_count = run(
        "national_fever_summary", regional_dir=f"{tmp_path}/regional_fever"
    ).count()
    indicator_row_count = run("survey_indicators").count()
    final_df = run(
        "national_with_indicators",
        national_dir=f"{tmp_path}/national_fever",
        indicators_dir=f"{tmp_path}/survey_indicators",
    )
    assert len(list_csv_files(tmp_path / "regional_fever")) == national_count
    assert (
        len(read_csv_rows(tmp_path / "national_without_indicators"))
        == national_count - final_df.count()
    )
    assert len(read_csv_rows(tmp_path / "survey_indicators")) == indicator_row_count
    assert {
        row["reason"] for row in read_csv_rows(tmp_path / "surveys_without_indicators")
    } >= {"unreadable_period"}
    assert {
        len(row) for row in read_csv_rows(tmp_path / "national_with_indicators")
    } == {46}


def test_rejects_stored_files_with_schema_mismatch(spark, odd_dir, frame, tmp_path):
    write_csv(
        frame("survey_id int, something_else int", (1, 2)), f"{tmp_path}/regional"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        JOBS["national_fever_summary"](
            spark, odd_dir, regional_dir=f"{tmp_path}/regional"
        )


def test_availability_keep_all_includes_surveys_without_fever_questions(
    spark, tmp_path
):
    spec = [
        dict(
            row_id=n,
            survey_id=n,
            file_code=f"{n}.A",
            record_name="REC43",
            var_name="HIDX",
        )
        for n in (1, 2)
    ]
    archive = Archive(
        spark,
        write_archive(
            tmp_path, record_spec=spec, child_health=[dict(survey_id=2, h22="0")]
        ),
    )
    assert compute_data_availability(archive).isEmpty()
    assert rows(
        compute_data_availability(archive, keep_all=True),
        "survey_id",
        "has_health_records",
    ) == [(1, 0), (2, 1)]


def test_drop_rejected_excludes_rejected_questions_from_sheet(spark, odd_dir):
    expected = [
        (row["row_id"],)
        for row in run_check_sql(odd_dir, "question_flag_sheet")
        if row["any_guess"] != "No"
    ]
    assert rows(
        JOBS["question_flag_sheet"](spark, odd_dir, drop_rejected=True), "row_id"
    ) == sorted(expected)


def test_indicators_can_be_read_from_source_files(spark, odd_dir, tmp_path):
    indicator_dir = write_files(
        tmp_path,
        {"GDP.csv": "Source,Almanac\n\nName,Code,What,Id,2020\nAland,XAA,GDP,1,5.5\n"},
    )
    indicators_df = JOBS["survey_indicators"](
        spark, odd_dir, indicator_files=indicator_dir
    )
    assert set(rows(indicators_df, "iso3", "gdp", "gdp_year_used")) == {
        ("XAA", 5.5, 2020)
    }


def test_max_age_is_configurable(spark, odd_dir):
    ages = {
        (b["survey_id"], b["caseid"], b["bidx"]): b["n_b8"]
        for b in run_check_sql(odd_dir, "current_births")
    }
    outcomes_df = JOBS["child_fever_outcomes"](spark, odd_dir, max_age=1)
    assert all(row.young == (ages[row[:3]] == 0) for row in outcomes_df.collect())


def test_manifests_report_missing_gps_and_skipped_surveys(run, tmp_path):
    missing_gps_df = run("antimalarial_input_manifest").filter("gps_name = 'N/A'")
    reported = [
        (row["source_path"],) for row in read_csv_rows(tmp_path / "surveys_without_gps")
    ]
    assert sorted(reported) == rows(missing_gps_df, "source_path")
    manifest_paths = {
        path for (path,) in rows(run("fever_input_manifest"), "source_path")
    }
    skipped = read_csv_rows(tmp_path / "fever_surveys_not_run")
    assert skipped and all(
        row["skipped_for"] and row["source_path"] not in manifest_paths
        for row in skipped
    )


def test_antimalarial_summary_reports_missing_inputs_per_survey(run, tmp_path):
    summarised_ids = {
        str(survey)
        for (survey,) in rows(run("antimalarial_regional_summary"), "survey_id")
    }
    coverage = {
        row["survey_id"]: row
        for row in read_csv_rows(tmp_path / "antimalarial_coverage")
    }
    assert {
        survey for survey, row in coverage.items() if row["summarised"] == "true"
    } == summarised_ids
    assert {"births", "drug_flags"} <= set(coverage["-7"]["lacks"].split())
    assert len(list_csv_files(tmp_path / "antimalarial_regional")) == len(
        summarised_ids
    )


@pytest.mark.parametrize(
    "name",
    [
        "append_new_surveys",
        "export_records_csv",
        "overwrite_answers_from_lookup",
        "refresh_changed_surveys",
        "replace_matched_rows",
        "update_matched_answers",
    ],
)
def test_job_is_idempotent(run, name):
    run(name)
    run(name)


def test_refresh_writes_only_corrected_surveys(spark, tmp_path):
    def make_survey_rows(**fields) -> list[dict]:
        return [
            dict(row_id=survey, survey_id=survey, caseid="m", **fields)
            for survey in (1, 2)
        ]

    data_dir = write_archive(
        tmp_path / "data",
        births=make_survey_rows(bidx="1", b8="1"),
        women=make_survey_rows(v005="2000000"),
        child_health=make_survey_rows(hidx="1", h22="0", batch=0),
        flag_sheets=make_survey_rows(sheet="reviewed"),
    )
    JOBS["refresh_changed_surveys"](spark, data_dir, f"{tmp_path}/out")
    mtimes_before = get_modification_times(tmp_path / "out")
    append_to_table(
        data_dir,
        "child_health",
        [dict(row_id=9, survey_id=2, caseid="m", hidx="1", h22="1", batch=1)],
    )
    result_df = JOBS["refresh_changed_surveys"](spark, data_dir, f"{tmp_path}/out")
    assert rows(
        result_df, "survey_id", "fever_count", "previous_fever_count", "refreshed"
    ) == [
        (1, 0, 0, False),
        (2, 2, 0, True),
    ]
    mtimes_after = get_modification_times(tmp_path / "out")
    assert mtimes_before.items() <= mtimes_after.items()
    assert rows(
        spark.read.parquet(*map(str, mtimes_after.keys() - mtimes_before.keys()))
        .select("survey_id")
        .distinct()
    ) == [(2,)]
    JOBS["refresh_changed_surveys"](spark, data_dir, f"{tmp_path}/out")
    assert get_modification_times(tmp_path / "out") == mtimes_after


def test_interrupted_refresh_completes_on_rerun(run):
    with stopping_at("corrections_seen"):
        run("refresh_changed_surveys")
    run("refresh_changed_surveys")


def test_reingesting_survey_overwrites_only_its_rows(spark, tmp_path):
    def ingest(name: str, files: dict[int, list[str]]):
        lines = [
            row
            for n, body in files.items()
            for row in make_file_lines(
                n, f"/data/tables/{n}.A.RECH3.csv", "HHID", *body
            )
        ]
        data_dir = write_archive(tmp_path / name, record_lines=lines)
        return rows(
            JOBS["ingest_record_family"](
                spark, data_dir, f"{tmp_path}/out", variables=["HHID"]
            ),
            "survey_id",
            "hhid",
        )

    ingest("first", {1: ["a", "b"], 2: ["c"], 3: ["d"]})
    assert ingest("second", {1: ["e"], 3: []}) == [(1, "e"), (2, "c")]


def test_reingesting_deletes_surveys_with_ambiguous_or_missing_files(spark, tmp_path):
    def ingest(name: str, *files: str):
        lines = [
            row
            for file in files
            for row in make_file_lines(
                int(file[0]), f"/data/tables/{file}.csv", "HHID", "h"
            )
        ]
        data_dir = write_archive(tmp_path / name, record_lines=lines)
        return JOBS["ingest_record_family"](spark, data_dir, f"{tmp_path}/out")

    ingest("first", "1.A.RECH3", "2.A.RECH3", "3.A.RECH3")
    assert rows(
        ingest("second", "1.A.RECH3", "1.B.RECH3", "2.A.RECH2"), "survey_id"
    ) == [(3,)]
    reported = [
        (row["survey_id"], row["status"]) for row in read_csv_rows(tmp_path / "out")
    ]
    assert sorted(reported) == [("1", "ambiguous"), ("2", "missing")]


def test_update_rejects_field_missing_from_target_table(spark, odd_dir):
    with pytest.raises(ValueError, match="holds no h31c"):
        JOBS["update_matched_answers"](spark, odd_dir, fields=["h31c"])


def test_upsert_resumes_after_interruption_and_applies_batches_exactly_once(
    spark, run, odd_dir, tmp_path
):
    with stopping_at("health_batch_log/00000001"):
        run("upsert_health_batches")
    mtimes_before = get_modification_times(tmp_path / "health_records")
    batch_log = run("upsert_health_batches").collect()
    assert (
        mtimes_before.items()
        <= get_modification_times(tmp_path / "health_records").items()
    )

    store = HealthStore(spark, str(tmp_path))
    keys = rows(store.records.read(), "survey_id", "caseid", "hidx")
    assert keys == sorted(
        map(
            itemgetter("survey_id", "caseid", "hidx"),
            run_check_sql(odd_dir, "current_health"),
        )
    )
    assert store.quarantine.read().count() == sum(row.rejected for row in batch_log)
    with pytest.raises(ValueError, match="Batch 2 arrived after batch 4"):
        store.pending_batches(spark.range(2, 3).selectExpr("int(id) AS batch"))


def test_study_reruns_only_incomplete_stages(run, tmp_path):
    run("fever_study_run")
    mtimes_before = get_modification_times(tmp_path)
    incomplete_dir = tmp_path / "study" / "national_fever"
    (incomplete_dir / "_SUCCESS").unlink()
    for file in incomplete_dir.glob("*.parquet"):
        file.write_bytes(b"half a file, made up for this test")
    run("fever_study_run")
    assert {
        path.parent
        for path, _ in mtimes_before.items() ^ get_modification_times(tmp_path).items()
    } == {incomplete_dir}


def test_study_writes_nothing_when_input_column_is_missing(spark, tmp_path):
    data_dir = write_archive(tmp_path / "data")
    spark.range(1).toDF("row_id").write.mode("overwrite").parquet(
        f"{data_dir}/women.parquet"
    )
    with pytest.raises(ValueError, match="women lacks caseid"):
        JOBS["fever_study_run"](spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
