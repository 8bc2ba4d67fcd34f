"""End-to-end study tests with hand-calculated expected results.

Survey 1 is loaded into tables, survey 2 has the same records as raw files only, and survey 3 has no records.
"""

from operator import itemgetter

import pytest

from kinfold.jobs import JOBS
from kinfold.sources.archive import LOADED_RECORDS
from tests.archives import (
    list_csv_files,
    read_csv_rows,
    make_file_lines,
    write_files,
    write_archive,
)
from tests.compare import group_by_key, rows, run_with_plan_checks, run_check_sql
from tests.odd_archive import generate_edge_case_tables

# One mother with sample weight 2 in region 4, with children aged 1, 3 and 7. The two youngest had a fever; the first
# visited treatment source A and took drug A, the second visited treatment source B and took drug B.
RECORDS = {
    "REC01": ["CASEID,V005,V024", "m,1,9", "m,2000000,4"],
    "REC21": ["CASEID,BIDX,B8", "m,1,1", "m,2,3", "m,3,7"],
    "REC43": ["CASEID,HIDX,H22,H32A,H32B", "m,1,1,1,0", "m,2,1,0,1"],
    "RECML": ["CASEID,IDXML,ML13A,ML13B", "m,1,1,0", "m,2,0,1"],
}
SHEET_HEADER = "survey_id,var_name,full_treat,any_treat\n"
FILE_CODES = {1: "1.AAIR61", 2: "2.BBIR61", 3: "3.CCIR61"}


@pytest.fixture(scope="module")
def twins(tmp_path_factory):
    def make_table_rows(record_name: str) -> list[dict]:
        columns, *lines = [line.lower().split(",") for line in RECORDS[record_name]]
        return [
            dict(zip(columns, values), survey_id=1, row_id=index)
            for index, values in enumerate(lines)
        ]

    def make_flag_rows(sheet: str, prefix: str, *survey_ids: int) -> list[dict]:
        flags = [
            dict(var_name=f"{prefix}A", full_treat="1"),
            dict(var_name=f"{prefix}B", full_treat="0"),
        ]
        survey_rows = [
            dict(sheet=sheet, survey_id=n, file_code=FILE_CODES[n], any_treat="1")
            for n in survey_ids
        ]
        return [survey_row | flag for survey_row in survey_rows for flag in flags]

    raw_files = [(1, "RECML"), *[(2, record_name) for record_name in RECORDS]]
    paths = [f"/data/tables/{code}.REC43.csv" for code in FILE_CODES.values()] + [
        "/data/downloads/2/BBGE63FL.shp"
    ]
    paths += [
        f"/data/named/{code}.REC43.csv" for code in ("AAIR61", "CCIR61", "ZZIR61")
    ]
    return write_archive(
        tmp_path_factory.mktemp("twins"),
        women=make_table_rows("REC01"),
        births=make_table_rows("REC21"),
        child_health=make_table_rows("REC43"),
        record_lines=[
            row
            for n, r in raw_files
            for row in make_file_lines(
                n, f"/data/tables/{FILE_CODES[n]}.{r}.csv", *RECORDS[r]
            )
        ],
        record_spec=[
            dict(row_id=n, survey_id=n, file_code=code, var_name="H22")
            for n, code in FILE_CODES.items()
        ],
        flag_sheets=make_flag_rows("reviewed", "H32", 1, 2, 3)
        + make_flag_rows("drugs", "ML13", 1, 2),
        file_listing=[dict(path=path, entry_type="file") for path in paths],
        downloads=[dict(row_id=1, survey_id=1, short_code="AA", survey_years="2010")],
        countries=[dict(iso3="XAA", short_code="AA", endemic=True)],
        indicators=[
            dict(file_name="GDP.csv", line_no=4, country_code="XAA", y2010="5")
        ],
    )


def run_and_track_rewrites(output_dir, job) -> tuple[list[tuple], set[str]]:
    """Run a job and return its rows and the names of the outputs it wrote or rewrote under `output_dir`."""
    existing_files = set(output_dir.rglob("part-*"))
    result = rows(job())
    return result, {
        path.parent.name for path in set(output_dir.rglob("part-*")) - existing_files
    }


def test_manifest_run_returns_same_metrics_for_raw_and_loaded_surveys(
    spark, twins, tmp_path
):
    regional_df = run_with_plan_checks(
        JOBS["fever_run_from_manifest"], spark, twins, str(tmp_path)
    )
    metrics = (0, 6, 4, 4, 2, 4, 1, 0.5, 0.5, 1, 1)
    assert rows(regional_df) == [
        (1, 4, FILE_CODES[1], "table", *metrics),
        (2, 4, FILE_CODES[2], "file", *metrics),
    ]

    sheet_path = (
        write_files(tmp_path, {"sheet.txt": f"{SHEET_HEADER}3,H32A,1,1\n"})
        + "/sheet.txt"
    )
    assert JOBS["fever_run_from_manifest"](
        spark, twins, str(tmp_path), sheet_csv=sheet_path, surveys=[2]
    ).isEmpty()
    assert [
        row["survey_id"] for row in read_csv_rows(tmp_path / "manifest_regional_fever")
    ] == ["1"]
    assert sorted(
        tuple(row.values()) for row in read_csv_rows(tmp_path / "fever_coverage")
    ) == [
        ("1", "true", ""),
        ("3", "false", "births women child_health"),
    ]


def test_antimalarial_study_recomputes_only_outputs_affected_by_sheet_or_age_limit(
    spark, twins, tmp_path
):
    def run_study(**settings):
        job = JOBS["antimalarial_study_run"]
        return run_and_track_rewrites(
            tmp_path,
            lambda: run_with_plan_checks(job, spark, twins, str(tmp_path), **settings),
        )

    metrics = (2, 4, 4, 2, 1, 0.5, 0.5)
    null_metrics = (None,) * 7
    initial_rows, _ = run_study()
    assert initial_rows == [
        ("AAIR61", 1, "N/A", "summarised", *metrics),
        ("BBIR61", 2, "BBGE63FL", "summarised", *metrics),
        ("CCIR61", 3, "N/A", "no_drug_file", *null_metrics),
        ("ZZIR61", None, "N/A", "unknown_survey", *null_metrics),
    ]
    assert (
        len(list_csv_files(tmp_path / "study_children"))
        == len(list_csv_files(tmp_path / "study_regions"))
        == 2
    )
    assert run_study() == (initial_rows, set())

    sheet_path = (
        write_files(tmp_path, {"drugs.txt": f"{SHEET_HEADER}2,ML13B,1,1\n"})
        + "/drugs.txt"
    )
    updated_rows, rewritten_outputs = run_study(drug_sheet_csv=sheet_path, max_age=2)
    assert [row[3:] for row in updated_rows[:2]] == [
        ("not_reviewed", *null_metrics),
        ("summarised", 1, 2, 0, 0, 0, 0, None),
    ]
    assert (
        rewritten_outputs == {"children", "regions", "survey=2"}
        and len(list_csv_files(tmp_path)) == 2
    )


def test_returned_sheet_recomputes_only_dependent_stages(spark, twins, tmp_path):
    def apply_sheet(sheet_text: str | None = None):
        sheet_path = (
            sheet_text
            and write_files(tmp_path, {"sheet.txt": sheet_text}) + "/sheet.txt"
        )
        job = JOBS["apply_returned_sheet"]
        return run_and_track_rewrites(
            tmp_path,
            lambda: run_with_plan_checks(job, spark, twins, str(tmp_path), sheet_path),
        )

    with pytest.raises(ValueError, match="any_treat"):
        apply_sheet("survey_id,var_name,full_treat\n")
    with pytest.raises(FileNotFoundError, match="no finished study"):
        apply_sheet(f"{SHEET_HEADER}1,H32B,0,1\n")
    assert not (tmp_path / "study").exists()

    JOBS["fever_study_run"](
        spark, twins, str(tmp_path), sheet_csv=f"{tmp_path}/sheet.txt"
    )
    assert apply_sheet()[0] == [(1, "changed", 1, 0, 0.5, 0.5, 1, True)]
    assert apply_sheet() == ([(1, "same", 0, 0.5, 1, 0.5, 1, True)], set())
    dependent_stages = {
        "child_outcomes",
        "regional_fever",
        "national_fever",
        "national_with_indicators",
    }
    assert apply_sheet(f"{SHEET_HEADER}3,H32A,1,1\n") == (
        [(1, "dropped", None, 0.5, 1, None, None, False)],
        dependent_stages,
    )
    assert read_csv_rows(tmp_path / "national_with_indicators") == []
    assert apply_sheet(f"{SHEET_HEADER}1,H32B,1,1\n")[0] == [
        (1, "added", None, None, None, 0.5, 0.5, True)
    ]


def write_raw_and_loaded_archives(
    tmp_path, seed: int, unloaded: tuple[int, ...]
) -> tuple[str, str]:
    """Write two versions of an edge-case archive and return their paths.

    In the first, the `unloaded` surveys must be read from raw files. In the second, they are parsed with DuckDB and
    loaded into tables.
    """
    tables = generate_edge_case_tables(seed)
    tables["births"] = [
        row for row in tables["births"] if row["survey_id"] not in unloaded
    ]
    raw_dir = write_archive(tmp_path / "raw", **tables)
    lines = [
        line
        for line in run_check_sql(raw_dir, "good_lines")
        if line["chosen"] and line["survey_id"] in unloaded
    ]
    for record_name, table in LOADED_RECORDS.items():
        tables[table] = [
            row for row in tables[table] if row["survey_id"] not in unloaded
        ] + [
            dict(
                line,
                row_id=line["line_no"],
                **{
                    name.lower(): value
                    for name, value in line["cells"]
                    if name.isupper()
                },
            )
            for line in lines
            if line["record_name"] == record_name
        ]
    return raw_dir, write_archive(tmp_path / "loaded", **tables)


def test_raw_edge_case_fever_metrics_match_sql_on_loaded_tables(spark, tmp_path):
    raw_dir, loaded_dir = write_raw_and_loaded_archives(
        tmp_path, seed=1, unloaded=(2, 3, 4, 11)
    )
    actual_rows = JOBS["fever_run_from_manifest"](spark, raw_dir).collect()
    assert {row.origin for row in actual_rows} == {"file", "table"}
    expected_rows = [
        tuple(row.values())
        for row in run_check_sql(loaded_dir, "regional_fever_summary")
    ]
    assert {row[:2]: row[5:] for row in actual_rows} == {
        row[:2]: pytest.approx(row[2:])
        for row in expected_rows
        if row[0] in {actual.survey_id for actual in actual_rows}
    }


def test_raw_edge_case_drug_metrics_match_sql_on_loaded_tables(spark, tmp_path):
    raw_dir, loaded_dir = write_raw_and_loaded_archives(
        tmp_path, seed=6, unloaded=(3, 4)
    )
    actual_rows = (
        JOBS["antimalarial_study_run"](spark, raw_dir)
        .filter("status IN ('summarised', 'no_cases')")
        .collect()
    )
    children_by_survey = group_by_key(
        run_check_sql(loaded_dir, "antimalarial_use_by_child"), itemgetter("survey_id")
    )
    assert any(row.children and row.survey_id == 3 for row in actual_rows)
    for row in actual_rows:
        treated_weights = [
            child["weight"] * child["took_antimalarial"]
            for child in children_by_survey.get(row.survey_id, [])
        ]
        assert (row.children or 0, row.antimalarial_count or 0) == (
            len(treated_weights),
            pytest.approx(sum(treated_weights)),
        )
