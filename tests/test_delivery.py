"""End-to-end CLI tests, from a directory of CSV files to the study's final table. All data is synthetic."""

import json

import pytest

from kinfold.cli import main
from kinfold.jobs import JOBS
from kinfold.plans.ingest.delivery import Delivery, import_delivery
from kinfold.plans.ingest.survey_files import SurveyStore
from kinfold.sources.archive import TABLE_COLUMNS, Archive
from tests.archives import list_csv_files, read_csv_rows, write_files
from tests.compare import rows

MOTHER_CASEID = "           1  2"

DELIVERY = {
    "tables/7.AAIR61.REC01.csv": f"CASEID,V005,V024\n{MOTHER_CASEID},1,1\n{MOTHER_CASEID},2000000,1\n",
    "tables/7.AAIR61.REC21.CSV": f"B8,CASEID,BIDX\n1,{MOTHER_CASEID},1\n3,{MOTHER_CASEID},2\n9,{MOTHER_CASEID},3\n",
    "updates/7.AAIR61.REC43.csv": f'CASEID,HIDX,H22,H32A\n"{MOTHER_CASEID}",1,1,1\n{MOTHER_CASEID},2,1,\n',
    "specs/7.AAIR61.FlatRecordSpec.csv": (
        'FileCode,RecordName,Name,Label,Len,FMETYPE\n7.AAIR61,REC43,H32A,"Hospital,\npublic",1,int\n'
        "7.AAIR61,REC43,,nameless,1,int\ncut\n"
    ),
    "tables/7.AAIR61.RECH1.csv": f"HHID,HVIDX,HV105\n{MOTHER_CASEID[:-3]},3,three\n{MOTHER_CASEID[:-3]},9,nine\n",
    "downloads/7/AAGE61FL.shp": "x",
    "indicators/GDP.csv": "Source,Almanac\n\nName,Code,What,Id,2000,2016\nAland,XAA,GDP,1,5.5,6.5\n",
    "log.csv": "Country,Year,Survey_ID_num,CountryCodeShort\nAland,2008-09,7,AA\nAland,1900,7,AA\nAland,2001,?,AA\n",
    "codes.csv": "Shortname,ISO3,Short\nAland,XAA,AA\nBland,XBB,BB\n",
    "endemic.csv": "id,name,pf_endemic\nXAA,Aland,1\n",
    "flags.csv": 'FileCode,Name,OUTPUT_CountAsTreatmentSought,Any_Treat,Note\n7.AAIR61,H32A,1,1,"two\nlines"\n',
}


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    root = write_files(tmp_path_factory.mktemp("delivery"), DELIVERY)
    settings = {
        "record_dirs": [f"{root}/tables", f"{root}/updates"],
        "dictionary_dir": f"{root}/specs",
        "indicator_dir": f"{root}/indicators",
        "listed_dirs": [f"{root}/downloads"],
        "download_log": f"{root}/log.csv",
        "country_codes": f"{root}/codes.csv",
        "endemic_countries": f"{root}/endemic.csv",
        "sheets": {"reviewed": f"{root}/flags.csv"},
        "headers": {"countries": {"Short": "short_code"}},
    }
    main(
        [
            "import",
            f"{root}/archive",
            *[f"--set={name}={json.dumps(value)}" for name, value in settings.items()],
        ]
    )
    return f"{root}/archive"


def test_import_populates_all_delivered_tables(spark, imported):
    archive = Archive(spark, imported)
    excluded_tables = {"variable_request", "cluster_points", "region_boundaries"}
    archive.check(
        {
            table: TABLE_COLUMNS[table][:6]
            for table in TABLE_COLUMNS.keys() - excluded_tables
        }
    )
    assert rows(archive.births, "row_id", "caseid", "b8", "b4") == [
        (1, MOTHER_CASEID, "1", None),
        (2, MOTHER_CASEID, "3", None),
        (3, MOTHER_CASEID, "9", None),
    ]
    assert rows(archive.countries, "short_code", "endemic", "pf_endemic") == [
        ("AA", True, "1"),
        ("BB", False, None),
    ]
    assert rows(archive.record_spec, "survey_id", "label", "len", "field_type") == [
        (7, "Hospital,\npublic", 1, "int")
    ]
    assert rows(archive.flag_sheets, "sheet", "survey_id", "note") == [
        ("reviewed", 7, "two\nlines")
    ]
    assert archive.file_listing.count() == 6


def test_import_reports_all_rejected_rows(spark, imported):
    rejected_df = spark.read.parquet(f"{imported}/import_rejects.parquet")
    assert rows(rejected_df, "reason", "line_no") == [
        ("empty_key", 4),
        ("no_survey_number", 4),
        ("too_few_fields", 5),
    ]


def test_import_reports_missing_key_column_and_fails_before_writing(
    spark, imported, tmp_path
):
    root = imported.removesuffix("/archive")
    delivery = Delivery(
        record_dirs=[f"{root}/tables"], country_codes=f"{root}/codes.csv"
    )
    with pytest.raises(ValueError, match="codes.csv lacks the column CountryCodeShort"):
        import_delivery(spark, delivery, f"{tmp_path}/archive")
    assert not (tmp_path / "archive").exists()


def test_survey_files_are_stored_in_full_and_overwritten_per_survey(spark, tmp_path):
    def import_files(dir_name: str, files: dict[str, str]) -> list[tuple]:
        return rows(
            JOBS["import_survey_files"](
                spark, write_files(tmp_path / dir_name, files), f"{tmp_path}/store"
            )
        )

    with pytest.raises(ValueError, match="lacks the column RecordName"):
        import_files(
            "unfit",
            {"1.A.FlatRecordSpec.csv": "FileCode,Name\n", "1.A.RECH3.csv": "HHID\nh\n"},
        )
    assert not (tmp_path / "store").exists()

    first_batch = {
        "1.A.RECH3.csv": 'HHID,NOTE\nh1,"é\n""x"""\ncut\nh2,\n',
        "1.A.FlatRecordSpec.csv": "FileCode,RecordName,Name,FMETYPE\n1.A,RECH3,NOTE,text\n1.A,RECH3,NOTE,int\n",
        "2.B.RECH2.csv": "HHID\nold\n",
        "Copy of 2.B.RECH2.csv": "HHID\n",
    }
    unchanged_rows = [
        (1, "RECH3", "HHID", None, 2, 0, 4),
        (1, "RECH3", "NOTE", "text", 2, 1, 5),
    ]
    assert import_files("first", first_batch) == [
        *unchanged_rows,
        (2, "RECH2", "HHID", None, 1, 0, 3),
    ]
    second_batch = {
        "2.B.RECH3.csv": "SH01\n",
        "2.B.RECH2.csv": "HHID\n",
        "2.C.RECH2.csv": "HHID\n",
    }
    assert import_files("second", second_batch) == [
        *unchanged_rows,
        (2, "RECH3", "SH01", None, 0, 0, 0),
    ]
    assert rows(
        SurveyStore(spark, f"{tmp_path}/store").rejected.read(), "survey_id", "reason"
    ) == [
        (None, "unknown_file_name"),
        (1, "too_few_fields"),
        *[(2, "ambiguous_file")] * 2,
    ]


def test_study_runs_on_imported_archive(spark, imported, tmp_path):
    main(
        [
            "run",
            "national_with_indicators",
            imported,
            "--output",
            str(tmp_path),
            "--result",
            f"{tmp_path}/result",
        ]
    )
    (row,) = read_csv_rows(tmp_path / "national_with_indicators")
    expected = {
        "year_to": "2009",
        "total_children": "6.0",
        "fever_full_treat_prop": "0.5",
        "gdp": "6.5",
    }
    assert expected.items() <= row.items()
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_completed_review_sheet_is_applied_to_outcomes(spark, imported, tmp_path):
    JOBS["question_flag_sheet"](spark, imported, str(tmp_path))
    (sheet_path,) = list_csv_files(tmp_path / "review_sheet")
    # Simulate a spreadsheet export (BOM, CRLF) with the last two cells set to any_treat=1 and full_treat=0.
    sheet_path.write_text(
        sheet_path.read_text().replace(",,\n", ",1,0\n"),
        encoding="utf-8-sig",
        newline="\r\n",
    )
    children_df = JOBS["child_fever_outcomes"](
        spark, imported, sheet_csv=str(sheet_path)
    )
    assert rows(children_df, "bidx", "full_treat", "any_treat") == [
        ("1", 0, 1),
        ("2", 0, 0),
        ("3", 0, 0),
    ]


def test_manifests_can_list_directories_directly(spark, imported, tmp_path):
    root = imported.removesuffix("/archive")
    input_dirs = dict(
        records_dir=f"{root}/updates",
        downloads_dir=f"{root}/downloads",
        listing_root=root,
    )
    manifest_df = JOBS["fever_input_manifest"](spark, imported, **input_dirs)
    assert rows(manifest_df, "file_code", "use_ari", "shapefile") == [
        ("7.AAIR61", 0, f"{root}/downloads/7/AAGE61FL.shp")
    ]

    root = write_files(
        tmp_path,
        {
            "named/aair62.REC43.csv": "",
            "gps/7/AAGE61FL.shp": "x",
            "other/AAGE62FL.shp": "x",
        },
    )
    input_dirs = dict(
        records_dir=f"{root}/named", gps_dir=f"{root}/gps", listing_root=root
    )
    present_df = JOBS["antimalarial_by_child_manifest"](
        spark, "no archive", **input_dirs
    ).filter("present")
    assert rows(present_df, "input_name", "gps_name", "runnable") == [
        ("REC43", "AAGE61FL", False)
    ]


def test_cli_lists_and_describes_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        JOBS
    )
    main(["describe", "child_fever_outcomes"])
    assert "--set max_age" in capsys.readouterr().out


def test_cli_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        main(["run", "survey_catalog", "nowhere", "--set", "max_age=3"])
    assert "max_age" in capsys.readouterr().err
