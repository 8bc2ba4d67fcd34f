import csv
import uuid
from itertools import product
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kinfold import workspace
from kinfold.operators import lookups
from kinfold.sources import csv_files as csv_io
from kinfold.sources import listing
from kinfold.sources.archive import Archive
from kinfold.sources.filesystem import require_replaceable
from kinfold.sources.tables import VersionedTable, save_table
from kinfold.workspace import materialize
from tests.archives import counted_reads, list_csv_files, read_csv_rows, write_files
from tests.compare import recorded_plans, rows
from tests.odd_archive import EDGE_CASE_TEXTS

CELL_STRATEGY = st.none() | st.text(
    ' ,"\\\n\r\t#\0aé\N{ZERO WIDTH NO-BREAK SPACE}', max_size=4
)


def test_csv_is_read_as_text_with_padding_and_source_name(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "GDP per+cap.csv": 'id;note\r\n  01;"a;""b"""\r\n',
            "DPT.csv": "id;note\n2;\n",
        },
    )
    df = csv_io.with_source_name(
        csv_io.read_csv_text(spark, f"{tmp_path}/*.csv", sep=";")
    )
    assert rows(df) == [("  01", 'a;"b"', "GDP per+cap"), ("2", None, "DPT")]


def test_read_csv_rejects_mismatched_column_order(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_io.read_csv_text(spark, folder).collect()


def test_empty_and_hidden_files_are_listed(spark, tmp_path):
    root = write_files(
        tmp_path, {"empty.csv": "", "_old 1%/.hidden": "x", "_mark#?": ""}
    )
    assert rows(listing.list_files(spark, root), "path", "size_bytes") == [
        (f"{root}/_mark#?", 0),
        (f"{root}/_old 1%/.hidden", 1),
        (f"{root}/empty.csv", 0),
    ]


def test_file_listing_glob_matching_and_existence_flags(spark, frame, tmp_path):
    root = write_files(
        tmp_path,
        {"1/b.shp": "x", "1/a é.SHP": "xy", "1/old/c.shp": "x", "2/README": "x"},
    )
    files_df = listing.list_files(spark, root)
    assert rows(
        listing.list_files(spark, root, "a*.shp"),
        "path",
        "root_name",
        "extension",
        "size_bytes",
    ) == [(f"{root}/1/a é.SHP", "a é", "shp", 2)]
    folders_df = frame("dir string", (f"{root}/1",), (f"{root}/2/",))
    expected = [(None,), (f"{root}/1/a é.SHP",), (f"{root}/1/b.shp",)]
    assert (
        rows(listing.join_matching_files(folders_df, "dir", "*.shp", files_df), "path")
        == expected
    )
    assert (
        rows(
            listing.join_matching_files(
                folders_df, "dir", "*.shp", files_df, first_only=True
            ),
            "path",
        )
        == expected[:2]
    )
    paths_df = frame("file string", (f"{root}/1",), (f"{root}/2/readme",), (None,))
    assert [
        exists for _, exists in rows(listing.flag_existing(paths_df, "file", files_df))
    ] == [False, False, True]


def test_write_csv_overwrites_renames_columns_and_formats_nulls(frame, tmp_path):
    df = frame("a string, b string, c int", ("  1", None, 3))
    csv_io.write_csv(df, str(tmp_path / "out"))
    csv_io.write_csv(df, str(tmp_path / "out"), {"b": "b._sum", "a": "a"}, null="None")
    assert [path.read_text() for path in list_csv_files(tmp_path)] == [
        "b._sum,a\nNone,  1\n"
    ]


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(st.tuples(CELL_STRATEGY, CELL_STRATEGY), max_size=60))
@example(
    [(text, text) for text in EDGE_CASE_TEXTS] + [("a", "b"), (None, None), ("", "")]
)
def test_csv_round_trip_preserves_arbitrary_text(frame, tmp_path_factory, cells):
    df = frame("a string, b string", *cells)
    assert rows(
        csv_io.materialize_csv(df, str(tmp_path_factory.mktemp("csv") / "out"))
    ) == rows(df)


def test_csv_round_trip_preserves_special_character_sequences(frame, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(' ,"\\\n\r#\0a', repeat=length)
    ]
    df = frame("a string, b string", *zip(texts, texts))
    assert rows(csv_io.materialize_csv(df, str(tmp_path))) == rows(df)


def test_write_csv_produces_single_file_regardless_of_size(spark, tmp_path):
    for row_count in (0, 200_000):
        df = spark.range(row_count, numPartitions=6).selectExpr(
            "id", "sha2(string(id), 256) AS x"
        )
        csv_io.write_csv(df, str(tmp_path))
        (file,) = list_csv_files(tmp_path)
        header, *lines = file.read_text().splitlines()
        assert header == "id,x" and sorted(
            int(line.split(",")[0]) for line in lines
        ) == list(range(row_count))


def test_skewed_survey_is_serialized_before_shuffle_and_written_as_single_file(
    spark, tmp_path, as_if_large
):
    df = (
        spark.range(400)
        .selectExpr("if(id < 300, 0, id % 5 + 1) AS survey_id", "id")
        .repartition(4)
    )
    with recorded_plans() as plans:
        csv_io.write_per_survey(df, str(tmp_path))
    assert [
        len(list_csv_files(tmp_path / f"survey={survey}")) for survey in range(6)
    ] == [1] * 6
    assert "to_csv(" in plans[-1].partition("Exchange SinglePartition")[2]
    assert rows(csv_io.read_stored_csv(spark, str(tmp_path), df.schema)) == rows(df)


@pytest.mark.parametrize(
    ("surveys", "expected"),
    [([1], ["new", "old"]), ([1, 2, 3], ["new"]), (None, ["new"])],
)
def test_write_per_survey_overwrites_only_selected_partitions(
    frame, tmp_path, surveys, expected
):
    surveys_df = surveys and frame("survey_id int", *zip(surveys))
    csv_io.write_per_survey(
        frame("survey_id int, v string", (1, "old"), (2, "old")), str(tmp_path)
    )
    csv_io.write_per_survey(
        frame("survey_id int, v string", (1, "new")), str(tmp_path), surveys=surveys_df
    )
    assert [row["v"] for row in read_csv_rows(tmp_path)] == expected


@pytest.mark.parametrize(
    "stray",
    ["notes.txt", "a=b.txt", "part-1 of my notes", "survey=599/notes.txt", "old/x"],
)
def test_unrelated_file_among_many_partitions_blocks_overwrite(spark, tmp_path, stray):
    write_files(
        tmp_path,
        {
            f"survey={survey}/part-00000-{uuid.uuid4()}.c000.csv": "n\n"
            for survey in range(600)
        },
    )
    require_replaceable(spark, str(tmp_path))
    with pytest.raises(FileExistsError, match=stray.removesuffix("/x")):
        require_replaceable(spark, write_files(tmp_path, {stray: "mine"}))


def test_read_stored_csv_rejects_incomplete_output(spark, tmp_path):
    folder = write_files(
        tmp_path, {"part-0.csv": "n\n1\n", "_temporary/0/part-1.csv": "n\n2\n"}
    )
    with pytest.raises(FileNotFoundError, match="not finished"):
        csv_io.read_stored_csv(spark, folder, "n int")


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"notes.txt": "mine"})
    for path in (tmp_path, tmp_path / "notes.txt"):
        for write in (save_table, csv_io.write_csv):
            with pytest.raises(FileExistsError, match="notes.txt"):
                write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_save_table_keeps_column_order_with_partitions(frame, tmp_path):
    saved_df = save_table(
        frame("part string, n int", ("01", 1)), str(tmp_path), partition_by=["part"]
    )
    assert rows(saved_df) == [("01", 1)] and (tmp_path / "part=01").is_dir()


@pytest.mark.parametrize("fold_after", [2, 16])
def test_versioned_table_upserts_and_deletes_by_key(spark, frame, tmp_path, fold_after):
    table = VersionedTable(spark, str(tmp_path), "k int, v string", ["k"], fold_after)
    assert rows(table.read()) == []
    table.replace(frame("k int, v string", (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.merge(frame("k int, v string", (1, "e"), (4, "f")))
    table.merge(
        frame("k int, v string", (4, "g"), (4, "h")), clear=frame("k int", (2,), (4,))
    )
    assert rows(table.read()) == [(1, "e"), (3, "d"), (4, "g"), (4, "h")]
    assert rows(table.read(before=2, only=frame("k int", (2,), (4,)))) == [
        (2, "c"),
        (4, "f"),
    ]
    table.merge(frame("k int, v string", (3, "i")))
    assert rows(table.read()) == [(1, "e"), (3, "i"), (4, "g"), (4, "h")]
    superseded = ["00000001-changes", "00000002-changes"] if fold_after == 2 else []
    assert table.superseded_folders() == [f"{tmp_path}/{name}" for name in superseded]


def test_versioned_table_without_keys_is_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long", fold_after=2)
    for i in range(7):
        table.merge(spark.range(i, i + 1))
    assert rows(table.read()) == [(i,) for i in range(7)]
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "00000003-since-00000000",
        "00000005-since-00000004",
        "00000006-changes",
    }


@pytest.mark.parametrize("listed", [lookups.LISTED_VALUES, 500])
def test_large_key_lookup_avoids_full_table_scan(spark, tmp_path, monkeypatch, listed):
    monkeypatch.setattr(lookups, "LISTED_VALUES", listed)
    table = VersionedTable(spark, str(tmp_path), "id long", ["id"])
    table.replace(spark.range(-200_000, 200_000))
    keys_df = spark.range(-150_000, -148_000).union(spark.range(190_000, 191_000))
    with counted_reads(spark) as get_read_count:
        assert len(table.read(only=materialize(keys_df)).collect()) == 3000
    assert 3000 < get_read_count() < 40_000


def test_merge_skips_committed_version_and_rewrites_incomplete_version(
    spark, frame, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "n int")
    table.merge(frame("n int", (1,)), version=0)
    table.merge(frame("n int", (1,)), version=0)
    table.merge(frame("n int", (99,)), version=1)
    (tmp_path / "00000001-changes" / "_SUCCESS").unlink()
    assert rows(table.read()) == [(1,)]
    table.merge(frame("n int", (2,)), version=1)
    assert rows(table.read()) == [(1,), (2,)]


def test_archive_reports_missing_tables_and_columns(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    with pytest.raises(ValueError, match="births lacks b99; nowhere cannot be read"):
        archive.check({"births": ["b3", "b99"], "nowhere": []})
    with pytest.raises(FileNotFoundError):
        Archive(spark, f"{odd_dir}/nowhere").stream("births")


def test_materialize_writes_to_shared_folder(spark):
    (file,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_requires_shared_folder_setting():
    def make_mock_session(folder, master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={workspace.SHARED_FOLDER_SETTING: folder}, sparkContext=context
        )

    assert workspace.resolve_output_folder(
        make_mock_session("hdfs:///work/", "yarn"), None
    ).startswith("hdfs:///work/kinfold-")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.new_scratch_folder(make_mock_session(None, master))
