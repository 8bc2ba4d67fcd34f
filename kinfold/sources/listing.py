"""Build folder listings as DataFrames and look up files with joins instead of per-row file system calls."""

import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    min_by,
    rtrim,
    split_part,
    struct,
    substring_index,
)

from kinfold.functions.names import as_column
from kinfold.functions.paths import (
    ensure_trailing_slash,
    file_name,
    parent_folder,
    file_extension,
    matches_glob,
    strip_file_scheme,
    root_name,
)
from kinfold.functions.text import change_case
from kinfold.operators.columns import derive_columns, union_branches
from kinfold.operators.routing import first_match
from kinfold.operators.skew import join_skewed
from kinfold.session import get_cpu_bound_partitions
from kinfold.sources.filesystem import qualify_path
from kinfold.workspace import materialize

# Folders containing record files, in priority order.
RECORD_FOLDERS = ("/data/tables/", "/data/updates/")
# The data dictionary folder, and the downloads folder, which has one subfolder per survey.
SPECS_FOLDER = "/data/specs/"
DOWNLOADS_FOLDER = "/data/downloads/"

# Replaces the record type in the file name of a data dictionary.
DICTIONARY = "FlatRecordSpec"

# Matches the file and folder names that Spark's readers ignore.
HIDDEN_NAME_PATTERN = r"\A\.|\A_[^=]*\z|\._COPYING_\z"


def make_filesystem_resolver() -> Callable[[str], tuple[fs.FileSystem, str]]:
    """Return a function mapping a URI to (file system, path) that executors can run without importing this package."""
    return lambda uri: fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@")
    )


def is_listable(spark: SparkSession, root: str) -> bool:
    """Return whether `root` is a folder on a file system that executors can list."""
    try:
        file_system, folder = make_filesystem_resolver()(qualify_path(spark, root))
        return file_system.get_file_info(folder).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _list_entries(folders: DataFrame) -> DataFrame:
    """List the direct children of each folder `uri`, fetching file metadata on the executors."""
    resolve_uri = make_filesystem_resolver()

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_system, folder = resolve_uri(uri)
            entries = file_system.get_file_info(fs.FileSelector(folder))
            yield pa.record_batch(
                {
                    "uri": pa.array(
                        [f"{uri.rstrip('/')}/{entry.base_name}" for entry in entries],
                        pa.string(),
                    ),
                    "entry_type": pa.array(
                        [entry.type.name.lower() for entry in entries], pa.string()
                    ),
                    "size_bytes": pa.array(
                        [entry.size for entry in entries], pa.int64()
                    ),
                    "modified_at": pa.array(
                        [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                    ),
                }
            )

    return folders.mapInArrow(
        list_folders,
        "uri string, entry_type string, size_bytes bigint, modified_at timestamp",
    )


def list_entries_recursive(
    spark: SparkSession, roots: str | Sequence[str], include_hidden: bool = True
) -> DataFrame:
    """Recursively list the `uri` and metadata of every entry under `roots`, optionally skipping hidden entries."""
    uris = [
        qualify_path(spark, root)
        for root in ([roots] if isinstance(roots, str) else roots)
    ]
    folders = spark.range(1, numPartitions=1).select(explode(lit(uris)).alias("uri"))
    levels = []
    while True:
        entries = _list_entries(folders)
        levels.append(
            materialize(
                entries
                if include_hidden
                else entries.filter(~file_name("uri").rlike(HIDDEN_NAME_PATTERN))
            )
        )
        folders = levels[-1].filter("entry_type = 'directory'").select("uri")
        if folders.isEmpty():
            break
        folders = folders.repartition(get_cpu_bound_partitions(spark), "uri")
    return union_branches(*levels)


def list_files(
    spark: SparkSession, roots: str | Sequence[str], glob: str = "*"
) -> DataFrame:
    """Return one row per file at any depth under `roots` whose name matches `glob`, ignoring ASCII case.

    Includes empty and hidden files. Each level is listed in parallel across the cluster, without opening any file.
    """
    listing = (
        list_entries_recursive(spark, roots)
        .select(strip_file_scheme(col("uri")).alias("path"), "*")
        .drop("uri")
    )
    return with_path_parts(filter_listing(listing, glob).distinct())


def filter_listing(
    listing: DataFrame, glob: str = "*", folder: str | None = None
) -> DataFrame:
    """Filter a listing to files whose name matches `glob`, optionally only those directly in `folder`."""
    files = listing.filter("entry_type = 'file'")
    if folder is not None:
        files = files.filter(
            col("path").startswith(ensure_trailing_slash(folder))
            & (parent_folder() == ensure_trailing_slash(folder))
        )
    return files if glob == "*" else files.filter(matches_glob(file_name(), glob))


def with_path_parts(files: DataFrame) -> DataFrame:
    """Add each path's `folder`, `file_name`, `root_name` and lower-cased `extension`."""
    return derive_columns(
        files,
        folder=parent_folder(),
        file_name=file_name(),
        root_name=root_name("file_name"),
        extension=change_case(file_extension("file_name"), "lower"),
    )


def join_matching_files(
    df: DataFrame,
    dir_col: str,
    glob: str,
    listing: DataFrame,
    output_col: str = "path",
    first_only: bool = False,
) -> DataFrame:
    """Left join each row to the files matching `glob` directly in its `dir_col` folder.

    With `first_only`, use only the lexicographically first path per folder, so the join does not fan out.
    """
    matches = filter_listing(listing, glob).select(
        parent_folder().alias("_folder"), col("path").alias(output_col)
    )
    if first_only:
        matches = matches.groupBy("_folder").agg(F.min(output_col).alias(output_col))
    keyed = df.withColumn(
        "_folder", concat(rtrim(as_column(dir_col), lit("/")), lit("/"))
    )
    return join_skewed(keyed, matches, ["_folder"], "left").drop("_folder")


def flag_existing(
    df: DataFrame,
    path_col: str,
    listing: DataFrame,
    output_col: str = "present",
    has_content: str | None = None,
) -> DataFrame:
    """Flag whether the file in `path_col` exists in the listing, ignoring ASCII case. Directories are excluded.

    `has_content` names an optional second flag column, true if the file exists and its size is nonzero or unknown.
    """
    existing = filter_listing(listing).groupBy(
        change_case("path", "ascii_lower").alias("_path")
    )
    existing = existing.agg(expr("bool_or(size_bytes IS DISTINCT FROM 0) AS _content"))
    joined = join_skewed(
        df.withColumn("_path", change_case(path_col, "ascii_lower")),
        existing,
        ["_path"],
        "left",
    )
    flags = {
        output_col: "_content IS NOT NULL",
        **({has_content: "_content IS TRUE"} if has_content else {}),
    }
    return derive_columns(joined, **flags).drop("_path", "_content")


def choose_by_folder_priority(
    files: DataFrame, keys: Sequence[str], predicates: Sequence[Column]
) -> DataFrame:
    """Select each key's file from the first folder with a match. `predicates` has one per folder, in priority order.

    Returns the keys, the match count in that folder as `hits`, and the other file columns, null unless `hits` is 1.
    """
    value_cols = [name for name in files.columns if name not in keys]
    ranked = files.withColumn("_rank", first_match(dict(enumerate(predicates)))).filter(
        "_rank IS NOT NULL"
    )
    counts = ", ".join(f"count_if(_rank = {rank})" for rank in range(len(predicates)))
    top_ranked = ranked.groupBy(*keys).agg(
        expr(f"array({counts})[min(_rank)] AS hits"),
        min_by(struct(*value_cols), "_rank").alias("_file"),
    )
    return top_ranked.selectExpr(
        *keys,
        "hits",
        *[f"if(hits = 1, _file.{name}, NULL) AS {name}" for name in value_cols],
    )


def with_file_status(
    expected: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `status` (`ok`, `ambiguous` or `missing`), `hits` and `path` from a `choose_by_folder_priority` result."""
    joined = expected.join(matches.select(*keys, "hits", "path"), list(keys), "left")
    status = first_match({"ok": "hits = 1", "ambiguous": "hits > 1"}, "missing").alias(
        "status"
    )
    return joined.select(
        *expected.columns, status, expr("coalesce(hits, 0) AS hits"), "path"
    )


def build_expected_records(surveys: DataFrame, records: Sequence[str]) -> DataFrame:
    """Return one row per combination of distinct `survey_id` and `record_name`."""
    return (
        surveys.select("survey_id")
        .distinct()
        .withColumn("record_name", explode(lit(list(records))))
    )


def build_file_report(
    matches: DataFrame, records: Sequence[str], surveys: DataFrame | None
) -> DataFrame:
    """Report missing or ambiguous record files for `surveys`, or for every survey with a file if None."""
    expected = build_expected_records(matches if surveys is None else surveys, records)
    return (
        with_file_status(expected, matches, ["survey_id", "record_name"])
        .filter("status != 'ok'")
        .drop("path")
    )


def locate_record_files(
    listing: DataFrame, expected: DataFrame, folders: Sequence[str] = RECORD_FOLDERS
) -> DataFrame:
    """Look up the unique `<survey_id>.*.<record_name>.csv` file for each row of `expected`, ignoring ASCII case."""
    join_keys = ["_number", "_record"]
    files = filter_listing(listing, "*.*.*.csv").select(
        substring_index(file_name(), ".", 1).alias("_number"),
        change_case(split_part("path", lit("."), lit(-2)), "ascii_upper").alias(
            "_record"
        ),
        "path",
    )
    predicates = [
        matches_glob("path", ensure_trailing_slash(folder) + "*") for folder in folders
    ]
    keyed = derive_columns(
        expected,
        _number="CAST(survey_id AS STRING)",
        _record=change_case("record_name", "ascii_upper"),
    )
    return with_file_status(
        keyed, choose_by_folder_priority(files, join_keys, predicates), join_keys
    ).drop(*join_keys)
