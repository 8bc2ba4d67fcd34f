"""File system utilities for any storage that Spark can access."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Hadoop settings applied to every write.
WRITE_SETTINGS = {
    # Restartable jobs rely on the success marker, so enable it even if the cluster disables it.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # Skip hidden checksum files on the local file system: they double the file count and make a
    # sheet unreadable after a manual edit. Other file systems are not affected.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Marker file present in a folder while a multi-step write is in progress.
UNFINISHED_MARKER = "_unfinished"
# Marker file prefix, followed by a digest of the settings used to build the folder's table.
SETTINGS_MARKER = "_settings-"

# Patterns for partition folders, and for the data and marker files written by Spark and the jobs.
PARTITION_NAME_PATTERN = re.compile(r"\w+=.*")
OUTPUT_NAME_PATTERN = re.compile(
    r"part-\d+-[0-9a-f-]{36}.*|_temporary|\.spark-staging-.*|\..*\.crc"
    f"|{SUCCESS_MARKER}|{UNFINISHED_MARKER}|{SETTINGS_MARKER}[0-9a-f]+"
)

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to one task per core instead of one per folder.

    With one folder per survey, task startup would take far longer than the listing itself.
    """
    with _listing_lock:
        previous_parallelism = spark.conf.get(LISTING_TASKS_SETTING)
        spark.conf.set(
            LISTING_TASKS_SETTING,
            min(int(previous_parallelism), spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(LISTING_TASKS_SETTING, previous_parallelism)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    if is_instance_of(
        spark.sparkContext._gateway,
        file_system,
        "org.apache.hadoop.fs.ChecksumFileSystem",
    ):
        file_system = file_system.getRawFileSystem()
    return file_system, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def is_unfinished(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to the folder is in progress or was interrupted."""
    if exists(spark, f"{folder}/{UNFINISHED_MARKER}"):
        return True
    return exists(spark, f"{folder}/_temporary") and not is_complete(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark resolves it to."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at `path`, overwriting any existing file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, True).close()


@contextmanager
def filling(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark a folder as unfinished, removing the marker only if the block succeeds."""
    touch(spark, f"{folder}/{UNFINISHED_MARKER}")
    yield
    file_system, marker = _resolve_path(spark, f"{folder}/{UNFINISHED_MARKER}")
    file_system.delete(marker, False)


def _walk_by_depth(spark: SparkSession, folder: str) -> Iterator[list[str]]:
    """Yield the paths at each depth, using one listing call per level. Files reappear at every deeper level."""
    file_system, paths = _resolve_path(spark, folder)
    if not file_system.exists(paths):
        return
    while True:
        paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(paths)
        )
        joined = (
            getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        yield list(filter(None, joined.split("\0")))


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    return sorted(
        path.rpartition("/")[2] for path in next(_walk_by_depth(spark, folder), [])
    )


def change_extensions(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of the files in a folder from `old` to `new`."""
    for name in list_entry_names(spark, folder):
        if name.endswith(old):
            file_system, source = _resolve_path(spark, f"{folder}/{name}")
            if not file_system.rename(
                source,
                _resolve_path(spark, f"{folder}/{name.removesuffix(old)}{new}")[1],
            ):
                raise OSError(f"{folder}/{name} could not be renamed")


def list_complete_subfolders(
    spark: SparkSession, folder: str, inner: str | None = None
) -> list[str]:
    """Return the sorted names of subfolders with a success marker, looking in their `inner` folder if given."""
    suffix = f"/{inner}/{SUCCESS_MARKER}" if inner else f"/{SUCCESS_MARKER}"
    file_system, pattern = _resolve_path(spark, f"{folder}/*{suffix}")
    markers = [
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    ]
    return sorted(marker.removesuffix(suffix).rpartition("/")[2] for marker in markers)


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if the folder contains anything but job output, so a mistyped path cannot delete unrelated files."""
    parents = set()
    for level in _walk_by_depth(spark, folder):
        names = {path: path.rpartition("/")[2] for path in level}
        if parents:
            names = {
                path: name
                for path, name in names.items()
                if path in parents or path.rpartition("/")[0] in parents
            }
        partitions = {
            path
            for path, name in names.items()
            if PARTITION_NAME_PATTERN.fullmatch(name) and path not in parents
        }
        for path, name in names.items():
            if path not in partitions and not OUTPUT_NAME_PATTERN.fullmatch(name):
                raise FileExistsError(
                    f"{folder} is not replaced because it holds {path}, which is no job's output"
                )
        if not partitions:
            return
        parents = partitions


def get_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for `df` after checking that the folder is safe to replace."""
    require_replaceable(df.sparkSession, folder)
    return df.write.mode("overwrite").options(
        **WRITE_SETTINGS, partitionOverwriteMode="static"
    )


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted recursively when the application exits."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
