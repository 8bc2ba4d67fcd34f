"""CSV readers and writers. Padding, quotes, backslashes and line breaks in fields survive a round trip."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from kinfold.functions.names import as_column, quote
from kinfold.functions.paths import file_name, strip_file_scheme, root_name
from kinfold.operators.columns import rename_and_copy
from kinfold.operators.lookups import semi_filter
from kinfold.operators.skew import find_hot_keys, task_count
from kinfold.session import get_shuffle_partitions, run_in_parallel
from kinfold.sources.filesystem import (
    batched_listing,
    change_extensions,
    list_entry_names,
    filling,
    is_unfinished,
    get_overwrite_writer,
)
from kinfold.sources.tables import save_table, overwrite_by_survey
from kinfold.workspace import new_scratch_folder

Paths = str | Sequence[str]

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # With the default value, the reader drops NUL characters from fields that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
WRITE_OPTIONS = {**CSV_DIALECT, "encoding": "UTF-8", "lineSep": "\n"}
# With a null marker that never occurs in the data, an unquoted empty field reads as null and `""` as an empty string.
NULL_SENTINEL = "\uffffnull\uffff"
# Parser buffer size for small files, in characters. The default allocates a million characters per file.
SMALL_FILE_BUFFER = 16 * 1024


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Fail on a header that does not match the schema; by default Spark would map columns by position.
    return spark.read.options(**CSV_DIALECT, multiLine=True, enforceSchema=False)


def read_csv_text(
    spark: SparkSession, paths: Paths, sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV files with the same header from a path, glob or list. Columns are strings; empty fields are null."""
    return _csv_reader(spark).csv(
        paths if isinstance(paths, str) else list(paths), sep=sep, encoding=encoding
    )


def read_stored_csv(
    spark: SparkSession, path: str, schema: StructType | str, small_files: bool = False
) -> DataFrame:
    """Recursively read the output of `write_csv` or `write_per_survey` with an explicit schema.

    Spark assigns each file an open cost of several megabytes, so it starts a task for every few files. Set
    `small_files` when files have only a few rows each, to base the number of tasks on their actual size instead.
    """
    if is_unfinished(spark, path):
        raise FileNotFoundError(f"The output in {path} is not finished")
    options = {
        "nullValue": NULL_SENTINEL,
        "lineSep": "\n",
        "mode": "FAILFAST",
        "recursiveFileLookup": True,
    }
    if small_files:
        options["inputBufferSize"] = SMALL_FILE_BUFFER
    with batched_listing(spark):
        df = _csv_reader(spark).schema(schema).options(**options).csv(path)
    return (
        df.coalesce(task_count(df) or get_shuffle_partitions(spark))
        if small_files
        else df
    )


def source_path() -> Column:
    """Return the decoded source path of each row in a file scan. Spark stores it percent-encoded."""
    return strip_file_scheme(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    )


def with_source_name(df: DataFrame, output_col: str = "source_name") -> DataFrame:
    """Add the source file name, without its extension, to each row of a file scan."""
    return df.withColumn(output_col, root_name(file_name(source_path())))


def _write_single_file(
    df: DataFrame, folder: str, null: str, compress: bool = False
) -> None:
    """Serialize rows to CSV in parallel, then write them from a single task as one file with a header."""
    options = {
        name: str(value) for name, value in {**WRITE_OPTIONS, "nullValue": null}.items()
    }
    lines = df.select(coalesce(to_csv(struct("*"), options), lit("")).alias("line"))
    # A null placeholder row ensures an empty table still gets a header, which is prepended to the first row.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(None).alias("line")
    )
    merged = (
        lines.unionByName(placeholder)
        .repartition(1)
        .withColumn("first", monotonically_increasing_id() == 0)
    )
    header = when(col("first"), to_csv(struct(*map(lit, df.columns)), options))
    text = merged.filter("first OR line IS NOT NULL").select(
        concat_ws("\n", header, "line")
    )
    get_overwrite_writer(text, folder).text(
        folder, compression="gzip" if compress else None, lineSep="\n"
    )
    suffix = ".gz" if compress else ""
    change_extensions(df.sparkSession, folder, f".txt{suffix}", f".csv{suffix}")


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | Mapping[str, str] | None = None,
    null: str = "",
    keep_order: bool = False,
) -> None:
    """Overwrite a folder with a single CSV file with a header, regardless of table size.

    `columns` selects the output columns, and renames them if it is a mapping. With `keep_order`, each partition
    is written to its own file instead, and the file names sort in row order.
    """
    if columns is not None:
        df = rename_and_copy(
            df.select(*map(quote, columns)),
            columns if isinstance(columns, Mapping) else None,
        )
    if keep_order:
        get_overwrite_writer(df, path).options(**WRITE_OPTIONS, nullValue=null).csv(
            path
        )
    else:
        _write_single_file(df, path, null)


def materialize_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as CSV and read it back."""
    write_csv(df, path)
    return read_stored_csv(df.sparkSession, path, df.schema)


def update_report(df: DataFrame, path: str, surveys: DataFrame | None) -> None:
    """Overwrite the rows for `surveys` (all if None) in a CSV report and its backing table, `<path>_table`."""
    write_csv(overwrite_by_survey(df, f"{path}_table", surveys), path)


def _find_stale_surveys(
    df: DataFrame, path: str, key: str, surveys: DataFrame
) -> list[int]:
    """Return the IDs in `surveys` that have a partition from a previous run but no rows in `df`."""
    folders = set(list_entry_names(df.sparkSession, path))
    if not folders:
        return []
    empty_surveys = semi_filter(
        surveys.select(key).distinct(), df, [key], keep_matched=False
    )
    return [
        survey_id
        for (survey_id,) in empty_surveys.toLocalIterator()
        if f"survey={survey_id}" in folders
    ]


def write_per_survey(
    df: DataFrame,
    path: str,
    key: str = "survey_id",
    null: str = "",
    surveys: DataFrame | None = None,
    columns: Sequence[str] | None = None,
    compress: bool = False,
) -> None:
    """Write a `survey=<id>` partition per survey, containing exactly one CSV file with a header and all columns.

    Overwrites all existing output, or only the partitions of `surveys` (a DataFrame of IDs) if given. A listed
    survey that no longer has rows gets a header-only file. A survey too large for one task is serialized in
    parallel, as in `write_csv`. `df` may be scanned three times.

    `columns` gives the output columns as SQL expressions. They are evaluated after the shuffle, so packed rows
    stay packed while shuffled. With `compress`, files are written as `.csv.gz`.
    """
    columns = columns or list(map(quote, df.columns))
    spark = df.sparkSession
    key_col = as_column(key)
    hot_keys = find_hot_keys(df, [key])
    hot_ids = (
        [] if hot_keys is None else [row[key] for row in hot_keys.dropna().collect()]
    )
    separate_dfs = dict.fromkeys(
        [] if surveys is None else _find_stale_surveys(df, path, key, surveys),
        df.limit(0),
    )
    if hot_ids:
        staged = save_table(
            df.filter(key_col.isin(hot_ids)),
            new_scratch_folder(spark),
            partition_by=[key],
        )
        separate_dfs.update(
            {survey_id: staged.filter(key_col == survey_id) for survey_id in hot_ids}
        )
        df = df.filter(key_col.isNull() | ~key_col.isin(hot_ids))

    shuffled = df.withColumn("survey", key_col).repartition(
        task_count(df) or get_shuffle_partitions(spark), "survey"
    )
    shuffled = shuffled.sortWithinPartitions("survey").selectExpr(*columns, "survey")
    options = {
        **WRITE_OPTIONS,
        "nullValue": null,
        "partitionOverwriteMode": "static" if surveys is None else "dynamic",
    }
    writer = (
        get_overwrite_writer(shuffled, path).options(**options).partitionBy("survey")
    )
    writer.csv(path, compression="gzip" if compress else None)
    if separate_dfs:
        writes = [
            partial(
                _write_single_file,
                survey_df.selectExpr(*columns),
                f"{path}/survey={survey_id}",
                null,
                compress,
            )
            for survey_id, survey_df in separate_dfs.items()
        ]
        with filling(spark, path):
            run_in_parallel(spark, *writes)
