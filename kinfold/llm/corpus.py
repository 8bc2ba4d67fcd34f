"""Corpus readers and column expressions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    translate,
)

from kinfold.operators.skew import MEGABYTE, estimate_input_bytes, join_small_side

# A word is a run of characters other than ASCII whitespace, consistent with Python's `bytes.split`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Spark creates at most one scan task for this much input.
MIN_SPLIT_BYTES = 4 * MEGABYTE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that is too small for one input split per core. Larger ones are returned unchanged."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    if (
        len(docs.inputFiles()) < parallelism
        and estimate_input_bytes(docs) < parallelism * MIN_SPLIT_BYTES
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from a corpus directory."""
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of a text, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key(*content_columns: str) -> Column:
    """Build a non-null join `key` from `doc_id` and a content hash that disambiguates duplicate or null ids."""
    hash_inputs = [
        expr for name in content_columns for expr in (col(name), isnull(name))
    ]
    return struct(col("doc_id"), F.hash(*hash_inputs).alias("content")).alias("key")


def field_ddl(df: DataFrame, name: str) -> str:
    """Return a column's name and type as a DDL string."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join documents to a narrow `decisions` table, unique on `key`. Texts are shuffled only if that table is large.

    Each document is wrapped in a `doc` struct to avoid column name collisions.
    """
    return join_small_side(
        docs.select(key.alias("key"), struct("*").alias("doc")), decisions, ["key"], how
    )
