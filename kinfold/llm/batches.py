"""Helpers for running NumPy code over size-bounded Arrow batches in Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Bytes of text processed at a time. Per-character arrays use roughly 40 times as much memory.
SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES
# Fibonacci hashing constant (2^64 / golden ratio): an odd multiplier that mixes its input into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _configure_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless already set, and add this package to local workers' path."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column changes value, including the first index."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the lengths of the runs that begin at `starts` in an array of length `total`."""
    return np.diff(starts, append=total)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each n in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def bounded_slices(costs: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each costing at most `limit` plus the cost of its last item."""
    starts = run_starts((np.cumsum(costs, dtype=np.int64) - costs) // limit)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(costs)])]


def _text_slices(texts: pa.Array) -> list[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy() + 1, SLICE_BYTES)


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about `SLICE_BYTES` of text. The `text` column must be non-null."""
    for batch in batches:
        for rows in _text_slices(batch["text"]):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer keys so that no group spans two batches.

    Yields each batch with its per-row group indices. The caller must ensure that groups are small.
    """
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = run_starts(*(rows[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield rows[: starts[-1]], np.repeat(
                np.arange(len(starts) - 1), np.diff(starts)
            )
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending, np.zeros(len(pending), np.int64)


def to_utf8(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields each output batch as a sequence of columns."""
    _configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def map_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(
                [
                    pa.array(col, field.type)
                    for col, field in zip(columns, arrow_schema)
                ],
                arrow_schema,
            )

    return df.mapInArrow(map_partition, schema)


def map_texts(
    func: Callable[..., Sequence],
    return_type: str,
    text: Column,
    *extra_columns: Column
) -> Column:
    """Apply `func` as a scalar Arrow UDF to slices of a non-null text column and any extra columns."""
    _configure_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*(col[rows] for col in columns)), arrow_type)
            for rows in _text_slices(columns[0])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(run, return_type)(text, *extra_columns)
