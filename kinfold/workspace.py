"""Locations for job outputs and intermediate results, which must be accessible to every executor."""

import logging
import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from kinfold.sources.filesystem import WRITE_SETTINGS, make_temporary_folder

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared working folder. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinfold-"))
    return sc.getCheckpointDir()


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    folder = f"{shared}/kinfold-scratch-{uuid.uuid4().hex}"
    make_temporary_folder(spark, folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for an intermediate result, kept until the application exits."""
    return f"{_get_scratch_root(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new output path in the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    folder = f"{get_shared_folder(spark)}/kinfold-output-{uuid.uuid4().hex}"
    logger.info("No output folder was given; writing to %s", folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Unlike `checkpoint`, this enables column pruning and accurate size statistics."""
    folder = new_scratch_folder(df.sparkSession)
    df.write.options(**WRITE_SETTINGS).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
