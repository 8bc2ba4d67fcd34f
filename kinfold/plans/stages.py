"""Persist a study's stage outputs so that a rerun recomputes only incomplete or stale stages."""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinfold.sources.filesystem import SETTINGS_MARKER, exists, is_complete, touch
from kinfold.sources.tables import save_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stages:
    """On-disk cache of a study's stages. An output is reused if its write completed with the same `settings`."""

    spark: SparkSession
    folder: str
    settings: tuple = ()

    def depending_on(self, *settings: object) -> "Stages":
        """Return a copy for the same folder with `settings`, which must be plain values, added to the cache key."""
        return Stages(self.spark, self.folder, (*self.settings, *settings))

    def output(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Return a stage's output path, first calling `write_fn` to overwrite it if it is incomplete or stale."""
        path = f"{self.folder}/{name}"
        marker = f"{path}/{SETTINGS_MARKER}{hashlib.sha256(repr(self.settings).encode()).hexdigest()[:32]}"
        if is_complete(self.spark, path) and exists(self.spark, marker):
            logger.info("Stage %s was finished earlier", name)
        else:
            logger.info("Stage %s starts", name)
            write_fn(path)
            touch(self.spark, marker)
        return path

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's table, first building and saving it if it is incomplete or stale."""
        return self.spark.read.parquet(
            self.output(name, lambda path: save_table(build_fn(), path))
        )
