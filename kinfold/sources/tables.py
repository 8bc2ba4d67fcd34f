"""Parquet tables that jobs write, read back and update incrementally."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegralType, StructType

from kinfold.functions.names import quote
from kinfold.operators.columns import union_branches
from kinfold.operators.lookups import build_pushdown_filter
from kinfold.operators.skew import join_growing_side
from kinfold.sources.filesystem import (
    list_entry_names,
    is_complete,
    get_overwrite_writer,
)

FULL, CHANGES = "full", "changes"
FOLDER_NAME_PATTERN = re.compile(rf"([0-9]+)-(?:{FULL}|{CHANGES}|since-([0-9]+))")
# Small pages let selective key lookups skip nearly all other rows.
PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and return a DataFrame that reads it back."""
    get_overwrite_writer(df, path).parquet(path, partitionBy=list(partition_by))
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*map(quote, df.columns)) if partition_by else saved_df


class _VersionFolder(NamedTuple):
    """A folder covering versions `first` through `last`, inclusive."""

    first: int
    last: int
    path: str


class VersionedTable:
    """A merge-on-read table stored as immutable, versioned Parquet folders.

    Each folder holds a full snapshot or a delta and becomes visible once its write is committed. A job can
    therefore read the table while writing the next version, and a failed write leaves the last version intact.
    A delta replaces all earlier rows with the same `keys`, which must be non-null; without keys it is appended.
    Writing an existing version is a no-op, which makes micro-batch replays idempotent.
    Concurrent writers are not supported.

    Rows are sorted by `part`, an integer SQL expression, so that reads benefit from Parquet data skipping.
    By default it is derived from the first key, split into 256 hash buckets by the second.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        fold_after: int = 16,
        part: str | None = None,
    ):
        if fold_after < 2:
            raise ValueError("fold_after must be at least 2")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.fold_after = fold_after
        self.part = part or self._part_of_keys()

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max((folder.last + 1 for folder in self._live()), default=0)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.next_version() > 0

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        `only` restricts the result to the keys in that DataFrame. For a table without keys, the result includes
        at least the rows with a matching `part` value.
        Only changed keys are aggregated. As long as they can be broadcast, rows are filtered without a shuffle.
        """
        active_folders = self._live(before)
        if not active_folders:
            return self.spark.range(1).selectExpr(*self._typed("NULL")).limit(0)
        return self._visible(
            self._newest([folder.path for folder in active_folders], only)
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows that `merge` wrote in the given version."""
        return self._visible(self._scan([self._folder(version, CHANGES)]))

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing `df` as a full snapshot."""
        version = self.next_version()
        self._write(
            df.withColumns({"_cleared": lit(False), "_version": lit(version)}),
            version,
            FULL,
        )

    def merge(
        self, df: DataFrame, version: int | None = None, clear: DataFrame | None = None
    ) -> None:
        """Write `df` as a delta. Earlier rows for the keys in `clear` are deleted even if `df` does not replace them.

        Whenever the last `fold_after` delta folders each span the same number of versions, they are compacted into
        one. This keeps both read and write amplification logarithmic in the number of versions.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version >= next_version:
            changes_df = df.select(*map(quote, self.schema.names)).withColumn(
                "_cleared", lit(False)
            )
            if clear is not None and next_version:
                tombstones_df = (
                    clear.select(*self.keys)
                    .distinct()
                    .withColumn("_cleared", lit(True))
                )
                changes_df = union_branches(changes_df, tombstones_df)
            self._write(
                changes_df.withColumn("_version", lit(version)), version, CHANGES
            )
        while version + 1 >= self.fold_after and (folders_to_compact := self._pile()):
            compacted_df = self._newest([folder.path for folder in folders_to_compact])
            compacted_df = compacted_df.repartitionByRange(
                "_part", F.hash(*self.schema.names)
            )
            self._write(
                compacted_df,
                folders_to_compact[-1].last,
                f"since-{folders_to_compact[0].first:08d}",
            )

    def superseded_folders(self) -> list[str]:
        """List the folders not needed to read the table or replay its latest version. They are not deleted."""
        latest_version = self.next_version() - 1
        needed = {
            folder.path
            for folder in [*self._live(), *self._live(before=latest_version)]
        }
        return [
            folder.path
            for folder in self._folders()
            if folder.path not in needed and folder.last < latest_version
        ]

    def _part_of_keys(self) -> str:
        casts = [
            f"CAST({quote(key)} AS {self.schema[key].dataType.simpleString()})"
            for key in self.keys
        ]
        if not casts:
            return "0"
        if not isinstance(self.schema[self.keys[0]].dataType, IntegralType):
            return f"xxhash64({casts[0]})"
        return (
            f"shiftleft(bigint({casts[0]}), 8) | pmod(hash({casts[1]}), 256)"
            if casts[1:]
            else casts[0]
        )

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:08d}-{kind}"

    def _folders(self) -> list[_VersionFolder]:
        matches = filter(
            None,
            map(FOLDER_NAME_PATTERN.fullmatch, list_entry_names(self.spark, self.path)),
        )
        return [
            _VersionFolder(
                0 if m[0].endswith(FULL) else int(m[2] or m[1]),
                int(m[1]),
                f"{self.path}/{m[0]}",
            )
            for m in matches
        ]

    def _live(self, before: int | None = None) -> list[_VersionFolder]:
        """Return the minimal set of committed folders that covers all versions, oldest first."""
        active_folders = []
        for folder in sorted(
            self._folders(), key=lambda folder: (-folder.last, folder.first)
        ):
            if (before is None or folder.last < before) and is_complete(
                self.spark, folder.path
            ):
                active_folders.insert(0, folder)
                before = folder.first
        return active_folders

    def _pile(self) -> list[_VersionFolder]:
        recent_deltas = [
            folder for folder in self._live() if not folder.path.endswith(FULL)
        ][-self.fold_after :]
        has_equal_spans = (
            len({folder.last - folder.first for folder in recent_deltas}) == 1
        )
        return (
            recent_deltas
            if has_equal_spans and len(recent_deltas) == self.fold_after
            else []
        )

    def _typed(self, value_sql: str | None = None) -> list[str]:
        column_types = {
            quote(field.name): field.dataType.simpleString() for field in self.schema
        }
        return [
            f"CAST({value_sql or name} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        ]

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = self._folder(version, kind)
        typed_df = df.selectExpr(
            *self._typed(), "_cleared", "bigint(_version) AS _version"
        )
        sorted_df = typed_df.withColumn(
            "_part", expr(f"bigint({self.part})")
        ).sortWithinPartitions("_part")
        get_overwrite_writer(sorted_df, folder).options(**PARQUET_PAGE_OPTIONS).parquet(
            folder
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_cleared", "boolean")
            .add("_version", "long")
            .add("_part", "long")
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def _newest(
        self, folders: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of each key's latest version across the given folders."""
        df, predicate = self._scan(folders), "true"
        if only is not None:
            predicate = f"_part IS NULL OR {build_pushdown_filter(only.selectExpr(f'{self.part} AS _part'), '_part')}"
        df = df.filter(predicate)
        if self.keys and only is not None:
            df = join_growing_side(
                df, only.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        if self.keys and len(folders) > 1:
            versions_df = (
                self._scan(folders[1:])
                .filter(predicate)
                .groupBy(*self.keys)
                .agg(F.max("_version").alias("_newest"))
            )
            df = join_growing_side(df, versions_df, self.keys, "left").filter(
                "_version = coalesce(_newest, _version)"
            )
        return df

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("_cleared IS NOT TRUE").select(*map(quote, self.schema.names))


def overwrite_by_survey(
    df: DataFrame, path: str, surveys_df: DataFrame | None
) -> DataFrame:
    """Overwrite the given surveys (all if None) in a `VersionedTable` with `df` and return the whole table."""
    table = VersionedTable(df.sparkSession, path, df.schema, ["survey_id"])
    if surveys_df is None:
        table.replace(df)
    else:
        table.merge(df, clear=surveys_df)
    return table.read()
