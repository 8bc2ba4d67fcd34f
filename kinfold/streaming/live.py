"""Streaming sinks that write to versioned tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kinfold.sources.tables import VersionedTable


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a function that reads its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a query that updates the table at the given trigger interval until it is stopped."""
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def foreach_batch_sink(
    stream_df: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> LiveTable:
    """Create a sink that passes each micro-batch and its ID to `process_batch`, which updates `table`."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{table.path}_progress"
    )
    return LiveTable(writer.foreachBatch(process_batch), table.read)


def _table_sink(stream_df: DataFrame, table: VersionedTable, mode: str) -> LiveTable:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # A replayed batch is already written, but Spark commits its state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, batch_id)

    return foreach_batch_sink(stream_df, table, write_batch, mode)


def append_sink(stream_df: DataFrame, path: str) -> LiveTable:
    """Create a sink that appends every row of a stream to a table exactly once."""
    return _table_sink(
        stream_df,
        VersionedTable(stream_df.sparkSession, path, stream_df.schema),
        "append",
    )


def upsert_sink(agg_df: DataFrame, path: str, keys: Sequence[str]) -> LiveTable:
    """Create a sink that upserts a streaming aggregate, writing only the groups that each micro-batch changed."""
    return _table_sink(
        agg_df, VersionedTable(agg_df.sparkSession, path, agg_df.schema, keys), "update"
    )


def add_to_totals(
    table: VersionedTable, deltas_df: DataFrame, group_keys: Sequence[str], version: int
) -> DataFrame:
    """Add `deltas_df` to the affected totals as they were before `version` and return the updated totals."""
    previous_df = table.read(before=version, only=deltas_df).select(*deltas_df.columns)
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in group_keys
    ]
    return previous_df.unionByName(deltas_df).groupBy(*group_keys).agg(*sum_exprs)


def period_partition_sql(period_sql: str) -> str:
    """Build the `part` expression for a history table queried by survey within a numbered period, such as a day."""
    return f"shiftleft(bigint({period_sql}), 32) | (survey_id & {2**32 - 1})"
