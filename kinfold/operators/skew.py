"""Skew-aware joins and shuffles for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. A lookup
table that was just aggregated to one row per key does not, so lookups use these joins instead. Nothing is
broadcast without a size check, or when broadcast joins are disabled for the session.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from kinfold.functions.names import ColumnOrName, as_column, quote
from kinfold.session import get_shuffle_partitions, run_in_parallel
from kinfold.workspace import checkpoint

MEGABYTE = 1 << 20
# Maximum broadcast size, in measured, uncompressed bytes.
BROADCAST_BYTES = 128 * MEGABYTE
# Lower broadcast limit for tables that grow with the record or file count, as a job may hold several at once.
GROWING_SIDE_BYTES = 32 * MEGABYTE
# Coded survey answers compress about 50x in Parquet, so Spark's own threshold would broadcast millions of records.
# A table is broadcast without being measured only if its input files are no larger than this.
TINY_INPUT_BYTES = MEGABYTE
# Spark's size estimate for a table may drop by this factor after downstream column pruning.
ESTIMATE_MARGIN = 4
# Input below this size on disk fits in one task regardless of key distribution.
SKEW_CHECK_BYTES = 32 * MEGABYTE
# On-disk input per sort or aggregation task: a few hundred thousand rows.
TASK_INPUT_BYTES = 2 * MEGABYTE
# On-disk input that one scan task reads and buffers for a shuffle: about two million rows.
SCAN_INPUT_BYTES = 16 * MEGABYTE
# Input sampled per shuffle partition: a few thousand rows, enough to tell whether a key would fill a task.
SAMPLE_BYTES_PER_PARTITION = 32 * 1024
# Salt buckets are smaller than a partition, because hash partitioning may put several in the same one.
SALTS_PER_PARTITION = 4

LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
CO_PARTITION_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
_co_partition_lock = threading.RLock()

_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a plan's total input size from Spark's statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def _stored_bytes(df: DataFrame) -> int:
    """Return the on-disk size of a plan's input files, counting each table once."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return sum(
        {scan.semanticHash(): scan.relation().sizeInBytes() for scan in scans}.values()
    )


def task_count(*tables: DataFrame) -> int | None:
    """Return a task count that bounds the input per task for the largest table, or None if all are small.

    Spark would size partitions by compressed shuffle bytes and put millions of short records in one task.
    """
    max_bytes = max(map(_stored_bytes, tables))
    if max_bytes <= SKEW_CHECK_BYTES:
        return None
    return max(
        ceil(max_bytes / TASK_INPUT_BYTES),
        get_shuffle_partitions(tables[0].sparkSession),
    )


def repartition_for_tasks(
    df: DataFrame, tasks: int | None, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Repartition by `keys` into `tasks` partitions (see `task_count`). No-op if `tasks` is None."""
    return df.repartition(tasks, *map(as_column, keys)) if tasks else df


def measure_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of all rows, serialized as JSON. Triggers a Spark job."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def is_large(df: DataFrame) -> bool:
    """Return whether `df` is a batch DataFrame with enough input to justify a key profiling job."""
    return not df.isStreaming and estimate_input_bytes(df) >= SKEW_CHECK_BYTES


def read_with_bounded_splits(
    spark: SparkSession,
    read: Callable[[SparkSession], DataFrame],
    sorting: bool = False,
) -> DataFrame:
    """Load a record table with `read`, capping its input splits at `SCAN_INPUT_BYTES` if it is large.

    A task that writes to many shuffle partitions buffers all of its rows, and Spark's default split holds about
    fifteen million short records. Set `sorting` if the tasks also sort their rows, which lowers the cap to
    `TASK_INPUT_BYTES`. Parquet row groups are never split. The configuration of `spark` is not modified.
    """
    df = read(spark)
    split_bytes = TASK_INPUT_BYTES if sorting else SCAN_INPUT_BYTES
    if (
        not is_large(df)
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= split_bytes
    ):
        return df
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_session.conf.set(MAX_PARTITION_BYTES_CONF, split_bytes)
    # A scan uses the split size of the session that created it, while a union uses the session of its first branch.
    empty_df = spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    )
    return empty_df.limit(0).union(read(scan_session))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_tiny(df: DataFrame) -> bool:
    return estimate_input_bytes(df) <= min(TINY_INPUT_BYTES, _broadcast_threshold(df))


def _may_be_underestimated(df: DataFrame) -> bool:
    """Return whether an estimate based on compressed file size might make Spark broadcast a table that is not tiny."""
    if df.isStreaming or _is_tiny(df):
        return False
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= ESTIMATE_MARGIN * _broadcast_threshold(df)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint the right side of a join: broadcast if it is tiny, sort-merge if its size may be underestimated.

    Otherwise Spark picks the join strategy based on the rows that reach the join.
    """
    if _is_tiny(df):
        return broadcast(df)
    return df.hint("merge") if _may_be_underestimated(df) else df


def profile_keys(df: DataFrame, *key_sets: Sequence[str]) -> None:
    """Detect hot keys for several key sets in one pass over `df` and cache the results for `find_hot_keys`."""
    if not is_large(df):
        return
    cache = _hot_key_cache.setdefault(df, {})
    pending = [
        keys for keys in dict.fromkeys(map(tuple, key_sets)) if keys not in cache
    ]
    if not pending:
        return
    key_columns = list(dict.fromkeys(chain(*pending)))
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(
        1.0,
        SAMPLE_BYTES_PER_PARTITION * num_partitions / max(estimate_input_bytes(df), 1),
    )
    sample = df.select(*map(quote, key_columns)).sample(fraction, seed=0)
    by_key_set = sample.withColumn(
        "_set", explode(lit(list(range(len(pending)))))
    ).withColumns(
        {
            name: when(
                col("_set").isin([i for i, keys in enumerate(pending) if name in keys]),
                as_column(name),
            )
            for name in key_columns
        }
    )
    key_counts = checkpoint(
        by_key_set.groupBy("_set", *map(quote, key_columns)).agg(
            count("*").alias("_rows")
        )
    )
    total_rows, *max_counts = key_counts.agg(
        F.sum("_rows"),
        *[expr(f"max(_rows) FILTER (WHERE _set = {i})") for i in range(len(pending))],
    ).first()
    rows_per_partition = (total_rows or 0) / len(pending) / num_partitions
    limit = max(rows_per_partition / 2, 1)
    for i, keys in enumerate(pending):
        cache[keys] = None
        if (max_counts[i] or 0) > limit:
            num_salts = F.ceil(
                col("_rows") * (SALTS_PER_PARTITION / rows_per_partition)
            ).alias("_pieces")
            cache[keys] = key_counts.filter(f"_set = {i} AND _rows > {limit}").select(
                *map(quote, keys), num_salts
            )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would fill over half a task and their salt counts (`_pieces`), or None if there are none.

    There are fewer than two per shuffle partition, so the result is safe to broadcast. Key frequencies are
    estimated from a sample, which only affects partitioning. Results are cached per DataFrame and key set.
    """
    profile_keys(df, keys)
    return _hot_key_cache.get(df, {}).get(tuple(keys))


def repartition_unless_skewed(
    df: DataFrame,
    keys: Sequence[str],
    like: Sequence[DataFrame] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Repartition by a parent key, so that grouping by it or by finer keys needs no further shuffle.

    If `df` (or its source tables `like`, when given) has a hot key, `df` is returned unchanged so that each
    grouping can partially aggregate before its shuffle. If `tasks` is None, Spark chooses the partition count.
    """
    if any(find_hot_keys(table, keys) is not None for table in like or [df]):
        return df
    return (
        repartition_for_tasks(df, tasks, keys)
        if tasks
        else df.repartition(*map(quote, keys))
    )


def reduce_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    tasks: int | None,
    parent_keys: Sequence[str] = (),
    like: Sequence[DataFrame] = (),
) -> DataFrame:
    """Apply `reduce_fn` over `tasks` partitions. It must return one row per key and accept partially reduced input.

    Rows are partitioned by `parent_keys`, a subset of `keys`, as in `repartition_unless_skewed`. If a parent key is
    hot, they are partitioned by the full key instead, after pre-aggregating the few full keys that are also hot.
    """
    partitioned = (
        repartition_unless_skewed(df, parent_keys or keys, like, tasks)
        if tasks or parent_keys
        else df
    )
    if tasks and partitioned is df:
        if (hot_keys := find_hot_keys(df, keys)) is not None:
            broadcast_keys = broadcast(hot_keys.drop("_pieces"))
            hot_rows, other_rows = (
                df.join(broadcast_keys, list(keys), how)
                for how in ("left_semi", "left_anti")
            )
            df = other_rows.unionByName(reduce_fn(hot_rows)).select(
                *map(quote, df.columns)
            )
        partitioned = repartition_for_tasks(df, tasks, keys)
    return reduce_fn(partitioned)


def compute_salt(df: DataFrame, num_salts_column: str) -> Column:
    """Compute a salt in [0, `num_salts_column`) that distributes rows evenly, including exact duplicates.

    The salt hashes a row's partition ID and its string and integer columns. These are stable across task
    retries, unlike row order or the low-order bits of a floating-point sum.
    """
    stable_columns = [
        quote(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType | IntegralType)
    ]
    return pmod(xxhash64(spark_partition_id(), *stable_columns), num_salts_column)


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    salt_column: str,
) -> tuple[DataFrame, ...]:
    """Assign one salt to each hot-key row in `skewed_df`, and replicate those in `replicated_df` for every salt.

    Salts start at 1; rows with any other key get 0.
    """
    hot_key_columns = [f"_hot_{i}" for i in range(len(on))]
    join_condition = expr(
        " AND ".join(
            f"{quote(key)} <=> {name}" for key, name in zip(on, hot_key_columns)
        )
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined = df.join(
            broadcast(hot_keys.toDF(*hot_key_columns, "_pieces")),
            join_condition,
            "left",
        )
        return joined.withColumn(salt_column, salt_expr).drop(
            *hot_key_columns, "_pieces"
        )

    row_salt = coalesce(compute_salt(skewed_df, "_pieces") + 1, lit(0))
    all_salts = expr("explode(coalesce(sequence(1, _pieces), array(0)))")
    return add_salt(skewed_df, row_salt), add_salt(replicated_df, all_salts)


def _shuffle_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    like: DataFrame | None,
    tasks: int | None = None,
) -> DataFrame:
    if how not in LEFT_DRIVEN_JOINS:
        raise ValueError(f"how must be one of {LEFT_DRIVEN_JOINS}, not {how!r}")
    hot_keys = find_hot_keys(df if like is None else like, on)
    salt_columns = []
    if hot_keys is not None:
        salt_columns.append("_salt")
        df, lookup = _salt(df, lookup, on, hot_keys, "_salt")
    use_sort_merge = (
        salt_columns
        or tasks
        or _may_be_underestimated(lookup)
        or (how == "inner" and _may_be_underestimated(df))
    )
    df, lookup = (
        repartition_for_tasks(side, tasks, [*on, *salt_columns])
        for side in (df, lookup)
    )
    return df.join(
        lookup.hint("merge") if use_sort_merge else lookup, [*on, *salt_columns], how
    ).drop(*salt_columns)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a large table to a large lookup with few rows per key, salting the keys that are hot in `df`.

    If `df` is expensive to compute, pass a cheaper table with the same key distribution as `like` to profile instead.
    """
    if _is_tiny(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return _shuffle_join(df, lookup, on, how, like, tasks)


def profile_star_join(
    left: DataFrame,
    right_sides: Sequence[tuple[DataFrame, Sequence[str]]],
    *shared_key_sets: Sequence[str],
) -> None:
    """Profile each table's join keys once, in parallel, ahead of a `left_join_many` to each right side."""
    shuffled_sides = [(right, on) for right, on in right_sides if not _is_tiny(right)]
    profile_jobs = [
        partial(profile_keys, right, on, *shared_key_sets)
        for right, on in shuffled_sides
    ]
    run_in_parallel(
        left.sparkSession,
        partial(
            profile_keys, left, *[on for _, on in shuffled_sides], *shared_key_sets
        ),
        *profile_jobs,
    )


def left_join_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a many-to-many left join in which either side may be skewed. See `join_skewed` for `like`.

    Each side's hot keys are salted independently, so one key's cross product is spread over a grid of tasks.
    """
    if _is_tiny(right):
        return left.join(broadcast(right), list(on), "left")
    left_hot_keys = find_hot_keys(left if like is None else like, on)
    right_hot_keys = find_hot_keys(right, on)
    salt_columns = []
    right = right.withColumn("_paired", lit(True))
    if left_hot_keys is not None:
        salt_columns.append("_left_salt")
        left, right = _salt(left, right, on, left_hot_keys, "_left_salt")
    if right_hot_keys is not None:
        salt_columns.append("_right_salt")
        right, left = _salt(right, left, on, right_hot_keys.dropna(), "_right_salt")
    left, right = (
        repartition_for_tasks(side, tasks, [*on, *salt_columns])
        for side in (left, right)
    )
    joined = left.join(
        right.hint("merge") if salt_columns or tasks else with_join_hint(right),
        [*on, *salt_columns],
        "left",
    )
    if right_hot_keys is not None:
        # A key that is hot on the right matches in at least one salt bucket, so drop its unmatched replicas.
        joined = joined.filter("_paired OR _right_salt = 0")
    return joined.drop("_paired", *salt_columns)


@contextmanager
def sharing_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow tables co-partitioned on a subset of their join keys to be joined without a shuffle."""
    with _co_partition_lock:
        previous_value = spark.conf.get(CO_PARTITION_CONF)
        spark.conf.set(CO_PARTITION_CONF, False)
        try:
            yield
        finally:
            spark.conf.set(CO_PARTITION_CONF, previous_value)


def left_join_star(
    left: DataFrame,
    right_sides: Sequence[tuple[DataFrame, Sequence[str]]],
    parent_keys: Sequence[str],
    tasks: int | None,
) -> DataFrame:
    """Apply `left_join_many` to each right side on its join keys, which must include `parent_keys`.

    If `tasks` is set and no parent key is hot, the tables are co-partitioned by `parent_keys`. When run within
    `sharing_partitions`, each table is then shuffled only once.
    """
    profile_star_join(left, right_sides, *([parent_keys] if tasks else []))
    tables = [left, *[right for right, _ in right_sides]]
    co_partition = tasks and all(
        find_hot_keys(table, parent_keys) is None for table in tables
    )
    joined = repartition_for_tasks(left, tasks, parent_keys) if co_partition else left
    for right, on in sorted(right_sides, key=lambda side: side[1]):
        if co_partition and not _is_tiny(right):
            joined = joined.join(
                repartition_for_tasks(right, tasks, parent_keys).hint("merge"),
                list(on),
                "left",
            )
        else:
            joined = left_join_many(joined, right, on, left, tasks)
    return joined


def join_small_side(
    df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    limit: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `df` to a much smaller table, such as one row per survey or file, broadcasting it when possible.

    Such a table still grows with the archive, so it is broadcast only if its input is tiny or its measured
    size is within the limit. Otherwise this falls back to a shuffle join as in `join_skewed`. It also falls back
    if `df` is so small that shuffling it is cheaper than measuring `small_df`.
    """
    if _broadcast_threshold(small_df) > 0:
        can_broadcast = _is_tiny(small_df)
        if not can_broadcast and is_large(df):
            small_df = checkpoint(small_df)
            can_broadcast = measure_bytes(small_df) <= (limit or BROADCAST_BYTES)
        if can_broadcast:
            return df.join(broadcast(small_df), list(on), how)
    return _shuffle_join(df, small_df, on, how, like, tasks)


def join_growing_side(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join records to a lookup that may reach millions of rows, such as their files or new keys.

    Uses `join_small_side` with a lower broadcast limit, and bounds the task size if the join needs a shuffle.
    """
    return join_small_side(
        df, lookup, on, how, like, GROWING_SIDE_BYTES, task_count(df)
    )
