"""Deduplicate records. Later rows supersede earlier ones with the same key; rows with invalid keys are dropped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.functions.cells import parse_int_columns, has_valid_keys
from kinfold.operators.columns import union_branches
from kinfold.operators.ordering import last_row_per_key
from kinfold.operators.skew import join_skewed, reduce_partitioned, task_count
from kinfold.sources.archive import BIRTH_KEY, HEALTH_KEY, WOMAN_KEY, Archive


def has_valid_key(key: Sequence[str]) -> Column:
    """Return whether every string column in a record's key is valid."""
    return has_valid_keys(*[name for name in key if name != "survey_id"])


def select_keyed_numeric_columns(
    df: DataFrame, key: Sequence[str], *names: str, **derived: Column
) -> DataFrame:
    """Select the key, `row_id`, `names` parsed as integers and `derived` columns from rows with a valid key.

    Parsing and projecting early reduces shuffle size.
    """
    columns = [
        *parse_int_columns(*dict.fromkeys(names)),
        *[expr.alias(name) for name, expr in derived.items()],
    ]
    return df.filter(has_valid_key(key)).select(*key, "row_id", *columns)


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    num_tasks: int | None,
    parent_key: Sequence[str] = (),
    like: Sequence[DataFrame] = (),
) -> DataFrame:
    """Keep the row with the highest `row_id` per key, using `reduce_partitioned` to bound task size."""
    return reduce_partitioned(
        df,
        key,
        lambda part_df: last_row_per_key(part_df, key, "row_id"),
        num_tasks,
        parent_key,
        like,
    )


def get_latest_records(df: DataFrame, key: Sequence[str], *columns: str) -> DataFrame:
    """Return the key, `row_id` and given columns of the latest row for each valid key."""
    return last_row_per_key(
        df.filter(has_valid_key(key)).select(*key, "row_id", *columns), key, "row_id"
    )


def get_latest_numeric_records(
    df: DataFrame, key: Sequence[str], *names: str, **derived: Column
) -> DataFrame:
    """Return the key, `names` parsed as integers and `derived` columns of the latest row for each valid key."""
    return last_row_per_key(
        select_keyed_numeric_columns(df, key, *names, **derived), key, "row_id"
    ).drop("row_id")


def current_births(archive: Archive, *names: str, **derived: Column) -> DataFrame:
    """Like `get_latest_numeric_records` for births, partitioned by mother to avoid a second shuffle on that join."""
    births = select_keyed_numeric_columns(archive.births, BIRTH_KEY, *names, **derived)
    return deduplicate_by_key(
        births, BIRTH_KEY, task_count(archive.births), WOMAN_KEY, [archive.births]
    ).drop("row_id")


def get_births_with_health(
    archive: Archive, birth_cols: Sequence[str], health_exprs: Mapping[str, Column]
) -> DataFrame:
    """Like `current_births`, plus `health_exprs` from the child's latest health record (null if there is none).

    Both tables are deduplicated in one aggregation, so there is no join and each row is shuffled once.
    """
    births = select_keyed_numeric_columns(
        archive.births, BIRTH_KEY, *birth_cols
    ).withColumnRenamed("row_id", "birth_row")
    health = select_keyed_numeric_columns(
        archive.child_health, HEALTH_KEY, **health_exprs
    )
    combined = union_branches(
        births, health.withColumnsRenamed({"hidx": "bidx", "row_id": "health_row"})
    )
    order_cols = {
        **dict.fromkeys(birth_cols, "birth_row"),
        **dict.fromkeys(health_exprs, "health_row"),
    }
    agg_exprs = [
        F.expr(f"max_by({name}, {order_col}) AS {name}")
        for name, order_col in order_cols.items()
    ]
    agg_exprs += [
        F.max(order_col).alias(order_col) for order_col in ("birth_row", "health_row")
    ]
    tables = [archive.births, archive.child_health]
    children = reduce_partitioned(
        combined,
        BIRTH_KEY,
        lambda df: df.groupBy(*BIRTH_KEY).agg(*agg_exprs),
        task_count(*tables),
        WOMAN_KEY,
        tables,
    )
    return children.filter("birth_row IS NOT NULL").drop("birth_row", "health_row")


def join_mothers(
    children: DataFrame,
    archive: Archive,
    *names: str,
    how: str = "inner",
    **derived: Column,
) -> DataFrame:
    """Join numeric columns from the mother's latest interview record to rows derived from the births table."""
    women = select_keyed_numeric_columns(archive.women, WOMAN_KEY, *names, **derived)
    num_tasks = task_count(archive.births, archive.women)
    mothers = deduplicate_by_key(
        women, WOMAN_KEY, num_tasks, like=[archive.women]
    ).drop("row_id")
    return join_skewed(
        children, mothers, WOMAN_KEY, how, like=archive.births, tasks=num_tasks
    )


def get_births_with_mothers(
    archive: Archive, birth_cols: Sequence[str], mother_cols: Sequence[str]
) -> DataFrame:
    """Return the latest birth records whose mother was interviewed, with numeric columns from both tables."""
    return join_mothers(current_births(archive, *birth_cols), archive, *mother_cols)
