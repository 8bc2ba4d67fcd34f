"""Symptoms and care sources derived from child health records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinfold.functions.cells import is_true, is_yes_sql, parse_int_sql
from kinfold.operators.routing import map_values, route_first_match
from kinfold.plans.records import get_latest_numeric_records
from kinfold.sources.archive import HEALTH_KEY, SOURCE_COLUMNS, Archive
from kinfold.sources.tables import save_table
from kinfold.workspace import resolve_output_folder

# Children count as young below this age in years.
MAX_AGE = 5

SOURCE_VARIABLES = [name.upper() for name in SOURCE_COLUMNS]

FEVER_ANSWERS = {0: "no", 1: "yes", 8: "unknown", 9: "unknown"}


def _is_reported_sql(column: str) -> str:
    """Return a SQL predicate matching the yes codes 1 to 7. Codes 8 (don't know) and 9 (no answer) are excluded."""
    return f"{parse_int_sql(column)} IN (1, 2, 3, 4, 5, 6, 7)"


FEVER = is_yes_sql("h22")
# A cough together with fast breathing or chest trouble.
RESPIRATORY_INFECTION = f"{_is_reported_sql('h31')} AND ({_is_reported_sql('h31b')} OR {_is_reported_sql('h31c')})"


def source_bitmask() -> Column:
    """Encode the care sources used as a bitmask, so that 26 answers are shuffled as a single integer."""
    predicates = [is_yes_sql(name, compact=True) for name in SOURCE_COLUMNS]
    return expr(
        " | ".join(
            f"if({predicate}, {1 << bit}, 0)"
            for bit, predicate in enumerate(predicates)
        )
    )


def _source_names_sql() -> str:
    return f"array({', '.join(map(repr, SOURCE_VARIABLES))})"


def source_bit(variable_col: str = "var_name") -> Column:
    """Map a variable name to its bit value in `source_bitmask`, or 0 if it is not a care source."""
    position = f"coalesce(CAST(array_position({_source_names_sql()}, {variable_col}) AS INT), 0)"
    return expr(f"shiftright(shiftleft(1, {position}), 1)")


def explode_sources(df: DataFrame, bitmask_col: str = "sources") -> DataFrame:
    """Explode a `source_bitmask` column into one row per care source, with its name in `var_name`."""
    exploded = df.filter(f"{bitmask_col} != 0").selectExpr(
        "*", f"posexplode({_source_names_sql()}) AS (_bit, var_name)"
    )
    return exploded.filter(f"getbit({bitmask_col}, _bit) = 1").drop("_bit", bitmask_col)


def route_children_by_symptom(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each child's latest health record to `fever_and_ari`, `fever`, `ari`, `well` or `unknown`.

    Writes the `children_by_symptom` table, partitioned by `route`.
    """
    health = Archive(spark, data_dir).child_health
    children = get_latest_numeric_records(
        health, HEALTH_KEY, "h22", ari=is_true(RESPIRATORY_INFECTION)
    )
    routes = {
        "fever_and_ari": "h22 = 1 AND ari",
        "fever": "h22 = 1",
        "ari": "ari",
        "well": "h22 = 0",
    }
    routed = map_values(
        route_first_match(children, routes, "unknown"),
        "h22",
        FEVER_ANSWERS,
        name="fever_answer",
    )
    path = f"{resolve_output_folder(spark, output_dir)}/children_by_symptom"
    return save_table(routed.drop("h22", "ari"), path, partition_by=["route"])
