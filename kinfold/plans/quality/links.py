"""Referential integrity checks on the join keys between record tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, trim

from kinfold.functions.cells import household_key
from kinfold.operators.aggregates import count_by_source
from kinfold.operators.columns import derive_columns, union_branches
from kinfold.operators.flatten import Key, RecordTable, check_join_cardinality
from kinfold.operators.lookups import semi_filter
from kinfold.operators.reconcile import match_report
from kinfold.operators.routing import route_first_match
from kinfold.operators.skew import join_skewed
from kinfold.plans.records import get_latest_numeric_records, has_valid_key
from kinfold.sources.archive import (
    BIRTH_KEY,
    HEALTH_KEY,
    HOUSEHOLD_KEY,
    WOMAN_KEY,
    Archive,
)
from kinfold.workspace import materialize

CASEID, HHID = Key("caseid", 15), Key("hhid", 12)

# Join keys used to audit each table against births. The roster is deliberately joined on household alone, to show
# the effect of omitting the child's line number.
AUDITED_KEYS = {
    "women": [CASEID],
    "child_health": [CASEID, Key("hidx")],
    "households": [HHID],
    "members": [HHID],
}

# Location columns, as (woman's interview, household interview) pairs.
PLACE_VARIABLES = {
    "cluster": ("v001", "hv001"),
    "region": ("v024", "hv024"),
    "residence": ("v025", "hv025"),
}


def join_cardinality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before flattening, count per survey how many births each join would leave unmatched or duplicate."""
    archive = Archive(spark, data_dir)
    births = RecordTable("births", archive.births, [CASEID, Key("bidx")])
    audits = []
    for table, keys in AUDITED_KEYS.items():
        audit = check_join_cardinality(
            births, RecordTable(table, archive.table(table), keys)
        )
        audits.append(
            audit.select(
                "survey_id", lit(table).alias("right_table"), *audit.columns[1:]
            )
        )
    return union_branches(*audits)


def birth_health_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile births with health records: each child is `matched`, `birth_only` or `health_only`."""
    archive = Archive(spark, data_dir)
    births = archive.births.filter(has_valid_key(BIRTH_KEY))
    health = (
        archive.child_health.filter(has_valid_key(HEALTH_KEY))
        .select(*HEALTH_KEY, "row_id")
        .distinct()
    )
    report = match_report(
        births, health, dict(zip(BIRTH_KEY, HEALTH_KEY)), names=("birth", "health")
    )
    return report.withColumnRenamed("bidx", "child_index")


def damaged_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find births with no matching mother, and suggest her key where only leading or trailing spaces differ.

    A key is `repaired` if exactly one woman matches, `ambiguous` if several do and an `orphan` if none does.
    """
    archive = Archive(spark, data_dir)
    trimmed_key = ["survey_id", "trimmed"]
    births, women = (
        table.filter(has_valid_key(WOMAN_KEY))
        for table in (archive.births, archive.women)
    )
    key_counts = count_by_source(WOMAN_KEY, {"birth_rows": births, "woman_rows": women})
    unmatched_keys = materialize(
        key_counts.filter("woman_rows = 0").withColumn("trimmed", trim("caseid"))
    )

    women = women.select(*WOMAN_KEY, trim("caseid").alias("trimmed"))
    matches = semi_filter(women, unmatched_keys, trimmed_key).distinct()
    candidates = matches.groupBy(*trimmed_key).agg(
        count("*").alias("candidates"), F.min("caseid").alias("fit")
    )
    joined = unmatched_keys.join(candidates, trimmed_key, "left").fillna(
        0, ["candidates"]
    )
    report = route_first_match(
        joined,
        {"orphan": "candidates = 0", "repaired": "candidates = 1"},
        "ambiguous",
        "status",
    )
    repaired_key_sql = "if(candidates = 1, fit, NULL) AS repaired_caseid"
    return report.selectExpr(
        *WOMAN_KEY, "birth_rows", "candidates", "status", repaired_key_sql
    )


def woman_household_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the women who have no household, or whose cluster, region or residence differs from their household's.

    Study results are grouped by the woman's own codes, so these rows may be attributed to the wrong location.
    """
    archive = Archive(spark, data_dir)
    woman_cols, hh_cols = zip(*PLACE_VARIABLES.values())
    women = get_latest_numeric_records(
        archive.women, WOMAN_KEY, *woman_cols
    ).withColumn("hhid", household_key())
    households = get_latest_numeric_records(
        archive.households, HOUSEHOLD_KEY, *hh_cols, found=lit(True)
    )
    checks = {
        "no_household": "found IS NULL",
        **{
            f"{name}_differs": f"({woman_col} != {hh_col}) IS TRUE"
            for name, (woman_col, hh_col) in PLACE_VARIABLES.items()
        },
    }
    joined = join_skewed(
        women,
        households,
        HOUSEHOLD_KEY,
        "left",
        archive.women.withColumn("hhid", household_key()),
    )
    return (
        derive_columns(joined, **checks)
        .filter(" OR ".join(checks))
        .select(*WOMAN_KEY, *checks)
    )
