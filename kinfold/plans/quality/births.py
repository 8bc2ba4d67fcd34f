"""Validate birth records against the mother's interview and the household roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinfold.functions.cells import household_key, parse_int_sql
from kinfold.operators.skew import join_skewed
from kinfold.plans.records import (
    current_births,
    get_latest_numeric_records,
    join_mothers,
)
from kinfold.sources.archive import BIRTH_KEY, MEMBER_KEY, Archive
from kinfold.sources.tables import save_table
from kinfold.workspace import resolve_output_folder

# Violation condition for each rule. A comparison with a null operand is not a violation.
BIRTH_RULES = {
    "no_mother": "interviewed IS NULL",
    "born_after_visit": "b3 > v008",
    "age_mismatch": "b3 <= v008 AND b8 != (v008 - b3) DIV 12",
    "no_age": "b5 = 1 AND b8 IS NULL",
    "not_on_roster": f"on_roster IS NULL AND {parse_int_sql('hvidx')} > 0",
    "sex_mismatch": "b4 != hv104",
}


def birth_consistency_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every rule violation in the latest birth records. Saves the result as `birth_quarantine`."""
    archive = Archive(spark, data_dir)
    births = current_births(archive, "b3", "b4", "b5", "b8", hvidx=col("b16"))
    births = join_mothers(births, archive, "v008", interviewed=lit(True), how="left")
    roster = get_latest_numeric_records(
        archive.members, MEMBER_KEY, "hv104", on_roster=lit(True)
    )
    roster_keys = archive.births.withColumns(
        {"hhid": household_key(), "hvidx": col("b16")}
    )
    joined = join_skewed(
        births.withColumn("hhid", household_key()),
        roster,
        MEMBER_KEY,
        "left",
        like=roster_keys,
    )

    checks_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in BIRTH_RULES.items()
    )
    violations = joined.selectExpr(
        *BIRTH_KEY, f"explode(array({checks_sql})) AS rule"
    ).filter("rule IS NOT NULL")
    return save_table(
        violations, f"{resolve_output_folder(spark, output_dir)}/birth_quarantine"
    )
