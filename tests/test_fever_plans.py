"""Test that records are filtered and decoded in the scan stage, by generated code the JVM can JIT-compile."""

import re

from pyspark.sql.functions import col, lit

from kinfold.check_sql import build_check_sql
from kinfold.operators import skew
from kinfold.plans.fever.outcomes import classify_children
from kinfold.plans.fever.summaries import summarise_by_region
from kinfold.plans.fever.symptoms import source_bitmask
from kinfold.sources.archive import SOURCE_COLUMNS, Archive
from tests.archives import session_settings
from tests.compare import assert_matches_sql, get_physical_plan

JIT_METHOD_SIZE_LIMIT = 8_000


def test_classify_children_codegen_stays_within_jit_limit(spark, odd_dir):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = (
            classify_children(Archive(spark, odd_dir))
            ._jdf.queryExecution()
            .executedPlan()
        )
        stages = (
            spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(
                plan
            )
        )
    method_sizes = [
        stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
    ]
    assert 0 < max(method_sizes) <= JIT_METHOD_SIZE_LIMIT


def test_large_flag_sheets_do_not_trigger_record_shuffle_by_survey(
    spark, odd_dir, monkeypatch
):
    archive = Archive(spark, odd_dir)
    monkeypatch.setattr(
        skew, "TINY_INPUT_BYTES", skew.estimate_input_bytes(archive.flag_sheets) - 1
    )
    regional_df = summarise_by_region(classify_children(archive))
    assert (
        re.findall(r"(\w+Join) .*LeftSemi", get_physical_plan(regional_df))
        == ["BroadcastHashJoin"] * 3
    )
    assert_matches_sql(regional_df, odd_dir, build_check_sql("regional_fever_summary"))


def test_source_bitmask_sets_bit_only_when_value_parses_to_one(frame):
    yes_values = ["1", " 1", "01 ", " 000000001 "]
    other_values = [
        None,
        "",
        " ",
        "0",
        "9",
        "10",
        "11",
        "1.0",
        "+1",
        "1\n",
        "\t1",
        "0000000001",
        "N/A",
        "١",
    ]
    cells_df = frame("cell string", *[(cell,) for cell in yes_values + other_values])
    answers_df = cells_df.withColumns(
        {name: lit(None).cast("string") for name in SOURCE_COLUMNS}
    )
    answers_df = answers_df.withColumns(
        {"h32a": col("cell"), "h32b": lit("1"), "h32z": col("cell")}
    )
    expected = {
        **dict.fromkeys(yes_values, 1 + 2 + 2**25),
        **dict.fromkeys(other_values, 2),
    }
    assert dict(answers_df.select("cell", source_bitmask()).collect()) == expected
