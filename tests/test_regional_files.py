"""Tests that many small regional files are read in full, with a task count that scales with total input size."""

import re

from kinfold.operators import skew
from kinfold.plans.fever.summaries import (
    COUNTS,
    REGIONAL_PROPORTIONS,
    REGIONAL_SCHEMA,
    national_fever_summary,
)
from kinfold.session import get_shuffle_partitions
from kinfold.sources.csv_files import read_stored_csv
from tests.archives import write_files
from tests.compare import recorded_plans

HEADER = ",".join(["survey_id", "region", *COUNTS, *REGIONAL_PROPORTIONS])
METRIC_VALUES = "8.0,4.0,2.0,1.0,1.0,,,,,"


def write_regional_files(directory, lines_by_survey: dict[int, list[str]]) -> str:
    return write_files(
        directory,
        {
            f"survey={survey}/part.csv": "\n".join([HEADER, *lines, ""])
            for survey, lines in lines_by_survey.items()
        },
    )


def test_national_summary_coalesces_small_and_edge_case_files(spark, odd_dir, tmp_path):
    lines_by_survey = {
        survey: [f"{survey},1,{METRIC_VALUES}", f"{survey},,{METRIC_VALUES}"]
        for survey in range(300)
    }
    lines_by_survey.update(
        {300: [], 301: [f"301,1,{METRIC_VALUES}"] * 2_000, 302: ["302" + "," * 11]}
    )
    with recorded_plans() as plans:
        national_df = national_fever_summary(
            spark, odd_dir, regional_dir=write_regional_files(tmp_path, lines_by_survey)
        )
    actual = {
        row.survey_id: (row.total_children, row.fever_occurrence_prop)
        for row in national_df.collect()
    }
    assert actual == {
        **dict.fromkeys(range(300), (16, 0.5)),
        301: (16_000, 0.5),
        302: (None, None),
    }
    assert re.findall(r"Coalesce ([0-9]+)\n.*FileScan csv", "".join(plans)) == [
        str(get_shuffle_partitions(spark))
    ]


def test_partition_count_scales_with_input_size(
    spark, tmp_path, as_if_large, monkeypatch
):
    line = f"1,1,{METRIC_VALUES}"
    monkeypatch.setattr(skew, "TASK_INPUT_BYTES", 50 * len(f"{HEADER}\n{line}\n"))
    for num_files in (500, 1_000):
        regional_dir = write_regional_files(
            tmp_path / str(num_files), dict.fromkeys(range(num_files), [line])
        )
        assert (
            read_stored_csv(
                spark, regional_dir, REGIONAL_SCHEMA, small_files=True
            ).rdd.getNumPartitions()
            == num_files // 50
        )
