"""Build the analysis table for modelling antimalarial use: one row per child with fever, with covariates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from kinfold.functions.cells import household_key, parse_int, parse_int_columns
from kinfold.operators.skew import with_join_hint, join_skewed, join_small_side
from kinfold.plans.antimalarial.use import DRUG_RECORD, use_by_child
from kinfold.plans.fever.symptoms import MAX_AGE
from kinfold.plans.flags.judgements import DRUGS, apply_reviewed_sheet
from kinfold.plans.geography.clusters import (
    ANTIMALARIAL_STUDY,
    COORDINATES,
    locate_clusters,
)
from kinfold.plans.records import get_latest_numeric_records, get_latest_records
from kinfold.session import run_in_parallel
from kinfold.sources.archive import (
    BIRTH_KEY,
    HOUSEHOLD_KEY,
    MEMBER_KEY,
    WOMAN_KEY,
    Archive,
)
from kinfold.sources.csv_files import write_per_survey
from kinfold.sources.listing import RECORD_FOLDERS
from kinfold.sources.record_lines import chosen_files, stage_records
from kinfold.workspace import materialize, resolve_output_folder, new_scratch_folder

# Years of schooling, bed net ownership and wealth come from records that are only available as raw files.
RAW_VARIABLES = {
    "REC11": ["CASEID", "V133"],
    "RECH2": ["HHID", "HV227", "HV270"],
    "RECH3": ["HHID", "HV270"],
}

ANALYSIS_COLUMNS = [
    *BIRTH_KEY,
    *"region weight took_combination took_antimalarial".split(),
    *"b4 b8 v001 v012 v106 v133 hv009 hv025 hv227 hv103 wealth".split(),
    *COORDINATES,
]


def antimalarial_child_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drug_sheet_csv: str | None = None,
    max_age: int = MAX_AGE,
    folders: Sequence[str] = RECORD_FOLDERS,
) -> DataFrame:
    """Join the drug use of each child with fever to mother, household, household member and GPS data.

    Each lookup is first deduplicated to one row per key, so no child is dropped or duplicated. Writes
    `child_analysis` as one CSV per survey.
    """
    archive = apply_reviewed_sheet(Archive(spark, data_dir), drug_sheet_csv, DRUGS)
    files = materialize(
        chosen_files(archive.record_lines, [DRUG_RECORD, *RAW_VARIABLES], folders)
    )
    is_drug_file = col("record_name") == DRUG_RECORD
    cluster_key = ["survey_id", "cluster"]

    def load_children_with_fever() -> DataFrame:
        births = get_latest_records(archive.births, BIRTH_KEY, "b4", "b8", "b16")
        births = births.select(
            *BIRTH_KEY, *parse_int_columns("b4", "b8"), col("b16").alias("hvidx")
        )
        drug_use = use_by_child(archive, files.filter(is_drug_file), max_age)
        return materialize(
            drug_use.join(with_join_hint(births), list(BIRTH_KEY)).withColumn(
                "hhid", household_key()
            )
        )

    def load_cluster_coordinates() -> DataFrame:
        clusters = locate_clusters(archive).filter(col("study") == ANTIMALARIAL_STUDY)
        return materialize(clusters.select(*cluster_key, *COORDINATES))

    children, (staged_records, _), cluster_coordinates = run_in_parallel(
        spark,
        load_children_with_fever,
        lambda: stage_records(
            archive.record_lines,
            files.filter(~is_drug_file),
            RAW_VARIABLES,
            new_scratch_folder(spark),
        ),
        load_cluster_coordinates,
    )
    raw_records = {
        record: df.withColumnRenamed("line_no", "row_id")
        for record, df in staged_records.items()
    }
    lookups = [
        (
            WOMAN_KEY,
            get_latest_numeric_records(
                archive.women, WOMAN_KEY, "v001", "v012", "v106"
            ),
        ),
        (
            WOMAN_KEY,
            get_latest_numeric_records(raw_records["REC11"], WOMAN_KEY, "v133"),
        ),
        (
            HOUSEHOLD_KEY,
            get_latest_numeric_records(
                archive.households, HOUSEHOLD_KEY, "hv009", "hv025"
            ),
        ),
        (
            HOUSEHOLD_KEY,
            get_latest_numeric_records(
                raw_records["RECH2"], HOUSEHOLD_KEY, "hv227", "hv270"
            ),
        ),
        (
            HOUSEHOLD_KEY,
            get_latest_numeric_records(
                raw_records["RECH3"], HOUSEHOLD_KEY, moved_hv270=parse_int("hv270")
            ),
        ),
        (MEMBER_KEY, get_latest_numeric_records(archive.members, MEMBER_KEY, "hv103")),
    ]
    result = join_small_side(children, cluster_coordinates, cluster_key, "left")
    for join_key, lookup in lookups:
        result = join_skewed(result, lookup, join_key, "left", like=children)
    result = materialize(
        result.withColumn("wealth", coalesce("hv270", "moved_hv270")).select(
            *ANALYSIS_COLUMNS
        )
    )
    write_per_survey(
        result, f"{resolve_output_folder(spark, output_dir)}/child_analysis"
    )
    return result
