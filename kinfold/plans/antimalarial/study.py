"""End-to-end antimalarial study pipeline, from input manifest to national results, as one resumable job."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators.aggregates import count_by_source
from kinfold.operators.routing import route_first_match
from kinfold.plans.antimalarial.manifest import (
    NAMED_FOLDER,
    gps_files,
    match_gps_names,
    named_surveys,
    survey_codes,
)
from kinfold.plans.antimalarial.use import DRUG_RECORD, use_by_area, use_by_child
from kinfold.plans.fever.symptoms import MAX_AGE
from kinfold.plans.flags.judgements import (
    DRUGS,
    get_reviewed_surveys,
    compute_sheet_hash,
    apply_reviewed_sheet,
)
from kinfold.plans.scope import with_raw_records
from kinfold.plans.stages import Stages
from kinfold.session import run_in_parallel
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import write_per_survey
from kinfold.sources.listing import RECORD_FOLDERS
from kinfold.sources.record_lines import chosen_files
from kinfold.workspace import resolve_output_folder


def study_manifest(
    archive: Archive, health_files: DataFrame, records_dir: str
) -> DataFrame:
    """List survey codes with a health file in `records_dir` or `health_files`, with their GPS names and survey IDs."""
    codes = survey_codes(archive.record_spec)
    codes_with_file = codes.join(health_files, "survey_id", "left_semi").select(
        "survey_code"
    )
    available_codes = (
        named_surveys(archive.file_listing, records_dir)
        .select("survey_code")
        .union(codes_with_file)
        .distinct()
    )
    matched = match_gps_names(available_codes, gps_files(archive.file_listing))
    return matched.join(codes, "survey_code", "left").select(
        "survey_code", "survey_id", "gps_name"
    )


def antimalarial_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drug_sheet_csv: str | None = None,
    max_age: int = MAX_AGE,
    records_dir: str = NAMED_FOLDER,
    folders: Sequence[str] = RECORD_FOLDERS,
) -> DataFrame:
    """Run the study on loaded and raw surveys, returning each survey's national result or the reason it has none.

    Checkpoints its stages under `antimalarial_study`, and writes `study_children` and `study_regions`, each as one
    CSV per survey. A rerun recomputes only incomplete stages and those affected by a changed drug sheet or age limit.
    """
    archive = apply_reviewed_sheet(Archive(spark, data_dir), drug_sheet_csv, DRUGS)
    input_stages = Stages(spark, resolve_output_folder(spark, output_dir)).depending_on(
        records_dir, *folders
    )
    result_stages = input_stages.depending_on(
        compute_sheet_hash(archive, DRUGS), max_age
    )

    select_files = partial(
        chosen_files, archive.record_lines, ["REC43", DRUG_RECORD], folders
    )
    files = input_stages.table("antimalarial_study/files", select_files)
    health_files, drug_files = (
        files.filter(files.record_name == record) for record in ("REC43", DRUG_RECORD)
    )
    manifest = input_stages.table(
        "antimalarial_study/manifest",
        lambda: study_manifest(archive, health_files, records_dir),
    )

    def compute_child_drug_use() -> DataFrame:
        runnable_surveys = manifest.select("survey_id").join(
            drug_files, "survey_id", "left_semi"
        )
        records, _ = with_raw_records(archive, runnable_surveys, folders)
        return use_by_child(records, drug_files, max_age).drop("cluster")

    children = result_stages.table(
        "antimalarial_study/children", compute_child_drug_use
    )
    regional_use = result_stages.table(
        "antimalarial_study/regions", lambda: use_by_area(children)
    )
    run_in_parallel(
        spark,
        lambda: result_stages.output(
            "study_children", partial(write_per_survey, children)
        ),
        lambda: result_stages.output(
            "study_regions", partial(write_per_survey, regional_use)
        ),
    )

    national_use = use_by_area(children, None)
    input_counts = count_by_source(
        ["survey_id"],
        {"drug_files": drug_files, "judged": get_reviewed_surveys(archive, DRUGS)},
    )
    summary = manifest.join(input_counts, "survey_id", "left").join(
        national_use, "survey_id", "left"
    )
    status_conditions = {
        "unknown_survey": "survey_id IS NULL",
        "no_drug_file": "coalesce(drug_files, 0) = 0",
        "not_reviewed": "judged = 0",
        "no_cases": "children IS NULL",
    }
    report = route_first_match(summary, status_conditions, "summarised", name="status")
    return report.select(*manifest.columns, "status", *national_use.columns[1:])
