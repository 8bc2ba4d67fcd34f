"""Regional fever summaries for every survey in the manifest, whether or not it has been loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinfold.operators.columns import union_branches
from kinfold.plans.fever.manifest import build_manifest_rows, screen_health_files
from kinfold.plans.fever.outcomes import classify_children
from kinfold.plans.fever.summaries import (
    COUNTS,
    REGIONAL_PROPORTIONS,
    summarise_by_region,
)
from kinfold.plans.fever.symptoms import MAX_AGE
from kinfold.plans.flags.judgements import (
    REVIEWED,
    get_reviewed_surveys,
    apply_reviewed_sheet,
)
from kinfold.plans.scope import (
    CHILD_TABLES,
    Surveys,
    build_coverage_report,
    filter_by_surveys,
    to_survey_df,
    with_raw_records,
)
from kinfold.plans.selection.availability import compute_data_availability
from kinfold.session import run_in_parallel
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import update_report, write_per_survey
from kinfold.sources.listing import RECORD_FOLDERS
from kinfold.sources.tables import save_table
from kinfold.workspace import materialize, resolve_output_folder


def fever_run_from_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Sequence[str] = RECORD_FOLDERS,
    sheet_csv: str | None = None,
    max_age: int = MAX_AGE,
    surveys: Surveys = None,
) -> DataFrame:
    """Summarise each survey in the fever manifests of `folders` by region, reading raw files for unloaded surveys.

    Writes the `fever_manifest` table, `manifest_regional_fever` (one CSV per survey) and the `fever_coverage` CSV.
    If `surveys` is given, only their results are overwritten. `sheet_csv` is the path to a completed review sheet.
    """
    archive = apply_reviewed_sheet(Archive(spark, data_dir), sheet_csv)
    output_root = resolve_output_folder(spark, output_dir)
    availability = materialize(compute_data_availability(archive))
    screened_files = union_branches(
        *[screen_health_files(archive, folder, availability) for folder in folders]
    )
    manifest = build_manifest_rows(
        screened_files.filter("skipped_for IS NULL"),
        archive.file_listing,
        max_age=max_age,
    )
    manifest_surveys = availability.join(
        save_table(manifest, f"{output_root}/fever_manifest"), "file_code", "left_semi"
    )
    manifest_surveys = materialize(
        filter_by_surveys(manifest_surveys.select("survey_id", "file_code"), surveys)
    )

    records, origins = with_raw_records(archive, manifest_surveys, folders)
    regional = summarise_by_region(classify_children(records, max_age), "use_ari").join(
        origins, "survey_id"
    )
    columns = [
        "survey_id",
        "region",
        "file_code",
        "origin",
        "use_ari",
        *COUNTS,
        *REGIONAL_PROPORTIONS,
    ]
    regional, surveys_to_overwrite = materialize(
        regional.select(*columns)
    ), to_survey_df(spark, surveys)

    inputs = {name: records.table(name) for name in CHILD_TABLES}
    inputs.update(
        judgements=get_reviewed_surveys(archive, REVIEWED),
        manifest_entry=manifest_surveys,
    )
    report = build_coverage_report(inputs, regional)
    # Records are never looked up for surveys outside the manifest, so report only the missing manifest entry.
    report = report.withColumn(
        "lacks", expr("if(endswith(lacks, 'manifest_entry'), 'manifest_entry', lacks)")
    )
    run_in_parallel(
        spark,
        lambda: write_per_survey(
            regional,
            f"{output_root}/manifest_regional_fever",
            surveys=surveys_to_overwrite,
        ),
        lambda: update_report(
            filter_by_surveys(report, surveys),
            f"{output_root}/fever_coverage",
            surveys_to_overwrite,
        ),
    )
    return regional
