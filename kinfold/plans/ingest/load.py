"""Load records from raw lines, handling column sets and column orders that vary between surveys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import endswith, expr, lit, lower

from kinfold.functions.cells import MISSING_VALUE, parse_int, has_valid_keys
from kinfold.operators.columns import align_to_schema
from kinfold.operators.lookups import semi_filter
from kinfold.plans.scope import Surveys, load_raw_lines, to_survey_df
from kinfold.session import run_in_parallel
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import update_report
from kinfold.sources.listing import RECORD_FOLDERS, build_file_report, filter_listing
from kinfold.sources.record_lines import (
    chosen_files,
    choose_record_files,
    prefilter_lines,
    read_referenced_files,
    read_records,
    stage_records,
)
from kinfold.sources.tables import VersionedTable, overwrite_by_survey
from kinfold.workspace import materialize, resolve_output_folder, new_scratch_folder

BIRTH_VARIABLES = ("CASEID", "BIDX", "B3", "B4", "B5", "B8", "B16")


def ingest_record_family(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    record: str = "RECH3",
    variables: Sequence[str] = ("HHID", "HV270", "SH01", "SH02", "SHNOTE"),
    surveys: Surveys = None,
    folders: Sequence[str] = RECORD_FOLDERS,
    from_disk: bool = False,
) -> DataFrame:
    """Load one record type across surveys into one table, using `N/A` for missing variables and empty strings for blanks.

    Maintains the tables `<record>` and `<record>_rejected` and the CSV `<record>_unresolved`, and returns the first.
    A run covers the given `surveys`, defaulting to all that have any file. It overwrites their rows in all three
    outputs, even if there are no new rows, and leaves other surveys unchanged. `from_disk` reads the files in
    `folders` directly instead of the archive's copy.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/{record.lower()}"
    lines = load_raw_lines(
        Archive(spark, data_dir), surveys, folders if from_disk else ()
    )
    target_surveys = materialize(
        to_survey_df(spark, lines if surveys is None else surveys).distinct()
    )
    file_matches = materialize(choose_record_files(lines, [record], folders))
    files = file_matches.filter("hits = 1")
    records, rejected = stage_records(
        lines,
        files,
        {record: variables},
        new_scratch_folder(spark),
        absent=MISSING_VALUE,
    )
    result, *_ = run_in_parallel(
        spark,
        lambda: overwrite_by_survey(records[record], path, target_surveys),
        lambda: overwrite_by_survey(rejected, f"{path}_rejected", target_surveys),
        lambda: update_report(
            build_file_report(file_matches, [record], target_surveys),
            f"{path}_unresolved",
            target_surveys,
        ),
    )
    return result


def read_listed_records(
    spark: SparkSession,
    data_dir: str,
    record: str = "REC41",
    variables: Sequence[str] = ("CASEID", "MIDX", "M14", "M15", "M19"),
) -> DataFrame:
    """Read every listed file of one record type, adding the file's size and modification time to each record."""
    archive = Archive(spark, data_dir)
    glob = f"*.{record}.csv"
    files = filter_listing(archive.file_listing, glob).select(
        "path", "size_bytes", "modified_at"
    )
    lines = archive.record_lines.filter(endswith(lower("path"), lit(glob[1:].lower())))
    records = read_referenced_files(files, "path", lines, variables)
    return records.select(
        "survey_id",
        "path",
        "line_no",
        "size_bytes",
        "modified_at",
        *map(str.lower, variables),
    )


def coalesce_moved_variable(
    spark: SparkSession, data_dir: str, folders: Sequence[str] = RECORD_FOLDERS
) -> DataFrame:
    """Coalesce each household's wealth quintile (HV270), which is in RECH2 in some surveys and in RECH3 in others.

    Uses a household's last line in each file. RECH2 takes precedence, and `conflict` flags a differing RECH3 value.
    """
    lines = Archive(spark, data_dir).record_lines
    record_names = ["RECH2", "RECH3"]
    records = read_records(
        prefilter_lines(lines, record_names),
        chosen_files(lines, record_names, folders),
        ["HHID", "HV270"],
        blank="",
    )
    responses = records.select(
        "survey_id",
        "hhid",
        "record_name",
        "line_no",
        parse_int("hv270").alias("wealth"),
    )
    last_value_exprs = [
        expr(f"max_by(wealth, if(record_name = '{name}', line_no, NULL)) AS {name}")
        for name in record_names
    ]
    return (
        responses.groupBy("survey_id", "hhid")
        .agg(*last_value_exprs)
        .filter(has_valid_keys("hhid"))
        .selectExpr(
            "survey_id",
            "hhid",
            "coalesce(RECH2, RECH3) AS wealth",
            "CASE WHEN RECH2 IS NOT NULL THEN 'RECH2' WHEN RECH3 IS NOT NULL THEN 'RECH3' END AS source_record",
            "(RECH2 != RECH3) IS TRUE AS conflict",
        )
    )


def append_new_surveys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Sequence[str] = RECORD_FOLDERS,
) -> DataFrame:
    """Incrementally load births from the surveys that exist only as raw files.

    Maintains the table `all_births` and returns it. Surveys already in the table are skipped.
    """
    archive = Archive(spark, data_dir)
    birth_columns = [name.lower() for name in BIRTH_VARIABLES]
    archived_births = archive.births.select(
        lit("table").alias("origin"), "row_id", "survey_id", *birth_columns, "loaded_at"
    )
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/all_births",
        archived_births.schema,
    )
    if not table.exists():
        table.replace(archived_births)

    existing_births = table.read()
    lines = prefilter_lines(archive.record_lines, ["REC21"])
    new_files = semi_filter(
        chosen_files(lines, ["REC21"], folders),
        existing_births,
        ["survey_id"],
        keep_matched=False,
    )
    new_births = read_records(lines, new_files, BIRTH_VARIABLES).withColumn(
        "origin", lit("file")
    )
    table.merge(align_to_schema(existing_births, new_births))
    return table.read()
