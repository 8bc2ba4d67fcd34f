"""Antimalarial and combination therapy use among young children with fever.

Drugs and their variables differ between surveys; the `drugs` sheet maps each variable to a drug type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from kinfold.functions.cells import WEIGHT_SCALE, as_flag, is_yes_sql
from kinfold.operators.aggregates import weighted_counts, with_ratios
from kinfold.operators.ordering import last_row_per_key
from kinfold.operators.skew import with_join_hint
from kinfold.plans.fever.symptoms import FEVER, MAX_AGE
from kinfold.plans.flags.judgements import (
    DRUGS,
    get_reviewed_surveys,
    parse_judgements,
    apply_reviewed_sheet,
)
from kinfold.plans.records import get_births_with_health, join_mothers
from kinfold.plans.scope import CHILD_TABLES, build_coverage_report, filter_archive
from kinfold.sources.archive import BIRTH_KEY, Archive
from kinfold.sources.csv_files import write_csv, write_per_survey
from kinfold.sources.listing import RECORD_FOLDERS
from kinfold.sources.record_lines import (
    bind_columns,
    get_bound_field,
    chosen_files,
    good_lines,
    prefilter_lines,
)
from kinfold.workspace import materialize, resolve_output_folder

DRUG_RECORD = "RECML"
DRUG_LINE_KEY = ("CASEID", "IDXML")

# Maps each drug type to the flag column that identifies its variables.
DRUG_TYPES = {"combination": "full_treat", "antimalarial": "any_treat"}


def drug_files(archive: Archive, folders: Sequence[str] = RECORD_FOLDERS) -> DataFrame:
    """Return each survey's drug record file and its header."""
    return materialize(chosen_files(archive.record_lines, [DRUG_RECORD], folders))


def drugs_given(archive: Archive, files: DataFrame) -> DataFrame:
    """Return one row per child in the drug files, flagging the drug types reported on the child's last line."""
    flags = parse_judgements(archive.flag_sheets, DRUGS).groupBy(
        "survey_id", "var_name"
    )
    flags = flags.agg(
        *[
            expr(f"bool_or({column} = 1) AS {drug_type}")
            for drug_type, column in DRUG_TYPES.items()
        ]
    )
    columns = files.select("survey_id", posexplode("header").alias("place", "var_name"))
    columns = columns.groupBy("survey_id", "var_name").agg(
        F.max("place").alias("place")
    )
    positions = columns.join(flags, ["survey_id", "var_name"]).groupBy("survey_id")
    positions = positions.agg(
        *[
            expr(f"collect_list(if({drug_type}, place, NULL)) AS {drug_type}_places")
            for drug_type in DRUG_TYPES
        ]
    )

    layouts = bind_columns(files.join(positions, "survey_id", "left"), DRUG_LINE_KEY)
    is_given_sql = is_yes_sql("fields[place]")
    answers = good_lines(
        prefilter_lines(archive.record_lines, [DRUG_RECORD]), layouts
    ).select(
        "survey_id",
        get_bound_field(0).alias("caseid"),
        get_bound_field(1).alias("bidx"),
        "line_no",
        *[
            expr(f"exists({drug_type}_places, place -> {is_given_sql}) AS {drug_type}")
            for drug_type in DRUG_TYPES
        ],
    )
    return last_row_per_key(answers, BIRTH_KEY, "line_no")


def use_by_child(
    archive: Archive, files: DataFrame, max_age: int = MAX_AGE
) -> DataFrame:
    """Return drug use flags for each child under `max_age` with fever and a sample weight.

    Only surveys with a drug file and reviewed drug flags are included.
    """
    filtered_archive = filter_archive(
        archive, files.join(get_reviewed_surveys(archive, DRUGS), "survey_id")
    )
    children = get_births_with_health(filtered_archive, ["b8"], {"fever": expr(FEVER)})
    cases = children.filter(col("fever") & (col("b8") < max_age))
    weighted_cases = join_mothers(
        cases, filtered_archive, "v005", "v024", "v001"
    ).filter("v005 IS NOT NULL")
    return weighted_cases.join(
        with_join_hint(drugs_given(archive, files)), list(BIRTH_KEY), "left"
    ).select(
        *BIRTH_KEY,
        col("v024").alias("region"),
        col("v001").alias("cluster"),
        expr(f"v005 / {WEIGHT_SCALE} AS weight"),
        as_flag("line_no IS NOT NULL").alias("has_drug_line"),
        *[as_flag(drug_type).alias(f"took_{drug_type}") for drug_type in DRUG_TYPES],
    )


def use_by_area(children: DataFrame, area_column: str | None = "region") -> DataFrame:
    """Aggregate weighted drug use by region or cluster, or by survey if `area_column` is None.

    The denominator of `combination_share` is the children given any antimalarial.
    """
    count_conditions = {
        "fever_count": "true",
        "antimalarial_count": "took_antimalarial = 1",
        "combination_count": "took_combination = 1",
        "both_count": "took_antimalarial = 1 AND took_combination = 1",
    }
    ratios = {
        "antimalarial_prop": ("antimalarial_count", "fever_count"),
        "combination_prop": ("combination_count", "fever_count"),
        "combination_share": ("both_count", "antimalarial_count"),
    }
    group_keys = ["survey_id", area_column] if area_column else ["survey_id"]
    area_counts = weighted_counts(
        children,
        group_keys,
        "weight",
        count_conditions,
        {"children": "true"},
        WEIGHT_SCALE,
    )
    return with_ratios(area_counts, ratios).drop("both_count")


def antimalarial_use_by_child(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_age: int = MAX_AGE,
    folders: Sequence[str] = RECORD_FOLDERS,
    drug_sheet_csv: str | None = None,
) -> DataFrame:
    """Flag whether each young child with fever received a combination therapy or any antimalarial.

    Writes `antimalarial_by_child` as one CSV per survey. As in every antimalarial job, `drug_sheet_csv`
    overrides the archive's drug sheet.
    """
    archive = apply_reviewed_sheet(Archive(spark, data_dir), drug_sheet_csv, DRUGS)
    children = materialize(
        use_by_child(archive, drug_files(archive, folders), max_age).drop("cluster")
    )
    write_per_survey(
        children, f"{resolve_output_folder(spark, output_dir)}/antimalarial_by_child"
    )
    return children


def antimalarial_regional_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_age: int = MAX_AGE,
    folders: Sequence[str] = RECORD_FOLDERS,
    drug_sheet_csv: str | None = None,
) -> DataFrame:
    """Compute weighted antimalarial and combination therapy use per survey and region.

    Writes `antimalarial_regional` as one CSV per survey, and the `antimalarial_coverage` CSV report.
    """
    archive = apply_reviewed_sheet(Archive(spark, data_dir), drug_sheet_csv, DRUGS)
    files = drug_files(archive, folders)
    output_folder = resolve_output_folder(spark, output_dir)
    regional_summary = materialize(use_by_area(use_by_child(archive, files, max_age)))
    write_per_survey(regional_summary, f"{output_folder}/antimalarial_regional")
    inputs = {name: archive.table(name) for name in CHILD_TABLES}
    inputs.update(drug_file=files, drug_flags=get_reviewed_surveys(archive, DRUGS))
    write_csv(
        build_coverage_report(inputs, regional_summary),
        f"{output_folder}/antimalarial_coverage",
    )
    return regional_summary
