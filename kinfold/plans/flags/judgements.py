"""Review sheet judgements: 1 if a question's answer counts as treatment, 0 if it does not."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, min_by, struct, to_json, xxhash64

from kinfold.functions.cells import parse_int
from kinfold.operators.columns import require_columns, align_to_schema
from kinfold.operators.updates import append_rows
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import read_csv_text
from kinfold.workspace import materialize

# Sheet names: the current care source sheet, its previous version, and the antimalarial drug sheet.
REVIEWED = "reviewed"
EARLIER = "earlier"
DRUGS = "drugs"
JUDGEMENT_COLUMNS = ("survey_id", "var_name", "full_treat", "any_treat")

# Variable name prefix shared by all care source questions.
SOURCE_QUESTION_PREFIX = "H32"


def filter_sheet_rows(flag_sheets: DataFrame, *sheet_names: str) -> DataFrame:
    """Return the raw rows of the given sheets."""
    return flag_sheets.filter(col("sheet").isin(*sheet_names))


def parse_judgements(flag_sheets: DataFrame, *sheet_names: str) -> DataFrame:
    """Return the rows of the given sheets, with `full_treat` and `any_treat` parsed as integers."""
    return filter_sheet_rows(flag_sheets, *sheet_names).withColumns(
        {name: parse_int(name) for name in ("full_treat", "any_treat")}
    )


def filter_source_questions(record_spec: DataFrame) -> DataFrame:
    """Filter the data dictionary to care source questions."""
    return record_spec.filter(col("var_name").startswith(SOURCE_QUESTION_PREFIX))


def get_reviewed_surveys(archive: Archive, sheet_name: str) -> DataFrame:
    """Return the distinct non-null `survey_id` values in a sheet."""
    return (
        filter_sheet_rows(archive.flag_sheets, sheet_name)
        .select("survey_id")
        .dropna()
        .distinct()
    )


def compute_sheet_hash(archive: Archive, sheet_name: str) -> int:
    """Hash a sheet's judgements, ignoring row order, notes and duplicates."""
    judgements = (
        parse_judgements(archive.flag_sheets, sheet_name)
        .select(*JUDGEMENT_COLUMNS)
        .distinct()
    )
    return judgements.agg(bit_xor(xxhash64(to_json(struct("*"))))).first()[0] or 0


def replace_sheet(archive: Archive, new_rows: DataFrame, sheet_name: str) -> Archive:
    """Return the archive with the given sheet's rows replaced by `new_rows`."""
    other_sheets = archive.flag_sheets.filter(col("sheet") != sheet_name)
    return archive.with_tables(
        flag_sheets=append_rows(
            other_sheets, new_rows.withColumn("sheet", lit(sheet_name))
        )
    )


def apply_reviewed_sheet(
    archive: Archive, sheet_csv: str | None, sheet_name: str = REVIEWED
) -> Archive:
    """Return the archive with its judgements overridden by the completed sheet at `sheet_csv`, if given."""
    if sheet_csv is None:
        return archive
    sheet = read_csv_text(archive.spark, sheet_csv)
    require_columns(sheet, JUDGEMENT_COLUMNS)
    if "file_code" not in sheet.columns:
        file_codes = archive.record_spec.groupBy("survey_id").agg(
            min_by("file_code", "row_id").alias("file_code")
        )
        sheet = sheet.join(file_codes, "survey_id", "left")
    # Materialize eagerly, since the CSV may be in an output folder that the job later overwrites.
    return replace_sheet(
        archive, materialize(align_to_schema(archive.flag_sheets, sheet)), sheet_name
    )
