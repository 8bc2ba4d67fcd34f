"""Value labels for coded answers. Each survey has its own codebook; duplicate codes resolve to the first entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kinfold.functions.cells import parse_int_sql
from kinfold.operators.reshape import explode_list
from kinfold.operators.skew import join_small_side
from kinfold.plans.records import get_latest_numeric_records
from kinfold.sources.archive import WOMAN_KEY, Archive

CODE_NUMBERS_SQL = f"transform(value_labels.code, code -> {parse_int_sql('code')})"

DECODED_ANSWERS = {
    "region_name": "v024",
    "residence": "v025",
    "schooling": "v106",
    "wealth": "v190",
}


def value_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the data dictionaries' value labels into a codebook with one row per coded value."""
    label_arrays = Archive(spark, data_dir).record_spec.selectExpr(
        "row_id",
        "survey_id",
        "record_name",
        "var_name",
        "value_labels",
        f"{CODE_NUMBERS_SQL} AS codes",
    )
    return explode_list(label_arrays, "value_labels", index="list_index").selectExpr(
        "row_id",
        "list_index",
        "survey_id",
        "record_name",
        "var_name",
        "code",
        "codes[list_index] AS code_number",
        "meaning",
        "(array_position(codes, codes[list_index]) <= list_index) IS TRUE AS repeated",
    )


def decode_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each woman's region, residence, schooling and wealth codes using her survey's value labels."""
    archive = Archive(spark, data_dir)
    coded_columns = list(DECODED_ANSWERS.values())
    entries = archive.record_spec.filter(
        col("var_name").isin([column.upper() for column in coded_columns])
    )
    codebook_sql = (
        f"named_struct('codes', {CODE_NUMBERS_SQL}, 'meanings', value_labels.meaning)"
    )
    codebooks = (
        entries.filter("record_name = 'REC01'")
        .withColumn("book", expr(codebook_sql))
        .groupBy("survey_id")
        .agg(
            *[
                expr(
                    f"min_by(book, if(var_name = '{c.upper()}', row_id, NULL)) AS {c}_book"
                )
                for c in coded_columns
            ]
        )
    )
    women = get_latest_numeric_records(archive.women, WOMAN_KEY, *coded_columns)
    label_exprs = [
        f"get({column}_book.meanings, CAST(array_position({column}_book.codes, {column}) AS INT) - 1) AS {name}"
        for name, column in DECODED_ANSWERS.items()
    ]
    return join_small_side(
        women, codebooks, ["survey_id"], "left", like=archive.women
    ).selectExpr(*WOMAN_KEY, *label_exprs)
