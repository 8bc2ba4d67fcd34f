"""Join keys and column layout of an extract, inferred from the data dictionaries of all surveys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, when

from kinfold.functions.text import fill_template
from kinfold.operators.dictionary import KEY_ITEM_TYPES, join_keys
from kinfold.operators.flatten import Key
from kinfold.operators.ordering import SortKey, with_position
from kinfold.sources.archive import Archive

# A woman's line number is a join key to the household roster, but the data dictionaries do not declare it.
UNDECLARED_KEYS = {"REC01": [Key("V003", 3)]}


def infer_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record type's join keys in order, with their widths."""
    return join_keys(Archive(spark, data_dir).record_spec, extra=UNDECLARED_KEYS)


def requested_column_layout(
    spark: SparkSession,
    data_dir: str,
    master: str = "REC21",
    exclude: Sequence[str] = ("RECH1",),
) -> DataFrame:
    """Return the ordered column layout of an extract that requests every known variable.

    The master record comes first, then the other records by name. Within a record, key columns come first.
    """
    spec = Archive(spark, data_dir).record_spec
    record_name = col("record_name")
    key_row_id = when(col("item_type").isin(*KEY_ITEM_TYPES), col("row_id"))
    columns = (
        spec.filter(~record_name.isin(list(exclude)))
        .groupBy("record_name", "var_name")
        .agg(
            F.min(key_row_id).alias("first_key_row"),
            min_by("len", "row_id").alias("width"),
        )
    )
    ordered_columns = with_position(
        columns,
        [record_name != master, "record_name", SortKey("first_key_row"), "var_name"],
    )
    return ordered_columns.select(
        col("position").cast("int"),
        "record_name",
        "var_name",
        fill_template(
            "{record}_{variable}", record=record_name, variable=col("var_name")
        ).alias("column_name"),
        isnotnull("first_key_row").alias("is_key"),
        "width",
    )
