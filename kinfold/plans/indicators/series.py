"""Annual time series from the wide indicator files, which have a row per country and a sparse column per year."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lead,
    lit,
    min_by,
    regexp_replace,
    row_number,
    struct,
    when,
)

from kinfold.functions.cells import zero_if_tiny
from kinfold.operators.reshape import unpivot_columns
from kinfold.operators.routing import drop_blank_values
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import Paths
from kinfold.sources.raw_files import read_wide_csv
from kinfold.sources.tables import save_table
from kinfold.workspace import resolve_output_folder

# Two lines of preamble and the header come before the data in each file.
PREAMBLE_LINES = 3
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"

METADATA_COLUMNS = ("country_name", "country_code", "indicator_name", "indicator_code")
YEAR_COLUMN_PATTERN = r"y([0-9]{4})"
SERIES_KEY = ["indicator", "country_code"]


def read_indicator_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read wide indicator files into the `indicators` table layout, taking the year columns from their headers."""
    wide = read_wide_csv(spark, paths, METADATA_COLUMNS, skip_lines=PREAMBLE_LINES)
    year_columns = [
        col(name).alias(f"y{name}") for name in wide.columns if name.isdigit()
    ]
    return wide.select(
        concat("source_name", lit(".csv")).alias("file_name"),
        "line_no",
        *METADATA_COLUMNS,
        *year_columns,
    )


def unpivot_indicators(indicators: DataFrame) -> DataFrame:
    """Unpivot to one row per indicator, country and year with a value, deduplicating by earliest source line.

    Indicator names come from file names. Placeholders such as `..` are treated as missing; zero is a valid value.
    """
    lines = indicators.filter(
        f"line_no > {PREAMBLE_LINES} AND country_code IS NOT NULL"
    )
    lines = lines.withColumn("indicator", regexp_replace("file_name", r"\.csv\z", ""))
    cells = unpivot_columns(
        lines,
        [*SERIES_KEY, "line_no", "file_name"],
        YEAR_COLUMN_PATTERN,
        name="year",
        value="cell",
    )
    parsed_value = when(col("cell").rlike(DECIMAL_PATTERN), col("cell").cast("double"))
    observations = (
        drop_blank_values(cells, "cell")
        .withColumn("value", parsed_value)
        .filter("abs(value) < double('inf')")
    )
    return observations.groupBy(*SERIES_KEY, col("year").cast("int").alias("year")).agg(
        min_by("value", struct("line_no", "file_name")).alias("value")
    )


def indicator_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide indicator files to one row per indicator, country and year. Writes `indicator_observations`."""
    observations = unpivot_indicators(Archive(spark, data_dir).indicators)
    return save_table(
        observations,
        f"{resolve_output_folder(spark, output_dir)}/indicator_observations",
    )


def indicator_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the missing years of every series, both from the nearest observation and by linear interpolation.

    Linear values are not extrapolated before the first observation or after the last.
    """
    indicators = Archive(spark, data_dir).indicators
    known_years = [
        int(name[1:])
        for name in indicators.columns
        if re.fullmatch(YEAR_COLUMN_PATTERN, name)
    ]
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    # Each observation covers the years up to the next one; the first also covers those before it.
    intervals = unpivot_indicators(indicators).select(
        *SERIES_KEY,
        col("year").alias("observed"),
        "value",
        when(row_number().over(series_window) == 1, min(known_years))
        .otherwise(col("year"))
        .alias("first_year"),
        lead("year").over(series_window).alias("next_observed"),
        lead("value").over(series_window).alias("next_value"),
    )
    annual_rows = intervals.withColumn(
        "year",
        expr(
            f"explode(sequence(first_year, coalesce(next_observed, {max(known_years) + 1}) - 1))"
        ),
    )
    next_is_closer = "next_observed - year < year - observed"
    interpolated = zero_if_tiny(
        expr(
            "value + (next_value - value) * (year - observed) / (next_observed - observed)"
        )
    )
    linear_value = when(expr("year = observed"), col("value")).when(
        expr("year > observed"), interpolated
    )
    return annual_rows.select(
        *SERIES_KEY,
        "year",
        expr(f"if({next_is_closer}, next_observed, observed) AS year_used"),
        expr(f"if({next_is_closer}, next_value, value) AS nearest_value"),
        linear_value.alias("linear_value"),
    )
