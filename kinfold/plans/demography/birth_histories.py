"""Child mortality and birth spacing, computed from women's reported birth histories."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from kinfold.functions.cells import parse_int
from kinfold.operators.skew import find_hot_keys, join_skewed, task_count
from kinfold.plans.records import (
    get_births_with_mothers,
    select_keyed_numeric_columns,
    deduplicate_by_key,
)
from kinfold.sources.archive import BIRTH_KEY, WOMAN_KEY, Archive

# Only births in the ten years before the interview are included.
RECALL_MONTHS = 120
AGE_BANDS = list(pairwise([0, 1, 12, 24, 36, 48, 60]))
# Maps each rate to its exclusive upper bound on age at death, in months.
MORTALITY_RATES = {"neonatal": 1, "infant": 12, "under_five": 60}


def under_five_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weighted neonatal, infant and under-five deaths per 1,000 births in each survey.

    Rates are derived from the product of the age bands' survival probabilities. A child is at risk in a band
    if it was alive at the start and was born long enough ago to have reached the end.
    """
    births = get_births_with_mothers(
        Archive(spark, data_dir), ["b3", "b5", "b7"], ["v005", "v008"]
    )
    valid_births = births.filter(
        "v005 IS NOT NULL AND (b5 = 1 OR (b5 = 0 AND b7 IS NOT NULL))"
    ).selectExpr(
        "survey_id",
        "double(v005) AS weight",
        "v008 - b3 AS elapsed",
        "if(b5 = 0, b7, NULL) AS died_at",
    )

    def build_survival_sql(start: int, end: int) -> str:
        at_risk = f"elapsed >= {end} AND (died_at IS NULL OR died_at >= {start})"
        return f"(1 - try_divide(sum(if({at_risk} AND died_at < {end}, weight, 0)), sum(if({at_risk}, weight, 0))))"

    rate_exprs = [
        expr(
            f"1000 * (1 - {' * '.join(build_survival_sql(*band) for band in AGE_BANDS if band[1] <= age)}) AS {name}"
        )
        for name, age in MORTALITY_RATES.items()
    ]
    recent_births = valid_births.filter(f"elapsed >= 0 AND elapsed < {RECALL_MONTHS}")
    return recent_births.groupBy("survey_id").agg(
        count("*").alias("births"), *rate_exprs
    )


def _with_birth_intervals(birth_counts: DataFrame) -> DataFrame:
    """Add birth order and interval columns. Each input row counts `children` of one mother in month `born`."""
    mother_window = Window.partitionBy(*WOMAN_KEY)
    birth_month = col("born")
    earlier_window = mother_window.orderBy(birth_month).rangeBetween(
        Window.unboundedPreceding, -1
    )
    later_window = mother_window.orderBy(birth_month.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prior_count = coalesce(F.sum("children").over(earlier_window), lit(0))
    return birth_counts.withColumns(
        {
            "birth_order": (prior_count + 1).cast("int"),
            "same_month": (
                F.sum("children").over(mother_window.orderBy(birth_month)) - prior_count
            ).cast("int"),
            "months_before": birth_month - F.max(birth_month).over(earlier_window),
            "months_after": F.min(birth_month).over(later_window) - birth_month,
        }
    )


def birth_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each birth's order, multiple-birth size, and preceding and succeeding birth intervals.

    This normally takes one shuffle on the mother's key. If that key is skewed, the windows run over each
    mother's distinct birth months instead, and the results are joined back.
    """
    keyed_births = select_keyed_numeric_columns(
        Archive(spark, data_dir).births, BIRTH_KEY, born=parse_int("b3")
    )
    is_skewed = find_hot_keys(keyed_births, WOMAN_KEY) is not None
    num_tasks = task_count(keyed_births)
    births = deduplicate_by_key(keyed_births, BIRTH_KEY, num_tasks, WOMAN_KEY).filter(
        "born IS NOT NULL"
    )
    if is_skewed:
        month_key = [*WOMAN_KEY, "born"]
        birth_counts = births.groupBy(*month_key).agg(count("*").alias("children"))
        intervals = join_skewed(
            births,
            _with_birth_intervals(birth_counts),
            month_key,
            like=keyed_births,
            tasks=num_tasks,
        )
    else:
        intervals = _with_birth_intervals(births.withColumn("children", lit(1)))
    return intervals.select(
        *BIRTH_KEY, "born", "birth_order", "same_month", "months_before", "months_after"
    )
