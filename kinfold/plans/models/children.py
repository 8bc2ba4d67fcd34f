"""Predict child treatment and infant mortality from child and maternal characteristics.

Every fifth sample cluster is held out to evaluate the models on unseen children.
"""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import as_flag
from kinfold.operators.columns import derive_columns
from kinfold.plans.fever.outcomes import classify_children
from kinfold.plans.fever.symptoms import MAX_AGE
from kinfold.plans.models.logistic import held_out, with_factor_probability
from kinfold.plans.records import get_births_with_mothers
from kinfold.sources.archive import BIRTH_KEY, Archive
from kinfold.workspace import materialize

# Category codes for residence (v025), education (v106), wealth (v190), age (b8), multiple birth (b0) and sex (b4).
MOTHER_FACTORS = {"v025": (1, 2), "v106": range(4), "v190": range(1, 6)}
TREATMENT_FACTORS = {"b8": range(MAX_AGE), **MOTHER_FACTORS}
SURVIVAL_FACTORS = {"b0": range(4), "b4": (1, 2), **MOTHER_FACTORS}

INFANCY_MONTHS = 12


def _score_children(children: DataFrame, factors: dict) -> DataFrame:
    examples = materialize(children.select(*BIRTH_KEY, "held_out", "actual", *factors))
    return with_factor_probability(examples, factors).drop(*factors)


def predict_child_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which ill children receive full treatment from their age and maternal characteristics."""
    cases = classify_children(
        Archive(spark, data_dir), mother_numbers=list(MOTHER_FACTORS)
    ).filter("is_case = 1")
    return _score_children(
        derive_columns(cases, held_out=held_out("cluster"), actual="full_treat"),
        TREATMENT_FACTORS,
    )


def infant_death_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the risk of dying before age one, among children born at least a year before the interview."""
    archive = Archive(spark, data_dir)
    births = get_births_with_mothers(
        archive, ["b0", "b3", "b4", "b5", "b7"], ["v001", "v008", *MOTHER_FACTORS]
    )
    observed = births.filter(
        f"v008 - b3 >= {INFANCY_MONTHS} AND (b5 = 1 OR (b5 = 0 AND b7 IS NOT NULL))"
    )
    death_flag = as_flag(f"b5 = 0 AND b7 < {INFANCY_MONTHS}")
    return _score_children(
        derive_columns(observed, held_out=held_out("v001"), actual=death_flag),
        SURVIVAL_FACTORS,
    )
