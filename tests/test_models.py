import math
from bisect import bisect_left, bisect_right
from operator import itemgetter
from statistics import mean

import numpy as np
import pytest

from kinfold.plans.models.children import (
    infant_death_risk_model,
    predict_child_treatment,
)
from kinfold.plans.models.logistic import with_factor_probability
from kinfold.plans.models.national import fit_least_squares, predict_national_treatment
from kinfold.plans.models.question_flags import learn_question_flags, score_questions
from tests.compare import rows, run_check_sql


def area_under_curve(predictions) -> float:
    negative_scores = sorted(row.probability for row in predictions if row.actual == 0)
    ranks = [
        bisect_left(negative_scores, row.probability)
        + bisect_right(negative_scores, row.probability)
        for row in predictions
        if row.actual
    ]
    return mean(ranks) / 2 / len(negative_scores)


@pytest.mark.parametrize(
    ("job", "area", "bias"),
    [(predict_child_treatment, 0.6, 0.03), (infant_death_risk_model, 0.57, 0.01)],
)
def test_child_models_meet_holdout_auc_and_calibration_thresholds(
    spark, sample_dir, job, area, bias
):
    predictions = job(spark, sample_dir(0.01)).collect()
    assert area_under_curve([row for row in predictions if row.held_out]) >= area
    assert (
        abs(
            mean(
                row.probability - row.actual for row in predictions if not row.held_out
            )
        )
        <= bias
    )


def test_treatment_model_scores_all_cases_in_edge_case_data(spark, odd_dir):
    cases = [
        case
        for case in run_check_sql(odd_dir, "child_fever_outcomes")
        if case["is_case"]
    ]
    expected = [
        (
            case["survey_id"],
            case["caseid"],
            case["bidx"],
            case["cluster"] in (0, 5, 10, 5000),
            case["full_treat"],
        )
        for case in cases
    ]
    predictions = rows(predict_child_treatment(spark, odd_dir))
    assert [row[:-1] for row in predictions] == sorted(expected)
    assert all(0 < row[-1] < 1 for row in predictions)


def test_infant_death_model_scores_all_children_observed_for_a_year(spark, odd_dir):
    interview_months = {
        (woman["survey_id"], woman["caseid"]): woman["n_v008"]
        for woman in run_check_sql(odd_dir, "current_women")
    }
    expected = []
    for birth in run_check_sql(odd_dir, "current_births"):
        interview_month = interview_months.get((birth["survey_id"], birth["caseid"]))
        birth_month = birth["n_b3"]
        survival_months = (
            math.inf
            if birth["n_b5"] == 1
            else birth["n_b7"] if birth["n_b5"] == 0 else None
        )
        if (
            None not in (interview_month, birth_month, survival_months)
            and interview_month - birth_month >= 12
        ):
            expected.append(
                (
                    birth["survey_id"],
                    birth["caseid"],
                    birth["bidx"],
                    int(survival_months < 12),
                )
            )
    predictions_df = infant_death_risk_model(spark, odd_dir).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert rows(predictions_df, "survey_id", "caseid", "bidx", "actual") == sorted(
        expected
    )


@pytest.mark.parametrize(
    "training",
    [
        [(1, False, 1), (1, False, 1), (2, False, 0), (None, False, 0)],
        [(1, False, 0)],
        [],
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(frame, training):
    def predict_probabilities(holdout_label: int) -> list[float]:
        examples_df = frame(
            "x int, held_out boolean, actual int",
            *training,
            (1, True, holdout_label),
            (7, True, holdout_label),
        )
        return [
            probability
            for _, probability in rows(
                with_factor_probability(examples_df, {"x": (1, 2)}), "x", "probability"
            )
        ]

    assert predict_probabilities(0) == pytest.approx(predict_probabilities(1), abs=1e-9)


def test_question_model_is_accurate_and_scores_new_sheets(
    spark, sample_dir, frame, tmp_path
):
    predictions = learn_question_flags(spark, sample_dir(0.01), str(tmp_path)).collect()
    assert (
        mean(
            row.predicted == row.actual
            for row in predictions
            if row.held_out and row.actual is not None
        )
        >= 0.9
    )
    new_sheet_df = frame(
        "label string",
        ("Fever care:  DISTRICT hospital",),
        ("NA - Fever care: district hospital",),
    )
    assert rows(
        score_questions(new_sheet_df, f"{tmp_path}/question_flag_models"),
        "label",
        "predicted",
    ) == [
        ("Fever care:  DISTRICT hospital", 1),
        ("NA - Fever care: district hospital", 0),
    ]


def test_question_model_scores_all_nonempty_questions_by_text_only(spark, odd_dir):
    reviewed_rows = [
        row
        for row in run_check_sql(odd_dir, "judgements")
        if row["sheet"] == "reviewed"
    ]
    question_texts = {
        row["row_id"]: row["wording"]
        for row in reviewed_rows
        if row["survey_id"] is not None and row["wording"]
    }
    predictions = rows(learn_question_flags(spark, odd_dir), "row_id", "probability")
    assert [row_id for row_id, _ in predictions] == sorted(question_texts)
    assert len(
        {(question_texts[row_id], probability) for row_id, probability in predictions}
    ) == len(set(question_texts.values()))


def test_national_predictions_match_numpy_least_squares(spark, data_dir):
    def build_features(income, urban, vaccinated):
        return (
            None
            if None in (income, urban, vaccinated) or income <= 0
            else [1, math.log(income), urban, vaccinated]
        )

    surveys = [
        (
            row["iso3"],
            build_features(row["gdppercap"], row["urbanpop"], row["dpt"]),
            row["fever_any_treat_prop"],
        )
        for row in run_check_sql(data_dir, "national_with_indicators")
    ]
    surveyed_countries, design_matrix, outcomes = zip(
        *[survey for survey in surveys if None not in survey]
    )
    coefficients, _, rank, _ = np.linalg.lstsq(
        np.array(design_matrix), np.array(outcomes), rcond=None
    )
    observations = sorted(
        run_check_sql(data_dir, "indicator_observations"), key=itemgetter("year")
    )
    latest_values = {
        (row["country_code"], row["indicator"]): row["value"] for row in observations
    }

    for row in predict_national_treatment(spark, data_dir).collect():
        features = build_features(
            *[
                latest_values.get((row.iso3, name))
                for name in ("GDPpercap", "UrbanPop", "DPT")
            ]
        )
        expected = (
            pytest.approx(np.clip(coefficients @ features, 0, 1), abs=1e-9)
            if features and rank == 4
            else None
        )
        assert tuple(row[1:]) == (
            row.iso3 in surveyed_countries,
            len(outcomes),
            expected,
        )


@pytest.mark.parametrize("second", ["0.1D * id + 7", "0.1D"])
def test_collinear_predictors_yield_null_predictions(spark, second):
    points_df = spark.range(9).selectExpr(
        "double(id) AS a", f"{second} AS b", "sqrt(id) AS y"
    )
    sample_size, prediction_col = fit_least_squares(points_df, ["a", "b"], "y")
    assert (sample_size, points_df.select(prediction_col).first()[0]) == (9, None)
