"""Test estimates, calibration and label matching against pure-Python reference implementations."""

import re
from bisect import bisect_left, bisect_right
from math import ceil
from operator import itemgetter

import pytest

from kinfold.plans.demography.weights import (
    approx_distinct_respondents,
    approx_weight_quantiles,
    rake_survey_weights,
)
from kinfold.plans.fever.uncertainty import bootstrap_treatment_error
from kinfold.plans.flags.wordings import (
    question_label_families,
    suggest_flags_from_similar_labels,
)
from kinfold.sources.archive import Archive
from tests.archives import write_archive
from tests.compare import group_by_key, rows, run_check_sql

by_survey = itemgetter("survey_id")


def test_approx_distinct_respondents_within_five_percent(spark, data_dir):
    births = rows(Archive(spark, data_dir).births, "survey_id", "caseid")
    births = [
        (survey_id, caseid)
        for survey_id, caseid in births
        if caseid and caseid.strip(" ") and caseid != "N/A"
    ]
    groups = {None: births, **group_by_key(births, itemgetter(0))}
    actual = approx_distinct_respondents(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        keys = groups[row.survey_id]
        assert row.birth_rows == len(keys)
        assert row.mothers == pytest.approx(len(set(keys)), rel=0.05)
        assert row.households == pytest.approx(
            len({(survey_id, caseid[:-3]) for survey_id, caseid in keys}), rel=0.05
        )


def test_approx_weight_quantiles_within_one_percent_rank_error(spark, data_dir):
    women = [
        woman
        for woman in run_check_sql(data_dir, "current_women")
        if woman["n_v005"] is not None
    ]
    groups = {None: women, **group_by_key(women, by_survey)}
    actual = group_by_key(rows(approx_weight_quantiles(spark, data_dir)), itemgetter(0))
    assert actual.keys() == groups.keys()
    for survey_id, quantile_rows in actual.items():
        weights = sorted(woman["n_v005"] / 1e6 for woman in groups[survey_id])
        assert [row[1] for row in sorted(quantile_rows, key=itemgetter(3))] == [
            1,
            25,
            50,
            75,
            99,
        ]
        for _, percentile, respondents, weight in quantile_rows:
            assert respondents == len(weights) and weight in weights
            assert bisect_right(weights, weight) >= (percentile - 1) / 100 * respondents
            assert bisect_left(weights, weight) <= (percentile + 1) / 100 * respondents


def test_raking_matches_row_level_iterative_proportional_fitting(spark, data_dir):
    def load_weighted_records(table: str, prefix: str) -> dict:
        records = [
            dict(
                row,
                weight=row[f"n_{prefix}005"],
                place=(row[f"n_{prefix}024"], row[f"n_{prefix}025"]),
            )
            for row in run_check_sql(data_dir, table)
        ]
        return group_by_key(
            [row for row in records if row["weight"] and None not in row["place"]],
            by_survey,
        )

    def sum_weights(records, column="weight"):
        return sum(row[column] for row in records)

    households_by_survey = load_weighted_records("current_households", "hv")
    expected = {}
    for survey_id, women in load_weighted_records("current_women", "v").items():
        households = households_by_survey.get(survey_id, [])
        women = [dict(woman, raked=woman["weight"]) for woman in women]
        for margin in [0, 1] * 20:
            for level, group in group_by_key(
                women, lambda woman: woman["place"][margin]
            ).items():
                if level_weight := sum_weights(
                    row for row in households if row["place"][margin] == level
                ):
                    factor = (
                        level_weight
                        / sum_weights(households)
                        * sum_weights(women)
                        / sum_weights(group, "raked")
                    )
                    for woman in group:
                        woman["raked"] *= factor
        expected.update(
            {(survey_id, woman["caseid"]): woman["raked"] / 1e6 for woman in women}
        )

    actual = rake_survey_weights(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert {
        (row.survey_id, row.caseid): row.raked_weight for row in actual
    } == pytest.approx(expected, rel=1e-9)


def test_bootstrap_approximates_linearised_standard_error(spark, data_dir):
    expected = {
        row["survey_id"]: row
        for row in run_check_sql(data_dir, "treatment_standard_errors")
    }
    clusters = group_by_key(
        [
            row
            for row in run_check_sql(data_dir, "cluster_fever_summary")
            if row["fever_count"]
        ],
        by_survey,
    )
    actual = bootstrap_treatment_error(spark, data_dir).collect()
    assert {row.survey_id: row.clusters for row in actual} == {
        survey_id: row["clusters"] for survey_id, row in expected.items()
    }
    for row in actual:
        assert row.any_treat_prop == pytest.approx(
            expected[row.survey_id]["any_treat_prop"]
        )
        assert 0 <= row.ci_low <= row.ci_high <= 1

    def matches_reference(row) -> bool:
        within_tolerance = row.standard_error == pytest.approx(
            expected[row.survey_id]["standard_error"], rel=0.25, abs=1e-9
        )
        return within_tolerance and row.ci_low <= row.any_treat_prop <= row.ci_high

    check_results = [
        matches_reference(row) for row in actual if len(clusters[row.survey_id]) >= 10
    ]
    assert check_results.count(False) <= ceil(len(check_results) / 10)


def test_flag_suggestions_use_most_similar_label(spark, data_dir):
    def jaccard_similarity(left: str, right: str) -> float:
        a, b = (set(re.findall(r"[^\W_]+", text)) for text in (left, right))
        return len(a & b) / len(a | b) if a | b else 0

    reviewed_rows = [
        row
        for row in run_check_sql(data_dir, "judgements")
        if row["sheet"] == "reviewed" and row["n_full"] in (0, 1)
    ]
    reviews_by_label = group_by_key(
        [row for row in reviewed_rows if row["wording"]], itemgetter("wording")
    )
    question_labels = {
        row["wording"]
        for row in run_check_sql(data_dir, "worded_spec")
        if row["var_name"].startswith("H32")
    }

    actual = suggest_flags_from_similar_labels(spark, data_dir).collect()
    assert sorted(row.wording for row in actual) == sorted(
        question_labels - reviews_by_label.keys() - {None}
    )
    assert any(row.nearest_wording for row in actual)
    for label, nearest_label, score, suggestion in actual:
        best_score = max(
            jaccard_similarity(label, candidate) for candidate in reviews_by_label
        )
        if best_score < 0.5:
            assert (nearest_label, score, suggestion) == (None, None, None)
        else:
            votes = [row["n_full"] for row in reviews_by_label[nearest_label]]
            assert score == best_score == jaccard_similarity(label, nearest_label)
            assert suggestion == int(votes.count(1) > votes.count(0))


def test_long_labels_are_compared_without_truncation(spark, tmp_path):
    long_label = " ".join(f"word{i}" for i in range(20_000))
    spec = [
        dict(survey_id=1, var_name="H32A", label=label)
        for label in (long_label, f"{long_label} more", f"{long_label} much else")
    ]
    sheet = [dict(sheet="reviewed", label=long_label, full_treat="1")]
    data_dir = write_archive(tmp_path, record_spec=spec, flag_sheets=sheet)
    assert rows(question_label_families(spark, data_dir), "family_size") == [
        (1,),
        (2,),
        (2,),
    ]
    scores = rows(suggest_flags_from_similar_labels(spark, data_dir), "similarity")
    assert scores == [(20_000 / 20_002,), (20_000 / 20_001,)]
