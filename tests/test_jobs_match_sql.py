"""Compare each job with its check SQL, where one exists, on sample data and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kinfold.check_sql import build_check_sql, has_check_sql
from kinfold.jobs import JOBS
from kinfold.plans.fever import outcomes
from tests.archives import session_settings
from tests.compare import assert_matches_sql, run_with_plan_checks

JOBS_WITH_CHECK_SQL = [name for name in JOBS if has_check_sql(name)]


@pytest.fixture(scope="module", params=["sample", "odd"])
def comparisons(request, spark, sample_dir, odd_dir):
    """Return a comparison future per selected job. Jobs run concurrently, since one alone leaves most cores idle."""
    data_dir = sample_dir(0.001) if request.param == "sample" else odd_dir

    def validate_job(name: str) -> None:
        assert_matches_sql(
            run_with_plan_checks(JOBS[name], spark, data_dir),
            data_dir,
            build_check_sql(name),
        )

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(validate_job, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", JOBS_WITH_CHECK_SQL)
def test_job_matches_check_sql(comparisons, name):
    comparisons[name].result()


def test_intermediate_cross_join_fails_plan_check(spark, odd_dir, monkeypatch):
    original_survey_rules = outcomes.survey_rules
    monkeypatch.setattr(
        outcomes,
        "survey_rules",
        lambda archive: original_survey_rules(archive).crossJoin(spark.range(1)),
    )
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        run_with_plan_checks(JOBS["regional_fever_summary"], spark, odd_dir)


def test_daily_load_volume_uses_utc_regardless_of_session_time_zone(spark, odd_dir):
    name = "stream_daily_load_volume"
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert_matches_sql(JOBS[name](spark, odd_dir), odd_dir, build_check_sql(name))
