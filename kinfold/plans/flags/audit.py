"""Audits of a completed review sheet: changes since the previous version, internal consistency and data coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from kinfold.functions.paths import survey_name
from kinfold.operators.dictionary import with_wording
from kinfold.operators.routing import route_first_match
from kinfold.plans.fever.symptoms import explode_sources, source_bitmask
from kinfold.plans.flags.judgements import EARLIER, REVIEWED, parse_judgements
from kinfold.plans.records import get_latest_numeric_records
from kinfold.sources.archive import HEALTH_KEY, Archive


def flag_sheet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the review sheet against its previous version, marking questions `added`, `dropped`, `same` or `changed`."""
    judgements = parse_judgements(
        Archive(spark, data_dir).flag_sheets, EARLIER, REVIEWED
    ).dropna(subset=["file_code", "var_name"])
    row_id_exprs = {
        "old": f"if(sheet = '{EARLIER}', row_id, NULL)",
        "new": f"if(sheet = '{REVIEWED}', row_id, NULL)",
    }
    first_flags = [
        expr(f"min_by({kind}_treat, {row_id}) AS {version}_{kind}")
        for version, row_id in row_id_exprs.items()
        for kind in ("full", "any")
    ]
    presence_flags = [
        expr(f"count({row_id}) > 0 AS in_{version}")
        for version, row_id in row_id_exprs.items()
    ]
    questions = judgements.groupBy(survey_name().alias("survey_name"), "var_name").agg(
        *first_flags, *presence_flags
    )
    status_rules = {
        "added": "NOT in_old",
        "dropped": "NOT in_new",
        "same": "old_full <=> new_full AND old_any <=> new_any",
    }
    return route_first_match(questions, status_rules, "changed", name="status").drop(
        "in_old", "in_new"
    )


def flag_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wordings with conflicting judgements, with the majority value and the first row that disagrees."""
    sheet = with_wording(
        parse_judgements(Archive(spark, data_dir).flag_sheets, REVIEWED)
    )
    unpivoted = sheet.selectExpr(
        "wording",
        "row_id",
        "stack(2, 'full', full_treat, 'any', any_treat) AS (target, judged)",
    )
    counts = unpivoted.groupBy("wording", "target").agg(
        expr("count_if(judged = 1) AS yes_rows"),
        expr("count_if(judged = 0) AS no_rows"),
        expr("min(if(judged = 1, row_id, NULL)) AS first_yes"),
        expr("min(if(judged = 0, row_id, NULL)) AS first_no"),
    )
    return counts.filter("yes_rows > 0 AND no_rows > 0").selectExpr(
        "wording",
        "target",
        "yes_rows",
        "no_rows",
        "CASE WHEN yes_rows > no_rows THEN 1 WHEN yes_rows < no_rows THEN 0 END AS majority",
        "CASE WHEN yes_rows > no_rows THEN first_no WHEN yes_rows < no_rows THEN first_yes END AS first_dissent_row",
    )


def unreviewed_questions_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """List care sources that are used in the data but have missing or conflicting judgements.

    Each of them can bias a treatment rate, because only sources flagged 1 count as treatment.
    """
    archive = Archive(spark, data_dir)
    question_key = ["survey_id", "var_name"]
    answers = explode_sources(
        get_latest_numeric_records(
            archive.child_health, HEALTH_KEY, sources=source_bitmask()
        )
    )
    usage_counts = answers.groupBy(*question_key).agg(count("*").alias("yes_answers"))

    judgements = parse_judgements(archive.flag_sheets, REVIEWED)
    # Count the distinct valid values (0 or 1) of each flag: none means unanswered, two means a conflict.
    count_exprs = [
        f"int(count_if({name} = 0) > 0) + int(count_if({name} = 1) > 0)"
        for name in ("full_treat", "any_treat")
    ]
    distinct_counts = judgements.groupBy(*question_key).agg(
        expr(f"array({', '.join(count_exprs)}) AS clear_answers")
    )
    reviewed_surveys = judgements.select("survey_id", "sheet").distinct()
    problem_rules = {
        "survey_not_reviewed": "sheet IS NULL",
        "question_missing": "clear_answers IS NULL",
        "conflict": "array_contains(clear_answers, 2)",
        "unanswered": "array_contains(clear_answers, 0)",
    }
    joined = usage_counts.join(distinct_counts, question_key, "left").join(
        reviewed_surveys, "survey_id", "left"
    )
    problems = route_first_match(joined, problem_rules, name="problem").filter(
        "problem IS NOT NULL"
    )
    return problems.select(*question_key, "yes_answers", "problem")
