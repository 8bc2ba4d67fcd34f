"""Near-duplicate detection for question wordings, to reduce manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from kinfold.functions.text import hash_text, word_set
from kinfold.operators.components import connected_components
from kinfold.operators.dictionary import with_wording
from kinfold.operators.similarity import (
    find_most_similar,
    link_sets_one_word_apart,
    set_key,
)
from kinfold.operators.skew import join_skewed
from kinfold.plans.flags.judgements import (
    REVIEWED,
    parse_judgements,
    filter_source_questions,
)
from kinfold.sources.archive import Archive
from kinfold.workspace import materialize


def question_label_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the wordings of care source questions into families, so that each family is reviewed once.

    Two wordings are linked if their word sets are equal or differ by one added word. A family is a connected
    component of these links, named after its lexicographically smallest wording.
    """
    questions = with_wording(
        filter_source_questions(Archive(spark, data_dir).record_spec)
    )
    wordings = questions.groupBy("wording").agg(
        count_distinct("survey_id").alias("surveys")
    )
    # Wordings with the same word set share a node. A wording with no words is an isolated node keyed by its text.
    node_key = set_key("if(size(words) = 0, array(wording), words)")
    wordings = materialize(
        wordings.withColumn("words", word_set("wording")).withColumn("node", node_key)
    )

    components = connected_components(link_sets_one_word_apart(wordings))
    members = join_skewed(wordings, components, ["node"], "left")
    members = members.select(
        "wording", "surveys", coalesce("component", "node").alias("component")
    )
    members = materialize(members)
    families = members.groupBy("component").agg(
        F.min("wording").alias("family"), count("*").alias("family_size")
    )
    return join_skewed(members, families, ["component"]).select(
        "wording", "family", "family_size", "surveys"
    )


def suggest_flags_from_similar_labels(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Suggest a judgement for each unreviewed wording, based on the most similar reviewed wording.

    Wordings whose best Jaccard similarity is below `threshold` get no suggestion.
    """
    archive = Archive(spark, data_dir)
    judgements = (
        parse_judgements(archive.flag_sheets, REVIEWED)
        .filter("full_treat IN (0, 1)")
        .select("label", "full_treat")
    )
    questions = filter_source_questions(archive.record_spec).select(
        "label", lit(None).alias("full_treat")
    )
    wordings = with_wording(judgements.unionByName(questions)).groupBy("wording")
    # Take the majority judgement: 0 on a tie, null for an unreviewed wording.
    wordings = wordings.agg(expr("int(avg(full_treat) > 0.5) AS suggested_full"))
    wordings = materialize(
        wordings.withColumns({"id": hash_text("wording"), "words": word_set("wording")})
    )

    unreviewed = wordings.filter("suggested_full IS NULL")
    reviewed = wordings.filter("suggested_full IS NOT NULL")
    judgement_lookup = reviewed.selectExpr(
        "id AS match", "wording AS nearest_wording", "suggested_full"
    )
    matches = join_skewed(
        find_most_similar(unreviewed, reviewed, threshold), judgement_lookup, ["match"]
    )
    suggestions = unreviewed.select("id", "wording").join(matches, "id", "left")
    return suggestions.select(
        "wording", "nearest_wording", "similarity", "suggested_full"
    )
