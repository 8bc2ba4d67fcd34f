import random
from collections import Counter

import pytest

from kinfold.llm.mixing import Mixture, mix_sources, plan_mix
from tests.archives import session_settings
from tests.compare import group_by_key, rows
from tests.llm.texts import sort_nulls_first, make_edge_case_rows, split


def make_sized_documents(**sizes: int) -> list[tuple]:
    return [
        (doc_id, "w " * size, "en", None if source == "null" else source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]


@pytest.mark.parametrize(
    ("mixture", "targets"),
    [
        # Sources Z, a, b and null have weights 5, 2, 1 and 5. Z hits its cap immediately, null only after redistribution.
        (Mixture(), [20, 200, 100, 280]),
        (Mixture({"a": 3, None: 1}, total=0.5), [0, 150, 0, 50]),
        (Mixture(total=9), [20, 260, 240, 280]),
    ],
)
def test_caps_targets_and_redistributes_excess(documents, mixture, targets):
    plan = plan_mix(
        documents(*make_sized_documents(Z=10, a=130, b=120, null=140)), mixture
    )
    assert [target for _, target in rows(plan, "doc_id", "target")] == pytest.approx(
        targets
    )


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, documents
):
    rng = random.Random(0)
    corpus = [
        (doc_id, "w " * rng.choice([7, rng.randrange(60)]), "en", rng.choice("aabc"))
        for doc_id in range(3000)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(documents(*corpus).repartition(5)).collect()
    for source_rows in group_by_key(plan, lambda row: corpus[row.doc_id][3]).values():
        rate = source_rows[0].target / source_rows[0].source_size
        assert all(
            abs(row.copies - rate) < 1 and row.copies <= 2 for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < max(
            row.size for row in source_rows
        )
    assert rows(plan_mix(documents(*reversed(corpus)))) == sort_nulls_first(plan)


def test_edge_case_rows_are_planned_and_replicated_unchanged(documents):
    corpus = [*make_edge_case_rows(), (99, None, "en", "wordless")]
    docs = documents(*corpus)
    plan = plan_mix(docs).collect()
    assert sort_nulls_first(row[:2] for row in plan) == sort_nulls_first(
        (row[0], len(split(row[1]))) for row in corpus
    )
    mixed = mix_sources(docs).collect()
    assert set(mixed) <= set(docs.collect()) and 99 not in [row.doc_id for row in mixed]
    assert Counter((row.doc_id, len(split(row.text))) for row in mixed) == Counter(
        row[:2] for row in plan for _ in range(row.copies)
    )
