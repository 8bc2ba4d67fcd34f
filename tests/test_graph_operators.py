import random
import statistics
from collections import defaultdict

import pytest

from kinfold.operators.components import connected_components
from kinfold.operators.resampling import bootstrap_sums
from kinfold.operators.similarity import minhash_candidates, find_most_similar
from tests.compare import rows


def test_connected_components_handles_chains_stars_and_self_loops(frame):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = frame(
        "a int, b int", *chain, *star, (2000, 2001), (2001, 2000), (2000, 2000)
    )
    nodes_by_component = defaultdict(set)
    for node, component in (
        connected_components(edges_df).select("node", "component").collect()
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(151)),
        set(range(1000, 1100)),
        {2000, 2001},
    ]


@pytest.mark.parametrize(("threshold", "short_set"), [(0.5, 15), (0.5, 4), (0.7, 1)])
def test_find_most_similar_matches_brute_force(frame, threshold, short_set):
    rng = random.Random(short_set)

    def make_word_sets(side: str) -> dict[str, set[str]]:
        vocabulary = [*"abcdefghijklmnopqr", f"only-{side}"]
        return {
            f"{side}{i}": set(
                rng.sample(vocabulary, rng.choice([0, 1, 2, 3, 4, 6, 10, 15]))
            )
            for i in range(80)
        }

    def jaccard(a: set, b: set) -> float:
        return len(a & b) / len(a | b) if a | b else 0

    queries = make_word_sets("q")
    corpus = make_word_sets("k")
    input_dfs = [
        frame(
            "id string, words array<string>", *[(i, sorted(w)) for i, w in side.items()]
        )
        for side in (queries, corpus)
    ]
    matches = find_most_similar(*input_dfs, threshold, short_set).collect()

    best_scores = {
        query_id: max(jaccard(words, candidate) for candidate in corpus.values())
        for query_id, words in queries.items()
    }
    recall = sum(row.similarity == best_scores[row.id] for row in matches) / sum(
        score >= threshold for score in best_scores.values()
    )
    assert recall >= (1 if short_set == 15 else 0.95)
    assert all(
        threshold <= row.similarity == jaccard(queries[row.id], corpus[row.match])
        for row in matches
    )


@pytest.mark.parametrize("common_words", [0, 11])
def test_minhash_candidates_scale_near_linearly_with_high_recall(frame, common_words):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(300)]

    def count_candidates(num_sets: int) -> int:
        corpus = [
            vocabulary[:common_words]
            + rng.sample(vocabulary[common_words:], 16 - common_words)
            for _ in range(num_sets)
        ]
        queries = [list({*words[:-2], *rng.sample(vocabulary, 2)}) for words in corpus]
        inputs = [
            [(i, len(words), words) for i, words in enumerate(side)]
            for side in (queries, corpus)
        ]
        pairs_df = minhash_candidates(
            *[
                frame("id int, size int, shared array<string>", *side)
                for side in inputs
            ],
            0.5,
        )
        candidate_count, true_match_count = pairs_df.selectExpr(
            "count(*)", "count_if(id = match)"
        ).first()
        assert true_match_count >= 0.95 * num_sets
        return candidate_count

    assert count_candidates(1000) < 2.9 * count_candidates(500)


@pytest.mark.parametrize("block_size", [7, 1024])
def test_bootstrap_resamples_uniformly_and_preserves_group_size(frame, block_size):
    values = [float(unit**2) for unit in range(30)]
    units = [(1, unit or None, 1.0, value) for unit, value in enumerate(values)] + [
        (2, 5, 1.0, 3.0)
    ]
    df = frame("k int, unit int, one double, value double", *units)

    def run_bootstrap(input_df):
        return rows(
            bootstrap_sums(
                input_df, ["k"], "unit", ["one", "value"], 2000, block_size=block_size
            )
        )

    sums = run_bootstrap(df)
    assert sums == run_bootstrap(df.repartition(5))
    assert len(sums) == 4000 and {
        (k, sample_size) for k, _, sample_size, _ in sums
    } == {(1, 30.0), (2, 1.0)}
    totals = [total for k, _, _, total in sums if k == 1]
    assert statistics.mean(totals) == pytest.approx(sum(values), rel=0.02)
    assert statistics.variance(totals) == pytest.approx(
        30 * statistics.pvariance(values), rel=0.12
    )
