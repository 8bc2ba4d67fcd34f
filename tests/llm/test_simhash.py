import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from kinfold.llm.simhash import (
    _assign_blocks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.compare import rows
from tests.llm.texts import sort_nulls_first, make_edge_case_rows, generate_text, split

ALL_BITS = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word) for word in split(text)
    ]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    base_words = split(generate_text(99, 500))
    variants = [
        " ".join(base_words[: 9 * i] + ["EDIT"] + base_words[9 * i + 1 :])
        for i in range(40)
    ]
    return make_edge_case_rows() + [
        (200 - i, text, "en", "web") for i, text in enumerate(variants + variants[:5])
    ]


def test_near_duplicate_groups_match_brute_force(documents, corpus):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in corpus]
    distinct = {fp for _, fp in fingerprints}
    components = reference_components(distinct, find_near_pairs(distinct, 3))
    assert max(map(len, components.values())) > 5
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    i
                    for i, other_fp in fingerprints
                    if other_fp in components[fp] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    docs = documents(*corpus)
    actual = [
        (doc_id, fp & ALL_BITS, group)
        for doc_id, fp, group in near_duplicate_groups(docs).collect()
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id") == sort_nulls_first(
        (doc_id,) for doc_id, _, group in expected if doc_id == group
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(3, 512), (3, 16), (1, 16), (6, 512)]
)
def test_connected_components_match_brute_force_with_skewed_blocks(
    frame, distance, block_size
):
    rng, fingerprints = random.Random(distance), set()
    for centre in [0] * 40 + [rng.getrandbits(64) for _ in range(60)]:
        for _ in range(8):
            fingerprints.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
                )
                - 2**63
            )
    df = frame("fingerprint long", *[(fp,) for fp in fingerprints])
    edges = link_fingerprints(df, distance, block_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_blocks_do_not_exceed_size_limit(frame):
    skewed_df = frame(
        "fingerprint long", *[(1 << a | 1 << b,) for a, b in combinations(range(30), 2)]
    )
    assert (
        _assign_blocks(skewed_df, 3, 128)
        .groupBy("mask", "bits")
        .count()
        .filter("count > 128")
        .isEmpty()
    )
