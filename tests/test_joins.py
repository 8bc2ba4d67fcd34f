import re
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kinfold.functions.text import char_code
from kinfold.operators import lookups, nearest, reconcile, updates
from kinfold.workspace import materialize
from tests.compare import get_physical_plan, rows


@pytest.fixture(scope="module")
def left(frame):
    return frame("k int, name string", (1, "left"), (2, "left"), (None, "left"))


@pytest.fixture(scope="module")
def right(frame):
    return frame(
        "code int, n int, name string, v string",
        (1, 2, "late", "b"),
        (1, 1, "right", None),
        (None, 0, "x", "x"),
        (9, 0, "y", "y"),
    )


def test_lookup_merge_uses_first_match_and_skips_null_keys(left, right):
    assert rows(lookups.lookup_merge(left, right, {"k": "code"}, ["n"])) == [
        (1, "left", 1, None)
    ]
    assert rows(
        lookups.lookup_merge(left, right, {"k": "code"}, ["n"], prefer="right")
    ) == [(1, "right", 1, None)]


def test_defaults_apply_only_to_unmatched_rows(left, right):
    merged_df = lookups.lookup_or_default(
        left, right, {"k": "code"}, ["n"], {"v": "N/A"}
    )
    assert rows(merged_df, "k", "v") == [(None, "N/A"), (1, None), (2, "N/A")]


@pytest.mark.parametrize("prefer", ["left", "right"])
def test_merge_accumulate_fills_columns_independently(frame, left, right, prefer):
    extra_df = frame("code int, n int, w int", (1, 3, 7), (1, 3, 7))
    merged_df = lookups.merge_accumulate(
        left, [right, extra_df], {"k": "code"}, "n", prefer, count="folded"
    )
    assert rows(merged_df, "k", "name", "v", "w", "folded") == [(1, prefer, "b", 7, 3)]


def test_collected_lists_are_ordered_and_never_null(left, right):
    merged_df = lookups.merge_collect(
        left, right.select("code", "name", "n"), {"k": "code"}, "items", order=["n"]
    )
    assert rows(merged_df, "k", "items") == [
        (None, []),
        (1, [("right", 1), ("late", 2)]),
        (2, []),
    ]


def test_semi_filter_supports_semi_and_anti_joins(left, right):
    assert rows(lookups.semi_filter(left, right, {"k": "code"}), "k") == [(1,)]
    assert rows(
        lookups.semi_filter(left, right, {"k": "code"}, keep_matched=False), "k"
    ) == [(None,), (2,)]


@pytest.mark.parametrize("wanted", [0, 3, lookups.MAX_PRUNING_VALUES + 1])
def test_semi_filter_pushes_down_small_key_sets(spark, as_if_large, wanted):
    filtered_df = lookups.semi_filter(
        materialize(spark.range(2000)), spark.range(wanted), ["id"]
    )
    assert filtered_df.count() == wanted
    assert ("In(id" in get_physical_plan(filtered_df)) == (wanted == 3)


@pytest.mark.parametrize("wanted", [0, 3, 2000, lookups.LISTED_VALUES + 1])
def test_pushdown_filter_handles_any_number_of_values(spark, wanted):
    values_df = spark.range(0, 2 * wanted, 2)
    filtered_df = (
        materialize(spark.range(50_000))
        .filter(lookups.build_pushdown_filter(values_df, "id"))
        .join(values_df, "id")
    )
    assert filtered_df.count() == wanted
    assert bool(
        re.search(
            r"PushedFilters: .*(In|GreaterThanOrEqual)\(id",
            get_physical_plan(filtered_df),
        )
    ) == (wanted > 0)


def test_tier_by_existence_assigns_highest_matching_tier(frame, left):
    facts_df = frame("k int, year int", (1, 1999), (1, 2004), (2, 1999))
    labelled_df = lookups.tier_by_existence(
        left, facts_df, ["k"], {"new": "year >= 2000", "old": "true"}, "None"
    )
    assert rows(labelled_df, "k", "tier") == [(None, "None"), (1, "new"), (2, "old")]


def test_carry_forward_skips_fallback_for_matched_rows_even_when_null(left, right):
    previous_df = right.withColumnRenamed("code", "k")
    sheet_df = lookups.carry_forward(
        left,
        previous_df,
        ["k"],
        ["v"],
        "n",
        lambda df: df.withColumn("guess", lit("?")),
    )
    assert rows(sheet_df, "k", "v", "guess") == [
        (None, None, "?"),
        (1, None, None),
        (2, None, "?"),
    ]


def test_match_and_mismatch_reports(left, right):
    assert rows(reconcile.match_report(left, right, {"k": "code"})) == [
        (None, 1, 1, "null_key"),
        (1, 1, 2, "matched"),
        (2, 1, 0, "left_only"),
        (9, 0, 1, "right_only"),
    ]
    mismatches_df = reconcile.mismatch_report(
        left, right, {"k": "code"}, {"name": "name"}, ["n"]
    )
    assert rows(mismatches_df, "k", "name", "name_right") == [(1, "left", "right")]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (
            updates.update_matched,
            [(1, "x", "p"), (1, "x", "s"), (2, None, "q"), (3, "c", "r")],
        ),
        (
            updates.overwrite_from_lookup,
            [(1, "x", "p"), (1, "x", "s"), (2, None, "q"), (3, None, "r")],
        ),
        (updates.replace_matched, [(1, "x", None), (2, None, None), (3, "c", "r")]),
    ],
)
def test_join_updates(frame, change, expected):
    target_df = frame(
        "k int, v string, w string",
        (1, "a", "p"),
        (1, "a", "s"),
        (2, "b", "q"),
        (3, "c", "r"),
    )
    source_df = frame(
        "k int, v string, n int", (1, "late", 2), (1, "x", 1), (2, None, 3), (4, "z", 4)
    )
    assert rows(change(target_df, source_df, ["k"], ["v", "w"], ["n"])) == expected


def test_append_rows_conforms_to_target_schema(frame):
    appended_df = updates.append_rows(
        frame("k int, v string", (1, "a")), frame("other int, k string", (0, "2"))
    )
    assert rows(appended_df) == [(1, "a"), (2, None)]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.sets(st.tuples(st.sampled_from("ab"), st.sampled_from("xy"), st.integers(0, 12)))
)
def test_nearest_join_matches_brute_force(frame, observations):
    probes = [(place, year) for place in "abc" for year in range(-1, 14)]
    expected = []
    for place, year in probes:
        for series in "xy":
            years = [
                observed_year
                for *key, observed_year in observations
                if key == [place, series]
            ]
            if years:
                expected.append(
                    (place, year, series, min(years, key=lambda y: (abs(y - year), y)))
                )
    probes_df = frame("place string, wanted int", *probes, ("a", None))
    observations_df = frame(
        "code string, series string, year int", *observations, ("a", "x", None)
    )
    assert (
        rows(
            nearest.nearest_join(
                probes_df,
                observations_df,
                {"place": "code"},
                "wanted",
                "year",
                per=["series"],
            )
        )
        == expected
    )


def test_version_match_prefers_exact_then_nearest_within_limit(frame):
    def make_versioned_df(column, *names):
        df = frame(
            f"{column} string, block string, version string",
            *[(n, n[:2] + n[4], n[5]) for n in names],
        )
        return df.withColumn("version", char_code("version"))

    surveys_df = make_versioned_df(
        "survey", "AAIR61", "BBIR62", "CCIR60", "DDIR69", "EEIR61"
    )
    shapes_df = make_versioned_df(
        "shape", "AAGE61", "AAGE62", "BBGE63", "BBGE61", "CCGE67", "DDGE6A", "EEGE51"
    )
    matched_df = nearest.match_exact_then_nearest(
        surveys_df, shapes_df, ["block"], "version", "shape", limit=8
    )
    assert rows(matched_df, "survey", "shape", "distance", "match_kind") == [
        ("AAIR61", "AAGE61", 0, "exact"),
        ("BBIR62", "BBGE61", 1, "nearest"),
        ("CCIR60", "CCGE67", 7, "nearest"),
        ("DDIR69", "N/A", None, "none"),
        ("EEIR61", "N/A", None, "none"),
    ]
