import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from kinfold.operators import aggregates, columns, ordering, reshape, routing
from kinfold.operators.ordering import SortKey
from kinfold.plans.flags.sheet import guess_flags
from tests.archives import session_settings
from tests.compare import rows


def test_project_by_pattern(frame):
    df = frame("h32b int, id int, h32a int, `a.b` int")
    assert columns.project(df, ["id", "h32*", "*"], drop=["*b"]).columns == [
        "id",
        "h32a",
    ]
    assert columns.project(df, ["a.b"]).columns == ["a.b"]


def test_rename_and_copy_swaps_names_and_rejects_unknown_columns(frame):
    df = frame("a int, b int", (1, 2))
    assert columns.rename_and_copy(
        df, {"a": "b", "b": "a"}, {"a": "a._sum"}
    ).first().asDict() == {
        "b": 1,
        "a": 2,
        "a._sum": 1,
    }
    with pytest.raises(ValueError, match="No such columns"):
        columns.rename_and_copy(df, {"c": "d"})


def test_derive_columns_evaluates_in_order(frame):
    assert rows(
        columns.derive_columns(
            frame("a int", (-2,)), b=F.abs("a"), a="b + 1", c="try_divide(a, 0)"
        )
    ) == [(3, 2, None)]


def test_conform_and_qualify_columns(frame):
    df = frame("z string, key2 string, key1 string, extra string", ("z", "2", "1", "x"))
    conformed_df = columns.conform_columns(
        df, ["key2", "key1"], ["z", "absent", "z", "key1"], absent="N/A"
    )
    assert rows(conformed_df) == [("2", "1", "N/A", "z")]
    assert columns.qualify_columns(conformed_df, "R", keep=["key2"]).columns == [
        "key2",
        "R_key1",
        "R_absent",
        "R_z",
    ]


def test_union_branches_keeps_duplicates_and_all_columns(frame):
    first_df = frame("a int", (1,))
    second_df = frame("b int, a int", (2, 1))
    assert rows(columns.union_branches(first_df, second_df, first_df)) == [
        (1, None),
        (1, None),
        (1, 2),
    ]


def test_split_where_preserves_all_rows(frame):
    passed_df, failed_df = routing.split_where(
        frame("a int", (1,), (8,), (None,)), "a BETWEEN 1 AND 7"
    )
    assert (rows(passed_df), rows(failed_df)) == ([(1,)], [(None,), (8,)])


def test_routing_uses_first_matching_condition(frame):
    routed_df = routing.route_first_match(
        frame("a int", (1,), (5,), (None,)), {"high": "a > 2", "any": "a > 0"}, "rest"
    )
    assert rows(routed_df) == [(None, "rest"), (1, "any"), (5, "high")]


def test_blank_values_and_recoding(frame):
    df = frame("a string", ("0",), ("1",), (" ",), ("",), (None,))
    assert rows(routing.drop_blank_values(df, "a")) == [(" ",), ("0",), ("1",)]
    assert rows(routing.map_values(df, "a", {"0": "1", "1": "0"}, name="b")) == [
        (None, ""),
        ("", ""),
        (" ", ""),
        ("0", "1"),
        ("1", "0"),
    ]


def test_keyword_rules_apply_in_order(frame):
    expected = {
        "Fever: No treatment": ("No", "No"),
        "NA - Government hospital": ("No", "No"),
        "Government hospital NA": ("No", "No"),
        "Hospital in Ghana": ("Yes", "Yes"),
        "Church hospital": ("No", "?"),
        "Congo clinic": ("Yes", "Yes"),
        "Private pharmacy": ("?", "?"),
        None: ("?", "?"),
    }
    flags_df = guess_flags(frame("label string", *[(label,) for label in expected]))
    assert {label: tuple(flags) for label, *flags in flags_df.collect()} == expected


def test_sum_by_ignores_non_numeric_strings(frame):
    df = frame("k int, `n.x` string", (1, "1.5"), (1, " 2 "), (1, "N/A"), (2, None))
    assert rows(aggregates.sum_by(df, ["k"], ["n.x"])) == [(1, 3.5), (2, None)]


def test_ratio_of_sums_aggregates_before_dividing(frame):
    regions_df = frame(
        "survey int, fever int, treated int", (1, 10, 5), (1, 90, 15), (2, 0, 0)
    )
    aggregated_df = aggregates.ratio_of_sums(
        regions_df, ["survey"], {"share": ("treated", "fever")}
    )
    assert rows(aggregated_df, "survey", "share") == [(1, 0.2), (2, None)]


def test_weighted_counts_are_exact_and_zero_when_empty(frame):
    df = frame(
        "k int, w double, ill int", *[(1, 0.1, 1)] * 10, (1, 5.0, None), (2, 1.0, 0)
    )
    counts_df = aggregates.weighted_counts(
        df, ["k"], "w", {"weight": "ill = 1"}, {"heads": "ill = 1"}, scale=10
    )
    assert rows(counts_df) == [(1, 10, 1.0), (2, 0, 0.0)]


def test_flag_any_by_requires_one_row_to_satisfy_full_predicate(frame):
    answers_df = frame(
        "k int, a int, b int", (1, 1, 1), (2, 1, 0), (2, 0, 1), (4, 1, 1)
    )
    flags_df = aggregates.flag_any_by(
        answers_df, frame("k int", (1,), (2,), (3,)), ["k"], both="a = 1 AND b = 1"
    )
    assert rows(flags_df) == [(1, 1), (2, 0), (3, 0)]


def test_data_presence_counts_empty_strings_but_not_missing_markers(frame):
    df = frame(
        "k int, a string, b string",
        (1, "N/A", ""),
        (2, "N/A", "N/A"),
        (2, "N/A", "N/A"),
    )
    assert rows(aggregates.summarize_data_presence(df, ["k"], ["a", "b"])) == [
        (1, 1, True),
        (2, 2, False),
    ]


def test_sort_by_string_and_numeric_keys(frame):
    df = frame(
        "a string, b string",
        ("x", "9"),
        ("x", "10"),
        ("x", "?"),
        (None, "1"),
        ("X", "1"),
    )
    sorted_df = ordering.sort_rows(
        df, [SortKey("a"), SortKey("b", numeric=True, descending=True)]
    )
    assert [tuple(row) for row in sorted_df.collect()] == [
        ("X", "1"),
        ("x", "10"),
        ("x", "9"),
        ("x", "?"),
        (None, "1"),
    ]


def test_positions_are_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ordering.with_position(spark.range(1000), [desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows(numbered_df) == [(value, 1000 - value) for value in range(1000)]


def test_first_n_per_group_and_distinct_by(frame):
    df = frame("k string, n int", ("a", 3), ("a", 1), ("a", 2), (None, 5), (None, 4))
    assert rows(ordering.first_n_per_group(df, ["k"], [desc("n")], n=2)) == [
        (None, 4),
        (None, 5),
        ("a", 2),
        ("a", 3),
    ]
    assert rows(ordering.distinct_by(df, ["k"], ["n"])) == [(None, 4), ("a", 1)]
    assert rows(ordering.distinct_by(df, ["k"])) == [(None,), ("a",)]


@pytest.mark.parametrize("kind", ["int", "string"])
def test_last_row_per_key_preserves_nulls(frame, kind):
    df = frame("k int, n int, v int", (1, 1, 7), (1, 2, None), (1, 2, None)).withColumn(
        "v", col("v").cast(kind)
    )
    assert rows(ordering.last_row_per_key(df, ["k"], "n")) == [(1, 2, None)]


def test_latest_per_group_orders_by_start_year(frame):
    df = frame(
        "k int, period string, id int",
        (1, "1999-05", 1),
        (1, "2000", 2),
        (1, "2000-01", 3),
        (2, "soon", 4),
    )
    assert rows(ordering.latest_per_group(df, ["k"], "period", [desc("id")])) == [
        (1, "2000-01", 3, 2000)
    ]


def test_banded_row_number_and_lag_match_standard_window_functions(frame):
    values = [1, 2, 3, 11, 40, 41]
    df = frame("k int, n int", *[(1, n) for n in values], (2, 12))
    band = expr("n DIV 10")
    expected = [(1, n, index, 6) for index, n in enumerate(values)] + [(2, 12, 0, 1)]
    assert rows(ordering.row_number_within_group(df, ["k"], band, ["n"])) == expected
    lagged_df = ordering.with_previous_row(df, ["k"], band, ["n"], []).select(
        "n", "previous.n"
    )
    assert dict(lagged_df.collect()) == {12: None, **dict(zip(values, [None, *values]))}


def test_unpivot_keeps_nulls_and_takes_names_from_capture_group(frame):
    df = frame(
        "id int, y1990 string, y1991 string, year_note string", (1, "a", None, "x")
    )
    assert rows(reshape.unpivot_columns(df, ["id"], r"y(\d+)")) == [
        (1, "1990", "a"),
        (1, "1991", None),
    ]
    with pytest.raises(ValueError, match="No column"):
        reshape.unpivot_columns(df, ["id"], "z.*")


def test_pivots(frame):
    long_df = frame(
        "k int, name string, value double, year int",
        (1, "GDP", 2.0, 1999),
        (1, "Other", 1.0, 2000),
    )
    wide_df = reshape.pivot_with_provenance(
        long_df, ["k"], "name", "value", "year", ["GDP", "DPT"]
    )
    assert wide_df.first().asDict() == {
        "k": 1,
        "gdp": 2.0,
        "gdp_year_used": 1999,
        "dpt": None,
        "dpt_year_used": None,
    }

    spec_df = frame(
        "k int, var_name string, label string, row_id int",
        (1, "A", None, 1),
        (1, "A", "late", 2),
        (1, "B", "b", 3),
        (2, "C", "c", 4),
    )
    assert rows(
        reshape.pivot_labels(spec_df, "k", ["A", "B"]), "k", "a_label", "b_label"
    ) == [(1, None, "b")]


@pytest.mark.parametrize(
    ("prefer", "name"), [("element", "inner"), ("parent", "outer")]
)
def test_explode_list_resolves_column_name_conflicts(frame, prefer, name):
    df = frame(
        "name string, items array<struct<name: string, n: int>>",
        ("outer", [{"name": "inner", "n": 5}]),
        ("none", []),
    )
    assert rows(reshape.explode_list(df, "items", index="place", prefer=prefer)) == [
        (name, 0, 5)
    ]
