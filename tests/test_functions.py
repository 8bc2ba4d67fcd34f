import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, expr, lit, split, struct, transform

from kinfold.functions import cells, csv_lines, paths, periods, text


@pytest.fixture(scope="module")
def check(frame):
    """Return a helper that asserts an expression's output for each input value of the string column `x`."""

    def assert_outputs(expression, expected: dict):
        actual = (
            frame("x string", *[(x,) for x in expected])
            .select("x", expression)
            .collect()
        )
        assert {x: value for x, value in actual} == expected

    return assert_outputs


def test_parse_int_accepts_only_short_ascii_digit_strings(check):
    valid = {"1": 1, " 1": 1, "01 ": 1, "999999999": 999_999_999, "0": 0}
    invalid = [
        None,
        "",
        " ",
        "?",
        "N/A",
        "1.0",
        "-1",
        "+1",
        "1 1",
        "1\n",
        "\t1",
        "١",
        "0000000001",
        ":",
    ]
    check(cells.parse_int("x"), {**valid, **dict.fromkeys(invalid)})


def test_is_yes_sql_is_consistent_with_parse_int(check):
    expected = {
        "1": True,
        " 000000001 ": True,
        "0000000001": False,
        "11": False,
        "10": False,
        "1\n": False,
        None: None,
    }
    check(expr(cells.is_yes_sql("x")), expected)


def test_has_valid_keys(check):
    check(
        cells.has_valid_keys("x"),
        {
            None: False,
            "": False,
            "  ": False,
            "N/A": False,
            " N/A": True,
            "\t": True,
            " 1": True,
        },
    )


def test_household_key_drops_last_three_characters_and_preserves_padding(check):
    check(
        cells.household_key("x"),
        {"   1  2": "   1", "😀 1 é ": "😀 1", "abc": "", "ab": "", None: None},
    )


def test_clip_to_unit_and_zero_if_tiny_preserve_nulls(check):
    value = col("x").cast("double")
    check(cells.clip_to_unit(value), {"-0.5": 0.0, "0.5": 0.5, "2": 1.0, None: None})
    check(cells.zero_if_tiny(value), {"-1e-12": 0.0, "1e-8": 1e-8, None: None})


def test_parse_year_range(check):
    valid = {
        "2000": (2000, 2000),
        " 2008-09 ": (2008, 2009),
        "1999-02": (1999, 2002),
        "2008-2009": (2008, 2009),
    }
    invalid = ["N/A", "2003 (interim)", "2008-009", "2008-", "", None]
    check(
        periods.parse_year_range("x"), {**valid, **dict.fromkeys(invalid, (None, None))}
    )


def test_parse_start_year(check):
    check(
        periods.parse_start_year("x"),
        {"1999-00": 1999, "2003 (interim)": 2003, " 2003": None, "1234567890": None},
    )


def test_label_normalization_and_tokenization(check):
    check(
        text.normalize_label("x"),
        {
            "  Clinique   PRIVÉE ": "clinique privée",
            "a\tb": "a\tb",
            " ": "",
            None: None,
        },
    )
    check(text.is_non_blank("x"), {" ": False, "A": True, None: None})
    check(text.word_set("x"), {"b, a - b2 é a": ["a", "b", "b2", "é"], "--": []})


def test_change_case(check):
    check(text.change_case("x", "upper"), {"été.csv": "ÉTÉ.CSV"})
    check(text.change_case("x", "ascii_lower"), {"ÉTÉ.CSV": "ÉtÉ.csv"})
    with pytest.raises(ValueError, match="mode"):
        text.change_case("x", "title")


def test_regex_search_ignores_case_and_distinguishes_no_match_from_empty_match(check):
    no_match = (False, None, None)
    expected = {
        "x 12.Ab_": (True, "12.Ab", ["12", "Ab"]),
        "7.": (True, "7.", ["7", ""]),
        "x": no_match,
        None: no_match,
    }
    check(text.regex_search("x", r"(\d+)\.([a-z]*)", groups=2), expected)
    check(text.regex_search("x", r"^\d+"), {"12a": (True, "12", [])})


def test_slice_code_bounds_are_inclusive(check):
    parts = text.slice_code("x", {"country": (0, 1), "release": (4, 5)})
    check(struct(*parts.values()), {"AAIR61FL": ("AA", "61"), "A": ("A", "")})


def test_char_distance(check):
    check(text.char_distance("x", lit("9")), {"A": 8, "7z": 2, "": 58, None: None})


def test_fill_template_and_element_or_null(check):
    check(
        text.fill_template("{dir}/{{{code}}}.{n}", dir="/a", code=col("x"), n=1),
        {"b": "/a/{b}.1", None: None},
    )
    check(text.element_or_null(split("x", "-"), 1), {"a-b": "b", "a": None})


def test_path_parsing_and_glob_matching(check):
    parts = struct(
        paths.parent_folder("x"),
        paths.root_name(paths.file_name("x")),
        paths.extract_record_type("x"),
    )
    check(
        parts,
        {
            "/a/1.B.REC21.CSV": ("/a/", "1.B.REC21", "REC21"),
            "README": ("", "README", None),
        },
    )
    check(
        paths.matches_glob("x", "/a+/*.c?v"),
        {"/A+/b.CSV": True, "/a+/b/c.csv": False, "/aa/b.csv": False},
    )
    check(
        paths.matches_glob("x", "*.*.*.csv"),
        {"1..R.csv": True, "1.a.b.R.csv": True, "1.R.csv": False},
    )
    check(paths.matches_glob("x", "*.*.*.csv"), {"." * 20_000: False})
    check(
        struct(paths.survey_number("x"), paths.survey_name("x")),
        {"12.3.A": (12, "3.A"), "A": (None, "A")},
    )


def test_split_fields_returns_null_for_malformed_quoting(check):
    # The malformed lines are synthetic test data.
    malformed = ['"', 'a"b', '"a"b', ' "a"', '"a" ', '"a","b', '"""']
    valid = {"": [""], ",": ["", ""], '"",""""': ["", '"'], 'a\\,"b,c"': ["a\\", "b,c"]}
    check(
        transform(csv_lines.split_fields("x"), csv_lines.unescape),
        {**valid, **dict.fromkeys(malformed)},
    )


def test_split_fields_parses_long_line_without_truncation(check):
    line = ",".join(['"' + 'a""' * 50_000 + '"'] + ['"b"'] * 50_000)
    check(array_size(csv_lines.split_fields("x")), {line: 50_001})


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(' ,"\\a\né'), min_size=1), min_size=1),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_writer_output_round_trips(check, records, quoting):
    def format_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
        return buffer.getvalue()[:-1]

    check(
        transform(csv_lines.split_fields("x"), csv_lines.unescape),
        {format_csv_line(fields): fields for fields in records},
    )


def test_duplicate_header_name_resolves_to_last_position(check):
    position = csv_lines.position_in_header(csv_lines.parse_header("x"), lit("A"))
    check(
        position,
        {'\N{ZERO WIDTH NO-BREAK SPACE}"A",B': 0, "A,B,A": 2, "a,B": None, 'A,"': None},
    )
