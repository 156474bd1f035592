"""Test column expressions against handwritten cases and exact Python arithmetic."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit

from careloom.functions.codes import (
    clean_code,
    first_matching_label,
    deterministic_guid,
    starts_with_any,
)
from careloom.functions.days import (
    MIN_DATE,
    age_on,
    format_display_time,
    is_in_date_range,
    parse_date,
)
from careloom.functions.numbers import parse_decimal, percent
from careloom.functions.tags import TaggedField, extract_tagged_value
from tests.building import make_df, collect_sorted_rows


def evaluate_expression(spark, ddl, inputs, expression):
    """Evaluate an expression for each input and return the results in input order."""
    rows = [
        (n, *row) if isinstance(row, tuple) else (n, row)
        for n, row in enumerate(inputs)
    ]
    df = make_df(spark, f"n int, {ddl}", rows).repartition(2)
    return [
        value
        for _, value in collect_sorted_rows(df.select("n", expression.alias("value")))
    ]


def assert_cases(spark, ddl, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, ddl, list(cases), expression)))
        == cases
    )


def test_clean_code_uppercases_and_trims_only_spaces(spark):
    cases = {
        " f32.1 ": "F32.1",
        "a b": "A B",
        "\tx": "\tX",
        "ñ": "Ñ",
        "": None,
        "  ": None,
    }
    assert_cases(spark, "text string", clean_code("text"), cases)


def test_code_prefixes_are_matched_literally(spark):
    cases = {"A.1": True, "AB1": False, "XA.": False, "B+2": True, None: None}
    assert_cases(
        spark, "text string", starts_with_any(col("text"), ["A.", "B+"]), cases
    )


def test_first_matching_rule_determines_label(spark):
    label = first_matching_label(
        {"big": col("x") > 9, "positive": col("x") > 0}, otherwise="rest"
    )
    assert_cases(
        spark, "x int", label, {10: "big", 1: "positive", 0: "rest", None: "rest"}
    )


def test_ids_have_guid_format_and_depend_on_namespace_and_key(spark):
    ids = array(deterministic_guid("a", "x", "y"), deterministic_guid("b", "x", "y"))
    values = sum(
        evaluate_expression(spark, "x int, y int", [(1, 11), (11, 1), (1, 11)], ids), []
    )
    assert values[:2] == values[4:] and len(set(values)) == 4
    assert [len(group) for group in values[0].split("-")] == [8, 4, 4, 4, 12]


def test_parse_date_accepts_only_valid_yyyymmdd_from_1900(spark):
    valid = {
        "20160229": date(2016, 2, 29),
        " 19000101 ": MIN_DATE,
        "99991231": date(9999, 12, 31),
    }
    invalid = [
        "20170229",
        "18991231",
        "20171301",
        "2017011T",
        "2017011\t",
        "+2017011",
        "2017-1-1",
    ]
    invalid += [
        "020170101",
        "2017010",
        "20170101\n",
        "201701.0",
        "UNKNOWN",
        "",
        " ",
        None,
    ]
    assert_cases(
        spark, "text string", parse_date("text"), valid | dict.fromkeys(invalid)
    )


def test_parse_date_uses_default_only_for_blank_strings(spark):
    cases = {"": MIN_DATE, "   ": MIN_DATE, None: None, "junk": None, "\t": None}
    assert_cases(spark, "text string", parse_date("text", blank=MIN_DATE), cases)


def test_age_counts_completed_years(spark):
    cases = {
        (date(2005, 1, 1), date(2017, 1, 1)): 12,
        (date(2005, 1, 2), date(2017, 1, 1)): 11,
        (date(1996, 2, 29), date(2017, 2, 28)): 20,
        (date(1996, 2, 29), date(2017, 3, 1)): 21,
        (date(1996, 2, 29), date(2016, 2, 29)): 20,
        (date(2017, 1, 2), date(2017, 1, 1)): -1,
        (None, date(2017, 1, 1)): None,
    }
    assert_cases(spark, "born date, day date", age_on(col("born"), col("day")), cases)


def test_date_range_includes_entire_end_date(spark):
    cases = {
        datetime(2017, 3, 10, 23, 59, 59, 999999): False,
        datetime(2017, 3, 11): True,
        datetime(2017, 3, 12, 23, 59, 59, 999999): True,
        datetime(2017, 3, 13): False,
    }
    in_range = is_in_date_range("moment", date(2017, 3, 11), date(2017, 3, 12))
    assert_cases(spark, "moment timestamp_ntz", in_range, cases)


def test_display_time_is_space_padded(spark):
    valid = {
        "0930": "Jan  5 2018  9:30AM",
        "0000": "Jan  5 2018 12:00AM",
        "1205": "Jan  5 2018 12:05PM",
        "2359": "Jan  5 2018 11:59PM",
    }
    invalid = dict.fromkeys(["2400", "0960", "930", "", "0930\n", None])
    expression = format_display_time(lit(date(2018, 1, 5)), col("clock"))
    assert_cases(spark, "clock string", expression, valid | invalid)


def test_parse_decimal_accepts_only_plain_signed_decimals(spark):
    valid = {
        text: Decimal(text)
        for text in ["45.", ".5", "+7", " -3.25 ", "9999999999.9999999999"]
    }
    invalid = [
        "1e2",
        "$5",
        "1,000",
        ".",
        "-",
        "",
        "1 2",
        "12345678901",
        "5\n",
        "５",
        "NaN",
        None,
    ]
    assert_cases(
        spark, "text string", parse_decimal(col("text")), valid | dict.fromkeys(invalid)
    )


def test_percent_matches_exact_arithmetic(spark):
    rng = random.Random(0)

    def make_decimal_string() -> str:
        return f"{Decimal(rng.randrange(-9, 10 ** rng.randint(1, 20))).scaleb(-10):f}"

    def compute_expected(numerator: str, denominator: str) -> Fraction | None:
        if Fraction(denominator) <= 0:
            return None
        hundredths = Fraction(numerator) * 10000 / Fraction(denominator)
        magnitude = math.floor(abs(hundredths) + Fraction(1, 2))
        return Fraction(magnitude if hundredths > 0 else -magnitude, 100)

    below_rounding_midpoint = ("499999.9999999999", "9999999999.9999999999")
    pairs = [
        ("17", "54"),
        ("1", "800"),
        ("-1", "800"),
        ("9999999999", "0.0000000001"),
        ("1", "0"),
    ]
    pairs += [
        below_rounding_midpoint,
        *((make_decimal_string(), make_decimal_string()) for _ in range(3000)),
    ]
    rate = percent(parse_decimal(col("part")), parse_decimal(col("whole")))
    actual = evaluate_expression(spark, "part string, whole string", pairs, rate)
    assert actual == [compute_expected(*pair) for pair in pairs]


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            TaggedField("<a>", "</a>"),
            {
                "<a> x y </a>": "x y",
                "<A>\t\r\nCase\nkept\n</a>": "Case\nkept",
                "</a><a>late</a></a>": "late",
                "<a>x<A>y</a>": "xy",
                "<a>\N{NO-BREAK SPACE}x</a>": "\N{NO-BREAK SPACE}x",
                "<a></a>": "",
                "<a>x": None,
                "x</a>": None,
                None: None,
            },
        ),
        (TaggedField("<a>", "</a>", remove_spaces=True), {"<a> x y\tz </a>": "xy\tz"}),
        (TaggedField("Dose:"), {"Dose: 5 mg \n": "5 mg", "dose:": "", "Dose 5": None}),
        (
            TaggedField("<a>", "</a>", start_position=2),
            {"<a>1</a><a>2</a>": "2", "😀<a>1</a>": "1"},
        ),
        (
            TaggedField("<a>", "</a>", start_position=10),
            {"<a>1</a><a>2</a>": None, "<a>": None},
        ),
        (
            TaggedField("<a>", "</a>", occurrence=2),
            {"<a>1<a>2</a>": "2", "<a>1</a>": None},
        ),
        (TaggedField("[%", "%]"), {"a[%.*%]b": ".*", "[%]": None}),
        (TaggedField("|", "|"), {"a|b|c|": "b", "a|b": None}),
        (
            TaggedField("<é>", "</k>"),
            {"<é>1</K>": "1", "<É>1</k>": None, "<é>1</\N{KELVIN SIGN}>": None},
        ),
    ],
)
def test_extract_tagged_value(spark, field, cases):
    assert_cases(spark, "text string", extract_tagged_value(col("text"), field), cases)


def test_extract_tagged_value_does_not_truncate_long_text(spark):
    value = "word\n" * 100_000 + "end"
    texts = ["x" * 500_000 + f"<a>{value}</a>", "<a>" * 200_000]
    expression = extract_tagged_value(col("text"), TaggedField("<a>", "</a>"))
    assert evaluate_expression(spark, "text string", texts, expression) == [value, None]


@pytest.mark.parametrize(
    "settings", [{"end_tag": ""}, {"start_position": 0}, {"occurrence": 0}]
)
def test_tagged_field_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        TaggedField("<a>", **settings)
