"""Tests for column expressions on hand-picked strings. The edge-case values are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from claimwright.functions import parsing, text
from claimwright.functions.calendar import date_key, explode_date_range
from claimwright.functions.delimited import count_fields, split_fields, split_lines
from claimwright.functions.expressions import coalesce_existing
from claimwright.functions.money import ratio
from claimwright.operators.frames import create_small_df


def assert_evaluates_to(spark, expression, expected: dict):
    input_df = create_small_df(spark, [(value,) for value in expected], "value string")
    assert dict(input_df.select("value", expression).collect()) == expected


def test_normalized_trims_only_spaces_and_matches_null_tokens_case_insensitively(spark):
    nulls = dict.fromkeys([None, "", "   ", " nUlL ", "n/a", "Na", "NONE"])
    assert_evaluates_to(
        spark,
        text.normalized("value"),
        nulls | {" 007 ": "007", "\tx ": "\tx", "NAN": "NAN"},
    )


def test_standardise_matches_null_tokens_before_trimming(spark):
    expected = dict.fromkeys([None, "", " \t ", "\xa0", "NULL", "None"])
    expected |= {
        " NULL ": "NULL",
        "Null": "Null",
        "\xa0a b\t": "a b",
        "é": "é",
        "x": "x",
    }
    assert_evaluates_to(spark, text.standardise_column("value"), expected)

    df = create_small_df(
        spark, [(value, value) for value in expected], "value string, copy string"
    )
    assert (
        dict(
            text.standardise_columns(df, ["copy"], text.CLEANING_NULL_TOKENS).collect()
        )
        == expected
    )


def test_coalesce_existing_returns_first_non_null_and_skips_missing_columns(spark):
    df = create_small_df(
        spark, [(None, "b"), ("a", "b"), (None, None)], "one string, two string"
    )
    result_df = df.select(
        coalesce_existing(df.columns, ["absent", "one", "two"]),
        coalesce_existing(df.columns, ["absent"]),
    )
    assert list(map(tuple, result_df.collect())) == [
        ("b", None),
        ("a", None),
        (None, None),
    ]


def test_parse_date_accepts_only_two_formats(spark):
    invalid = [
        "29-Feb-2021",
        "1-Jan-2021",
        "2021-1-2",
        "20210102",
        "2021-01-02 00:00",
        "2021-01-02\n",
        "2021",
    ]
    valid = dict.fromkeys(
        ["29-Feb-2020", "29-fEB-2020", "2020-02-29"], date(2020, 2, 29)
    )
    calendar_edge_cases = {"10-Oct-1582": date(1582, 10, 10), "01-Jan-0000": None}
    assert_evaluates_to(
        spark,
        parsing.parse_date(F.col("value")),
        dict.fromkeys(invalid) | valid | calendar_edge_cases,
    )


def test_parse_date_accepts_all_month_abbreviations_and_rejects_invalid_dates(spark):
    days = [
        date.fromordinal(date(2020, 1, 1).toordinal() + offset) for offset in range(366)
    ]
    invalid = dict.fromkeys(
        ["01-Foo-2020", "01-anF-2020", "00-Jan-2020", "31-Apr-2020"]
    )
    assert_evaluates_to(
        spark,
        parsing.parse_date(F.col("value")),
        {f"{day:%d-%b-%Y}": day for day in days} | invalid,
    )


def test_parse_int_accepts_only_plain_32_bit_integers(spark):
    expected = {"007": 7, "+7": 7, "-2147483648": -(2**31)} | dict.fromkeys(
        ["2147483648", "1.0", "7\t", "７"]
    )
    assert_evaluates_to(spark, parsing.parse_int(F.col("value")), expected)


def test_parse_money_is_strict_and_never_rounds(spark):
    valid = {
        value: Decimal(value)
        for value in ["+1", "-12.5", "0" * 50 + "1.25", "9999999999999999.99"]
    }
    invalid = ["1.234", ".5", "5.", "1e3", "1,000", "NaN", "5\n", "10000000000000000"]
    assert_evaluates_to(
        spark, parsing.parse_money(F.col("value")), valid | dict.fromkeys(invalid)
    )


def test_coerce_money_is_lenient_and_rounds_to_cents(spark):
    valid = {
        "-.5": "-0.5",
        "+5.": "5",
        "1e3": "1000",
        "-1.005": "-1.01",
        "0e99": "0",
        "7e-999999999": "0",
    }
    invalid = [
        "1e16",
        "1e999999999",
        "9999999999999999.995",
        ".",
        "0.0.0e1",
        "inf",
        "４",
    ]
    expected = {
        value: Decimal(amount) for value, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert_evaluates_to(spark, parsing.coerce_money(F.col("value")), expected)


def test_detects_negative_numbers_at_any_precision(spark):
    expected = {
        "-0.0000001": True,
        "-1e-999": True,
        "-0.00": False,
        "-0e5": False,
        "-1x": False,
        "1": False,
    }
    assert_evaluates_to(spark, parsing.is_negative_number(F.col("value")), expected)


@pytest.mark.parametrize("scale", [2, 4])
def test_ratio_rounds_exact_quotient_once(spark, scale):
    rng = Random(1)
    midpoint = Decimal(5).scaleb(-scale - 1)
    boundary_pairs = [
        (sign * (midpoint * 10**18 + offset), 10**18)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    ]
    pairs = boundary_pairs + [
        (Decimal(rng.randint(-999, 999)), rng.randint(1, 400)) for _ in range(300)
    ]
    df = create_small_df(
        spark, [*pairs, (Decimal(1), 0)], "top decimal(38,2), bottom bigint"
    )
    with localcontext(prec=60):
        expected = [
            (num / denom).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
            for num, denom in pairs
        ]
    assert [
        row[0] for row in df.select(ratio(df.top, df.bottom, scale=scale)).collect()
    ] == [*expected, None]


def test_date_range_is_inclusive_and_empty_for_reversed_or_null_bounds(spark):
    start, end = date(2020, 2, 28), date(2020, 3, 1)
    ranges_df = create_small_df(
        spark, [(start, end), (end, start), (None, end)], "a date, b date"
    )
    keys_df = ranges_df.select(
        explode_date_range(ranges_df.a, ranges_df.b).alias("day")
    ).select(date_key("day"))
    assert [row[0] for row in keys_df.collect()] == [20200228, 20200229, 20200301]


def test_split_lines_splits_on_lf_or_crlf(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    expected = {
        "": [],
        bom: [],
        f"{bom}a\r\n\nb": ["a", "b"],
        "a\rb\r": ["a\rb\r"],
        f" \n{bom}": [" ", bom],
    }
    assert_evaluates_to(spark, split_lines(F.col("value")), expected)


def test_field_splitting_matches_reference_parser_on_all_short_lines(spark):
    def parse_fields(line: str) -> list[str]:
        quoted_match = re.match(r'"([^"]*)"(?=\||\Z)', line)
        field = quoted_match[1] if quoted_match else line.split("|")[0]
        rest = line[quoted_match.end() if quoted_match else len(field) :]
        return [field, *parse_fields(rest[1:])] if rest else [field]

    lines = (
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a|"', repeat=length)
    )
    expected = {line: parse_fields(line) for line in lines}
    assert_evaluates_to(spark, split_fields(F.col("value")), expected)
    assert_evaluates_to(
        spark,
        count_fields(F.col("value")),
        {line: len(fields) for line, fields in expected.items()},
    )
