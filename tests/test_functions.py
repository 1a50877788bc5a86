from __future__ import annotations

import json
import math
import random
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlestore.functions import numbers, text, times
from tests.support import T0, at, create_df, collect_sorted_rows


def evaluate(spark, data_type: str, values: list, expression: str) -> list:
    df = create_df(spark, f"i int, x {data_type}", enumerate(values))
    return (
        df.selectExpr("i", f"{expression} AS y").toArrow().sort_by("i")["y"].to_pylist()
    )


def format_exact_decimal(value: float, decimals: int) -> str:
    rounded = Decimal(abs(value)).quantize(
        Decimal(10) ** -decimals, ROUND_HALF_UP, Context(prec=60)
    )
    return f"{'-' if value < 0 else ''}{rounded:f}"


def test_parse_number_accepts_only_plain_decimal_strings(spark):
    valid = {
        "1": 1.0,
        " -2.5\r": -2.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1e3": 1e3,
        "\t1.5E-2 ": 0.015,
    }
    invalid = [
        None,
        "",
        " ",
        "1 2",
        *"NaN inf 1d 2f 0x1p3 1,204.50 1e999 1.2.3 +-1 1e .".split(),
    ]
    parsed = evaluate(spark, "string", [*valid, *invalid], numbers.parse_number("x"))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_amount_returns_zero_for_blank_and_null_for_invalid_input(spark):
    assert evaluate(
        spark, "string", ["", " \t", "x", None, "3"], numbers.parse_amount("x")
    ) == [0, 0, None, None, 3]


def test_division_by_zero_or_null_returns_null(spark):
    assert evaluate(
        spark, "double", [4.0, 0.0, -0.0, None], numbers.safe_divide("2", "x")
    ) == [0.5, None, None, None]


@pytest.mark.parametrize("decimals", [2, 6])
def test_rounding_at_and_near_ties_uses_exact_binary_value(spark, decimals):
    rng = random.Random(decimals)
    ties = [
        (rng.randrange(10 ** rng.randrange(1, 14)) + 0.5) / 10**decimals
        for _ in range(5_000)
    ]
    values = [
        sign * math.nextafter(tie, target)
        for tie in ties
        for target in (0, tie, math.inf)
        for sign in (1, -1)
    ]
    values += [
        1.005,
        0.125,
        2.675,
        0.0,
        -0.0,
        -0.0000001,
        0.9999999,
        99.9999996,
        2.0**53 + 2,
        1e19,
    ]
    expected = [format_exact_decimal(value, decimals) for value in values]
    assert (
        evaluate(spark, "double", values, numbers.format_fixed("x", decimals))
        == expected
    )
    assert evaluate(spark, "double", values, numbers.round_fixed("x", decimals)) == [
        float(text) for text in expected
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(-8e18, 8e18), min_size=50, max_size=200))
def test_format_fixed_matches_exact_decimal_formatting(spark, values):
    assert evaluate(spark, "double", values, numbers.format_fixed("x", 6)) == [
        format_exact_decimal(v, 6) for v in values
    ]


def test_epochs_are_parsed_as_seconds_or_milliseconds(spark):
    epochs = [T0, T0 * 1000 + 1.5, 9_999_999_999, 1e10, -0.25, T0 * 1e6, 1e300]
    micros = evaluate(
        spark,
        "double",
        epochs,
        f"unix_micros({times.epoch_to_timestamp(times.normalize_epoch_seconds('x'))})",
    )
    assert micros == [
        T0 * 10**6,
        T0 * 10**6 + 1_500,
        9_999_999_999 * 10**6,
        10**13,
        -250_000,
        None,
        None,
    ]


def test_parse_whole_epoch_requires_one_to_ten_digits(spark):
    inputs = ["0", " 1767225600\r", "17672256000", "1767225600.0", "-1", "+1", "", None]
    assert evaluate(spark, "string", inputs, times.parse_whole_epoch("x")) == [
        0,
        T0,
        *[None] * 6,
    ]


def test_timestamp_strings_use_utc_across_dst_transitions(spark):
    epochs = [-1, 0, *range(T0, T0 + 366 * 86_400, 1_801)]
    datetimes = [datetime.fromtimestamp(epoch, timezone.utc) for epoch in epochs]
    assert evaluate(spark, "bigint", epochs, times.format_iso_timestamp("x")) == [
        f"{dt:%Y-%m-%dT%H:%M:%S}.000Z" for dt in datetimes
    ]
    round_trip_expr = (
        f"unix_seconds({times.parse_datetime(times.format_datetime('x'))})"
    )
    assert evaluate(spark, "bigint", epochs, round_trip_expr) == epochs


def test_floor_time_rounds_down_before_and_after_unix_epoch(spark):
    df = create_df(spark, "ts timestamp", [(at(59.99),), (at(-T0 / 60 - 0.01),)])
    assert collect_sorted_rows(
        df.selectExpr(f"{times.floor_time('ts', times.HOUR)} AS ts")
    ) == [(at(-T0 / 60 - 60),), (at(0),)]


def test_split_csv_fields_ignores_quoted_commas(spark):
    long_field = '"' + 'a,""b""' * 20_000 + '"'
    lines = ["a,,b,", '"a,b", "c,d" ,e', '5" disk,x', "", f"{long_field},1"]
    expected = [
        ["a", "", "b", ""],
        ['"a,b"', ' "c,d" ', "e"],
        ['5" disk', "x"],
        [""],
        [long_field, "1"],
    ]
    assert evaluate(spark, "string", lines, text.split_csv_fields("x")) == expected


def test_json_array_size_requires_a_single_valid_array(spark):
    valid_body = json.dumps([[1, "2"], [], None, "]", {"a": [3]}])
    # Synthetic response bodies that are deliberately invalid.
    invalid_bodies = [
        None,
        "null",
        "{}",
        "7",
        '"[]"',
        "[NaN]",
        "['a']",
        "[1,]",
        "[1]]",
        "[1] x",
        "[1],[2]",
        "[1],null]",
    ]
    invalid_bodies += [valid_body[:length] for length in range(len(valid_body))]
    sizes = evaluate(
        spark,
        "string",
        [valid_body, " []\n", *invalid_bodies],
        text.json_array_size("x"),
    )
    assert sizes == [5, 0, *[None] * len(invalid_bodies)]


def test_json_rows_replaces_non_array_elements_with_null(spark):
    bodies = ['[[1, "2", null], []]', '[7, "[1]", [2.5], {"a": 1}]']
    expected = [[["1", "2", None], []], [None, None, ["2.5"], None]]
    assert evaluate(spark, "string", bodies, text.json_rows("x")) == expected
