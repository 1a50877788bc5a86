"""Tests for partitioning and parsing fetched responses. All bodies, including malformed ones, are synthetic."""

from __future__ import annotations

import json

import pytest

from candlestore.functions import text
from candlestore.operators.archive import parse_response_elements
from candlestore.plans import fetch
from candlestore.sources.dataset import SCHEMAS
from candlestore.sources.exchange import Pacing, RecordedExchange
from tests.support import T0, at, create_df, get_executed_plan, collect_sorted_rows

BODY_SCHEMA = "response_id bigint, body string"
FLAT_VALUES = [
    *(
        "0",
        "7",
        "-7.50",
        "0.1",
        "1e3",
        "2.5E-07",
        f"{T0}.0",
        "12345678901",
        "9007199254740993",
        "9" * 30 + "e99",
    ),
    *(
        "null",
        '""',
        '" "',
        '"7"',
        '" 7.5 "',
        '"null"',
        '"NaN"',
        '"n/a"',
        '"1d"',
        '"0x1p3"',
        '"1e999"',
        '"-0"',
        '"$1é"',
    ),
]
OTHER_VALUES = [
    *(
        "-0",
        "-0.0",
        "1e999",
        "9" * 400,
        "true",
        "[7]",
        '{"a":7}',
        '"7,5"',
        '"],["',
        r'"7\n"',
    ),
    *("", "07", "7.", ".5", "+7", "7 7", "NaN", "'7'", '"7', '"\t7"', "nullnull"),
]


def make_response_bodies(values):
    """Build response bodies with each value in each candle field, surrounded by empty, short and overlong candles."""
    fields = [str(T0), "4", "6", "5", "5.25", "1"]
    return [
        f"[[]{sep}[{sep.join([*fields[:index], value, *fields[index + 1 :]])}]{sep}[1,2],[1,2,3,4,5,6,7]]"
        for value in values
        for index in range(len(fields))
        for sep in (",", ", ")
    ]


def test_responses_saved_in_one_file_are_split_into_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fetch, "WINDOWS_PER_TASK", 50, raising=False)
    runs = create_df(
        spark, SCHEMAS["fetch_runs"], [(run, "A", at(1.5), 1) for run in range(200)]
    )
    rows = [
        (i, i // 5, "A", T0 - 86_400 + 18_000 * (i % 5), 0, at(0), f"[{i}]", None)
        for i in range(1_000)
    ]
    responses = create_df(spark, SCHEMAS["fetch_responses"], rows)
    log = fetch.response_log(spark, str(tmp_path))
    saved_df = fetch.fetch(
        runs,
        RecordedExchange(responses),
        log,
        Pacing(pause_seconds=0, save_every=1_000),
    )

    assert len(log.files()) == 1
    partition_sizes = (
        saved_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_sorted_rows(partition_sizes, "count")) <= (2 * 50,)
    assert "BroadcastExchange" not in get_executed_plan(saved_df)
    assert collect_sorted_rows(saved_df, "response_id", "body") == collect_sorted_rows(
        responses, "response_id", "body"
    )


def test_flat_bodies_of_any_length_bypass_json_parser(spark, monkeypatch):
    monkeypatch.setattr(
        text, "json_rows", lambda body: f"array(array(string(raise_error({body}))))"
    )
    candles = [
        [T0 + i, 4, "6", None, i + 0.5, "n/a"] if i % 2 else [T0 + i, 4, 6, 0, i + 0.5]
        for i in range(20_000)
    ]
    elements = parse_response_elements(
        create_df(spark, BODY_SCHEMA, [(1, json.dumps(candles))]).repartition(2)
    )
    expected = [(i + 1, T0 + i, 4, 6, 0, i + 0.5, None) for i in range(20_000)]
    assert (
        collect_sorted_rows(
            elements, "element_no", "unix", "low", "high", "open", "close", "eth_volume"
        )
        == expected
    )


@pytest.mark.parametrize("blank_prices_as_zero", [True, False])
def test_flat_body_fast_path_matches_json_parser(spark, blank_prices_as_zero):
    flat_bodies = [*make_response_bodies(FLAT_VALUES), "[[]]", "[[null]]"]
    other_bodies = [
        *make_response_bodies(OTHER_VALUES),
        "[]",
        "[[1],]",
        "[[1][2]]",
        "[[1],7]",
        "[[1]]]",
        "[[1]]\n",
        "[[1]],[[2]]",
    ]
    other_bodies += [flat_bodies[0][:length] for length in range(len(flat_bodies[0]))]
    bodies_df = create_df(
        spark, BODY_SCHEMA, enumerate([*flat_bodies, *other_bodies, None])
    )
    indented_df = bodies_df.selectExpr("response_id", "concat(' ', body) AS body")

    assert collect_sorted_rows(bodies_df.filter(text.is_flat_json("body"))) == list(
        enumerate(flat_bodies)
    )
    assert indented_df.filter(text.is_flat_json("body")).isEmpty()
    actual, expected = (
        collect_sorted_rows(parse_response_elements(df, blank_prices_as_zero))
        for df in (bodies_df, indented_df)
    )
    assert list(map(repr, actual)) == list(map(repr, expected))
