"""Tests for chat layouts and the chat template. All conversations are synthetic."""

from __future__ import annotations

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from candlestore.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    normalize_turns,
    field_paths,
    collect_turns,
)
from candlestore.llm.chat_template import ChatTemplate
from candlestore.llm.queries import compute_chat_digests
from tests.support import create_df, get_executed_plan

EXCHANGE = [("user", "q"), ("assistant", "a")]
TURNS_SCHEMA = "id int, turns array<struct<role: string, text: string>>, parts string"


def get_turns(row):
    return row.turns and [tuple(turn) for turn in row.turns]


def test_detects_layout_from_field_paths(spark):
    messages = [{"role": role, "content": text, "weight": 1} for role, text in EXCHANGE]
    multipart = {
        "role": "user",
        "content": [{"type": "text", "text": "q"}, {"type": "image"}, {"text": "?"}],
    }
    cases = [
        ({"id": {"nested": [1]}, "messages": messages}, "messages", EXCHANGE),
        (
            {"system": "s", "messages": [{"role": "user", "content": None}]},
            "messages",
            [("system", "s"), ("user", "")],
        ),
        (
            {"messages": [multipart, messages[1]]},
            "message_parts",
            [("user", "q?"), ("assistant", "a")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        ({"output": "a", "input": "", "instruction": "q"}, "instruction", EXCHANGE),
        (
            {"instruction": "q", "context": "c", "response": "a"},
            "context",
            [("user", "q\n\nc"), ("assistant", "a")],
        ),
        ({"prompt": "q", "completion": "a", "system": None}, "completion", EXCHANGE),
        (
            {"question": "q", "answer": 7},
            "question",
            [("user", "q"), ("assistant", "7")],
        ),
        ({"prompt": "q"}, None, None),
        ({"prompt": "q", "completion": "a", "response": "b"}, None, None),
        ([1, 2], None, None),
    ]
    texts = [json.dumps(record) for record, _, _ in cases] + ["{", "", None]
    records = create_df(
        spark,
        "id int, record string, parsed int, layout int",
        [(*row, 1, 2) for row in enumerate(texts)],
    )
    actual = sorted(normalize_turns(records).collect())
    assert [(row.layout, get_turns(row)) for row in actual] == [
        case[1:] for case in cases
    ] + [(None, None)] * 3
    assert {row.parsed for row in actual} == {1}


def test_custom_layout_reads_nested_struct_fields(spark):
    ticket_layout = Layout(
        "ticket", (Turn("user", ("ticket.body.text",)), Turn("assistant", ("reply",)))
    )
    record = "named_struct('ticket', named_struct('body', named_struct('text', 'q')), 'reply', 'a', 'prompt', nothing)"
    df = spark.sql("SELECT string(NULL) AS nothing")
    (row,) = normalize_turns(
        df.selectExpr(f"{record} AS record"), layouts=[*LAYOUTS, ticket_layout]
    ).collect()
    assert (row.layout, get_turns(row)) == ("ticket", EXCHANGE)
    with pytest.raises(ValueError, match="both match"):
        normalize_turns(
            spark.sql("SELECT '' AS record"),
            layouts=[ticket_layout, Layout("twin", ticket_layout.sources)],
        )


def test_field_paths(spark):
    record = F.parse_json(
        F.lit('{"a": {"b": {"c": 1}}, "d": [{"e": 1}, {"e": 2, "f": []}, 3]}')
    )
    assert sorted(spark.range(1).select(field_paths(record, 2)).first()[0]) == [
        "a",
        "a.b",
        "d",
        "d[].e",
        "d[].f",
    ]


def test_collect_turns_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    df = create_df(
        spark,
        "conv_id long, turn long, role string, text string",
        [*rows, (None, 0, "user", "n")],
    )
    assert {
        row.conv_id: get_turns(row)
        for row in collect_turns(df.withColumn("turns", F.lit(0))).collect()
    } == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")],
        None: [("user", "n")],
    }


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>", ("assistant", "tool"))],
)
def test_template_round_trips_and_loss_spans_cover_only_trained_roles(spark, template):
    rng = random.Random(0)
    fragments = [
        template.start,
        template.end,
        "\\",
        "\\1",
        "\\0",
        "2",
        "\n",
        "<",
        "turn>",
        "😀",
        "\ufeff",
        "ok ",
        "\0",
    ]
    roles = ["user", "assistant", "assistant", "tool", f"odd\n{template.end}\\3", ""]

    def generate_chat(num_turns):
        return [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(num_turns)
        ]

    chats = [
        *(generate_chat(n % 9) for n in range(150)),
        generate_chat(20_000),
        [("assistant", "long " * 200_000)],
    ]
    rendered = template.render(
        create_df(
            spark, TURNS_SCHEMA, [(n, turns, "theirs") for n, turns in enumerate(chats)]
        )
    )
    formatted = F.col("formatted")
    parsed_cols = {
        "turns": template.parse(formatted),
        "trained": template.trained_text(formatted, F.col("loss_spans")),
    }
    for turns, row in zip(
        chats, sorted(rendered.withColumns(parsed_cols).collect()), strict=True
    ):
        trained_texts = [text for role, text in turns if role in template.trained_roles]
        assert (get_turns(row), row.trained, row.parts) == (
            turns,
            "".join(trained_texts),
            "theirs",
        )
        assert (
            row.formatted.count(template.start)
            == row.formatted.count(template.end)
            == len(turns)
        )
        assert len(row.loss_spans) == len(trained_texts)
        assert all(
            row.formatted.startswith(template.end, span.end) for span in row.loss_spans
        )


def test_splits_long_conversation_losslessly_into_bounded_parts(spark):
    turns = [
        (1, n // 3 or None, ("user", "assistant")[n % 2], f"</turn>{n % 5}", "theirs")
        for n in range(500)
    ]
    turns += [(1, 7, None, None, "theirs")] * 40 + [
        (None, 0, "user", "q", "theirs"),
        (2, 0, "user", "", "theirs"),
    ]
    df = create_df(
        spark, "conv_id long, turn int, role string, text string, part string", turns
    )
    expected = {
        row.conv_id: row.formatted
        for row in ChatTemplate().render(collect_turns(df)).collect()
    }
    parts = (
        ChatTemplate()
        .render(collect_turns(df, turns_per_part=16))
        .orderBy("part")
        .collect()
    )
    assert max(len(row.turns) for row in parts) == 16
    assert {
        n: "".join(row.formatted for row in parts if row.conv_id == n)
        for n in (1, 2, None)
    } == expected
    assert collect_turns(df.limit(0), turns_per_part=16).collect() == []


def test_render_output_format_and_null_handling(spark):
    chats = create_df(
        spark,
        TURNS_SCHEMA,
        [(0, [(None, None), ("assistant", r"a\</turn>")], ""), (1, None, "")],
    )
    rendered_row, null_row = sorted(ChatTemplate().render(chats).collect())
    assert (
        rendered_row.formatted == "<turn>\n</turn>\n<turn>assistant\na\\0\\2</turn>\n"
    )
    assert [tuple(span) for span in rendered_row.loss_spans] == [(31, 36)]
    assert (null_row.formatted, null_row.loss_spans) == (None, None)


@pytest.mark.parametrize(
    "markers", [("##", "end"), ("<a>", "><"), ("", "x"), ("<1>", "</>"), ("<a>", "<a>")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(*markers)


def test_formatting_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    digests = compute_chat_digests(
        spark.range(1)
        .selectExpr("id AS conv_id", "string(id) AS record")
        .where("conv_id > 0")
    )
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(digests))
        and digests.collect() == []
    )
