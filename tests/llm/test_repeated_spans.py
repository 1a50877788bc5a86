from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlestore.llm import queries
from candlestore.llm.anchors import find_anchors
from candlestore.llm.arrays import flatten_bytes
from candlestore.llm.deep_shallow import common_prefix_length, sort_suffixes
from candlestore.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from tests.llm.support import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
)

small_alphabet_bytes = st.text("ab\0", max_size=90).map(str.encode)


def brute_force_remove_spans(texts, window):
    """Yield each text's remaining bytes and removed spans by counting occurrences of every window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[hash(text[i : i + window])] > 1:
                removal_mask[i : i + window] = b"x" * window
        remaining = b"".join(
            text[match.start() : match.end()]
            for match in re.finditer(b"\0+", removal_mask)
        )
        yield remaining, [match.span() for match in re.finditer(b"x+", removal_mask)]


@settings(deadline=None)
@given(st.lists(small_alphabet_bytes, max_size=4), st.sampled_from([0, 16, 48]))
def test_deep_shallow_sorting_orders_all_suffixes(texts, shallow_depth):
    suffixes = [
        text[i:]
        for text in [*texts, *(b"ab" * 40 + text for text in texts)]
        for i in range(len(text) + 1)
    ]
    order = sort_suffixes(suffixes, shallow_depth)
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[i] for i in order] == sorted(suffixes)


@given(small_alphabet_bytes, small_alphabet_bytes)
def test_common_prefix_length(first, second):
    assert common_prefix_length(first, second) == len(
        os.path.commonprefix([first, second])
    )


def test_every_window_has_one_content_defined_anchor():
    passage = generate_text(1, 100)
    texts = [
        generate_text(2, 6_000) + passage,
        "",
        "short",
        passage + "a" * 300,
        "ab" * 200,
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    anchor_offsets, starts = {}, []
    for _, position, _, first, last in zip(*find_anchors(data, offsets, 200)):
        for start in range(first, last + 1):
            starts.append(start)
            assert (
                anchor_offsets.setdefault(
                    data[start : start + 200].tobytes(), position - start
                )
                == position - start
            )
    assert starts == [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - 199)
    ]


@pytest.mark.parametrize(
    ("window", "bucket_excerpts"), [(200, 20_000), (200, 12), (17, 3)]
)
def test_spans_match_brute_force(spark, window, bucket_excerpts):
    rng = random.Random(0)
    passage = generate_text(1, 90)
    line = generate_text(2, 22)
    texts = [
        f"{generate_text(10 + n, n)} {line} {generate_text(50 + n % 7, 30)}"
        for n in range(40)
    ]
    texts += [
        passage[:i] + "#" + passage[i + 1 :]
        for i in rng.sample(range(len(passage)), 30)
    ]
    texts += [
        "-" + str(shortfall) * (window - 1 - shortfall) + suffix
        for shortfall in (0, 1)
        for suffix in "!?"
    ]
    texts += [
        "a" * window,
        "b" * (window + 1),
        "cd" * 400,
        generate_text(3, 50) * 2,
        generate_text(4, 60_000) + passage,
    ]
    texts += ["".join(rng.choices("ab", k=400)) for _ in range(5)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = find_repeated_spans(
        create_documents_df(spark, rows), window=window, bucket_excerpts=bucket_excerpts
    ).collect()
    expected = [
        (row[0], *result)
        for row, result in zip(
            rows, brute_force_remove_spans([text for _, text in rows], window)
        )
    ]
    assert to_sorted_tuples(
        (r.doc_id, bytes(r.kept), list(map(tuple, r.spans))) for r in actual
    ) == to_sorted_tuples(expected)
    assert {(row.cut, row.unique, row.address) for row in actual} == {("theirs",) * 3}


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_rows(spark):
    passage = generate_text(1, 60)
    docs = create_documents_df(
        spark,
        [
            (1, f"oneé{passage}ä1"),
            (2, f"twoũ{passage}ö2"),
            (3, passage),
            (4, None),
            (5, " "),
        ],
    )
    cleaned = remove_repeated_spans(docs)
    assert cleaned.columns == docs.columns
    assert dict(cleaned.select("doc_id", "text").collect()) == {
        1: "one1",
        2: "two2",
        4: None,
        5: " ",
    }


def test_handles_empty_input_and_rejects_invalid_window(spark):
    assert find_repeated_spans(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="window"):
        find_repeated_spans(create_documents_df(spark, []), window=3)


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (remaining, spans) in zip(
            texts.items(), brute_force_remove_spans(texts.values(), 200)
        )
    ]
    assert to_sorted_tuples(
        queries.repeated_bytes(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
