"""Exact substring deduplication with a sparse, bucketed suffix array.

A window is a substring of `window` bytes within one text; it is repeated if the same bytes occur at any other position.
Every window is treated as repeated unless one of two stages proves it unique:

1. The hash of its anchor (see `anchors`) occurs only once. Most text is resolved here and is never sorted.
2. The remaining anchors are bucketed by prefix, each with an excerpt covering its windows. Deep-shallow sorting builds
   two suffix arrays per bucket, over the forward and reversed text. Two windows are equal if and only if their anchors
   fall in the same interval of both arrays, so the two LCP arrays identify the windows that have no duplicate.

Only unique entries need a source location, so partial aggregation collapses any number of duplicates before a shuffle.
A bucket with too many distinct excerpts is split on progressively longer substrings until it fits the size limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestore.llm.anchors import (
    LONGEST_WINDOW,
    SHORTEST_WINDOW,
    find_anchors,
    gram_size,
)
from candlestore.llm.arrays import (
    to_binary_array,
    slice_by_weight,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    slice_by_bytes,
)
from candlestore.llm.deep_shallow import common_prefix_length, sort_suffixes
from candlestore.llm.steps import (
    map_groups,
    named,
    checkpoint_and_clean_up,
    checkpoint_step,
    sanitize_text,
    unique_column_name,
    with_column_once,
)

WINDOW = 200
BUCKET_EXCERPTS = 20_000
_RESULT_TYPE = "struct<kept: binary, spans: array<struct<start: long, end: long>>>"


def find_repeated_spans(
    docs_df: DataFrame,
    *,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_excerpts: int = BUCKET_EXCERPTS,
) -> DataFrame:
    """Add `spans` (the maximal repeated byte ranges) and `kept` (the remaining bytes, concatenated) to every row.

    All occurrences are marked, including the first and any that overlap within a text. Input rows are not deduplicated,
    so a duplicate row counts as repeated text; ids may be null or non-unique. Null text is treated as empty, and text
    shorter than the window is left intact. Existing `spans` and `kept` columns are overwritten.
    """
    spans_df, result_col = _add_span_struct(
        docs_df, window, id_col, text_col, bucket_excerpts, whole_characters=False
    )
    return spans_df.withColumns(
        {"kept": F.col(result_col)["kept"], "spans": F.col(result_col)["spans"]}
    ).drop(result_col)


def remove_repeated_spans(
    docs_df: DataFrame,
    *,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_excerpts: int = BUCKET_EXCERPTS,
) -> DataFrame:
    """Remove repeated spans from the text column, expanding each span to UTF-8 character boundaries.

    A row is dropped if the removal leaves it blank. All other rows are kept, including those with null or empty input.
    """
    spans_df, result_col = _add_span_struct(
        docs_df, window, id_col, text_col, bucket_excerpts, whole_characters=True
    )
    deduped_text = F.col(result_col)["kept"].cast("string")
    is_unchanged = F.size(F.col(result_col)["spans"]) == 0
    spans_df = spans_df.filter(is_unchanged | deduped_text.rlike(r"\S"))
    return spans_df.withColumn(
        text_col, F.when(is_unchanged, named(text_col)).otherwise(deduped_text)
    ).drop(result_col)


def _add_span_struct(
    docs_df: DataFrame,
    window: int,
    id_col: str,
    text_col: str,
    bucket_excerpts: int,
    whole_characters: bool,
) -> tuple[DataFrame, str]:
    """Add a struct column of retained bytes and repeated spans, and return the DataFrame and the column's name."""
    if not SHORTEST_WINDOW <= window <= LONGEST_WINDOW:
        raise ValueError(
            f"window must be from {SHORTEST_WINDOW} to {LONGEST_WINDOW} bytes, not {window}"
        )
    text = sanitize_text(text_col)
    join_key = F.struct(
        F.xxhash64(named(id_col)).alias("id_hash"), F.xxhash64(text).alias("text_hash")
    )
    texts_df = docs_df.select(join_key.alias("address"), text.alias("text")).select(
        "address.*", "text"
    )

    anchor_runs_df = checkpoint_step(
        _collect_runs_by_text(_windows_with_unique_anchors(texts_df, window))
    )
    excerpts_df = texts_df.join(
        anchor_runs_df.hint("merge"), ["id_hash", "text_hash"], "left"
    ).mapInArrow(
        partial(_extract_excerpts, window=window),
        "id_hash long, text_hash long, start long, anchor long, bytes binary",
    )
    suffix_runs_df = checkpoint_and_clean_up(
        docs_df.sparkSession,
        lambda: _find_unique_windows(excerpts_df, window, bucket_excerpts),
    )
    unique_runs_df = _collect_runs_by_text(
        anchor_runs_df.withColumn("unique", F.explode("unique")).unionByName(
            suffix_runs_df
        )
    )

    @F.arrow_udf(_RESULT_TYPE)
    def cut_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, unique_runs in batches:
            for rows in slice_by_bytes(texts):
                yield _cut_spans(
                    texts[rows], unique_runs[rows], window, whole_characters
                )

    key_col, runs_col, result_col = (
        unique_column_name(docs_df, name) for name in ("address", "unique", "cut")
    )
    unique_runs_df = unique_runs_df.select(
        F.struct("id_hash", "text_hash").alias(key_col), F.col("unique").alias(runs_col)
    )
    joined_df = docs_df.withColumn(key_col, join_key).join(
        unique_runs_df.hint("merge"), key_col, "left"
    )
    return (
        with_column_once(joined_df, result_col, cut_spans_udf(text, runs_col)).drop(
            key_col, runs_col
        ),
        result_col,
    )


def _collect_runs_by_text(runs_df: DataFrame) -> DataFrame:
    return runs_df.groupBy("id_hash", "text_hash").agg(
        F.collect_list("unique").alias("unique")
    )


def _windows_with_unique_anchors(texts_df: DataFrame, window: int) -> DataFrame:
    """Return runs of windows with a unique anchor hash. Each packs its first and last start offset into one integer."""

    def extract_anchors(batches):
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_by_bytes(batch["text"])):
                data, offsets = flatten_bytes(chunk["text"])
                anchors = find_anchors(data, offsets, window)
                runs = _pack(
                    anchors.firsts - offsets[anchors.rows],
                    anchors.lasts - offsets[anchors.rows],
                )
                yield pa.record_batch(
                    {
                        **_take_text_keys(chunk, anchors.rows),
                        "hash": anchors.hashes,
                        "unique": runs,
                    }
                )

    anchors_df = texts_df.mapInArrow(
        extract_anchors, "id_hash long, text_hash long, hash long, unique long"
    )
    counts_df = _sum_copies_by_key(anchors_df.withColumn("copies", F.lit(1)), ["hash"])
    return counts_df.filter("copies = 1").select("id_hash", "text_hash", "unique")


def _sum_copies_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum `copies`. The other columns are meaningful only where that sum is 1."""
    other_aggs = [
        F.max(name).alias(name) for name in df.columns if name not in (*keys, "copies")
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *other_aggs)


def _extract_excerpts(batches, window: int):
    """Yield the bytes covered by each anchor's windows, skipping anchors already known to be unique."""
    for batch in batches:
        for chunk in (batch[rows] for rows in slice_by_bytes(batch["text"])):
            data, offsets = flatten_bytes(chunk["text"])
            anchors = find_anchors(data, offsets, window)
            candidates = np.flatnonzero(
                ~np.isin(anchors.firsts, _unpack_runs(chunk["unique"], offsets)[0])
            )
            sizes = anchors.lasts - anchors.firsts + window
            for indices in (
                candidates[part] for part in slice_by_weight(sizes[candidates], 2**20)
            ):
                rows, starts = anchors.rows[indices], anchors.firsts[indices]
                excerpts = to_binary_array(
                    data[concat_ranges(starts, sizes[indices])],
                    lengths_to_offsets(sizes[indices]),
                )
                positions = {
                    "start": starts - offsets[rows],
                    "anchor": anchors.positions[indices] - starts,
                }
                yield pa.record_batch(
                    {**_take_text_keys(chunk, rows), **positions, "bytes": excerpts}
                )


def _find_unique_windows(
    excerpts_df: DataFrame, window: int, bucket_excerpts: int
) -> DataFrame:
    """Find unique windows by sorting each bucket's suffixes, after splitting buckets that are too large for one task.

    A window's lead is the offset of its anchor from the window start. Equal windows have equal leads, so a bucket can
    be partitioned by lead range. The narrower the range, the more bytes all its windows cover, and those bytes form the
    new bucket key. With a single lead the key covers the whole excerpt, so no bucket remains oversized.
    """
    max_lead = window - gram_size(window)
    range_size = 1 << max_lead.bit_length()
    pending_df = excerpts_df.withColumn("copies", F.lit(1))
    ready_dfs = []
    while True:
        range_start = f"anchor DIV {range_size} * {range_size}"
        key_bytes = f"substring(bytes, anchor - {range_start} + 1, {window} - least({range_size - 1}, {max_lead} - {range_start}))"
        distinct_df = _sum_copies_by_key(pending_df, ["anchor", "bytes"])
        distinct_df = checkpoint_step(
            distinct_df.withColumn(
                "bucket", F.expr(f"xxhash64({range_size}, {range_start}, {key_bytes})")
            )
        )
        oversized_df = (
            distinct_df.groupBy("bucket")
            .count()
            .filter(F.col("count") > bucket_excerpts)
        )
        if range_size == 1 or oversized_df.isEmpty():
            break
        ready_dfs.append(distinct_df.join(oversized_df, "bucket", "left_anti"))
        range_size = max(1, range_size // 4)
        pending_df = _split_by_lead(
            distinct_df.join(oversized_df, "bucket", "left_semi"), window, range_size
        )
    buckets_df = reduce(DataFrame.unionByName, ready_dfs, distinct_df)
    schema = "id_hash long, text_hash long, unique long"
    return map_groups(
        buckets_df,
        ["bucket"],
        partial(_find_unique_windows_in_buckets, window=window),
        schema,
    )


def _split_by_lead(excerpts_df: DataFrame, window: int, range_size: int) -> DataFrame:
    """Split each excerpt into shorter ones, one per range of `range_size` leads in which it has windows."""
    min_lead = f"(anchor - length(bytes) + {window})"
    parts_df = excerpts_df.selectExpr(
        "*",
        f"explode(sequence({min_lead} DIV {range_size}, anchor DIV {range_size})) AS part",
    )
    low = f"greatest({min_lead}, part * {range_size})"
    high = f"least(anchor, part * {range_size} + {range_size - 1})"
    return parts_df.selectExpr(
        "id_hash",
        "text_hash",
        "copies",
        f"start + anchor - {high} AS start",
        f"{high} AS anchor",
        f"substring(bytes, anchor - {high} + 1, {high} - {low} + {window}) AS bytes",
    )


def _find_unique_windows_in_buckets(
    batch: pa.RecordBatch, offsets: np.ndarray, window: int
):
    """For each excerpt that occurs once, yield the runs of windows before its first repeated window and after its last.

    Every window in an excerpt contains the anchor, so those two windows cover every byte of the windows between them.
    """
    excerpts = batch["bytes"].to_numpy(zero_copy_only=False).tolist()
    anchors = batch["anchor"].to_numpy()
    min_leads = anchors - np.array([len(excerpt) for excerpt in excerpts]) + window
    forward_ranks, forward_lcp = _build_suffix_array(
        [text[pos:] for text, pos in zip(excerpts, anchors.tolist())], offsets
    )
    reverse_ranks, reverse_lcp = _build_suffix_array(
        [text[:pos][::-1] for text, pos in zip(excerpts, anchors.tolist())], offsets
    )

    first_repeat = anchors - min_leads + 1
    last_repeat = anchors - min_leads
    for lead in range(anchors.max(), min_leads.min() - 1, -1):
        active_rows = np.flatnonzero((min_leads <= lead) & (lead <= anchors))
        reverse_intervals = np.cumsum(reverse_lcp < lead)[reverse_ranks[active_rows]]
        forward_intervals = np.cumsum(forward_lcp < window - lead)[
            forward_ranks[active_rows]
        ]
        _, group_ids, counts = np.unique(
            reverse_intervals << 32 | forward_intervals,
            return_inverse=True,
            return_counts=True,
        )
        duplicate_rows = active_rows[counts[group_ids] > 1]
        last_repeat[duplicate_rows] = anchors[duplicate_rows] - lead
        first_repeat[duplicate_rows] = np.minimum(
            first_repeat[duplicate_rows], last_repeat[duplicate_rows]
        )

    starts = batch["start"].to_numpy()
    occurs_once = batch["copies"].to_numpy() == 1
    for low, high in (
        (starts, starts + first_repeat - 1),
        (starts + last_repeat + 1, starts + anchors - min_leads),
    ):
        rows = np.flatnonzero(occurs_once & (low <= high))
        yield pa.record_batch(
            {**_take_text_keys(batch, rows), "unique": _pack(low[rows], high[rows])}
        )


def _build_suffix_array(
    suffixes: list[bytes], offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank and the LCP array in rank order, with -1 at the start of each bucket."""
    suffix_array, lcp = [], []
    for start, end in pairwise(offsets.tolist()):
        sorted_indices = [start + index for index in sort_suffixes(suffixes[start:end])]
        lcp += [
            -1,
            *(
                common_prefix_length(suffixes[prev], suffixes[curr])
                for prev, curr in pairwise(sorted_indices)
            ),
        ]
        suffix_array += sorted_indices
    return np.argsort(suffix_array), np.array(lcp)


def _cut_spans(
    texts: pa.Array, unique_runs: pa.Array, window: int, whole_characters: bool
) -> pa.Array:
    """Merge the windows outside `unique_runs` into spans, and return each text's remaining bytes and spans."""
    data, offsets = flatten_bytes(texts)
    first_starts, last_starts = _unpack_runs(unique_runs, offsets)
    # No window starts in the last `window - 1` bytes of a text, so treat them as an extra unique run.
    run_starts = np.sort(
        np.concatenate(
            [first_starts, np.maximum(offsets[:-1], offsets[1:] - window + 1)]
        )
    )
    gap_starts = np.sort(np.concatenate([last_starts + 1, offsets[:-1]]))
    is_repeated = gap_starts < run_starts
    starts = gap_starts[is_repeated]
    ends = run_starts[is_repeated] + window - 1
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    rows = rows[is_boundary[:-1]]

    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_bytes = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [kept_bytes, to_list_array(spans, span_offsets)], ["kept", "spans"]
    )


def _take_text_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in ("id_hash", "text_hash")}


def _pack(first_starts: np.ndarray, last_starts: np.ndarray) -> np.ndarray:
    return first_starts << 32 | last_starts


def _unpack_runs(
    unique_runs: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last window start of each run, as offsets into the concatenated texts."""
    runs, run_offsets = flatten_lists(unique_runs)
    text_starts = offsets[offsets_to_row_indices(run_offsets)]
    return text_starts + (runs >> 32), text_starts + (runs & 0xFFFFFFFF)
