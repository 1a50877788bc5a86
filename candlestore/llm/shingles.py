"""Sets of hashed word shingles."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from candlestore.llm.arrays import (
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in a ragged array.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A non-blank text with fewer than `shingle_size`
    words produces a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    dict_encoded = word_lists.flatten().dictionary_encode()
    vocabulary = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_ids = dict_encoded.indices.to_numpy()
    is_word = (pc.binary_length(dict_encoded.dictionary).to_numpy() > 0)[word_ids]
    row_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    word_counts = np.bincount(row_indices, minlength=len(texts))

    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded_hashes = np.zeros(len(row_indices) + shingle_size * len(texts), np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded_hashes[np.arange(len(row_indices)) + shingle_size * row_indices] = (
        word_hashes[word_ids[is_word]]
    )
    hashes = padded_hashes
    for position in range(1, shingle_size):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + padded_hashes[position:]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    hashes = mix_hashes(
        hashes[
            concat_ranges(
                lengths_to_offsets(word_counts + shingle_size)[:-1], shingle_counts
            )
        ]
    ).view(np.int64)

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
