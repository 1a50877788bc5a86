"""Load vocabulary files and tokenize text columns with the `tokenizers` library."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candlestore.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from candlestore.llm.steps import text_udf

# Pre-tokenization regex used to train the byte-level rank files of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum entry count and word length for each Python worker's token cache (about 40 MB).
REMEMBERED_WORDS = 1_000_000
REMEMBERED_BYTES = 32
_MEMORY = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
# Bytes of text encoded per batch. Larger batches have a higher proportion of duplicate words.
ENCODED_BYTES = 2**22
_WORDS_PER_CALL = 256
# Fall back to whole-text encoding if splitting this string into words changes its token ids.
_PROBE = "It's  one of the\n\n tests,\tnai\u0308ve \u00a0 ΟΔΟΣ 12 345.\nNew York ... 中文 x \n"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken rank file into a mapping from token bytes to token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled that treats special tokens in the input as plain text."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_words_cached(
    words: pa.Array, cache: dict, encode: Callable[[list[str]], Iterable[bytes]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's token ids as a ragged array, using a bounded cache. `encode` returns packed ids for misses."""
    dict_encoded = words.dictionary_encode()
    cache_table = cache.get("words", _MEMORY.empty_table())
    distinct_words = dict_encoded.dictionary.cast(pa.string())
    match_indices = pc.index_in(cache_table["word"], distinct_words)
    cached_ids = cache_table["ids"].filter(match_indices.is_valid())
    take_indices = np.full(len(distinct_words), -1)
    take_indices[match_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))

    cache_misses = distinct_words.filter(take_indices < 0)
    new_ids = pa.array(
        list(encode(cache_misses.to_numpy(zero_copy_only=False).tolist())),
        pa.large_binary(),
    )
    take_indices[take_indices < 0] = len(cached_ids) + np.arange(len(cache_misses))
    new_entries = pa.table([cache_misses, new_ids], schema=_MEMORY)
    new_entries = new_entries.filter(
        pc.less_equal(pc.binary_length(cache_misses), REMEMBERED_BYTES)
    )
    # Frequent words tend to be cached early, so evict the newest entries first.
    retained = (
        cache_table
        if len(cache_table) <= REMEMBERED_WORDS
        else cache_table[: REMEMBERED_WORDS * 3 // 4]
    )
    cache["words"] = pa.concat_tables(
        [
            (
                retained.combine_chunks()
                if retained["word"].num_chunks > 256
                else retained
            ),
            new_entries,
        ]
    )

    data, offsets = flatten_bytes(
        pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            take_indices[dict_encoded.indices.to_numpy()]
        )
    )
    return data.view(np.int32), offsets // 4


def token_ids(
    spark: SparkSession, text: Column, tokenizer: Tokenizer, end_id: int
) -> Column:
    """Tokenize each full text without adding special tokens, then append `end_id`. Null text is treated as empty."""
    return text_udf(
        make_encoder(spark, tokenizer, end_id), "array<int>", ENCODED_BYTES
    )(text)


def make_encoder(
    spark: SparkSession, tokenizer: Tokenizer, end_id: int
) -> Callable[[pa.Array], pa.Array]:
    """Return a function equivalent to `token_ids` for use on Arrow arrays within a task.

    Words repeat far more often than texts, so each worker caches token ids per word. This is exact for tokenizers
    whose tokens never cross word boundaries; others fall back to whole-text encoding.
    """
    probe = pa.array([_PROBE])
    sizes = token_sizes(tokenizer)
    by_word = encode_batch(probe, tokenizer, {}, True, end_id) == encode_batch(
        probe, tokenizer, {}, False, end_id
    )
    # Workers reuse broadcast values, so the word cache persists across tasks.
    broadcast_args = spark.sparkContext.broadcast(
        (tokenizer, {}, by_word, end_id, sizes)
    )
    return lambda texts: encode_batch(texts, *broadcast_args.value)


def token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless the tokenizer is byte-level and lossless."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    if not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes if set(ByteLevel.alphabet()) <= vocabulary.keys() else None


def encode_batch(
    texts: pa.Array,
    tokenizer: Tokenizer,
    cache: dict,
    by_word: bool,
    end_id: int,
    sizes: np.ndarray | None = None,
) -> pa.Array:
    # This setting is lost when the tokenizer is pickled.
    tokenizer.encode_special_tokens = True
    data, offsets = flatten_bytes(texts)
    is_boundary = _word_starts(data) if by_word else np.zeros(len(data) + 1, dtype=bool)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    if by_word and sizes is not None:
        encode = partial(_encode_joined, tokenizer=tokenizer, sizes=sizes)
    else:
        encode = partial(
            _encode_pretokenized,
            tokenizer=tokenizer,
            per_call=_WORDS_PER_CALL if by_word else 1,
        )
    ids, word_offsets = encode_words_cached(
        to_binary_array(data, boundaries), cache, encode
    )
    token_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
    return to_list_array(
        np.insert(ids, token_offsets[1:], end_id),
        token_offsets + np.arange(len(token_offsets)),
    )


def _encode_pretokenized(
    words: list[str], tokenizer: Tokenizer, per_call: int
) -> Iterator[bytes]:
    for chunk in batched(words, per_call):
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        yield from _pack_ids(
            np.array(encoding.ids),
            np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1)),
        )


def _encode_joined(
    words: list[str], tokenizer: Tokenizer, sizes: np.ndarray
) -> list[bytes]:
    """Encode concatenated runs of words, then split the token ids back into words by byte length.

    Words are only concatenated where that preserves their boundaries. This costs half as much as pretokenized encoding.
    """
    data, offsets = flatten_bytes(pa.array(words, pa.string()))
    continues_run = _word_starts(data)[offsets]
    continues_run[::_WORDS_PER_CALL] = False
    runs = to_binary_array(data, offsets[~continues_run]).cast(pa.string()).to_pylist()
    encodings = (
        tokenizer.encode_batch_fast([run], add_special_tokens=False)[0] for run in runs
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    return _pack_ids(ids, np.searchsorted(lengths_to_offsets(sizes[ids]), offsets))


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    buffer = ids.astype(np.int32).tobytes()
    return [buffer[start:end] for start, end in pairwise((4 * offsets).tolist())]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte positions where a word starts.

    Marks spaces and newlines after a visible character, spaces before one, and periods and commas after a lowercase
    letter.
    """
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    # In UTF-8, C3 is the lead byte of the letters ß to ÿ and the sign ÷. Non-ASCII whitespace starts with C2, E1, E2 or E3.
    prev_is_latin = (
        (np.roll(prev_byte, 1) == 0xC3)
        & (prev_byte >= 0x9F)
        & (prev_byte <= 0xBF)
        & (prev_byte != 0xB7)
    )
    prev_is_lowercase = prev_is_latin | (
        (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    )
    prev_is_visible = prev_is_latin | ((prev_byte > 0x20) & (prev_byte < 0x7F))
    next_is_visible = (
        (next_byte > 0x20)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    is_start = np.zeros(len(data) + 1, dtype=bool)
    is_start[1:-2] = ((curr_byte == 0x20) & (prev_is_visible | next_is_visible)) | (
        (curr_byte == 0x0A) & prev_is_visible
    )
    is_start[1:-2] |= (
        (curr_byte == ord(".")) | (curr_byte == ord(","))
    ) & prev_is_lowercase
    return is_start
