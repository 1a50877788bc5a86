from __future__ import annotations

import pytest
import tiktoken

from candlestore.llm.queries import BYTE_RANKS, BYTE_TOKENIZER, WORD_TOKENIZER
from candlestore.llm.tokenizing import (
    SPLIT_PATTERN,
    read_ranks,
    read_tokenizer,
    vocabulary_path,
)


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(vocabulary_path(BYTE_RANKS))


@pytest.fixture(scope="session")
def encoding(ranks):
    return tiktoken.Encoding(
        "tests", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def byte_tokenizer():
    return read_tokenizer(vocabulary_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer():
    return read_tokenizer(vocabulary_path(WORD_TOKENIZER))
