"""Document and tokenizer fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shelfcast.llm.tokenizing import SharedTokenizer
from tests.llm.corpora import DOCS


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that creates a repartitioned DataFrame from (doc_id, text) rows."""
    return lambda rows, partitions=3: frame(rows, DOCS).repartition(partitions)


@pytest.fixture(scope="session")
def byte_tokenizer(spark) -> SharedTokenizer:
    return SharedTokenizer.load(spark, BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer(spark) -> SharedTokenizer:
    return SharedTokenizer.load(spark, WORD_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(
    byte_tokenizer, word_tokenizer
) -> Callable[[SharedTokenizer, str | None], list[int]]:
    """Return a function that computes reference token IDs by encoding the full text with the tokenizers library."""
    by_version = {
        tok.version: Tokenizer.from_str(tok.definition.value)
        for tok in (byte_tokenizer, word_tokenizer)
    }
    return (
        lambda tokenizer, text: by_version[tokenizer.version]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
