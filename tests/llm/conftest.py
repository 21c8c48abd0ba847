"""Shared fixtures for the text operator tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from galebook.llm.bpe import DEFAULT_VOCABULARY, BytePairCodec
from galebook.operators.joins import Lookup
from tests.llm.samples import DOCS, with_clashing_columns


@pytest.fixture(scope="session")
def documents(make) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for multi-partition ``(doc_id, text)`` DataFrames with extra columns to test name collisions."""
    return lambda rows: with_clashing_columns(make(DOCS, rows).repartition(3))


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    """Run a test with broadcast joins, then simulate a large corpus with shuffle joins and every key skewed."""
    if request.param == "shuffled":
        monkeypatch.setattr(
            Lookup.__init__,
            "__kwdefaults__",
            {"broadcast_bytes": 0, "rows_per_shard": 1},
        )


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
