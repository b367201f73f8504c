"""Shared tokenizer path fixtures for the corpus tests."""

import pytest

from highground.llm.corpus import (
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="session")
def byte_path() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def word_path() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER_FILE)
