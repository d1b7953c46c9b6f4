"""Fixtures that load the public tokenizer vocabularies once per test session."""

import os

import pytest

from apron.llm.vocabularies import load_default_pieces, load_default_ranks


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def ranks(tokenizer_dir):
    return load_default_ranks(tokenizer_dir)


@pytest.fixture(scope="session")
def pieces(tokenizer_dir):
    return load_default_pieces(tokenizer_dir)
