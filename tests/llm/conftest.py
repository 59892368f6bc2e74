"""Shared fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from knotwork.llm.queries import VOCABULARY_FILE, load_default_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    """Return the reference tokenizer from the ``tokenizers`` library for the default vocabulary."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
