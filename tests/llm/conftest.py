"""Fixture that loads the public BPE rank file for the tokenizer tests."""

import os

import pytest

from rollcall.llm.tokens import load_vocabulary
from rollcall.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder with rank files")
    return load_vocabulary()
