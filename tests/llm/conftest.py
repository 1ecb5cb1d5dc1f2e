import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of the tokenizer files (environment variable TOKENIZER_DIR)."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder)


@pytest.fixture()
def documents(spark):
    """A table of documents from (id, text) pairs, with columns whose names operators use inside."""

    def make(rows):
        rows = [(i, t, "x", 1, None) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, n int, size string")

    return make


#: Rows made up for the tests: null and empty texts, blanks only, ties, repeats, long and many-byte texts.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "one  two "), (6, "onetwo"), (7, "é日本 𝄞 it's  'll <|endoftext|> x"), (8, "a" * 3000), (9, "word " * 900)]


@pytest.fixture()
def odd(documents):
    return documents(ODD)
