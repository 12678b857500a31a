"""Tables of documents with the odd rows that every operator must take."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, word string, label int"


@pytest.fixture()
def docs_of(spark):
    """Documents from (doc_id, text, lang, source) rows, with extra columns whose names operators use inside."""
    def make(rows):
        return spark.createDataFrame([(*r, None, "own", "own", 7) for r in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


#: Made up for the tests: nulls, no words, white space only, a long word, control characters, repeated rows.
ODD = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (4, "x" * 5000, "en", "a"),
    (None, "a row without an id", "en", "b"), (5, "tab\tand\x0bvertical\x1cunit space  two", "en", "b"),
    (6, "same row twice", "en", "a"), (6, "same row twice", "en", "a"), (7, "Äö ñ 漢字 don't <|endoftext|> 'S", "de", None),
]
