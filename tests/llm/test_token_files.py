from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from refertrail.llm import token_files
from refertrail.llm.token_files import EliasFano
from tests.llm.conftest import ODD


def test_any_boundary_is_found_alone():
    rng = np.random.default_rng(2)
    for values in ([], [0], [7], [0, 0, 0], np.cumsum(rng.integers(0, 900, 5000)), np.cumsum(rng.integers(0, 2, 5000)), [5, 10**12]):
        coded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.int64)).to_bytes())
        assert list(coded.values()) == list(values)
        assert [coded[i] for i in range(0, len(values), 7)] == list(values)[::7]
    lengths = rng.integers(1, 2000, 10_000)
    assert len(EliasFano.of(np.cumsum(lengths)).to_bytes()) < 10_000 * 13 / 8


def test_round_trip_in_order(spark, docs_of, tokenizer_dir, scratch_dir, monkeypatch):
    file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rows = ODD + [(1000 - i, f"Text number {i}. " * (i % 9), "en", "a") for i in range(300)] + [(-5, "below zero", None, None)]
    path = os.path.join(scratch_dir, "ids")
    token_files.write(docs_of(rows), path, file, end_id=2)
    got = sorted(token_files.read(spark, path).collect(), key=lambda x: x.start)
    tokenizer = Tokenizer.from_file(file)
    assert [x.doc_id for x in got] == sorted((i for i, *_ in rows), key=lambda i: (i is not None, i or 0))
    text, at = {i: t for i, t, *_ in rows}, 0
    for x in got:
        ids = tokenizer.encode(text[x.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (x.start, x.n_tokens, list(np.frombuffer(x.ids, "<u4"))) == (at, len(ids), ids)
        at += len(ids)


def test_empty_table(spark, docs_of, tokenizer_dir, scratch_dir):
    path = os.path.join(scratch_dir, "none")
    token_files.write(docs_of([]), path, os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=2)
    assert token_files.read(spark, path).count() == 0
