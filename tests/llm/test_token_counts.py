from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from refertrail.llm import token_counts
from tests.llm.conftest import ODD

PARTS = ["the", " ", "  ", "\n", "\t", "Größe", "don't", " 's", "12345", "漢字", "!!!", " ", "\x1c", "ing", "é", "😀", "<|endoftext|>", "x" * 70, "<", "\r\n"]


@pytest.mark.parametrize("most_states", [500_000, 50])
def test_counts_equal_the_library(docs_of, tokenizer_dir, monkeypatch, most_states):
    r = random.Random(8)
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = ODD + [(100 + i, "".join(r.choices(PARTS, k=r.randrange(60))), "en", "a") for i in range(500)]
    tokenizer, text = Tokenizer.from_file(file), {i: t or "" for i, t, *_ in rows}
    want = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in text.items()}
    got = token_counts.count_tokens(docs_of(rows), file, limit=40).collect()
    assert len(got) == len(rows)
    for x in got:
        assert (x.n_tokens, x.n_bytes) == (want[x.doc_id], len(text[x.doc_id].encode())), repr(text[x.doc_id])
        assert x.over_limit == (x.n_tokens > 40)
    monkeypatch.setattr(token_counts, "MOST_STATES", most_states)
    small = token_counts.Transducer(file)
    for at in range(0, 500, 100):  # the table starts anew in between
        some = list(text)[at:at + 100]
        assert list(token_counts.count_texts(small, pa.array([text[i] for i in some]))) == [want[i] for i in some]


def test_long_runs_take_no_longer_than_letters(tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer, transducer = Tokenizer.from_file(file), token_counts.Transducer(file)
    n = 1_000_000
    texts = [c * (n // len(c)) for c in ("x", "-", "=_", "ab", "-" * 37 + "=")] + ["".join(random.Random(1).choices("-=_.", k=n // 10))]
    seconds = []
    for text in texts:
        begun = time.perf_counter()
        assert list(token_counts.count_texts(transducer, pa.array([text]))) == [len(tokenizer.encode(text, add_special_tokens=False).ids)]
        seconds.append(time.perf_counter() - begun)
    assert max(seconds) < 20, seconds


def test_empty_table(docs_of, tokenizer_dir):
    assert token_counts.count_tokens(docs_of([]), os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0
