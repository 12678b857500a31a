from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from refertrail.llm.packing import first_fit_decreasing, pack, sequences
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_tree_finds_the_first_bin_with_room():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 300):
        lengths = rng.integers(1, 101, n)
        bins, offsets = first_fit_decreasing(lengths, 100)
        room: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            b = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
            if b == len(room):
                room.append(100)
            assert (bins[i], offsets[i]) == (b, 100 - room[b])
            room[b] -= lengths[i]


def test_every_id_lies_in_one_sequence(docs_of, vocabulary):
    r = random.Random(4)
    rows = ODD + [(100 + i, " ".join(r.choices(["The", "don't", "Größe", "x1", "~~", "ⅷ", "á"], k=r.randrange(200))), "en", "a") for i in range(80)]
    packed = pack(docs_of(rows), vocabulary, capacity=64, group=40, with_ids=True)
    got = packed.collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    want = defaultdict(list)
    for i, t, *_ in rows:
        want[i].append(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])
    whole = defaultdict(list)
    for x in sorted(got, key=lambda x: (x.doc_id or -1, x.start)):
        whole[x.doc_id].append(x)
        assert x.ids_crc32 == zlib.crc32(x.ids) and x.length * 4 == len(x.ids)
    for i, texts in want.items():
        assert sorted(np.concatenate([np.frombuffer(x.ids, "<u4") for x in whole[i]])) == sorted(sum(texts, []))
        if len(texts) == 1:
            assert list(np.frombuffer(b"".join(x.ids for x in whole[i]), "<u4")) == texts[0]
            assert {x.doc_tokens for x in whole[i]} == {len(texts[0])}
    by_sequence = defaultdict(list)
    for x in got:
        by_sequence[x.sequence_id].append(x)
    for parts in by_sequence.values():
        at = 0
        for x in sorted(parts, key=lambda x: x.offset):
            assert x.offset == at
            at += x.length
        assert at <= 64
    assert sum(x.length for x in got) > 0.93 * 64 * len(by_sequence)
    for s in sequences(packed).collect():
        assert s.ids == b"".join(x.ids for x in sorted(by_sequence[s.sequence_id], key=lambda x: x.offset))


def test_empty_table(docs_of, vocabulary):
    assert pack(docs_of([]), vocabulary).count() == 0
