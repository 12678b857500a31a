from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from refertrail.llm.language import Pieces, expected, by_length, fit, keep_identified, predict, word_logs
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")


def ids_from(pieces, text):
    """(end, id) of every piece that ``text`` starts with."""
    node = 0
    for n, b in enumerate(text, 1):
        node = pieces.step[node, b] if node < len(pieces.step) else -1
        if node < 0:
            return
        if pieces.piece[node] >= 0:
            yield n, pieces.piece[node]


def segmentations(pieces, text):
    if not text:
        yield []
    for n, i in ids_from(pieces, text):
        yield from ([i, *rest] for rest in segmentations(pieces, text[n:]))


def test_all_segmentations_count(ranks):
    pieces = Pieces(ranks)
    prob = np.random.default_rng(0).random((pieces.size, 2)) / 1000
    words = ["the", "über", "anderes", "q", "government", "information"]
    assert any(n > 6 for w in words for n, _ in ids_from(pieces, b" " + w.encode()))
    uses = np.zeros_like(prob)
    logs = word_logs(pieces, prob, pa.array(words))
    for w, log in zip(words, logs, strict=True):
        ways = list(segmentations(pieces, b" " + w.encode()))
        each = np.array([prob[way].prod(axis=0) for way in ways])
        assert np.allclose(log, np.log(each.sum(axis=0)))
        for way, share in zip(ways, each / each.sum(axis=0), strict=True):
            np.add.at(uses, way, share)
    got = sum(expected(pieces, prob, words, lengths, np.ones((len(rows), 2))) for rows, words, lengths in by_length(pa.array(words)))
    assert np.allclose(got, uses)


def test_long_words_are_scored_whole(ranks):
    pieces = Pieces(ranks)
    prob = np.random.default_rng(1).random((pieces.size, 1)) / 1000
    words = ["x" * 700, "Donaudampfschifffahrtsgesellschaftskapitän" * 9, "漢字" * 50, "information" * 3]
    for w, log in zip(words, word_logs(pieces, prob, pa.array(words)), strict=True):
        text = b" " + w.encode()
        total = np.full(len(text) + 1, -np.inf)
        total[0] = 0
        for at in range(len(text)):
            for n, i in ids_from(pieces, text[at:at + pieces.longest]):
                total[at + n] = np.logaddexp(total[at + n], total[at] + np.log(prob[i, 0]))
        assert np.isclose(log[0], total[-1])
    # Each way to cut a word uses all its bytes, however long it is.
    for rows, long, lengths in by_length(pa.array(["x" * 700])):
        uses = expected(pieces, prob, long, lengths, np.ones((1, 1)))[:, 0]
        runs = [(n, i) for n, i in ids_from(pieces, b"x" * pieces.longest)] + [(n, i) for n, i in ids_from(pieces, b" " + b"x" * pieces.longest)]
        assert np.isclose(sum(n * uses[i] for n, i in dict((i, (n, i)) for n, i in runs).values()), 701)


#: Syllables of two made-up languages.
TONGUES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ver", "ö"]}


def text(r, lang, n=12):
    return " ".join("".join(r.choices(TONGUES[lang], k=r.randint(1, 4))) for _ in range(n))


def test_held_out_texts_and_odd_rows(docs_of, ranks):
    r = random.Random(3)
    learn = [(i, text(r, x), x, None) for i, x in enumerate(["aa", "bb"] * 40)]
    model = fit(docs_of(learn + ODD[:1] + [(999, "no label", None, None)]), ranks)
    assert model.languages == ["aa", "bb"] and np.allclose(model.prob.sum(axis=0), 1)
    new = [(i, text(r, x), None, x) for i, x in enumerate(["aa", "bb"] * 20)]
    for row in predict(docs_of(new), model, ("doc_id", "source")).collect():
        assert row.lang_pred == row.source and 0.9 < row.score <= 1
    odd = predict(docs_of(ODD), model).collect()
    assert len(odd) == len(ODD)
    assert {x.doc_id for x in odd if x.lang_pred == "und"} == {1, 2, 3}
    kept = keep_identified(docs_of(new + ODD), model)
    assert kept.columns == docs_of([]).columns
    assert {x.doc_id for x in kept.collect()} >= {i for i, *_ in new}


def test_nothing_to_learn_from(docs_of, ranks):
    model = fit(docs_of([]), ranks)
    assert {x.lang_pred for x in predict(docs_of(ODD), model).collect()} == {"und"}
    assert predict(docs_of([]), model).count() == 0
