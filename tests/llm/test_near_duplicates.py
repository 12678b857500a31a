from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from refertrail.llm.components import components
from refertrail.llm.near_duplicates import Likeness, find, keep_first
from tests.llm.conftest import ODD


def plain_set(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def plain_components(rows, n):
    sets = [(i, plain_set(t, n)) for i, t, *_ in rows if i is not None]
    low = {i: i for i, _ in sets}

    def top(i):
        while low[i] != i:
            i = low[i]
        return i
    for (i, x), (j, y) in combinations(sets, 2):
        if x and y and 100 * len(x & y) >= 80 * len(x | y):
            a, b = sorted((top(i), top(j)))
            low[b] = a
    return {i: top(i) for i in low}


def altered(r, words, share):
    return " ".join(r.choice("uvwxyz") * 4 if r.random() < share else w for w in words)


@pytest.mark.parametrize("words", [2, 5])
@pytest.mark.parametrize("block, block_shingles", [(3, 300), (2000, 250_000)])
def test_components_equal_comparing_all_pairs(docs_of, words, block, block_shingles):
    r = random.Random(words)
    vocabulary = ["".join(r.choices("abcdefgh", k=4)) for _ in range(300)]
    rows, i = list(ODD), 1000
    for size, share in [(25, 0.02), (25, 0.05), (10, 0.1), (6, 0.0), (2, 0.01)]:
        base = r.choices(vocabulary, k=120)
        for _ in range(size):
            rows.append((i := i - 1, altered(r, base, share), "en", "a"))
    passage = r.choices(vocabulary, k=60)  # shared, but not enough to link
    rows += [(2000 + k, " ".join(passage + r.choices(vocabulary, k=70)), "en", "a") for k in range(40)]
    rows += [(3000 + k, " ".join(r.choices(vocabulary[:3], k=r.randrange(4))), "en", "a") for k in range(40)]
    want = plain_components(rows, words)
    got = find(docs_of(rows), Likeness(words=words, block=block, block_shingles=block_shingles)).collect()
    assert len(got) == len(rows)
    text = {i: t for i, t, *_ in rows}
    for x in got:
        if x.doc_id is None:
            assert x.component_id is None and x.kept
        else:
            assert x.component_id == want[x.doc_id] and x.kept == (x.doc_id == want[x.doc_id])
            assert x.n_shingles == len(plain_set(text[x.doc_id], words))


def test_one_row_of_each_group_stays(docs_of):
    docs = docs_of(ODD + [(50, "same row twice", "en", "a")])
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(str(x.doc_id) for x in kept.collect()) == ["1", "2", "3", "4", "5", "6", "7", "None"]
    assert keep_first(docs_of([])).count() == 0


def test_different_texts_of_one_id_stay(docs_of):
    texts = ["one text about rivers and lakes", "something else on trains", "", None]
    rows = [(5, t, "en", "a") for t in texts]
    linked = [(9, texts[0], "en", "a"), (3, texts[1], "en", "a")]
    kept = keep_first(docs_of(rows + rows + linked)).collect()
    assert sorted((x.doc_id, str(x.text)) for x in kept) == [(3, texts[1]), (5, ""), (5, "None"), (5, texts[0])]


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(200, 200 + i) for i in range(1, 30)]
    got = {x.id: x.component_id for x in components(spark.createDataFrame(path + star + [(7, 7)], "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{200 + i: 200 for i in range(30)}}
