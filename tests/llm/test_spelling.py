from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from refertrail.llm import spelling
from tests.llm.conftest import ODD


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(counts: dict[str, int], factor: int = 10):
    form, out = {}, []
    for w, n in counts.items():
        others = [(-m, v) for v, m in counts.items() if near(v, w)]
        best = min(others, default=(0, None))
        form[w] = (best[1], -best[0]) if -best[0] >= factor * n else (None, None)
        out.append((w, n, len(others)))
    def root(w):
        return root(form[w][0]) if form[w][0] else w
    return sorted((w, form[w][0], root(w), n, k, form[w][1]) for w, n, k in out)


@pytest.mark.parametrize("task_words", [20_000, 40])
def test_equal_to_comparing_all_words(spark, monkeypatch, task_words):
    monkeypatch.setattr(spelling, "TASK_WORDS", task_words)
    monkeypatch.setattr(spelling, "BOX_WORDS", 8)
    r = random.Random(11)
    counts = {}
    for _ in range(60):
        w = "".join(r.choice("abcdé") for _ in range(r.randrange(7, 10)))
        n = r.choice([2, 30, 400, 5000])
        for _ in range(12):
            counts[w] = n
            at = r.randrange(len(w))
            w, n = w[:at] + r.choice(["", "a", "ÿ", w[at] + "b"]) + w[at + 1:], max(1, n // r.choice([1, 9, 10, 11]))
    counts |= {"x" * 300: 2, "x" * 301: 20, "abcdefg": 7, "gfedcba": 70}
    got = spelling.group(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, got.collect())) == by_hand(counts)


def test_words_of_texts(docs_of):
    rows = [*ODD, (20, "Großvater, GROSSVATER; grossvater's Élégancełélégance 漢élégance÷", "de", "a")] * 2
    found = Counter()
    for _, text, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found.update(w for w in re.findall("[a-zÀ-ÿ]+", low) if len(w) >= 7)
    got = spelling.count_words(docs_of(rows)).collect()
    assert {x.word: x.n for x in got} == {w: n for w, n in found.items() if n >= 2}
    assert spelling.variants(docs_of([])).count() == 0
    assert spelling.variants(docs_of(ODD[:3])).count() == 0
