from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refertrail.llm.mixing import cheapest_flow, mix, quotas, repeated
from tests.llm.conftest import ODD


def test_quotas_share_what_capped_sources_leave():
    got = quotas({"a": 10, "b": 100, "c": 890}, {"a": 5, "b": 2, "c": 1})
    assert got == {"a": 30.0, "b": 300.0, "c": 670.0}
    assert quotas({"a": 50, "b": 50}, {"a": 5, "b": 2}) == pytest.approx({"a": 500 / 7, "b": 200 / 7})


def test_flow_repeats_no_words_while_others_are_unused():
    # "both" may serve either source; only b's quota needs it.
    given = cheapest_flow({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 110})
    assert given == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    given = cheapest_flow({("a",): 10, ("b",): 100}, {"a": 30, "b": 55})
    assert given == {("a",): 30, ("b",): 55}
    assert cheapest_flow({("a",): 10}, {"a": 50}) == {("a",): 30}


def test_flow_is_the_cheapest_of_all():
    """Tries all amounts that patterns may give: as much as quotas take, at the least cost of second and third uses."""
    r = random.Random(9)
    for _ in range(60):
        sources = "abc"[:r.randint(1, 3)]
        patterns = {p: r.randint(0, 3) for p in {tuple(sorted(r.sample(sources, r.randint(1, len(sources))))) for _ in range(3)}}
        quota = {s: r.randint(0, 8) for s in sources}
        names = list(patterns)

        def fits(given):  # no set of patterns gives more than its sources take
            return all(sum(g for g, chosen in zip(given, some, strict=True) if chosen)
                       <= sum(quota[s] for s in {s for p, chosen in zip(names, some, strict=True) if chosen for s in p})
                       for some in itertools.product([0, 1], repeat=len(names)))

        def cost(given):
            return sum(max(0, g - patterns[p]) + max(0, g - 2 * patterns[p]) for p, g in zip(names, given, strict=True))

        ways = [g for g in itertools.product(*[range(3 * patterns[p] + 1) for p in names]) if fits(g)]
        got = cheapest_flow(patterns, quota)
        got = tuple(got[p] for p in names)
        assert got in ways and (-sum(got), cost(got)) == min((-sum(g), cost(g)) for g in ways)


def test_sources_meet_their_targets(docs_of):
    r = random.Random(5)
    rows = ODD + [(100 + i, "w " * r.randrange(300), "en", r.choice("ccccab")) for i in range(300)] + [(900, "w " * 50, "en", "a")] * 4
    docs = docs_of(rows)
    got = mix(docs, F.array("source"), columns=("doc_id", "source")).collect()
    assert len(got) == len(rows)
    size, taken = Counter(), Counter()
    texts = Counter((i, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, *_ in rows)
    assert Counter((x.doc_id, x.size) for x in got) == texts
    for x in got:
        assert 0 <= x.taken <= 3 * x.size
        size[x.source] += x.size
        taken[x.source] += x.taken
    names = sorted(size, key=lambda s: (s is None, s or ""))
    want = quotas(size, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    for x in got:
        assert x.target == pytest.approx(want[x.source]) and x.pattern_size == size[x.source]
    for s in names:
        assert abs(taken[s] - want[s]) <= 4
    assert sorted(map(str, mix(docs.repartition(7), F.array("source"), columns=("doc_id", "source")).collect())) == sorted(map(str, got))
    out = repeated(docs)
    assert out.columns == docs.columns
    whole, words = {(i, t) for i, t, *_ in rows}, Counter()
    for x in out.collect():
        assert (x.doc_id, x.text) in whole
        words[x.source] += len(re.findall(r"[^\x20\x09-\x0D]+", x.text))
    # One document of a source, and rows equal to it, may come once more or less.
    assert set(words) == {s for s in taken if taken[s]} and all(abs(words[s] - taken[s]) <= 4 * 150 for s in words)


def test_tables_without_words(docs_of):
    assert mix(docs_of([]), F.array("source")).count() == 0
    assert [x.taken for x in mix(docs_of(ODD[:3]), F.array("source")).collect()] == [0, 0, 0]
    assert repeated(docs_of(ODD[:3])).count() == 0
