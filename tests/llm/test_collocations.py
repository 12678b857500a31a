from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from refertrail.llm.collocations import mine
from tests.llm.conftest import ODD


def by_hand(rows, least, top, covered=50):
    f, words = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for k in (1, 2, 3):
                f[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            if len(p) == 3:
                for q in (p[:2], p[1:]):
                    inside[q] = max(inside[q], a)
        scored = []
        for p, a in found.items():
            if 100 * inside[p] >= covered * a:
                continue
            cuts = [(1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            s, k = min(cuts)
            scored.append((-s, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("budget", [2_000_000, 300])
def test_equal_to_counting_all_phrases(docs_of, budget):
    r = random.Random(3)
    names = ["of", "The", "sea", "éa", "x\x1cy", "b", "rare", "lamp", "of"]
    rows = ODD + [(100 + i, "".join(r.choice(names) + r.choice([" ", "  ", "\t", " ", ". ", ",", "\n"]) for _ in range(r.randrange(40))),
                   r.choice(["en", "en", "de", None]), "a") for i in range(200)]
    want = by_hand(rows, 3, 25)
    assert len(want) == 75
    got = mine(docs_of(rows).repartition(3), least=3, top=25, budget=budget)
    assert sorted(map(tuple, got.collect())) == want


def test_tables_without_phrases(docs_of):
    assert mine(docs_of([])).count() == 0
    assert mine(docs_of(ODD[:4])).count() == 0
