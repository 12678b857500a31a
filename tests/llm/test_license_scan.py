from __future__ import annotations

import random

from refertrail.llm.license_scan import NOTICES, find, known_notices
from tests.llm.conftest import ODD


def words(r, n):
    return ["".join(r.choices("abcdefg", k=4)) for _ in range(n)]


def test_notices_are_found_where_they_stand(docs_of):
    r = random.Random(7)
    long = " ".join(words(r, 90))
    notices = NOTICES | {"own": long}
    rows, want = list(ODD), set()
    for i in range(400):
        name = r.choice(list(notices))
        before, after = words(r, r.randrange(80)), words(r, r.randrange(80))
        notice = notices[name].split()
        rows.append((100 + i, " ".join(before + [notice[0].upper(), *notice[1:-1], notice[-1] + "."] + after), "en", "a"))
        want.add((100 + i, name, len(before), len(before) + len(notice), 1.0))
    assert {tuple(x) for x in find(docs_of(rows), notices).collect()} == want
    some = long.split()
    altered = docs_of([(1, " ".join(some[:80] + words(r, 40)), "en", "a"), (2, " ".join(some[:50] + words(r, 90)), "en", "a")])
    assert [(x.doc_id, x.license) for x in find(altered, notices).collect()] == [(1, "own")]


def test_damaged_notices_equal_looking_everywhere(docs_of):
    """A notice counts where 80 % of its runs of five words are left, which all places of each text are tried for."""
    r = random.Random(9)
    notice = words(r, 60)
    runs = lambda w: {tuple(w[i:i + 5]) for i in range(len(w) - 4)}
    rows, want = [], set()
    for i in range(300):
        damaged = [w if r.random() > 0.03 else r.choice(["", "zz", w + "q"]) for w in notice]
        text = words(r, r.randrange(90)) + [w for w in damaged if w] + words(r, r.randrange(90))
        rows.append((i, " ".join(text), "en", "a"))
        if max(len(runs(text[at:at + 70]) & runs(notice)) for at in range(len(text))) >= 0.8 * len(runs(notice)):
            want.add(i)
    assert 50 < len(want) < 250
    assert {x.doc_id for x in find(docs_of(rows), {"own": " ".join(notice)}).collect()} == want


def test_whole_texts_and_headers_are_found_once_under_their_own_license(docs_of):
    r = random.Random(8)
    rows, want = [], set()
    for name, texts in known_notices().items():
        for text in texts:
            before, notice = words(r, r.randrange(200)), text.split()
            rows.append((len(rows), " ".join(before + notice + words(r, 50)), "en", "a"))
            want.add((len(want), name, len(before), len(before) + len(notice), 1.0))
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0-only", "GPL-3.0-or-later", "MPL-2.0", "CC0-1.0"} <= {x[1] for x in want}
    assert {tuple(x) for x in find(docs_of(rows)).collect()} == want


def test_neighbouring_licenses_are_both_found(docs_of):
    known = known_notices()
    both = docs_of([(1, known["MIT"][-1] + "\n" + known["BSD-3-Clause"][-1], "en", "a")])
    assert {x.license for x in find(both).collect()} == {"MIT", "BSD-3-Clause"}


def test_empty_table(docs_of):
    assert find(docs_of([])).count() == 0
