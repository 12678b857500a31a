from __future__ import annotations

import random
import re
from collections import Counter

from refertrail.llm.line_rules import LineLimits, judge, keep_good
from tests.llm.conftest import ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    w = WORD.findall(text or "")
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    repeated = {j for i, x in enumerate(windows) if often[x] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_base_counts_equal_a_plain_count(docs_of):
    r = random.Random(1)
    made = [(100 + i, "".join(r.choice(["a", "b", "c ", " ", "\n", "# ", "ß\t", "<d> "]) for _ in range(r.randrange(400))), "en", "a")
            for i in range(60)]
    rows = judge(docs_of(ODD + made)).collect()
    text = {i: t for i, t, *_ in ODD + made}
    assert len(rows) == len(ODD + made)
    for x in rows:
        n = plain_counts(text[x.doc_id])
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == n, x
        assert x.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (x.kept and x.base_failed)


def some_words(r, n):
    return " ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(n))


def test_shared_lines_reject_documents_without_other_text_but_not_copies(docs_of):
    r = random.Random(2)
    menu = [some_words(r, 60)]
    thin = [(i, "\n".join([*menu, some_words(r, 3)]), "en", "shop") for i in range(30)]
    elsewhere = [(100 + i, "\n".join([*menu, some_words(r, 3)]), "en", f"host{i}") for i in range(30)]
    rich = [(200 + i, "\n".join([menu[0], some_words(r, 60)]), "en", "shop") for i in range(30)]
    page = "\n".join(some_words(r, 20) for _ in range(5))
    copies = [(300 + i, page, "en", "shop") for i in range(40)]
    near = [(400 + i, page + "\n" + some_words(r, 2), "en", "shop") for i in range(40)]
    docs = docs_of(thin + elsewhere + rich + copies + near)
    limits = LineLimits(max_hosted=20)
    kept = {x.doc_id for x in judge(docs, limits).collect() if x.kept}
    assert kept == {i for i, *_ in elsewhere + rich + copies + near}
    good = keep_good(docs, limits)
    assert good.columns == docs.columns
    given = {i: t for i, t, *_ in thin + elsewhere + rich + copies + near}
    shared = {i for i, *_ in rich}
    assert {x.doc_id: x.text for x in good.collect()} == {
        i: given[i].removeprefix(menu[0] + "\n") if i in shared else given[i] for i in kept}


def test_only_the_shared_lines_leave_a_kept_text(docs_of):
    r = random.Random(4)
    own = [("  " + some_words(r, 40), some_words(r, 40) + " ") for _ in range(30)]
    rows = [(i, f"{a}\n\n \tSign In Here\n{b}\nsign in here\n", None, None) for i, (a, b) in enumerate(own)]
    docs = docs_of(rows + rows[:1])
    good = keep_good(docs)
    assert good.schema == docs.schema
    assert sorted((x.doc_id, x.text) for x in good.collect()) == sorted(
        (i, f"{a}\n\n{b}\n") for i, (a, b) in [*enumerate(own), (0, own[0])])


def test_pages_of_many_shared_lines_are_rejected_but_not_altered_copies(docs_of):
    r = random.Random(3)
    thin = []
    for host in range(12):
        shared = [some_words(r, 12) for _ in range(5 if host % 2 else 10)]
        thin += [(100 * host + i, "\n".join([*shared, some_words(r, 12)]), "en", f"thin{host}") for i in range(60)]
    page = [some_words(r, 20).split() for _ in range(10)]
    altered = []
    for i in range(100):
        lines = [list(x) for x in page]
        r.choice(lines)[r.randrange(20)] = some_words(r, 1)
        altered.append((5000 + i, "\n".join(map(" ".join, lines)), "en", "copied"))
    kept = {x.doc_id for x in judge(docs_of(thin + altered)).collect() if x.kept}
    assert kept == {i for i, *_ in altered}


def test_lines_are_counted_over_short_texts_too(docs_of):
    r = random.Random(5)
    shared = some_words(r, 40)
    long = [(i, "\n".join([shared, some_words(r, 12)]), "en", "a") for i in range(15)]
    stubs = [(100 + i, "\n".join([shared, some_words(r, 4)]), "en", "a") for i in range(200)]
    rows = judge(docs_of(long + stubs)).collect()
    assert {x.doc_id for x in rows if not x.base_failed} == set(range(15))
    assert not any(x.kept for x in rows)


def test_empty_table(docs_of):
    assert judge(docs_of([])).count() == 0
    assert keep_good(docs_of([])).count() == 0


def test_verdicts_equal_counting_the_documents_of_every_line(docs_of):
    """Where each document has lines of its own, a line is over the limit if more documents of its host hold it than are allowed."""
    r = random.Random(12)
    menu = [some_words(r, r.randrange(1, 30)) for _ in range(25)]
    rows = []
    for i in range(400):
        shared = r.sample(menu[:r.randrange(1, 25)], 1) + r.sample(menu, r.randrange(8))
        lines = [*{x.upper() if r.random() < 0.2 else f" {x}\t" for x in shared}, *(some_words(r, r.randrange(8, 40)) for _ in range(r.randrange(1, 3)))]
        r.shuffle(lines)
        rows.append((i, "\n".join(lines), "en", r.choice(["a", "a", "b"])))
    limits = LineLimits(max_hosted=15, min_words=5)
    plain = lambda line: line.strip(" \t").lower()
    held = Counter((host, x) for _, text, _, host in rows for x in {plain(x) for x in text.split("\n")})
    want = {}
    for i, text, _, host in rows:
        lines = text.split("\n")
        left = [x for x in lines if held[host, plain(x)] <= 15]
        want[i] = sum(map(len, left)) / sum(map(len, lines))
    assert 20 < sum(x < limits.min_left for x in want.values()) < 300
    for x in judge(docs_of(rows), limits).collect():
        if not x.base_failed:
            assert abs(x.left_share - want[x.doc_id]) < 1e-9 and x.kept == (want[x.doc_id] >= limits.min_left), x
