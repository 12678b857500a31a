"""Events and turns here are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from refertrail.llm import chat

EVENT = "conv_id long, seq long, position long, role string, kind string, text string, word string"


def folded(events):
    """Final messages of one conversation, by going through its events in order."""
    state: dict[int, str] = {}
    roles: dict[int, str] = {}
    for _, position, role, kind, text in sorted(events, key=lambda e: e[0]):
        if kind in ("edit", "regenerate"):
            state = {p: m for p, m in state.items() if p < position} | {position: ""}
            roles = {p: name for p, name in roles.items() if p <= position}
        if role is not None:
            roles[position] = role
        state[position] = state.get(position, "") + ("" if kind == "regenerate" else text or "")
    return [(p, roles.get(p, ""), state[p]) for p in sorted(state)]


def test_equal_to_folding_in_order(spark):
    r = random.Random(8)
    rows, want = [], {}
    for conv in range(40):
        events = [(seq, r.randrange(5), r.choice(["user", "assistant", None]), r.choice(["delta", "delta", "delta", "edit", "regenerate"]), r.choice(["a", "b ", "", None, "c"]))
                  for seq in range(r.randrange(1, 25))]
        want[conv] = folded(events)
        rows += [(conv, *e, "own") for e in events for _ in range(r.choice([1, 1, 2]))]
    rows += [(None, 1, 1, "user", "delta", "lost", None), (1, None, 1, "user", "delta", "lost", None), (1, 99, None, "user", "delta", "lost", None)]
    got: dict = {}
    for x in chat.messages(spark.createDataFrame(rows, EVENT).repartition(5)).collect():
        got.setdefault(x.conv_id, []).append((x.position, x.role, x.text))
    assert {c: sorted(m) for c, m in got.items()} == want


def test_control_strings_come_back(spark):
    t = chat.Template()
    parts = [t.start, t.middle, t.end, *t.others, "\\", "<", "[", "s>", "\n", "é$1", "|im_end|>", "<\\s>", "<\\\\/s>"]
    texts = ["".join(p) for k in (1, 2, 3) for p in itertools.product(parts, repeat=k)] + ["", None]
    final = spark.createDataFrame([(i, p, role, x) for i, x in enumerate(texts) for p, role in ((1, x), (2, "assistant"), (3, "user"))],
                                  "conv_id long, position long, role string, text string")
    out = chat.render(final).withColumn("formatted", chat.formatted("segments"))
    got = out.select("conv_id", "formatted", chat.turns(F.col("formatted")).alias("turns"), chat.learned_texts(F.col("segments")).alias("learned")).collect()
    assert len(got) == len(texts)
    for x in got:
        text = texts[x.conv_id] or ""
        assert [tuple(y) for y in x.turns] == [(text, text), ("assistant", text), ("user", text)]
        assert x.learned == ([text, text] if text == "assistant" else [text])
        assert x.formatted.count(t.start) == x.formatted.count(t.middle) == x.formatted.count(t.end) == 3
        assert not any(c in x.formatted for c in t.others)


def test_empty_log_and_unfit_template(spark):
    assert chat.render(chat.messages(spark.createDataFrame([], EVENT))).count() == 0
    with pytest.raises(ValueError):
        chat.Template(start="<<x")
