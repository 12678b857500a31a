from __future__ import annotations

import numpy as np
import pytest

from refertrail.llm.vector_duplicates import Nearness, find, rotation

SCHEMA = "vec_id long, embedding array<float>, label int, id string, raw int"


def around(rng, centre, n, spread):
    return [centre + rng.normal(size=len(centre)) * spread / np.sqrt(len(centre)) for _ in range(n)]


@pytest.mark.parametrize("spreads", [(0.1, 0.1), (0.25, 0.3)])
def test_links_equal_comparing_all_pairs(spark, spreads):
    rng = np.random.default_rng(int(10 * spreads[0]))
    unit = lambda: (x := rng.normal(size=24)) / np.linalg.norm(x)
    vectors = [v for s in spreads for _ in range(3) for v in around(rng, unit(), 25, s)] + [unit() for _ in range(60)]
    vectors = [np.asarray(v * rng.uniform(0.1, 9), np.float32) for v in vectors]
    rows = [(int(i), v.tolist(), int(k % 7 == 0), "x", 0) for k, (i, v) in enumerate(zip(rng.permutation(len(vectors)) + 10, vectors, strict=True))]
    bad = [(1, None, 0, "x", 0), (2, [0.0] * 24, 0, "x", 0), (3, [float("nan")] * 24, 0, "x", 0), (4, [None] + [1.0] * 23, 0, "x", 0),
           (5, rows[0][1], None, "x", 0), (6, [], 0, "x", 0), (7, [1.0, 0.0], 0, "x", 0), (8, [2.0, 0.0], 0, "x", 0), (None, rows[0][1], 1, "x", 0)]
    got = find(spark.createDataFrame(rows + bad + rows[:2], SCHEMA)).collect()
    assert len(got) == len(rows) + len(bad) + 2
    x = np.array([v for _, v, *_ in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    ids = np.array([r[0] for r in rows])
    low = ids.copy()
    for _ in rows:
        low = np.array([low[row].min() for row in linked])
    want = {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), low, strict=True)}
    want |= {i: (0, i) for i in range(1, 7)} | {7: (1, 7), 8: (1, 7), None: (0, None)}
    for r in got:
        assert (r.n_links, r.component_id) == want[r.vec_id], r
        assert r.kept == (r.vec_id == r.component_id)


def test_estimates_are_unbiased_and_within_bounds():
    rng = np.random.default_rng(1)
    a = rng.normal(size=64)
    b = a + rng.normal(size=64) * 0.6
    a, b = a / np.linalg.norm(a), b / np.linalg.norm(b)
    guesses, inside = [], 0
    for seed in range(400):
        x, y = a @ rotation(64, seed), b @ rotation(64, seed)
        code = np.where(y > 0, 1, -1) / 8
        factor = y @ code
        guesses.append(x @ code / factor)
        inside += abs(guesses[-1] - a @ b) <= Nearness().sure * np.sqrt((1 - factor**2) / 63) / factor
    assert inside == 400 and abs(np.mean(guesses) - a @ b) < 0.01


def test_empty_table(spark):
    assert find(spark.createDataFrame([], SCHEMA)).count() == 0
