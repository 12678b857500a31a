from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from refertrail.llm.quality_model import N_STATISTICS, Fitting, fit, fourier, isotonic, score_documents, statistics
from tests.llm.conftest import ODD


def test_features_approximate_the_kernel():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 5))
    z = fourier(x, Fitting(features=60_000))[:, :60_000]
    distance = ((x[:, None] - x) ** 2).sum(axis=2)
    assert np.abs(z @ z.T - np.exp(-distance / 32)).max() < 0.03


def test_shares_never_fall():
    at, share = isotonic(np.arange(6.0), np.array([4, 4, 0, 4, 4, 4.0]), np.array([0, 3, 0, 1, 4, 4.0]))
    assert list(at) == [0.0, 2.0, 4.5] and (np.diff(share) > 0).all()


def test_shares_equal_the_best_rising_fit():
    rng = np.random.default_rng(4)
    for _ in range(50):
        count = rng.integers(1, 9, 12).astype(float)
        good = np.floor(rng.random(12) * (count + 1))
        at, share = isotonic(np.arange(12.0), count, good)
        mean = lambda i, j: good[i:j + 1].sum() / count[i:j + 1].sum()
        best = [max(min(mean(i, j) for j in range(k, 12)) for i in range(k + 1)) for k in range(12)]
        pools = [np.flatnonzero(np.isclose(best, b)) for b in sorted(set(np.round(best, 9)))]
        assert np.allclose(at, [np.average(p, weights=count[p]) for p in pools])
        assert np.allclose(share, [(good[p].sum() + 0.5) / (count[p].sum() + 1) for p in pools])


def test_fit_solves_ridge_regression_over_all_rows(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, N_STATISTICS)) * 3 + 1
    y = (x[:, 0] + rng.normal(size=400) > 1).astype(int)
    rows = spark.createDataFrame([(v.tolist(), int(q), i % 4) for i, (v, q) in enumerate(zip(x, y, strict=True))], "x array<double>, label int, fold int")
    f = Fitting(features=32)
    model = fit(rows.repartition(5), f)
    z = fourier(np.clip((x - x.mean(axis=0)) / x.std(axis=0), -6, 6), f)
    # Ridge regression as least squares with one more row for each weight.
    size = z.shape[1]
    want = np.linalg.lstsq(np.vstack([z, np.sqrt(f.ridge * 0.1) * np.eye(size)]), np.append(y, np.zeros(size)), rcond=None)[0]
    assert np.allclose(model.weights, want, atol=1e-6)


def text(r, good):
    words = ["".join(r.choices("etaoinshr", k=r.randint(2, 8))) for _ in range(r.randint(20, 120))]
    if good:
        return " ".join(words) + "."
    return r.choice([" ".join(w + "###" for w in words), " ".join(w for w in words[:9] for _ in range(9)), "!! ".join(words).upper()])


def test_held_out_documents_and_odd_rows(spark, docs_of):
    r = random.Random(6)
    quality = {i: int(r.random() < 0.7) for i in range(100, 700)}
    docs = docs_of(ODD + [(i, text(r, q), None, None) for i, q in quality.items()])
    labels = spark.createDataFrame([(i, q) for i, q in quality.items()] + [(1, None), (None, 1), (5000, 0)], "doc_id long, quality int")
    got = score_documents(docs, labels, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(ODD) + 600 and all(0 <= x.score <= 1 for x in got)
    held = [(x.score >= 0.3) == quality[x.doc_id] for x in got if x.doc_id in quality and not x.learned_from]
    assert len(held) > 150 and np.mean(held) > 0.95
    nothing = score_documents(docs, labels.limit(0), F.lit(True)).collect()
    assert {x.score for x in nothing} == {0.5}
    assert score_documents(docs_of([]), labels, F.lit(True)).count() == 0


def test_statistics_of_empty_and_single_words():
    import pyarrow as pa
    x = statistics(pa.array(["", "a", "\n", "a a a\na a a"]))
    assert x.shape == (4, N_STATISTICS) and np.isfinite(x).all()
