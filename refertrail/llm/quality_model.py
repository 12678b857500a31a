"""A quality score learned from labelled documents.

A document becomes some twenty statistics of its whole text. Random Fourier features of
them approximate a Gaussian kernel, so a linear fit is a kernel fit. Each partition
sums its part of the normal equations of ridge regression; the sums, whose size
depends on the number of features alone, are added up in a tree. Isotonic regression turns scores
of rows that a model has not seen into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from refertrail.llm.staging import cut
from refertrail.llm.words import slices, split

#: Characters whose share of a text is a statistic, by class.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.?]", "comma": r"[,;:]", "symbol": r"[#*$%&|<>{}\[\]\\/=+~^_@]", "shout": "!"}
N_STATISTICS = 18


@dataclass(frozen=True)
class Fitting:
    """``folds`` models, each without one part of the rows, give the scores for calibration."""

    features: int = 192
    width: float = 4.0
    ridge: float = 1.0
    folds: int = 4
    bins: int = 400
    seed: int = 5


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    score: np.ndarray  # calibration: raw scores and the probabilities at them
    share: np.ndarray
    fitting: Fitting


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeats(codes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For each owner, how many of its codes had occurred before."""
    pairs = np.sort(owner * (int(codes.max(initial=0)) + 1) + codes)
    again = pairs[1:][pairs[1:] == pairs[:-1]]
    return np.bincount(again // (int(codes.max(initial=0)) + 1), minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row for each text. A text without words has zeros but for its length."""
    n = len(texts)
    w = split(texts)
    words, chars = w.counts, pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    size = pc.utf8_length(w.distinct).to_numpy(zero_copy_only=False).astype(np.float64)
    some, some_chars = np.maximum(words, 1), np.maximum(chars, 1)
    owner = np.repeat(np.arange(n), words)
    out = [np.log1p(words), np.log1p(chars)]
    length = per_text(size[w.codes], w.bounds) / some
    out += [length, np.sqrt(np.maximum(per_text(size[w.codes] ** 2, w.bounds) / some - length**2, 0))]
    for pattern in CLASSES.values():  # counted once for each distinct word
        count = pc.count_substring_regex(w.distinct, pattern).to_numpy(zero_copy_only=False)
        out.append(np.sqrt(per_text(count[w.codes], w.bounds) / some_chars))
    bare = pc.invert(pc.match_substring_regex(w.distinct, r"\p{L}")).to_numpy(zero_copy_only=False)
    out.append(per_text(bare[w.codes], w.bounds) / some)
    out.append(repeats(w.codes.astype(np.int64), owner, n) / some)
    next_same = (owner[1:] == owner[:-1]) & (w.codes[1:] == w.codes[:-1])
    out.append(np.bincount(owner[1:][next_same], minlength=n) / some)
    pair = np.unique(w.codes[:-1].astype(np.int64) * len(w.distinct) + w.codes[1:], return_inverse=True)[1] if len(w.codes) > 1 else np.zeros(0, np.int64)
    out.append(repeats(pair[owner[1:] == owner[:-1]], owner[1:][owner[1:] == owner[:-1]], n) / some)
    lines = pc.split_pattern(texts, "\n")
    line = lines.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n_lines = np.diff(lines.offsets.to_numpy())
    out.append(repeats(line, np.repeat(np.arange(n), n_lines), n) / np.maximum(n_lines, 1))
    out.append(np.log1p(some / np.maximum(n_lines, 1)))
    out.append(np.sqrt(np.maximum(chars - per_text(size[w.codes], w.bounds) - words, 0) / some_chars))
    out.append((words == 0).astype(float))
    return np.column_stack(out)


def measured(docs: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """Columns ``keep`` and the statistics of each row's text."""
    names = list(keep)

    def measure(batches):
        for b in slices(batches, "_text"):
            x = statistics(pc.fill_null(b["_text"], ""))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([*(b[c] for c in names), lists], [*names, "x"])

    given = docs.select(*[c.alias(n) for n, c in keep.items()], F.col("text").alias("_text"))
    return given.mapInArrow(measure, given.drop("_text").schema.add("x", ArrayType(DoubleType())))


def fourier(x: np.ndarray, f: Fitting) -> np.ndarray:
    """cos(wx + b) with Gaussian w: their inner products approximate the kernel exp(-|x - y|^2 / (2 width^2)). Then x itself and 1."""
    rng = np.random.default_rng(f.seed)
    w, b = rng.normal(size=(x.shape[1], f.features)) / f.width, rng.uniform(0, 2 * np.pi, f.features)
    return np.hstack([np.cos(x @ w + b) * np.sqrt(2 / f.features), x / 10, np.ones((len(x), 1))])


def summed(rows: DataFrame, part) -> np.ndarray:
    """The sum over all partitions of the array that ``part`` makes of (x, label, fold)."""
    def each(batches):
        total = None
        for b in batches:
            if b.num_rows:
                x = b["x"].flatten().to_numpy().reshape(b.num_rows, -1)
                now = part(x, b["label"].to_numpy().astype(float), b["fold"].to_numpy())
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sum"])

    sums = rows.select("x", "label", "fold").mapInArrow(each, "sum binary").rdd.map(lambda r: np.frombuffer(r[0]))
    return sums.treeReduce(np.add, 3)


def fit(labelled: DataFrame, f: Fitting = Fitting()) -> QualityModel | None:
    """Learns from rows of (x, label, fold): statistics, 0 or 1, and a fold below ``f.folds``. None without rows."""
    rows = cut(labelled.filter("label is not null"))
    if rows.isEmpty():
        return None
    n, *sums = np.split(summed(rows, lambda x, y, k: np.concatenate([[len(x)], x.sum(0), (x**2).sum(0)])), [1, 1 + N_STATISTICS])
    mean = sums[0] / n
    scale = np.sqrt(np.maximum(sums[1] / n - mean**2, 1e-6))

    def equations(x, y, fold):
        z = np.column_stack([fourier(standard(x, mean, scale), f), y])
        return np.stack([z[fold == k].T @ z[fold == k] for k in range(f.folds)]).ravel()

    size = f.features + N_STATISTICS + 2
    parts = summed(rows, equations).reshape(f.folds, size, size)
    solve = lambda a: np.linalg.solve(a[:-1, :-1] + f.ridge * np.eye(size - 1) * 0.1, a[:-1, -1])
    unseen = np.stack([solve(parts.sum(0) - parts[k]) for k in range(f.folds)])
    edges = np.linspace(-0.5, 1.5, f.bins + 1)

    def histogram(x, y, fold):
        raw = (fourier(standard(x, mean, scale), f) * unseen[fold]).sum(axis=1)
        at = np.clip(np.searchsorted(edges, raw) - 1, 0, f.bins - 1)
        return np.stack([np.bincount(at, minlength=f.bins), np.bincount(at, y, f.bins)]).astype(float).ravel()

    count, good = summed(rows, histogram).reshape(2, f.bins)
    at, share = isotonic((edges[1:] + edges[:-1]) / 2, count, good)
    return QualityModel(mean, scale, solve(parts.sum(0)), at, share, f)


def standard(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((x - mean) / scale, -6, 6)


def isotonic(at: np.ndarray, count: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pools neighbouring bins until the share of good rows never falls; returns the pools' centres and shares."""
    pools: list[list[float]] = []  # rows, good rows, sum of positions
    for x, n, g in zip(at, count, good, strict=True):
        if n:
            pools.append([n, g, x * n])
            while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    n, g, x = np.array(pools).T
    return x / n, (g + 0.5) / (n + 1)


def score(rows: DataFrame, model: QualityModel | None, keep: list[str]) -> DataFrame:
    """``keep`` and a score from 0 to 1, the probability of label 1; 0.5 for all if nothing was learned."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        m = shared.value
        for b in batches:
            out = np.full(b.num_rows, 0.5)
            if m and b.num_rows:
                x = b["x"].flatten().to_numpy().reshape(b.num_rows, -1)
                raw = fourier(standard(x, m.mean, m.scale), m.fitting) @ m.weights
                # A slight slope keeps the order of scores within a pool.
                out = 0.999 * np.interp(raw, m.score, np.maximum.accumulate(m.share)) + 0.001 * np.clip((raw + 0.5) / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([*(b[c] for c in keep), pa.array(out)], [*keep, "score"])

    return rows.mapInArrow(scored, rows.select(*keep).schema.add("score", "double"))


def score_documents(docs: DataFrame, labels: DataFrame, learn: Column, f: Fitting = Fitting()) -> DataFrame:
    """(doc_id, learned_from, score) of every row of ``docs`` (doc_id, text), from ``labels`` (doc_id, quality).

    Only labels of documents with ``learn`` teach. A null text counts as empty
    and is scored too. Labels other than 0 and 1 are left out, and of a doc_id with several the mean is
    taken. Repeated rows are scored alike; an empty table gives an empty result.
    """
    rows = cut(measured(docs, {"doc_id": F.col("doc_id"), "learn": F.coalesce(learn, F.lit(False))}))
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(f.folds)).cast("int")
    model = fit(rows.filter("learn").join(known, "doc_id").select("x", "label", fold.alias("fold")), f)
    return score(rows, model, ["doc_id", "learn"]).withColumnRenamed("learn", "learned_from")
