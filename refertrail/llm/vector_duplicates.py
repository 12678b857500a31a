"""Near-duplicate embeddings within a label, with links counted and not listed.

1. Vectors that agree in the signs of some random directions share a bucket. The
   number of tables makes a pair at the cosine limit meet with probability ``found``.
2. Balls: a vector whose angle to its bucket's smallest id is at most half the
   limit joins that vector's ball. Any two members of a ball are linked, whatever its size, so
   thousands of copies are counted without being compared.
3. Balls that share a bucket are compared by their centres. One centre is reduced to a binary
   code after a random rotation, with a stored correction factor: that gives an unbiased estimate of
   the inner product and bounds for it. Only pairs whose bounds reach the limit are
   worked out exactly. Two balls are then linked throughout, apart, or, if radii leave it open,
   compared member by member.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail.llm.components import components
from refertrail.llm.near_duplicates import grouped
from refertrail.llm.staging import cut


@dataclass(frozen=True)
class Nearness:
    """``least``: the smallest cosine of a link. ``bucket``: vectors in a bucket on average. ``sure``: width of the estimate's bounds in standard errors."""

    least: float = 0.93
    bucket: int = 8
    found: float = 0.9999
    sure: float = 5.0
    seed: int = 11

    @property
    def angle(self) -> float:
        return float(np.arccos(self.least))

    def tables(self, bits: int) -> int:
        return int(np.ceil(np.log(1 - self.found) / np.log(1 - (1 - self.angle / np.pi) ** bits)))


def rotation(dim: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]


def matrix(column, dim: int) -> np.ndarray:
    """Unit vectors in double precision from a column of packed 32- or 64-bit floats."""
    x = np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, dim)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """(id, label, dim, raw) of vectors that can link; of an id with several, the one with the smallest hash."""
    def packed(batches):
        for b in batches:
            rows = [np.array([np.nan if x is None else x for x in v], "<f8") if v else np.zeros(0) for v in b["embedding"].to_pylist()]
            good = [len(v) > 0 and bool(np.isfinite(v).all()) and 0 < float(np.linalg.norm(v)) < np.inf for v in rows]
            raw = pa.array([v.tobytes() for v in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([b["id"], b["label"], pa.array([len(v) for v in rows], pa.int32()), raw],
                                             ["id", "label", "dim", "raw"]).filter(pa.array(good, pa.bool_()))

    given = vectors.filter("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), "embedding")
    return (given.mapInArrow(packed, "id long, label string, dim int, raw binary")
            .groupBy("id").agg(F.min_by(F.struct("label", "dim", "raw"), F.xxhash64("label", "raw")).alias("v")).select("id", "v.*"))


def buckets(found: DataFrame, near: Nearness) -> DataFrame:
    """(bucket, id, dim, raw): each vector once for each table."""
    sizes = found.groupBy("label", "dim").agg(F.count("*").alias("n"))
    bits = F.greatest(F.lit(1), F.least(F.lit(24), F.ceil(F.log2(F.col("n") / near.bucket)))).cast("int")

    def signed(batches):
        planes: dict = {}
        for b in batches:
            for dim, k in {*zip(b["dim"].to_pylist(), b["bits"].to_pylist(), strict=True)}:
                rows = b.filter(pa.array((b["dim"].to_numpy() == dim) & (b["bits"].to_numpy() == k)))
                tables = near.tables(k)
                if (dim, k) not in planes:
                    turns = range(-(-tables * k // dim))
                    planes[dim, k] = np.hstack([rotation(dim, near.seed + 1 + t) for t in turns])[:, :tables * k]
                signs = matrix(rows["raw"], dim) @ planes[dim, k] > 0
                code = signs.reshape(len(signs), tables, k) @ (1 << np.arange(k)) + (np.arange(tables) << 32)
                every = pa.array(np.repeat(np.arange(rows.num_rows), tables))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code.ravel()), *(rows[c].take(every) for c in ("label", "id", "dim", "raw"))], ["code", "label", "id", "dim", "raw"])

    return (found.join(sizes, ["label", "dim"]).select("id", "label", "dim", "raw", bits.alias("bits"))
            .mapInArrow(signed, "code long, label string, id long, dim int, raw binary")
            .select(F.xxhash64("label", "dim", "code").alias("bucket"), "id", "dim", "raw"))


def cosines(pairs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and the exact cosine of columns raw and other, by row."""
    def exact(batches):
        for b in batches:
            same = np.zeros(b.num_rows)
            dims = b["dim"].to_numpy()
            for dim in np.unique(dims):
                rows = np.flatnonzero(dims == dim)
                some = b.take(pa.array(rows))
                same[rows] = (matrix(some["raw"], dim) * matrix(some["other"], dim)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*(b[c] for c in keep), pa.array(same)], [*keep, "cosine"])

    return pairs.mapInArrow(exact, pairs.select(*keep).schema.add("cosine", "double"))


def balls(placed: DataFrame, found: DataFrame, near: Nearness) -> DataFrame:
    """(id, ball, away): the centre that each vector belongs to, itself if to no other, and the angle to it."""
    leaders = placed.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    centres = leaders.join(found.select(F.col("id").alias("leader"), F.col("raw").alias("other")), "leader")
    close = cosines(placed.join(centres, "bucket").filter("id != leader"), ["id", "leader"]).filter(
        F.col("cosine") >= float(np.cos(near.angle / 2)) + 1e-9)
    first = cut(close.groupBy("id").agg(F.min(F.struct("leader", "cosine")).alias("x")).select("id", "x.*"))
    # A centre belongs to no other ball; whoever chose one that does stays alone.
    good = first.join(first.select(F.col("id").alias("leader")), "leader", "left_anti")
    return found.select("id").join(good, "id", "left").select(
        "id", F.coalesce("leader", "id").alias("ball"), F.coalesce(F.acos(F.least(F.col("cosine"), F.lit(1.0))), F.lit(0.0)).alias("away"))


def related(placed: DataFrame, member: DataFrame, found: DataFrame, near: Nearness) -> DataFrame:
    """(a, b, whole): pairs of balls that are linked throughout, or perhaps in part."""
    radius = member.groupBy("ball").agg(F.max("away").alias("radius"))
    centre = found.select(F.col("id").alias("ball"), "dim", "raw").join(radius, "ball")
    rows = placed.select("bucket", "id").join(member.select("id", "ball"), "id").select("bucket", "ball").distinct()
    several = rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")

    def compare(batches):
        turns: dict = {}
        for g in grouped(batches, ["bucket"]):
            dim = g["dim"][0].as_py()
            turn = turns.setdefault(dim, rotation(dim, near.seed))
            ball, r, unit = g["ball"].to_numpy(), g["radius"].to_numpy(), matrix(g["raw"], dim)
            turned = unit @ turn
            code = np.where(turned > 0, 1.0, -1.0) / np.sqrt(dim)
            factor = (turned * code).sum(axis=1)
            error = near.sure * np.sqrt((1 - np.minimum(factor, 1) ** 2) / max(dim - 1, 1)) / factor
            for at in range(0, len(ball), 1000):
                part = slice(at, at + 1000)
                guess = turned[part] @ code.T / factor
                reach = np.cos(np.minimum(near.angle + r[part, None] + r, np.pi))
                i, j = np.nonzero((guess + error >= reach) & (ball[part, None] < ball))
                cosine = np.einsum("ij,ij->i", unit[part][i], unit[j])
                away, both = np.arccos(np.clip(cosine, -1, 1)), r[part][i] + r[j]
                alone = both == 0
                whole = np.where(alone, cosine >= near.least, away + both <= near.angle - 1e-9)
                keep = whole | (~alone & (away - both <= near.angle + 1e-9))
                yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (ball[part][i], ball[j], whole)], ["a", "b", "whole"])

    return (rows.join(several, "bucket").join(centre, "ball").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "a long, b long, whole boolean").distinct())


def find(vectors: DataFrame, near: Nearness = Nearness()) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of the same label and length with a cosine of at least ``near.least``
    are linked. Null, empty and zero vectors, those with null or non-finite parts, and rows
    without a label or vec_id link with nothing. Repeated rows count as one vector and
    each get its result; an id with different vectors is compared by one of them. An
    empty table gives an empty result.
    """
    found = cut(usable(vectors))
    placed = cut(buckets(found, near))
    member = cut(balls(placed, found, near))
    pairs = cut(related(placed, member, found, near))
    sizes = member.groupBy("ball").agg(F.count("*").alias("size"))
    whole = pairs.filter("whole")
    both = whole.select("a", "b").union(whole.select("b", "a"))
    by_ball = both.join(sizes, F.col("b") == F.col("ball")).groupBy(F.col("a").alias("ball")).agg(F.sum("size").alias("beside"))
    inside = member.join(found, "id").select("id", "ball", "dim", "raw")
    open_pairs = (pairs.filter("not whole").join(inside.withColumnRenamed("ball", "a"), "a")
                  .join(inside.select(F.col("ball").alias("b"), F.col("id").alias("id_b"), F.col("raw").alias("other")), "b"))
    single = cut(cosines(open_pairs, ["a", "b", "id", "id_b"]).filter(F.col("cosine") >= near.least))
    by_one = single.select("id").union(single.select("id_b")).groupBy("id").agg(F.count("*").alias("singly"))
    labels = components(whole.select("a", "b").union(single.select("a", "b")))
    links = F.col("size") - 1 + F.coalesce("beside", F.lit(0)) + F.coalesce("singly", F.lit(0))
    result = (member.join(sizes, "ball").join(by_ball, "ball", "left").join(by_one, "id", "left")
              .join(labels.withColumnRenamed("id", "ball"), "ball", "left")
              .select("id", links.alias("n_links"), F.coalesce("component_id", "ball").alias("component")))
    component = F.coalesce("component", "vec_id")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(result, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
