"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Texts with equal shingle sets form a class, and classes are compared, not
copies. A class's signature is a set of tokens, one for each (coordinate, value).
Two signatures that agree in at least ``matches`` of ``coordinates`` places share
one of each other's rarest ``coordinates - matches + 1`` tokens, so a class is
posted under those only: tokens of common phrases, which most classes with them
merely happen to share, are skipped.

Candidates are found in steps. First each posting list is compared with one
leader, the class whose tokens are shared most, as the original of many altered
copies is; that takes as many comparisons as postings. Then only lists that still
hold several components are compared, across components, in blocks of bounded size.
Two classes over the match threshold end up in one candidate group, and a class
without a group is like no other. Within a group, links are confirmed on full sets, again in
blocks of bounded size. A block names only the links that join its components, never
all pairs: members that earlier links have joined need no comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail.llm.components import components
from refertrail.llm.shingles import shingle_sets, signatures
from refertrail.llm.staging import cut, discard
from refertrail.llm.words import mix, ragged, slices


@dataclass(frozen=True)
class Likeness:
    """Links join sets with 100 * intersection >= ``percent`` * union.

    At the limit of 80 %, a pair agrees in fewer than 16 of 32 coordinates
    with a probability of about 1 in 100,000. Classes that share postings get ``checked``
    further coordinates of a byte each, whose agreements are counted for every pair that meets.
    Longer posting lists than ``block``, and groups with more than ``block_shingles``, are compared part by part.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 32
    matches: int = 16
    checked: int = 256
    block: int = 2000
    block_shingles: int = 250_000

    @property
    def least_agreeing(self) -> int:
        """Agreements that a pair at the limit falls short of about once in 300,000 times: 4.5 standard errors below the mean."""
        p = self.percent / 100
        return int(self.checked * p - 4.5 * (self.checked * p * (1 - p)) ** 0.5)


def sketch(docs: DataFrame, like: Likeness) -> DataFrame:
    """(doc_id, n_shingles, cls, sig, check): equal sets have the same ``cls``; the empty set has none."""
    numbers = [*range(1, like.coordinates + 1), *range(10_001, 10_001 + like.checked)]
    seeds = mix(np.array(numbers, dtype=np.uint64))

    def sketched(batches):
        for batch in slices(batches):
            h, bounds = shingle_sets(batch["text"], like.words)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            cls = np.zeros(len(sizes), np.int64)
            sig, check = np.full((2, len(sizes)), None, object)
            if len(full):
                # Sets without members take no room between the others, so the bounds of the rest still fit.
                rows = signatures(h, np.append(bounds[:-1][full], bounds[-1]), seeds)
                check[full] = [x.tobytes() for x in rows[:, like.coordinates:].astype(np.uint8)]
                rows = mix(rows[:, :like.coordinates] + np.arange(like.coordinates, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                sig[full] = [x.tobytes() for x in rows]
                cls[full] = [class_of(h[bounds[i]:bounds[i + 1]]) for i in full]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), pa.array(cls, mask=sizes == 0), pa.array(sig, pa.binary()),
                 pa.array(check, pa.binary())],
                ["doc_id", "n_shingles", "cls", "sig", "check"])

    return docs.select("doc_id", "text").mapInArrow(sketched, "doc_id long, n_shingles long, cls long, sig binary, check binary")


def class_of(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def postings(classes: DataFrame, like: Likeness) -> DataFrame:
    """(token, cls, shared): each class under its rarest tokens, if another class has the token too.

    ``shared`` sums how many classes have each of the class's tokens.
    """
    def tokens(batches):
        for b in batches:
            sig = np.frombuffer(b"".join(b["sig"].to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sig), pa.array(np.repeat(b["cls"].to_numpy(), like.coordinates))], ["token", "cls"])

    all_tokens = classes.select("cls", "sig").mapInArrow(tokens, "token long, cls long")
    common = all_tokens.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    prefix = like.coordinates - like.matches + 1
    found = F.sort_array(F.collect_list(F.struct("n", "token")))
    return (all_tokens.join(common, "token").groupBy("cls")
            .agg(found.alias("found"), F.sum("n").alias("shared"))
            # The tokens that no other class has are the rarest and come first.
            .withColumn("found", F.slice("found", 1, F.greatest(
                F.lit(0), prefix - (like.coordinates - F.size("found")))))
            .select(F.explode("found.token").alias("token"), "cls", "shared"))


def led_pairs(posted: DataFrame) -> DataFrame:
    """(a, b): each class with the leaders of its lists."""
    leaders = posted.groupBy("token").agg(F.max(F.struct("shared", "cls")).alias("top"), F.count("*").alias("n")).filter("n > 1")
    return (posted.join(leaders, "token").select(F.col("top.cls").alias("a"), F.col("cls").alias("b"))
            .filter("a != b").distinct())


def agreements(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.count_nonzero(x == y, axis=-1)


def matching(pairs: DataFrame, checks: DataFrame, like: Likeness) -> DataFrame:
    """The pairs that agree in enough checked coordinates."""
    side = lambda c: checks.select(F.col("cls").alias(c), F.col("check").alias(f"check_{c}"))

    def agree(batches):
        for b in batches:
            x, y = (np.frombuffer(b"".join(b[c].to_pylist()), np.uint8).reshape(-1, like.checked) for c in ("check_a", "check_b"))
            yield b.select(["a", "b"]).filter(pa.array(agreements(x, y) >= like.least_agreeing))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(agree, pairs.select("a", "b").schema)


def full_sets(docs: DataFrame, wanted: DataFrame, like: Likeness) -> DataFrame:
    """(cls, shingles) of the classes in ``wanted`` (doc_id, cls). A class may come twice if a doc_id has several texts."""
    def shingled(batches):
        for batch in slices(batches):
            h, bounds = shingle_sets(batch["text"], like.words)
            sets = [h[bounds[i]:bounds[i + 1]] for i in np.flatnonzero(np.diff(bounds))]
            if sets:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([class_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["cls", "shingles"])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("h")).join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    # Repeated rows go where the join has put them together. The sets themselves are never shuffled for it.
    return texts.dropDuplicates(["doc_id", "h"]).select("text").mapInArrow(shingled, "cls long, shingles binary")


def blocks(members: DataFrame, parts: DataFrame, group: str) -> DataFrame:
    """``members`` (``group``, cls, ...) of the groups in ``parts`` (``group``, parts), dealt to blocks (``group``, i, j).

    A group is cut in parts. Each part has a block of its own, and so have each two parts.
    """
    part = F.pmod(F.xxhash64("cls"), F.col("parts")).cast("int")
    return (members.join(parts, group).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("other", "parts"))


def joining(component: np.ndarray, part: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places (x, y) of alike members of a block that join its components, at most one link for each component.

    ``alike(x, others)`` gives those of ``others`` that are like ``x``. In a block of two parts, only members of different parts are compared.
    """
    label = np.unique(component, return_inverse=True)[1]
    left, two, found = label.max(initial=0), (part != part[0]).any(), []
    for k in range(len(label)):
        if not left:
            break
        apart = label[k + 1:] != label[k]
        if two:
            apart &= part[k + 1:] != part[k]
        others = np.flatnonzero(apart) + k + 1
        near = alike(k, others) if len(others) else others
        if len(near):
            joined, first = np.unique(label[near], return_index=True)
            found.append((np.full(len(first), k), near[first]))
            label[np.isin(label, joined)] = label[k]
            left -= len(joined)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def joined_in_blocks(members: DataFrame, group: str, alike_in: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """(a, b): the links that join the components of each block of ``members`` (``group``, i, j, part, cls, component, ...)."""
    keys = [group, "i", "j"]

    def compare(batches):
        for b in grouped(batches, keys):
            x, y = joining(b["component"].to_numpy(), b["part"].to_numpy(), alike_in(b)) if b.num_rows > 1 else ((), ())
            if len(x):
                cls = b["cls"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(cls[x]), pa.array(cls[y])], ["a", "b"])

    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def checks_of(b: pa.Table, like: Likeness) -> np.ndarray:
    return np.frombuffer(b"".join(b["check"].to_pylist()), np.uint8).reshape(-1, like.checked)


def across_components(posted: DataFrame, labels: DataFrame, checks: DataFrame, like: Likeness) -> DataFrame:
    """(a, b): links that join the components whose classes share a token and agree in enough coordinates."""
    marked = posted.join(labels.withColumnRenamed("id", "cls"), "cls", "left").select(
        "token", "cls", F.coalesce("component_id", "cls").alias("component"))
    mixed = (marked.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .filter("low != high").select("token", F.ceil(F.col("n") / like.block).cast("int").alias("parts")))

    def agreeing(b):
        check = checks_of(b, like)
        return lambda k, others: others[agreements(check[others], check[k]) >= like.least_agreeing]

    return joined_in_blocks(blocks(marked, mixed, "token").join(checks, "cls"), "token", agreeing)


def confirmed(groups: DataFrame, sets: DataFrame, checks: DataFrame, like: Likeness) -> DataFrame:
    """(a, b): links that join all classes of ``groups`` (candidates, cls, n_shingles) that are alike on their full sets."""
    parts = groups.groupBy("candidates").agg(F.ceil(F.sum("n_shingles") / like.block_shingles).cast("int").alias("parts"))
    members = blocks(groups.select("candidates", "cls", F.col("cls").alias("component")), parts, "candidates")

    def alike_on_sets(b):
        check = checks_of(b, like)
        sizes = pc.binary_length(b["shingles"]).to_numpy().astype(np.int64) // 8
        starts = np.cumsum(sizes) - sizes
        distinct, codes = np.unique(np.frombuffer(b"".join(b["shingles"].to_pylist()), np.uint64), return_inverse=True)
        mine = np.zeros(len(distinct), bool)

        def alike(k, others):
            others = others[agreements(check[others], check[k]) >= like.least_agreeing]
            if not len(others):
                return others
            own, each = codes[starts[k]:starts[k] + sizes[k]], sizes[others]
            mine[own] = True
            both = np.add.reduceat(mine[codes[ragged(starts[others], each)]], np.cumsum(each) - each, dtype=np.int64)
            mine[own] = False
            return others[100 * both >= like.percent * (sizes[k] + each - both)]

        return alike

    return joined_in_blocks(members.join(checks, "cls").join(sets, "cls"), "candidates", alike_on_sets)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of equal ``keys`` in sorted batches, each as one table."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch[k].to_numpy() for k in keys])
        starts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        for at, to in zip([0, *starts], [*starts, batch.num_rows], strict=True):
            now = tuple(key[:, at])
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, to - at))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def find(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links reach; kept marks that
    document. Texts without words link with nothing. Rows without a doc_id are
    compared with nothing and kept, with no component. Repeated rows share a
    component, and a doc_id with several texts has a row for each. An empty table gives an
    empty result; other columns are ignored.
    """
    rows = cut(sketch(docs, like))
    named = rows.filter("doc_id is not null and cls is not null")
    classes = cut(named.groupBy("cls").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "sig", "check"))))
    checks = classes.select("cls", "check")
    posted = cut(postings(classes, like))
    maybe = cut(matching(led_pairs(posted), checks, like))
    led = cut(components(maybe))
    # One link for each class stands for all that the leaders gave.
    candidates = components(across_components(posted, led, checks, like).union(led))
    groups = cut(classes.join(candidates.withColumnsRenamed({"id": "cls", "component_id": "candidates"}), "cls")
                 .select("candidates", "cls", "doc_id", "n_shingles"))
    discard(posted, maybe, led)
    labels = components(confirmed(groups, full_sets(docs, groups, like), checks, like))
    discard(groups)
    named_labels = classes.join(labels.withColumnRenamed("id", "cls"), "cls", "left").select(
        "cls", "doc_id", F.coalesce("component_id", "cls").alias("label"))
    smallest = named_labels.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = named_labels.join(smallest, "label").select("cls", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(found, "cls", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_first(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest doc_id, all columns unchanged.

    Several texts of one doc_id are compared like those of different ones. Rows without a doc_id stay.
    """
    named = docs.filter("doc_id is not null").withColumn("_own", F.xxhash64("doc_id", "text"))
    groups = find(named.select(F.col("_own").alias("doc_id"), "text"), like).select(F.col("doc_id").alias("_own"), "component_id").distinct()
    kept = (named.select("doc_id", "_own").distinct().join(groups, "_own")
            .groupBy("component_id").agg(F.min(F.struct("doc_id", "_own")).alias("first")).select(F.col("first._own").alias("_own")))
    # Whole texts are shuffled once: repeated rows are where the join has put them.
    first = named.join(kept, "_own", "left_semi").dropDuplicates(["_own"]).select(*docs.columns)
    return first.union(docs.filter("doc_id is null"))
