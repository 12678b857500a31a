"""Mixing sources to target weights as a minimum-cost flow.

Documents that belong to the same set of sources form a pattern. Words flow from
patterns to the sources' quotas. A pattern gives its words once for free, a
second time at a cost, a third time at a higher one, so that nothing is repeated
while there is unused text that could fill the quota. The flow is solved on the
sums by pattern; then documents are chosen in a seeded random order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refertrail.llm.line_rules import words
from refertrail.llm.staging import cut

#: A source's share of the mix, by its place in the sorted list of sources, over and over.
WEIGHTS = (5, 2, 1)
REPEATS = 3


def quotas(sizes: dict, weights: dict, repeats: int = REPEATS) -> dict:
    """Each source's share of the sum of ``sizes`` by weight, at most ``repeats`` times its own size.

    What a capped source leaves is shared by weight among the others, until none is above its cap.
    """
    total, capped = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in capped}
        left, all_weights = total - sum(capped.values()), sum(free.values())
        over = {s: float(repeats * sizes[s]) for s, w in free.items() if left * w / all_weights > repeats * sizes[s]}
        if not over:
            return capped | {s: left * w / all_weights for s, w in free.items()}
        capped |= over


def cheapest_flow(patterns: dict[tuple, int], quota: dict, repeats: int = REPEATS) -> dict[tuple, int]:
    """Words that each pattern gives, so that quotas are filled as far as possible at the least cost of repetition.

    The cost of a pattern's words rises with each repeat and doesn't depend on
    the source they go to. So paths that add the cheapest words first give the
    cheapest flow: all patterns' first use, then their second, and so on.
    """
    sources: dict = {}
    for p in patterns:
        for s in p:
            sources.setdefault(s, []).append(p)
    sent = {(p, s): 0 for p in patterns for s in p}
    open_quota, given = dict(quota), dict.fromkeys(patterns, 0)
    for _ in range(repeats):
        for first, size in patterns.items():
            left = size
            while left:
                came, queue, end = {("p", first): None}, deque([("p", first)]), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    if kind == "s" and open_quota[at] > 0:
                        end = node
                    following = [("s", s) for s in at] if kind == "p" else [("p", p) for p in sources[at] if sent[p, at] > 0]
                    for x in following:
                        if x not in came:
                            came[x] = node
                            queue.append(x)
                if end is None:
                    break
                steps, node = [], end
                while came[node]:
                    steps.append((came[node], node))
                    node = came[node]
                step = min([left, open_quota[end[1]], *(sent[to[1], fro[1]] for fro, to in steps if to[0] == "p")])
                for fro, to in steps:
                    if to[0] == "s":
                        sent[fro[1], to[1]] += step
                    else:
                        sent[to[1], fro[1]] -= step
                open_quota[end[1]] -= step
                given[first] += step
                left -= step
    return given


def mix(docs: DataFrame, sources: Column, weights: Sequence[int] = WEIGHTS, repeats: int = REPEATS, seed: int = 17,
        columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of every row of ``docs`` with size, pattern and taken, the words that the mix takes of it.

    ``sources`` is an array of the sources a row belongs to (null is a source
    too). Size is the number of words of the whole text, 0 for a null text.
    taken is a whole multiple of size, except for one document of a pattern (and
    rows equal to it), which is taken in part to meet the quota. The same rows and
    seed give the same mix. An empty table gives an empty result.
    The driver gets one row for each pattern; their number follows the sources, not the documents.
    """
    order = F.xxhash64(F.lit(seed), "text", *columns)
    sized = cut(docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)], F.array_sort(sources).alias("pattern"),
                            F.coalesce(F.size(words(F.col("text"))), F.lit(0)).cast("long").alias("size"), order.alias("h")))
    found = {tuple(r.pattern): r.size for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    in_order = sorted({s for p in found for s in p}, key=lambda s: (s is None, s or ""))
    own = {s: sum(n for p, n in found.items() if s in p) for s in in_order}
    quota = quotas(own, {s: weights[i % len(weights)] for i, s in enumerate(in_order)}, repeats) if sum(own.values()) else own
    given = cheapest_flow(found, {s: round(q) for s, q in quota.items()}, repeats)
    plan = docs.sparkSession.createDataFrame(
        [(list(p), given[p] // max(n, 1), given[p] % max(n, 1), n, float(sum(quota[s] for s in p))) for p, n in found.items()],
        "pattern array<string>, times long, more long, pattern_size long, target double")
    key = F.to_json(F.struct("pattern"), {"ignoreNullFields": "false"})  # nulls are equal in it
    sized, plan = sized.withColumn("p", key), plan.withColumn("p", key).drop("pattern")
    last = last_taken(sized, plan)
    rest = (F.when(F.col("h") < F.col("last_h"), F.col("size"))
            .when(F.col("h") == F.col("last_h"), F.least("size", F.floor(F.col("left") / F.col("alike")))).otherwise(0))
    return sized.join(F.broadcast(plan.join(last, "p", "left")), "p").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)], "size", "pattern", "pattern_size", "target",
        (F.col("times") * F.col("size") + F.coalesce(rest, F.lit(0))).cast("long").alias("taken"))


def last_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Where the seeded order of each pattern reaches the words it has ``more`` to give: (p, last_h, left, alike).

    First sums over 65,536 ranges of the hash show the range, then its documents are gone through.
    """
    reach = Window.partitionBy("p").orderBy("at")

    def crossing(sums: DataFrame) -> DataFrame:
        """The first row at which the running sum reaches ``more``, with what was missing before it."""
        run = sums.withColumn("end", F.sum("size").over(reach.rowsBetween(Window.unboundedPreceding, 0)))
        return run.filter("end >= more and end - size < more").withColumn("left", F.col("more") - F.col("end") + F.col("size"))

    wanted = F.broadcast(plan.filter("more > 0").select("p", "more"))
    ranges = sized.groupBy("p", F.shiftright("h", 48).alias("at")).agg(F.sum("size").alias("size"))
    in_range = crossing(ranges.join(wanted, "p")).select("p", "at", F.col("left").alias("more"))
    inside = (sized.withColumn("at", F.shiftright("h", 48)).join(F.broadcast(in_range), ["p", "at"])
              .groupBy("p", "more", F.col("h").alias("at")).agg(F.sum("size").alias("size"), F.count("*").alias("alike")))
    return crossing(inside).select("p", F.col("at").alias("last_h"), "left", "alike")


def repeated(docs: DataFrame, source: str = "source", **options) -> DataFrame:
    """``docs`` as often as the mix takes them, each time whole and with all columns.

    Of the document that the mix takes in part, and rows equal to it, one more copy comes if that part is at least half.
    Texts without words, null ones too, add nothing to a mix and are left out.
    """
    names = docs.columns
    clear = [f"d{i}" for i in range(len(names))]
    named = docs.toDF(*clear).withColumn("text", F.col(clear[names.index("text")]))
    mixed = mix(named, F.array(F.col(clear[names.index(source)])), columns=tuple(clear), **options)
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(0), times))).filter("copy > 0").select(*clear).toDF(*names)
