"""Phrases whose words stand together more often than by chance, mined from suffix trees of words.

The suffix tree of a corpus, cut off at the depth of the longest phrase, holds the
count of every phrase. It is partitioned at its top: words that start many suffixes have their
subtrees parted by the words that follow, and prefixes are grouped so that the subtrees of a
group fit a budget of memory. Each group is built by one task, independently of all others, from its suffixes in
sorted order: leaves are runs of equal suffixes, and inner nodes add up the leaves under them.

Suffixes travel as hashes of words and are counted per batch first, so copies of a passage take no more room than one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refertrail.llm.staging import cut
from refertrail.llm.words import hashes, mix, slices, split

#: Characters that end a piece of text; phrases don't reach across them.
MARKS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes.maketrans(_LETTERS + MARKS, _LETTERS.lower() + b"\n" * len(MARKS))
_BLANK = np.isin(np.arange(256), list(b" \t\n"))

#: Suffixes whose subtrees one task builds, and bytes of text whose suffixes are counted together.
BUDGET, BATCH_BYTES = 1_000_000, 6_000_000
NO_LANGUAGE = "und"


@dataclass
class Symbols:
    """Words of a batch in order, as numbers of distinct (language, word); ``goes_on`` tells whether the next word is in the same piece."""

    order: np.ndarray
    goes_on: np.ndarray
    language: pa.Array
    word: pa.Array

    def hashed(self, seed: int) -> np.ndarray:
        """A hash of each distinct symbol."""
        languages = self.language.dictionary_encode()
        own = mix(hashes(languages.dictionary) + np.uint64(seed + 1))[languages.indices.to_numpy()]
        return mix(hashes(self.word) ^ own).view(np.int64)


def symbols(batch: pa.RecordBatch) -> Symbols:
    """The words of ``batch`` (text, lang), with a-z for A-Z."""
    texts = pc.fill_null(batch["text"], "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2].slice(ends[0], ends[-1] - ends[0]).to_pybytes().translate(_PLAIN) if ends[-1] > ends[0] else b""
    ends = ends - ends[0]
    words = split(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(raw)))
    letters = np.frombuffer(raw, np.uint8)
    starts = ~_BLANK[letters]
    first = ends[:-1][ends[:-1] < ends[1:]]  # a text starts a word whatever the text before it ends with
    own = starts[first]
    starts[1:] &= _BLANK[letters[:-1]]
    starts[first] = own
    piece = np.searchsorted(np.flatnonzero(letters == ord("\n")), np.flatnonzero(starts))
    goes_on = np.append(piece[1:] == piece[:-1], False)[:len(piece)]
    goes_on[words.bounds[1:][words.bounds[1:] > 0] - 1] = False
    languages = pc.fill_null(batch["lang"], NO_LANGUAGE).dictionary_encode()
    both = np.repeat(languages.indices.to_numpy().astype(np.int64), words.counts) * len(words.distinct) + words.codes
    order, distinct = pd.factorize(both)
    return Symbols(order, goes_on, languages.dictionary.take(pa.array(distinct // max(len(words.distinct), 1))),
                   words.distinct.take(pa.array(distinct % max(len(words.distinct), 1))))


def word_counts(docs: DataFrame, least: int) -> tuple[DataFrame, int]:
    """(h, lang, word, n) of every word in each language, and the seed of the hashes ``h``.

    Each word that occurs ``least`` times has a hash of its own: where two meet, other hashes are tried.
    """
    def counted(seed: int):
        def count(batches):
            for batch in slices(batches):
                s = symbols(batch)
                n = np.bincount(s.order, minlength=len(s.word))
                yield pa.RecordBatch.from_arrays([pa.array(s.hashed(seed)), s.language, s.word, pa.array(n)], ["h", "lang", "word", "n"])
        return count

    seed = 0
    while True:
        name = F.struct("lang", "word")
        found = cut(docs.select("text", "lang").mapInArrow(counted(seed), "h long, lang string, word string, n long")
                    .groupBy("h").agg(F.min(name).alias("name"), F.max(name).alias("other"), F.sum("n").alias("n")))
        if found.filter((F.col("name") != F.col("other")) & (F.col("n") >= least)).isEmpty():
            return found.select("h", "name.*", "n"), seed
        seed += 1


def suffixes(docs: DataFrame, seed: int, large: np.ndarray, groups: int) -> DataFrame:
    """(part, whole, a, b, c, n): suffixes of three words ``a b c`` as packed hashes, each with its count in a batch.

    ``c`` is 0 where a piece ends after two words. Words in ``large`` start more suffixes than a task takes. Their pairs are sent as
    suffixes of two words, and their triples, which then don't count for pairs (``whole`` is false), each on its own.
    """
    def emit(batches):
        for batch in slices(batches, size=BATCH_BYTES):
            s = symbols(batch)
            at = np.flatnonzero(s.goes_on)
            if not len(at):
                continue
            h, size = s.hashed(seed), len(s.word) + 1
            third = np.where(s.goes_on[at + 1], s.order[np.minimum(at + 2, len(s.order) - 1)] + 1, 0)
            pairs, pair = np.unique(s.order[at] * size + s.order[at + 1], return_inverse=True)
            leaves, n = np.unique(pair * size + third, return_counts=True)
            pair, third = leaves // size, leaves % size
            a, b, c = h[pairs[pair] // size], h[pairs[pair] % size], np.append(0, h)[third]
            parted = np.isin(a, large)
            single = parted & (c != 0)
            firsts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            totals = np.add.reduceat(n, firsts)
            firsts, totals = firsts[parted[firsts]], totals[parted[firsts]]
            yield from packed(a[~parted], b[~parted], c[~parted], n[~parted], a[~parted], True)
            yield from packed(a[firsts], b[firsts], np.zeros(len(firsts), np.int64), totals, a[firsts] ^ b[firsts] * 3, True)
            yield from packed(a[single], b[single], c[single], n[single], a[single] ^ b[single] * 3 ^ c[single] * 5, False)

    def packed(a, b, c, n, prefix, whole):
        part = (mix(prefix.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.append(True, np.diff(part[order]) > 0)) if len(part) else np.zeros(0, np.int64)
        columns = [[x[rows].tobytes() for rows in np.split(order, cuts[1:])] if len(cuts) else [] for x in (a, b, c, n)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[order][cuts]), pa.array(np.full(len(cuts), whole)), *(pa.array(x, pa.binary()) for x in columns)],
            ["part", "whole", "a", "b", "c", "n"])

    return docs.select("text", "lang").mapInArrow(emit, "part long, whole boolean, a binary, b binary, c binary, n binary")


def subtree_counts(least: int):
    """Builds the subtrees of the group in a partition: (a, b, c, n) of every node for two or three words with a count of at least ``least``."""
    def build(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        a, b, c, n = (np.frombuffer(b"".join(x for batch in held for x in batch[k].to_pylist()), np.int64) for k in ("a", "b", "c", "n"))
        whole = np.concatenate([np.repeat(x["whole"].to_numpy(zero_copy_only=False), pc.binary_length(x["n"]).to_numpy() // 8) for x in held])
        order = np.lexsort([c, b, a])
        a, b, c, n, whole = (x[order] for x in (a, b, c, n, whole))
        new_pair = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        leaves = np.flatnonzero(new_pair | np.append(True, c[1:] != c[:-1]))
        pairs = np.flatnonzero(new_pair)
        leaf_n, pair_n = np.add.reduceat(n, leaves), np.add.reduceat(n * whole, pairs)
        leaves, leaf_n = leaves[(leaf_n >= least) & (c[leaves] != 0)], leaf_n[(leaf_n >= least) & (c[leaves] != 0)]
        pairs, pair_n = pairs[pair_n >= least], pair_n[pair_n >= least]
        both = np.concatenate([pairs, leaves])
        yield pa.RecordBatch.from_arrays(
            [pa.array(a[both]), pa.array(b[both]), pa.array(c[both], mask=np.arange(len(both)) < len(pairs)), pa.array(np.concatenate([pair_n, leaf_n]))],
            ["a", "b", "c", "n"])
    return build


def score(a: str, left: str, right: str) -> F.Column:
    """Millionths of a * a / (left * right), rounded down, in exact decimals."""
    exact = lambda c: f"cast({c} as decimal(19,0))"
    return F.expr(f"cast(cast(1000000 * {exact(a)} as decimal(26,0)) * {exact(a)} as decimal(38,0))"
                  f" div cast({exact(left)} * {exact(right)} as decimal(38,0))")


def mine(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50, budget: int = BUDGET) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words in each language.

    ``docs`` has text and lang. A phrase occurs ``a`` times, at least ``least``. Of its cuts into a first part that occurs ``l`` times and a
    rest that occurs ``r`` times, the one with the lowest score counts, the first of equal ones. Phrases are
    left out if a longer one that holds them has at least ``covered`` percent of their occurrences. ``n`` is the number of words in the language.
    Texts without a language have the language ``und``; null texts have no words. Other columns are ignored.

    The driver gets the words that start more suffixes than ``budget``: fewer than there are tasks.
    """
    words, seed = word_counts(docs, least)
    total = words.agg(F.sum("n")).first()[0] or 0
    large = np.array([r.h for r in words.filter(F.col("n") > budget).select("h").collect()], np.int64)
    groups = -(-total // budget) or 1
    parts = suffixes(docs, seed, large, groups).repartitionById(groups, F.col("part").cast("int"))
    nodes = cut(parts.mapInArrow(subtree_counts(least), "a long, b long, c long, n long"))
    often = words.filter(F.col("n") >= least)
    pairs, triples = nodes.filter("c is null").drop("c"), nodes.filter("c is not null")

    def named(df: DataFrame, c: str) -> DataFrame:
        return df.join(often.select(F.col("h").alias(c), F.col("lang").alias(f"lang_{c}"), F.col("word").alias(f"word_{c}"), F.col("n").alias(f"n_{c}")), c)

    def part_of(df: DataFrame, x: str, y: str) -> DataFrame:
        return df.join(pairs.select(F.col("a").alias(x), F.col("b").alias(y), F.col("n").alias(f"n_{x}{y}")), [x, y])

    longest = triples.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair"), "n")
    longest = longest.groupBy("pair.a", "pair.b").agg(F.max("n").alias("longest"))
    two = pairs.join(longest, ["a", "b"], "left").filter(F.coalesce(100 * F.col("longest") < covered * F.col("n"), F.lit(True)))
    two = named(named(two, "a"), "b").select(
        F.col("lang_a").alias("lang"), F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"),
        F.struct(score("n", "n_a", "n_b").alias("score"), F.lit(1).alias("k"), F.col("n_a").alias("l"), F.col("n_b").alias("r")).alias("cut"))
    three = part_of(part_of(named(named(named(triples, "a"), "b"), "c"), "a", "b"), "b", "c").select(
        F.col("lang_a").alias("lang"), F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"),
        F.least(F.struct(score("n", "n_a", "n_bc").alias("score"), F.lit(1).alias("k"), F.col("n_a").alias("l"), F.col("n_bc").alias("r")),
                F.struct(score("n", "n_ab", "n_c").alias("score"), F.lit(2).alias("k"), F.col("n_ab").alias("l"), F.col("n_c").alias("r"))).alias("cut"))
    found = two.union(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of a language are found among the best of each of its shares, so no task ranks all its phrases.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    shares = found.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(8)))
    some = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= top)
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
