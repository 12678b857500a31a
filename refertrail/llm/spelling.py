"""Grouping spelling variants: words that one inserted, deleted or replaced letter tells apart.

A word is a vector of letter counts. One edit changes it by one letter more, one
less, or both, so words that are near lie at most 2 apart in the sum of
differences. Words of each length stand in a k-d tree over these vectors. A search
goes down a tree, leaves out every box that is farther away, and checks the
order of letters of what is left.

The upper levels of the trees deal the words to tasks. They are fit on a bounded
sample, which decides only how even the tasks are. Each task grows the lower levels
over its own words, and gets a copy of each word from elsewhere whose search reaches its box.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail.llm.staging import cut
from refertrail.llm.words import slices, split

#: Letters share a count when their code points are equal modulo this. Words that are near stay as near.
LETTERS = 32
#: Words on which the upper levels of the trees are fit, words that a task should get, words in a box of the lower levels.
SAMPLE, TASK_WORDS, BOX_WORDS = 100_000, 20_000, 64


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts in which everything but a-z, A-Z and U+00C0 to U+00FF is blank, with A-Z in lower case."""
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return texts
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]].copy()
    lead = raw == 0xC3  # in UTF-8, U+00C0 to U+00FF are this byte and one more
    keep = (raw >= ord("a")) & (raw <= ord("z")) | lead
    keep[1:] |= lead[:-1]
    raw[~keep] = ord(" ")
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).astype(np.int32)), pa.py_buffer(raw))


def count_words(docs: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """(word, n): words of at least ``letters`` letters that stand in the texts at least ``least`` times."""
    def counted(batches):
        for batch in slices(batches):
            words = split(letters_only(batch["text"]))
            n = np.bincount(words.codes, minlength=len(words.distinct))
            long = pc.greater_equal(pc.utf8_length(words.distinct), letters)
            yield pa.RecordBatch.from_arrays([words.distinct.filter(long), pa.array(n).filter(long)], ["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def code_points(words: list[str]) -> np.ndarray:
    """A row of code points for each word; all have the same length."""
    return np.array(words, dtype=f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    out, rows = np.zeros((len(points), LETTERS), np.float32), np.arange(len(points))
    for column in points.T:
        out[rows, column % LETTERS] += 1
    return out


@dataclass
class LetterTree:
    """Splits (letter, most, below, above): words with at most ``most`` of the letter are below. Child ``~i`` is box ``i``."""

    splits: list[tuple[int, int, int, int]]
    boxes: int

    def reached(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """(box, rows): boxes that may hold a word with up to ``more`` added and ``fewer`` removed letters, each 0 or 1.

        Differences from all splits on the way are summed. With limits of 1, that
        is right also where a letter is split twice: the second alone passes the limit.
        """
        none = np.zeros(len(counts), np.int64)
        stack = [(0 if self.splits else ~0, np.arange(len(counts)), none, none)]
        while stack:
            node, rows, added, removed = stack.pop()
            if node < 0:
                yield ~node, rows
                continue
            letter, most, below, above = self.splits[node]
            have = counts[rows, letter].astype(np.int64)
            gone = removed + np.maximum(have - most, 0)
            new = added + np.maximum(most + 1 - have, 0)
            for child, a, r in ((below, added, gone), (above, new, removed)):
                near = (a <= more) & (r <= fewer)
                if near.any():
                    stack.append((child, rows[near], a[near], r[near]))


def grow(counts: np.ndarray, size: int) -> tuple[LetterTree, list[np.ndarray]]:
    """A tree whose boxes have at most ``size`` rows, unless these can't be told apart, and the rows of each box."""
    splits: list = []
    boxes: list[np.ndarray] = []
    stack = [(np.arange(len(counts)), None, 0)]
    while stack:
        rows, parent, side = stack.pop()
        found = even_split(counts[rows]) if len(rows) > size else None
        if found:
            node = len(splits)
            splits.append([*found, 0, 0])
            low = counts[rows, found[0]] <= found[1]
            stack += [(rows[low], node, 2), (rows[~low], node, 3)]
        else:
            node = ~len(boxes)
            boxes.append(rows)
        if parent is not None:
            splits[parent][side] = node
    return LetterTree([tuple(s) for s in splits], len(boxes)), boxes


def even_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter, and the count of it, that halve the rows best."""
    best = None
    for most in range(int(min(counts.max(), 100))):
        share = (counts <= most).mean(axis=0)
        letter = int(np.abs(share - 0.5).argmin())
        if 0 < share[letter] < 1 and (best is None or abs(share[letter] - 0.5) < best[0]):
            best = abs(share[letter] - 0.5), letter, most
    return best and best[1:]


def one_edit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each row of ``x`` becomes that of ``y``, as long or one longer, by one edit."""
    if x.shape[1] == y.shape[1]:
        return np.count_nonzero(x != y, axis=1) == 1
    same_start = np.logical_and.accumulate(x == y[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= x.shape[1]


def near_pairs(own: np.ndarray, others: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(k, x, y): rows ``x`` of ``others[k]`` that are near rows ``y`` of ``own``; for k = -1, pairs within ``own``."""
    mine = letter_counts(own)
    tree, boxes = grow(mine, BOX_WORDS)
    length = (mine ** 2).sum(axis=1)
    for k, points in [(-1, own), *enumerate(others)]:
        counts = mine if k < 0 else letter_counts(points)
        for box, rows in tree.reached(counts, more=1, fewer=int(points.shape[1] == own.shape[1])):
            there = boxes[box]
            # For whole numbers whose sums differ by at most 1, a squared distance up to 2 means one edit of letters.
            apart = (counts[rows] ** 2).sum(axis=1)[:, None] + length[there] - 2 * counts[rows] @ mine[there].T
            x, y = np.nonzero(apart < 2.5)
            x, y = rows[x], there[y]
            if k < 0:
                x, y = x[x < y], y[x < y]
            true = one_edit(points[x], own[y])
            yield k, x[true], y[true]


def near_in_task(table: pa.Table) -> pa.Table:
    """(word, n_near, near, near_n): for each word, how many near words one task finds, and the most frequent of them."""
    lengths = pc.utf8_length(table["word"]).to_numpy()
    home = table["home"].to_numpy()
    size = lengths[home][0] if home.any() else 0
    order = [np.flatnonzero(home), np.flatnonzero(~home & (lengths == size)), np.flatnonzero(~home & (lengths < size))]
    found = [np.zeros((0, 2), np.int64)]
    if home.any():
        words = [table["word"].take(rows).to_pylist() for rows in order]
        others = [k for k in (1, 2) if len(order[k])]
        for k, x, y in near_pairs(code_points(words[0]), [code_points(words[i]) for i in others]):
            found.append(np.stack([order[others[k] if k >= 0 else 0][x], order[0][y]], axis=1))
    one = np.concatenate(found)
    pairs = np.concatenate([one, one[:, ::-1]])
    n = table["n"].to_numpy()
    rank = np.empty(len(n), np.int64)
    rank[pc.sort_indices(table["word"]).to_numpy()] = np.arange(len(n))
    pairs = pairs[np.lexsort([rank[pairs[:, 1]], -n[pairs[:, 1]], pairs[:, 0]])]
    word, first, count = np.unique(pairs[:, 0], return_index=True, return_counts=True)
    best = pairs[first, 1]
    return pa.table({"word": table["word"].take(word), "n_near": count, "near": table["word"].take(best), "near_n": n[best]})


def dealt(words: DataFrame) -> DataFrame:
    """(task, word, n, home): each word in its own task, and in later ones that its search reaches.

    Tasks are numbered by length of word, so that each pair of words meets in one task only: that of the later one.
    """
    spark = words.sparkSession
    total = words.count()
    every = -(-total // SAMPLE) or 1
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toArrow()["word"].to_pylist()
    by_length: dict[int, list[str]] = {}
    for w in sample:
        by_length.setdefault(len(w), []).append(w)
    trees = {size: grow(letter_counts(code_points(ws)), max(1, TASK_WORDS // every))[0] for size, ws in by_length.items()}
    # A length without sampled words has one box. Numbers leave room for all boxes of a length.
    room = 1 + max((t.boxes for t in trees.values()), default=1)
    shared = spark.sparkContext.broadcast((trees, room))

    def deal(batches):
        trees, room = shared.value
        one_box = LetterTree([], 1)
        for batch in batches:
            lengths = pc.utf8_length(batch["word"]).to_numpy()
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                counts = letter_counts(code_points(batch["word"].take(pa.array(rows)).to_pylist()))
                own, longer = (trees.get(int(s), one_box) for s in (size, size + 1))
                home = np.empty(len(rows), np.int64)
                for box, at in own.reached(counts, 0, 0):
                    home[at] = box
                parts = [(size * room + home, np.arange(len(rows)), True)]
                for box, at in own.reached(counts, 1, 1):
                    later = at[home[at] < box]
                    parts.append((np.full(len(later), size * room + box), later, False))
                for box, at in longer.reached(counts, 1, 0):
                    parts.append((np.full(len(at), (size + 1) * room + box), at, False))
                at = pa.array(rows[np.concatenate([p[1] for p in parts])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([p[0] for p in parts])), batch["word"].take(at), batch["n"].take(at),
                     pa.array(np.repeat([p[2] for p in parts], [len(p[1]) for p in parts]))], ["task", "word", "n", "home"])

    return words.select("word", "n").mapInArrow(deal, "task long, word string, n long, home boolean")


def group(words: DataFrame, factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    ``form`` is the most frequent near word (of equally frequent ones the first in code-point order), if it is
    at least ``factor`` times as frequent; else null, as for a word without near ones. ``root`` follows forms
    to the last. ``words`` has each word once, none null or empty; an empty table gives an empty result.
    """
    words = cut(words.select("word", "n"))
    near = dealt(words).groupBy("task").applyInArrow(near_in_task, "word string, n_near long, near string, near_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= factor * F.col("n")
    found = cut(words.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, -F.col("best.less")).alias("form_n")))
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    # Each step multiplies the frequency, so a way to the root is short; each round doubles the steps that are taken.
    top, steps = found.agg(F.max("n")).first()[0] or 0, 0
    while factor ** (steps + 1) <= top:
        steps += 1
    for _ in range(max(steps - 1, 0).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants(docs: DataFrame, letters: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """The spelling variants among the words of whole texts in ``docs`` (text), as ``group`` returns them.

    Words are maximal runs of Latin letters, A-Z in lower case. Null texts have none. Other columns are ignored.
    """
    return group(count_words(docs, letters, least), factor)
