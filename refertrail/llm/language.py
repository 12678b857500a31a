"""Language identification with unigram pieces summed over all segmentations.

The pieces are those of a fixed public vocabulary. Each language has a
probability for each piece, learned by expectation maximisation from labelled
texts. A word's probability in a language is the sum over all ways to cut the
word into pieces, which a forward pass over its bytes gives; a text's is the
product over its words. Each distinct word of a batch is scored once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refertrail.llm.staging import cut
from refertrail.llm.words import byte_matrix, slices, split

#: Bytes after which sums are scaled, so that those of long words don't vanish; bytes of words that are scored together.
SCALED, TOGETHER = 32, 1_600_000
#: Added to each piece's expected count, so that no text is impossible in any language.
SMOOTHING = 0.05
UNKNOWN = "und"


class Pieces:
    """The vocabulary as a table of transitions: ``step[node, byte]`` is the next node, ``piece[node]`` its id or -1."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            tokens = {base64.b64decode(line.split()[0]).lower() for line in f if line.strip()}
        tokens = sorted({t for t in tokens if not t[1:].count(b" ")} | {bytes([i]) for i in range(256)})
        self.size, self.longest = len(tokens), max(map(len, tokens))
        prefixes = {t[:n] for t in tokens for n in range(len(t))}
        # Nodes that nothing follows come last and have no row of steps.
        nodes = {p: i for i, p in enumerate([*sorted(prefixes), *(t for t in tokens if t not in prefixes)])}
        self.step = np.full((len(prefixes), 256), -1, np.int32)
        self.piece = np.full(len(nodes), -1, np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.step[nodes[prefix[:-1]], prefix[-1]] = node
        for i, t in enumerate(tokens):
            self.piece[nodes[t]] = i

    def matches(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, piece ids) of every piece inside the rows of ``words``, in order of start."""
        for start in range(words.shape[1]):
            rows = np.flatnonzero(lengths > start)
            node = np.zeros(len(rows), np.int32)
            for end in range(start + 1, min(start + self.longest, words.shape[1]) + 1):
                node = self.step[node, words[rows, end - 1]]
                alive = (node >= 0) & (lengths[rows] >= end)
                rows, node = rows[alive], node[alive]
                if not len(rows):
                    break
                ids = self.piece[node]
                yield start, end, rows[ids >= 0], ids[ids >= 0]
                rows, node = rows[node < len(self.step)], node[node < len(self.step)]


@lru_cache(maxsize=1)
def loaded(ranks_file: str) -> Pieces:
    """The table of this Python worker, which serves all its tasks."""
    return Pieces(ranks_file)


def forward(pieces: Pieces, prob: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """(alpha, scales): alpha[position, row, language] sums the probabilities of all segmentations up to a position.

    At some positions the sums are divided by ``scales``. Each segmentation of a word crosses such a position
    once, so all of them are divided alike.
    """
    alpha = np.zeros((words.shape[1] + 1, len(words), prob.shape[1]))
    alpha[0] = 1
    scales: dict[int, np.ndarray] = {}
    for start, end, rows, ids in pieces.matches(words, lengths):
        if start and start % SCALED == 0 and start not in scales:
            scales[start] = np.where(alpha[start] > 0, alpha[start], 1)
            alpha[start:start + pieces.longest] /= scales[start]
        alpha[end, rows] += alpha[start, rows] * prob[ids]
    return alpha, scales


def expected(pieces: Pieces, prob: np.ndarray, words: np.ndarray, lengths: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Expected uses of each piece by language; weight[row, language] counts the word's occurrences."""
    alpha, scales = forward(pieces, prob, words, lengths)
    beta = np.zeros_like(alpha)
    beta[lengths, np.arange(len(words))] = 1
    per_use = weight / alpha[lengths, np.arange(len(words))]
    uses, left = np.zeros_like(prob), sorted(scales)
    for start, end, rows, ids in reversed(list(pieces.matches(words, lengths))):
        while left and start < left[-1]:
            at = left.pop()
            beta[at:at + pieces.longest] /= scales[at]
        rest = prob[ids] * beta[end, rows]
        beta[start, rows] += rest
        np.add.at(uses, ids, alpha[start, rows] * rest * per_use[rows])
    return uses


def by_length(distinct: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, bytes, lengths) of words in groups of similar length, so that short ones don't pay for long ones.

    A word starts with a space, as in the vocabulary.
    """
    raw = pc.binary_join_element_wise(pa.scalar(b" "), distinct.cast(pa.binary()), pa.scalar(b""))
    lengths = pc.binary_length(raw).to_numpy().astype(np.int64)
    order = np.argsort(lengths, kind="stable")
    at = 0
    while at < len(order):
        size = lengths[order[at:]] * np.arange(1, len(order) - at + 1)
        to = at + max(1, int(np.searchsorted(size, TOGETHER, side="right")))
        rows = order[at:to]
        yield rows, *byte_matrix(raw.take(pa.array(rows)), int(lengths[rows[-1]]))
        at = to


@dataclass
class LanguageModel:
    languages: list[str]
    prob: np.ndarray  # piece x language
    prior: np.ndarray
    ranks_file: str


def clean(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def fit(labelled: DataFrame, ranks_file: str, texts_per_language: int = 1000, rounds: int = 4) -> LanguageModel:
    """Learns from ``labelled`` (text, lang); rows with a null in either are left out.

    Of each language at most ``texts_per_language`` different whole texts are
    used, those with the smallest hash. What comes to the driver is bounded by
    vocabulary times languages.
    """
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("h"))
    order = Window.partitionBy("lang").orderBy("h")
    last = {r.lang: r.h for r in rows.select("lang", "h").distinct().withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= texts_per_language).groupBy("lang").agg(F.max("h").alias("h")).collect()}
    chosen = F.lit(False)
    for lang, h in last.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.col("h") <= h))
    sample = cut(rows.filter(chosen).dropDuplicates(["lang", "h"]))

    def count(batches):
        for batch in slices(batches):
            w = split(clean(batch["text"]))
            langs = np.repeat(np.asarray(batch["lang"].to_pylist(), object), w.counts)
            yield pa.RecordBatch.from_pandas(
                _count_pairs(w.distinct, w.codes, langs), schema=pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())]),
                preserve_index=False)

    counts = cut(sample.mapInArrow(count, "lang string, word string, n long")
                 .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    texts = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    languages = sorted(texts)
    pieces = Pieces(ranks_file)
    prob = np.full((pieces.size, len(languages)), 1 / pieces.size)
    for _ in range(rounds if languages else 0):
        prob = _improve(counts, languages, prob, ranks_file)
    total = sum(texts.values())
    return LanguageModel(languages, prob, np.array([texts[x] / total for x in languages]), ranks_file)


def _count_pairs(distinct: pa.Array, codes: np.ndarray, langs: np.ndarray):
    import pandas as pd

    out = pd.DataFrame({"lang": langs, "code": codes}).groupby(["lang", "code"]).size().reset_index(name="n")
    out["word"] = distinct.take(pa.array(out["code"])).to_pandas()
    return out[["lang", "word", "n"]]


def _improve(counts: DataFrame, languages: list[str], prob: np.ndarray, ranks_file: str) -> np.ndarray:
    """One round of expectation maximisation over all counted words."""
    column = {x: i for i, x in enumerate(languages)}
    shared = counts.sparkSession.sparkContext.broadcast(prob)

    def expect(batches):
        pieces, uses = loaded(ranks_file), np.zeros_like(shared.value)
        for batch in batches:
            weight = np.zeros((batch.num_rows, len(column)))
            weight[np.arange(batch.num_rows), [column[x] for x in batch["lang"].to_pylist()]] = batch["n"].to_numpy()
            for rows, words, lengths in by_length(batch["word"]):
                uses += expected(pieces, shared.value, words, lengths, weight[rows])
        piece, lang = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(uses[piece, lang])], ["piece", "lang", "uses"])

    summed = counts.mapInArrow(expect, "piece long, lang long, uses double").groupBy("piece", "lang").agg(F.sum("uses").alias("uses"))
    found = summed.toPandas()
    new = np.full_like(prob, SMOOTHING)
    new[found["piece"], found["lang"]] += found["uses"]
    return new / new.sum(axis=0)


def predict(docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of every row with lang_pred and score, the probability of that language given the whole text.

    lang_pred is ``und`` with score 0 for a null text, a text without a letter,
    and for every text if nothing was learned. Upper and lower case count alike.
    Repeated rows are scored alike; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    given = docs.select(*columns, F.col("text").alias("_text"))
    names = list(columns)

    def score(batches):
        m = shared.value
        pieces = loaded(m.ranks_file)
        for batch in slices(batches, "_text"):
            texts = clean(batch["_text"])
            w = split(texts)
            total = np.zeros((batch.num_rows, len(m.languages)))
            if m.languages:
                total += np.log(m.prior)
                if len(w.distinct):
                    logs = word_logs(pieces, m.prob, w.distinct)
                    for i in range(len(m.languages)):
                        sums = np.concatenate([[0.0], np.cumsum(logs[w.codes, i])])
                        total[:, i] += sums[w.bounds[1:]] - sums[w.bounds[:-1]]
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
            best, share = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            if m.languages:
                top = total.argmax(axis=1)
                odds = np.exp(total - total.max(axis=1, keepdims=True))
                best[lettered] = np.asarray(m.languages, object)[top[lettered]]
                share[lettered] = (1 / odds.sum(axis=1))[lettered]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(best, pa.string()), pa.array(share)], [*names, "lang_pred", "score"])

    schema = given.select(*columns).schema.add("lang_pred", "string").add("score", "double")
    return given.mapInArrow(score, schema)


def word_logs(pieces: Pieces, prob: np.ndarray, distinct: pa.Array) -> np.ndarray:
    """Log probability of each distinct word in each language."""
    out = np.zeros((len(distinct), prob.shape[1]))
    for rows, words, lengths in by_length(distinct):
        alpha, scales = forward(pieces, prob, words, lengths)
        out[rows] = np.log(alpha[lengths, np.arange(len(rows))]) + sum(map(np.log, scales.values()))
    return out


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is found with a probability of at least ``least``, with all their columns."""
    names = docs.columns
    clear = [f"c{i}" for i in range(len(names))]  # columns of any name may come in
    marked = predict(docs.toDF(*clear).withColumn("text", F.col(clear[names.index("text")])), model, tuple(clear))
    return marked.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(*clear).toDF(*names)
