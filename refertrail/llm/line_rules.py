"""Quality rules: base counts of each text, and lines that recur across the documents of a host.

Everything here is DataFrame functions. Base rules reject texts with few words
or with mostly repeated three-word windows. Then each line is normalised and
hashed, and the documents of the same host that hold it are counted. Lines over
the limit are boilerplate and are removed; a document that keeps too little
of its own text is rejected.

Copies of one document must not turn its lines into boilerplate: removing copies
is the task of de-duplication. Exact copies count as one document. Altered copies
show by what else they hold: around boilerplate the documents' own lines, those that
are rare in the host, differ from document to document; around a copied line they
are the same but for a few words. So a line is boilerplate only if enough of its
documents differ in the smallest hash among the starts and ends of their own lines,
which a changed word mostly leaves as they are. Documents with next to no text of
their own are compared by the smallest hash among the other lines they share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
#: Characters at the start and end of a line by which altered copies of it are known.
EDGE = 16


@dataclass(frozen=True)
class LineLimits:
    """Limits of the rules.

    A line is boilerplate if, in one host, it stands among more than ``max_hosted``
    different surroundings and these are at least ``min_differing`` of its documents.
    Lines that no more than ``max_hosted`` documents hold are a document's own; they tell
    its surroundings if they make up at least ``min_own`` of its characters.
    A text that keeps less than ``min_left`` of its characters is rejected.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    max_hosted: int = 20
    min_differing: float = 0.3
    min_own: float = 0.05
    min_left: float = 0.3


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def normal(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(BLANKS)))


def line_hash(host: Column, line: Column) -> Column:
    return F.xxhash64(host, normal(line))


def window_hashes(word: Column) -> Column:
    """A hash for each window of three words; null with fewer than four words, where none can repeat."""
    following = F.arrays_zip(word.alias("a"), F.slice(word, 2, F.size(word)).alias("b"), F.slice(word, 3, F.size(word)).alias("c"))
    hashed = F.transform(following, lambda x: F.xxhash64(x["a"], x["b"], x["c"]))
    return F.when(F.size(word) >= 4, F.slice(hashed, 1, F.greatest(F.size(word) - 2, F.lit(0))))


def repeated_words(ranked: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text, each word counted once.

    ``ranked`` holds the hash and place of each window, sorted, or null if none repeats. It must be a column of its
    own, not an expression, or it is worked out again at each use.
    """
    n = F.greatest(F.size(ranked) - 1, F.lit(0))
    alike = F.zip_with(F.slice(ranked, 1, n), F.slice(ranked, 2, n),
                       lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(alike, lambda x: x.isNotNull()))))
    # Each window adds its three words, less those that the next repeated window covers too.
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return F.coalesce(covered, F.lit(0)).cast("long")


def base_counts(docs: DataFrame, limits: LineLimits, key: Column) -> DataFrame:
    """One row per document: its key, base counts and lines, each with its hash in the host, length and edge."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        F.col("doc_id"), F.col("source").alias("host"), key.alias("key"), text.alias("text"),
        words(text).alias("word"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("line"))
    hashed = split.select(
        "doc_id", "host", "key", "text", "line", F.size("word").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "word")).cast("long").alias("word_chars"), window_hashes(F.col("word")).alias("windows"))
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    ranked = hashed.withColumn("ranked", F.when(some_repeat, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    counted = ranked.select(
        "doc_id", "key", "n_words",
        "word_chars",
        (F.size(F.split("text", SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        (F.size("line") - F.size(F.array_distinct("line"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("ranked")).alias("n_repeat_words"),
        F.transform(F.transform("line", lambda x: F.struct(
            line_hash(F.col("host"), x).alias("h"), F.length(x).alias("size"), normal(x).alias("text"))), lambda x: F.struct(
            x["h"].alias("h"), x["size"].alias("size"),
            F.least(F.xxhash64(F.substring(x["text"], 1, EDGE)), F.xxhash64(F.substring(x["text"], -EDGE, EDGE))).alias("edge"),
        )).alias("lines"))
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_pct * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def boilerplate(counted: DataFrame, limits: LineLimits) -> DataFrame:
    """(content, gone): the hashes of the lines over the limits, for each content that has some."""
    from refertrail.llm.staging import cut

    lines = counted.select("content", F.inline("lines"))
    common = (lines.groupBy("h", "content").agg(F.lit(1).alias("one"))
              .groupBy("h").agg(F.count("*").alias("documents")).filter(F.col("documents") > limits.max_hosted)
              .select("h", F.lit(True).alias("common")))
    own = F.col("common").isNull()
    # Exact copies meet here; a share of characters is the same for one of them as for all.
    contents = cut(lines.join(common, "h", "left").groupBy("content").agg(
        F.min(F.when(own, F.col("edge"))).alias("edge"),
        (F.sum(F.when(own, F.col("size")).otherwise(0)) / F.sum("size")).alias("own_share"),
        F.sort_array(F.collect_set(F.when(~own, F.col("h")))).alias("shared")).filter(F.size("shared") > 0))
    other = F.get(F.array_remove(F.slice("shared", 1, 2), F.col("h")), F.lit(0))
    around = F.when(F.col("own_share") >= limits.min_own, F.col("edge")).otherwise(F.coalesce(other, "edge"))
    held = contents.select("*", F.explode("shared").alias("h")).select("content", "h", around.alias("around"))
    over = (held.groupBy("h", "around").agg(F.count("*").alias("documents"))
            .groupBy("h").agg(F.count("*").alias("hosted"), F.sum("documents").alias("documents"))
            .filter((F.col("hosted") > limits.max_hosted) & (F.col("hosted") >= limits.min_differing * F.col("documents")))
            .select("h"))
    return held.join(over, "h").groupBy("content").agg(F.collect_set("h").alias("gone"))


def judge(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Base counts and verdict of every row of ``docs`` (doc_id, text, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, left_share (of its characters outside shared lines; null
    where base rules failed) and the row's ``key``. Null text counts as
    empty (rejected: no words); a null source is a host of its own; repeated rows
    get the same verdict, one row each; an empty table gives an empty result.
    Other columns are ignored.
    """
    return verdicts(docs, limits).drop("gone")


def verdicts(docs: DataFrame, limits: LineLimits) -> DataFrame:
    """What ``judge`` returns, with the hashes of the lines to remove in ``gone`` (null if there are none)."""
    from refertrail.llm.staging import cut

    counted = cut(base_counts(docs, limits, row_key()).withColumn("content", F.xxhash64("lines.h")))
    gone = boilerplate(counted, limits)  # lines of texts that fail the base rules count too
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + x["size"])
    left = F.filter("lines", lambda x: ~F.array_contains("gone", x["h"]))
    share = F.when(F.col("gone").isNull(), 1.0).otherwise(size(left) / size(F.col("lines")))
    return (counted.join(gone, "content", "left")
            .withColumn("left_share", F.when(~F.col("base_failed"), share))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("left_share") >= limits.min_left)).alias("kept"),
                    "left_share", "key", "gone"))


def row_key() -> Column:
    """Names a row by its id, source and text; equal rows share it."""
    part = lambda c: F.coalesce(F.xxhash64(F.col(c)), F.lit(0)) + F.col(c).isNull().cast("long")
    return F.struct(F.xxhash64(part("doc_id"), part("source"), part("text")).alias("a"),
                    F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias("b"))


def keep_good(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns; ``text`` is without the lines over the limits.

    The other lines stay as they are, blank ones too.
    """
    changes = (verdicts(docs, limits).filter(~F.col("kept") | F.col("gone").isNotNull())
               .groupBy(F.col("key").alias("_key")).agg(F.first("kept").alias("_kept"), F.first("gone").alias("_gone")))
    rest = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_gone", line_hash(F.col("source"), x)))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return (docs.join(changes, row_key() == F.col("_key"), "left").filter(F.coalesce("_kept", F.lit(True)))
            .withColumn("text", text).select(*docs.columns))
