"""Packing documents into training sequences by first-fit decreasing.

A document is cut into full sequences and a rest. All pieces are dealt at random
into groups of bounded size, and each group is packed by itself: pieces go, longest
first, into the first sequence with enough room. A tournament tree over the room
left in each sequence finds it in logarithmic time.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail.llm.encoding import encoded
from refertrail.llm.staging import cut

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length; every length is between 1 and ``capacity``."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)  # room[n] is the larger of room[2n] and room[2n + 1]; the leaves are the bins
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids, of which only a document's last may be shorter; ``with_ids`` adds the ids."""
    def cut_up(batches):
        for rows, ids, bounds in encoded(batches, tokenizer_file, end_id):
            sizes = np.diff(bounds)
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(len(n)), n)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * capacity
            length = np.minimum(capacity, sizes[row] - start)
            raw = [ids[a:a + k].astype("<u4").tobytes() for a, k in zip(bounds[row] + start, length, strict=True)]
            columns = [rows["doc_id"].take(pa.array(row)), pa.array(start), pa.array(length),
                       pa.array([zlib.crc32(x) for x in raw], pa.int64()), pa.array(sizes[row])]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(raw, pa.binary())] * with_ids, names + ["ids"] * with_ids)

    return docs.select("doc_id", "text").mapInArrow(cut_up, PIECES + ", ids binary" * with_ids)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
         group: int = 4096, seed: int = 17, with_ids: bool = False) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its sequence_id and its offset there.

    A document's ids are those of its whole text and ``end_id``; a null text
    counts as empty and still has that one id. Each row is packed, repeated rows and rows
    without a doc_id too. An empty table gives an empty result; other columns are
    ignored. ``group`` is the mean number of pieces packed together. With ``with_ids``, :func:`sequences`
    can write out the sequences.
    """
    cut_pieces = cut(pieces(docs, tokenizer_file, capacity, end_id, with_ids))
    groups = max(1, round(cut_pieces.count() / group))

    def fit(one: pa.Table) -> pa.Table:
        one = one.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(one["length"].to_numpy(), capacity)
        ids = one["group"].to_numpy() * 2**32 + bins
        return one.drop_columns(["group"]).append_column("offset", pa.array(offsets)).append_column("sequence_id", pa.array(ids))

    dealt = cut_pieces.withColumn("group", F.floor(F.rand(seed) * groups))
    return dealt.groupBy("group").applyInArrow(
        fit, PIECES + ", ids binary" * with_ids + ", offset long, sequence_id long")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, doc_ids): the ids of each sequence as little-endian 32-bit integers, without padding."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("p")).select(
        "sequence_id", F.aggregate("p.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"), F.col("p.doc_id").alias("doc_ids"))
