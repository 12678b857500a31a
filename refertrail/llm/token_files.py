"""Files of token ids in document order, with Elias-Fano coded boundaries.

A token file is a Parquet dataset of blocks. A block holds the ids of some
thousand documents, one after the other, and where each document ends. Ends only
grow, so each takes about two bits more than the logarithm of the mean length,
and a small table of counts finds any of them without reading the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refertrail.llm.encoding import encoded
from refertrail.llm.staging import cut, discard
from refertrail.llm.words import slices

#: Ids in a block, unless one document has more.
BLOCK_IDS = 2_000_000
BLOCK = ("part int, block long, before long, n_docs long, n_ids long, width int, ids binary, ends binary,"
         " first_id long, id_steps binary, unnamed long")


@dataclass
class EliasFano:
    """Non-decreasing integers: low bits side by side, high bits as the gaps between ones in a bit row."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray  # packed bits
    ones: np.ndarray  # ones before each GROUP bytes of ``high``

    GROUP = 64

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = np.packbits((values[:, None] >> np.arange(bits)) & 1 > 0)
        row = np.zeros((top >> bits) + n + 1, bool)
        row[(values >> bits) + np.arange(n)] = True
        return cls(n, bits, low, np.packbits(row), cls.ranks(np.packbits(row)))

    @classmethod
    def ranks(cls, high: np.ndarray) -> np.ndarray:
        padded = np.pad(high, (0, -len(high) % cls.GROUP)).reshape(-1, cls.GROUP)
        return np.concatenate([[0], np.cumsum(np.bitwise_count(padded).sum(axis=1, dtype=np.int64))])

    def __getitem__(self, i: int) -> int:
        """Value ``i`` alone, from one group of high bits."""
        group = int(np.searchsorted(self.ones, i, side="right")) - 1
        bits = np.unpackbits(self.high[group * self.GROUP:(group + 1) * self.GROUP])
        place = group * self.GROUP * 8 + int(np.flatnonzero(bits)[i - self.ones[group]])
        at = i * self.low_bits
        bits = np.unpackbits(self.low[at // 8:(at + self.low_bits + 7) // 8])[at % 8:at % 8 + self.low_bits]
        return ((place - i) << self.low_bits) + int(bits @ (1 << np.arange(self.low_bits)))

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high))[:self.count]
        bits = np.unpackbits(self.low)[:self.count * self.low_bits].reshape(self.count, self.low_bits)
        return ((places - np.arange(self.count)) << self.low_bits) + bits @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def to_bytes(self) -> bytes:
        return np.array([self.count, self.low_bits, len(self.low)], "<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> EliasFano:
        count, bits, size = np.frombuffer(raw, "<i8", 3)
        rest = np.frombuffer(raw, np.uint8, offset=24)
        return cls(int(count), int(bits), rest[:size], rest[size:], cls.ranks(rest[size:]))


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Writes the ids of all whole texts of ``docs`` (doc_id, text), each with ``end_id`` after it, to a new folder.

    Documents stand in ascending order of doc_id, rows without one first, rows of
    the same doc_id by a hash of the text. A null text counts as empty and has only ``end_id``. An
    empty table makes a file without blocks; other columns are ignored.
    """
    width = 2 if max(end_id, Tokenizer.from_file(tokenizer_file).get_vocab_size()) < 1 << 16 else 4

    def ids_of(batches):
        for rows, ids, bounds in encoded(batches, tokenizer_file, end_id):
            raw, ends = pa.py_buffer(ids.astype(f"<u{width}")), pa.py_buffer((bounds * width).astype(np.int32))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["h"], pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, raw])], ["doc_id", "h", "ids"])

    def blocks(batches):
        part, at, before = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        for batch in slices(batches, "ids"):
            held.append((batch["doc_id"], np.frombuffer(b"".join(batch["ids"].to_pylist()), f"<u{width}"), pc.binary_length(batch["ids"]).to_numpy() // width))
            if sum(len(x[1]) for x in held) >= BLOCK_IDS:
                yield block(held, part, at, before)
                at, before, held = at + 1, before + sum(len(x[1]) for x in held), []
        if held:
            yield block(held, part, at, before)

    # Texts are encoded where they are read, and only their ids are put in order. Dealing rows to ranges reads them twice, so they are stored first.
    stored = cut(docs.select("doc_id", "text", F.xxhash64("text").alias("h")).mapInArrow(ids_of, "doc_id long, h long, ids binary"))
    ordered = stored.repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h", "ids")
    ordered.select("doc_id", "ids").mapInArrow(blocks, BLOCK).write.parquet(path)
    discard(stored)


def block(held: list[tuple[pa.Array, np.ndarray, np.ndarray]], part: int, at: int, before: int) -> pa.RecordBatch:
    ids = np.concatenate([x[1] for x in held])
    names = pa.concat_arrays([x[0] for x in held])
    named = names.drop_null().to_numpy()
    first = int(named[0]) if len(named) else 0
    width = 2 if ids.max() < 1 << 16 else 4
    row = {"part": part, "block": at, "before": before, "n_docs": len(names), "n_ids": len(ids), "width": width,
           "ids": ids.astype(f"<u{width}").tobytes(), "ends": EliasFano.of(np.cumsum(np.concatenate([x[2] for x in held]))).to_bytes(),
           "first_id": first, "id_steps": EliasFano.of(named - first).to_bytes(), "unnamed": names.null_count}
    kinds = {"part": pa.int32(), "width": pa.int32(), "ids": pa.binary(), "ends": pa.binary(), "id_steps": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, pa.int64())) for k, v in row.items()], list(row))


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit integers. The driver gets one number for each task that wrote.
    """
    stored = spark.read.schema(BLOCK).parquet(path)
    sums = {r.part: r.n for r in stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    starts, total = {}, 0
    for part in sorted(sums):
        starts[part] = total
        total += sums[part]
    shared = spark.sparkContext.broadcast(starts)

    def documents(batches):
        for batch in batches:
            for b in batch.to_pylist():
                ids = np.frombuffer(b["ids"], f"<u{b['width']}").astype("<u4")
                ends = EliasFano.from_bytes(b["ends"]).values()
                begins = np.concatenate([[0], ends[:-1]])
                names = [None] * b["unnamed"] + (EliasFano.from_bytes(b["id_steps"]).values() + b["first_id"]).tolist()
                offset = shared.value[b["part"]] + b["before"]
                raw = [ids[x:y].tobytes() for x, y in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(begins + offset), pa.array(ends - begins), pa.array(raw, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
