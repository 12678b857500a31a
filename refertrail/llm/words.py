"""Splitting Arrow batches of texts into words at ASCII white space, with each distinct word held once."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on together, unless a single text is longer.
SLICE_BYTES = 12_000_000


@dataclass
class Words:
    """``distinct[codes[bounds[i]:bounds[i + 1]]]`` are the words of text ``i``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that memory does not follow the row count."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            give_back()
            at = to


def give_back() -> None:
    """Returns freed memory to the system. Python workers wait for further tasks beside a JVM that needs it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries hold on to memory
        trim(0)


def split(texts: pa.Array) -> Words:
    """Words of each text: maximal runs without space, tab, line feed, vertical tab, form feed or carriage return."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty word
        real = codes != empty
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        codes = codes[real]
    return Words(coded.dictionary, codes, bounds)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for every ``i``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def byte_matrix(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of strings no longer than ``width``, padded with zeros to a matrix, and their lengths."""
    raw = strings.cast(pa.binary())
    lengths = pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(raw), width), np.uint8)
    flat = np.frombuffer(b"".join(raw.to_pylist()), np.uint8)
    out[np.repeat(np.arange(len(raw)), lengths), ragged(np.zeros(len(raw), np.int64), lengths)] = flat
    return out, lengths


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same on every machine."""
    import pandas as pd

    return pd.util.hash_array(np.asarray(strings.to_pylist(), dtype=object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
