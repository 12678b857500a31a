"""Sets of word shingles as sorted 64-bit hashes, computed for whole Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from refertrail.llm.words import hashes, mix, split


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text ``i`` has the distinct sorted ``hashes[bounds[i]:bounds[i + 1]]``.

    Words are cut at ASCII white space and A-Z count as a-z. A text with fewer
    than ``words`` words has one shingle of all its words; without words, none.
    """
    w = split(pc.ascii_lower(pc.fill_null(texts, "")))
    if not len(w.codes):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    h = mix(hashes(w.distinct))[w.codes]
    sizes = w.counts
    joined = h.copy()
    reach = np.minimum(words, sizes)  # words in each shingle of a text
    left = np.repeat(w.bounds[1:], sizes) - np.arange(len(h))  # words from here to the text's end
    reach = np.repeat(reach, sizes)
    for k in range(1, words):
        inside = np.flatnonzero((reach > k) & (left > k))
        joined[inside] = mix(joined[inside] * np.uint64(0x9E3779B97F4A7C15) + h[inside + k])
    full = left >= reach
    joined, text = joined[full], np.repeat(np.arange(len(sizes)), sizes)[full]
    ends = np.searchsorted(text, np.arange(len(sizes) + 1))
    for at, to in zip(ends[:-1], ends[1:], strict=True):
        joined[at:to].sort()
    first = np.ones(len(joined), bool)
    first[1:] = (joined[1:] != joined[:-1]) | (text[1:] != text[:-1])
    return joined[first], np.searchsorted(text[first], np.arange(len(sizes) + 1))


def signatures(h: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, together: int = 32_768) -> np.ndarray:
    """MinHash signature of every set (which must not be empty): a row for each set, a column for each seed.

    Sets are worked on in runs of about ``together`` members, which stay in the processor's cache for all seeds.
    """
    out = np.empty((len(bounds) - 1, len(seeds)), np.uint64)
    at = 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + together, side="right")) - 1)
        some, starts = h[bounds[at]:bounds[to]], bounds[at:to] - bounds[at]
        for k, seed in enumerate(seeds):
            x = (some ^ seed) * np.uint64(0xD6E8FEB86659FD93)
            x ^= x >> np.uint64(32)
            out[at:to, k] = np.minimum.reduceat(x, starts)
        at = to
    return out
