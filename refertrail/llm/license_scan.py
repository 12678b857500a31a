"""License texts and notices inside documents, by MinHash over overlapping windows.

What is looked for are whole license texts, the standard headers that licenses give for
use in files, and short notices. All are called notices here.

A notice of T shingles is looked for in windows of 2B shingles that start every B shingles, B
being the next power of two from T on, so one window holds any occurrence whole.
Window and notice then share at least a known part of their shingles, and so many MinHash bands are
compared that a window with an occurrence is retrieved with the probability asked
for. The share of the notice's shingles that the document has there decides. Licenses
quote and resemble each other, so of notices found in the same words the fullest counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refertrail.llm.words import hashes, mix, slices, split

#: Short notices by which authors put a text under a license, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

def known_notices() -> dict[str, tuple[str, ...]]:
    """By SPDX identifier: the short notice, and the texts in folder ``licenses``, <identifier>[.header].txt."""
    found = {name: (text,) for name, text in NOTICES.items()}
    for file in sorted(files("refertrail.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt").removesuffix(".header")
        found[name] = (*found.get(name, ()), file.read_text(encoding="utf-8"))
    return found


MARKS = ".,;:()[]\"'*#"


@dataclass(frozen=True)
class Scan:
    """``share`` of a notice's shingles must be there; such an occurrence is retrieved with probability ``found``."""

    words: int = 5
    share: float = 0.8
    found: float = 0.9999

    def bands(self, shingles: int, width: int) -> int:
        """Bands of one value each. A window that holds ``share`` of a notice agrees in one with probability same / (all)."""
        same = int(np.ceil(self.share * shingles))
        return int(np.ceil(np.log(1 - self.found) / np.log(1 - same / (2 * width + shingles - same))))


def shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, place) of all runs of ``n`` words, in order. Case and marks around words don't count."""
    w = split(pc.ascii_lower(texts))
    if not len(w.codes):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = mix(hashes(pc.utf8_trim(w.distinct, MARKS)))[w.codes]
    row = np.repeat(np.arange(len(texts)), w.counts)
    whole = np.flatnonzero(np.repeat(w.bounds[1:], w.counts) - np.arange(len(h)) >= n)
    joined = h[whole]
    for k in range(1, n):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + h[whole + k])
    return joined, row[whole], whole - w.bounds[row[whole]]


class Notices:
    def __init__(self, texts: Mapping[str, str | tuple[str, ...]], scan: Scan):
        each = [(name, t) for name, told in texts.items() for t in ((told,) if isinstance(told, str) else told)]
        self.scan, self.names = scan, [name for name, _ in each]
        self.sets = [np.unique(shingles(pa.array([t]), scan.words)[0]) for _, t in each]
        if short := [n for n, s in zip(self.names, self.sets, strict=True) if not len(s)]:
            raise ValueError(f"notices of fewer than {scan.words} words: {short}")
        self.widths = [1 << (len(s) - 1).bit_length() for s in self.sets]
        self.bands = [scan.bands(len(s), b) for s, b in zip(self.sets, self.widths, strict=True)]
        self.seeds = mix(np.arange(1, max(self.bands, default=0) + 1, dtype=np.uint64))
        self.least = [[mix(s ^ seed).min() for s in self.sets] for seed in self.seeds]

    def retrieved(self, h: np.ndarray) -> set[tuple[int, int]]:
        """(notice, first shingle of the window) of all windows that agree with a notice in a band."""
        found: set[tuple[int, int]] = set()
        for k, seed in enumerate(self.seeds):
            block, width = mix(h ^ seed), 1
            while True:
                window = np.minimum(block, np.append(block[1:], block[-1]))
                for i in range(len(self.sets)):
                    if self.widths[i] == width and k < self.bands[i]:
                        found |= {(i, int(j) * width) for j in np.flatnonzero(window == self.least[k][i])}
                if width >= max(self.widths):
                    break
                block = np.minimum.reduceat(block, np.arange(0, len(block), 2))
                width *= 2
        return found

    def matches(self, texts: pa.Array) -> list[tuple[int, str, int, int, float]]:
        """(row, notice, first word, word after the last, share) of each occurrence, once."""
        h, row, place = shingles(texts, self.scan.words)
        found = []
        for i, at in self.retrieved(h) if len(h) else ():
            there = np.flatnonzero(np.isin(h[at:at + 2 * self.widths[i]], self.sets[i])) + at
            for r in np.unique(row[there]):  # a window may reach into the next document
                own = there[row[there] == r]
                same = len(np.unique(h[own]))
                if same >= self.scan.share * len(self.sets[i]):
                    found.append((-same, -same / len(self.sets[i]), int(own[0]), i, own))
        # Neighbouring windows may hold parts of the same occurrence, and similar notices the same words; the fullest stands for all.
        taken, out = np.zeros(len(h), bool), []
        for _, share, _, i, own in sorted(found, key=lambda x: x[:4]):
            free = own[~taken[own]]
            if 2 * len(free) > len(own):
                taken[free] = True
                out.append((int(row[own[0]]), self.names[i], int(place[free[0]]), int(place[free[-1]]) + self.scan.words, -share))
        return sorted(out)


def find(docs: DataFrame, notices: Mapping[str, str | tuple[str, ...]] | None = None, scan: Scan = Scan()) -> DataFrame:
    """(doc_id, license, first_word, end_word, share) of each notice in ``docs`` (doc_id, text).

    ``notices`` has one or more texts by license; the default is ``known_notices()``. Words are counted from 0. Null texts and those with fewer than ``scan.words`` words have none. Repeated
    rows give their rows each; an empty table gives an empty result; other columns are ignored.
    """
    told = known_notices() if notices is None else dict(notices)

    def look(batches):
        known = Notices(told, scan)
        for b in slices(batches):
            found = known.matches(pc.fill_null(b["text"], ""))
            row, name, first, end, share = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(first, pa.int64()),
                 pa.array(end, pa.int64()), pa.array(share, pa.float64())], ["doc_id", "license", "first_word", "end_word", "share"])

    return docs.select("doc_id", "text").mapInArrow(look, "doc_id long, license string, first_word long, end_word long, share double")
