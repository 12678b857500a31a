"""Token counts by a finite-state transducer compiled from a byte-pair tokenizer.

Reading a word byte by byte, the last token of the part read so far is unique: it
is the longest vocabulary entry ending here that byte-pair merging leaves apart from the last
token before it. What later tokens can depend on is finite: the entries that are begun and not ended,
each with the last token before it and the number of tokens up to there. These
sets are the transducer's states. A transition on a byte emits by how much the
token count changes, which may be negative. States are compiled when first met.

Texts are cut before a single space that starts a word, where no token crosses.
Each distinct piece is run once a batch. Long words are cut into chunks: each chunk is a map from
the state it is entered in to the state it ends in and its count, and the maps
are composed along the word in a scan over all chunks at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refertrail.llm.words import byte_matrix, ragged, slices

#: How the tokenizer splits a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Bytes run in one chunk; states compiled before the table starts anew.
CHUNK, MOST_STATES = 32, 500_000


def byte_names() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            told = json.load(f)
        name = byte_names()
        spell = lambda s: bytes(name[c] for c in s)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        self.rank = {(spell(a), spell(b)): i for i, (a, b) in enumerate(pairs)}
        self.special = [t["content"] for t in told["added_tokens"]]
        self.tokens = {bytes([i]) for i in range(256)} | {a + b for a, b in self.rank}
        self.begun = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.apart_known: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states = {((b"", b"", 0),): 0}
        self.members = list(self.states)
        self.known = {t: t for t in self.tokens | self.begun}  # one object for each entry, whatever states hold it
        self.transitions: list[tuple[int, int, int]] = []
        self.lay_out(1 << 16)

    def lay_out(self, size: int) -> None:
        """An open-addressed hash table of (state, byte) in arrays, at most half full."""
        self.size = size
        self.key, self.to, self.emit = np.full(size, -1, np.int64), np.zeros(size, np.int32), np.zeros(size, np.int8)
        for t in self.transitions:
            self.put(*t)

    def slot(self, key):
        return (key * 0x9E3779B1 >> 15) & (self.size - 1)

    def put(self, key: int, to: int, emit: int) -> None:
        at = self.slot(key)
        while self.key[at] >= 0:
            at = (at + 1) & (self.size - 1)
        self.key[at], self.to[at], self.emit[at] = key, to, emit

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the table, or -1."""
        at = self.slot(keys)
        there = self.key[at]
        off = np.flatnonzero((there != keys) & (there >= 0))
        while len(off):
            at[off] = (at[off] + 1) & (self.size - 1)
            there = self.key[at[off]]
            off = off[(there != keys[off]) & (there >= 0)]
        at[self.key[at] < 0] = -1
        return at

    def merged(self, text: bytes) -> list[bytes]:
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:], strict=False), key=lambda p: self.rank.get(p, 1 << 30))
            if best not in self.rank:
                break
            out, i = [], 0
            while i < len(parts):
                if i + 1 < len(parts) and (parts[i], parts[i + 1]) == best:
                    out.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def apart(self, a: bytes, b: bytes) -> bool:
        """Whether merging leaves the tokens a and b as they are when they stand side by side."""
        if (a, b) not in self.apart_known:
            self.apart_known[a, b] = self.merged(a + b) == ([a, b] if a else [b])
        return self.apart_known[a, b]

    def compile(self, state: int, byte: int) -> None:
        """Adds the transition from ``state`` on ``byte``. A member is (entry begun, last token before it, count up to there)."""
        grown = [(begun + bytes([byte]), last, n) for begun, last, n in self.members[state]]
        ended, last, before = next(x for x in grown if x[0] in self.tokens and self.apart(x[1], x[0]))
        now = before + 1
        members = tuple((self.known[t], last, n - now) for t, last, n in grown if t in self.begun) + ((b"", self.known[ended], 0),)
        if members not in self.states:
            self.states[members] = len(self.members)
            self.members.append(members)
        self.transitions.append((state * 256 + byte, self.states[members], now))
        if 2 * len(self.transitions) > self.size:
            self.lay_out(2 * self.size)
        else:
            self.put(*self.transitions[-1])

    def run(self, entry: np.ndarray, chunks: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The maps of all chunks (sorted by falling length) at their entry states: exit states and counts."""
        state, count = entry.copy(), np.zeros(len(entry), np.int64)
        for at in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-lengths, -at, side="left"))
            keys = state[:n] * 256 + chunks[:n, at]
            found = self.find(keys)
            if (found < 0).any():
                for key in np.unique(keys[found < 0]).tolist():
                    self.compile(key >> 8, key & 255)
                found = self.find(keys)
            count[:n] += self.emit[found]
            state[:n] = self.to[found]
        return state, count

    def counts(self, words: pa.Array) -> np.ndarray:
        """Tokens of each word; no word is split any further before merging."""
        if len(self.members) > MOST_STATES:
            self.reset()
        raw = words.cast(pa.binary())
        sizes = pc.binary_length(raw).to_numpy(zero_copy_only=False)
        out = np.zeros(len(words), np.int64)
        long = np.flatnonzero(sizes > CHUNK)
        short = np.flatnonzero(sizes <= CHUNK)
        short = short[np.argsort(-sizes[short], kind="stable")]
        for at in range(0, len(short), 100_000):
            rows = short[at:at + 100_000]
            bytes_, lengths = byte_matrix(raw.take(pa.array(rows)), CHUNK)
            out[rows] = self.run(np.zeros(len(rows), np.int64), bytes_, lengths)[1]
        if len(long):
            out[long] = self.scanned(raw.take(pa.array(long)).to_pylist())
        return out

    def scanned(self, words: list[bytes]) -> np.ndarray:
        """Tokens of long words: their chunks' maps, composed in a prefix scan.

        A different chunk is mapped once, from each state in which it may be entered: that of a word's start, and those in which
        a chunk before it may end. The state forgets what lies further back than the longest token, and chunks of a repeated
        character are all alike, so these are few.
        """
        cuts = pa.array([w[i:i + CHUNK] for w in words for i in range(0, len(w), CHUNK)], pa.binary()).dictionary_encode()
        chunk, many = cuts.indices.to_numpy().astype(np.int64), np.int64(1) << 32
        owner = np.repeat(np.arange(len(words)), [-(-len(w) // CHUNK) for w in words])
        follows = np.flatnonzero(owner[1:] == owner[:-1])
        before, after = np.unique(np.stack([chunk[follows], chunk[follows + 1]]), axis=1)
        contents, lengths = byte_matrix(cuts.dictionary, CHUNK)
        maps = np.zeros((3, 0), np.int64)  # chunk and entry in one number, exit, tokens
        new = np.arange(len(lengths)) * many
        while len(new):
            new = new[np.argsort(-lengths[new // many], kind="stable")]
            leave, count = self.run(new % many, contents[new // many], lengths[new // many])
            maps = np.concatenate([maps, [new, leave, count]], axis=1)
            maps = maps[:, np.argsort(maps[0])]
            first, last = np.searchsorted(maps[0], before * many), np.searchsorted(maps[0], (before + 1) * many)
            at = ragged(first, last - first)
            new = np.setdiff1d(np.repeat(after, last - first) * many + maps[1, at], maps[0])
        # One node for each place and each state in which it may be entered; the scan doubles the way that it sums up.
        first = np.searchsorted(maps[0], chunk * many)
        choices = np.searchsorted(maps[0], (chunk + 1) * many) - first
        start = np.cumsum(choices) - choices
        at, place = ragged(first, choices), np.repeat(np.arange(len(chunk)), choices)
        total, onward = np.append(maps[2, at], 0), np.full(len(at) + 1, len(at))
        inner = np.flatnonzero(np.isin(place, follows))
        following = place[inner] + 1
        onward[inner] = start[following] + np.searchsorted(maps[0], chunk[following] * many + maps[1, at[inner]]) - first[following]
        while (onward != len(at)).any():
            total += total[onward]
            onward = onward[onward]
        return total[start[np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))]]


def pieces(text: str) -> Iterator[str]:
    """The text cut before single spaces that start a word; each piece but the first lacks that space."""
    held = None
    for part in text.split(" "):
        if held is None:
            held = part
        elif part and not part[0].isspace():
            yield held
            held = part
        else:
            held += " " + part
    yield held or ""


@lru_cache(maxsize=1)
def compiled(tokenizer_file: str) -> Transducer:
    """The transducer of this Python worker, which keeps its states from task to task."""
    return Transducer(tokenizer_file)


def count_texts(transducer: Transducer, texts: pa.Array) -> np.ndarray:
    """Tokens of every text. Strings of special tokens count as one token, as the tokenizer takes them by default."""
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    spaced = np.ones(len(codes), bool)
    spaced[bounds[:-1]] = False
    # A space before other white space or the end starts no word. Texts with one are cut by hand.
    bare = pc.match_substring_regex(coded.dictionary, r"^($|[\s\x0b\x1c-\x1f\x85\p{Z}])").to_numpy(zero_copy_only=False).astype(bool)
    odd = np.unique(owner[spaced & bare[codes]])
    even = ~np.isin(owner, odd)
    parts = [coded.dictionary]
    if len(odd):
        by_hand = [(i, k > 0, p) for i in odd.tolist() for k, p in enumerate(pieces(texts[i].as_py()))]
        who, after_space, part = zip(*by_hand, strict=True)
        parts.append(pa.array(part, pa.string()))
        owner, spaced = np.append(owner[even], who), np.append(spaced[even], after_space)
        codes = np.append(codes[even], len(coded.dictionary) + np.arange(len(part)))
    used, codes = np.unique(codes * 2 + spaced, return_inverse=True)
    found = pa.concat_arrays(parts).take(pa.array(used >> 1))
    found = pc.if_else(pa.array((used & 1).astype(bool)), pc.binary_join_element_wise(" ", found, ""), found)
    return np.bincount(owner, piece_counts(transducer, found)[codes], len(texts)).astype(np.int64)


def piece_counts(transducer: Transducer, found: pa.Array) -> np.ndarray:
    """Tokens of each piece. Most pieces are one word; the others are split first."""
    out = np.zeros(len(found), np.int64)
    one_word = pc.match_substring_regex(found, r"^ ?\p{L}+$").to_numpy(zero_copy_only=False).astype(bool)
    out[one_word] = transducer.counts(found.filter(pa.array(one_word)))
    special = regex.compile("|".join(map(regex.escape, transducer.special)) or r"(?!)")
    words, sizes = [], []
    for i, piece in zip(np.flatnonzero(~one_word), found.filter(pa.array(~one_word)).to_pylist(), strict=True):
        got = SPLIT.findall(piece)
        if special.search(piece):
            got = [w for part in special.split(piece) for w in SPLIT.findall(part)]
            out[i] = len(special.findall(piece))
        words += got
        sizes.append(len(got))
    coded = pa.array(words, pa.string()).dictionary_encode()
    counts = transducer.counts(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
    out[~one_word] += np.bincount(np.repeat(np.arange(len(sizes)), sizes), counts, len(sizes)).astype(np.int64)
    return out


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of the whole text of every row of ``docs`` (doc_id, text).

    A null text counts as empty and has no tokens. Repeated rows are counted
    each; an empty table gives an empty result; other columns are ignored.
    """
    def count(batches):
        transducer = compiled(tokenizer_file)
        for batch in slices(batches):
            texts = pc.fill_null(batch["text"], "")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), pa.array(count_texts(transducer, texts))],
                ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
