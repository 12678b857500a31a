"""Token ids of whole texts for a lower-casing BPE tokenizer that never joins text across white space.

Such a tokenizer gives a text the ids of its words, one after the other. So each
distinct word of a batch is encoded once, and the texts are put together from
the words' ids. The tokenizer must also part ASCII letters from punctuation after
them: most words are such letters and marks, which go straight to its merges
without normalization and splitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from refertrail.llm.words import Words, ragged, slices, split

#: Bytes of text whose distinct words are encoded together, and words whose ids are laid out together.
BATCH_BYTES, LAID_OUT = 12_000_000, 1_000_000
#: Words whose ids are kept from batch to batch.
KNOWN_WORDS = 300_000
#: Words that need no more than lower case and the tokenizer's merges.
SIMPLE_WORD = r"^(?P<letters>[A-Za-z]+)(?P<marks>[.,:;!?]*)$"


def encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, ids, bounds): row ``i`` has ``ids[bounds[i]:bounds[i + 1]]``, the last of which is ``end_id``.

    Null text counts as empty. The column is called ``text``.
    """
    known = known_words(tokenizer_file)
    for batch in slices(batches, size=BATCH_BYTES):
        words = split(batch["text"])
        ids, starts, sizes = known.ids_of(words)
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(words.bounds, words.bounds[at] + LAID_OUT, side="right")) - 1)
            codes = words.codes[words.bounds[at]:words.bounds[to]]
            each = sizes[codes]
            ends = np.concatenate([[0], np.cumsum(each)])[words.bounds[at:to + 1] - words.bounds[at]]
            out = np.full(ends[-1] + to - at, end_id, np.uint32)
            bounds = ends + np.arange(to - at + 1)
            taken = np.ones(len(out), bool)
            taken[bounds[1:] - 1] = False
            out[taken] = ids[ragged(starts[codes], each)]
            yield batch.slice(at, to - at), out, bounds
            at = to


class KnownWords:
    """Ids of words, of which those that came more than once in a batch are kept for the next ones."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def ids_of(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, sizes): distinct word ``i`` has ``sizes[i]`` ids from ``starts[i]`` on."""
        at = pc.index_in(words.distinct, value_set=self.words)
        new = at.is_null()
        more, more_sizes = word_ids(self.tokenizer, words.distinct.filter(new))
        ids, sizes = np.concatenate([self.ids, more]), np.concatenate([self.sizes, more_sizes])
        place = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        new = new.to_numpy(zero_copy_only=False)
        place[new] = len(self.sizes) + np.arange(len(more_sizes))
        starts = np.cumsum(sizes) - sizes
        keep = (np.bincount(words.codes, minlength=len(words.distinct)) > 1) & new
        if len(self.words) + keep.sum() > KNOWN_WORDS:  # start again with what is frequent now
            self.words, self.ids, self.sizes = self.words[:0], self.ids[:0], self.sizes[:0]
            keep = np.bincount(words.codes, minlength=len(words.distinct)) > 1
            keep &= np.cumsum(keep) <= KNOWN_WORDS
        kept = place[keep]
        self.words = pa.concat_arrays([self.words, words.distinct.filter(pa.array(keep))])
        self.ids = np.concatenate([self.ids, ids[ragged(starts[kept], sizes[kept])]])
        self.sizes = np.concatenate([self.sizes, sizes[kept]])
        return ids, starts[place], sizes[place]


@lru_cache(maxsize=1)
def known_words(tokenizer_file: str) -> KnownWords:
    """The words of this Python worker, which serve all its tasks."""
    return KnownWords(Tokenizer.from_file(tokenizer_file))


def word_ids(tokenizer: Tokenizer, distinct: pa.Array, together: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each has."""
    simple = pc.extract_regex(distinct, SIMPLE_WORD)
    letters, marks = (pc.fill_null(pc.struct_field(simple, k), "") for k in (0, 1))
    pieces = pa.concat_arrays([pc.ascii_lower(letters), marks]).dictionary_encode()
    merges = tokenizer.model
    found = [[t.id for t in merges.tokenize(x)] for x in pieces.dictionary.to_pylist()]
    # A word is two pieces: letters and marks, or any other word as a whole and nothing.
    codes = pieces.indices.to_numpy().reshape(2, -1).copy()
    others = distinct.filter(simple.is_null())
    codes[0, simple.is_null().to_numpy(zero_copy_only=False)] = len(found) + np.arange(len(others))
    for at in range(0, len(others), together):
        found += [x.ids for x in tokenizer.encode_batch_fast(others.slice(at, together).to_pylist(), add_special_tokens=False)]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter((i for x in found for i in x), np.uint32, sizes.sum())
    in_order = codes.T.ravel()
    return ids[ragged((np.cumsum(sizes) - sizes)[in_order], sizes[in_order])], sizes[codes].sum(axis=0)
