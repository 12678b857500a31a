"""The whole pipeline on few documents, made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tests.llm.conftest import ODD

WORDS = {"en": ["the", "sea", "was", "calm", "and", "ships", "went", "out", "early", "again"],
         "de": ["der", "Wald", "stand", "still", "und", "niemand", "sprach", "ein", "lautes", "Wort"]}


def prose(r: random.Random, lang: str) -> str:
    return "\n".join(" ".join(r.choice(WORDS[lang]) + str(r.randrange(50)) for _ in range(12)) for _ in range(8))


def test_from_documents_to_sequences(spark, docs_of, scratch_dir):
    r = random.Random(4)
    rows = [(100 + i, prose(r, lang), lang, "ab"[i % 2]) for i, lang in enumerate(["en", "de"] * 20)]
    copies = [(200 + i, rows[i][1], rows[i][2], "a") for i in range(5)]
    folder = os.path.join(scratch_dir, "documents")
    docs_of(ODD + rows + copies + rows[:3]).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    found = {x.doc_id for x in packed}
    # Copies, junk and texts without words go. The mix takes more of source a than there is, and a part of b.
    own = {s: {i for i, _, _, source in rows if source == s} for s in "ab"}
    assert own["a"] <= found <= own["a"] | own["b"] and 5 < len(found & own["b"]) < 15
    places = sorted((x.sequence_id, x.offset, x.length) for x in packed)
    for (s, at, n), (t, following, _) in zip(places, places[1:], strict=False):
        assert following == (at + n if s == t else 0)


def test_empty_table(spark, docs_of, scratch_dir):
    docs_of([]).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
