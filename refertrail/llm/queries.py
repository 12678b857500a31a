"""Each operator applied to whole tables under one folder, with the digest columns that reports need.

Tables are Parquet datasets named ``<table>.parquet``. Tokenizer files come from
``tokenizer_dir``, which defaults to the folder in environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refertrail.llm import (
    collocations,
    language,
    license_scan,
    line_rules,
    mixing,
    near_duplicates,
    packing,
    quality_model,
    token_counts,
    token_files,
    vector_duplicates,
)
from refertrail.llm.staging import delete_at_exit, shared_folder

LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "word_bpe_49k.json"
BYTE_PIECES = "byte_bpe_50k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's fold, from its id alone, so that it stays the same when the table grows."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def line_frequency_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of every document and whether it passes the quality rules."""
    return line_rules.judge(documents(spark, folder)).drop("key")


def predicted_languages(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The language of every document, learned from two thirds of those with a label."""
    docs = documents(spark, folder)
    model = language.fit(docs.filter(fold(3) != 1), tokenizer(LANGUAGE_PIECES, tokenizer_dir))
    return language.predict(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by shingles of two words."""
    return near_duplicates.find(documents(spark, folder), near_duplicates.Likeness(words=2))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources at 5 : 2 : 1 takes."""
    return mixing.mix(documents(spark, folder), F.array("source")).select(
        "doc_id", "size", F.col("pattern_size").alias("source_size"), "target", "taken")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(documents(spark, folder), tokenizer(WORD_PIECES, tokenizer_dir))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from four fifths of the labels."""
    docs = documents(spark, folder)
    scored = quality_model.score_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"), fold(5) != 0)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every embedding, within its label."""
    return vector_duplicates.find(spark.read.parquet(f"{folder}/embeddings.parquet"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return license_scan.find(documents(spark, folder))


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Start, length and checksum of every document's ids, read back from token files in the shared folder.

    The files stay until the session ends, as the result is read from them.
    """
    path = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write(documents(spark, folder), path, tokenizer(WORD_PIECES, tokenizer_dir), end_id=2)
    delete_at_exit(spark, path)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1024 tokens."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer(BYTE_PIECES, tokenizer_dir))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most often beyond chance."""
    return collocations.mine(documents(spark, folder))
