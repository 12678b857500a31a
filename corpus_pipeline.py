"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of ``documents``; the last returns where each piece of a
document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refertrail.llm import language, line_rules, mixing, near_duplicates, packing, queries, staging


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the boilerplate lines of their hosts."""
    return line_rules.keep_good(docs)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach."""
    return language.keep_identified(docs, language.fit(docs, queries.tokenizer(queries.LANGUAGE_PIECES)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.repeated(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack(docs, queries.tokenizer(queries.WORD_PIECES))


STAGES = [
    ("quality rules", drop_poor),
    ("language identification", drop_unidentified),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``. Each stage's result is written to the shared folder and read again."""
    import uuid

    folder = f"{staging.shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    staging.delete_at_exit(spark, folder)
    return docs
