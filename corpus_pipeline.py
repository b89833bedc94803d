"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and its result is written before the next one starts. All
but the last return documents with their columns. Missing and empty texts are
rejected by the first stage, rows without an id are told apart by their texts,
and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import chunks, exact, jobs, packing, quality, simhash
from tillroll.llm.tables import written
from tillroll.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the score reject."""
    return quality.keep_good(docs, jobs.trusted_documents(spark, tables_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one further up, holds too."""
    return chunks.drop_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay all documents end to end in sequences of 2,048 tokens."""
    return packing.sequences(packing.pack(docs, jobs.vocabulary("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
