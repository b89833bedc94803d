"""The corpus operations applied to named Parquet tables in one folder.

Every function takes the session and the folder and returns one row per
document, page or piece, with digests in place of long texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, chat, chunks, exact, packing, prefix_bpe, quality, sharding, simhash, warc
from tillroll.llm.tokens import ID_BYTES
from tillroll.session import fresh_dir
from tillroll.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file in ``folder`` (default: the
    environment's ``TOKENIZER_DIR``), read where the job starts."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids and the bytes they decode to, as digests."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_corpus(read_table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("tokens") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_by_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, special tokens recognised, and the text they
    decode to, as digests."""
    content = vocabulary("byte_bpe_50k.json").decode("utf-8")
    encoded = prefix_bpe.encode_corpus(read_table(spark, tables_dir, "documents"), content)
    return encoded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("tokens") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("tokens") / ID_BYTES).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and the smallest id
    of its group of near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    mark = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), mark.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that an earlier document holds too, in UTF-8 bytes, with
    the documents that keep it."""
    passages = chunks.repeated_passages(read_table(spark, tables_dir, "documents"))
    return passages.select(F.col("id").alias("doc_id"), "start", (F.col("stop") - F.col("start")).alias("length"), F.col("first_ids").alias("first_doc_ids"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as each of its participants would hold it."""
    views = chat.perspectives(read_table(spark, tables_dir, "conversations"))
    return views.withColumnRenamed("conversation", "conv_id")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    return exact.duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled good and free of toxic content."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def assess_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures, score and verdict."""
    docs = read_table(spark, tables_dir, "documents")
    ratios = quality.log_ratios(docs, trusted_documents(spark, tables_dir))
    found = docs.select("doc_id", quality.assessment(F.col("text"), ratios).alias("found"))
    return found.select("doc_id", *[f"found.{m}" for m in quality.MEASURES], quality.base_failed("found").alias("base_failed"), quality.kept("found").alias("kept"), "found.score")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a curve through source, language
    and length."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("row.text", F.lit(""))
    return sharding.hilbert_shards(docs, ("source", "lang", "n_chars"), shards=8).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record tells it after writing and reading."""
    folder = fresh_dir(spark, "corpus", "archives")
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_records(index, folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )
