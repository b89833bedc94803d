"""Exact deduplication: one document of each group of equal texts stays.

Two texts are equal when they agree after white space is deleted. Groups are
combined in three steps, each comparing whole texts beside their digest:
copies within a task, then within one of several salts of a digest, then the
winners of all salts. A text that fills a third of the table therefore never
meets in one task: each task sends on at most one row of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import keep_first, row_key, written
from tillroll.operators.joins import broadcast_if_small

SPACE = r"[\x20\x09-\x0D]+"
SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _rows(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("length"),
        F.regexp_replace(text, SPACE, "").alias("content"),
    )
    return rows.withColumn("digest", digest(F.col("content")))


def _winners(rows: DataFrame) -> DataFrame:
    # The longest original text wins, then the smallest id; a missing id loses.
    first = F.min(F.struct(-F.col("length"), F.col("id").isNull(), F.col("id"))).alias("first")
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id", "length"), F.lit(SALTS)))
        .groupBy("digest", "salt", "content")
        .agg(first, F.count("*").alias("rows"))
    )
    return (
        salted.groupBy("digest", "content")
        .agg(F.min("first").alias("first"), F.sum("rows").alias("group_size"))
        .select("digest", "content", F.col("first.id").alias("keep_id"), "group_size")
    )


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """One row per document: ``(id, keep_id, group_size, digest)``.

    ``keep_id`` is the document of the group that stays: the longest original
    text, then the smallest id. A missing text counts as empty, and all empty
    texts form one group. A row without an id stays only if its whole group has
    none. Repeated rows count each time in ``group_size``. Other columns are
    not read. An empty table gives an empty result.
    """
    rows = _rows(docs, id_col, text_col, digest)
    groups = written(_winners(rows).drop("content"), "exact-groups")
    keys = ["digest"]
    if not groups.groupBy("digest").count().where("count > 1").isEmpty():
        # Different texts share a digest, so only their content tells them apart.
        groups, keys = _winners(rows), ["digest", "content"]
    return rows.join(broadcast_if_small(groups), keys).select("id", "keep_id", "group_size", "digest")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Rows that repeat both id and text count as one document and leave one row.
    Rows without an id, or with a shared one, are told apart by their texts.
    """
    keyed = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    groups = duplicate_groups(keyed, "key", "text").select(F.col("id").alias("key"), F.col("keep_id").alias("keep"))
    return keep_first(docs, written(groups, "exact-members"), id_col, text_col)
