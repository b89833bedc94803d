"""Token counts by source, language and tokenizer, kept up to date by changes.

Only changed documents are tokenised. An added text counts up, a deleted one
down, and a revised one down with its old text and up with its new one. Totals
are additive, so each batch of changes is summed and added to the totals before
it, in any order. Batches are numbered. The totals name the batches they hold,
and a batch that arrives again, after a failure say, changes nothing.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tokens import ID_BYTES, encode
from tillroll.sources.versions import mark_complete, new_version, newest_version

# Kinds of change as change feeds name them, with their sign.
SIGNS = {"insert": 1, "delete": -1, "update_preimage": -1, "update_postimage": 1}
KEYS = ("source", "lang", "tokenizer")


def token_count(text: Column, ranks: bytes) -> Column:
    """The number of tokens of a text by the vocabulary whose rank file's content
    is ``ranks``; a missing text has none."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(encode(text.as_py(), ranks)) // ID_BYTES for text in texts], pa.int64())

    return count(text)


def apply_batch(changes: DataFrame, store: str, number: int, version: str) -> None:
    """Add the changes of batch ``number`` to the totals in ``store``.

    ``changes`` has ``change`` (see ``SIGNS``), ``source``, ``lang`` and
    ``tokens`` (see :func:`token_count`); other columns are not read. ``version``
    names the tokenizer. A missing source or language is a group of its own, and
    a missing count is zero. Rows count as often as they occur. An empty batch
    only counts as applied. A batch may come late, after ones with higher
    numbers. One whose number was applied before changes nothing. Batches are
    applied one at a time.
    """
    spark = changes.sparkSession
    last = newest_version(spark, store)
    applied = spark.createDataFrame([(number,)], "batch long")
    if last:
        before = spark.read.parquet(f"{last.path}/batches")
        if not before.where(F.col("batch") == number).isEmpty():
            return
        applied = applied.unionByName(before)
    sign = F.element_at(F.create_map(*[F.lit(x) for pair in SIGNS.items() for x in pair]), F.col("change"))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))
    documents = F.coalesce(sign, unknown.cast("int")).cast("long")
    added = changes.select(
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(version).alias("tokenizer"),
        documents.alias("documents"),
        (documents * F.coalesce("tokens", F.lit(0))).alias("tokens"),
    )
    if last:
        added = added.unionByName(spark.read.parquet(f"{last.path}/totals"))
    place = new_version(store, last.number + 1 if last else 1)
    added.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(f"{place.path}/totals")
    applied.coalesce(1).write.parquet(f"{place.path}/batches")
    mark_complete(spark, place)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``(source, lang, tokenizer, documents, tokens)`` after the batches so far."""
    last = newest_version(spark, store)
    if last is None:
        raise FileNotFoundError(f"no complete totals in {store}")
    return spark.read.parquet(f"{last.path}/totals")
