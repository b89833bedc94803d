"""Intermediate tables and row numbers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small
from tillroll.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later steps then read the same rows whatever becomes of the executors, and
    expensive work above this point runs once.
    """
    path = fresh_dir(df.sparkSession, "corpus", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(row_id: Column, text: Column) -> Column:
    """What tells documents apart when ids are missing or shared: the id and the
    text's digest. Keys order by id, missing ones last."""
    return F.struct(row_id.isNull().alias("missing"), row_id.alias("id"), F.unhex(F.sha2(text, 256)).alias("mark"))


def keep_first(docs: DataFrame, groups: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose key is the one that their group keeps.

    ``groups`` is a saved table ``(key, keep)`` with a line for every row, both
    made by ``row_key``. Rows that repeat a key leave one row.
    """
    key = row_key(docs[id_col], docs[text_col])
    dropped = groups.where("key <> keep").select(F.col("key").alias("dropped_key")).distinct()
    kept = docs.join(broadcast_if_small(dropped), key == F.col("dropped_key"), "left_anti")
    repeated = groups.where("key = keep").groupBy("key").count().where("count > 1").select(F.col("key").alias("repeated_key"))
    if repeated.isEmpty():
        return kept
    again = key == F.col("repeated_key")
    once = kept.join(broadcast_if_small(repeated), again, "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(broadcast_if_small(repeated), again, "left_anti").unionByName(once)


def partition_offsets(sizes: DataFrame, part: str, size: str) -> DataFrame:
    """For per-partition totals, the sum over all earlier partitions.

    ``sizes`` has one row per partition, so the single-task running sum and the
    broadcast of the result are bounded by the number of partitions.
    """
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(sizes.select(part, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("offset")))


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Number rows from 0 in the order given: ``(row, index)``, ``row`` a struct
    of all columns.

    Rows are range-partitioned, sorted and written; a row's number is its place
    in its partition plus the rows of all earlier partitions. ``order`` should
    end in a unique column, which also spreads frequent values.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    places = ranged.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.monotonically_increasing_id().alias("place"))
    stored = written(places, "numbered").withColumn("part", F.shiftright("place", 33))
    offsets = partition_offsets(stored.groupBy("part").agg(F.count("*").alias("rows")), "part", "rows")
    index = F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1)
    return stored.join(offsets, "part").select("row", index.alias("index"))
