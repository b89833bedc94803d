"""Dense indexes by falling frequency: the lookup tables behind the models.

Every index here numbers values from 0 by falling row count, ties broken by
the value's text in ascending code-point order, the order MLlib's
``StringIndexer`` uses (``frequencyDesc``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequential_index(df: DataFrame, order: Iterable[Column], name: str) -> DataFrame:
    """Number the rows of ``df`` 0..n-1 in the total order ``order``.

    Works without gathering rows in one task: the rows are range-partitioned
    and sorted, the sorted result is checkpointed (fixing partitions and
    order, and cutting lineage), each partition's row count is taken, and a
    row's number is its position in its partition plus the rows of all
    earlier partitions. Only the per-partition counts (one row per partition)
    are combined in one place.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    sizes = positioned.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    number = (F.col("_mid") - F.col("_first") + F.col("_offset")).cast("int")
    # One row per partition: a size that is bounded by the partition count.
    return positioned.join(F.broadcast(offsets), "_part").select(*df.columns, number.alias(name))


def frequency_index(df: DataFrame, col: str, index_name: str = "index", text: Column | None = None) -> DataFrame:
    """One row per distinct non-null value of ``col`` with its dense index by
    falling count, ties by ``text`` (the value itself by default) ascending."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_count"))
    tie = text if text is not None else F.col(col)
    return sequential_index(counts, [F.desc("_count"), tie.asc()], index_name).drop("_count")


def category_index_table(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Index of every categorical column: ``(column, value, index)``.

    For each column, its distinct non-null values numbered by falling count
    (ties by text), plus one row with a null value whose index is the number
    of distinct values: the slot shared by missing and unseen values.

    The values of all columns are counted in one pass (one unpivot, one
    partially aggregated shuffle). Ranking happens per column; a column's
    group holds its distinct values, which for a model's categorical input is
    a small, bounded set.
    """
    cols = list(cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.explode(pairs).alias("_kv")).select("_kv.column", "_kv.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_count"))
    # One slot row per column, ranked after every real value.
    slots = (
        df.sparkSession.range(1)
        .select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column"))
        .select("column", F.lit(None).cast("string").alias("value"), F.lit(-1).cast("long").alias("_count"))
    )
    by_column = Window.partitionBy("column").orderBy(F.desc("_count"), F.asc("value"))
    return counts.unionByName(slots).select(
        "column", "value", (F.row_number().over(by_column) - 1).cast("int").alias("index")
    )
