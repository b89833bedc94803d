"""Shards along a Hilbert curve, so that a filter on any of several metadata
columns skips most files.

Each column is cut into equally filled ranges, which makes every document a
cell of a small grid. Documents are sorted by their cell's place on the Hilbert
curve through that grid and the sorted table is cut into runs of equal length.
Neighbours on the curve are neighbours in every column, so each run covers a
compact box of values.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import numbered, partition_offsets, written

# The grid is held as one lookup table of 2**bits cells in every task.
MAX_GRID_BITS = 14


def hilbert_place(cell: Sequence[int], bits: int) -> int:
    """A cell's place on the Hilbert curve through a grid of side ``2**bits``.

    Level by level from the coarsest, the halves of the cube that holds the
    cell are read off as a Gray code, and the finer coordinates are mirrored or
    swapped the way the curve enters that part.
    """
    axes = list(cell)
    for level in range(bits - 1, 0, -1):
        half, finer = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            if axes[i] & half:
                axes[0] ^= finer
            else:
                swap = (axes[0] ^ axes[i]) & finer
                axes[0] ^= swap
                axes[i] ^= swap
    place = parity = 0
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            place = place << 1 | parity
    return place


def _cuts(df: DataFrame, col: str, ranges: int) -> list:
    """The values that cut a column into equally filled ranges, each the last of
    its range. Texts are compared whole."""
    value, shares = F.col(f"`{col}`"), [i / ranges for i in range(1, ranges)]
    if not isinstance(df.schema[col].dataType, T.StringType):
        return df.agg(F.percentile_approx(value.cast("double"), shares)).first()[0] or []
    # Rows are summed up along the sorted distinct texts, part by part.
    counts = df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count("*").alias("rows"))
    ordered = written(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "text-counts")
    offsets = partition_offsets(ordered.groupBy("part").agg(F.sum("rows").alias("rows")), "part", "rows")
    total = ordered.agg(F.sum("rows")).first()[0] or 0
    upto = F.col("offset") + F.sum("rows").over(Window.partitionBy("part").orderBy("value"))
    reached = ordered.join(offsets, "part").select("value", upto.alias("upto"))
    return [c for c in reached.agg(*[F.min(F.when(F.col("upto") >= total * s, F.col("value"))).alias(f"c{i}") for i, s in enumerate(shares)]).first() if c is not None]


def hilbert_shards(
    docs: DataFrame, dimensions: Sequence[str], shards: int, id_col: str = "doc_id", bits: int = 4
) -> DataFrame:
    """``(row, shard, slot)``: every row of ``docs`` as a struct, its shard from
    0 and its place there from 0, without gaps.

    Row counts of the shards differ by one at most. Missing values lie in the
    first range of their column. Equal cells are ordered by ``id_col``, so a
    value that a third of the rows share is spread over several shards; rows
    that repeat an id keep any order among themselves. An empty table gives an
    empty result. Written with ``partitionBy("shard")``, each folder's Parquet
    statistics then cover a small part of every dimension.
    """
    if bits * len(dimensions) > MAX_GRID_BITS:
        raise ValueError(f"a grid of {len(dimensions)} columns at {bits} bits has more than 2**{MAX_GRID_BITS} cells")
    cell = F.lit(0)
    for name in dimensions:
        above = sum((F.coalesce(F.col(f"`{name}`") > b, F.lit(False)).cast("int") for b in _cuts(docs, name, 2**bits)), F.lit(0))
        cell = cell * 2**bits + above
    curve = F.lit([hilbert_place(c, bits) for c in product(range(2**bits), repeat=len(dimensions))])
    rows = numbered(docs, F.element_at(curve, cell + 1), F.col(id_col))
    total = docs.count()
    shard = F.expr(f"CAST(index * {shards} DIV {max(total, 1)} AS INT)")
    # A shard begins at the first index that the division above gives it.
    begin = F.expr(f"(shard * {total}L + {shards - 1}) DIV {shards}")
    return rows.withColumn("shard", shard).select("row", "shard", (F.col("index") - begin).alias("slot"))
