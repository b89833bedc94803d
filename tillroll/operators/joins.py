"""Joins of the pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table that is broadcast to every task instead of joined by a
# shuffle: at most this many rows and about this many bytes of values.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Bytes counted for a value of a fixed-width type.
_FIXED_WIDTH = {"byte": 1, "short": 2, "int": 4, "float": 4, "date": 4, "boolean": 1}


def _value_bytes(value: Column, data_type: T.DataType) -> Column:
    kind = data_type.simpleString()
    if isinstance(data_type, T.StructType):
        return sum((_value_bytes(value[f.name], f.dataType) for f in data_type.fields), F.lit(0))
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(_FIXED_WIDTH.get(kind, 8 if kind in ("bigint", "double", "timestamp") else 16))


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows and
    about ``max_bytes`` of values (text and binary by their actual length).

    Every task measures its own rows, so the check moves none; give it a saved
    table rather than one that is costly to derive. A larger table is returned
    unmarked and joined by a shuffle (with adaptive execution splitting skewed
    partitions).
    """
    size = sum((_value_bytes(F.col(f.name), f.dataType) for f in df.schema.fields), F.lit(0))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    if rows <= max_rows and (total or 0) <= max_bytes:
        return F.broadcast(df)
    return df


PREDICTION_KEYS = ("Age", "Gender", "Product_Category")


def one_per_key(predictions: DataFrame, on: Sequence[str] = PREDICTION_KEYS) -> DataFrame:
    """Per-key predictions, with a check that no key has several rows: the job
    that derives the result stops at one that has. Written as a table, they can
    be attached to many batches without another check."""
    keys = list(on)
    values = [c for c in predictions.columns if c not in keys]
    found = predictions.groupBy(*keys).agg(F.first(F.struct(*values)).alias("_found"), F.count(F.lit(1)).alias("_rows"))
    several = F.raise_error(F.lit(f"predictions hold more than one row for some key of {keys}"))
    return found.select(*keys, F.when(F.col("_rows") > 1, several).otherwise(F.col("_found")).alias("_found")).select(*keys, "_found.*")


def attach_predictions(
    df: DataFrame, predictions: DataFrame, on: Sequence[str] = PREDICTION_KEYS, checked: bool = False
) -> DataFrame:
    """Left-join per-key predictions to full rows.

    ``predictions`` must hold one row per key, so every input row comes out
    exactly once; unless they are ``checked`` already, :func:`one_per_key` checks
    them in the join. A row with a null key column gets null predictions. Spark
    broadcasts the table when it turns out small; otherwise adaptive execution
    splits a hot key's partition.
    """
    keys = list(on)
    found = predictions if checked else one_per_key(predictions, on)
    values = F.struct(*[c for c in predictions.columns if c not in keys]).alias("_found")
    joined = df.join(found.select(*keys, values), keys, "left")
    return joined.select(*keys, *[c for c in df.columns if c not in keys], "_found.*")


def decode_labels(
    df: DataFrame,
    labels: DataFrame,
    index_col: str = "item",
    label_index: str = "index",
    label_col: str = "label",
    output: str = "Product_Type",
) -> DataFrame:
    """Turn index numbers back into names with a ``(index, label)`` table.

    The label table has one row per index (a dictionary of categories); it is
    broadcast after a row-count check. Rows whose index has no label drop out.
    """
    names = labels.select(F.col(label_index).alias(index_col), F.col(label_col).alias(output))
    return df.join(broadcast_if_small(names), index_col)
