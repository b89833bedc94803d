"""Feature stages shared by the models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Categorical inputs of the segment model, in feature order.
SEGMENT_CATEGORIES: tuple[str, ...] = ("Customer_Segment", "Shipping_Method", "Income", "Gender")


def idx(col: str) -> str:
    return f"{col}_idx"


def category_indexer(cols: Iterable[str]) -> StringIndexer:
    """Index categories by falling frequency (ties by text); null and unseen
    values share one extra index. All columns are counted in one pass."""
    cols = list(cols)
    return StringIndexer(
        inputCols=cols,
        outputCols=[idx(c) for c in cols],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def assembler(cols: Iterable[str], output: str = "features") -> VectorAssembler:
    """A feature vector of ``cols``; rows with a missing input are skipped."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="skip")


def vector_columns(df: DataFrame, vector: str, names: Iterable[str]) -> DataFrame:
    """Spread a vector column into named double columns."""
    arr = vector_to_array(F.col(vector))
    return df.select("*", *[arr[i].alias(n) for i, n in enumerate(names)])

