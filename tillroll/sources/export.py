"""Export report rows as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_records(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write one JSON object per row. Dates become ``yyyy-MM-dd`` text and
    null values are written as explicit JSON nulls, never omitted."""
    cols = [
        F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name)
        if isinstance(f.dataType, T.DateType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*cols)
        .write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def read_records(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read exported JSON lines back with a given schema."""
    return spark.read.schema(schema).json(path)
