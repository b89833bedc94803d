"""Named Parquet tables kept side by side in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def table_mark(spark: SparkSession, folder: str, name: str) -> str:
    """A short text that changes whenever the table's files do.

    It sums up the path, size and time of every file. Files are listed, not
    opened, so this costs the same for any number of rows.
    """
    files = spark.read.format("binaryFile").load(table_path(folder, name))
    mark = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    count, marks = files.agg(F.count("*"), F.coalesce(mark, F.lit(0))).first()
    return f"{count:x}-{marks & (1 << 64) - 1:016x}"


def stored(df: DataFrame, *name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared one and read it from
    there, so that what it took to derive it is not done again."""
    path = fresh_dir(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
