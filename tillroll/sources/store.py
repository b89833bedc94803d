"""The transaction store: one document per stored sale.

A stored document has an ``_id`` (24 hex digits whose first 8 are the arrival
time in seconds, so a greater ``_id`` arrived later) and the 30 record fields
as the stream wrote them, with ``Total_Amount`` as text. Missing values appear
as NaN (doubles) or as the quoted ``"NaN"`` marker (text), sometimes as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import SALE_MONTH, sale_month
from tillroll.operators.cleaning import normalise_record
from tillroll.schema import MISSING_TEXT, TEXT_FIELDS


def normalise_store(docs: DataFrame, **equals: str) -> DataFrame:
    """Stored documents in the typed form every report reads: whole-number ids
    as ``bigint``, NaN and ``"NaN"`` markers as null, ``Total_Amount`` parsed to
    double, plus ``sale_day`` parsed from ``Date``. One row per document.

    ``equals`` keeps only documents whose text field equals a value exactly
    (``Product_Type="Tea"``). The test runs on the stored text, before
    normalising, where the Parquet reader can use it to skip row groups; for
    any value other than the missing marker it keeps the same documents as
    testing the normalised field.
    """
    for field, value in equals.items():
        if field not in TEXT_FIELDS or value == MISSING_TEXT:
            raise ValueError(f"cannot match {field} = {value!r} on stored text")
        docs = docs.where(F.col(field) == F.lit(value))
    # The month that the store's folders are laid out by lets range reports skip folders.
    keep = ("_id", SALE_MONTH) if SALE_MONTH in docs.columns else ("_id",)
    return normalise_record(docs, keep=keep, with_sale_day=True)


# A store folder holds the documents it started with and the rows the ingest
# stream appends, each part in its own subfolder: the stream's file sink keeps
# its own commit log, which a plain batch write beside it would not be in.
DOCUMENTS, STREAM = "documents", "stream"


def seed_store(docs: DataFrame, path: str) -> None:
    """Start a store at ``path`` with normalised documents (written once), laid
    out by sale month."""
    by_month = docs.withColumn(SALE_MONTH, sale_month("sale_day"))
    by_month.write.mode("error").partitionBy(SALE_MONTH).parquet(f"{path}/{DOCUMENTS}")


def stream_part(path: str) -> str:
    """Where the ingest stream appends to the store at ``path``."""
    return f"{path}/{STREAM}"


def read_store_parts(spark: SparkSession, path: str, appended_schema: T.StructType) -> DataFrame:
    """The whole store at ``path``: its documents and every appended row, by
    column name (a column missing from one part is null there). The appended
    rows' schema is given, since a stream without messages writes no file."""
    docs = spark.read.parquet(f"{path}/{DOCUMENTS}")
    appended = spark.read.schema(appended_schema).parquet(stream_part(path))
    return docs.unionByName(appended, allowMissingColumns=True)
