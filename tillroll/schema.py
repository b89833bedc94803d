"""The transaction record: 30 nullable fields, in wire order.

Every source carries the same flat record. On the wire (CSV extract and JSON
messages) identifiers are doubles; once normalised, the five identifier fields
are whole numbers (``bigint``), the five measures stay ``double`` and the twenty
text fields stay ``string``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The record's field names and wire types, in record order.
FIELDS: tuple[tuple[str, str], ...] = (
    ("Transaction_ID", "double"),
    ("Customer_ID", "double"),
    ("Name", "string"),
    ("Email", "string"),
    ("Phone", "double"),
    ("Address", "string"),
    ("City", "string"),
    ("State", "string"),
    ("Zipcode", "double"),
    ("Country", "string"),
    ("Age", "double"),
    ("Gender", "string"),
    ("Income", "string"),
    ("Customer_Segment", "string"),
    ("Date", "string"),
    ("Year", "double"),
    ("Month", "string"),
    ("Time", "string"),
    ("Total_Purchases", "double"),
    ("Amount", "double"),
    ("Total_Amount", "double"),
    ("Product_Category", "string"),
    ("Product_Brand", "string"),
    ("Product_Type", "string"),
    ("Feedback", "string"),
    ("Shipping_Method", "string"),
    ("Payment_Method", "string"),
    ("Order_Status", "string"),
    ("Ratings", "double"),
    ("products", "string"),
)

FIELD_NAMES: tuple[str, ...] = tuple(name for name, _ in FIELDS)

# Identifier fields: doubles on the wire, whole numbers once normalised.
ID_FIELDS: tuple[str, ...] = ("Transaction_ID", "Customer_ID", "Phone", "Zipcode", "Year")

# Measures: doubles everywhere.
MEASURE_FIELDS: tuple[str, ...] = ("Age", "Total_Purchases", "Amount", "Total_Amount", "Ratings")

TEXT_FIELDS: tuple[str, ...] = tuple(name for name, kind in FIELDS if kind == "string")

# Columns of the live feed, after the arrival key.
FEED_FIELDS: tuple[str, ...] = (
    "Transaction_ID",
    "Customer_ID",
    "Name",
    "Product_Category",
    "Amount",
    "Ratings",
    "Order_Status",
)

# How a missing text cell looks after a JSON round trip of a NaN: the five
# characters "NaN", quotes included.
MISSING_TEXT = '"NaN"'

_SPARK_TYPES = {"double": T.DoubleType(), "string": T.StringType(), "bigint": T.LongType()}


def wire_schema() -> T.StructType:
    """The record as the CSV reader and the JSON decoder see it."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in FIELDS])


def normalised_type(name: str) -> str:
    kind = dict(FIELDS)[name]
    return "bigint" if name in ID_FIELDS else kind


def normalised_schema() -> T.StructType:
    """The record after normalising: identifiers as ``bigint``."""
    return T.StructType(
        [T.StructField(n, _SPARK_TYPES[normalised_type(n)], True) for n in FIELD_NAMES]
    )


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
