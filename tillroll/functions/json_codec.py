"""The JSON message form of a record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import wire_schema


def encode_row(*cols: str | Column) -> Column:
    """One JSON object per row. Null fields are written as JSON null, so every
    key is present."""
    targets = [F.col(c) if isinstance(c, str) else c for c in cols] or [F.col("*")]
    return F.to_json(F.struct(*targets), {"ignoreNullFields": "false"})


def decode_value(value: Column | str, schema: T.StructType | None = None) -> Column:
    """A binary or text JSON value decoded into a struct of ``schema``.

    A value that is null, empty or not exactly one JSON object gives nulls for
    all fields; a field of the wrong JSON type gives null for that field only; unknown keys
    are ignored and key names are case-sensitive. The bare token ``NaN`` is
    read as NaN in a double field and as the text ``"NaN"`` in a string field;
    normalising turns both into null.
    """
    value = F.col(value) if isinstance(value, str) else value
    # Read as the only element of an array: text after the object, or a second
    # object, then shows as bad JSON or as a second element.
    listed = F.concat(F.lit("["), value.cast("string"), F.lit("]"))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    found = F.from_json(listed, T.ArrayType(schema or wire_schema()), options)
    single = F.filter(F.array(found), lambda records: F.size(records) == 1)
    return F.get(F.get(single, F.lit(0)), F.lit(0))
