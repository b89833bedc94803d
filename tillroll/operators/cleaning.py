"""Normalising and cleaning the transaction record."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.parsing import (
    missing_text_to_null,
    nan_to_null,
    parse_amount,
    parse_sale_day,
    whole_number,
)
from tillroll.schema import FIELD_NAMES, FIELDS, ID_FIELDS, normalised_type

# Training defaults for missing model inputs: numbers become 0, categories the
# text "Unknown". Other fields (ids, payment method, ...) are never filled.
TRAINING_DEFAULTS: dict[str, float | str] = {
    "Age": 0.0,
    "Total_Purchases": 0.0,
    "Ratings": 0.0,
    "Total_Amount": 0.0,
    "Gender": "Unknown",
    "Income": "Unknown",
    "Product_Category": "Unknown",
    "Product_Brand": "Unknown",
    "Product_Type": "Unknown",
    "Shipping_Method": "Unknown",
    "Customer_Segment": "Unknown",
}

# The revenue model's numeric inputs: rows missing any of them cannot be used
# when training without filling.
REVENUE_NUMERIC_INPUTS: tuple[str, ...] = ("Age", "Total_Purchases", "Ratings")


def _normalised_field(df_types: Mapping[str, T.DataType], name: str) -> Column:
    kind = dict(FIELDS)[name]
    if name not in df_types:
        return F.lit(None).cast(normalised_type(name)).alias(name)
    src = F.col(name)
    is_text = isinstance(df_types[name], T.StringType)
    if kind == "string":
        out = missing_text_to_null(src)
    elif name in ID_FIELDS:
        number = parse_amount(src) if is_text else src.cast("double")
        out = whole_number(number)
    else:
        out = parse_amount(src) if is_text else nan_to_null(src.cast("double"))
    return out.alias(name)


def normalise_record(
    df: DataFrame, keep: Iterable[str] = (), with_sale_day: bool = False
) -> DataFrame:
    """The 30 record fields in normalised form, after the ``keep`` columns.

    - Identifiers become ``bigint`` when the number is whole, else null.
    - Measures stay ``double``; NaN becomes null; text measures (an amount
      written as text) are parsed as plain decimal numbers, anything else null.
    - Text keeps its exact value; the quoted ``"NaN"`` marker becomes null.
    - With ``with_sale_day``, ``sale_day`` is the date parsed from ``Date``.

    A field missing from ``df`` comes out as a typed null column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(k) for k in keep]
    cols += [_normalised_field(types, name) for name in FIELD_NAMES]
    out = df.select(*cols)
    if with_sale_day:
        out = out.withColumn("sale_day", parse_sale_day("Date"))
    return out


def fill_defaults(df: DataFrame, defaults: Mapping[str, float | str] = TRAINING_DEFAULTS) -> DataFrame:
    """Replace nulls of the model inputs with fixed defaults; every other
    value, including nulls of other columns, is left as it is."""
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.fillna(dict(present))


def require(df: DataFrame, cols: Iterable[str] = REVENUE_NUMERIC_INPUTS) -> DataFrame:
    """Keep only rows where every column of ``cols`` is non-null."""
    return df.dropna(how="any", subset=list(cols))


def prepare_training(
    df: DataFrame,
    missing: str = "fill",
    required: Iterable[str] = REVENUE_NUMERIC_INPUTS,
    defaults: Mapping[str, float | str] = TRAINING_DEFAULTS,
) -> DataFrame:
    """Training rows with missing model inputs handled.

    ``missing="fill"`` fills them with ``defaults`` (so no row is lost and a
    missing label is learnt as 0); ``missing="drop"`` first drops rows missing
    any ``required`` input, then fills what remains.
    """
    if missing not in ("fill", "drop"):
        raise ValueError("missing must be 'fill' or 'drop'")
    rows = require(df, required) if missing == "drop" else df
    return fill_defaults(rows, defaults)
