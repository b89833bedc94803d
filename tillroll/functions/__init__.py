"""Column expressions: lenient parsing, missing-value rules, JSON, formatting."""

from tillroll.functions.parsing import (
    MONEY,
    iso_date,
    missing_text_to_null,
    money_sum,
    nan_to_null,
    parse_amount,
    parse_customer_ref,
    parse_sale_day,
    whole_number,
)
from tillroll.functions.formatting import format_money, format_report, iso_text
from tillroll.functions.json_codec import decode_value, encode_row

__all__ = [
    "MONEY",
    "decode_value",
    "encode_row",
    "format_money",
    "format_report",
    "iso_date",
    "iso_text",
    "missing_text_to_null",
    "money_sum",
    "nan_to_null",
    "parse_amount",
    "parse_customer_ref",
    "parse_sale_day",
    "whole_number",
]
