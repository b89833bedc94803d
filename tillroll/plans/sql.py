"""DuckDB SQL stating what the jobs return, used by their tests: the normalised store and sale
day rules written for DuckDB over the same tables, registered as views under
their table names."""

from __future__ import annotations

from tillroll.schema import FIELDS, ID_FIELDS

SALE_DAY_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)

AMOUNT_SQL = (
    r"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"
)

WHOLE_SQL = "CASE WHEN NOT isnan({c}) AND {c} = round({c}) THEN TRY_CAST({c} AS BIGINT) END"

MONEY_SUM_SQL = "COALESCE(CAST(SUM(CAST({c} AS DECIMAL(38, 8))) AS DOUBLE), 0.0)"


def _field_sql(name: str, kind: str, text_amount: bool) -> str:
    c = f'"{name}"'
    if kind == "string":
        return f"""NULLIF({c}, '"NaN"') AS {c}"""
    if name in ID_FIELDS:
        return WHOLE_SQL.format(c=c) + f" AS {c}"
    if name == "Total_Amount" and text_amount:
        return AMOUNT_SQL.format(c=c) + f" AS {c}"
    return f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}"


def normalised_select(text_amount: bool = True) -> str:
    return ",\n  ".join(_field_sql(n, k, text_amount) for n, k in FIELDS)


# Every stored document in normalised form, plus sale_day.
STORE_SQL = (
    "SELECT _id,\n  "
    + normalised_select()
    + ",\n  "
    + SALE_DAY_SQL.format(c='"Date"')
    + " AS sale_day\nFROM txn_store"
)


def _json_field_sql(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    t = f"json_type(j, {path})"
    if kind == "string":
        return (
            f"CASE WHEN {t} = 'VARCHAR' THEN NULLIF(json_extract_string(j, {path}), '\"NaN\"') "
            f"WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'BOOLEAN') THEN CAST(json_extract(j, {path}) AS VARCHAR) END "
            f'AS "{name}"'
        )
    number = f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, {path}) AS DOUBLE) END"
    if name in ID_FIELDS:
        return f"CASE WHEN ({number}) = round({number}) THEN TRY_CAST({number} AS BIGINT) END AS \"{name}\""
    return f'{number} AS "{name}"'


# Every topic message decoded into the normalised record, after its arrival
# key. The bare NaN token (a missing cell) is read as JSON null, which the
# normalised record treats alike; a value that is not one JSON object gives
# a row of nulls.
MESSAGES_SQL = (
    'SELECT "partition", "offset", "timestamp",\n  '
    + ",\n  ".join(_json_field_sql(n, k) for n, k in FIELDS)
    + "\nFROM (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM (\n"
    "  SELECT *, regexp_replace(decode(\"value\"), '(:\\s*)NaN(\\s*[,}])', '\\1null\\2', 'g') AS t FROM txn_messages))"
)
