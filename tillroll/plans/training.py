"""Training inputs from the historical extract (``txn_history``).

Training rows are every history row, repeats included, with missing model
inputs filled by :data:`tillroll.operators.cleaning.TRAINING_DEFAULTS`.
Fitted models are saved under the shared folder, keyed by the input folder and
the state of its history. Training jobs fit and save a new version; jobs that
score or evaluate load the newest one, also from an earlier application, and fit
when there is none for the history as it is now.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.ml.features import SEGMENT_CATEGORIES, assembler, category_indexer, vector_columns
from tillroll.ml.persist import load_model, save_version
from tillroll.ml.segments import SEGMENT_FEATURES
from tillroll.operators.cleaning import TRAINING_DEFAULTS, fill_defaults, require
from tillroll.operators.indexing import category_index_table
from tillroll.plans.ingest import message_stream
from tillroll.plans.reports import store_documents
from tillroll.schema import FIELD_NAMES
from tillroll.session import dataset_key, kept_dir
from tillroll.sources.tables import read_table, table_mark
from tillroll.sources.versions import newest_version
from tillroll.streaming.ingest import decode_messages

HISTORY = "txn_history"
CATCH_UP = {"availableNow": True}

M = TypeVar("M")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_defaults(history(spark, tables_dir))


def model_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the versions of the model ``name`` are kept that belong to the
    history as it is now. A history that has changed has another folder, so no
    job uses a model fitted on other rows."""
    return kept_dir(spark, "models", dataset_key(tables_dir), name, table_mark(spark, tables_dir, HISTORY))


def fitted(spark: SparkSession, tables_dir: str, name: str, fit: Callable[[], M], refit: bool = False) -> M:
    """The model ``name`` of this input: fitted and saved anew with ``refit``,
    else the newest saved one (fitted and saved if there is none)."""
    folder = model_folder(spark, tables_dir, name)
    saved = None if refit else newest_version(spark, folder)
    if saved:
        return load_model(spark, saved)
    model = fit()
    save_version(spark, folder, model=model)
    return model


def filled_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents, normalised and filled like training rows."""
    return fill_defaults(store_documents(spark, tables_dir))


def filled_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a decoded stream filled like training rows, so every
    message (bad ones too) can be scored."""
    return fill_defaults(decode_messages(message_stream(spark, tables_dir), keep=("partition", "offset")))


def fill_training_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row with missing model inputs filled."""
    return training_rows(spark, tables_dir)


def _filled_sql(name: str) -> str:
    if name not in TRAINING_DEFAULTS:
        return f'"{name}"'
    default = TRAINING_DEFAULTS[name]
    literal = f"'{default}'" if isinstance(default, str) else repr(float(default))
    return f'COALESCE("{name}", {literal}) AS "{name}"'


FILL_TRAINING_DEFAULTS_SQL = "SELECT " + ", ".join(_filled_sql(n) for n in FIELD_NAMES) + " FROM txn_history"


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that have every numeric input of the revenue model."""
    return require(history(spark, tables_dir))


DROP_INCOMPLETE_ROWS_SQL = (
    "SELECT * FROM txn_history WHERE Age IS NOT NULL AND Total_Purchases IS NOT NULL AND Ratings IS NOT NULL"
)

INDEXED_CATEGORIES = SEGMENT_CATEGORIES + ("Payment_Method",)


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of every categorical model input: ``(column, value, index)``."""
    return category_index_table(training_rows(spark, tables_dir), INDEXED_CATEGORIES)


def _index_categories_sql() -> str:
    parts = []
    for c in INDEXED_CATEGORIES:
        v = f"COALESCE(\"{c}\", 'Unknown')" if c in TRAINING_DEFAULTS else f'"{c}"'
        parts.append(f"SELECT '{c}' AS \"column\", {v} AS value FROM txn_history")
    return (
        "WITH v AS (" + " UNION ALL ".join(parts) + "),\n"
        "c AS (SELECT \"column\", value, COUNT(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),\n"
        "r AS (SELECT \"column\", value, CAST(ROW_NUMBER() OVER (PARTITION BY \"column\" ORDER BY n DESC, value) - 1 AS INTEGER) AS \"index\" FROM c)\n"
        "SELECT * FROM r UNION ALL SELECT \"column\", NULL, CAST(COUNT(*) AS INTEGER) FROM r GROUP BY \"column\""
    )


INDEX_CATEGORIES_SQL = _index_categories_sql()


def segment_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering inputs of every filled history row, with its payment method."""
    return training_rows(spark, tables_dir).select(*SEGMENT_CATEGORIES, "Total_Amount", "Age", "Payment_Method")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-number clustering feature vector of every filled history row."""
    rows = segment_inputs(spark, tables_dir).drop("Payment_Method")
    indexer = category_indexer(SEGMENT_CATEGORIES).fit(rows)
    vectors = assembler(SEGMENT_FEATURES).transform(indexer.transform(rows))
    names = ("f_segment", "f_shipping", "f_income", "f_gender", "f_amount", "f_age")
    return vector_columns(vectors, "features", names).select(*SEGMENT_CATEGORIES, "Total_Amount", "Age", *names)


# Jobs of this module, by name.
JOBS = (
    "fill_training_defaults",
    "drop_incomplete_rows",
    "index_categories",
    "assemble_features",
)
