"""Payment-method jobs: the classifier over filled history rows, its
metrics, and scoring the store and the topic with the saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.ml import payment
from tillroll.plans.training import CATCH_UP, filled_message_stream, filled_store, fitted, training_rows
from tillroll.session import fresh_dir
from tillroll.streaming.runner import run_all_until_caught_up
from tillroll.streaming.scoring import score_stream

PAYMENT_INPUTS = ("Customer_Segment", "Shipping_Method", "Income", "Total_Amount")


def payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(spark, tables_dir).select(*PAYMENT_INPUTS, "Payment_Method")


def classifier(spark: SparkSession, tables_dir: str, refit: bool = False) -> PipelineModel:
    rows = payment_rows(spark, tables_dir)
    return fitted(spark, tables_dir, "payment_classifier", lambda: payment.fit_payment_classifier(rows), refit)


def _labelled_scored(spark: SparkSession, tables_dir: str, refit: bool = False) -> DataFrame:
    model = classifier(spark, tables_dir, refit)
    rows = payment_rows(spark, tables_dir).where(F.col("Payment_Method").isNotNull())
    return payment.score_payment(model, rows)


def train_payment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the payment-method forest; every labelled row scored."""
    scored = _labelled_scored(spark, tables_dir, refit=True)
    return scored.select(*PAYMENT_INPUTS, "Payment_Method", "predicted", "confidence")


def payment_classifier_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample accuracy and weighted F1 of the payment-method classifier."""
    return payment.classification_metrics(_labelled_scored(spark, tables_dir))


def score_payment_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document scored with the saved classifier (no label read)."""
    docs = filled_store(spark, tables_dir).select("_id", *PAYMENT_INPUTS)
    return payment.score_payment(classifier(spark, tables_dir), docs).select("_id", "predicted", "confidence")


def score_stream_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arriving message scored with the saved classifier, delivered to a
    store sink and a JSON topic sink; returns the store sink's rows."""
    model = classifier(spark, tables_dir)
    out = fresh_dir(spark, "scored_payment")
    queries = score_stream(
        filled_message_stream(spark, tables_dir),
        lambda df: payment.score_payment(model, df),
        ("partition", "offset", "predicted", "confidence"),
        store=(f"{out}/store", f"{out}/store_checkpoint"),
        topic=(f"{out}/topic", f"{out}/topic_checkpoint"),
        trigger=CATCH_UP,
    )
    run_all_until_caught_up(queries)
    return spark.read.parquet(f"{out}/store")


# Jobs of this module, by name.
JOBS = (
    "train_payment_classifier",
    "payment_classifier_metrics",
    "score_payment_store",
    "score_stream_payment_method",
)
