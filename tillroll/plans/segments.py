"""Segment jobs: k-means over filled history rows, silhouette and profiles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillroll.ml import segments
from tillroll.ml.features import SEGMENT_CATEGORIES
from tillroll.plans.training import fitted, history, segment_inputs


def segment_model(spark: SparkSession, tables_dir: str, refit: bool = False) -> PipelineModel:
    rows = segment_inputs(spark, tables_dir)
    return fitted(spark, tables_dir, "segments", lambda: segments.fit_segments(rows), refit)


def clustered(spark: SparkSession, tables_dir: str, refit: bool = False) -> DataFrame:
    """Filled history rows with ``features`` and ``cluster``."""
    model = segment_model(spark, tables_dir, refit)
    return segments.assign_segments(model, segment_inputs(spark, tables_dir))


def train_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the three-segment k-means; every filled row with its cluster."""
    rows = clustered(spark, tables_dir, refit=True)
    return rows.select(*SEGMENT_CATEGORIES, "Total_Amount", "Age", "Payment_Method", "cluster")


def segment_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the segments under squared Euclidean distance."""
    return segments.silhouette_table(clustered(spark, tables_dir), dim=len(segments.SEGMENT_FEATURES))


def cluster_payment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment-method mix of each segment."""
    return segments.cluster_payment_profile(clustered(spark, tables_dir))


def cluster_income_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income mix of each segment."""
    return segments.cluster_income_profile(clustered(spark, tables_dir))


def segment_customers_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three segments of customers by how they pay; the model is saved."""
    shares = segments.payment_shares(history(spark, tables_dir).select("Customer_ID", "Payment_Method"))
    model = fitted(spark, tables_dir, "payment_segments", lambda: segments.fit_payment_segments(shares), refit=True)
    return segments.assign_segments(model, shares).select("Customer_ID", "sales", "main_method", "cluster")


# Jobs of this module, by name.
JOBS = (
    "train_segments",
    "segment_silhouette",
    "cluster_payment_profile",
    "cluster_income_profile",
    "segment_customers_by_payment",
)
