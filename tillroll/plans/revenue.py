"""Revenue jobs: forest, least squares and elastic net over filled history
rows; scoring the store and the topic with the saved forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.ml import revenue
from tillroll.ml.persist import load_model, save_version
from tillroll.operators.cleaning import fill_defaults
from tillroll.operators.partitioning import persisted
from tillroll.plans.reports import store_documents
from tillroll.plans.training import (
    CATCH_UP,
    filled_message_stream,
    filled_store,
    fitted,
    model_folder,
    training_rows,
)
from tillroll.session import fresh_dir
from tillroll.sources.versions import newest_version
from tillroll.streaming.runner import run_until_caught_up
from tillroll.streaming.scoring import score_stream

FOREST_INPUTS = ("Age", "Total_Purchases", "Ratings", "Customer_Segment")
LINEAR_TERMS = ("Age", "Total_Purchases", "Ratings", "Customer_Segment_idx")
ELASTIC_NET_TERMS = LINEAR_TERMS + ("Income_idx", "Shipping_Method_idx")


def revenue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(spark, tables_dir).select(*FOREST_INPUTS, "Total_Amount", "Income", "Shipping_Method")


def forest(spark: SparkSession, tables_dir: str, refit: bool = False) -> PipelineModel:
    rows = revenue_rows(spark, tables_dir)
    return fitted(spark, tables_dir, "revenue_forest", lambda: revenue.fit_revenue_forest(rows), refit)


def train_revenue_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the revenue forest; every training row with its prediction."""
    scored = forest(spark, tables_dir, refit=True).transform(revenue_rows(spark, tables_dir))
    return scored.select(*FOREST_INPUTS, "Total_Amount", "prediction")


def revenue_fit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample RMSE and R squared of the revenue forest."""
    scored = forest(spark, tables_dir).transform(revenue_rows(spark, tables_dir))
    return revenue.regression_metrics(scored)


def train_revenue_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save least squares on the forest's four features; its terms."""
    rows = revenue_rows(spark, tables_dir)
    model = fitted(spark, tables_dir, "revenue_linear", lambda: revenue.fit_revenue_linear(rows), refit=True)
    return revenue.coefficients(spark, model, LINEAR_TERMS)


def train_revenue_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the six-feature elastic net; its terms."""
    rows = revenue_rows(spark, tables_dir)
    model = fitted(spark, tables_dir, "revenue_elastic_net", lambda: revenue.fit_revenue_elastic_net(rows), refit=True)
    return revenue.coefficients(spark, model, ELASTIC_NET_TERMS)


def score_revenue_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document scored with the saved revenue forest."""
    return forest(spark, tables_dir).transform(filled_store(spark, tables_dir)).select("_id", "prediction")


def save_and_reload(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Save the revenue forest to ``folder``, replacing any older model there,
    read it back from storage and score the training rows with both:
    ``prediction_saved`` and ``prediction_reloaded`` side by side."""
    model = forest(spark, tables_dir)
    save_version(spark, folder, model=model)
    reloaded = load_model(spark, newest_version(spark, folder), cached=False)
    rows = revenue_rows(spark, tables_dir).select(*FOREST_INPUTS)
    first = model.transform(rows).select(*FOREST_INPUTS, F.col("prediction").alias("prediction_saved"))
    return reloaded.transform(first).select(
        *FOREST_INPUTS, "prediction_saved", F.col("prediction").alias("prediction_reloaded")
    )


def compare_revenue_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three revenue models tested on the stored sales, which they have not
    seen: one row per model, and the best one saved as such."""
    rows = revenue_rows(spark, tables_dir)
    fits = {"elastic_net": revenue.fit_revenue_elastic_net, "forest": revenue.fit_revenue_forest, "linear": revenue.fit_revenue_linear}
    models = {name: fitted(spark, tables_dir, f"revenue_{name}", lambda: fit(rows)) for name, fit in fits.items()}
    sales = store_documents(spark, tables_dir).where(F.col("Total_Amount").isNotNull())
    with persisted(fill_defaults(sales).select(*FOREST_INPUTS, "Income", "Shipping_Method", "Total_Amount")) as tested:
        found = [(name, *revenue.regression_metrics(model.transform(tested)).select("rows", "rmse", "r2").first()) for name, model in models.items()]
    scored = [row for row in found if row[2] is not None]
    best = min(scored, key=lambda row: (row[2], row[0]))[0] if scored else None
    if best:
        save_version(spark, model_folder(spark, tables_dir, "revenue_best"), model=models[best])
    return spark.createDataFrame([(*row, row[0] == best) for row in found], "model string, rows bigint, rmse double, r2 double, best boolean")


def score_stream_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arriving message scored with the saved revenue forest."""
    model = forest(spark, tables_dir)
    out = fresh_dir(spark, "scored_revenue")
    (q,) = score_stream(
        filled_message_stream(spark, tables_dir),
        model.transform,
        ("partition", "offset", "prediction"),
        store=(f"{out}/data", f"{out}/checkpoint"),
        trigger=CATCH_UP,
    )
    run_until_caught_up(q)
    return spark.read.parquet(f"{out}/data")


# Jobs of this module, by name.
JOBS = (
    "train_revenue_forest",
    "revenue_fit_metrics",
    "train_revenue_linear",
    "train_revenue_elastic_net",
    "score_revenue_forest",
    "compare_revenue_models",
    "score_stream_revenue",
)
