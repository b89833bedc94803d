"""Payment-method classifier: random forest over segment, shipping method,
income and line amount.

The label is indexed outside the saved pipeline, on rows that have one, so
there is no extra class for missing labels and scoring needs no label
column. The saved pipeline ends by turning the predicted index back into the
method's name, so the labels travel with the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.ml.features import assembler, category_indexer, idx
from tillroll.operators.partitioning import persisted, spread_for_fit

LABEL = "Payment_Method"
CATEGORIES: tuple[str, ...] = ("Customer_Segment", "Shipping_Method", "Income")
FEATURES: tuple[str, ...] = tuple(idx(c) for c in CATEGORIES) + ("Total_Amount",)


def fit_payment_classifier(
    df: DataFrame, num_trees: int = 50, max_depth: int = 5, max_bins: int = 64, seed: int = 42
) -> PipelineModel:
    """Fit on rows with a payment method; returns the scoring pipeline."""
    with persisted(spread_for_fit(df.where(F.col(LABEL).isNotNull()))) as labelled:
        return _fit(labelled, num_trees, max_depth, max_bins, seed)


def _fit(labelled: DataFrame, num_trees: int, max_depth: int, max_bins: int, seed: int) -> PipelineModel:
    labels = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc").fit(labelled)
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        seed=seed,
    )
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels.labels))
    pipeline = Pipeline(stages=[category_indexer(CATEGORIES), assembler(FEATURES), forest, to_name])
    return pipeline.fit(labels.transform(labelled))


def score_payment(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows of ``df`` with ``predicted`` (method name) and ``confidence`` (the
    predicted class's probability)."""
    scored = model.transform(df)
    probability = vector_to_array(F.col("probability"))
    return scored.withColumn("confidence", probability[F.col("prediction").cast("int")])


def classification_metrics(scored: DataFrame, label: str = LABEL, predicted: str = "predicted") -> DataFrame:
    """Accuracy and weighted F1: ``(accuracy, weighted_f1, rows)``.

    Per-class counts are partially aggregated before the shuffle; the class
    tables hold one row per method.
    """
    rows = scored.select(F.col(label).alias("_y"), F.col(predicted).alias("_p"))
    truth = rows.groupBy(F.col("_y").alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum((F.col("_y") == F.col("_p")).cast("long")).alias("_tp")
    )
    guesses = rows.groupBy(F.col("_p").alias("_c")).agg(F.count(F.lit(1)).alias("_m"))
    per_class = truth.join(guesses, "_c", "left").fillna(0, subset=["_m"])
    precision = F.when(F.col("_m") > 0, F.col("_tp") / F.col("_m")).otherwise(0.0)
    recall = F.col("_tp") / F.col("_n")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    totals = per_class.agg(
        F.sum("_tp").alias("_correct"),
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") * f1).alias("_wf1"),
    )
    return totals.select(
        (F.col("_correct") / F.col("rows")).alias("accuracy"),
        (F.col("_wf1") / F.col("rows")).alias("weighted_f1"),
        F.col("rows").cast("bigint").alias("rows"),
    )
