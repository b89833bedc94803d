"""Line-revenue models: random forest, least squares and elastic net.

All three predict ``Total_Amount`` from the customer's age, units bought,
rating and the customer segment's index (the elastic net adds the income and
shipping-method indexes). The category indexes are stages of the saved
pipeline, so scoring uses the training numbering.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.ml.features import assembler, category_indexer, idx
from tillroll.operators.partitioning import persisted, spread_for_fit

LABEL = "Total_Amount"
FOREST_FEATURES: tuple[str, ...] = ("Age", "Total_Purchases", "Ratings", idx("Customer_Segment"))
ELASTIC_NET_FEATURES: tuple[str, ...] = FOREST_FEATURES + (idx("Income"), idx("Shipping_Method"))


def fit_revenue_forest(
    df: DataFrame, num_trees: int = 50, max_depth: int = 8, max_bins: int = 32, seed: int = 42
) -> PipelineModel:
    """Random forest of regression trees (variance splits, bootstrap)."""
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="variance",
        bootstrap=True,
        seed=seed,
    )
    stages = [category_indexer(["Customer_Segment"]), assembler(FOREST_FEATURES), forest]
    with persisted(spread_for_fit(df)) as rows:
        return Pipeline(stages=stages).fit(rows)


def fit_revenue_linear(df: DataFrame) -> PipelineModel:
    """Ordinary least squares with intercept, no penalty."""
    ols = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, fitIntercept=True, solver="auto")
    stages = [category_indexer(["Customer_Segment"]), assembler(FOREST_FEATURES), ols]
    with persisted(df) as rows:
        return Pipeline(stages=stages).fit(rows)


def fit_revenue_elastic_net(
    df: DataFrame, reg: float = 0.1, l1_ratio: float = 0.3, max_iter: int = 100
) -> PipelineModel:
    """Elastic net on six features, penalising standardised coefficients."""
    net = LinearRegression(
        featuresCol="features",
        labelCol=LABEL,
        regParam=reg,
        elasticNetParam=l1_ratio,
        maxIter=max_iter,
        standardization=True,
        fitIntercept=True,
    )
    stages = [
        category_indexer(["Customer_Segment", "Income", "Shipping_Method"]),
        assembler(ELASTIC_NET_FEATURES),
        net,
    ]
    with persisted(df) as rows:
        return Pipeline(stages=stages).fit(rows)


def coefficients(spark: SparkSession, model: PipelineModel, terms: tuple[str, ...]) -> DataFrame:
    """A fitted linear model's terms: ``(term, coefficient)``, intercept first."""
    linear = model.stages[-1]
    rows = [("intercept", float(linear.intercept))]
    rows += [(t, float(c)) for t, c in zip(terms, linear.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """RMSE and R squared of predictions, one pass: ``(rmse, r2, rows)``.

    R squared uses the population variance of the label (a numerically stable
    aggregate), so ``rmse**2 == (1 - r2) * var_pop(label)``.
    """
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(
        F.avg(err * err).alias("_mse"),
        F.var_pop(label).alias("_var"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
        "rows",
    )
