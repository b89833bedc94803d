"""Customer segments: k-means over transactions.

Features per transaction, unscaled: the indexes of segment, shipping method,
income and gender, then the line amount and the customer's age.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.ml.features import SEGMENT_CATEGORIES, assembler, category_indexer, idx
from tillroll.operators.indexing import sequential_index
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.partitioning import persisted

SEGMENT_FEATURES: tuple[str, ...] = tuple(idx(c) for c in SEGMENT_CATEGORIES) + ("Total_Amount", "Age")


# Far above what a fit needs: it ends when the centres stop moving.
MAX_ITERATIONS = 500


def segment_pipeline(k: int = 3, seed: int = 1) -> Pipeline:
    return Pipeline(
        stages=[
            category_indexer(SEGMENT_CATEGORIES),
            assembler(SEGMENT_FEATURES),
            _k_means(k, seed),
        ]
    )


def _k_means(k: int, seed: int) -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, featuresCol="features", predictionCol="cluster", distanceMeasure="euclidean")


def payment_shares(df: DataFrame) -> DataFrame:
    """Per customer with an id: ``sales``, ``main_method``, and ``features``, a
    vector of the share that each payment method has, a missing one included.

    The main method is the most frequent one given, ties by text. Methods are
    numbered by a distributed sort and vectors hold a customer's own methods only,
    so thousands of misspelt ones do no harm."""
    method = F.col("Payment_Method")
    sales = df.where("Customer_ID IS NOT NULL").groupBy(F.col("Customer_ID").cast("bigint").alias("Customer_ID"), method).agg(F.count("*").alias("rows"))
    places = sequential_index(sales.select(method.alias("method")).distinct(), [F.col("method")], "place")
    width = places.count()
    placed = sales.join(broadcast_if_small(places), method.eqNullSafe(F.col("method")))
    customers = placed.groupBy("Customer_ID").agg(
        F.sum("rows").alias("sales"),
        F.min(F.when(method.isNotNull(), F.struct(-F.col("rows"), method)))["Payment_Method"].alias("main_method"),
        F.map_from_entries(F.collect_list(F.struct("place", "rows"))).alias("own"),
    )
    shares = F.transform(F.sequence(F.lit(0), F.lit(max(width, 1) - 1)), lambda place: F.coalesce(F.try_element_at("own", place), F.lit(0)) / F.col("sales"))
    sized = VectorSizeHint(inputCol="shares", size=width).transform(customers.select("Customer_ID", "sales", "main_method", array_to_vector(shares).alias("shares")))
    return assembler(["shares"]).transform(sized).drop("shares")


def fit_payment_segments(shares: DataFrame, k: int = 3, seed: int = 1) -> PipelineModel:
    """k-means over customers, each counted once, by their payment shares."""
    with persisted(shares) as rows:
        return Pipeline(stages=[_k_means(k, seed)]).fit(rows)


def fit_segments(df: DataFrame, k: int = 3, seed: int = 1) -> PipelineModel:
    """Fit the segment pipeline on filled transactions; the fitted indexes are
    part of the model, so scoring new rows uses the training numbering."""
    with persisted(df) as rows:
        return segment_pipeline(k, seed).fit(rows)


def assign_segments(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows of ``df`` with ``features`` and ``cluster`` (int)."""
    return model.transform(df).withColumn("cluster", F.col("cluster").cast("int"))


def silhouette(clustered: DataFrame, features: str = "features", cluster: str = "cluster") -> float:
    """Mean silhouette under squared Euclidean distance (exact; computed from
    per-cluster sums in one pass). Raises when there is a single cluster."""
    evaluator = ClusteringEvaluator(
        featuresCol=features, predictionCol=cluster, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return evaluator.evaluate(clustered)


def silhouette_table(
    clustered: DataFrame, dim: int, features: str = "features", cluster: str = "cluster"
) -> DataFrame:
    """Mean silhouette under squared Euclidean distance as a one-row table
    ``(silhouette, clusters)``.

    Exact, in two passes and no pairwise distances: the mean squared
    distance from a point x to the points of cluster c is
    ``|x|^2 - 2 x.S_c / n_c + Q_c / n_c`` with ``n_c`` the size, ``S_c`` the
    vector sum and ``Q_c`` the sum of squared norms of c. The first pass
    gathers these (one row per cluster, k rows); the second scores every
    point and averages. ``a`` excludes the point itself, ``b`` is the closest
    other cluster, a point alone in its cluster scores 0. A single cluster is
    an error.
    """
    arr = vector_to_array(F.col(features))
    # Coordinates as plain columns, computed once per row.
    points = clustered.select(F.col(cluster).alias("_c"), *[arr[i].alias(f"_x{i}") for i in range(dim)])
    x = [F.col(f"_x{i}") for i in range(dim)]
    points = points.withColumn("_n2", sum(v * v for v in x))
    stats = (
        points.groupBy("_c")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(x)], F.sum("_n2").alias("q"))
        .collect()
    )
    if len(stats) < 2:
        raise ValueError("silhouette needs at least two clusters")
    own = F.col("_c")
    mean_sq = {
        r["_c"]: F.col("_n2") - 2 * sum(v * F.lit(r[f"s{i}"] / r["n"]) for i, v in enumerate(x)) + F.lit(r["q"] / r["n"])
        for r in stats
    }
    size = {r["_c"]: r["n"] for r in stats}
    a = F.coalesce(*[F.when(own == c, d * F.lit(size[c] / (size[c] - 1)) if size[c] > 1 else F.lit(0.0)) for c, d in mean_sq.items()])
    b = F.least(*[F.when(own != c, d) for c, d in mean_sq.items()])
    n_own = F.coalesce(*[F.when(own == c, F.lit(n)) for c, n in size.items()])
    scored = points.select(a.alias("_a"), b.alias("_b"), n_own.alias("_size"))
    top = F.greatest("_a", "_b")
    score = F.when((F.col("_size") > 1) & (top > 0), (F.col("_b") - F.col("_a")) / top).otherwise(F.lit(0.0))
    return scored.agg(F.avg(score).alias("silhouette")).select(
        "silhouette", F.lit(len(stats)).cast("int").alias("clusters")
    )


def cluster_payment_profile(clustered: DataFrame) -> DataFrame:
    """Rows per (cluster, payment method), cluster ascending; a missing method
    is its own group, listed first."""
    return (
        clustered.groupBy("cluster", "Payment_Method")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc("cluster"), F.asc_nulls_first("Payment_Method"))
    )


def cluster_income_profile(clustered: DataFrame) -> DataFrame:
    """Rows per (cluster, income), cluster and count descending, then income."""
    return (
        clustered.groupBy("cluster", "Income")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("cluster"), F.desc("count"), F.asc("Income"))
    )
