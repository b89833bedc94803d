"""Product recommendations: non-negative ALS on explicit ratings.

A rating is one transaction: (customer, product type, the customer's rating).
Repeated customer-product pairs stay separate ratings. Customers and product
types are numbered by the dense tables of :mod:`tillroll.operators.indexing`,
which are saved beside the model so that ids can be looked up later.

Scale notes: the customer table grows with the data; it is broadcast only
while it passes a row-count check and otherwise joined by a shuffle (adaptive
execution splits a hot customer's partition). The item table has one row per
product type and is broadcast after the same check. Factor updates gather all
ratings of one customer or product type in one block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.ml.persist import load_model, load_table, save_version
from tillroll.operators.indexing import frequency_index
from tillroll.operators.joins import broadcast_if_small, decode_labels
from tillroll.operators.partitioning import persisted
from tillroll.sources.tables import stored
from tillroll.sources.versions import Version

USER, ITEM, RATING = "user", "item", "Ratings"


def ratings_table(df: DataFrame) -> DataFrame:
    """Ratings from filled transactions with a customer id:
    ``(Customer_ID bigint, Product_Type, Ratings)``."""
    return df.where(F.col("Customer_ID").isNotNull()).select(
        F.col("Customer_ID").cast("bigint").alias("Customer_ID"), "Product_Type", RATING
    )


def customer_table(ratings: DataFrame) -> DataFrame:
    """``(Customer_ID, user)``: customers by falling number of ratings, ties
    by the id's decimal text."""
    return frequency_index(ratings, "Customer_ID", USER, text=F.col("Customer_ID").cast("string"))


def item_table(ratings: DataFrame) -> DataFrame:
    """``(index, label)``: product types by falling number of ratings, ties by
    text."""
    items = frequency_index(ratings, "Product_Type", "index")
    return items.select("index", F.col("Product_Type").alias("label"))


def index_ratings(ratings: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Attach ``user`` and ``item`` numbers; pairs unknown to either table drop out.

    Both dictionaries are broadcast while they pass the row-count check; a
    customer table beyond it is joined by a shuffle, where adaptive execution
    splits the partition of a hot customer (the walk-in account)."""
    by_label = broadcast_if_small(items.select(F.col("label").alias("Product_Type"), F.col("index").alias(ITEM)))
    return ratings.join(broadcast_if_small(customers), "Customer_ID").join(by_label, "Product_Type")


def fit_recommender(
    indexed: DataFrame,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.1,
    seed: int = 42,
    blocks: int | None = None,
) -> ALSModel:
    """Explicit-feedback ALS with non-negative factors.

    ``blocks`` sets how many user and item blocks the factor updates are
    split into (Spark's default is 10). With a checkpoint folder set, ALS cuts its
    lineage every 10 iterations.
    """
    extra = {"numUserBlocks": blocks, "numItemBlocks": blocks} if blocks else {}
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        userCol=USER,
        itemCol=ITEM,
        ratingCol=RATING,
        **extra,
    )
    with persisted(indexed) as ratings:
        return als.fit(ratings)


def save_recommender(spark: SparkSession, model: ALSModel, customers: DataFrame, items: DataFrame, folder: str) -> Version:
    """Save the model with its customer and item tables as a new version."""
    return save_version(spark, folder, model=model, customers=customers, items=items)


def load_recommender(spark: SparkSession, version: Version, cached: bool = True) -> tuple[ALSModel, DataFrame, DataFrame]:
    """The model, customer table and item table of a saved version;
    ``cached=False`` always reads the model from storage."""
    model = load_model(spark, version, load=ALSModel.load, cached=cached)
    return model, load_table(spark, version, "customers"), load_table(spark, version, "items")


def predict(model: ALSModel, indexed: DataFrame) -> DataFrame:
    """Predicted ratings (double) for indexed pairs. A product type that no
    customer with an id has rated has no factors and predicts 0."""
    scored = model.copy({model.coldStartStrategy: "nan"}).transform(indexed)
    return scored.withColumn("prediction", F.nanvl(F.col("prediction").cast("double"), F.lit(0.0)))


def recommend(
    model: ALSModel, customers: DataFrame, items: DataFrame, users: DataFrame | None = None, n: int = 5
) -> DataFrame:
    """The ``n`` best product types per customer: ``(user, rank, Product_Type, score)``.

    ``users`` is a frame with a ``user`` column; all known customers when
    omitted. Lists go by score descending, ties by product type ascending.
    Already bought items are not excluded.

    The model is asked for ``n + 1`` products. Only customers whose last place
    is a tie with the next one need the whole catalogue to settle it by name.
    """
    asked = n + 1
    found = model.recommendForAllUsers(asked) if users is None else model.recommendForUserSubset(users.select(USER).distinct(), asked)
    score = lambda place: F.get(F.col("recommendations"), F.lit(place)).getField("rating")
    with persisted(found) as lists:
        tied = lists.where(score(n - 1) == score(n)).select(USER)
        whole = model.recommendForUserSubset(tied, items.count())
        ranked = _ranked(lists.where(~F.coalesce(score(n - 1) == score(n), F.lit(False))).unionByName(whole), items, n)
        return stored(ranked, "recommendations")


def _ranked(lists: DataFrame, items: DataFrame, n: int) -> DataFrame:
    scored = lists.select(USER, F.explode("recommendations").alias("_r")).select(
        USER, F.col("_r").getField(ITEM).alias(ITEM), F.col("_r").getField("rating").cast("double").alias("score")
    )
    named = decode_labels(scored, items, index_col=ITEM)
    best = Window.partitionBy(USER).orderBy(F.desc("score"), F.asc("Product_Type"))
    ranked = named.select(USER, F.row_number().over(best).alias("rank"), "Product_Type", "score")
    return ranked.where(F.col("rank") <= n)


def list_hits(bought: DataFrame, **lists: DataFrame) -> DataFrame:
    """How well lists of products foresee what customers buy: one row per method,
    ``(method, customers, hits, precision, recall)``.

    ``bought`` has each customer's purchases once. A method's list has the columns
    ``Customer_ID`` and ``Product_Type``, or the latter alone if every customer
    gets the same. ``precision`` is the share of all listed products that were
    bought; ``recall`` is the mean share of a customer's purchases that is listed.
    Both are null without customers.
    """
    customers = bought.groupBy("Customer_ID").agg(F.count("*").alias("purchases"))
    found = []
    for method, listed in lists.items():
        hits = bought.join(listed, listed.columns).groupBy("Customer_ID").agg(F.count("*").alias("hits"))
        if "Customer_ID" in listed.columns:
            length = listed.join(customers, "Customer_ID", "left_semi").groupBy("Customer_ID").agg(F.count("*").alias("length"))
            scored = customers.join(length, "Customer_ID", "left")
        else:
            scored = customers.withColumn("length", F.lit(listed.count()))
        scored = scored.join(hits, "Customer_ID", "left").fillna(0, ["hits", "length"])
        total = F.coalesce(F.sum("hits"), F.lit(0))
        found.append(
            scored.agg(
                F.lit(method).alias("method"),
                F.count("*").alias("customers"),
                total.alias("hits"),
                F.try_divide(total, F.sum("length")).alias("precision"),
                F.avg(F.col("hits") / F.col("purchases")).alias("recall"),
            )
        )
    return reduce(DataFrame.unionAll, found)
