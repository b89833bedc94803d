"""Recommender jobs: dictionaries, the ALS fit, rating predictions and the
top product types per customer."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_customer_ref
from tillroll.ml import recommend as rec
from tillroll.ml.persist import load_table, save_version
from tillroll.operators.cleaning import fill_defaults
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.partitioning import spread
from tillroll.plans.ingest import MESSAGES
from tillroll.plans.reports import store_documents
from tillroll.plans.training import model_folder, training_rows
from tillroll.sources.tables import read_table, stored
from tillroll.sources.versions import Version, newest_version
from tillroll.streaming.ingest import decode_messages


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per filled history row with a customer id."""
    return rec.ratings_table(training_rows(spark, tables_dir))


RATED = ("Customer_ID", "Product_Type", "Ratings")


def rated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer, product type and rating of every history row and message, both
    filled like training rows. Each message is decoded once, three fields of it."""
    messages = decode_messages(spread(read_table(spark, tables_dir, MESSAGES)), keep=(), fields=RATED)
    history = training_rows(spark, tables_dir).select(F.col("Customer_ID").cast("bigint").alias("Customer_ID"), *RATED[1:])
    return stored(history.unionByName(fill_defaults(messages.select(*RATED))), "rated_sales")


# Ratings that one block of the fit holds, about; the number of blocks follows
# the data, not the cluster, so a fit gives the same model anywhere.
BLOCK_RATINGS = 5_000_000
FEWEST_BLOCKS = 10


def fit_and_save(spark: SparkSession, folder: str, rated: DataFrame, products: DataFrame) -> Version:
    """Build both dictionaries anew, fit the model and save all three together
    as the newest version in ``folder``. ``products`` has the product type of every row, also
    of those without a customer."""
    customers, items = rec.customer_table(rated).checkpoint(), rec.item_table(products).checkpoint()
    indexed = rec.index_ratings(rated, customers, items)
    blocks = max(FEWEST_BLOCKS, rated.count() // BLOCK_RATINGS)
    model = rec.fit_recommender(indexed, blocks=blocks)
    return rec.save_recommender(spark, model, customers, items, folder)


def recommender(spark: SparkSession, tables_dir: str, refit: bool = False) -> tuple[ALSModel, DataFrame, DataFrame]:
    """The newest saved model with its customer and item tables (fitted and
    saved anew with ``refit``, or when none was saved yet)."""
    folder = model_folder(spark, tables_dir, "recommender")
    saved = None if refit else newest_version(spark, folder)
    if saved is None:
        products = training_rows(spark, tables_dir).select("Product_Type")
        saved = fit_and_save(spark, folder, ratings(spark, tables_dir), products)
    return rec.load_recommender(spark, saved)


def _saved_table(spark: SparkSession, tables_dir: str, name: str, table: DataFrame) -> DataFrame:
    """``table`` written as a new version beside the model and read back."""
    return load_table(spark, save_version(spark, model_folder(spark, tables_dir, name), **{name: table}), name)


def item_label_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommender's product dictionary for the history as it is now."""
    return _saved_table(spark, tables_dir, "items", rec.item_table(training_rows(spark, tables_dir).select("Product_Type")))


ITEM_LABEL_TABLE_SQL = (
    "WITH c AS (SELECT COALESCE(Product_Type, 'Unknown') AS label, COUNT(*) AS n FROM txn_history GROUP BY 1)\n"
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS \"index\", label FROM c"
)


def customer_index_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommender's customer dictionary for the history as it is now."""
    return _saved_table(spark, tables_dir, "customers", rec.customer_table(ratings(spark, tables_dir)))


CUSTOMER_INDEX_TABLE_SQL = (
    "WITH c AS (SELECT CAST(Customer_ID AS BIGINT) AS Customer_ID, COUNT(*) AS n FROM txn_history "
    "WHERE Customer_ID IS NOT NULL GROUP BY 1)\n"
    "SELECT Customer_ID, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(Customer_ID AS VARCHAR)) - 1 AS INTEGER) AS \"user\" FROM c"
)


def train_recommender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the recommender with its tables; each rated pair with its
    predicted score."""
    model, customers, items = recommender(spark, tables_dir, refit=True)
    pairs = rec.index_ratings(ratings(spark, tables_dir), customers, items)
    distinct = pairs.select("Customer_ID", "Product_Type", "user", "item").distinct()
    return rec.predict(model, distinct).select("Customer_ID", "Product_Type", "prediction")


def recommender_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample RMSE over the rating rows."""
    model, customers, items = recommender(spark, tables_dir)
    scored = rec.predict(model, rec.index_ratings(ratings(spark, tables_dir), customers, items))
    err = F.col("prediction") - F.col("Ratings")
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("ratings"))


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings of stored customer-product pairs known to the model."""
    model, customers, items = recommender(spark, tables_dir)
    docs = store_documents(spark, tables_dir).select(
        "_id", "Customer_ID", F.coalesce("Product_Type", F.lit("Unknown")).alias("Product_Type")
    )
    scored = rec.predict(model, rec.index_ratings(docs, customers, items))
    return scored.select("_id", "Customer_ID", "Product_Type", "prediction")


def recommend_for_requests(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Answer every logged recommendation request with the customer's best
    ``n`` product types; requests naming nobody known get no rows."""
    model, customers, items = recommender(spark, tables_dir)
    requests = read_table(spark, tables_dir, "rec_requests").select(
        "request_id", parse_customer_ref("customer_ref").alias("Customer_ID")
    )
    named = requests.join(broadcast_if_small(customers), "Customer_ID")
    lists = rec.recommend(model, customers, items, users=named, n=n)
    return named.join(lists, "user").select("request_id", F.col("rank").cast("int").alias("rank"), "Product_Type", "score")


def recommend_for_customer(spark: SparkSession, tables_dir: str, customer_id: str = "7777", n: int = 5) -> DataFrame:
    """The best ``n`` product types of one customer, whose id is given as text.
    Text that names nobody known gives no rows."""
    model, customers, items = recommender(spark, tables_dir)
    asked = spark.range(1).select(parse_customer_ref(F.lit(customer_id)).alias("Customer_ID"))
    named = customers.join(asked, "Customer_ID", "left_semi")
    lists = rec.recommend(model, customers, items, users=named, n=n)
    return lists.select(F.col("rank").cast("int").alias("rank"), "Product_Type", "score").orderBy("rank")


def _all_lists(spark: SparkSession, found: tuple[ALSModel, DataFrame, DataFrame], n: int) -> DataFrame:
    """The best ``n`` product types of every customer, written as a table."""
    model, customers, items = found
    lists = rec.recommend(model, customers, items, n=n)
    out = lists.join(customers, "user").select("Customer_ID", F.col("rank").cast("int").alias("rank"), "Product_Type", "score")
    return stored(out, "recommendations")


def recommend_all_customers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The best ``n`` product types of every known customer."""
    return _all_lists(spark, recommender(spark, tables_dir), n)


def test_recommender_on_store(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The recommender tested on stored sales, beside a plain bestseller list.

    Both know the history only. A customer's list is right about the product types
    that the customer bought in the store. Customers without a purchase there
    don't count."""
    _, customers, items = found = recommender(spark, tables_dir)
    lists = _all_lists(spark, found, n)
    docs = store_documents(spark, tables_dir).select("Customer_ID", "Product_Type").dropna().distinct()
    bought = stored(docs.join(broadcast_if_small(customers.select("Customer_ID")), "Customer_ID", "left_semi"), "purchases")
    best = F.broadcast(items.orderBy("index").limit(n).select(F.col("label").alias("Product_Type")))
    return rec.list_hits(bought, recommender=lists.select("Customer_ID", "Product_Type"), bestsellers=best)


def refresh_recommender(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Fit the recommender on the history and the messages that arrived since,
    save it as a new version after that of the history, and recommend from what
    is saved. It has its own folder: other jobs use the history's model."""
    folder = model_folder(spark, tables_dir, "refreshed_recommender")
    if newest_version(spark, folder) is None:
        rec.save_recommender(spark, *recommender(spark, tables_dir), folder)
    sales = rated_sales(spark, tables_dir)
    fit_and_save(spark, folder, rec.ratings_table(sales), sales.select("Product_Type"))
    return recommend_from_saved(spark, folder, n)


def recommend_from_saved(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The best ``n`` product types of every customer, by the newest complete
    version in ``folder``. Model and dictionaries are read from there; nothing
    is fitted."""
    return _all_lists(spark, rec.load_recommender(spark, newest_version(spark, folder), cached=False), n)


# Jobs of this module, by name.
JOBS = (
    "item_label_table",
    "customer_index_table",
    "train_recommender",
    "recommender_rmse",
    "predict_ratings",
    "recommend_for_requests",
    "recommend_all_customers",
    "recommend_for_customer",
    "test_recommender_on_store",
    "refresh_recommender",
)
