import random

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tillroll.ml import payment, revenue, segments
from tillroll.ml import recommend as rec
from tillroll.ml.persist import load_model, save_version
from tillroll.operators.cleaning import fill_defaults, require
from tillroll.operators.indexing import category_index_table, sequential_index
from tillroll.plans import recommend as rec_jobs
from tillroll.plans import revenue as revenue_jobs
from tillroll.plans import segments as segment_jobs
from tillroll.plans import training

from tillroll.session import fresh_dir
from tillroll.sources.versions import newest_version

from tests.sqlcheck import assert_same


def saved_model(spark, tables_dir, name):
    return load_model(spark, newest_version(spark, training.model_folder(spark, tables_dir, name)))


def test_sequential_index_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, n int").repartition(7)
    out = sequential_index(df, [F.desc("n"), F.asc("k")], "pos").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(len(rows)))
    assert [(r.k, r.n) for r in got] == want


def test_index_table_agrees_with_string_indexer(spark, sf001):
    rows = training.training_rows(spark, sf001)
    cols = list(training.INDEXED_CATEGORIES)
    table = {(r["column"], r["value"]): r["index"] for r in category_index_table(rows, cols).collect()}
    fitted = StringIndexer(inputCols=cols, outputCols=[c + "_i" for c in cols], handleInvalid="keep").fit(rows)
    for c, labels in zip(cols, fitted.labelsArray):
        assert [table[(c, v)] for v in labels] == list(range(len(labels)))
        assert table[(c, None)] == len(labels)


@pytest.mark.parametrize("name", ["fill_training_defaults", "drop_incomplete_rows", "index_categories", "customer_index_table", "item_label_table"])
def test_table_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(_table_module(name), name)(spark, sf001), sf001, getattr(_table_module(name), name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["fill_training_defaults", "drop_incomplete_rows", "index_categories", "customer_index_table", "item_label_table"])
def test_table_jobs_on_odd_tables(spark, odd, name):
    assert_same(getattr(_table_module(name), name)(spark, odd), odd, getattr(_table_module(name), name.upper() + "_SQL"))


def _table_module(name):
    return rec_jobs if name in ("customer_index_table", "item_label_table") else training


def test_drop_after_fill_removes_nothing(spark, sf001):
    filled = fill_defaults(training.history(spark, sf001))
    assert require(filled).count() == filled.count()


def planted_rows(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        band = i % 3
        amount = [10.0, 1000.0, 5000.0][band] + rnd.uniform(-2, 2)
        income = ["Low", "Medium", "High"][i % 3]
        method = {"Low": "Cash", "Medium": "Debit Card", "High": "Credit Card"}[income]
        purchases = float(rnd.randint(1, 10))
        age = float(rnd.randint(18, 80))
        rows.append((
            ["Regular", "Premium", "New"][rnd.randint(0, 2)], ["Standard", "Express"][rnd.randint(0, 1)],
            income, ["Male", "Female"][rnd.randint(0, 1)], amount, age, method, purchases,
            float(rnd.randint(1, 5)), 5 + 20 * purchases + 0.5 * age,
        ))
    schema = ("Customer_Segment string, Shipping_Method string, Income string, Gender string, Total_Amount double, "
              "Age double, Payment_Method string, Total_Purchases double, Ratings double, Planted double")
    return spark.createDataFrame(rows, schema)


def test_segments_find_planted_bands_and_silhouette(spark):
    df = planted_rows(spark)
    clustered = segments.assign_segments(segments.fit_segments(df), df)
    by_band = clustered.groupBy(F.round(F.col("Total_Amount") / 1000).alias("b")).agg(F.countDistinct("cluster").alias("k")).collect()
    assert all(r.k == 1 for r in by_band) and clustered.select("cluster").distinct().count() == 3
    s = segments.silhouette(clustered)
    x = np.array([r.features.toArray() for r in clustered.select("features").collect()])
    y = np.array([r.cluster for r in clustered.select("cluster").collect()])
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    sil = []
    for i in range(len(x)):
        own = y == y[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, y == c].mean() for c in set(y) if c != y[i])
        sil.append((b - a) / max(a, b))
    assert s > 0.9 and abs(s - np.mean(sil)) < 1e-6
    profile = segments.cluster_payment_profile(clustered)
    assert profile.agg(F.sum("count")).first()[0] == df.count()


def test_single_cluster_silhouette_raises(spark):
    df = planted_rows(spark, n=30)
    clustered = segments.assign_segments(segments.fit_segments(df), df).withColumn("cluster", F.lit(0))
    with pytest.raises(Exception):
        segments.silhouette(clustered)


def test_linear_recovers_planted_and_matches_numpy(spark, sf001):
    df = planted_rows(spark).withColumn("Total_Amount", F.col("Planted"))
    coef = {r.term: r.coefficient for r in revenue.coefficients(spark, revenue.fit_revenue_linear(df), ("Age", "Total_Purchases", "Ratings", "seg")).collect()}
    assert coef["intercept"] == pytest.approx(5, abs=1e-6)
    assert coef["Total_Purchases"] == pytest.approx(20, abs=1e-6)
    assert coef["Age"] == pytest.approx(0.5, abs=1e-6)
    # On the shop's history, against a least-squares solve.
    got = revenue_jobs.train_revenue_linear(spark, sf001).collect()
    model = saved_model(spark, sf001, "revenue_linear")
    rows = model.transform(revenue_jobs.revenue_rows(spark, sf001)).select("features", "Total_Amount").collect()
    x = np.array([[1.0, *r.features.toArray()] for r in rows])
    beta = np.linalg.lstsq(x, np.array([r.Total_Amount for r in rows]), rcond=None)[0]
    assert np.allclose([r.coefficient for r in got], beta, rtol=1e-6, atol=1e-6)


def test_elastic_net_is_a_minimum(spark, sf001):
    got = [r.coefficient for r in revenue_jobs.train_revenue_elastic_net(spark, sf001).collect()]
    model = saved_model(spark, sf001, "revenue_elastic_net")
    rows = model.transform(revenue_jobs.revenue_rows(spark, sf001)).select("features", "Total_Amount").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([r.Total_Amount for r in rows])
    s, sy, lam, alpha = x.std(0, ddof=1), y.std(ddof=1), 0.1, 0.3

    def objective(b, w):
        r = y - b - x @ w
        return (r @ r) / (2 * len(y)) + lam * alpha * np.sum(s * np.abs(w)) + lam * (1 - alpha) / (2 * sy) * np.sum(s**2 * w**2)

    b0, w0 = got[0], np.array(got[1:])
    best = objective(b0, w0)
    rnd = np.random.default_rng(0)
    for _ in range(200):
        step = rnd.normal(size=len(w0)) * 1e-3 * (1 + np.abs(w0))
        assert objective(b0 + rnd.normal() * 1e-3, w0 + step) >= best - 1e-6 * abs(best)


def test_forest_laws_and_reload(spark, sf001):
    scored = revenue_jobs.train_revenue_forest(spark, sf001)
    lo, hi = scored.agg(F.min("Total_Amount"), F.max("Total_Amount")).first()
    assert scored.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    m = revenue_jobs.revenue_fit_metrics(spark, sf001).first()
    assert 0 < m.r2 <= 1 and m.rmse >= 0 and m.rows == scored.count()
    rows = scored.select("Total_Amount", "prediction").toPandas()
    assert m.rmse == pytest.approx(float(np.sqrt(((rows.prediction - rows.Total_Amount) ** 2).mean())), rel=1e-9)
    var = rows.Total_Amount.var(ddof=0)
    assert m.rmse**2 == pytest.approx((1 - m.r2) * var, rel=1e-9)
    folder = fresh_dir(spark, "test_models", "forest")
    save_version(spark, folder, model=saved_model(spark, sf001, "revenue_forest"))
    out = revenue_jobs.save_and_reload(spark, sf001, folder)
    assert newest_version(spark, folder).number == 2
    assert out.where(F.col("prediction_saved") != F.col("prediction_reloaded")).count() == 0


def test_payment_classifier_on_planted_rows(spark):
    df = planted_rows(spark)
    model = payment.fit_payment_classifier(df, num_trees=10)
    scored = payment.score_payment(model, df.drop("Payment_Method"))
    joined = scored.select("predicted", "confidence").toPandas()
    truth = df.select("Payment_Method").toPandas()
    assert (joined.predicted.values == truth.Payment_Method.values).mean() > 0.95
    assert joined.confidence.between(1 / 3, 1).all()


def test_classification_metrics_match_brute_force(spark):
    rnd = random.Random(5)
    labels = ["a", "b", "c", "d"]
    rows = [(rnd.choice(labels[:3]), rnd.choice(labels)) for _ in range(500)]
    df = spark.createDataFrame(rows, "Payment_Method string, predicted string")
    m = payment.classification_metrics(df).first()
    acc = sum(y == p for y, p in rows) / len(rows)
    f1w = 0.0
    for c in set(y for y, _ in rows):
        tp = sum(1 for y, p in rows if y == c and p == c)
        pc = sum(1 for _, p in rows if p == c)
        nc = sum(1 for y, _ in rows if y == c)
        prec, recall = (tp / pc if pc else 0.0), tp / nc
        f1 = 2 * prec * recall / (prec + recall) if prec + recall else 0.0
        f1w += nc / len(rows) * f1
    assert m.accuracy == pytest.approx(acc) and m.weighted_f1 == pytest.approx(f1w) and m.rows == 500


def test_recommender_learns_taste_groups(spark):
    # Made-up customers: even ids like toys, odd ids like books; ids are sparse.
    toys, books = ["Doll", "Kite", "Puzzle", "Yo-Yo"], ["Atlas", "Novel", "Poetry", "Comic"]
    rnd = random.Random(11)
    rows = []
    for c in range(40):
        cid = 90001 + 6 * c
        likes, dislikes = (toys, books) if c % 2 == 0 else (books, toys)
        for _ in range(12):
            rows.append((cid, rnd.choice(likes), 5.0))
            rows.append((cid, rnd.choice(dislikes), 1.0))
    ratings = spark.createDataFrame(rows, "Customer_ID bigint, Product_Type string, Ratings double")
    customers, items = rec.customer_table(ratings), rec.item_table(ratings)
    model = rec.fit_recommender(rec.index_ratings(ratings, customers, items))
    lists = rec.recommend(model, customers, items, n=5).join(customers, "user")
    firsts = {r.Customer_ID: r.Product_Type for r in lists.where("rank = 1").collect()}
    for c in range(40):
        cid = 90001 + 6 * c
        assert firsts[cid] in (toys if c % 2 == 0 else books)
    per = lists.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("Product_Type").alias("d")).collect()
    assert all(r.n == 5 and r.d == 5 for r in per)
    unknown = spark.createDataFrame([(999999,)], "Customer_ID bigint").join(customers, "Customer_ID")
    assert rec.recommend(model, customers, items, users=unknown).count() == 0


def test_recommendation_jobs_agree(spark, sf001):
    trained = rec_jobs.train_recommender(spark, sf001)
    assert trained.where(F.col("prediction") < 0).count() == 0
    rmse = rec_jobs.recommender_rmse(spark, sf001).first()
    std = rec_jobs.ratings(spark, sf001).agg(F.stddev_pop("Ratings")).first()[0]
    assert 0 <= rmse.rmse < std
    all_lists = rec_jobs.recommend_all_customers(spark, sf001)
    answers = rec_jobs.recommend_for_requests(spark, sf001)
    requests = spark.read.parquet(sf001 + "/rec_requests.parquet").select("request_id", "customer_ref")
    from tillroll.functions.parsing import parse_customer_ref

    named = requests.select("request_id", parse_customer_ref("customer_ref").alias("Customer_ID"))
    expected = named.join(all_lists, "Customer_ID").select("request_id", "rank", "Product_Type", "score")
    assert answers.exceptAll(expected).count() == 0 and expected.exceptAll(answers).count() == 0
    ranks = all_lists.groupBy("Customer_ID").agg(F.collect_list(F.struct("rank", "score")).alias("l")).collect()
    for r in ranks:
        scores = [s for _, s in sorted((x["rank"], x["score"]) for x in r.l)]
        assert scores == sorted(scores, reverse=True) and len(scores) == 5


def test_segments_are_nearest_to_their_own_mean(spark, sf001):
    out = segment_jobs.train_segments(spark, sf001)
    model = saved_model(spark, sf001, "segments")
    rows = model.transform(training.segment_inputs(spark, sf001)).select("features", "cluster").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([r.cluster for r in rows])
    assert sorted(set(y)) == [0, 1, 2] and out.count() == len(rows)
    centres = np.array([x[y == c].mean(0) for c in range(3)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), y]
    assert (own <= d.min(1) + 1e-9).mean() >= 0.999


def test_silhouette_table_matches_evaluator(spark, sf001):
    clustered = segment_jobs.clustered(spark, sf001).cache()
    row = segments.silhouette_table(clustered, dim=len(segments.SEGMENT_FEATURES)).first()
    assert row.clusters == 3
    assert row.silhouette == pytest.approx(segments.silhouette(clustered), abs=1e-9)
    clustered.unpersist()


def test_silhouette_table_on_planted_rows(spark):
    df = planted_rows(spark, n=90)
    clustered = segments.assign_segments(segments.fit_segments(df), df)
    row = segments.silhouette_table(clustered, dim=6).first()
    assert row.silhouette == pytest.approx(segments.silhouette(clustered), abs=1e-9) and row.silhouette > 0.9
    with pytest.raises(ValueError):
        segments.silhouette_table(clustered.withColumn("cluster", F.lit(0)), dim=6)


def test_numeric_categories_tie_by_text(spark):
    df = spark.createDataFrame([(7.0,), (7.0,), (9.0,), (10.0,), (None,)], "c double")
    table = {r["value"]: r["index"] for r in category_index_table(df, ["c"]).collect()}
    assert table == {"7.0": 0, "10.0": 1, "9.0": 2, None: 3}
    fitted = StringIndexer(inputCol="c", outputCol="i", handleInvalid="keep").fit(df)
    assert list(fitted.labels) == ["7.0", "10.0", "9.0"]


def test_sequential_index_across_many_partitions(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.randint(0, 30)) for i in range(5000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "k int, n int").repartition(11)
        ordered_parts = df.orderBy("n").rdd.getNumPartitions()
        out = sequential_index(df, [F.desc("n"), F.asc("k")], "pos").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ordered_parts > 1
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(len(rows)))
    assert [(r.k, r.n) for r in got] == want


def test_list_scores_equal_predictions(spark, sf001):
    model, customers, items = rec_jobs.recommender(spark, sf001)
    lists = rec.recommend(model, customers, items, n=5)
    pairs = lists.join(items.select(F.col("index").alias("item"), F.col("label").alias("Product_Type")), "Product_Type")
    scored = rec.predict(model, pairs)
    assert scored.count() == lists.count()
    assert scored.where(F.col("score") != F.col("prediction")).count() == 0


def test_models_generalise_on_planted_rows(spark):
    df = planted_rows(spark, n=900, seed=21).withColumn("Total_Amount", F.col("Planted"))
    train, held = df.randomSplit([0.7, 0.3], seed=5)
    forest = revenue.fit_revenue_forest(train, num_trees=20)
    m = revenue.regression_metrics(forest.transform(held)).first()
    assert m.r2 > 0.9
    linear = revenue.fit_revenue_linear(train)
    assert revenue.regression_metrics(linear.transform(held)).first().r2 > 0.999
    by_income = planted_rows(spark, n=900, seed=22)
    train, held = by_income.randomSplit([0.7, 0.3], seed=6)
    classifier = payment.fit_payment_classifier(train, num_trees=10)
    scored = payment.score_payment(classifier, held).select("Payment_Method", "predicted").collect()
    assert sum(r.predicted == r.Payment_Method for r in scored) / len(scored) > 0.95


def test_k_means_stops_before_its_limit(spark, sf001):
    model = segments.fit_segments(training.segment_inputs(spark, sf001))
    assert model.stages[-1].summary.numIter < segments.MAX_ITERATIONS


def test_refit_covers_new_customers_and_later_runs_load_it(spark, sf0001, monkeypatch):
    tables = fresh_dir(spark, "growing")
    history = spark.read.parquet(f"{sf0001}/txn_history.parquet")
    history.where("Customer_ID = 7777").write.parquet(f"{tables}/txn_history.parquet")
    assert rec_jobs.train_recommender(spark, tables).select("Customer_ID").distinct().count() == 1
    grown = fresh_dir(spark, "grown")
    history.write.parquet(f"{grown}/txn_history.parquet")
    monkeypatch.setattr(rec_jobs, "training_rows", lambda s, _: training.training_rows(s, grown))
    customers = history.where("Customer_ID IS NOT NULL").select("Customer_ID").distinct().count()
    assert rec_jobs.train_recommender(spark, tables).select("Customer_ID").distinct().count() == customers
    monkeypatch.setattr(rec, "fit_recommender", None)  # a later run must not fit
    assert rec_jobs.recommend_all_customers(spark, tables).select("Customer_ID").distinct().count() == customers


def test_models_follow_a_history_that_grows_in_place(spark, sf0001, monkeypatch):
    tables = fresh_dir(spark, "growing")
    history = spark.read.parquet(f"{sf0001}/txn_history.parquet")
    spark.read.parquet(f"{sf0001}/txn_store.parquet").write.parquet(f"{tables}/txn_store.parquet")
    part = history.where("Customer_ID < 510000")
    part.write.parquet(f"{tables}/txn_history.parquet")
    few = rec_jobs.predict_ratings(spark, tables).count()
    revenue_jobs.revenue_fit_metrics(spark, tables).collect()
    history.where("Customer_ID >= 510000 OR Customer_ID IS NULL").write.mode("append").parquet(f"{tables}/txn_history.parquet")
    known = rec_jobs.customer_index_table(spark, tables).select("Customer_ID")
    docs = training.filled_store(spark, tables).join(known, "Customer_ID", "left_semi").join(
        rec_jobs.item_label_table(spark, tables).withColumnRenamed("label", "Product_Type"), "Product_Type", "left_semi")
    assert few < docs.count() == rec_jobs.predict_ratings(spark, tables).count()
    after = revenue_jobs.revenue_fit_metrics(spark, tables).first()
    scored = revenue_jobs.train_revenue_forest(spark, tables)
    assert after.rows == history.count()
    assert after.rmse == pytest.approx(revenue.regression_metrics(scored).first().rmse)
    # Nothing has changed since, so nothing may be fitted again.
    monkeypatch.setattr(rec, "fit_recommender", None)
    monkeypatch.setattr(revenue, "fit_revenue_forest", None)
    assert rec_jobs.predict_ratings(spark, tables).count() == docs.count()
    assert revenue_jobs.revenue_fit_metrics(spark, tables).first().rows == history.count()


def test_refreshed_recommender_is_read_from_storage(spark, sf0001, monkeypatch):
    loaded = []
    load = rec.ALSModel.load
    monkeypatch.setattr(rec.ALSModel, "load", lambda path: loaded.append(path) or load(path))
    lists = rec_jobs.refresh_recommender(spark, sf0001)
    folder = training.model_folder(spark, sf0001, "refreshed_recommender")
    newest = newest_version(spark, folder)
    assert newest.number == 2 and f"{newest.path}/model" in loaded
    # A later run fits nothing and gives the same lists.
    monkeypatch.setattr(rec, "fit_recommender", None)
    again = rec_jobs.recommend_from_saved(spark, folder)
    assert lists.exceptAll(again).isEmpty() and again.exceptAll(lists).isEmpty()


def test_ties_at_the_last_place_go_by_name(spark):
    from pyspark.ml.recommendation import ALSModel

    ratings = spark.createDataFrame([(c, f"p{i}", 3.0) for c in range(4) for i in range(9)], "Customer_ID bigint, Product_Type string, Ratings double")
    customers, items = rec.customer_table(ratings), rec.item_table(ratings)
    model = rec.fit_recommender(rec.index_ratings(ratings, customers, items))
    assert isinstance(model, ALSModel)
    whole = {}
    for r in rec.predict(model, rec.index_ratings(ratings, customers, items)).collect():
        whole.setdefault(r.user, []).append((-r.prediction, r.Product_Type))
    lists = rec.recommend(model, customers, items, n=5).collect()
    assert len(lists) == 20
    for r in lists:
        assert sorted(whole[r.user])[r.rank - 1] == (-r.score, r.Product_Type)


def test_one_customer_by_text(spark, sf001):
    want = rec_jobs.recommend_all_customers(spark, sf001).where("Customer_ID = 7777").drop("Customer_ID").orderBy("rank").collect()
    assert len(want) == 5
    for text in ("7777", " 07777.0 "):
        assert rec_jobs.recommend_for_customer(spark, sf001, text).collect() == want
    assert rec_jobs.recommend_for_customer(spark, sf001, "abc").count() == 0


def test_payment_segments(spark, sf001):
    found = segment_jobs.segment_customers_by_payment(spark, sf001)
    history = training.history(spark, sf001).where("Customer_ID IS NOT NULL")
    assert found.count() == history.select("Customer_ID").distinct().count()
    assert found.agg(F.sum("sales")).first()[0] == history.count()
    assert {r[0] for r in found.select("cluster").distinct().collect()} == {0, 1, 2}
    counts = history.where("Payment_Method IS NOT NULL").groupBy("Customer_ID", "Payment_Method").count().collect()
    main = {}
    for r in sorted(counts, key=lambda r: (r["count"], [-ord(c) for c in r.Payment_Method])):
        main[int(r.Customer_ID)] = r.Payment_Method
    assert {r.Customer_ID: r.main_method for r in found.collect() if r.main_method} == main


def test_customers_pay_in_thousands_of_ways(spark):
    """Payment methods made up for the test: 3,000 misspelt ones beside two common ones."""
    rows = [(i % 100, f"cash{i}") for i in range(3000)] + [(i, "Card") for i in range(100)] * 40 + [(i, None) for i in range(100, 200)] + [(None, "Card")]
    shares = segments.payment_shares(spark.createDataFrame(rows, "Customer_ID long, Payment_Method string"))
    found = {r.Customer_ID: r for r in shares.collect()}
    assert len(found) == 200 and {r.features.size for r in found.values()} == {3002}
    for number, r in found.items():
        common = number < 100
        assert (r.sales, r.main_method) == ((70, "Card") if common else (1, None))
        assert sorted(r.features.values) == ([1 / 70] * 30 + [40 / 70] if common else [1.0])
    clusters = segments.assign_segments(segments.fit_payment_segments(shares, k=2), shares)
    assert clusters.groupBy("cluster", F.col("Customer_ID") < 100).count().count() == 2


def test_revenue_models_are_compared_on_stored_sales(spark, sf001):
    rows = revenue_jobs.compare_revenue_models(spark, sf001).collect()
    assert {r.model for r in rows} == {"linear", "elastic_net", "forest"}
    assert [r.model for r in rows if r.best] == [min(rows, key=lambda r: (r.rmse, r.model)).model]
    by_error = sorted(rows, key=lambda r: r.rmse)
    assert by_error == sorted(rows, key=lambda r: -r.r2)
