import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import negatives


def plain(rows, every=3, positives=5, most=3):
    """Hard negatives by comparing all vectors."""
    whole = {}
    for i, label, vector in rows:
        if None not in (i, label) and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            values = np.zeros(8)
            values[: len(vector)] = np.floor(256 * np.array(vector, float))
            whole.setdefault(i, (label, values))
    found = []
    for anchor in (i for i in whole if i % every == 0):
        label, vector = whole[anchor]
        scores = sorted((-int(v @ vector), i) for i, (_, v) in whole.items() if i != anchor)
        for score, positive in [s for s in scores if whole[s[1]][0] == label][:positives]:
            fits = [s for s in scores if whole[s[1]][0] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(fits[:most])]
    return sorted(found)


def mined(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumns({"id": F.lit("x"), "vector": F.lit(1), "found": F.lit(None)})
    return sorted(map(tuple, negatives.hard_negatives(df, F.col("id") % 3 == 0, **options).collect()))


@pytest.mark.parametrize("kind", ["spread", "clustered", "copies"])
def test_equals_comparing_all(spark, kind, monkeypatch):
    monkeypatch.setattr(negatives, "VECTORS_PER_BLOCK", 37)
    monkeypatch.setattr(negatives, "SEARCHES_PER_BLOCK", 11)
    monkeypatch.setattr(negatives, "PANEL", 3)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 8)).astype(np.float32)
    if kind == "clustered":
        vectors = (vectors[rng.integers(0, 6, 200)] + 0.3 * vectors).astype(np.float32)
    if kind == "copies":
        vectors[50:150] = vectors[0]
        vectors[150:170] = 0
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    assert mined(spark, rows) == plain(rows) != []


def test_odd_rows(spark):
    near, far = [1.0, 0.1], [0.7, 0.7]
    rows = [(0, 1, near), (1, 1, near), (2, 2, far), (3, 2, [0.7]), (4, None, near), (5, 1, None), (6, 2, [0.7, float("nan")]),
            (7, 2, [float("inf"), 0.0]), (8, 2, [0.7, None]), (None, 2, far), (9, 3, []), (12, 4, [-1.0, 0.0])]
    assert mined(spark, rows) == plain(rows) != []
    assert mined(spark, rows + rows) == plain(rows)
    assert mined(spark, []) == []


def test_few_pairs_are_completed():
    """Thresholds near the top leave most of the index out."""
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(500, 32)).round(2)
    anchors = rows[:20]
    lowest = 0.8 * np.square(anchors).sum(axis=1)
    found = {a: dict(zip(near.tolist(), scores)) for a, near, scores in negatives.scores_above(rows, anchors, lowest)}
    scores = anchors @ rows.T
    for a in range(20):
        want = np.flatnonzero(scores[a] >= lowest[a]).tolist()
        assert sorted(found[a]) == want and np.allclose([found[a][i] for i in want], scores[a][want])
