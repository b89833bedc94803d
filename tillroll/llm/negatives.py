"""Hard negatives for embedding training, by threshold joins.

For an anchor, a positive is a near vector with its label, and a hard negative
is one with another label that lies near, yet clearly further off than the
positive. Both are searches for the best few scores above a threshold. The
threshold starts high and is lowered only for those anchors that have not found
enough, so that most vectors are never compared in full:

- Vectors are held in blocks with an inverted index: for each dimension, the
  vectors that have a value there. A vector is left out of the index from the
  dimension on where what remains of it is too short to reach any threshold.
- The index adds up partial scores. Where the rest of both vectors can't lift a
  partial score to the threshold, the pair is dropped; the others are completed.

Anchors are a stated part of all rows. They meet the rest in blocks, and each
meeting returns the best few matches of each search only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import written
from tillroll.operators.joins import broadcast_if_small

# Components are made whole numbers of this fraction, so that scores are exact.
SCALE = 256
VECTORS_PER_BLOCK = 4096
SEARCHES_PER_BLOCK = 1024
# Dimensions whose partial scores are added up at once.
PANEL = 8
# Thresholds to try in turn, as a share of the highest score looked for.
STEPS = (0.9, 0.75, 0.6, 0.45, 0.35, 0.25, 0.0)

SEARCH = ("anchor_id", "positive_id", "label", "vector", "same", "lowest", "highest", "low")
MATCHES = "anchor_id long, positive_id long, id long, score long"


def whole_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``(id, label, vector)`` of the rows that take part, in whole numbers.

    Rows without an id, a label or a vector don't, nor do those with a missing
    or infinite component. Of rows that share an id, the first by label and vector does.
    """
    vector = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x * SCALE).cast("double"))
    found = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), F.when(usable, whole).alias("vector"))
    first = found.dropna().groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
    return first.select("id", "first.*")


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` in blocks of up to ``size``, each one value."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as stream:
                    stream.write_batch(batch.slice(start, size))
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], [name])

    return written(rows.mapInArrow(pack, f"{name} binary"), f"packed-{name}")


def _columns(block: bytes) -> dict[str, np.ndarray]:
    """The columns of a packed block; vectors as rows of a matrix, shorter ones
    filled up with zeros."""
    table = pa.ipc.open_stream(block).read_all().combine_chunks()
    found = {name: table.column(name).to_numpy() for name in table.column_names if name != "vector"}
    lengths = pc.list_value_length(table.column("vector")).to_numpy()
    found["vector"] = np.zeros((len(lengths), lengths.max(initial=0)))
    found["vector"][np.arange(found["vector"].shape[1]) < lengths[:, None]] = pc.list_flatten(table.column("vector")).to_numpy()
    return found


def _rest(vectors: np.ndarray) -> np.ndarray:
    """The length of what remains of each vector from each dimension on."""
    squares = np.cumsum(np.square(vectors)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1))))


def scores_above(rows: np.ndarray, anchors: np.ndarray, lowest: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor with any, the rows that score at least its ``lowest``, and
    their scores."""
    width = max(rows.shape[1], anchors.shape[1])
    rows, anchors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (rows, anchors))
    # Strong dimensions first, so that little remains early.
    order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
    rows, anchors = rows[:, order], anchors[:, order]
    left, rest = _rest(rows), _rest(anchors)
    # Rounding may not cost a match, so bounds are a little wider than the thresholds.
    aim = lowest - 1e-6 * np.abs(lowest) - 1e-6
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(rest > 0, aim[:, None] / rest, np.where(aim[:, None] > 0, np.inf, 0)).min(axis=0)
    covered = left < needed
    indexed = np.where(covered.any(axis=1), covered.argmax(axis=1), width)
    indexed = np.minimum(-(-indexed // PANEL) * PANEL, width)
    longest = np.argsort(-indexed, kind="stable")
    rows, left, indexed = rows[longest], left[longest], indexed[longest]
    partial = np.zeros((len(anchors), len(rows)))
    for start in range(0, width, PANEL):
        held = int((indexed > start).sum())  # the rows that this dimension's list names
        partial[:, :held] += anchors[:, start : start + PANEL] @ rows[:held, start : start + PANEL].T
    remains = left[np.arange(len(rows)), indexed]
    tails = np.where(np.arange(width) < indexed[:, None], 0, rows)
    for anchor, scores in enumerate(partial):
        near = np.flatnonzero((scores + rest[anchor, indexed] * remains >= aim[anchor]) & (indexed > 0))
        whole = scores[near] + tails[near] @ anchors[anchor]
        reached = whole >= lowest[anchor]
        if reached.any():
            yield anchor, longest[near[reached]], whole[reached]


def _matches(rows: dict[str, np.ndarray], searches: dict[str, np.ndarray], most: int) -> pa.RecordBatch:
    """The best ``most`` rows of a block for each search of another block."""
    ids, first, anchor = np.unique(searches["anchor_id"], return_index=True, return_inverse=True)
    lowest = np.full(len(ids), np.inf)
    np.minimum.at(lowest, anchor, searches["low"])
    own = np.split(np.argsort(anchor, kind="stable"), np.cumsum(np.bincount(anchor, minlength=len(ids)))[:-1])
    found: list[tuple[np.ndarray, ...]] = []
    for place, near, scores in scores_above(rows["vector"], searches["vector"][first], lowest):
        others = rows["id"][near] != ids[place]
        same = rows["label"][near] == searches["label"][first[place]]
        for search in own[place]:
            fits = others & (same == searches["same"][search]) & (scores >= searches["low"][search]) & (scores <= searches["highest"][search])
            chosen, value = rows["id"][near[fits]], scores[fits]
            best = np.lexsort((chosen, -value))[:most]
            found.append((np.full(len(best), search), chosen[best], value[best]))
    search, chosen, value = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    columns = (searches["anchor_id"][search], searches["positive_id"][search], chosen, value.astype(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "id", "score"])


def _searched(blocks: DataFrame, searches: DataFrame, most: int) -> DataFrame:
    """``searches`` with ``found``: their best ``most`` matches ``(score, id)`` in
    order. Thresholds are lowered for those that have not found enough."""
    search = ["anchor_id", "positive_id"]
    done = []
    for step in STEPS:
        low = F.greatest(F.col("lowest"), F.floor(F.col("top") * step).cast("double")) if step else F.col("lowest")
        open_ = searches.withColumn("low", low)
        packed = _packed(open_.select(*SEARCH).sortWithinPartitions("anchor_id"), SEARCHES_PER_BLOCK, "searches")

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, wanted in zip(*batch.columns):
                    yield _matches(_columns(rows.as_py()), _columns(wanted.as_py()), most)

        # Blocks of the stated searches meet blocks of all rows.
        pairs = blocks.crossJoin(broadcast_if_small(packed)).select("vectors", "searches")
        best = Window.partitionBy(*search).orderBy(F.desc("score"), "id")
        ranked = pairs.mapInArrow(match, MATCHES).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        lists = ranked.groupBy(*search).agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
        tried = written(open_.join(lists, search, "left"), "searches-tried")
        full = (F.coalesce(F.size("found"), F.lit(0)) >= most) | (F.col("low") <= F.col("lowest"))
        done.append(tried.where(full).drop("low"))
        searches = tried.where(~full).drop("low", "found")
        if searches.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    nearest: int = 95,
    furthest: int = 50,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` is a condition on ``id`` that names the anchors. An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores. The negatives of a positive are the ``negatives`` best rows of other
    labels that score between ``furthest`` and ``nearest`` percent of it. Ties go
    by smaller id. Scores are inner products of whole vectors (see
    :func:`whole_vectors`), exact up to 2**53. A positive that scores below zero
    has no negatives. An empty table gives an empty result.
    """
    vectors = written(whole_vectors(rows, id_col, label_col, vector_col), "vectors")
    blocks = _packed(vectors, VECTORS_PER_BLOCK, "vectors")
    length = lambda v: F.sqrt(F.reduce(v, F.lit(0.0), lambda total, x: total + x * x))
    longest = vectors.agg(F.max(length("vector"))).first()[0] or 0.0
    asked = vectors.where(anchors).select(
        F.col("id").alias("anchor_id"), F.lit(-1).cast("long").alias("positive_id"), "label", "vector", F.lit(True).alias("same"),
        F.lit(0.0).alias("lowest"), F.lit(float("inf")).alias("highest"), (length(F.col("vector")) * longest).alias("top"),
    )
    near = _searched(blocks, asked, positives)
    score = F.col("positive.score")
    windows = near.select("anchor_id", "label", "vector", F.explode("found").alias("positive")).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "label", "vector", F.lit(False).alias("same"), score.alias("positive_score"),
        F.ceil(score * furthest / 100).cast("double").alias("lowest"), F.floor(score * nearest / 100).cast("double").alias("highest"),
        F.floor(score * nearest / 100).cast("double").alias("top"),
    )
    found = _searched(blocks, windows, negatives)
    return found.select("anchor_id", "positive_id", "positive_score", F.explode("found").alias("negative")).select(
        "anchor_id", "positive_id", F.col("negative.rank").cast("int").alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"),
    )
