"""Passages that repeat across or within documents, found by content-defined chunks.

A gear hash rolls over the UTF-8 bytes and depends on the last 32 of them only.
A chunk begins where this hash is the smallest among 64 neighbouring places, so
every 64 bytes hold a beginning, and text inserted further up moves no
beginning below it. Equal passages therefore fall into equal chunks, but for
their edges, and chunks are compared by digest. The first place in the first
document that holds a chunk keeps it; later places lose it where enough such
chunks follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import written
from tillroll.operators.joins import broadcast_if_small

#: A pseudo-random number for each byte.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
SPACES = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
# Places whose smallest hash begins a chunk.
NEIGHBOURS = 64
# Shortest repeated stretch, in bytes, that is cut: about twenty words.
SHORTEST = 100


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the 32 bytes up to it: every older byte's
    number is shifted by one more bit. Windows are doubled until they hold 32."""
    hashed = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        shifted = hashed[:-width] << np.uint32(width)
        hashed = hashed.copy()
        hashed[width:] += shifted
    return hashed


def beginnings(data: np.ndarray) -> np.ndarray:
    """Where chunks begin, from 0: at words if possible, never in a character."""
    if len(data) <= NEIGHBOURS:
        return np.zeros(min(len(data), 1), np.int64)
    rank = rolling_hash(data)[:-1] >> np.uint32(2)
    after_space = SPACES[data[:-1]] & ~SPACES[data[1:]]
    rank[~after_space] |= np.uint32(1 << 30)
    rank[(data[1:] & 0xC0) == 0x80] = np.uint32(0xFFFFFFFF)
    least = rank
    for width in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-width], least[width:])
    # The largest of the minima of all windows that hold a place is its own
    # rank exactly if it is the smallest in one of them.
    padded = np.zeros(len(least) + 2 * (NEIGHBOURS - 1), np.uint32)
    padded[NEIGHBOURS - 1 : NEIGHBOURS - 1 + len(least)] = least
    for width in (1, 2, 4, 8, 16, 32):
        padded = np.maximum(padded[:-width], padded[width:])
    chosen = (padded == rank) & (rank != np.uint32(0xFFFFFFFF))
    return np.concatenate([[0], np.nonzero(chosen)[0] + 1])


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every chunk of every text: ``(id, mark, again, start, stop, high, low)``,
    the last two its 128-bit digest. Positions count UTF-8 bytes. ``mark`` is the
    whole text's hash, which tells rows apart that share an id, and ``again``
    says that the text holds the same chunk further up."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, stops, digests, repeats = [], [], [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                data = text.as_py() or b""
                begin = beginnings(np.frombuffer(data, np.uint8))
                end = np.append(begin[1:], len(data)) if len(begin) else begin
                own = [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
                places = {}
                repeats += [places.setdefault(digest, i) < i for i, digest in enumerate(own)]
                digests += own
                rows.append(np.full(len(begin), row))
                starts.append(begin)
                stops.append(end)
            if digests:
                halves = np.frombuffer(b"".join(digests), ">i8").reshape(-1, 2).astype(np.int64)
                holders = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(holders),
                        batch.column(2).take(holders),
                        pa.array(repeats, pa.bool_()),
                        pa.array(np.concatenate(starts).astype(np.int32)),
                        pa.array(np.concatenate(stops).astype(np.int32)),
                        pa.array(halves[:, 0]),
                        pa.array(halves[:, 1]),
                    ],
                    ["id", "mark", "again", "start", "stop", "high", "low"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, F.xxhash64(text_col).alias("mark")).mapInArrow(cut, f"id {kind}, mark long, again boolean, start int, stop int, high long, low long")


def _passages(docs: DataFrame, shortest: int, id_col: str, text_col: str) -> DataFrame:
    """Repeated passages with the ``mark`` of the text that holds them."""
    found = chunks(docs, id_col, text_col)
    # Rows without an id come after all others, by the hash of their text.
    nameless = F.when(F.col("id").isNull(), F.col("mark"))
    shared = (
        found.groupBy("high", "low")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min(nameless).alias("first_mark"),
            F.max(nameless).alias("last_mark"),
            F.max("again").alias("within"),
        )
        .where("first_id < last_id OR within OR first_mark < last_mark OR first_id IS NOT NULL AND first_mark IS NOT NULL")
        .select("high", "low", "first_id", "first_mark")
    )
    # Written first, so that adaptive execution can split a very common chunk in the join.
    shared = written(shared, "shared-chunks")
    again = found.join(shared, ["high", "low"]).where("id > first_id OR again OR id IS NULL AND (first_id IS NOT NULL OR mark > first_mark)")
    by_place = Window.partitionBy("id", "mark").orderBy("start")
    reached = F.max("stop").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    run = F.sum("apart").over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    return (
        again.withColumn("apart", apart)
        .withColumn("run", run)
        .groupBy("id", "mark", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.array_sort(F.collect_set("first_id")).alias("first_ids"))
        .where(F.col("stop") - F.col("start") >= shortest)
        .drop("run")
    )


def repeated_passages(
    docs: DataFrame, shortest: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, start, stop, first_ids)`` of every stretch of at least
    ``shortest`` bytes that an earlier document, or the same one further up,
    holds too.

    Earlier means a smaller id; ``first_ids`` are the documents that keep the
    stretch's chunks. Rows without an id come last, in the order of their texts'
    hashes, and are not named in ``first_ids``; of those with equal texts, none is
    a repeat of another. Missing and empty texts have no passages. Rows that share
    an id do not count as repeats of each other.
    """
    return _passages(docs, shortest, id_col, text_col).drop("mark")


@F.arrow_udf(T.StringType())
def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given stretches of their UTF-8 bytes."""
    kept = []
    for text, cuts in zip(texts.cast(pa.binary()), spans):
        data, cuts = text.as_py(), cuts.as_py()
        if data is not None and cuts:
            edges = [0, *(edge for cut in cuts for edge in (cut["start"], cut["stop"])), len(data)]
            data = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        kept.append(data)
    return pa.array(kept, pa.binary()).cast(pa.string())


def drop_repeated_passages(
    docs: DataFrame, shortest: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, all rows and other
    columns as they are. The first place in the first document that holds a passage keeps it."""
    passages = _passages(docs, shortest, id_col, text_col)
    cuts = passages.groupBy(F.col("id").alias("cut_id"), F.col("mark").alias("cut_mark")).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cuts"))
    spans = broadcast_if_small(written(cuts, "repeated-passages"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    holder = F.col(f"row.`{id_col}`").eqNullSafe(F.col("cut_id")) & (F.xxhash64(f"row.`{text_col}`") == F.col("cut_mark"))
    joined = rows.join(spans, holder, "left")
    text = F.when(F.col("cuts").isNull(), F.col(f"row.`{text_col}`")).otherwise(without(F.col(f"row.`{text_col}`"), F.col("cuts")))
    return joined.select(*[(text if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
