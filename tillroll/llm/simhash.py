"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits, each the majority over the hashes of all shingles,
so similar texts differ in few bits. Fingerprints within two bits are found
without comparing all pairs: each is cut into three segments, and two differing
bits leave some pair of segments with one difference at most. The perfect
binary Golay code turns such a small difference into an equal key. A segment
lies within three bits of exactly one codeword, its home. One changed bit
leaves that codeword within four bits, and there are at most six such near
codewords. So a fingerprint is stored under the homes of each pair of segments
and looked up under the near codewords too, and every candidate's bits are
then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.tables import keep_first, row_key, written
from tillroll.operators.joins import broadcast_if_small

SEED = 42
MAX_BITS = 2
# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code of 23 bits.
GENERATOR = 0b110001110101
# Keys with more fingerprints are not joined but linked through shared neighbours.
DENSE_KEY = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number.

    A to Z count as lower case, words end at ASCII white space, and a text of
    fewer than ``shingle`` words is one shingle. Without words it is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(p, SEED) for p in parts], "<u8")
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row; a missing text counts as empty."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            marks = [fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(mark, f"id {kind}, fingerprint long")


def remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator; a codeword's is zero."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << (bit - 11))
    return rest


@cache
def near_errors() -> np.ndarray:
    """For each remainder, the bits to flip to reach the home codeword and then
    each further one within four bits; rows repeat the first to fill up."""
    table = np.full((2048, 6), -1, np.int64)
    found = np.zeros(2048, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for rest, error in zip(remainder(errors).tolist(), errors.tolist()):
            table[rest, found[rest]] = error
            found[rest] += 1
    return np.where(table < 0, table[:, :1], table)


def keys(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, key, home)`` of all keys of the fingerprints ``marks``."""
    rows, found, homes = [], [], []
    near = []
    for first, width in SEGMENTS:
        part = (marks.view(np.uint64) >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        # The upper 12 of 23 bits tell codewords apart.
        near.append((part[:, None] ^ near_errors()[remainder(part)]) >> 11)
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        home_i, home_j = near[i][:, :1], near[j][:, :1]
        both = np.concatenate([near[i] << 12 | home_j, home_i << 12 | near[j][:, 1:]], axis=1) | pair << 24
        fresh = both != both[:, :1]
        fresh[:, 0] = True
        row, place = np.nonzero(fresh)
        rows.append(row)
        found.append(both[row, place])
        homes.append(place == 0)
    return np.concatenate(rows), np.concatenate(found), np.concatenate(homes)


def _keyed(marks: DataFrame) -> DataFrame:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, found, homes = keys(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[rows]), pa.array(found.astype(np.int32)), pa.array(homes)], ["fingerprint", "key", "home"]
            )

    return marks.select("fingerprint").mapInArrow(spread, "fingerprint long, key int, home boolean")


def close_pairs(marks: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within two bits.

    ``marks`` holds distinct fingerprints. Under sparse keys every close pair is
    linked. Members of dense keys are linked through their one-bit neighbours:
    two fingerprints share such a neighbour exactly if they are within two bits,
    and all that share it are linked to the smallest of them.
    """
    keyed = written(_keyed(marks), "simhash-keys")
    homes = keyed.where("home").select("key", F.col("fingerprint").alias("b"))
    dense = broadcast_if_small(written(homes.groupBy("key").count().where(F.col("count") > DENSE_KEY).select("key"), "simhash-dense"))
    sparse = keyed.select("key", F.col("fingerprint").alias("a")).join(homes.join(dense, "key", "left_anti"), "key")
    linked = sparse.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")
    members = keyed.join(dense, "key", "left_semi").select(F.col("fingerprint").alias("a")).distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {bit})") for bit in range(64)])
    around = members.select("a", F.explode(flips).alias("flip")).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("neighbour"))
    smallest = F.min("a").over(Window.partitionBy("neighbour")).alias("b")
    return linked.unionAll(around.select("a", smallest).where("a <> b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)``, one row per document.

    Documents whose fingerprints differ in two bits or fewer are linked, and
    ``component_id`` is the smallest id that links lead to, the document's own
    included. Missing, empty and blank texts share the fingerprint zero. Rows
    without an id join groups but never name them, unless none has an id.
    Repeated rows come out as often as they go in.
    """
    marked = written(fingerprints(docs, shingle, id_col, text_col), "simhash")
    marks = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "simhash-distinct")
    found = components(close_pairs(marks)).withColumnRenamed("node", "fingerprint")
    component = F.coalesce("component", "fingerprint").alias("component")
    grouped = written(marks.join(found, "fingerprint", "left").select("fingerprint", "first", component), "simhash-groups")
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return marked.join(broadcast_if_small(written(named, "simhash-names")), "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, that with the smallest id, with all its
    columns. Rows that repeat both id and text count as one document; rows
    without an id, or with a shared one, are told apart by their texts."""
    keyed = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    groups = near_duplicate_groups(keyed, shingle, "key", "text").select(F.col("id").alias("key"), F.col("component_id").alias("keep"))
    return keep_first(docs, written(groups, "simhash-members"), id_col, text_col)
