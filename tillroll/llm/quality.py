"""Quality of documents: plain rules and a likelihood ratio of n-grams.

Every four bytes in a row are hashed to one of 65,536 buckets. Counted over the
trusted documents and over the whole corpus, the buckets give two multinomial
models. A document's score is the mean log ratio of the two over its n-grams,
so it does not depend on length. Text that reads like the trusted documents
scores above zero, and junk far below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.joins import broadcast_if_small

NGRAM = 4
BUCKETS = 1 << 16
# Clean texts that few trusted documents resemble lie slightly below zero, to
# -0.2 in a corpus of some hundred documents; junk lies below -0.6.
LOWEST_SCORE = -0.4
FEWEST_WORDS = 50
# Trusted documents that the model of good text is fitted on, about; of more, a
# fixed part is taken. Their ids are few enough to reach every task, so texts stay
# where they lie. All documents count in the corpus's model, and all are judged.
TRUSTED_FIT = 500_000
# Percentage of words that may stand in repeated three-word windows.
MOST_REPEATED = 50

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Of a UTF-8 text: words, characters in words, symbols, lines with a word
    that equal an earlier line, and words in three-word windows that occur
    twice or more."""
    words = text.split()
    letters = text.translate(None, SPACE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(letters.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def repeated_words(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashes[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    found = np.isin(windows, again)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(words) - 2 + shift] |= found
    return int(covered.sum())


def ngrams(text: bytes) -> np.ndarray:
    """The bucket of every ``NGRAM`` bytes in a row."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < NGRAM:
        return np.zeros(0, np.uint32)
    joined = data[: len(data) - NGRAM + 1].copy()
    for place in range(1, NGRAM):
        joined |= data[place : len(data) - NGRAM + 1 + place] << np.uint32(8 * place)
    joined *= np.uint32(0x9E3779B1)
    joined ^= joined >> np.uint32(15)
    return joined * np.uint32(0x85EBCA77) >> np.uint32(16)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, trusted in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
            buckets, found = np.unique(ngrams(text.as_py() or b""), return_counts=True)
            totals[0, buckets] += found
            if trusted:
                totals[1, buckets] += found
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(totals[0]), pa.array(totals[1])], ["bucket", "corpus", "trusted"]
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Each bucket's log ratio of the trusted documents' model to the corpus's.

    ``trusted`` holds the ids of the trusted documents in its first column.
    At most about ``TRUSTED_FIT`` of them are used. Every document is counted; only the totals of the buckets, a fixed number,
    reach the caller. Without any trusted document all ratios are zero.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    total = ids.count()
    if total > TRUSTED_FIT:
        ids = ids.where(F.pmod(F.xxhash64("trusted_id"), F.lit(total)) < TRUSTED_FIT)
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    marked = rows.join(broadcast_if_small(ids), F.col("id") == F.col("trusted_id"), "left").select("text", F.col("trusted_id").isNotNull())
    counts = marked.mapInArrow(_counts, "bucket int, corpus long, trusted long").groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted"))
    totals = np.zeros((2, BUCKETS))
    for bucket, *found in counts.collect():
        totals[:, bucket] = found
    if not totals[1].any():
        return np.zeros(BUCKETS)
    shares = np.log((totals + 1) / (totals.sum(axis=1, keepdims=True) + BUCKETS))
    return shares[1] - shares[0]


def assessment(text: Column, ratios: np.ndarray) -> Column:
    """A struct of the text's measures and its ``score``; a missing text counts
    as empty, and a text without n-grams scores zero."""
    fields = [T.StructField(name, T.LongType()) for name in MEASURES] + [T.StructField("score", T.DoubleType())]

    @F.arrow_udf(T.StructType(fields))
    def assess(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            data = text.as_py() or b""
            found = ngrams(data)
            rows.append((*measures(data), float(ratios[found].mean()) if len(found) else 0.0))
        columns = list(zip(*rows)) or [()] * len(fields)
        kinds = [pa.int64()] * len(MEASURES) + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.name for f in fields])

    return assess(text)


def base_failed(found: str) -> Column:
    """Whether the plain rules reject the assessment in column ``found``."""
    words, repeated = F.col(f"{found}.n_words"), F.col(f"{found}.n_repeat_words")
    return (words < FEWEST_WORDS) | (100 * repeated > MOST_REPEATED * words)


def kept(found: str, lowest_score: float = LOWEST_SCORE) -> Column:
    """Whether rules and score accept the assessment in column ``found``."""
    return ~base_failed(found) & (F.col(f"{found}.score") >= lowest_score)


def keep_good(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the rules and the score accept, with all their columns.

    Each row is judged by its text alone, so equal texts share a verdict,
    whatever other columns hold. Missing, empty and short texts go.
    """
    ratios = log_ratios(docs, trusted, id_col, text_col)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), assessment(F.col(text_col), ratios).alias("found"))
    return rows.where(kept("found")).select("row.*")
