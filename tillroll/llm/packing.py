"""Packing of documents into training sequences of fixed length.

All documents are laid end to end, each closed by an end token, and the line is
cut every ``length`` tokens. Only the last sequence needs padding. Where a
document lies is found in two passes: each task numbers the tokens it makes,
and the totals of all earlier tasks are added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import partition_offsets, written
from tillroll.llm.tokens import ID_BYTES, encode, pack_ids


def tokenized(docs: DataFrame, ranks: bytes, end_token: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, tokens, part, before)``: packed ids of each document, the task
    that made them and the tokens that this task made before."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, end = TaskContext.get().partitionId(), 0, pack_ids([end_token])
        for batch in batches:
            tokens, starts = [], []
            for text in batch.column(1):
                tokens.append(encode(text.as_py(), ranks) + end)
                starts.append(before)
                before += len(tokens[-1]) // ID_BYTES
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.binary()), pa.array([part] * len(tokens), pa.int32()), pa.array(starts, pa.int64())],
                ["id", "tokens", "part", "before"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(lay_out, f"id {kind}, tokens binary, part int, before long")


def pack(
    docs: DataFrame, ranks: bytes, length: int = 2048, end_token: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of all documents: ``(id, start, tokens, doc_tokens,
    sequence_id, offset)``.

    ``ranks`` is the content of a byte-level BPE vocabulary's rank file.
    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's; ``tokens`` are little-endian unsigned 32-bit ids. A document
    longer than its sequence's room goes on in the next one. Missing and empty
    texts are a single end token. Repeated rows are packed each time. An empty
    table has no pieces.
    """
    lines = written(tokenized(docs, ranks, end_token, id_col, text_col), "packing")
    size = (F.octet_length("tokens") / ID_BYTES).cast("long")
    totals = lines.groupBy("part").agg(F.sum(size).alias("size"))
    placed = lines.join(partition_offsets(totals, "part", "size"), "part").select(
        "id", "tokens", size.alias("doc_tokens"), (F.col("offset") + F.col("before")).alias("first")
    )
    sequence = f"""transform(sequence(first DIV {length}, (first + doc_tokens - 1) DIV {length}), s -> named_struct(
        'start', greatest(s * {length} - first, 0L),
        'tokens', substring(tokens, cast(greatest(s * {length} - first, 0L) * {ID_BYTES} + 1 as int),
            cast((least((s + 1) * {length}, first + doc_tokens) - greatest(s * {length}, first)) * {ID_BYTES} as int)),
        'sequence_id', s,
        'offset', greatest(first - s * {length}, 0L)))"""
    return placed.select("id", "doc_tokens", F.explode(F.expr(sequence)).alias("piece")).select(
        "id", "piece.start", "piece.tokens", "doc_tokens", "piece.sequence_id", "piece.offset"
    )


def sequences(pieces: DataFrame, length: int = 2048, pad_token: int = 0) -> DataFrame:
    """Whole sequences: ``(sequence_id, tokens, n_tokens, doc_ids)``.

    ``tokens`` are ``length`` packed ids, the last sequence's filled up with
    ``pad_token``; ``n_tokens`` counts those before the filling. A sequence has
    at most ``length`` pieces, which bounds each group. Without pieces there are no
    sequences.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "tokens", "id")))
    joined = F.reduce(F.col("pieces.tokens"), F.lit(b""), lambda line, piece: F.concat(line, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(ordered.alias("pieces"))
        .select("sequence_id", joined.alias("line"), F.col("pieces.id").alias("doc_ids"))
        .select(
            "sequence_id",
            F.rpad("line", length * ID_BYTES, F.lit(pack_ids([pad_token]))).alias("tokens"),
            (F.octet_length("line") / ID_BYTES).cast("int").alias("n_tokens"),
            "doc_ids",
        )
    )
