"""Byte-level BPE over a corpus, with each distinct word encoded once.

Texts are gathered into blocks, and each block names its distinct words in
lists dealt by hash. The lists are shuffled, so that a word is encoded by one
task however many blocks hold it, and its ids are joined back to those blocks.
There each text is put together again, word by word in its order. A frequent
word is sent once per block, not once per occurrence, and a block bounds what a
task holds.

Words are cut before single spaces that a visible character follows. The
vocabulary's split pattern always cuts there too, so the ids are those of the
whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import encode_word, token_bytes

# UTF-8 bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 16 << 20
LISTS_PER_PARTITION = 4

CUT = re.compile(r" (?=\S)")
WIDE_GAP = re.compile(r" \s")


def cut_words(text: str) -> list[str]:
    """A text's words in order. All but the first, which may be empty, follow
    a space that is left out here."""
    return CUT.split(text) if WIDE_GAP.search(text) else text.split(" ")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Documents in blocks of about ``BLOCK_BYTES``, numbered across tasks."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        step = max(1, int(batch.num_rows * BLOCK_BYTES / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            piece = batch.slice(start, step)
            if held and size + piece.nbytes > BLOCK_BYTES:
                yield number, pa.Table.from_batches(held)
                number, held, size = number + 1, [], 0
            held.append(piece)
            size += piece.nbytes
    if held:
        yield number, pa.Table.from_batches(held)


def _compressed(rows: pa.Table | pa.RecordBatch) -> bytes:
    """Rows as one value, since the shuffle's own compression is weaker."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write(rows)
    return sink.getvalue().to_pybytes()


def _rows(value: bytes) -> pa.Table:
    return pa.ipc.open_stream(value).read_all()


def _packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, docs in _blocks(batches):
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([_compressed(docs)], pa.binary())], ["block", "docs"])


def _distinct_words(docs: pa.Table) -> list[str]:
    """A block's words as they first occur, each with the space that it follows."""
    firsts: dict[str, None] = {}
    others: dict[str, None] = {}
    for text in docs.column("text"):
        first, *rest = cut_words(text.as_py() or "")
        firsts[first] = None
        others.update(dict.fromkeys(rest))
    return list(dict.fromkeys([*firsts, *(" " + word for word in others)]))


def _word_lists(docs: pa.Table, lists: int) -> list[list[str]]:
    """A block's distinct words, dealt by hash; equal words of all blocks are in
    lists of the same number."""
    dealt: list[list[str]] = [[] for _ in range(lists)]
    for word in _distinct_words(docs):
        dealt[crc32(word.encode("utf-8")) % lists].append(word)
    return dealt


def decode(packed: bytes, ranks: bytes) -> bytes:
    """The bytes that packed ids stand for, by the table of tokens."""
    return b"".join(map(token_bytes(ranks).__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_corpus(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens, decoded)``, one row per document: the packed ids of the
    whole text, and the bytes that these ids stand for.

    ``ranks`` is the content of the vocabulary's rank file. Missing and empty
    texts have no tokens, repeated rows are encoded each time, an empty table
    gives an empty result, and other columns are not read. ``docs`` is read
    twice and has to give the same rows in the same tasks, as a table or a
    checkpoint does; otherwise the job stops at a word without ids.
    """

    # Each list number is one unit of work, so there are some for every task.
    lists = LISTS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def name_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, docs in _blocks(batches):
            words = [_compressed(pa.table({"word": pa.array(found, pa.string())})) for found in _word_lists(docs, lists)]
            yield pa.RecordBatch.from_arrays([pa.array([block] * lists, pa.int64()), pa.array(range(lists), pa.int32()), pa.array(words, pa.binary())], ["block", "list", "words"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal words are in lists of the same number, which follow each other.
        known: dict[str, bytes] = {}
        current = None
        for batch in batches:
            answers = []
            for number, value in zip(batch.column(1).to_pylist(), batch.column(2)):
                words = _rows(value.as_py()).column("word").to_pylist()
                if number != current:
                    known, current = {}, number
                known.update((word, encode_word(word, ranks)) for word in words if word not in known)
                answers.append(_compressed(pa.table({"ids": pa.array(map(known.__getitem__, words), pa.binary())})))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(answers, pa.binary())], ["block", "list", "answers"])

    def assemble(packed: pa.Table, answers: pa.Table) -> pa.Table:
        docs = _rows(packed.column("docs")[0].as_py())
        words = _word_lists(docs, lists)
        ids: dict[str, bytes] = {}
        for number, answer in zip(answers.column("list").to_pylist(), answers.column("answers")):
            ids.update(zip(words[number], _rows(answer.as_py()).column("ids").to_pylist(), strict=True))
            words[number] = []
        tokens, decoded = [], []
        for text in docs.column("text"):
            first, *others = cut_words(text.as_py() or "")
            found = ids[first] + b"".join([ids[" " + word] for word in others])
            tokens.append(found)
            decoded.append(decode(found, ranks))
        return pa.table({"id": docs.column("id"), "tokens": pa.array(tokens, pa.binary()), "decoded": pa.array(decoded, pa.binary())})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    packed = rows.mapInArrow(_packed_blocks, "block long, docs binary")
    words = rows.mapInArrow(name_words, "block long, list int, words binary")
    encoded = words.repartition("list").sortWithinPartitions("list").mapInArrow(encode_words, "block long, list int, answers binary")
    return packed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, f"id {kind}, tokens binary, decoded binary")
