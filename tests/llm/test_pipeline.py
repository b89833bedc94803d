import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.tokens import encode, token_bytes
from tillroll.session import fresh_dir

END = 1


@pytest.fixture
def prose():
    """Texts made up for the test from a small invented vocabulary."""
    rng = random.Random(23)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(900)]
    return lambda count: " ".join(rng.choices(words, k=count))


def run(spark, rows, trusted):
    folder = fresh_dir(spark, "tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.char_length("text").cast("long")})
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in trusted], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder).orderBy("sequence_id").collect()


def test_a_small_corpus_has_the_known_result(spark, prose, ranks):
    clean = {i: prose(700) for i in range(40)}
    passage = prose(80)
    clean[38], clean[39] = f"{clean[38]} {passage}", f"{clean[39]} {passage}"
    rows = [
        *clean.items(),
        (100, clean[3]),  # a copy
        (101, f" {clean[4]}\n"),  # a copy but for its spaces, and longer
        (102, clean[5] + " end"),  # a near copy
        (103, "#$%| " * 300),  # junk
        (104, "too short"),
        (105, None),
        (106, ""),
    ]
    sequences = run(spark, rows, range(0, 40, 2))
    ids = np.concatenate([np.frombuffer(r.tokens, "<u4")[: r.n_tokens] for r in sequences]).tolist()
    assert all(r.n_tokens == 2048 for r in sequences[:-1])
    ends = [-1, *(i for i, token in enumerate(ids) if token == END)]
    texts = {b"".join(map(token_bytes(ranks).__getitem__, ids[a + 1 : b])).decode() for a, b in zip(ends, ends[1:])}
    assert len(texts) == 40 and ends[-1] == len(ids) - 1
    # The longer copy stays; of near copies, the one with the smallest id.
    changed = {4: rows[41][1]}
    for number in range(39):
        assert changed.get(number, clean[number]) in texts
    (cut,) = texts - {changed.get(n, t) for n, t in clean.items()}
    assert clean[39].startswith(cut[:3000]) and passage not in cut
    assert END not in np.frombuffer(encode(" ".join(clean.values()), ranks), "<u4")


def test_no_documents(spark):
    assert run(spark, [], []) == []
