import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import bpe, packing
from tillroll.llm.tokens import encode


@pytest.fixture(scope="module")
def expected(ranks):
    """Packed ids by another implementation of the same vocabulary."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def mixtures(count):
    rng = random.Random(7)
    parts = [" ", " ", "a", "Bc", "1", "\n", "'s", ".", "é", "\t", "\xa0", "\x1c", "中", "½", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=30)) for _ in range(count)]


def test_corpus_ids_equal_whole_text_ids_and_decode_back(make_docs, odd_rows, ranks, expected):
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(mixtures(400))]
    found = bpe.encode_corpus(make_docs(rows), ranks).collect()
    assert Counter((r.id, bytes(r.tokens)) for r in found) == Counter((i, expected(t)) for i, t in rows)
    assert Counter((r.id, bytes(r.decoded)) for r in found) == Counter((i, (t or "").encode()) for i, t in rows)


def test_small_blocks_give_the_same_ids(make_docs, ranks, expected, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 64)
    batches = make_docs(enumerate(mixtures(20))).select("doc_id", "text").toArrow().to_batches(max_chunksize=7)
    monkeypatch.setattr(bpe.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 3})())
    blocks = list(bpe._blocks(iter(batches)))
    assert len({number for number, _ in blocks}) == len(blocks) > 1
    assert [t for _, b in blocks for t in b.column("text").to_pylist()] == mixtures(20)


def test_a_million_spaces_are_encoded(ranks):
    assert len(encode(" " * 1_500_000 + "a", ranks)) > 0


def test_empty_table(make_docs, ranks):
    assert bpe.encode_corpus(make_docs([]), ranks).count() == 0
    assert packing.pack(make_docs([]), ranks).count() == 0
    assert packing.sequences(packing.pack(make_docs([]), ranks)).count() == 0


def test_pieces_rebuild_documents_and_fill_sequences(make_docs, odd_rows, ranks, expected):
    pieces = packing.pack(make_docs(odd_rows).repartition(5), ranks, length=64, end_token=1)
    rows = pieces.collect()
    end = np.array([1], "<u4").tobytes()
    for number, text in odd_rows:
        if number == 4:  # occurs twice, so its pieces cannot be told apart
            continue
        own = sorted((r for r in rows if r.id == number), key=lambda r: r.start)
        assert b"".join(bytes(r.tokens) for r in own) == expected(text) + end
        assert {r.doc_tokens for r in own} == {len(expected(text)) // 4 + 1}
        assert [r.start for r in own] == list(np.cumsum([0] + [len(r.tokens) // 4 for r in own])[:-1])
    sequences = {r.sequence_id: r for r in packing.sequences(pieces, length=64, pad_token=9).collect()}
    total = sum(len(expected(t)) // 4 + 1 for _, t in odd_rows)
    assert sorted(sequences) == list(range(-(-total // 64)))
    assert {len(r.tokens) for r in sequences.values()} == {64 * 4}
    assert sum(r.n_tokens for r in sequences.values()) == total
    assert all(r.n_tokens == 64 for i, r in sequences.items() if i < len(sequences) - 1)
    for r in rows:
        whole = bytes(sequences[r.sequence_id].tokens)
        assert whole[r.offset * 4 : r.offset * 4 + len(r.tokens)] == bytes(r.tokens)
        assert r.id in sequences[r.sequence_id].doc_ids


