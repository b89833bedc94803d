import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillroll.llm import prefix_bpe
from tillroll.llm.tokens import pack_ids

# Parts of texts made up for the tests: contractions, spaces of all kinds, special
# tokens, scripts, and letters that are new to Unicode.
PARTS = ["a", "aa", "b", "ing", " the", "  ", "\n", "\n\n", "é", "中", "🙂", "'s", "1", "22", "!", "...", "\x1c", "\x85", "　",
         "<|endoftext|>", "<|endof", "re", "꟒", "՘", "\U0002ebf0", "=", "----", "\t", " "]


@pytest.fixture(scope="module")
def content():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "byte_bpe_50k.json").read_text("utf-8")


@pytest.fixture(scope="module")
def library(content):
    tokenizer = Tokenizer.from_str(content)

    def encode_and_decode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return pack_ids(ids), tokenizer.decode(ids, skip_special_tokens=False)

    return encode_and_decode


def test_random_texts_equal_the_library(content, library):
    rnd, bpe = random.Random(5), prefix_bpe.vocabulary(content)
    for _ in range(4000):
        parts = PARTS if rnd.random() < 0.6 else list("abcdeinrst")
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 40)))
        packed = bpe.encode(text)
        assert (packed, bpe.decode(packed)) == library(text), text


def test_every_token_is_its_own_encoding(content):
    bpe = prefix_bpe.vocabulary(content)
    special = set(bpe.special.values())
    for number, text in bpe.text_of.items():
        if number not in special and text.isascii():
            assert bpe.word_ids(text.decode()) == pack_ids([number])


def test_regions_do_not_change_the_ids(content, library, monkeypatch):
    rnd, bpe = random.Random(6), prefix_bpe.vocabulary(content)
    monkeypatch.setattr(prefix_bpe, "REGION", 7)
    for _ in range(500):
        text = "".join(rnd.choices(PARTS, k=60))
        assert bpe.encode(text) == library(text)[0]


def test_one_word_of_a_million_letters(content):
    bpe = prefix_bpe.vocabulary(content)
    assert bpe.decode(bpe.encode("ab" * 500_000)) == "ab" * 500_000


def test_corpus(make_docs, odd_rows, content, library, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "RESULT_BYTES", 1000)
    monkeypatch.setattr(prefix_bpe, "REMEMBERED_WORDS", 10)
    found = prefix_bpe.encode_corpus(make_docs(odd_rows), content).collect()
    assert sorted((r.id is None, r.id, bytes(r.tokens), r.decoded) for r in found) == sorted((i is None, i, *library(t)) for i, t in odd_rows)
    assert prefix_bpe.encode_corpus(make_docs([]), content).collect() == []
