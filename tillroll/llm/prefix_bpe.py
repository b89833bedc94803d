"""Byte-level BPE by dynamic programming over prefixes.

Merging pairs step by step is not the only way to the ids of a word. Every
prefix of a word has one last token, and that token is the only one that ends
there and is compatible with the last token of the prefix before it: merging
the two tokens' bytes gives back these two. An automaton over all tokens names
those that end at each byte, longest first. One pass so finds the last token of
every prefix, and following them back from the end gives the ids. Time and
memory grow with the word's length, also for a single word of millions of bytes.

Special tokens that stand in a text are recognised, as the vocabulary asks for.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.tokens import PATTERN, pack_ids

# Characters of a text that are split at once, and bytes of texts that a result
# holds at once.
REGION = 1 << 20
RESULT_BYTES = 8 << 20
# Words and verdicts on pairs that a worker remembers; beyond that it starts anew.
REMEMBERED_WORDS = 200_000
REMEMBERED_PAIRS = 500_000
# A longer word is not remembered.
LONG_WORD = 64

SPLIT = regex.compile(PATTERN)
# No match of the pattern crosses the border between a visible character and a space
# before another one.
BORDER = regex.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=1)
def _recent() -> regex.Pattern:
    """Letters and numbers that came to Unicode lately, of which libraries
    disagree whether they are any."""
    planes = (chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    unassigned = "".join(c for c in planes if unicodedata.category(c) == "Cn")
    found = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", unassigned)]
    # Neighbours share their distance to their place, so each run is a range.
    runs = [[c for _, c in run] for _, run in groupby(enumerate(found), lambda pair: pair[1] - pair[0])]
    return regex.compile("[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]")


def _has_recent(text: str) -> bool:
    try:
        text.encode("latin-1")  # a quick way for texts of old characters only
    except UnicodeEncodeError:
        return _recent().search(text) is not None
    return False


def split_words(text: str) -> Iterator[list[str]]:
    """The matches of the split pattern in order, a region of the text at a time."""
    start = 0
    while start < len(text):
        border = BORDER.search(text, start + REGION)
        stop = border.start() if border else len(text)
        region = text if stop - start == len(text) else text[start:stop]
        if _has_recent(region):
            found = ByteLevel(add_prefix_space=False).pre_tokenize_str(region)
            yield [region[a:b] for _, (a, b) in found]
        else:
            yield SPLIT.findall(region)
        start = stop


def _visible_bytes() -> dict[str, int]:
    """The characters by which a vocabulary file writes bytes: visible Latin-1
    characters stand for themselves, the others are numbered from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary, from the content of a tokenizer's JSON file."""

    def __init__(self, content: str) -> None:
        parts, as_byte = json.loads(content), _visible_bytes()
        written = parts["model"]["vocab"]
        self.text_of = {number: bytes(map(as_byte.__getitem__, token)) for token, number in written.items()}
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.text_of |= {number: token.encode("utf-8") for token, number in self.special.items()}
        # For each token, the tokens at its right and left edge with the turn in
        # which merging makes them, from a single byte up to the token itself.
        self.right: dict[int, list[tuple[int, int]]] = {}
        self.left: dict[int, list[tuple[int, int]]] = {}
        self.turn: dict[tuple[int, int], int] = {}
        self.ends = ahocorasick.Automaton()
        made = set()
        for turn, pair in enumerate(parts["model"]["merges"]):
            first, second = pair if isinstance(pair, list) else pair.split(" ")
            a, b, merged = written[first], written[second], written[first + second]
            self.turn[a, b] = turn
            made.add(merged)
            self.left[merged] = [*self.left.get(a, [(a, -1)]), (merged, turn)]
            self.right[merged] = [*self.right.get(b, [(b, -1)]), (merged, turn)]
        for token in written.values():
            text = self.text_of[token]
            if len(text) == 1 or token in made:
                self.ends.add_word(text.decode("latin-1"), (len(text), token))
        self.ends.make_automaton()
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def compatible(self, first: int, second: int) -> bool:
        """Whether merging the bytes of both tokens gives back these two.

        Each side grows at its edge turn by turn. Where the two edges could be
        merged before either side grows on, the border between them is lost;
        of equal turns, the leftmost comes first.
        """
        right, left = self.right.get(first, [(first, -1)]), self.left.get(second, [(second, -1)])
        i = j = 0
        never = len(self.turn)
        while True:
            grows_right = right[i + 1][1] if i + 1 < len(right) else never
            grows_left = left[j + 1][1] if j + 1 < len(left) else never
            across = self.turn.get((right[i][0], left[j][0]), never)
            if across < grows_right and across <= grows_left and across < never:
                return False
            if grows_right == grows_left == never:
                return True
            if grows_right <= grows_left:
                i += 1
            else:
                j += 1

    def word_ids(self, word: str) -> bytes:
        """The packed ids of one match of the split pattern."""
        data = word.encode("utf-8").decode("latin-1")
        # The last token of every prefix and its length, by the prefix's length.
        last, length = [0] * (len(data) + 1), [0] * (len(data) + 1)
        pairs = self.pairs
        for end, (size, token) in self.ends.iter(data):
            end += 1
            if length[end]:
                continue
            if size < end:
                pair = last[end - size], token
                if pair not in pairs:
                    pairs[pair] = self.compatible(*pair)
                if not pairs[pair]:
                    continue
            last[end] = token
            length[end] = size
        ids, end = [], len(data)
        while end:
            ids.append(last[end])
            end -= length[end]
        ids.reverse()
        return pack_ids(ids)

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; a missing one has none."""
        if not text:
            return b""
        parts = self.marks.split(text) if self.marks else [text]
        found = []
        for place, part in enumerate(parts):
            if place % 2:
                found.append(pack_ids([self.special[part]]))
                continue
            for words in split_words(part):
                found += map(self._ids, words)
        return b"".join(found)

    def _ids(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.word_ids(word)
            if len(word) <= LONG_WORD:
                self.known[word] = ids
        return ids

    def decode(self, packed: bytes) -> str:
        """The text that packed ids stand for, special tokens included. Bytes
        that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "replace")

    def forget(self) -> None:
        """Start the memory of words and pairs anew where it has grown too large."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    """The vocabulary of this content, with what the process remembers of it."""
    return Vocabulary(content)


def encode_corpus(docs: DataFrame, content: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens, decoded)``, one row per document: the packed ids of the
    whole text, and the text that they decode to.

    ``content`` is that of a tokenizer's JSON file with a byte-level BPE model.
    Missing and empty texts have no tokens and decode to the empty text.
    Repeated rows are encoded each time, an empty table gives an empty result,
    and other columns are not read. Rows stay where they are: nothing is shuffled.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(content)
        for batch in batches:
            step = max(1, int(batch.num_rows * RESULT_BYTES / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, step):
                piece = batch.slice(start, step)
                tokens = [bpe.encode(text.as_py()) for text in piece.column(1)]
                texts = [bpe.decode(packed) for packed in tokens]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(tokens, pa.binary()), pa.array(texts, pa.string())], ["id", "tokens", "decoded"])
                bpe.forget()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, f"id {kind}, tokens binary, decoded string")
