"""Token ids of texts, by a byte-level BPE vocabulary given as a rank file.

A rank file has a line for each token: its bytes in base 64 and its id. Its
content is read where a job starts and travels with the job, so executors need
no access to the file. Ids are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from functools import lru_cache

import numpy as np
import regex
import tiktoken

# How the vocabulary splits a text before encoding each match on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ID_BYTES = 4


@lru_cache(maxsize=4)
def token_ids(ranks: bytes) -> dict[bytes, int]:
    """The id of each token of a rank file's content."""
    return {b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=4)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {number: token for token, number in token_ids(ranks).items()}


@lru_cache(maxsize=4)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=token_ids(ranks), special_tokens={})


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode(text: str | None, ranks: bytes) -> bytes:
    """The packed ids of a whole text, without special tokens; a missing text
    has none."""
    if not text:
        return b""
    bpe = encoder(ranks)
    try:
        return bpe.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
    except ValueError:
        # The encoder's own splitting gives up on a million spaces in a row.
        pieces = (piece.encode("utf-8") for piece in regex.findall(PATTERN, text))
        return b"".join(pack_ids(bpe._encode_single_piece(piece)) for piece in pieces)


def encode_word(word: str, ranks: bytes) -> bytes:
    """:func:`encode` for a short text; letters after one space or none are a
    single match of the pattern and need no splitting."""
    if word.removeprefix(" ").isalpha():
        return array("I", encoder(ranks)._encode_single_piece(word.encode("utf-8"))).tobytes()
    return encode(word, ranks)
