import os
from pathlib import Path

import pytest

# Texts made up for the tests: missing, empty, blank, tiny, long, repeated, mixed scripts.
LONG = " ".join(f"word{i % 977}x{i % 13}" for i in range(60_000))
TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "One two  three.\nOne two three.\n",
    "One two\x0bthree.One two three.",
    "one two three four five",
    "Ünï çödé 中文 テキスト 🙂 ½ ² x",
    "no-spaces-" * 400,
    " " * 5000 + "end",
    LONG,
    LONG + " and more",
]
# Names that the operations use for columns of their own.
CLASHING = ("id", "row", "index", "digest", "tokens", "found", "key", "first", "cuts", "part", "offset")


@pytest.fixture(scope="session")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with more columns under clashing names."""

    def make(rows):
        schema = "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)
        return spark.createDataFrame([(i, t, *[None if i is None or i % 2 else "x"] * len(CLASHING)) for i, t in rows], schema)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Every odd text once, one row twice, and one row without an id."""
    return [*enumerate(TEXTS), (4, TEXTS[4]), (None, "a")]
