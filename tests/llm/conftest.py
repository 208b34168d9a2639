"""Small tables with odd rows, shared by the corpus operator tests."""

from __future__ import annotations

import os

import pytest

# Made up for the tests: plain prose, copies, odd characters, very long and empty texts.
TEXTS = {
    1: "The cat sat on the mat. The cat sat on the mat.\nA line\nA line\n",
    2: None,
    3: "",
    4: " \n\t ",
    5: "ONE two three",
    6: "one TWO three",
    7: "don't stop  now\n\n\nÉtude № 5: naïve “quotes” 12345 ½ <|endoftext|> tail",
    8: "日本語のテスト é İstanbul \x1c \x00 end",
    9: "word " * 3000,
    10: "abcdefgh" * 4000,
    11: "\n".join(f"row {k} of a long table" for k in range(2000)),
}


@pytest.fixture(scope="session")
def odd_texts(spark):
    """``doc_id, text`` and columns whose names operators also use; document 5 comes twice."""
    rows = [*TEXTS.items(), (5, TEXTS[5])]
    return spark.createDataFrame([(i, t, "site", 7) for i, t in rows], "doc_id long, text string, source string, n_tokens int")


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
