"""Text preparation of crawled pages into term lists.

English mode: PUNCT/digit runs become spaces, lower-case whitespace
tokenization, default English stop words, user stop words, all-digit
tokens, minimum length.

Chinese mode: ASCII letters, PUNCT and digits are deleted, the text is cut
by forward longest match over a word dictionary, then the default English
stop words, the Chinese stop list (exact match), user stop words, all-digit
tokens and minimum length are applied.

Every page keeps its row (pages left with no token get an empty array),
token order and repeats are kept, and no step shuffles: each works on the
page's own row.  Whole pages are cut into words in Python workers, in Arrow
batches, which takes a fraction of the time of Spark's character and array functions.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mooclens.functions import text as tx
from mooclens.operators.longest_match import Entries, map_with_entries
from mooclens.sources.wordlists import ENGLISH_STOP_WORDS

ID = "_id"
HTML = "html"


def english_tokens(text: Column, stop_words: str = "", allow_number: bool = False,
                   limit_count: int = 2) -> Column:
    """The English-mode term list of a text column, as one expression (for small inputs)."""
    tokens = tx.whitespace_tokens(tx.en_char_filter(text, allow_number))
    return tx.filter_tokens(tokens, **_filters(stop_words, allow_number, limit_count))


def _filters(stop_words: str, allow_number: bool, limit_count: int, exact=()) -> dict:
    return {"ignore_case_words": [*ENGLISH_STOP_WORDS, *tx.split_user_words(stop_words)],
            "exact_words": list(exact), "drop_numbers": not allow_number, "min_length": limit_count}


def prepare_en(pages: DataFrame, stop_words: str = "", allow_number: bool = False, limit_count: int = 2,
               id_col: str = ID, text_col: str = HTML) -> DataFrame:
    """``_id, tokens`` in English mode, one row per page: :func:`english_tokens` for large texts.

    Lower case is Spark's own, so both give the same words in every script.
    """
    marks = f"[{re.escape(tx.PUNCT + ('' if allow_number else string.digits))}]+"
    left_out = {w.lower() for w in _filters(stop_words, allow_number, limit_count)["ignore_case_words"]}

    @F.arrow_udf("string")
    def spaced(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(pc.replace_substring_regex(texts, marks, " "), r"[\t\n\x0b\x0c\r]", " ")

    def words(text: str | None) -> list[str]:
        stripped = (text or "").rstrip(" ")
        if text is None or text and not stripped:
            return []
        return [w for w in stripped.split(" ")
                if len(w) >= limit_count and w not in left_out and (allow_number or not w.isdigit())]

    @F.arrow_udf("array<string>")
    def kept_words(texts: pa.Array) -> pa.Array:
        return pa.array([words(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    text = F.lower(spaced(F.make_valid_utf8(F.col(text_col).cast("string"))))
    return pages.select(id_col, kept_words(text).alias("tokens"))


def listed_words(words: DataFrame, word_col: str = "word") -> list[str]:
    """The words of a reference list, which does not grow with the pages."""
    return [r[0] for r in words.select(word_col).where(F.col(word_col).isNotNull()).distinct().collect()]


def drop_listed_tokens(df: DataFrame, words: DataFrame, id_col: str = ID, tokens_col: str = "tokens",
                       word_col: str = "word") -> DataFrame:
    """Remove tokens exactly equal to a word of ``words``."""
    return df.select(id_col, tx.drop_words_exact(F.col(tokens_col), listed_words(words, word_col)).alias(tokens_col))


def segmentation(pages: DataFrame, dictionary: DataFrame, text_col: str = HTML, id_col: str = ID,
                 word_col: str = "word") -> DataFrame:
    """``_id, tokens``: forward longest-match segmentation with the dictionary's words."""
    return segment_pages(pages, dictionary, id_col, F.col(text_col), word_col)


def segment_pages(pages: DataFrame, dictionary: DataFrame, id_col: str, text: Column, word_col: str = "word") -> DataFrame:
    """``_id, tokens`` for a text expression over ``pages``; rows with equal ids stay apart.

    Words that hold an ASCII letter, digit or white space never match, since runs of those are tokens themselves.
    """
    words = dict.fromkeys(listed_words(dictionary, word_col), "")
    return map_with_entries(pages, id_col, text, words, "tokens", "array<string>", Entries.segment)


def prepare_zh(pages: DataFrame, dictionary: DataFrame, zh_stop_words: DataFrame, stop_words: str = "",
               allow_number: bool = False, limit_count: int = 2, id_col: str = ID,
               text_col: str = HTML) -> DataFrame:
    """``_id, tokens`` in Chinese mode, one row per page."""
    segmented = segment_pages(pages, dictionary, id_col, tx.zh_char_filter(F.col(text_col), allow_number))
    keep = _filters(stop_words, allow_number, limit_count, listed_words(zh_stop_words))
    return segmented.select(id_col, tx.filter_tokens(F.col("tokens"), **keep).alias("tokens"))
