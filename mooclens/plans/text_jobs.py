"""Text jobs over a folder holding ``course_pages``, ``seg_dictionary``, ``stop_words`` and ``replace_rules``.

Each ``*_query(spark, base)`` returns one row per page (or per word) for
the parameters below; the SQL constants state the same results in DuckDB's
dialect over the tables registered under their names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mooclens.functions import text as tx
from mooclens.operators import tokens as tk
from mooclens.operators.page_categories import course_categories, predict_categories
from mooclens.operators.pages import clean_stored_pages, replace_with_rules, scrub_diff
from mooclens.operators.probable_words import most_probable_words
from mooclens.operators.related import related_items
from mooclens.sources import wordlists
from mooclens.sources.keyed_tables import KeyedTable
from mooclens.sources.tables import read_table
from mooclens.storage import job_dir

# User stop words of the user-word removal job (one string, single spaces).
USER_STOP_WORDS = "<html><head><meta 可以 我们"
# The stop-word list loaded by the list job and used in Chinese mode.
STOP_LIST = "zh"
MIN_TOKEN_LENGTH = 2


def pages_table(spark: SparkSession, base: str, columns=("_id", "html")) -> DataFrame:
    """The page columns a job needs."""
    return read_table(spark, base, "course_pages", list(columns))


def zh_stop_words(spark: SparkSession, base: str) -> DataFrame:
    return wordlists.stop_words_from_table(read_table(spark, base, "stop_words"), STOP_LIST)


def dictionary(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "seg_dictionary", ["word"])


def _sql_list(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in sorted(set(words)))


_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_TOKENS_SQL = (r"CASE WHEN html IS NULL THEN []::VARCHAR[] "
               r"WHEN length(html) > 0 AND length(regexp_replace(lower(html), '[ \t\n\x0B\f\r]+$', '')) = 0 "
               r"THEN []::VARCHAR[] "
               r"ELSE regexp_split_to_array(regexp_replace(lower(html), '[ \t\n\x0B\f\r]+$', ''), "
               r"'[ \t\n\x0B\f\r]') END")


# -- character filters and tokenization --------------------------------------

ZH_CHAR_FILTER_SQL = f"""
SELECT _id, regexp_replace(html, '[A-Za-z0-9{tx.PUNCT_CLASS}]+', '', 'g') AS text FROM course_pages
"""


def zh_char_filter_query(spark: SparkSession, base: str) -> DataFrame:
    """Page text with ASCII letters, digits and punctuation deleted."""
    return pages_table(spark, base).select("_id", tx.zh_char_filter(F.col("html")).alias("text"))


EN_CHAR_FILTER_SQL = f"""
SELECT _id, regexp_replace(html, '[0-9{tx.PUNCT_CLASS}]+', ' ', 'g') AS text FROM course_pages
"""


def en_char_filter_query(spark: SparkSession, base: str) -> DataFrame:
    """Page text with each run of digits and punctuation turned into one space."""
    return pages_table(spark, base).select("_id", tx.en_char_filter(F.col("html")).alias("text"))


WHITESPACE_TOKENS_SQL = f"SELECT _id, {_TOKENS_SQL} AS tokens FROM course_pages"


def _whitespace(spark: SparkSession, base: str) -> DataFrame:
    return tx.with_whitespace_tokens(pages_table(spark, base), F.col("html"), ["_id"])


def whitespace_tokens_query(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased page text split at every ASCII whitespace character."""
    return _whitespace(spark, base)


def zh_segmentation_query(spark: SparkSession, base: str) -> DataFrame:
    """Page text cut into dictionary words by forward longest match."""
    return tk.segmentation(pages_table(spark, base), dictionary(spark, base))


def large_dictionary_segmentation_query(spark: SparkSession, base: str) -> DataFrame:
    """Page text cut by a general dictionary of hundreds of thousands of words."""
    return tk.segmentation(pages_table(spark, base), read_table(spark, base, "seg_dictionary_large", ["word"]))


def most_probable_segmentation_query(spark: SparkSession, base: str) -> DataFrame:
    """Page text cut into its most probable words by the frequencies of a general dictionary."""
    return most_probable_words(pages_table(spark, base), read_table(spark, base, "seg_dictionary_large", ["word", "freq"]))


# -- related courses ---------------------------------------------------------

RELATED_COURSES = 10


def course_terms(spark: SparkSession, base: str) -> DataFrame:
    """``item, term``: every word of two or more characters on the pages of each known course, in lower case."""
    pages = pages_table(spark, base, ("course_id", "html")).where("course_id != 0")
    words = tk.segmentation(pages, dictionary(spark, base), id_col="course_id")
    terms = words.select(F.col("course_id").alias("item"), F.explode("tokens").alias("term"))
    return terms.withColumn("term", F.lower("term")).where(F.char_length("term") >= 2)


def related_courses_query(spark: SparkSession, base: str) -> DataFrame:
    """The ten courses whose page text is most similar to each course's."""
    return related_items(course_terms(spark, base), RELATED_COURSES).select(
        F.col("item").alias("course_id"), "rank", F.col("related").alias("related_id"), "similarity")


def page_category_from_text_query(spark: SparkSession, base: str) -> DataFrame:
    """The category that each page's text speaks for, learned from the pages of other courses."""
    pages = pages_table(spark, base, ("_id", "course_id", "title", "html"))
    categories = course_categories(read_table(spark, base, "course_snapshots", ["id", "mainTag"]))
    return predict_categories(pages, categories)


# -- token filters -----------------------------------------------------------

DEFAULT_STOP_WORD_REMOVAL_SQL = f"""
SELECT _id, list_filter({_TOKENS_SQL}, lambda t: lower(t) NOT IN
       ({_sql_list(wordlists.ENGLISH_STOP_WORDS)})) AS tokens
FROM course_pages
"""


def default_stop_word_removal_query(spark: SparkSession, base: str) -> DataFrame:
    """Whitespace tokens without Spark's default English stop words, ignoring case."""
    return _whitespace(spark, base).select(
        "_id", tx.drop_words_ignore_case(F.col("tokens"), wordlists.ENGLISH_STOP_WORDS).alias("tokens"))


def list_stop_word_removal_query(spark: SparkSession, base: str) -> DataFrame:
    """Segmented tokens without the words of the Chinese stop list, by exact match."""
    segmented = tk.segmentation(pages_table(spark, base), dictionary(spark, base))
    return tk.drop_listed_tokens(segmented, zh_stop_words(spark, base))


USER_STOP_WORD_REMOVAL_SQL = f"""
SELECT _id, list_filter({_TOKENS_SQL}, lambda t: lower(t) NOT IN
       ({_sql_list(w.lower() for w in tx.split_user_words(USER_STOP_WORDS))})) AS tokens
FROM course_pages
"""


def user_stop_word_removal_query(spark: SparkSession, base: str) -> DataFrame:
    """Whitespace tokens without the user's stop words, ignoring case."""
    words = tx.split_user_words(USER_STOP_WORDS)
    return _whitespace(spark, base).select("_id", tx.drop_words_ignore_case(F.col("tokens"), words).alias("tokens"))


NUMERIC_TOKEN_REMOVAL_SQL = f"""
SELECT _id, list_filter({_TOKENS_SQL}, lambda t: t = '' OR NOT regexp_full_match(t, '[{tx.DIGIT_CLASS}]+'))
       AS tokens
FROM course_pages
"""


def numeric_token_removal_query(spark: SparkSession, base: str) -> DataFrame:
    """Whitespace tokens without the all-digit ones."""
    return _whitespace(spark, base).select("_id", tx.drop_numeric(F.col("tokens")).alias("tokens"))


SHORT_TOKEN_REMOVAL_SQL = f"""
SELECT _id, list_filter({_TOKENS_SQL}, lambda t: length(t) >= {MIN_TOKEN_LENGTH}) AS tokens FROM course_pages
"""


def short_token_removal_query(spark: SparkSession, base: str) -> DataFrame:
    """Whitespace tokens of at least two characters."""
    return _whitespace(spark, base).select("_id", tx.keep_min_length(F.col("tokens"), MIN_TOKEN_LENGTH)
                                           .alias("tokens"))


STOP_WORD_LIST_LOAD_SQL = f"""
SELECT DISTINCT trim(line, {_WS}) AS word FROM stop_words
WHERE list_name = '{STOP_LIST}' AND trim(line, {_WS}) <> ''
"""


def stop_word_list_load_query(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned Chinese stop-word list."""
    return zh_stop_words(spark, base)


# -- preparation pipelines ---------------------------------------------------

PREPARED_TOKENS_EN_SQL = f"""
WITH f AS (SELECT _id, regexp_replace(html, '[0-9{tx.PUNCT_CLASS}]+', ' ', 'g') AS html FROM course_pages),
t AS (SELECT _id, {_TOKENS_SQL} AS tokens FROM f)
SELECT _id, list_filter(tokens, lambda t: lower(t) NOT IN ({_sql_list(wordlists.ENGLISH_STOP_WORDS)})
                        AND (t = '' OR NOT regexp_full_match(t, '[{tx.DIGIT_CLASS}]+'))
                        AND length(t) >= {MIN_TOKEN_LENGTH}) AS tokens
FROM t
"""


def prepared_tokens_en_query(spark: SparkSession, base: str) -> DataFrame:
    """English-mode term list of every page, with default parameters."""
    return tk.prepare_en(pages_table(spark, base))


def prepared_tokens_zh_query(spark: SparkSession, base: str) -> DataFrame:
    """Chinese-mode term list of every page, with default parameters."""
    return tk.prepare_zh(pages_table(spark, base), dictionary(spark, base), zh_stop_words(spark, base))


# -- scrub and replacement ---------------------------------------------------

def _scrub_sql(col: str) -> str:
    return (f"array_to_string(list_filter(regexp_split_to_array({col}, '[{tx.SCRUB_CLASS}]'), "
            f"lambda w: strlen(w) > 2), ' ')")


SCRUB_TEXT_SQL = f"SELECT _id, {_scrub_sql('title')} AS title, {_scrub_sql('html')} AS html FROM course_pages"


def scrub_text_query(spark: SparkSession, base: str) -> DataFrame:
    """Title and text of every page, scrubbed."""
    pages = pages_table(spark, base, ("_id", "title", "html"))
    return pages.select("_id", tx.scrub(F.col("title")).alias("title"), tx.scrub(F.col("html")).alias("html"))


PAGE_TEXT_SCRUB_UPDATE_SQL = f"""
SELECT _id, url, {_scrub_sql('title')} AS title, {_scrub_sql('html')} AS html, course_id, fetched_at,
       true AS hasChange
FROM course_pages
"""


def stored_pages(spark: SparkSession, base: str) -> KeyedTable:
    """A page collection of its own, which starts as the crawled pages."""
    return KeyedTable.create(read_table(spark, base, "course_pages"), job_dir(spark, "page-collection"), ["_id"])


def page_text_scrub_update_query(spark: SparkSession, base: str) -> DataFrame:
    """The stored page collection after all its pages were scrubbed in place."""
    pages = stored_pages(spark, base)
    clean_stored_pages(pages)
    return pages.rows()


# The date of the nightly cleaning: pages fetched later wait for the next runs.
CLEANING_DATE = dt.date(2017, 6, 1)

INCREMENTAL_PAGE_CLEANING_SQL = f"""
WITH p AS (SELECT *, NOT coalesce(hasChange, false) AND CAST(fetched_at AS DATE) <= DATE '{CLEANING_DATE}' AS due FROM course_pages)
SELECT _id, url, CASE WHEN due THEN {_scrub_sql('title')} ELSE title END AS title,
       CASE WHEN due THEN {_scrub_sql('html')} ELSE html END AS html, course_id, fetched_at, due OR hasChange AS hasChange
FROM p
"""


def incremental_page_cleaning_query(spark: SparkSession, base: str) -> DataFrame:
    """The stored page collection after a nightly run cleaned the pages that were due."""
    pages = stored_pages(spark, base)
    clean_stored_pages(pages, CLEANING_DATE)
    return pages.rows()


PAGE_SCRUB_DIFF_SQL = f"""
SELECT _id, coalesce({_scrub_sql('title')} <> title, false) AS title_changed,
       coalesce({_scrub_sql('html')} <> html, false) AS html_changed
FROM course_pages
"""


def page_scrub_diff_query(spark: SparkSession, base: str) -> DataFrame:
    """Which pages the scrub actually changes."""
    return scrub_diff(pages_table(spark, base, ("_id", "title", "html")))


def dictionary_replace_query(spark: SparkSession, base: str) -> DataFrame:
    """Page text with the replacement rules applied in one pass."""
    return replace_with_rules(pages_table(spark, base), read_table(spark, base, "replace_rules"))
