"""Text filters, tokenization, segmentation, scrub and replacement.

Worked single-value cases, then whole-table checks against plain Python
versions of the same rules.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from mooclens.functions import text as tx
from mooclens.operators import pages as pg
from mooclens.operators import tokens as tk
from mooclens.plans import text_jobs as tj
from mooclens.sources import wordlists


def one(spark, expr_fn, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr_fn(F.col("v")).alias("o")).first()["o"]


def test_character_filters(spark):
    assert one(spark, tx.zh_char_filter, "Spark2数据，分析 ok；（好）\\") == "数据分析 ；（好）\\"
    assert one(spark, tx.en_char_filter, "Spark2.0, it's fast!") == "Spark  it s fast "
    assert one(spark, tx.zh_char_filter, None) is None
    assert one(spark, tx.en_char_filter, "") == ""


def test_whitespace_tokens(spark):
    assert one(spark, tx.whitespace_tokens, " A  b ") == ["", "a", "", "b"]
    assert one(spark, tx.whitespace_tokens, " \t\n") == []
    assert one(spark, tx.whitespace_tokens, "") == [""]
    assert one(spark, tx.whitespace_tokens, None) == []
    # the ideographic space does not split
    assert one(spark, tx.whitespace_tokens, "a　b c") == ["a　b", "c"]


def test_token_filters(spark):
    arr = "array<string>"
    assert one(spark, lambda c: tx.drop_words_ignore_case(c, wordlists.ENGLISH_STOP_WORDS),
               ["The", "data", "data", "of"], arr) == ["data", "data"]
    assert one(spark, lambda c: tx.drop_words_exact(c, ["的", "A"]), ["的", "数据", "A", "a"], arr) == ["数据", "a"]
    assert one(spark, lambda c: tx.drop_words_ignore_case(c, tx.split_user_words("course page")),
               ["Course", "data", "PAGE"], arr) == ["data"]
    assert one(spark, tx.drop_numeric, ["12", "１２", "²", "①", "1a", "3.5", ""], arr) == ["1a", "3.5", ""]
    assert one(spark, lambda c: tx.keep_min_length(c, 2), ["", "a", "ab", "学", "学习", "😀x"], arr) == \
        ["ab", "学习", "😀x"]


def test_default_stop_list_is_sparks(spark):
    assert list(wordlists.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_scrub(spark):
    assert one(spark, tx.scrub, "<div>Go to 2017 学 éa é big-data!</div>") == "<div>Go 学 éa big data div>"
    assert one(spark, tx.scrub, None) is None


def python_segment(text: str, words: set[str], longest: int) -> list[str]:
    """Plain forward longest match, the rule the regex implements."""
    out, i, ws, n = [], 0, set(tx.ASCII_WHITESPACE), len(text)

    def alnum(ch):
        return ch.isascii() and ch.isalnum()

    while i < n:
        ch = text[i]
        if ch in ws:
            i += 1
            continue
        if alnum(ch):
            j = i
            while j < n and alnum(text[j]):
                j += 1
            out.append(text[i:j])
            i = j
            continue
        step = 1
        for size in range(min(longest, n - i), 1, -1):
            if text[i:i + size] in words:
                step = size
                break
        out.append(text[i:i + step])
        i += step
    return out


def test_segmentation_matches_plain_python_on_pages(spark, odd_dir):
    words = {r[0] for r in tj.dictionary(spark, odd_dir).collect()}
    longest = max(len(w) for w in words)
    got = {r["_id"]: r["tokens"] for r in tj.zh_segmentation_query(spark, odd_dir).collect()}
    pages = tj.pages_table(spark, odd_dir).collect()
    assert len(got) == len(pages)
    for page in pages:
        expected = python_segment(page["html"], words, longest) if page["html"] is not None else []
        assert got[page["_id"]] == expected


def python_replace(text: str, rules: dict[str, str]) -> str:
    out, i = [], 0
    keys = sorted(rules, key=len, reverse=True)
    while i < len(text):
        for k in keys:
            if text.startswith(k, i):
                out.append(rules[k])
                i += len(k)
                break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def test_dictionary_replace_matches_plain_python(spark, odd_dir):
    rules_df = pg.effective_rules(spark.read.parquet(f"{odd_dir}/replace_rules.parquet"))
    rules = {r["pattern"]: r["replacement"] for r in rules_df.collect()}
    raw = spark.read.parquet(f"{odd_dir}/replace_rules.parquet").collect()
    for pattern in {r["pattern"] for r in raw if r["pattern"]}:
        first = min((r for r in raw if r["pattern"] == pattern), key=lambda r: r["rule_id"])
        assert rules[pattern] == first["replacement"]
    got = {r["_id"]: r["text"] for r in tj.dictionary_replace_query(spark, odd_dir).collect()}
    for page in tj.pages_table(spark, odd_dir).collect():
        expected = None if page["html"] is None else python_replace(page["html"], rules)
        assert got[page["_id"]] == expected


def test_prepared_tokens_zh_equal_a_plain_version(spark, odd_dir):
    stop = {r[0] for r in tj.zh_stop_words(spark, odd_dir).collect()}
    words = {r[0] for r in tj.dictionary(spark, odd_dir).collect()}
    longest = max(map(len, words))

    def plain(text: str) -> list[str]:
        tokens, at = [], 0
        while at < len(text):
            if text[at] in " \t\n\x0b\x0c\r":
                at += 1
                continue
            size = next((n for n in range(longest, 1, -1) if text[at:at + n] in words and len(text[at:at + n]) == n), 1)
            tokens.append(text[at:at + size])
            at += size
        return [t for t in tokens if len(t) >= 2 and t not in stop and t.lower() not in wordlists.ENGLISH_STOP_WORDS
                and not all(unicodedata.category(c)[0] == "N" for c in t)]

    filtered = tj.pages_table(spark, odd_dir).select("_id", tx.zh_char_filter(F.col("html")).alias("text"))
    expected = Counter((r["_id"], tuple(plain(r["text"] or ""))) for r in filtered.collect())
    assert expected == Counter((r["_id"], tuple(r["tokens"])) for r in tj.prepared_tokens_zh_query(spark, odd_dir).collect())


def test_stop_word_list_load_cleans_lines(spark):
    # made-up list lines with stray whitespace, blanks and an ideographic space
    lines = spark.createDataFrame([(" to\t",), ("calgor\r",), ("",), ("   ",), ("　",), ("THE",), ("the",)],
                                  "line string")
    words = {r[0] for r in wordlists.clean_word_list(lines, extra=["extra"]).collect()}
    assert words == {"to", "calgor", "　", "THE", "the", "extra"}


def test_word_list_file(spark, scratch_dir):
    path = f"{scratch_dir}/list.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("的\n  了 \n\n　\n")
    assert {r[0] for r in wordlists.read_word_list(spark, path).collect()} == {"的", "了", "　"}


def test_listed_words_go(spark):
    tokens = spark.createDataFrame([("p1", ["a", "b", "a", "c"]), ("p2", ["b"]), ("p3", [])],
                                   "_id string, tokens array<string>")
    words = spark.createDataFrame([("a",), ("b",)], "word string")
    got = {r["_id"]: r["tokens"] for r in tk.drop_listed_tokens(tokens, words).collect()}
    assert got == {"p1": ["c"], "p2": [], "p3": []}


@pytest.mark.parametrize("allow", [False, True])
def test_english_pipeline_allow_number(spark, allow):
    df = spark.createDataFrame([("x", "The 2017 Data-Science, 3.5 ab ok")], "_id string, html string")
    got = tk.prepare_en(df, allow_number=allow).first()["tokens"]
    # punctuation still becomes a space, so "3.5" leaves "3" and "5", both too short
    assert got == (["2017", "data", "science", "ab", "ok"] if allow else ["data", "science", "ab", "ok"])


def test_large_lists_and_repeated_ids(spark):
    # made-up words and rules, more than a query plan could hold as literals
    signs = [chr(0x4E00 + k) for k in range(400)]
    pairs = spark.createDataFrame([(a + b,) for a in signs for b in signs], "word string")
    pages = spark.createDataFrame([("p", signs[0] + signs[1] + signs[2]), ("p", "x"), ("q", None)], "_id string, html string")
    got = Counter((r["_id"], tuple(r["tokens"])) for r in tk.segmentation(pages, pairs).collect())
    assert got == Counter([("p", (signs[0] + signs[1], signs[2])), ("p", ("x",)), ("q", ())])
    rules = pairs.select(F.monotonically_increasing_id().alias("rule_id"), F.col("word").alias("pattern"), F.lit("-").alias("replacement"))
    texts = Counter(map(tuple, pg.replace_with_rules(pages, rules).collect()))
    assert texts == Counter([("p", "-" + signs[2]), ("p", "x"), ("q", None)])


def test_filters_look_characters_up_and_treat_each_as_its_class_says(spark):
    chars = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    rows = spark.createDataFrame([(chars, "a".join(chars))], "tokens array<string>, text string")
    found = rows.select(tx.drop_numeric(F.col("tokens")).alias("words"), tx.en_char_filter("text").alias("en"),
                        tx.zh_char_filter("text").alias("zh"), tx.strip_trailing_whitespace(F.lit("A \t b　 \n\x0b\x0c\r")).alias("end"),
                        F.regexp_replace("text", f"[0-9{tx.PUNCT_CLASS}]+", " ").alias("en_class"),
                        F.regexp_replace("text", f"[A-Za-z0-9{tx.PUNCT_CLASS}]+", "").alias("zh_class"))
    row = found.first()
    assert row["words"] == [c for c in chars if not c.isdigit()]
    assert (row["en"], row["zh"], row["end"]) == (row["en_class"], row["zh_class"], "a \t b　")
    plan = rows.select(tx.en_char_filter("text"), tx.zh_char_filter("text"))._jdf.queryExecution().toString()
    assert "0-9" not in plan and "A-Za-z" not in plan  # a class takes many times longer for Chinese text


@pytest.mark.parametrize("settings", [{}, {"allow_number": True, "limit_count": 0, "stop_words": "Course"}])
def test_whole_pages_give_the_same_words_as_the_expression(spark, settings):
    texts = [None, "", " \t", "..", "The Σ.Α ΑΣ.Α ΟΔΟΣ", "a.\tb\x0bcd，“课程”：12 ４２ x1", "İstanbul\u3000course\x85x", " lead  trail \n"]
    pages = spark.createDataFrame(list(enumerate(texts)), "_id int, html string")
    wanted = pages.select("_id", tk.english_tokens(F.col("html"), **settings).alias("tokens")).collect()
    assert sorted(tk.prepare_en(pages, **settings).collect()) == sorted(wanted)
