"""Most probable segmentation against every possible way to cut a text."""

from __future__ import annotations

import math
import random
import re

import pytest

from mooclens.operators.probable_words import WordGraph, most_probable_words
from mooclens.plans import text_jobs

WORDS = {"数据": 90, "分析": 90, "数据分": 10, "析": 10}


def every_cut(text: str):
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        for rest in every_cut(text[n:]):
            yield [text[:n], *rest]


def test_the_most_probable_cut_of_all_wins():
    own = random.Random(3)
    words = {"".join(own.choices("数据分析", k=own.randint(1, 4))): own.randint(1, 500) for _ in range(40)}
    graph, total = WordGraph(words), sum(words.values())
    for _ in range(60):
        text = "".join(own.choices("数据分析新", k=own.randint(1, 9)))
        best = max(sum(math.log(words.get(w, 1) / total) for w in cut)
                   for cut in every_cut(text) if all(len(w) == 1 or w in words for w in cut))
        tokens, value = graph.segment(text)
        assert "".join(tokens) == text
        assert value == pytest.approx(best)


class CountedWords(dict):
    """Frequencies that count how often a word is looked up."""

    lookups = 0

    def get(self, *args):
        self.lookups += 1
        return super().get(*args)


def test_long_words_are_looked_up_only_where_their_first_three_characters_stand():
    words = CountedWords({"数据" + "分" * n: 5 for n in range(1, 12)})
    text = "数据析" * 10
    assert WordGraph(words).cut(text) == list(text)
    assert words.lookups == 2 * len(text) - 1  # each character, and each with the next one


def test_repeated_and_null_ids_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "数据"), (1, "数据"), (1, None), (None, "分析")], "_id int, html string")
    rows = most_probable_words(pages, spark.createDataFrame([*WORDS.items()], "word string, freq long")).collect()
    assert sorted((str(r["_id"]), r.tokens) for r in rows) == [("1", []), ("1", ["数据"]), ("1", ["数据"]), ("None", ["分析"])]


def test_odd_texts_and_words(spark):
    rows = [*WORDS.items(), ("", 5), ("数 据", 900), ("a数", 900), ("分析\n", 900), ("据分", 0), (None, 3), ("据", None)]
    dictionary = spark.createDataFrame(rows, "word string, freq long")
    texts = ["数据分析", None, "", " \t\n", "数据ab12分析 x", "🙂数据，", "数据分析" * 30_000]
    pages = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "_id int, html string, tokens int")
    out = {r["_id"]: r for r in most_probable_words(pages, dictionary).collect()}
    assert out[0].tokens == ["数据", "分析"] and out[0].log_probability == pytest.approx(2 * math.log(0.45))
    assert [(out[i].tokens, out[i].log_probability) for i in (1, 2, 3)] == [([], 0.0)] * 3
    assert out[4].tokens == ["数据", "ab12", "分析", "x"]
    assert out[5].tokens == ["🙂", "数据", "，"]
    assert out[5].log_probability == pytest.approx(2 * math.log(1 / 200) + math.log(0.45))
    assert len(out[6].tokens) == 60_000
    assert most_probable_words(pages.where("_id = 0"), dictionary.limit(0)).first().tokens == list("数据分析")


def test_every_character_of_the_pages_lands_in_one_token(spark, odd_dir):
    texts = {r["_id"]: r.html for r in spark.read.parquet(f"{odd_dir}/course_pages.parquet").collect()}
    rows = text_jobs.most_probable_segmentation_query(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert "".join(r.tokens) == re.sub(r"[ \t\n\x0b\x0c\r]", "", texts[r["_id"]] or "")
