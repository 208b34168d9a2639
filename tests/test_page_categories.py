"""Categories learned from page text: held-out accuracy, and no page taught by its own course."""

from __future__ import annotations

import numpy as np

from mooclens.operators.page_categories import course_categories, predict_categories

PAGES = "_id string, course_id long, title string, html string"


def predicted(spark, pages, courses) -> dict:
    got = predict_categories(spark.createDataFrame(pages, PAGES), spark.createDataFrame(courses, "course_id long, category string"))
    return {r._id: (r.known_category, r.predicted_category) for r in got.collect()}


def test_the_most_frequent_tag_is_a_courses_category(spark):
    rows = [(1, "b"), (1, " b "), (1, "a"), (2, "b"), (2, "a "), (3, None), (0, "a"), (None, "a")]
    got = course_categories(spark.createDataFrame(rows, "id long, mainTag string")).collect()
    assert sorted(map(tuple, got)) == [(1, "b"), (2, "a")]


def test_other_courses_teach_a_pages_category(spark):
    # made-up pages: each category has words of its own among common ones
    rng = np.random.default_rng(3)
    words = {"law": "court judge 法学院的课", "music": "piano chord 音乐的学院"}
    courses = [(i, list(words)[i % 2]) for i in range(1, 41)]
    pages = [(f"{i}-{k}", i, "Page", f"<p>the common text {' '.join(rng.permutation(words[c].split())[:2])}</p>")
             for i, c in courses for k in range(2)]
    odd = [("copy", 0, "Page", pages[0][3]), ("unknown", 999, None, "piano"), ("none", None, None, None), ("empty", 2, None, "")]
    got = predicted(spark, pages + odd, courses)
    assert len(got) == len(pages) + len(odd)
    assert all(got[p][0] == got[p][1] == dict(courses)[i] for p, i, _, _ in pages)
    assert got["copy"] == (None, "music") and got["unknown"] == (None, "music")
    assert got["none"][0] is None and got["none"][1] in words and got["empty"][0] == "law" and got["empty"][1] in words


def test_no_page_learns_from_its_own_course(spark):
    pages = [("a", 1, "x", "court"), ("b", 1, "x", "court"), ("c", 2, "y", "piano")]
    assert predicted(spark, pages, [(1, "law"), (2, "music")]) == {"a": ("law", "music"), "b": ("law", "music"), "c": ("music", "law")}
    alone = predicted(spark, [*pages, ("d", None, None, "court")], [(1, "law")])
    assert alone == {"a": ("law", None), "b": ("law", None), "c": (None, "law"), "d": (None, "law")}
    assert set(predicted(spark, pages, []).values()) == {(None, None)}
