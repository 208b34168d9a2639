"""Term features: counts, hashed buckets, vocabulary, TF-IDF and sketches."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from mooclens.operators import features as ft
from mooclens.operators import sketches
from mooclens.plans import feature_jobs as fj


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 (x86, 32-bit) as a signed int, for checking bucket numbers."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_buckets_are_murmur3_of_utf8(spark):
    terms = ["data", "spark", "a", "数据", "😀x", "abcde", ""]
    df = ft.with_bucket(spark.createDataFrame([(t,) for t in terms], "term string"), num_features=1 << 20)
    got = {r["term"]: r["bucket"] for r in df.collect()}
    for t in terms:
        assert got[t] == murmur3_x86_32(t.encode("utf-8")) % (1 << 20)


def test_tfidf_worked_example(spark):
    tokens = spark.createDataFrame([("p1", ["data", "data", "spark"]), ("p2", ["data", "art"]), ("p3", ["data"])],
                                   "_id string, tokens array<string>")
    w = {(r["_id"], r["term"]): (r["tf"], r["weight"])
         for r in ft.tfidf_weights(tokens, ft.document_count(tokens)).collect()}
    assert w[("p1", "data")] == (2, 0.0)
    assert w[("p1", "spark")][0] == 1 and math.isclose(w[("p1", "spark")][1], math.log(2))


def test_hashed_term_frequency_counts(spark, small_dir):
    prepared = fj._prepared_en(spark, small_dir)
    expected = Counter()
    for r in prepared.collect():
        for t in r["tokens"]:
            expected[(r["_id"], t)] += 1
    got = fj.hashed_term_frequency_query(spark, small_dir).collect()
    assert {(r["_id"], r["term"]): r["tf"] for r in got} == dict(expected)
    assert all(0 <= r["bucket"] < (1 << 20) for r in got)


def test_term_dictionary_indices(spark, small_dir):
    rows = fj.term_dictionary_query(spark, small_dir).collect()
    idx = sorted(r["term_index"] for r in rows)
    assert idx == list(range(len(rows)))
    by_index = sorted(rows, key=lambda r: r["term_index"])
    assert all(a["corpus_count"] >= b["corpus_count"] for a, b in zip(by_index, by_index[1:], strict=False))
    capped = ft.term_dictionary(fj._prepared_en(spark, small_dir), vocab_size=5).collect()
    assert len(capped) == 5


def test_bucket_labels_pick_most_frequent_term(spark):
    tokens = spark.createDataFrame([("p", ["b", "a", "a", "c"])], "_id string, tokens array<string>")
    labels = ft.bucket_labels(tokens, num_features=1).collect()
    assert [(r["bucket"], r["term"], r["n_terms"], r["total"]) for r in labels] == [(0, "a", 3, 4)]
    ties = spark.createDataFrame([("p", ["b", "a"])], "_id string, tokens array<string>")
    assert ft.bucket_labels(ties, num_features=1).first()["term"] == "a"


def test_frequent_items(spark):
    # a skewed made-up item stream: item i appears roughly 2000 / (i + 1) times
    items = [f"t{i}" for i in range(400) for _ in range(max(1, 2000 // (i + 1)))]
    df = spark.createDataFrame([(x,) for x in items], "term string").repartition(4)
    n, exact = len(items), Counter(items)
    got = {r["term"]: r["est_count"] for r in sketches.frequent_items(df, "term", 0.01).collect()}
    assert got == {term: count for term, count in exact.items() if count >= 0.01 * n}


def test_approx_distinct_terms_close(spark, small_dir):
    est = fj.approx_distinct_terms_query(spark, small_dir).first()[0]
    exact = ft.explode_terms(fj._prepared_en(spark, small_dir), []).select("term").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_percentiles_within_rank_error(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/course_snapshots.parquet")
    got = {r["mainTag"]: r for r in sketches.counter_percentiles_by_category(df).collect()}
    values: dict = {}
    for r in df.select("mainTag", "learnNum").where(F.col("learnNum").isNotNull()).collect():
        values.setdefault(r["mainTag"], []).append(r["learnNum"])
    for tag, vals in values.items():
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[tag][col]
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_active_courses_within_five_percent(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/course_snapshots.parquet")
    est = sketches.active_courses_per_category_day(df)
    exact = df.groupBy("mainTag", F.to_date(F.col("recordDate") + F.expr("INTERVAL 16 HOURS")).alias("day")) \
              .agg(F.countDistinct("id").alias("n"))
    joined = est.join(exact, [est.mainTag.eqNullSafe(exact.mainTag), est.day == exact.day]).collect()
    assert len(joined) == exact.count() == est.count()
    assert all(abs(r["estimated_courses"] - r["n"]) <= 0.05 * r["n"] for r in joined)


def test_course_growth_quantiles_within_rank_error(spark, odd_dir):
    from mooclens.operators import growth

    df = spark.read.parquet(f"{odd_dir}/course_snapshots.parquet")
    got = {r["mainTag"]: r for r in growth.course_growth_quantiles_on_day(df, run_date="2017-06-01").collect()}
    per_course = growth.growth_on_day_periods(df, ["id", "name"], "learnNum", "2017-06-01", [1],
                                              with_category=True).where(F.col("number").isNotNull())
    values: dict = {}
    for r in per_course.collect():
        values.setdefault(r["category"], []).append(r["number"])
    assert set(got) == set(values)
    for tag, vals in values.items():
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            v = got[tag][col]
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
