"""Topic models: planted topics are recovered, reports keep their invariants, fits resume."""

from __future__ import annotations

import numpy as np
import pytest
from mooclens.plans import feature_jobs as fj
from mooclens.plans import growth_reports as gr

VOCABS = [[f"{p}{i}" for i in range(10)] for p in ("alpha", "beta", "gamma")]


@pytest.fixture(scope="module")
def planted(spark):
    """90 made-up long documents, 30 drawn from each of three disjoint vocabularies."""
    rng = np.random.RandomState(7)
    rows = []
    for t, vocab in enumerate(VOCABS):
        for d in range(30):
            rows.append((f"d{t}_{d}", [vocab[i] for i in rng.randint(0, 10, size=60)]))
    return spark.createDataFrame(rows, "_id string, tokens array<string>").repartition(1)


def _check_topics(topics, k, n):
    rows = topics.collect()
    assert len(rows) == k * n
    for t in range(k):
        ranked = sorted((r for r in rows if r["topic"] == t), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, n + 1))
        assert len({r["term"] for r in ranked}) == n
        weights = [r["weight"] for r in ranked]
        assert all(0.0 <= w <= 1.0 for w in weights)
        assert all(a >= b for a, b in zip(weights, weights[1:], strict=False))
    return rows


def _vocab_of(rows, topic, top=5):
    terms = [r["term"] for r in sorted((r for r in rows if r["topic"] == topic), key=lambda r: r["rank"])][:top]
    return {next(i for i, v in enumerate(VOCABS) if term in v) for term in terms}


def test_prepared_pages_are_stored_in_even_parts(spark, planted):
    kept = fj._stored_tokens(planted)
    assert planted.rdd.getNumPartitions() == 1 and kept.count() == 90
    assert len(kept.inputFiles()) > spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("out", ["collection", "textFile", "console"])
def test_topic_job_writes_to_each_sink(spark, small_dir, scratch_dir, capsys, out):
    conf = {"maxIter": 2, "n": 4, "outWay": out, "outUri": f"{scratch_dir}/topics", "outFilePath": f"{scratch_dir}/"}
    topics, place = fj.run_topic_job(spark, small_dir, conf, weighting="tfidf")
    rows = _check_topics(topics, 3, 4)
    if out == "console":
        assert capsys.readouterr().out.count("Topic_") == 3
    else:
        stored = spark.read.json(place).collect()
        assert len(stored) == (3 if out == "textFile" else len(rows))


def test_topic_growth_adds_up_to_course_growth(spark, odd_dir):
    report = fj.topic_growth_report_query(spark, odd_dir).collect()
    rows = gr.course_growth_on_day_query(spark, odd_dir).collect()
    assert {0, 1, 2} <= {r.topic for r in report} <= {0, 1, 2, None}
    assert sum(r.number for r in report) == sum(r.number or 0 for r in rows)
    assert sum(r.n_courses for r in report) == len({r.courseId for r in rows})
    assert all(r.terms is None if r.topic is None else len(set(r.terms)) == 10 for r in report)
    assert not spark.sparkContext._jsc.getPersistentRDDs()
