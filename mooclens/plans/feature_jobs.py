"""Term-feature and topic jobs over a folder holding ``course_pages`` (and the word tables).

Pages are prepared in English mode with default parameters unless a job
says otherwise.  Topic outputs depend on the fit and are checked by their
invariants (k topics, n distinct ranked words, weights in [0, 1] and not
increasing) rather than by fixed values.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mooclens.functions.dates import format_day
from mooclens.operators import features as ft
from mooclens.operators import growth
from mooclens.operators import sketches
from mooclens.operators import tokens as tk
from mooclens.operators import topics as tp
from mooclens.plans.growth_reports import FIELD, RUN_DATE, snapshots_table
from mooclens.plans.text_jobs import PREPARED_TOKENS_EN_SQL, dictionary, zh_stop_words
from mooclens.sources import collections as coll
from mooclens.sources.tables import read_table, table_path
from mooclens.storage import job_dir, stored

# Topic job settings: the configurable job and the default (preset) job.
TOPIC_JOB_DEFAULTS = {"k": 3, "maxIter": 20, "n": 10, "optimizer": "em", "enableZH": False,
                      "stopWords": "", "allowNumber": False, "limitCount": 2, "vectorizer": "hash",
                      "seed": 0, "outWay": "console", "outFilePath": None, "outUri": None}
DEFAULT_REPORT_PRESET = {"k": 3, "maxIter": 10, "n": 20}
TOP_TERMS_PER_PAGE = 10
# Declared schema of the page scan of the topic jobs.
PAGE_DECLARATION = {"html": "str", "title": "str"}


def _prepared_en(spark: SparkSession, base: str) -> DataFrame:
    pages = spark.read.parquet(table_path(base, "course_pages")).select("_id", "html")
    return tk.prepare_en(pages)


def _stored_tokens(tokens: DataFrame) -> DataFrame:
    """Prepared pages, stored in equal parts, so that every core has as much to do in each pass over them."""
    return stored(tokens.repartition(4 * tokens.sparkSession.sparkContext.defaultParallelism, "_id"), "topic-tokens")


# -- term features -----------------------------------------------------------

def hashed_term_frequency_query(spark: SparkSession, base: str) -> DataFrame:
    """Raw term counts per page with each term's hashed bucket."""
    return ft.hashed_term_frequency(_prepared_en(spark, base))


def term_dictionary_query(spark: SparkSession, base: str) -> DataFrame:
    """The corpus vocabulary with index, corpus count and document count."""
    return ft.term_dictionary(_prepared_en(spark, base))


_TERM_FREQUENCY_SQL = f"""
p AS ({PREPARED_TOKENS_EN_SQL}),
e AS (SELECT _id, unnest(tokens) AS term FROM p),
tf AS (SELECT _id, term, count(*) AS tf FROM e GROUP BY 1, 2)"""

TFIDF_WEIGHTS_SQL = f"""
WITH {_TERM_FREQUENCY_SQL},
d AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM course_pages)
SELECT _id, term, tf, tf * ln((n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN d USING (term), n
"""

TOP_TFIDF_TERMS_PER_PAGE_SQL = f"""
WITH w AS ({TFIDF_WEIGHTS_SQL}),
r AS (SELECT _id, CAST(row_number() OVER (PARTITION BY _id ORDER BY weight DESC, term ASC) AS INTEGER) AS rank,
             term, weight FROM w)
SELECT * FROM r WHERE rank <= {TOP_TERMS_PER_PAGE}
"""

TERM_DICTIONARY_SQL = f"""
WITH {_TERM_FREQUENCY_SQL},
s AS (SELECT term, sum(tf)::BIGINT AS corpus_count, count(*) AS doc_count FROM tf GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY corpus_count DESC, term ASC) - 1 AS INTEGER) AS term_index,
       term, corpus_count, doc_count
FROM s ORDER BY corpus_count DESC, term ASC LIMIT {ft.DEFAULT_VOCAB_SIZE}
"""


def tfidf_weights_query(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF weight of every term in every page."""
    pages = spark.read.parquet(table_path(base, "course_pages"))
    return ft.tfidf_weights(tk.prepare_en(pages.select("_id", "html")), ft.document_count(pages))


def top_tfidf_terms_per_page_query(spark: SparkSession, base: str) -> DataFrame:
    """The ten heaviest TF-IDF terms of every page."""
    return ft.top_terms_per_page(tfidf_weights_query(spark, base), TOP_TERMS_PER_PAGE)


def hash_bucket_labels_query(spark: SparkSession, base: str) -> DataFrame:
    """Each used hash bucket labelled with its most frequent term."""
    return ft.bucket_labels(_prepared_en(spark, base))


def approx_distinct_terms_query(spark: SparkSession, base: str) -> DataFrame:
    """Estimated vocabulary size after preparation."""
    terms = ft.explode_terms(_prepared_en(spark, base), [])
    return sketches.approx_distinct(terms, "term")


def approx_frequent_terms_query(spark: SparkSession, base: str) -> DataFrame:
    """Terms holding at least 0.1% of all tokens."""
    terms = ft.explode_terms(_prepared_en(spark, base), [])
    return sketches.frequent_items(terms, "term", support=0.001)


# -- topic jobs ----------------------------------------------------------------

def prepare_pages(spark: SparkSession, pages: DataFrame, base: str, conf: dict) -> DataFrame:
    if conf["enableZH"]:
        return tk.prepare_zh(pages, dictionary(spark, base), zh_stop_words(spark, base), conf["stopWords"],
                             conf["allowNumber"], conf["limitCount"])
    return tk.prepare_en(pages, conf["stopWords"], conf["allowNumber"], conf["limitCount"])


def run_topic_job(spark: SparkSession, base: str, config: dict | None = None, weighting: str = "tf",
                  job_name: str = "LDA") -> tuple[DataFrame, str | None]:
    """The configurable topic job: scan pages, prepare, vectorize, fit, describe, write.

    ``config`` overrides :data:`TOPIC_JOB_DEFAULTS`.  The topic table
    ``(topic, rank, term, weight)`` is written to the configured sink
    (``outWay``: ``collection`` overwrite at ``outUri``, ``textFile`` of one
    JSON object per topic at ``{outFilePath}{job}_{epoch}.txt``, or ``console``).  Returns the
    table and the written location.  The declared scan carries no document
    id, so each page gets a generated one for counting.
    """
    conf = {**TOPIC_JOB_DEFAULTS, **(config or {})}
    pages = coll.load_collection(spark, table_path(base, "course_pages"), "parquet", PAGE_DECLARATION)
    pages = pages.withColumn("_id", F.monotonically_increasing_id().cast("string"))
    tokens = _stored_tokens(prepare_pages(spark, pages, base, conf))
    fit = tp.fit_topics(spark, tokens, k=conf["k"], max_iter=conf["maxIter"], optimizer=conf["optimizer"],
                        vectorizer=conf["vectorizer"], weighting=weighting, seed=conf["seed"])
    topics = stored(tp.describe_topics(fit, conf["n"]), "topics")
    return topics, write_topics(topics, conf, job_name)


def write_topics(topics: DataFrame, conf: dict, job_name: str) -> str | None:
    """Send the topic table to the configured sink; returns the written location, if any."""
    out = conf.get("outWay", "console")
    if out == "collection":
        coll.overwrite_collection(topics, conf["outUri"])
        return conf["outUri"]
    if out == "textFile":
        path = f"{conf['outFilePath']}{job_name}_{int(time.time())}.txt"
        terms = F.sort_array(F.collect_list(F.struct("rank", "term", "weight"))).alias("terms")
        coll.write_json_lines(topics.groupBy("topic").agg(terms), path)
        return path
    if out == "console":
        for line in tp.report_lines(topics).orderBy("topic", "rank").collect():
            print(line["line"])
        return None
    raise ValueError(f"unknown outWay {out!r}")


def topic_model_term_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """3 topics, 20 EM iterations, top 10 words, from raw term counts (written to a collection)."""
    conf = {"outWay": "collection", "outUri": os.path.join(job_dir(spark, "topic_model_term_counts"), "topics")}
    return run_topic_job(spark, base, conf)[0]


def topic_model_tfidf_query(spark: SparkSession, base: str) -> DataFrame:
    """The topic job on TF-IDF-weighted vectors (written as a JSON-lines text file)."""
    conf = {"outWay": "textFile", "outFilePath": job_dir(spark, "topic_model_tfidf") + os.sep}
    return run_topic_job(spark, base, conf, weighting="tfidf", job_name="IDF_TO_LDA")[0]


def zh_topic_model_query(spark: SparkSession, base: str) -> DataFrame:
    """The topic job in Chinese mode."""
    conf = {"enableZH": True, "outWay": "collection",
            "outUri": os.path.join(job_dir(spark, "zh_topic_model"), "topics")}
    return run_topic_job(spark, base, conf)[0]


def default_topic_report_query(spark: SparkSession, base: str) -> DataFrame:
    """The default job: 3 topics, 10 iterations, 20 words each, as report lines."""
    topics, _ = run_topic_job(spark, base, {**DEFAULT_REPORT_PRESET, "outWay": "console"})
    return tp.report_lines(topics)


def _fit(spark: SparkSession, base: str, optimizer: str = "em", max_iter: int = 20) -> tp.TopicFit:
    return tp.fit_topics(spark, _stored_tokens(_prepared_en(spark, base)), k=3, max_iter=max_iter, optimizer=optimizer)


def lda_fit_query(spark: SparkSession, base: str) -> DataFrame:
    """EM fit with 3 topics; returns the fitted topic matrix summary (top 10 words per topic)."""
    return tp.describe_topics(_fit(spark, base), 10)


def lda_online_fit_query(spark: SparkSession, base: str) -> DataFrame:
    """Online variational fit on mini-batches; top 10 words per topic."""
    return tp.describe_topics(_fit(spark, base, "online", 50), 10)


def top_terms_per_topic_query(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 words of each fitted topic, hashed features named through the bucket labels."""
    tokens = _stored_tokens(_prepared_en(spark, base))
    fit = tp.fit_topics(spark, tokens, k=3, max_iter=20, vectorizer="hash")
    return tp.describe_topics(fit, 10)


def page_topic_mixture_query(spark: SparkSession, base: str) -> DataFrame:
    """Topic distribution of every page with tokens."""
    return tp.topic_mixture(_fit(spark, base))


def page_dominant_topic_query(spark: SparkSession, base: str) -> DataFrame:
    """Most probable topic of every page with tokens."""
    return tp.dominant_topic(_fit(spark, base))


def topic_table_export_query(spark: SparkSession, base: str) -> DataFrame:
    """Fit topics, write them as a JSON-lines text file and read the file back."""
    conf = {"outWay": "textFile", "outFilePath": job_dir(spark, "topic_table_export") + os.sep}
    _, path = run_topic_job(spark, base, conf)
    terms = "array<struct<rank:int,term:string,weight:double>>"
    return spark.read.schema(f"topic int, terms {terms}").json(path).select("topic", F.inline("terms"))


def topic_growth_report_query(spark: SparkSession, base: str) -> DataFrame:
    """Yesterday's course growth by the topic of each course's pages, with a model that one job saves and this one loads."""
    tokens, path = _stored_tokens(_prepared_en(spark, base)), job_dir(spark, "topic-model")
    tp.save_topics(tp.fit_topics(spark, tokens, k=3, max_iter=20), path)
    rows = growth.course_growth_on_day(snapshots_table(spark, base), FIELD, RUN_DATE, 1)
    pages = read_table(spark, base, "course_pages", ["_id", "course_id"])
    report = tp.topic_growth(tp.load_topics(spark, path, tokens), pages, rows)
    return report.withColumn("recordDate", format_day(F.lit(RUN_DATE)))
