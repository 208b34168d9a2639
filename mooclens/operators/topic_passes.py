"""Topics of documents by expectation maximization, in passes over stored term vectors.

In each pass, every task finds its documents' best topic shares for the present topics and sums how often each
topic is expected to use each term. These sums, one row for each used term, are the next topics. Nothing is kept
for single documents or terms of documents between passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARE_STEPS = 5
BATCH_DOCUMENTS = 200  # whose terms stay in a processor's cache


def topic_shares(terms: np.ndarray, counts: np.ndarray, first: np.ndarray, topics: np.ndarray,
                 prior: float) -> tuple[np.ndarray, np.ndarray]:
    """The shares of all topics in each document, and how the count of each of its terms falls to them.

    Document i has the terms from place ``first[i]`` on, at least one. Results have a row for each topic.
    """
    likely, sizes = topics[:, terms], np.diff(np.append(first, len(terms)))
    shares = np.full((len(topics), len(first)), 1 / len(topics))
    for _ in range(SHARE_STEPS):
        expected = likely * np.repeat(shares, sizes, axis=1)
        expected *= counts / expected.sum(0)
        shares = np.add.reduceat(expected, first, axis=1) + prior
        shares /= shares.sum(0)
    return shares, expected


def batches_of_terms(terms: pa.Array, counts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """``terms, counts, first, rows`` of some documents at a time, without those that have no terms."""
    for at in range(0, len(terms), BATCH_DOCUMENTS):
        some, sizes = terms.slice(at, BATCH_DOCUMENTS), terms.slice(at, BATCH_DOCUMENTS).value_lengths().to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(sizes > 0)
        if len(rows):
            first = np.append(0, np.cumsum(sizes[rows])[:-1]).astype(np.int64)
            yield some.flatten().to_numpy(), counts.slice(at, BATCH_DOCUMENTS).flatten().to_numpy(), first, rows + at


class TopicModel:
    """Expected counts of each topic's terms, with the part of the interface of Spark's models that jobs use."""

    def __init__(self, spark: SparkSession, counts: np.ndarray, topic_prior: float, document_prior: float):
        self.spark, self.counts, self.topic_prior, self.document_prior = spark, counts, topic_prior, document_prior

    def vocabSize(self) -> int:
        return self.counts.shape[1]

    def topics(self) -> np.ndarray:
        """Each topic's probability of each term."""
        smooth = self.counts + self.topic_prior
        return (smooth / smooth.sum(1, keepdims=True)).astype(np.float32)

    def describeTopics(self, n: int = 10) -> DataFrame:
        """``topic, termIndices, termWeights``: each topic's ``n`` heaviest terms."""
        weights = self.counts / self.counts.sum(1, keepdims=True)
        best = np.argsort(-weights, axis=1, kind="stable")[:, :n]
        return self.spark.createDataFrame([(t, i.tolist(), weights[t, i].tolist()) for t, i in enumerate(best)],
                                          "topic int, termIndices array<int>, termWeights array<double>")

    def transform(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with each document's shares of the topics; without terms, it has all alike."""
        shared, k, prior = self.spark.sparkContext.broadcast(self.topics()), len(self.counts), self.document_prior

        @F.arrow_udf("array<double>")
        def shares(terms: pa.Array, counts: pa.Array) -> pa.Array:
            found = np.full((len(terms), k), 1 / k)
            for term, count, first, rows in batches_of_terms(terms, counts):
                found[rows] = topic_shares(term, count, first, shared.value, prior)[0].T
            return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * k, found.ravel())

        features = F.unwrap_udt("features")
        return vectors.withColumn("topicDistribution", array_to_vector(shares(features["indices"], features["values"])))

    def save(self, path: str) -> None:
        table = pa.table({"term": np.arange(self.vocabSize()), **{f"topic_{t}": c for t, c in enumerate(self.counts)}})
        priors = [(self.topic_prior, self.document_prior)]
        self.spark.createDataFrame(table).write.parquet(f"{path}/counts")
        self.spark.createDataFrame(priors, "topic_prior double, document_prior double").write.parquet(f"{path}/priors")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TopicModel:
        table = spark.read.parquet(f"{path}/counts").toArrow().sort_by("term")
        counts = np.stack([table[f"topic_{t}"].to_numpy() for t in range(table.num_columns - 1)])
        return TopicModel(spark, counts, *spark.read.parquet(f"{path}/priors").first())


def fit(vectors: DataFrame, k: int, max_iter: int, seed: int | None = 0, document_concentration: float | None = None,
        topic_concentration: float = 1.1) -> TopicModel:
    """A model of ``k`` topics after ``max_iter`` passes over stored sparse ``vectors(features)``.

    Concentrations are those of Dirichlet priors, above 1, with the defaults of Spark's own fit. Only the topics
    reach the driver: at most ``k`` numbers for each feature and pass, however many documents there are.
    """
    spark, document_concentration = vectors.sparkSession, document_concentration or 50 / k + 1
    if min(document_concentration, topic_concentration) <= 1:
        raise ValueError("concentrations must be above 1")
    features = F.unwrap_udt("features")
    size = vectors.select(features["size"]).first()
    if not size:
        raise ValueError("no documents with terms to fit topics to")
    # few tasks with many documents each, as each sends a row for every term it meets
    documents = (vectors.select(features["indices"].alias("terms"), features["values"].alias("counts"))
                        .coalesce(spark.sparkContext.defaultParallelism))
    names = [f"topic_{t}" for t in range(k)]
    start = np.random.default_rng(seed).exponential(size=(k, size[0]))
    model = TopicModel(spark, start, topic_concentration - 1, document_concentration - 1)
    for _ in range(max_iter):
        shared, prior = spark.sparkContext.broadcast(model.topics()), model.document_prior

        def expected_counts(batches: Iterator[pa.RecordBatch], shared=shared, prior=prior) -> Iterator[pa.RecordBatch]:
            topics = shared.value
            sums = np.zeros(topics.shape)
            for batch in batches:
                for terms, counts, first, _ in batches_of_terms(*batch.columns):
                    for own, x in zip(sums, topic_shares(terms, counts, first, topics, prior)[1]):
                        np.add.at(own, terms, x)
            used = np.flatnonzero(sums.any(0))
            for at in range(0, len(used), 1 << 16):
                some = used[at:at + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *map(pa.array, sums[:, some])], names=["term", *names])

        found = (documents.mapInArrow(expected_counts, f"term int, {', '.join(f'{n} double' for n in names)}")
                          .groupBy("term").agg(*(F.sum(n).cast("float").alias(n) for n in names)).toArrow())
        shared.destroy()
        model.counts = np.zeros(start.shape)
        model.counts[:, found["term"].to_numpy()] = [found[n].to_numpy() for n in names]
    return model
