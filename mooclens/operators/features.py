"""Term features of prepared pages: counts, hashed buckets, vocabulary and TF-IDF.

Inputs are ``(_id, tokens)`` DataFrames from :mod:`mooclens.operators.tokens`.
Counting explodes the token arrays and aggregates on ``(_id, term)``;
partial aggregation folds a page's repeats inside its partition, so the
shuffle carries one row per distinct page term.  Corpus-wide statistics
(document frequency, corpus count) are aggregates on ``term`` joined back
on ``term``, common terms by broadcast and the others by a shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID = "_id"
# Spark's default bucket count for hashed term frequency (2^20).
DEFAULT_NUM_FEATURES = 1 << 20
# Largest vocabulary kept by the term dictionary.
DEFAULT_VOCAB_SIZE = 1 << 18
# A term on at least one page in so many is common.
COMMON_SHARE = 1000


def explode_terms(tokens: DataFrame, keep=(ID,), tokens_col: str = "tokens") -> DataFrame:
    """One row per token occurrence (``*keep, term``).

    ``explode_outer`` plus a filter on the generated column keeps Catalyst
    from inferring a non-empty-array filter and pushing it, together with the
    whole token expression, below the stages that compute the tokens.
    """
    return (tokens.select(*keep, F.explode_outer(tokens_col).alias("term"))
                  .where(F.col("term").isNotNull()))


def term_frequencies(tokens: DataFrame, id_col: str = ID, tokens_col: str = "tokens") -> DataFrame:
    """``_id, term, tf``: occurrences of each distinct term in each page's list."""
    return (explode_terms(tokens, [id_col], tokens_col)
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def with_bucket(df: DataFrame, term_col: str = "term", num_features: int = DEFAULT_NUM_FEATURES,
                out_col: str = "bucket") -> DataFrame:
    """Add the hashed feature index of ``term_col``.

    The index comes from Spark ML's ``HashingTF`` itself (32-bit MurmurHash3,
    x86 variant, seed 42, over the UTF-8 bytes, non-negative modulo the bucket
    count), applied to a one-term array and read off the sparse vector, so it
    always agrees with the vectors that ``HashingTF`` gives a model.
    """
    hasher = HashingTF(inputCol="_one_term", outputCol="_one_vec", numFeatures=num_features)
    hashed = hasher.transform(df.withColumn("_one_term", F.array(F.col(term_col))))
    index = F.unwrap_udt("_one_vec")["indices"][0]
    return hashed.withColumn(out_col, index.cast("int")).drop("_one_term", "_one_vec")


def hashed_term_frequency(tokens: DataFrame, num_features: int = DEFAULT_NUM_FEATURES,
                          id_col: str = ID) -> DataFrame:
    """``_id, term, tf, bucket`` for every distinct term of every page."""
    return with_bucket(term_frequencies(tokens, id_col), "term", num_features)


def term_statistics(tf: DataFrame, id_col: str = ID) -> DataFrame:
    """``term, corpus_count, doc_count`` from a ``(_id, term, tf)`` table."""
    return tf.groupBy("term").agg(F.sum("tf").alias("corpus_count"), F.count(F.lit(1)).alias("doc_count"))


def term_dictionary(tokens: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE, id_col: str = ID) -> DataFrame:
    """``term_index, term, corpus_count, doc_count`` for the ``vocab_size`` most frequent terms.

    Indices run 0, 1, 2, ... by falling corpus count (ties by term).  How many
    terms have each count tells which count the last kept term has, so rarer
    terms are never sorted, and only the kept ones are numbered in one partition.
    """
    stats = term_statistics(term_frequencies(tokens, id_col), id_col)
    more_frequent = F.sum("terms").over(Window.orderBy(F.col("corpus_count").desc())) - F.col("terms")
    least = (stats.groupBy("corpus_count").agg(F.count(F.lit(1)).alias("terms"))
                  .select("corpus_count", more_frequent.alias("before")).where(F.col("before") < vocab_size)
                  .select(F.min("corpus_count")))
    order = [F.col("corpus_count").desc(), F.col("term").asc()]
    top = stats.where(F.col("corpus_count") >= least.scalar()).orderBy(*order).limit(vocab_size)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
                      "term", "corpus_count", "doc_count")


def document_count(pages: DataFrame) -> Column:
    """Number of rows of ``pages`` as a scalar subquery column."""
    return pages.select(F.count(F.lit(1))).scalar()


def tfidf_weights(tokens: DataFrame, n_docs: Column, id_col: str = ID) -> DataFrame:
    """``_id, term, tf, weight`` with ``weight = tf * ln((N + 1) / (df + 1))``, not normalized.

    Terms on at least one page in ``COMMON_SHARE`` are looked up where the pages are, so no task gathers all rows
    of a common term.  There are at most ``COMMON_SHARE`` times as many of them as an average page has terms,
    however many pages there are, which makes them safe to broadcast.
    """
    tf = term_frequencies(tokens, id_col)
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    common = F.col("_df") * COMMON_SHARE >= n_docs
    idf = F.log((n_docs.cast("double") + 1.0) / (F.col("_df").cast("double") + 1.0))
    known = tf.join(F.broadcast(dfreq.where(common)), "term", "left")
    rare = known.where(F.col("_df").isNull()).drop("_df").join(dfreq.where(~common), "term")
    return (known.where(F.col("_df").isNotNull()).unionByName(rare)
                 .select(id_col, "term", "tf", (F.col("tf").cast("double") * idf).alias("weight")))


def top_terms_per_page(weights: DataFrame, k: int = 10, id_col: str = ID) -> DataFrame:
    """``_id, rank, term, weight``: each page's k heaviest terms, ties by term.

    The rank filter is pushed into the window (per-partition group limit),
    and a page's terms are bounded by its own length.
    """
    w = Window.partitionBy(id_col).orderBy(F.col("weight").desc(), F.col("term").asc())
    return (weights.select(id_col, "term", "weight", F.row_number().over(w).alias("rank"))
                   .where(F.col("rank") <= k)
                   .select(id_col, F.col("rank").cast("int").alias("rank"), "term", "weight"))


def bucket_labels(tokens: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, id_col: str = ID) -> DataFrame:
    """``bucket, term, n_terms, total``: each used bucket labelled with its most frequent term.

    Ties go to the smallest term.  A bucket without a term has no row; a
    lookup of such a bucket should show the text ``null``.
    """
    counts = explode_terms(tokens, []).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    hashed = with_bucket(counts, "term", num_features)
    return (hashed.groupBy("bucket")
                  .agg(F.min_by("term", F.struct((-F.col("n")).alias("a"), F.col("term").alias("b"))).alias("term"),
                       F.count(F.lit(1)).cast("int").alias("n_terms"),
                       F.sum("n").alias("total")))


def label_indices(indexed: DataFrame, labels: DataFrame, index_col: str, label_index_col: str,
                  label_col: str = "term") -> DataFrame:
    """Left lookup of feature indices in a label table; a miss reads as the text ``null``."""
    lookup = labels.select(F.col(label_index_col).alias("_idx"), F.col(label_col).alias("_label"))
    return (indexed.join(lookup, indexed[index_col] == lookup["_idx"], "left")
                   .withColumn(label_col, F.coalesce(F.col("_label"), F.lit("null")))
                   .drop("_idx", "_label"))
