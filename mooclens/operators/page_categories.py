"""The category of a crawled page, learned from the text of pages whose course has one."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mooclens.storage import stored

FOLDS = 5
# A model holds a weight for each category and feature: 256 KB a category.
NUM_FEATURES = 1 << 15


def course_categories(snapshots: DataFrame) -> DataFrame:
    """``course_id, category``: the tag that most snapshots of a course carry, the first in order if several do.

    Spaces around a tag don't count; courses without any tag, and snapshots without a course id (0), are left out.
    """
    tags = (snapshots.where((F.col("id") != 0) & F.col("mainTag").isNotNull())
                     .groupBy("id", F.trim("mainTag").alias("tag")).agg(F.count("*").alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("order"), "tag"))
    return tags.groupBy(F.col("id").alias("course_id")).agg(best["tag"].alias("category"))


def text_features(text: Column) -> Column:
    """Every two neighbouring Chinese characters and every word of other letters, in lower case; markup is left out."""
    plain = F.lower(F.regexp_replace(text, r"<[^>]*>|&\w+;|https?://[!-~]+", " "))
    pairs = F.regexp_extract_all(plain, F.lit(r"(?=(\p{IsHan}{2}))"), 1)
    return F.concat(pairs, F.regexp_extract_all(plain, F.lit(r"[\p{L}&&[^\p{IsHan}]]{2,}"), 0))


def predict_categories(pages: DataFrame, categories: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``_id, known_category, predicted_category`` for every page, from its title and ``html``.

    A page whose course has a category is judged by a model that saw no page of that course: courses are dealt into
    ``folds`` parts, and each part is judged by what the others teach.  All other pages are judged by what all teach.
    One course has a part of its own, so that two courses are enough to learn from each other.  A page without text gets
    the most frequent category; without any page to learn from the prediction is null.

    The text is read once, into hashed term counts; each model is one aggregation of these by category.
    """
    known = pages.join(categories, "course_id", "left")
    text = F.concat_ws(" ", "title", "html")
    terms = known.select("_id", "course_id", F.col("category").alias("known_category"), text_features(text).alias("terms"))
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES).transform(terms).drop("terms")
    hashed = stored(hashed, "page-features")
    taught = hashed.where(F.col("known_category").isNotNull())
    single = taught.agg(F.min("course_id")).first()[0]
    part = F.when(F.col("course_id") == F.lit(single), 0).otherwise(1 + F.pmod(F.xxhash64("course_id"), F.lit(folds - 1)))
    part = F.when(F.col("known_category").isNotNull(), part).otherwise(folds)
    judged = [judge(taught.where(part != k), hashed.where(part == k)) for k in range(folds + 1)]
    result = judged[0]
    for more in judged[1:]:
        result = result.unionByName(more)
    return result


def judge(taught: DataFrame, pages: DataFrame) -> DataFrame:
    """The categories of ``pages`` by a naive Bayes model of ``taught``; null if that is empty."""
    if taught.isEmpty():
        return pages.select("_id", "known_category", F.lit(None).cast("string").alias("predicted_category"))
    labels = StringIndexer(inputCol="known_category", outputCol="label").fit(taught)
    model = NaiveBayes(modelType="multinomial").fit(labels.transform(taught))
    names = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels.labels)
    return names.transform(model.transform(pages)).select("_id", "known_category", "predicted_category")
