"""Finding known licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and a few spellings. Those
are normalised away, and the digest of an entire text, block or line is joined to the digests of known ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mooclens.llm.license_texts import LICENSES

# Spellings that do not change a licence, after lower-casing and removal of punctuation.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense",
    "organisation": "organization", "authorised": "authorized", "acknowledgement": "acknowledgment",
    "favour": "favor", "non commercial": "noncommercial", "copyright owner": "copyright holder",
}
# "(c) You must" and "(c) under" are items of licence texts.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\s*(?:\(c\)|©|[\d<\[{])|\(c\)(?!\s+(?:you|under)\b)|©|all rights reserved)[^\n]*$")


def canonical(text: Column) -> Column:
    """Lower case, single spaces, one spelling, no punctuation or copyright lines; line breaks stay."""
    def has(*words: str) -> Column:  # a plain search spares most texts the replacements
        return reduce(Column.__or__, (F.contains(lower, F.lit(w)) for w in words))

    lower = F.lower(text)
    owned = F.when(has("copyright", "(c)", "©", "all rights"), F.regexp_replace(lower, COPYRIGHT_LINE, "")).otherwise(lower)
    plain = F.regexp_replace(owned, r"[^\p{L}\p{N}\n]+", " ")
    respelt = reduce(lambda t, pair: F.regexp_replace(t, rf"\b{pair[0]}\b", pair[1]), SPELLINGS.items(), plain)
    return F.when(has(*{words.split()[-1] for words in SPELLINGS}), respelt).otherwise(plain)


def canonical_lines(text: Column) -> Column:
    return F.transform(F.split(canonical(text), "\n"), lambda line: F.btrim(line))


def one_line(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def digest(line: Column) -> Column:
    """The digest of canonical text on one line; null if nothing is left of it."""
    return F.when(line != "", F.sha2(line, 256))


def license_digests(known: DataFrame) -> DataFrame:
    """``license_id, digest`` of a table ``license_id, text``; equal texts under several ids stay apart."""
    return (known.select("license_id", one_line(canonical_lines(F.col("text"))).alias("line"))
                 .select("license_id", digest(F.col("line")).alias("digest"))
                 .where(F.col("digest").isNotNull()).distinct())


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id, text`` of the licences and notices that the library knows."""
    return spark.createDataFrame([(i, t) for i, texts in LICENSES.items() for t in texts], "license_id string, text string")


def scan_licenses(docs: DataFrame, digests: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, part, license_id``: the licences that a text is, or holds as a block or line of its own.

    ``part`` is ``text``, ``block`` (between blank lines) or ``line``, each compared as a whole; a licence counts
    once for each part and row. Texts without a known licence, null and empty ones give no row.
    """
    cut = docs.select(F.col(id_col), canonical_lines(F.col(text_col)).alias("_lines"))
    blocks = F.transform(F.split(F.array_join("_lines", "\n"), r"\n\n+"), lambda b: F.replace(b, F.lit("\n"), F.lit(" ")))
    parts = F.array(F.struct(F.lit("text").alias("part"), F.array(one_line(F.col("_lines"))).alias("texts")),
                    F.struct(F.lit("block").alias("part"), blocks.alias("texts")),
                    F.struct(F.lit("line").alias("part"), F.col("_lines").alias("texts")))
    each = cut.select(id_col, F.inline(parts))
    hashed = each.select(id_col, "part", F.explode(F.array_distinct(F.transform("texts", digest))).alias("digest"))
    return hashed.where(F.col("digest").isNotNull()).join(digests, "digest").select(id_col, "part", "license_id")
