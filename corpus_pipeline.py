"""From raw documents to training sequences: quality rules, line and document deduplication, packing.

Each stage takes ``(spark, docs, sf_dir)``, works on all its predecessor kept, and returns a DataFrame;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mooclens.llm import line_spread, packing, quality_ledger, queries, signature_trees
from mooclens.sources.tables import read_table
from mooclens.storage import job_dir


def keyed_rows(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row, the same on every read, and the key's name.

    Rows of Parquet files are known by their file and their place in it. Others are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"])
    except AnalysisException:
        path = job_dir(spark, "keyed-rows")
        docs.write.parquet(path)
        docs = spark.read.schema(docs.schema).parquet(path)
        place = docs.metadataColumn("_metadata")
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row"))), name


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose text passes the prose policy, each judged by itself, whatever its id; the ledger reads each text once."""
    rows, key = keyed_rows(spark, docs)
    ledger = quality_ledger.stored_ledger(rows, job_dir(spark, "quality-ledger"), id_col=key)
    return rows.join(ledger.where(quality_ledger.passes("prose")), key, "left_semi").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stand on many sites; ``n_chars`` follows the text."""
    cleaned = line_spread.remove_spread_lines(docs, short_words=line_spread.SHORT_WORDS)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or with none if no row of the group has one.

    Exactly repeated rows are copies too. Texts without words are copies of nothing and stay.
    """
    rows, key = keyed_rows(spark, docs)
    groups = signature_trees.similar_documents(rows, words=5, percent=80, id_col=key)
    ids = rows.select(F.col(key).alias("copy"), F.col("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "copy")
    kept = (groups.join(ids, groups["doc_id"] == ids["copy"]).groupBy("component_id").agg(F.min_by("copy", order).alias(key)))
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of every document with its place in training sequences."""
    pieces = packing.token_pieces(docs, queries.tokenizer_file(queries.BYTE_VOCABULARY), end_id=2,
                                  capacity=queries.SEQUENCE_TOKENS)
    return packing.pack(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again, so a stage starts from files."""
    docs, path = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
