"""The corpus operators applied to whole tables of a folder, each as a function of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mooclens.llm import (
    bpe,
    centroid_clusters,
    license_digests,
    line_spread,
    packing,
    quality_ledger,
    signature_trees,
    token_alignment,
    token_counts,
    token_files,
    url_rules,
    vantage_trees,
)
from mooclens.sources.tables import read_table
from mooclens.storage import job_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def n_ids(ids: str = "ids"):
    return F.octet_length(ids).cast("bigint") / F.lit(4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of all documents with the verdicts of the base and the prose policy."""
    ledger = quality_ledger.build_ledger(read_table(spark, folder, "documents", ["doc_id", "text"]))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_ledger.passes("base")).alias("base_failed"),
                         quality_ledger.passes("prose").alias("kept"),
                         "failed_rules", "n_lines", "n_capitals", "n_exclamations")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that documents consist of or state on a line or in a block of their own."""
    digests = license_digests.license_digests(license_digests.known_licenses(spark))
    # the library's own list of licences has a fixed size of a few hundred rows
    return license_digests.scan_licenses(read_table(spark, folder, "documents", ["doc_id", "text"]), F.broadcast(digests))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that stand on many sites."""
    return line_spread.remove_spread_lines(read_table(spark, folder, "documents"), short_words=line_spread.SHORT_WORDS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return signature_trees.similar_documents(read_table(spark, folder, "documents", ["doc_id", "text"]), words=3, percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by exact search."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return vantage_trees.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5, relax=1.0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded and decoded again: its number of tokens and the digests of its ids and decoded text."""
    tokenizer = tokenizer_file(WORD_VOCABULARY)
    encoded = bpe.encode_texts(read_table(spark, folder, "documents", ["doc_id", "text"]), tokenizer)
    return bpe.decode_ids(encoded, tokenizer).select(
        "doc_id", n_ids().cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, size and checksum of each one's ids."""
    path = job_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents", ["doc_id", "text"]), path,
                                  tokenizer_file(WORD_VOCABULARY), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", n_ids().cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents", ["doc_id", "text"]),
                                  tokenizer_file(BYTE_VOCABULARY), end_id=2, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                        SEQUENCE_TOKENS)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's tokens every one of its lines holds."""
    return token_counts.count_section_tokens(read_table(spark, folder, "documents", ["doc_id", "text"]),
                                             tokenizer_file(BYTE_VOCABULARY))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of a byte-level and a sentencepiece vocabulary match in every document."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    return token_alignment.align_tokenizers(docs, tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_VOCABULARY))[0]


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every 64-component vector after three rounds with 16 centroids."""
    return centroid_clusters.cluster_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding"]), k=16, rounds=3)


# Which parts of the web to read pages from: host, start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of ``URL_RULES`` on every page's address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages", ["page_id", "url"]), rules)
