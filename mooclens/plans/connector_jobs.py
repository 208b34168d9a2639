"""Collection scans over the page and snapshot tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mooclens.sources import collections as coll
from mooclens.sources.tables import table_path

# The page declaration of the topic jobs: a name-to-type map.
PAGE_DECLARATION = {"html": "str", "title": "str"}

DECLARED_SCHEMA_PAGE_SCAN_SQL = "SELECT html, title FROM course_pages"


def declared_schema_page_scan_query(spark: SparkSession, base: str) -> DataFrame:
    """The crawled pages with the declared fields html and title only."""
    return coll.load_collection(spark, table_path(base, "course_pages"), "parquet", PAGE_DECLARATION)


SNAPSHOT_COLLECTION_LOAD_SQL = "SELECT * FROM course_snapshots"


def snapshot_collection_load_query(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot collection with the schema its source declares."""
    return coll.load_collection(spark, table_path(base, "course_snapshots"), "parquet", None)
