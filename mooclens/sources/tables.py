"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """Read ``{base}/{name}.parquet``; selecting ``columns`` lets the scan read only those."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df
