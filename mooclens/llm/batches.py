"""Running a function over the texts of a table in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROWS = 256


def map_texts(df: DataFrame, id_col: str, value_col: str, columns: str,
              make: Callable[[list], list[pa.Array]]) -> DataFrame:
    """``id_col`` and the new ``columns`` (DDL) that ``make`` returns for a list of values, one row per row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                new = make(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *new], names=names)

    id_type = df.schema[id_col].dataType.simpleString()
    names = [id_col, *(c.split()[0] for c in columns.split(","))]
    return df.select(id_col, value_col).mapInArrow(run, f"`{id_col}` {id_type}, {columns}")
