"""Clustering vectors around centroids in whole numbers, with dot products that are updated, not computed anew.

The distance of a vector to a centroid follows from their dot product and their own lengths. Every vector keeps
its dot products with all centroids. When a centroid moves, only its components that changed are multiplied and
added. All arithmetic is exact, so the order of rows and the number of tasks change nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mooclens.storage import job_dir

LARGEST = 1 << 26  # of a component, so that distances fit 64 bits


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down; larger ones than ``LARGEST`` end the job."""
    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) <= LARGEST, scaled).otherwise(F.raise_error(F.lit("a vector component is too large")).cast("bigint")).cast("int")
    return F.transform(vector, whole)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def updated_products(products: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Dot products after the centroids moved by ``change``; components that stay cost nothing."""
    products = products.copy()
    for c in np.flatnonzero(change.any(1)):
        moved = np.flatnonzero(change[c])
        products[:, c] += vectors[:, moved].astype(np.int64) @ change[c, moved]
    return products


def _assigned(state: DataFrame, centroids: np.ndarray, before: np.ndarray, keep: bool) -> DataFrame:
    """``id, cluster, distance`` for the nearest centroid of each row, and the state for a further round if ``keep``."""
    change, length = centroids - before, (centroids ** 2).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), centroids.shape[1])
            products = (matrix(batch.column(2), len(centroids)) if batch.num_columns > 2
                        else np.zeros((len(vectors), len(centroids)), np.int64))
            products = updated_products(products, vectors, change)
            distance = (vectors.astype(np.int64) ** 2).sum(1)[:, None] - 2 * products + length
            nearest = distance.argmin(1)  # the smaller number if equal
            columns = [batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance[np.arange(len(nearest)), nearest])]
            columns += [batch.column(1), lists(products)] if keep else []
            yield pa.RecordBatch.from_arrays(columns, names=names)

    columns = ["id bigint", "cluster int", "distance bigint", *(["vector array<int>", "products array<bigint>"] if keep else [])]
    names = [c.split()[0] for c in columns]
    return state.mapInArrow(run, ", ".join(columns))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every vector of ``width`` finite components.

    Components count as whole numbers of ``1 / scale``. The first centroids are the ``k`` vectors, or all if fewer,
    whose ids have the smallest SHA-256 with ``seed``. Each round assigns every vector to its nearest centroid by
    squared distance, ties to the smaller number, and moves each centroid to the mean of its vectors, rounded down;
    one without vectors stays. Then all are assigned once more. The inertia columns sum the distances of a cluster
    and of all; the digest is that of the centroid's components.

    Other vectors (null, of another width, with a null or non-finite component) are left out. A null id is hashed
    as an empty one. Repeated rows count as often as they stand, and equal ids may start equal centroids. An empty
    table gives an empty result.
    """
    spark, path = vectors.sparkSession, job_dir(vectors.sparkSession, "centroid-clusters")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{path}/{name}")

    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    state = (vectors.where((F.size(vector_col) == width) & finite)
                    .select(F.col(id_col).cast("bigint").alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [r["vector"] for r in state.orderBy(order, "vector").limit(k).collect()]
    centroids = np.array(first, np.int64).reshape(len(first), width)
    before = np.zeros_like(centroids)
    for number in range(rounds if first else 0):
        state = stored(_assigned(state, centroids, before, keep=True), f"round-{number}")
        sums = state.groupBy("cluster").agg(F.count(F.lit(1)), *(F.sum(F.col("vector")[d]) for d in range(width)))
        before, centroids = centroids, centroids.copy()
        for cluster, count, *total in sums.collect():  # at most k rows
            centroids[cluster] = [t // count for t in total]
        state = state.select("id", "vector", "products")
    final = stored(_assigned(state, centroids, before, keep=False), "assigned")

    inertia = {r["cluster"]: r["own"] for r in final.groupBy("cluster").agg(F.sum("distance").alias("own")).collect()}
    summary = [(c, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
               for c, own in inertia.items()]
    clusters = spark.createDataFrame(summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return final.join(F.broadcast(clusters), "cluster").select(  # at most k rows
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
