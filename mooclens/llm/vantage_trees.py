"""Nearest neighbours by cosine with one vantage-point tree per shard of the vectors.

On unit vectors the largest cosine is the smallest Euclidean distance, for which the triangle inequality
holds. A tree splits its vectors by their distance to a vantage point and keeps each half's range of
distances; a half is skipped if its lower bound times ``relax`` exceeds the distance of the worst neighbour
held. With ``relax`` 1 the search is exact; larger factors skip more and may miss neighbours.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 10
LEAF = 256
ROUNDING = 1e-9


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


class VantageTree:
    """Distinct vectors in the order of the tree's leaves, each with the ascending ids that have it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], np.ascontiguousarray(vectors[by_id]) + 0.0
        rows = vectors.view([("", f"V{vectors.shape[1] * vectors.itemsize}")]).ravel()
        _, first, group = np.unique(rows, return_index=True, return_inverse=True)
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group))
        self.nodes: list[tuple] = []
        self.leaves: list[np.ndarray] = []
        points = unit(vectors[first].astype(np.float64))
        self._split(points, np.arange(len(points)))
        place = np.concatenate(self.leaves)
        self.points = points[place]
        self.ids = [ids[order[a:b]] for a, b in zip(np.append(0, ends[:-1])[place], ends[place])]
        del self.leaves

    def _split(self, points: np.ndarray, own: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append(())
        if len(own) <= LEAF:
            begin = sum(map(len, self.leaves))
            self.leaves.append(own)
            self.nodes[number] = (begin, begin + len(own))
            return number
        vantage = points[own[np.argmin(points[own] @ points[own[0]])]]  # far from the first point
        distance = np.linalg.norm(points[own] - vantage, axis=1)
        order = np.argsort(distance, kind="stable")
        halves = []
        for half in np.array_split(order, 2):
            child = self._split(points, own[half])
            halves.append((child, distance[half[0]], distance[half[-1]]))
        self.nodes[number] = (vantage, *halves)
        return number

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, relax: float) -> Iterator[tuple[int, int, float]]:
        """``query id, id, cosine`` of up to ``k`` neighbours of each query, its own id left out."""
        queries = unit(queries)
        best = np.full((len(queries), k + 1), -np.inf)  # one more, as the query itself may be among them
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def visit(number: int, active: np.ndarray, only_near: bool) -> None:
            node = self.nodes[number]
            if len(node) == 2:
                cosine = queries[active] @ self.points[node[0]:node[1]].T
                if only_near:
                    held = np.concatenate([best[active], cosine], axis=1)
                    best[active] = -np.sort(-held, axis=1)[:, :k + 1]
                    return
                held = np.partition(np.concatenate([first_best[active], cosine], axis=1), -(k + 1), axis=1)[:, -(k + 1):]
                best[active] = np.maximum(best[active], np.sort(held, axis=1)[:, ::-1])
                q, p = np.nonzero(cosine >= best[active, -1][:, None] - ROUNDING)
                found.append((active[q], p + node[0], cosine[q, p]))
                return
            vantage, *halves = node
            distance = np.linalg.norm(queries[active] - vantage, axis=1)
            if only_near:
                near = distance <= (halves[0][2] + halves[1][1]) / 2
                for (child, _, _), side in zip(halves, (near, ~near)):
                    if side.any():
                        visit(child, active[side], True)
                return
            for child, low, high in halves:
                bound = np.maximum(low - distance, distance - high)
                worst = np.sqrt(np.maximum(0, 2 - 2 * best[active, -1]))
                inside = active[~(bound * relax > worst + ROUNDING)]
                if len(inside):
                    visit(child, inside, False)

        everyone = np.arange(len(queries))
        visit(0, everyone, True)
        first_best = np.full_like(best, -np.inf)
        visit(0, everyone, False)
        q, p, cosine = (np.concatenate(x) for x in zip(*found))
        keep = cosine >= best[q, -1] - ROUNDING
        q, p = q[keep], p[keep]
        exact = np.einsum("ij,ij->i", queries[q], self.points[p])
        rows = [(int(a), float(s), int(i)) for a, b, s in zip(q, p, exact)
                for i in [i for i in self.ids[b][:k + 1] if i != query_ids[a]][:k]]
        rows.sort(key=lambda r: (r[0], -r[1], r[2]))
        last, rank = None, 0
        for a, s, i in rows:
            rank = rank + 1 if a == last else 1
            last = a
            if rank <= k:
                yield int(query_ids[a]), i, s


def _query_blocks(rows: DataFrame) -> DataFrame:
    """Rows ``id, vector`` as rows ``block`` of up to ``BLOCK_QUERIES`` vectors of equal width."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def out(width: int) -> pa.RecordBatch:
            ids, vectors = zip(*held.pop(width))
            data = pickle.dumps((np.array(ids, np.int64), np.array(vectors)), protocol=5)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["block"])

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False)):
                own = held.setdefault(len(v), [])
                own.append((i, v))
                if len(own) == BLOCK_QUERIES:
                    yield out(len(v))
        for width in list(held):
            yield out(width)

    return rows.mapInArrow(run, "block binary")


def _search_shards(rows: Iterator[tuple], k: int, relax: float) -> Iterator[list[tuple[int, int, float]]]:
    """What each query block finds in its shard; rows ``shard, block, id, vector`` hold a shard's vectors before its blocks."""
    held: dict[int, list] = {}
    trees: dict[int, VantageTree] = {}
    current = None
    for shard, block, i, vector in rows:
        if shard != current:
            current, held, trees = shard, {}, {}
        if block is None:
            held.setdefault(len(vector), []).append((i, vector))
            continue
        ids, queries = pickle.loads(block)
        width = queries.shape[1]
        if width in held:
            own, vectors = zip(*held.pop(width))
            trees[width] = VantageTree(np.array(own, np.int64), np.array(vectors))
        if width in trees:
            yield list(trees[width].search(queries.astype(np.float64), ids, k, relax))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the largest cosine to each query.

    A query's own id is no neighbour; equal scores go by the smaller id. Vectors without a direction (null,
    zero, or with null or non-finite components) and rows with a null id take no part, and vectors meet only those of
    equal width.
    Every vector moves once, to its shard, whose tree then reads the blocks of queries one by one; a shard returns
    ``k`` rows for each query. ``vectors`` are counted first, which sets the number of shards.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where(
            F.col("id").isNotNull() & usable("vector"))

    shards = vectors.count() // SHARD_VECTORS + 1
    own = rows(vectors).select(F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).alias("shard"), F.lit(None).cast("binary").alias("block"),
                               "id", "vector")
    blocks = _query_blocks(rows(queries)).select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"), "block")
    dealt = own.unionByName(blocks, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", F.col("block").isNotNull())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(batch.column(0).to_pylist(), (b.as_py() for b in batch.column(1)),
                                                        batch.column(2).to_pylist(), batch.column(3).to_numpy(zero_copy_only=False)))
        for found in _search_shards(each, k, relax):
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in found], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                names=["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
