"""Exact similarity join of documents by the Jaccard index of their word n-grams, with signature trees.

1. Documents with equal shingle sets form a *class*; only classes are compared.
2. If two sets are similar, few shingles differ. The hash range is cut into more segments than can differ, so
   at least one segment is equal in both. Classes that share a segment meet in a *block*; unrelated texts
   hardly ever do, and no frequent word or passage makes a large block of its own.
3. Each block is a signature tree: a node holds the OR of its documents' token bitmaps and their range of
   sizes. A dual traversal drops node pairs whose largest possible overlap is too small, or that are already
   connected. Bitmaps alone go first. Then blocks that share a document with a possible partner are merged, so that
   each such text is sent to one place, where the remaining pairs are compared exactly.
4. Large blocks are dealt into parts that all contain the block's first class. Only where that leaves a block
   unconnected are its parts compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mooclens.llm.components import components
from mooclens.llm.shingles import mix, shingle_sets
from mooclens.storage import ensure_checkpoint_dir, job_dir

PART_SHINGLES = 1 << 21
FILTER_SHINGLES = 1 << 24  # whose bitmaps take some 8 MB
BITMAP_BYTES = 1 << 24  # of bitmaps compared at a time


def set_hash(shingles: np.ndarray) -> int | None:
    """One number for a shingle set; null for an empty one."""
    if not len(shingles):
        return None
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Lower edges of bands of set sizes; sizes that can be similar lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def segment_keys(shingles: np.ndarray, percent: int, edges: np.ndarray) -> np.ndarray:
    """Keys of which any two sets with a Jaccard index of ``percent`` % or more, but not equal, share one."""
    size = len(shingles)
    band = int(np.searchsorted(edges, size, "right")) - 1
    keys = []
    for group in (band, band - 1):
        if group < 0:
            continue
        small = int(edges[group + 1]) - 1  # the largest smaller partner of this group
        large = small * 100 // percent
        if size > large:
            continue
        differing = (100 - percent) * (small + large) // (100 + percent)
        if not differing:
            continue
        # more than are empty in nearly all sets, since unrelated sets meet by an empty segment
        segments = differing + 5 + differing // 20 + math.isqrt(differing)
        own = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        content, place = np.add.reduceat(mix(shingles), first), own[first]
        if len(first) <= differing:  # then the equal segment may be an empty one
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), place)
            content, place = np.append(content, np.zeros(len(empty), np.uint64)), np.append(place, empty)
        keys.append(mix(content + mix(place + np.uint64(group << 40))))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


class Roots:
    """Which documents of a block are connected so far."""

    def __init__(self, labels: np.ndarray):
        self.root = np.unique(labels, return_inverse=True)[1]

    def connect(self, i: int, j: int) -> None:
        a, b = self.root[i], self.root[j]
        if a != b:
            self.root[self.root == max(a, b)] = min(a, b)


def overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many shingles ``one`` shares with each of the others."""
    every = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, every), len(one) - 1)
    ends = np.cumsum([len(s) for s in others])
    shared = np.append(0, np.cumsum(one[at] == every))
    return shared[ends] - shared[np.append(0, ends[:-1])]


def similar(shared: np.ndarray, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def bitmap(shingles: np.ndarray, n_bits: int | None = None) -> np.ndarray:
    """Which hash places a set takes; by default at least two bits a shingle, always a power of two."""
    n_bits = n_bits or max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    taken = np.zeros(n_bits, bool)
    taken[(mix(shingles) % np.uint64(n_bits)).astype(np.int64)] = True
    return np.packbits(taken, bitorder="little").view(np.uint64)


def may_be_similar(one: tuple, other: tuple, percent: int) -> np.ndarray:
    """Whether nodes ``(bits, low, high, hidden, ..)`` can hold similar sets, by their largest possible overlap."""
    most = np.bitwise_count(one[0] & other[0]).sum(1, dtype=np.int64) + np.minimum(one[3], other[3])
    return similar(np.minimum(most, np.minimum(one[2], other[2])), one[1], other[1], percent)


def close_pairs(bits: np.ndarray, sizes: np.ndarray, root: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that may be similar and have different ``root``, by a dual traversal of their signature tree.

    Few pairs are held at a time, however many there are, and go down to the leaves before the next ones.
    """
    hidden = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)  # shingles that share a bit with another
    levels = [(bits, sizes, sizes, hidden, root)]
    while len(levels[-1][0]) > 1:
        bits, low, high, hidden, root = levels[-1]
        pair = np.arange(0, len(bits), 2)
        same = np.minimum.reduceat(root, pair) == np.maximum.reduceat(root, pair)
        levels.append((np.bitwise_or.reduceat(bits, pair), np.minimum.reduceat(low, pair), np.maximum.reduceat(high, pair),
                       np.maximum.reduceat(hidden, pair), np.where(same & (root[pair] >= 0), root[pair], -1)))

    step = max(1, BITMAP_BYTES // (8 * (16 + bits.shape[1])))  # a pair's places and sizes take memory too
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth, left, right = waiting.pop()
        _, low, high, _, root = levels[depth]
        apart = (root[left] != root[right]) | (root[left] < 0)
        close = (100 * high[left] >= percent * low[right]) & (100 * high[right] >= percent * low[left])
        left, right = left[apart & close], right[apart & close]
        keep = may_be_similar(*(tuple(x[own] for x in levels[depth]) for own in (left, right)), percent)
        left, right = left[keep], right[keep]
        if not depth:
            yield left, right
        elif len(left):
            left, right = (np.concatenate(x) for x in zip(*((2 * left + a, 2 * right + b) for a in (0, 1) for b in (0, 1))))
            inside = (left <= right) & (right < len(levels[depth - 1][0]))
            left, right = left[inside], right[inside]
            waiting += [(depth - 1, left[at:at + step], right[at:at + step]) for at in range(0, len(left), step)]


def have_partners(bitmaps: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a block may be similar to another one, from their bitmaps alone."""
    width = min(map(len, bitmaps))  # a longer bitmap folds to the places of a shorter one
    bits = np.stack([np.bitwise_or.reduce(b.reshape(-1, width)) for b in bitmaps])
    order = np.lexsort((sizes, bits[:, 0]))
    bits, own = bits[order], sizes[order]
    nodes = (bits, own, own, own - np.bitwise_count(bits).sum(1, dtype=np.int64))
    next_to = may_be_similar(tuple(x[:-1] for x in nodes), tuple(x[1:] for x in nodes), percent)
    found = np.append(next_to, False) | np.append(False, next_to)
    for left, right in close_pairs(bits, own, np.where(found, 0, np.arange(1, len(own) + 1)), percent):
        found[left] = found[right] = True
    out = np.empty(len(own), bool)
    out[order] = found
    return out


def connect_block(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Component numbers of a block's sets, given what is connected already (equal ``labels``)."""
    roots, sizes = Roots(labels), np.array([len(s) for s in sets])
    for i in np.flatnonzero(similar(overlaps(sets[0], sets), sizes[0], sizes, percent)):
        roots.connect(0, int(i))
    if len(sets) < 3 or not roots.root.any():
        return roots.root

    order = np.lexsort((sizes, [s[0] for s in sets]))  # near copies mostly share their smallest hash
    n_bits = max(64, 1 << int(2 * sizes.max() - 1).bit_length())
    bits = np.stack([bitmap(sets[i], n_bits) for i in order])
    for left, right in close_pairs(bits, sizes[order], roots.root[order], percent):
        by_left = np.argsort(left, kind="stable")
        left, right = order[left[by_left]], order[right[by_left]]
        edges = np.flatnonzero(np.append(True, left[1:] != left[:-1])).tolist() if len(left) else []
        for a, b in zip(edges, [*edges[1:], len(left)]):
            i = int(left[a])
            others = right[a:b][roots.root[right[a:b]] != roots.root[i]]
            if len(others):
                shared = overlaps(sets[i], [sets[j] for j in others])
                for j in others[similar(shared, sizes[i], sizes[others], percent)]:
                    roots.connect(i, int(j))
    return roots.root


def in_parts(members: DataFrame, shingles: int) -> DataFrame:
    """``members(block, class, size, ..)`` with the number of ``parts`` their block needs, and their own ``part``."""
    parts = members.groupBy("block").agg(F.ceil(F.sum("size") / shingles).cast("int").alias("parts"))
    return members.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int"))


def every_two_parts() -> Column:
    """For a row with ``part`` and ``parts``: numbers of all pairs of its part with another one or itself."""
    return F.explode(F.array_distinct(F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                                                  lambda p: F.least(p, "part") * F.col("parts") + F.greatest(p, "part"))))


def _with_partners(members: DataFrame, percent: int) -> DataFrame:
    """The rows ``block, class`` of ``members(block, part, class, size, bits)`` whose bitmaps allow a similar one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = (None, None), []

        def kept() -> pa.RecordBatch:
            found = []
            if len(rows) > 1:
                mask = have_partners([np.frombuffer(r[2], np.uint64) for r in rows], np.array([r[1] for r in rows]), percent)
                found = [r[0] for r, m in zip(rows, mask) if m]
            return pa.RecordBatch.from_arrays([pa.array([key[0]] * len(found), pa.int64()), pa.array(found, pa.int64())],
                                              names=["block", "class"])

        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if row[:2] != key:
                    yield kept()
                    key, rows = row[:2], []
                rows.append(row[2:])
        yield kept()

    return (members.select("block", "part", "class", "size", "bits").repartition("block", "part")
                   .sortWithinPartitions("block", "part", "class").mapInArrow(run, "block bigint, class bigint"))


def _connect_blocks(members: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links that connect what is similar among ``members(block, part, class, label, text)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def links() -> pa.RecordBatch:
            found = []
            # rows with equal ids may bring other texts along, which belong to other classes
            own = {c: (label, s) for (c, label, _), s in zip(rows, shingle_sets([r[2] for r in rows], words)) if set_hash(s) == c}
            if len(own) > 1:
                labels, sets = zip(*own.values())
                root = connect_block(list(sets), np.array(labels), percent)
                head: dict[int, int] = {}
                found = [(c, h) for c, r in zip(own, root.tolist()) if (h := head.setdefault(r, c)) != c]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if row[:2] != key:
                    yield links()
                    key, rows = row[:2], []
                rows.append(row[2:])
        yield links()

    return (members.select("block", "part", "class", "label", "text").repartition("block", "part")
                   .sortWithinPartitions("block", "part", "class").mapInArrow(run, "a bigint, b bigint"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked if the Jaccard index of their sets of ``words``-word shingles is ``percent`` % or more;
    ``component_id`` is the smallest id that links lead to. Texts without words, and null ones, have an empty
    set and stay alone. Rows with equal ids are kept and belong together like any equal texts. A text that only
    rows with a null id have is compared with no other. Ids can be of any type that has an order.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = shingle_sets(part.column(1).to_pylist(), words)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                                  pa.array([set_hash(s) for s in sets], pa.int64()),
                                                  pa.array([bitmap(s).tobytes() for s in sets], pa.binary())],
                                                 names=["doc_id", "n_shingles", "class", "bits"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, seen = size_bands(percent), set()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                classes, found = [], []
                for s in shingle_sets(batch.slice(at, 256).column(0).to_pylist(), words):
                    own = set_hash(s)
                    if own is not None and own not in seen:  # a copy would only repeat the keys
                        seen.add(own)
                        found.append(segment_keys(s, percent, edges))
                        classes.append(np.full(len(found[-1]), own))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (found, classes)],
                                                     names=["key", "class"])

    path = job_dir(spark, "document-classes")
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, class bigint, bits binary"
    docs.mapInArrow(sizes, columns).write.parquet(path)
    signed = spark.read.schema(columns).parquet(path)
    ids = signed.drop("bits")
    classes = (ids.where(F.col("class").isNotNull()).groupBy("class")
                  .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size")))

    together = Window.partitionBy("key")
    blocks = (docs.select("text").mapInArrow(keys, "key bigint, class bigint")
                  .select("class", F.min("class").over(together).alias("block"), F.max("class").over(together).alias("last"))
                  .where("block != last").select("block", "class").distinct().join(classes, "class"))
    # a class can only be similar to one of its block whose size is near its own
    by_size = Window.partitionBy("block").orderBy("size")
    blocks = (blocks.withColumns({"less": F.lag("size").over(by_size), "more": F.lead("size").over(by_size)})
                    .where((100 * F.col("less") >= percent * F.col("size")) | (percent * F.col("more") <= 100 * F.col("size")))
                    .select("block", "class", "size", F.col("first_id").alias("doc_id")).checkpoint())
    bits = signed.select("doc_id", "class", "bits").dropDuplicates(["doc_id", "class"])
    pairs = in_parts(blocks, FILTER_SHINGLES).withColumn("part", every_two_parts())
    possible = _with_partners(pairs.join(bits, ["doc_id", "class"]), percent).distinct().checkpoint()

    # blocks that share a class become one, so that each text is sent once
    heads = possible.groupBy("block").agg(F.min("class").alias("b"))
    merged = components(possible.join(heads, "block").select(F.col("class").alias("a"), "b"))
    groups = (classes.join(possible.select("class").distinct(), "class", "left_semi")
                     .join(merged.withColumnRenamed("node", "class"), "class", "left")
                     .select(F.coalesce("root", "class").alias("block"), "class", "size", F.col("first_id").alias("doc_id")))
    dealt = in_parts(groups, PART_SHINGLES).checkpoint()

    # the block's first class goes to every part
    everywhere = F.when(F.col("class") == F.col("block"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    first = dealt.select("block", "class", "doc_id", F.explode(everywhere).alias("part"), F.col("class").alias("label"))
    links = _connect_blocks(first.join(docs, "doc_id"), words, percent).checkpoint()
    roots = components(links)

    label = F.coalesce("root", "class").alias("label")
    split = dealt.where("parts > 1").join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "block", "class", "doc_id", "part", "parts", label).checkpoint()
    open_blocks = split.groupBy("block").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b").select("block")
    pairs = split.join(open_blocks, "block").select("block", "class", "doc_id", "label", every_two_parts().alias("part"))
    more = _connect_blocks(pairs.join(docs, "doc_id"), words, percent).checkpoint()
    if not more.isEmpty():
        roots = components(links.unionByName(more))

    rooted = classes.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_class = rooted.join(smallest, "root").select("class", "component_id")
    return (ids.join(of_class, "class", "left")
               .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
