"""Packing documents into training sequences of a fixed number of tokens by best-two-fit.

A sequence takes the longest unpacked document, then again and again the longest that still fits.  If a gap
remains, its smallest document goes back and two unpacked ones take its place, when together they fill the
widened gap more tightly.  Only the count of each length matters for these choices, so a task works through
hundreds of thousands of documents with small tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mooclens.llm.bpe import transducer

BATCH_DOCUMENTS = 1_000_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids``: each text's ids and an end id, cut only if longer than ``capacity``.

    All pieces of a cut document but the first are full.  A null text counts as empty: a piece with the end id.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), transducer(tokenizer).encode(part.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(doc, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(id_col).cast("bigint"), text_col)
                .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"))


class Unpacked:
    """Counts of unpacked documents by length, with bit masks that find fitting lengths."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.counts, self.capacity = counts.tolist(), capacity
        self.up = sum(1 << n for n, c in enumerate(self.counts) if c)
        self.down = sum(1 << (capacity - n) for n, c in enumerate(self.counts) if c)

    def add(self, length: int, change: int) -> None:
        was = self.counts[length]
        self.counts[length] = now = was + change
        if (was == 0) != (now == 0):
            self.up ^= 1 << length
            self.down ^= 1 << (self.capacity - length)

    def longest(self, gap: int) -> int:
        """The largest length of at most ``gap``; 0 if there is none."""
        return max(0, (self.up & ((2 << gap) - 1)).bit_length() - 1)

    def best_two(self, gap: int, more_than: int) -> tuple[int, int] | None:
        """Two lengths with the largest sum of at most ``gap``, if it exceeds ``more_than``."""
        for total in range(gap, more_than, -1):
            both = self.up & (self.down >> (self.capacity - total)) & ((1 << total) - 1)
            while both:
                a = both.bit_length() - 1
                if 2 * a != total or self.counts[a] > 1:
                    return a, total - a
                both ^= 1 << a
        return None


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length (from 1 to ``capacity``)."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    left = Unpacked(counts, capacity)
    chosen: list[int] = []
    sequences: list[int] = []
    while left.up:
        own, gap = [], capacity
        while gap and (n := left.longest(gap)):
            own.append(n)
            left.add(n, -1)
            gap -= n
        if gap and len(own) > 1 and (two := left.best_two(gap + own[-1], own[-1])):
            left.add(own.pop(), 1)
            own += two
            for n in two:
                left.add(n, -1)
        sequences += [len(own)]
        chosen += own
    number = np.repeat(np.arange(len(sequences)), sequences)
    taken = np.array(chosen, np.int64)
    offset = np.cumsum(taken) - taken
    first = np.cumsum(sequences) - sequences if sequences else np.zeros(0, np.int64)
    offset -= np.repeat(offset[first], sequences) if sequences else 0
    place = np.empty(len(lengths), np.int64)
    place[np.argsort(lengths, kind="stable")] = np.argsort(taken, kind="stable")
    return number[place], offset[place]


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", key_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for every row in sequences of ``capacity`` tokens.

    Rows are dealt by ``key_col`` to tasks that each pack their own; a task leaves at most one sequence mostly
    empty for every million rows.  Lengths must lie between 1 and ``capacity``.  An empty table gives none.
    Columns of ``pieces`` with the names of the two new ones are replaced.
    """
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id, held, rows = TaskContext.get().partitionId() << 36, [], 0

        def packed() -> pd.DataFrame:
            nonlocal next_id, held, rows
            out = pd.concat(held, ignore_index=True)
            sequence, offset = pack_lengths(out[length_col].to_numpy(np.int64), capacity)
            out["sequence_id"], out["offset"] = sequence + next_id, offset
            next_id, held, rows = int(out["sequence_id"].max()) + 1, [], 0
            return out

        for frame in frames:
            if len(frame):
                held.append(frame)
                rows += len(frame)
            if rows >= BATCH_DOCUMENTS:
                yield packed()
        if held:
            yield packed()

    own = pieces.drop("sequence_id", "offset")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema)
    return own.repartition(key_col).mapInPandas(place, f"{schema}, sequence_id bigint, offset bigint")
