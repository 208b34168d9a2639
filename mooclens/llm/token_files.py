"""Token files: ids compressed with a static range asymmetric numeral system (rANS).

Documents lie in ascending order of their id.  A row of the file is a *segment* of whole documents with one
frequency table for all its blocks.  A block holds up to ``BLOCK_TOKENS`` ids, interleaved over many rANS
lanes so that arrays of lanes advance together; its stored lane states, first position and CRC-32 make it a
checkpoint from which it decodes alone.  Segments are the rows of a Parquet table, so Spark's commit protocol
protects the write against lost executors, and every segment can be decoded by another task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mooclens.llm.bpe import transducer

SEGMENT_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 20
LANES = 2048
SCALE_BITS = 18
LOW = np.uint64(1 << 31)  # lane states lie in [2^31, 2^63); 32 bits leave or enter at a time
WORD = np.uint64(32)

BLOCKS = pa.list_(pa.struct([("first", pa.int64()), ("tokens", pa.int64()), ("crc32", pa.int64()),
                             ("states", pa.binary()), ("words", pa.binary())]))
SEGMENT = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("tokens", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                     ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", BLOCKS)])
SEGMENT_DDL = ("part int, before bigint, tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
               "symbols binary, frequencies binary, blocks array<struct<first:bigint,tokens:bigint,crc32:bigint,"
               "states:binary,words:binary>>")


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of ``2**SCALE_BITS``, each at least one."""
    spare = (1 << SCALE_BITS) - len(counts)
    scaled = 1 + counts * spare // counts.sum()
    scaled[scaled.argmax()] += (1 << SCALE_BITS) - scaled.sum()
    return scaled.astype(np.uint64)


def encode_block(symbols: np.ndarray, frequency: np.ndarray) -> tuple[bytes, bytes]:
    """Lane states and 32-bit words of a block of symbol numbers; the last symbols are encoded first."""
    lanes = max(1, min(LANES, len(symbols) // 64))
    before = np.cumsum(frequency) - frequency
    bits, limit_shift = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
    state = np.full(lanes, LOW, np.uint64)
    words = []
    for at in range((len(symbols) - 1) // lanes * lanes, -1, -lanes):
        s = symbols[at:at + lanes]
        x, f = state[:len(s)], frequency[s]
        full = x >= f << limit_shift
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD, x)
        q = x // f
        state[:len(s)] = (q << bits) + (x - q * f) + before[s]
    return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


def decode_block(states: bytes, words: bytes, n: int, frequency: np.ndarray) -> np.ndarray:
    before = np.cumsum(frequency) - frequency
    symbol_at = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64))
    bits, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    state = np.frombuffer(states, "<u8").astype(np.uint64)
    stream, read = np.frombuffer(words, "<u4").astype(np.uint64), 0
    out = np.empty(n, np.uint32)
    for at in range(0, n, len(state)):
        x = state[:n - at]
        slot = x & mask
        s = symbol_at[slot]
        x = frequency[s] * (x >> bits) + slot - before[s]
        short = np.flatnonzero(x < LOW)
        x[short] = x[short] << WORD | stream[read:read + len(short)]
        read += len(short)
        state[:len(x)] = x
        out[at:at + len(x)] = s
    return out


def encode_segment(ids: np.ndarray) -> dict:
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    index = (np.cumsum(counts > 0) - 1)[ids]
    frequency = scaled_frequencies(counts[symbols])
    blocks = []
    for at in range(0, len(ids), BLOCK_TOKENS):
        part = index[at:at + BLOCK_TOKENS]
        states, words = encode_block(part, frequency)
        crc = zlib.crc32(ids[at:at + BLOCK_TOKENS].tobytes())
        blocks.append({"first": at, "tokens": len(part), "crc32": crc, "states": states, "words": words})
    return {"tokens": len(ids), "symbols": symbols.astype("<u4").tobytes(),
            "frequencies": frequency.astype("<u4").tobytes(), "blocks": blocks}


def decode_segment(symbols: bytes, frequencies: bytes, blocks: list[dict]) -> np.ndarray:
    """The ids of a segment; a block whose checksum differs raises ``ValueError``."""
    symbol, frequency = np.frombuffer(symbols, "<u4"), np.frombuffer(frequencies, "<u4").astype(np.uint64)
    parts = []
    for b in blocks:
        parts.append(symbol[decode_block(b["states"], b["words"], b["tokens"], frequency)].astype("<u4"))
        if zlib.crc32(parts[-1].tobytes()) != b["crc32"]:
            raise ValueError(f"token block at {b['first']} is damaged")
    return np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each, and write them to ``path`` in ascending order of ``id_col``.

    A null text counts as empty, so its document holds only the end id.  Rows with equal ids are all written,
    one after the other; rows with a null id come first.  An empty table gives an empty file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segment(part: int, before: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        row = {"part": part, "before": before, "doc_ids": ids, "doc_tokens": [len(t) // 4 for t in texts]}
        return pa.RecordBatch.from_pylist([row | encode_segment(np.frombuffer(b"".join(texts), "<u4"))], SEGMENT)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, size = 0, 0, 0
        ids: list = []
        texts: list[bytes] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                part = rows.column(2)[0].as_py()
                for doc, tokens in zip(rows.column(0).to_pylist(), transducer(tokenizer).encode(rows.column(1).to_pylist())):
                    ids.append(doc)
                    texts.append(tokens + end)
                    size += len(texts[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield segment(part, before, ids, texts)
                        ids, texts, size, before = [], [], 0, before + size
        if texts:
            yield segment(part, before, ids, texts)

    (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
         .repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
         .mapInArrow(encode, SEGMENT_DDL).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in token files; ``start`` counts the ids of all documents before it."""
    segments = spark.read.schema(SEGMENT_DDL).parquet(path)
    parts = (segments.groupBy("part").agg(F.sum("tokens").alias("n"))
                     .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = decode_segment(row["symbols"], row["frequencies"], row["blocks"])
                first = row["part_start"] + row["before"]
                edges = np.append(0, np.cumsum(row["doc_tokens"])).tolist()
                for at in range(0, len(row["doc_ids"]), 1024):
                    begin, end = edges[at:-1][:1024], edges[at + 1:][:1024]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][at:at + 1024], pa.int64()), pa.array([first + a for a in begin], pa.int64()),
                         pa.array([ids[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())],
                        names=["doc_id", "start", "ids"])

    # one row for each partition that wrote, so its size is bounded by the number of write tasks
    return (segments.join(F.broadcast(parts), "part")
                    .mapInArrow(decode, "doc_id bigint, start bigint, ids binary"))
