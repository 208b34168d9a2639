"""Aligning the tokens that two tokenizers give the same text, to see which tokens stand for each other.

A text is cut wherever tokens of both end at the same byte. Tokens of both in one such group are linked. How many
documents link two ids, compared with the other partners of the first, tells how well they match.

Texts are aligned in blocks, as Arrow columns: token lists are flattened, running sums of their bytes give their
ends, and joins on ends and groups give the links. Each block counts its own pairs of ids; Spark adds these counts
up and returns to each block those of its pairs, so nothing that grows with the corpus meets in one task, however
common a pair is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mooclens.llm.bpe import text_decoder, transducer
from mooclens.storage import job_dir

BLOCK_CHARACTERS = 1 << 21
KNOWN_WORDS = 1 << 19
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class ByteLevel:
    """Ids of a byte-level ``tokenizers`` file for texts after a space; special tokens in a text are plain text."""

    def __init__(self, path: str):
        self.encoder, self.plain = transducer(path), Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.special = [t.content for t in self.plain.get_added_tokens_decoder().values()]
        self.pieces = text_decoder(path).pieces

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        spaced = [" " + t for t in texts]
        special = [any(s in t for s in self.special) for t in spaced]
        ids = self.encoder.encode(["" if s else t for s, t in zip(special, spaced)])
        return [np.array(self.plain.encode(t, add_special_tokens=False).ids, np.int32) if s else np.frombuffer(i, "<i4")
                for s, t, i in zip(special, spaced, ids)]


class Pieces:
    """Ids of a ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i in range(self.model.get_piece_size()) for p in [self.model.id_to_piece(i)]]

        # no token goes on after a space inside it, so words encode alone as they do in a text
        self.by_word = not any(b" " in p.lstrip(b" ") for p in self.pieces)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [t.split(" ") if self.by_word and "  " not in t and t[:1] != " " and t[-1:] != " " else [t] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, (np.array(ids, "<i4").tobytes() for ids in self.model.encode(new, num_threads=1))))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<i4") for own in words]
        for word in new:
            if len(word) > 64:  # whole texts and long words rarely come back
                del self.known[word]
        return ids


class Side:
    """One tokenizer with its tokens' bytes, and its ids as text before each separator."""

    def __init__(self, tokenizer: ByteLevel | Pieces, last: str):
        self.encode = tokenizer.encode
        self.bytes = pa.array(tokenizer.pieces, pa.binary())
        self.length = pc.binary_length(self.bytes)
        self.numbers = pa.array([f"{i}{end}".encode() for end in (",", last) for i in range(len(self.bytes))], pa.binary())


@lru_cache(maxsize=2)
def sides(byte_level: str, pieces: str) -> tuple[Side, Side]:
    """The worker's tokenizers, shared by its tasks."""
    return Side(ByteLevel(byte_level), "|"), Side(Pieces(pieces), ";")


def joined(values: pa.Array) -> memoryview:
    """The bytes of all values, one after the other."""
    return memoryview(values.buffers()[2] or b"").cast("B")


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive segments of the given sizes, empty ones included."""
    sums, ends = np.append(0, np.cumsum(values, dtype=np.int64)), np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def pair_code(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << 32) | b


def linked_ids(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, single: np.ndarray) -> pa.Table:
    """``group, a, b, n``: the ids that meet in a group and the number of their links; ``single`` groups have one of each."""
    alone = np.flatnonzero(single)
    links = [pa.table({"group": alone, "a": a[single[group_a]], "b": b[single[group_b]], "n": np.ones(len(alone), np.int64)})]
    # repeated ids of a group count once with their number, so a long run of few tokens makes few rows
    once = [pa.table({"group": group[~single[group]], side: ids[~single[group]]}).group_by(["group", side], use_threads=False)
              .aggregate([([], "count_all")]).rename_columns(["group", side, f"n_{side}"])
            for side, group, ids in (("a", group_a, a), ("b", group_b, b))]
    many = once[0].join(once[1], "group", join_type="inner", use_threads=False)
    links.append(many.select(["group", "a", "b"]).append_column("n", pc.multiply(many["n_a"], many["n_b"])))
    return pa.concat_tables(links).combine_chunks()


def aligned_texts(texts: list[str | None], a: Side, b: Side) -> tuple[list[pa.Array], list[pa.Array]]:
    """Columns with a row for each text, and with a row for each pair of ids that the texts link.

    The first are ``COUNTS``, ``groups_sha256``, and lists of the text's pairs (as rows of the second) and of their
    numbers of links; the second are both ids and the number of texts that link them.
    """
    expected = [b" " + t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    n_bytes = np.array([len(t) for t in expected])
    read, same = [], n_bytes > 0
    for side in (a, b):
        ids = pa.array(side.encode([t or "" for t in texts]), pa.list_(pa.int32()))
        flat, parent = pc.list_flatten(ids), pc.list_parent_indices(ids).to_numpy()
        ends = np.cumsum(np.bincount(parent, side.length.take(flat).to_numpy(), len(texts)).astype(np.int64))
        data = joined(side.bytes.take(flat))
        same &= [data[begin:end] == t for begin, end, t in zip([0, *ends[:-1].tolist()], ends.tolist(), expected)]
        read.append((flat, parent))

    # from here on only texts that both read in full, so that equal ends are equal places
    sizes, tokens = [], []
    for side, (flat, parent) in zip((a, b), read):
        kept = same[parent]
        flat, parent = flat.filter(pa.array(kept)), parent[kept]
        sizes.append(np.bincount(parent, minlength=len(texts)))
        tokens.append((flat, pc.cumulative_sum(side.length.take(flat).cast(pa.int64()))))
    cuts = pa.table({"end": tokens[0][1]}).join(pa.table({"end": tokens[1][1]}), "end", join_type="inner", use_threads=False)
    cuts = np.sort(cuts["end"].to_numpy())
    group_a, group_b = (np.searchsorted(cuts, end.to_numpy()) for _, end in tokens)
    text_of_group = np.searchsorted(np.cumsum(np.where(same, n_bytes, 0)), cuts)
    n_groups = np.bincount(text_of_group, minlength=len(texts))

    in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
    n_links = segment_sums(in_a * in_b, n_groups)

    # every id as text with the separator that follows it, in the order of groups, the first tokenizer's ids before the second's
    place_a = np.arange(len(group_a)) + (np.cumsum(in_b) - in_b)[group_a]
    place_b = np.arange(len(group_b)) + np.cumsum(in_a)[group_b]
    order = np.empty(len(group_a) + len(group_b), np.int64)
    for side, place, group, (flat, _), shift in ((a, place_a, group_a, tokens[0], 0), (b, place_b, group_b, tokens[1], len(a.numbers))):
        last = np.append(group[1:] != group[:-1], True)[:len(group)]
        order[place] = flat.to_numpy() + last * len(side.bytes) + shift
    written = pa.concat_arrays([a.numbers, b.numbers]).take(pa.array(order))
    ends = np.append(0, np.cumsum(pc.binary_length(written).to_numpy(), dtype=np.int64))[np.append(0, np.cumsum(sizes[0] + sizes[1]))]
    data = joined(written)
    digests = [hashlib.sha256(data[begin:end - 1]).hexdigest() if end > begin else ""
               for begin, end in zip(ends[:-1].tolist(), ends[1:].tolist())]

    links = linked_ids(group_a, tokens[0][0].to_numpy(), group_b, tokens[1][0].to_numpy(), (in_a == 1) & (in_b == 1))
    per_text = (pa.table({"text": text_of_group[links["group"].to_numpy()], "pair": pair_code(links["a"].to_numpy(), links["b"].to_numpy()),
                          "links": links["n"]})
                  .group_by(["text", "pair"], use_threads=False).aggregate([("links", "sum")]).sort_by("text").combine_chunks())
    pairs, row = np.unique(per_text["pair"].to_numpy(), return_inverse=True)
    offsets = np.append(0, np.cumsum(np.bincount(per_text["text"].to_numpy(), minlength=len(texts)))).astype(np.int32)
    of_texts = [pa.array(c.astype(np.int64)) for c in (*sizes, n_groups, n_links)] + [
        pa.array(digests, pa.string()), pa.ListArray.from_arrays(offsets, row.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, per_text["links_sum"].to_numpy())]
    of_pairs = [pa.array(c) for c in ((pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32),
                                      np.bincount(row, minlength=len(pairs)).astype(np.int64))]
    return of_texts, of_pairs


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have some ``BLOCK_CHARACTERS`` together; a longer text is a run of its own."""
    total = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + BLOCK_CHARACTERS, "right")))
        yield batch.slice(at, end - at)
        at = end


TEXT_COLUMNS = (f"doc_id bigint, {', '.join(f'{c} bigint' for c in COUNTS)}, groups_sha256 string, "
                "pairs array<int>, links array<bigint>")
PAIR_COLUMNS = "a int, b int, documents bigint"


def _with_pair_counts(rows: DataFrame) -> DataFrame:
    """Texts of ``rows`` with sums over their links; a block's rows for pairs (with a ``pair``) stand before its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, counts, best = None, [], None, None
        for batch in batches:
            key = batch.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for begin, end in zip(edges, edges[1:]):
                part = batch.slice(begin, end - begin)
                if begin < end and key[begin] != block:
                    block, held, counts, best = key[begin], [], np.zeros(0, np.int64), np.zeros(0, np.int64)
                n_pairs = len(part) - part.column(1).null_count
                if n_pairs:
                    held.append([part.column(c).slice(0, n_pairs).to_numpy(zero_copy_only=False).astype(np.int64) for c in (1, 2, 3)])
                texts = part.slice(n_pairs)
                if not len(texts):
                    continue
                if held:
                    place, *values = (np.concatenate(x) for x in zip(*held))
                    order = np.argsort(place)
                    counts, best, held = values[0][order], values[1][order], []
                own, links = texts.column("pairs"), texts.column("links").flatten().to_numpy()
                sizes, pairs = pc.list_value_length(own).to_numpy(), own.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [texts.column("doc_id"), *(texts.column(c) for c in COUNTS), pa.array(segment_sums(links * best[pairs], sizes)),
                     pa.array(segment_sums(links * counts[pairs], sizes)), texts.column("groups_sha256")], names=names)

    names = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]
    return rows.mapInArrow(run, ", ".join(f"{c} bigint" for c in names[:-1]) + ", groups_sha256 string")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers match, for every row of ``docs`` and for every pair of their ids.

    ``byte_level`` is a ``tokenizers`` file and ``pieces`` a ``sentencepiece`` model, which every worker can read.
    The first result has ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: numbers of tokens,
    groups and links; how many links are to the partner that most documents link to that id, ties included; the
    sum over links of the documents that hold them; and the digest of the groups written as ``a1,a2|b1;a3|b2``.
    The second has ``a, b, documents, best``.

    Null and empty texts, and texts that a tokenizer does not return byte by byte after a space, have no tokens:
    their numbers are 0 and their digest is empty. Repeated rows, also with equal or null ids, count as documents of
    their own. Other columns are left out.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in blocks(batch):
                of_texts, of_pairs = aligned_texts(part.column(1).to_pylist(), *sides(byte_level, pieces))
                columns = [[part.column(0), *of_texts], [pa.array(np.arange(len(of_pairs[0]), dtype=np.int32)), *of_pairs]]
                for own, schema in zip(columns, schemas):
                    rows = dict(zip(schema, own))
                    n = len(own[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, number)), *(rows.get(f.name, pa.nulls(n, f.type)) for f in arrow[1:])], schema=pa.schema(arrow))
                number += 1

    columns = f"block bigint, {TEXT_COLUMNS}, pair int, {PAIR_COLUMNS}"
    schemas = [[c.split()[0] for c in x.split(", ")] for x in (TEXT_COLUMNS, f"pair int, {PAIR_COLUMNS}")]
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64())}
    arrow = [pa.field(*(f(x) for f, x in zip((str, types.get), c.split()))) for c in columns.split(", ")]

    path = job_dir(docs.sparkSession, "token-alignment")
    docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(align, columns).write.parquet(path)
    stored = docs.sparkSession.read.schema(columns).parquet(path)

    partial = stored.where("pair is not null").select("block", "pair", "a", "b", "documents")
    totals = partial.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    of_id = Window.partitionBy("a")  # at most one row for each id of the other tokenizer
    totals = totals.withColumn("best", F.col("documents") == F.max("documents").over(of_id))
    counted = partial.drop("documents").join(totals, ["a", "b"]).select("block", "pair", "documents", F.col("best").cast("int").alias("best"))
    texts = stored.where("pair is null").select("block", *schemas[0])
    rows = (counted.unionByName(texts, allowMissingColumns=True)
                   .repartition("block").sortWithinPartitions("block", F.col("pair").isNull()))
    return _with_pair_counts(rows), totals
