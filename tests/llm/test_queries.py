"""The ready-made corpus jobs over whole tables with odd rows, every column against a plain version."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mooclens.llm import queries
from mooclens.llm.bpe import text_decoder
from tests.llm.test_alignment import plain_clusters, plain_verdict
from tests.llm.test_documents import WORD, measured


@pytest.fixture(scope="module")
def texts(spark, odd_dir) -> dict[int, str | None]:
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def library(tokenizers_dir: str, file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizers_dir, file))


def ids_of(tokenizer: Tokenizer, texts: dict) -> dict[int, list[int]]:
    found = tokenizer.encode_batch([t or "" for t in texts.values()], add_special_tokens=False)
    return {i: e.ids for i, e in zip(texts, found)}


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_quality(spark, odd_dir, texts):
    rows = queries.document_quality(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        m = measured(texts[r.doc_id])
        failed = m[0] < 50 or 100 * m[4] > 50 * m[0]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (*m, failed)
        assert not (failed and r.kept)
    assert any(r.kept for r in rows)


def test_similar_documents(spark, odd_dir, texts):
    lower, sets = {c: c + 32 for c in range(65, 91)}, {}
    for i, t in texts.items():
        words = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    order = sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i]))
    for k, i in enumerate(order):
        for j in order[k + 1:]:
            if 100 * len(sets[i]) < 90 * len(sets[j]):
                break
            if root[i] != root[j] and 100 * (both := len(sets[i] & sets[j])) >= 90 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root[i], root[j]))
                root = {d: a if r == b else r for d, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.similar_documents(spark, odd_dir).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert len(set(root.values())) < len(root)


def test_encoded_documents(spark, odd_dir, texts, tokenizers_dir):
    tokenizer = library(tokenizers_dir, queries.WORD_VOCABULARY)
    expected = {(i, len(ids), hashlib.sha256(packed(ids)).hexdigest(),
                 hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest())
                for i, ids in ids_of(tokenizer, texts).items()}
    assert set(map(tuple, queries.encoded_documents(spark, odd_dir).collect())) == expected


def test_token_files(spark, odd_dir, texts, tokenizers_dir):
    start, expected = 0, []
    for i, ids in sorted(ids_of(library(tokenizers_dir, queries.WORD_VOCABULARY), texts).items()):
        expected.append((i, start, len(ids) + 1, zlib.crc32(packed([*ids, 1]))))
        start += len(ids) + 1
    assert sorted(map(tuple, queries.token_file_documents(spark, odd_dir).collect())) == expected


def test_packed_documents(spark, odd_dir, texts, tokenizers_dir):
    size, pieces, sequences = queries.SEQUENCE_TOKENS, defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, odd_dir).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    assert set(pieces) == set(texts)
    for i, ids in ids_of(library(tokenizers_dir, queries.BYTE_VOCABULARY), texts).items():
        ids, place = [*ids, 2], 0
        total += len(ids)
        assert len(pieces[i]) == -(-len(ids) // size)
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[i])):
            assert (piece, start, crc) == (k, place, zlib.crc32(packed(ids[start:start + length])))
            assert length == size or k == 0
            place += length
        assert place == len(ids)
    for placed in sequences.values():
        place = 0
        for offset, length in sorted(placed):
            assert offset == place
            place += length
        assert place <= size
    assert len(sequences) <= 1.02 * -(-total // size)


def test_line_token_counts(spark, odd_dir, texts, tokenizers_dir):
    pieces, expected = text_decoder(os.path.join(tokenizers_dir, queries.BYTE_VOCABULARY)).pieces, {}
    for i, ids in ids_of(library(tokenizers_dir, queries.BYTE_VOCABULARY), texts).items():
        lines = (texts[i] or "").split("\n")
        lines = [line + "\n" for line in lines[:-1]] + ([lines[-1]] if lines[-1] or len(lines) == 1 else [])
        line_of = [k for k, line in enumerate(lines) for _ in line]
        character = [k for k, c in enumerate(texts[i] or "") for _ in c.encode()]
        counts, at = [0] * len(lines), 0
        for n in (len(pieces[x]) for x in ids):
            held = Counter(line_of[c] for c in sorted(set(character[at:at + n])))
            counts[min(held, key=lambda k: (-held[k], k))] += 1
            at += n
        expected |= {(i, k): n for k, n in enumerate(counts)}
    assert {(r.doc_id, r.section): r.n_tokens for r in queries.line_token_counts(spark, odd_dir).collect()} == expected


def test_nearest_embeddings(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    usable = {r.vec_id: np.array(r.embedding, float) for r in rows
              if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    got = defaultdict(list)
    for r in sorted(queries.nearest_embeddings(spark, odd_dir).collect(), key=lambda r: (r.query_id, r["rank"])):
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in unit if i % 50 == 0}
    for q, found in got.items():
        best = sorted((-float(unit[q] @ v), i) for i, v in unit.items() if i != q and len(v) == len(unit[q]))[:5]
        assert [f[0] for f in found] == list(range(1, len(best) + 1))
        assert [f[2] for f in found] == pytest.approx([-s for s, _ in best], abs=1e-12)
        assert all(unit[q] @ unit[i] == pytest.approx(s, abs=1e-12) for _, i, s in found)


def test_clustered_embeddings_and_judged_pages(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert Counter(map(tuple, queries.clustered_embeddings(spark, odd_dir).collect())) == Counter(plain_clusters(rows, 16, 3, 64, 64))
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url").collect()
    expected = Counter((i, *plain_verdict(u, queries.URL_RULES)) for i, u in pages)
    assert Counter(map(tuple, queries.judged_pages(spark, odd_dir).collect())) == expected
