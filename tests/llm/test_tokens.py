"""Encoding, token files, packing and token counts against the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from mooclens.llm import bpe, packing, token_counts, token_files
from tests.llm.conftest import TEXTS

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def ids_of(path: str) -> dict[int, list[int]]:
    library = Tokenizer.from_file(path)
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}


@pytest.mark.parametrize("file", FILES)
def test_encode_and_decode_equal_the_library(odd_texts, tokenizers_dir, file):
    path = os.path.join(tokenizers_dir, file)
    library, expected = Tokenizer.from_file(path), ids_of(path)
    rows = bpe.decode_ids(bpe.encode_texts(odd_texts, path), path).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        assert row.text == library.decode(expected[row.doc_id], skip_special_tokens=False)
    assert bpe.encode_texts(odd_texts.limit(0), path).count() == 0


@pytest.mark.parametrize("file", FILES)
def test_windows_give_the_same_tokens_as_one_reading(tokenizers_dir, file):
    encoder = bpe.Transducer(os.path.join(tokenizers_dir, file))
    text = "thethereinthestanding" * 200
    assert len(text) > 2 * encoder.window
    assert next(encoder.encode([text])) == encoder._by_library(text)


@pytest.mark.parametrize("file", FILES)
def test_all_scripts_and_long_words_go_through_the_merge_list(tokenizers_dir, file, monkeypatch):
    path = os.path.join(tokenizers_dir, file)
    encoder, library = bpe.Transducer(path), Tokenizer.from_file(path)
    monkeypatch.setattr(encoder, "_by_library", None)  # a text handed to the library would fail
    rng = np.random.default_rng(5)
    letters = list("etaoinshrdlu")
    texts = ["don't WE'LL they've 'tis rock'n'roll ''", "Το πλάτος της θάλασσας", "我们在这里学习，不是吗？" * 200, "Съешь ещё этих\u00a0булок", "e\u0301 ﬁ İ \u200b 👩‍🚀 x\u0300",
             "".join(rng.choice(letters, 20_000)), " ".join("".join(rng.choice(letters, n)) for n in range(1, 700, 9)), "a" * 5000, "العربية" * 90]
    texts += ["".join(rng.choice(list("ab'’ \nßжλ中7²-_é"), 60)) for _ in range(300)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_token_files_round_trip(spark, odd_texts, tokenizers_dir, scratch_dir):
    path = os.path.join(tokenizers_dir, FILES[0])
    token_files.write_token_files(odd_texts, f"{scratch_dir}/tokens", path, end_id=1)
    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*TEXTS, 5])
    expected, start = ids_of(path), 0
    for row in rows:
        own = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, own) == (start, expected[row.doc_id] + [1])
        start += len(own)
    token_files.write_token_files(odd_texts.limit(0), f"{scratch_dir}/none", path, end_id=1)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_damaged_block_is_found():
    segment = token_files.encode_segment(np.arange(5000, dtype="<u4") % 17)
    segment["blocks"][0]["crc32"] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment(segment["symbols"], segment["frequencies"], segment["blocks"])


def test_packing_places_every_piece_once(odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, FILES[1])
    expected = ids_of(path)
    pieces = packing.token_pieces(odd_texts.dropDuplicates(["doc_id"]), path, end_id=2, capacity=64)
    rows = packing.pack(pieces, 64).collect()
    documents, sequences = {}, {}
    for row in rows:
        documents.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc, own in documents.items():
        own.sort(key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == np.array(expected[doc] + [2], "<u4").tobytes()
        assert all(r.length == 64 for r in own[1:])
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_two_documents_replace_the_smallest():
    # greedy filling gives 6+3 and leaves a gap; 2+2 fit the widened gap of 4 exactly
    number, _ = packing.pack_lengths(np.array([6, 3, 2, 2]), 10)
    assert number[0] == number[2] == number[3] != number[1]


@pytest.mark.parametrize("rule, expected", [("first", [1, 1, 0]), ("last", [0, 1, 1]), ("most", [0, 2, 0])])
def test_tokens_across_an_edge_follow_the_rule(rule, expected):
    begin, end = np.array([0, 3]), np.array([3, 8])
    assert token_counts.tokens_by_section(begin, end, np.array([1, 7, 8]), rule).tolist() == expected


def test_section_counts_add_up(odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, FILES[1])
    expected, total = ids_of(path), {}
    rows = token_counts.count_section_tokens(odd_texts.dropDuplicates(["doc_id"]), path).collect()
    for row in rows:
        total[row.doc_id] = total.get(row.doc_id, 0) + row.n_tokens
    assert total == {i: len(ids) for i, ids in expected.items()}
    assert sum(r.doc_id == 11 for r in rows) == 2000
