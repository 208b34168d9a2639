"""Byte-pair encoding as a bounded-lookahead transducer, and incremental decoding.

The encoder reads the merge list of a ``tokenizers`` JSON file.  Replacing what follows a position can
change earlier tokens only through a chain of merges of rising rank; the longest such chain is the merge
list's *sufficient lookahead*.  A token that ends at least that far before the end of the bytes read so far
is stable and is emitted, so a unit of any length is encoded in windows of constant size.  Many short units
are merged together as arrays, one merge round at a time; a long one keeps its neighbouring pairs in a heap.
The ids of frequent words are remembered.

Ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.  Where the supported file layouts don't
cut a word plainly (contractions, scripts beyond Latin, control characters), the ``tokenizers`` library's normalizer
and pre-tokenizer cut it into units, which are merged here like all others.  Only texts that hold the string of a
special token, or separators that Python and the files treat differently, are encoded by the library as a whole.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mooclens.llm.batches import map_texts

NO_MERGE = np.iinfo(np.int32).max
# Code points whose case, class and normal form are the same in every Unicode version in use.
PLAIN_LIMIT = 0x250
# Unicode white space, where the supported tokenizer files end a word.
SPACES = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
SPACED_WORD = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
UNUSUAL_SPACES = [c for c in SPACES if c not in " \n"]
SEPARATORS = ["\x1c", "\x1d", "\x1e", "\x1f"]  # str.split() splits here, the tokenizer files do not
BATCH_CHARS = 1 << 20
# Units of more bytes are merged one by one: merging in rounds takes as many rounds as the longest unit has merges.
LONG_UNIT = 48


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    table = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
    return [table[b] for b in range(256)]


class MergeList:
    """The merges of a vocabulary as a hash table from neighbouring ids to rank and merged id."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int32)
        self.final = np.array([vocab[c + suffix] for c in chars], np.int32)
        pairs = [m if isinstance(m, (list, tuple)) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_MERGE, np.int32)
        for rank, (key, slot) in enumerate(zip((keys := left << 32 | right).tolist(), self._slots(keys).tolist())):
            while self.keys[slot] not in (-1, key):
                slot = (slot + 1) & ((1 << self.bits) - 1)
            if self.keys[slot] == -1:
                self.keys[slot], self.ranks[slot] = key, rank
        self.rank_of = dict(zip(reversed(keys.tolist()), range(len(pairs) - 1, -1, -1)))
        self.n_bytes = {i: len(t.removesuffix(suffix)) for t, i in vocab.items()}
        self.lookahead = self._sufficient_lookahead(left.tolist(), right.tolist())

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _sufficient_lookahead(self, left: list[int], right: list[int]) -> int:
        """How many bytes before a changed suffix the tokens can differ, at most.

        ``reach[t]`` is the largest distance when token ``t`` starts where the two readings begin to differ.
        Taking the merges by rank, a merge with such a right part moves that place to the start of its left part.
        """
        reach = dict.fromkeys(self.n_bytes, 0)
        for a, b, c in zip(left, right, self.merged.tolist()):
            moved = reach[b] + self.n_bytes[a]
            reach[c] = max(reach[c], reach[a], moved)
            reach[a] = max(reach[a], moved)
        return max(reach.values(), default=0) + 1

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.ranks[slots], NO_MERGE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return ranks

    def merge(self, ids: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges inside each unit (``unit`` numbers are ascending); returns the final ids and units."""
        done_ids, done_units = [], []
        while len(ids):
            rank = np.full(len(ids), NO_MERGE, np.int32)
            rank[:-1] = np.where(unit[:-1] == unit[1:], self.rank(ids[:-1], ids[1:]), NO_MERGE)
            starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            going = best != NO_MERGE
            if not going.all():
                done_ids.append(ids[~going])
                done_units.append(unit[~going])
                ids, unit, rank, best = ids[going], unit[going], rank[going], best[going]
            hit = rank == best
            place = np.arange(len(ids))
            # in a run such as "aaa" only every other pair merges, from the left
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            ids = np.where(hit, self.merged[np.where(hit, rank, 0)], ids)
            keep = np.append(True, ~hit[:-1])[:len(ids)]
            ids, unit = ids[keep], unit[keep]
        if not done_ids:
            return ids, unit
        ids, unit = np.concatenate(done_ids), np.concatenate(done_units)
        order = np.argsort(unit, kind="stable")
        return ids[order], unit[order]


    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to one unit, in time that grows with its length: lowest rank first, then from the left."""
        token, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.rank(ids[:-1], ids[1:])
        found = np.flatnonzero(ranks != NO_MERGE)
        heap = (ranks[found].astype(np.int64) << 32 | found).tolist()
        heapq.heapify(heap)
        rank_of, merged = self.rank_of.get, self.merged
        while heap:
            entry = heapq.heappop(heap)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            right = after[at]
            if token[at] < 0 or right >= n or rank_of(token[at] << 32 | token[right]) != rank:
                continue  # one of the pair has been merged since
            token[at], token[right] = int(merged[rank]), -1
            after[at] = right = after[right]
            if right < n:
                before[right] = at
                if (new := rank_of(token[at] << 32 | token[right])) is not None:
                    heapq.heappush(heap, new << 32 | at)
            left = before[at]
            if left >= 0 and (new := rank_of(token[left] << 32 | token[at])) is not None:
                heapq.heappush(heap, new << 32 | left)
        return np.array([t for t in token if t >= 0], np.int32)


class Transducer:
    """Encodes texts to ids by the merge list of a tokenizer file."""

    def __init__(self, path: str, remembered_words: int = 1 << 20):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.by_word = bool(spec["model"].get("end_of_word_suffix"))
        self.merges = MergeList(spec["model"])
        self.window = 4 * self.merges.lookahead
        lengths = self.merges.n_bytes | {t["id"]: len(t["content"].encode()) for t in spec["added_tokens"]}
        self.token_bytes = np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)], np.int64)
        self.byte_of = np.zeros(512, np.int64)
        self.byte_of[[ord(c) for c in byte_characters()]] = np.arange(256)
        self.remembered_words = remembered_words
        self.known: dict[str, bytes] = {}
        kind = [unicodedata.category(chr(c))[0] for c in range(PLAIN_LIMIT)]
        self.kind = np.array([{"L": 1, "N": 2}.get(k, 0) for k in kind], np.int8)
        self.plain = np.array([k != "C" and not chr(c).isspace() and chr(c) not in "'İ"
                               for c, k in enumerate(kind)] + [False])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text counts as empty."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(text or "")
            chars += len(waiting[-1])
            if chars >= BATCH_CHARS:
                yield from self._encode_batch(waiting)
                waiting, chars = [], 0
        yield from self._encode_batch(waiting)

    def _encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        words = [self._words(t) for t in texts]
        distinct = set().union(*(w for w in words if w))
        if len(self.known) + len(distinct) > self.remembered_words:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, self._encode_words(new)))
        for text, own in zip(texts, words):
            yield self._by_library(text) if own is None else b"".join(map(self.known.__getitem__, own))
        for w in new:
            if len(w) > 64:  # long words rarely come back
                del self.known[w]

    def _by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _words(self, text: str) -> list[str] | None:
        """Pieces that encode alone as they do in the text; None if the library must read the whole text."""
        if "<" in text and any(s in text for s in self.special):
            return None
        if self.by_word:
            return None if any(s in text for s in SEPARATORS) else text.split()
        if ("  " in text or " \n" in text or "\n\n" in text or "\0" in text or text[-2:].isspace()
                or any(s in text for s in UNUSUAL_SPACES)):
            return SPACED_WORD.findall(text)
        return [w for w in text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0") if w]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        out: list[bytes] = [b""] * len(words)
        lead = [0 if self.by_word else int(w[0] in " \n" and len(w) > 1) for w in words]
        length = np.array([len(w) for w in words])
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        start = np.cumsum(length) - length
        fine = self.plain[np.minimum(code, PLAIN_LIMIT)]
        fine[start[np.array(lead) == 1]] = True
        plain = np.logical_and.reduceat(fine, start)
        for chosen, cut in ((plain, self._plain_units), (~plain, self._library_units)):
            at = np.flatnonzero(chosen).tolist()
            if at:
                for i, ids in zip(at, self._merge_units(len(at), *cut([words[i] for i in at]))):
                    out[i] = ids
        return out

    def _library_units(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of any words, the unit of each byte and the word of each unit, as the library cuts them."""
        normal, cutter = self.library.normalizer, self.library.pre_tokenizer
        pieces = [(n, piece) for n, word in enumerate(words)
                  for piece, _ in cutter.pre_tokenize_str(normal.normalize_str(word) if normal else word) if piece]
        code = np.frombuffer("".join(piece for _, piece in pieces).encode("utf-32-le"), np.uint32)
        unit = np.repeat(np.arange(len(pieces)), [len(piece) for _, piece in pieces])
        return self.byte_of[code], unit, np.array([n for n, _ in pieces], np.int64)

    def _plain_units(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for words of plain characters, after at most one space or line feed, cut all at once."""
        text = "".join(words)
        if self.by_word:
            text = text.lower()
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        length = np.array([len(w) for w in words])
        first = np.zeros(len(code), bool)
        first[np.cumsum(length) - length] = True
        kind = self.kind[code]
        space = np.flatnonzero(first & (code == 32))
        kind[space] = kind[np.minimum(space + 1, len(kind) - 1)]  # a space belongs to what follows it
        kind[code == 10] = 3
        new_unit = first | np.append(True, kind[1:] != kind[:-1])
        if self.by_word:
            new_unit |= kind == 2  # each digit is a unit
        n_bytes = np.where(code < 0x80, 1, 2)
        unit = np.repeat(np.cumsum(new_unit) - 1, n_bytes)
        raw = np.frombuffer(text.encode(), np.uint8)
        return raw, unit, (np.cumsum(first) - 1)[new_unit]

    def _merge_units(self, n_words: int, raw: np.ndarray, unit: np.ndarray, word_of_unit: np.ndarray) -> list[bytes]:
        """The ids of each word, from its bytes and units."""
        if not len(raw):
            return [b""] * n_words
        last = np.append(unit[1:] != unit[:-1], True)
        ids = np.where(last, self.merges.final[raw], self.merges.inner[raw])
        size = np.bincount(unit)
        long = np.flatnonzero(size > LONG_UNIT)
        if len(long):
            short = (size <= LONG_UNIT)[unit]
            parts = [self.merges.merge(ids[short], unit[short])]
            begin = np.cumsum(size) - size
            for u in long.tolist():
                tokens = np.concatenate(list(self.stream(ids[begin[u]:begin[u] + size[u]])))
                parts.append((tokens, np.full(len(tokens), u)))
            ids, unit = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(unit, kind="stable")
            ids, unit = ids[order], unit[order]
        else:
            ids, unit = self.merges.merge(ids, unit)
        ends = np.cumsum(np.bincount(word_of_unit[unit], minlength=n_words)) * 4
        packed = ids.astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def stream(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Encode one long unit, given as base symbols, window by window; each yield holds stable tokens."""
        at = 0
        while at < len(symbols):
            window = symbols[at:at + self.window]
            tokens = self.merges.merge_long(window)
            if at + len(window) < len(symbols):
                tokens = tokens[np.cumsum(self.token_bytes[tokens]) <= len(window) - self.merges.lookahead]
            yield tokens
            at += int(self.token_bytes[tokens].sum())


class TextDecoder:
    """Turns ids into text piece by piece, as ``Tokenizer.decode(ids, skip_special_tokens=False)`` does at once.

    Files with a byte-level decoder give bytes: an incomplete character waits for its next bytes, and a byte
    that fits no character becomes U+FFFD.  Files without a decoder give their tokens separated by spaces.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = {t["id"]: t["content"] for t in spec["added_tokens"]}
        vocab = {i: t for t, i in spec["model"]["vocab"].items()} | added
        tokens = [vocab.get(i, "") for i in range(max(vocab) + 1)]
        self.spaced = spec.get("decoder") is None
        if self.spaced:
            self.pieces = [t.encode() for t in tokens]
        else:
            of_char = {c: b for b, c in enumerate(byte_characters())}
            self.pieces = [t.encode() if i in added else bytes(of_char[c] for c in t) for i, t in enumerate(tokens)]

    def decode(self, ids: np.ndarray, step: int = 1 << 16) -> Iterator[str]:
        if self.spaced:
            for at in range(0, len(ids), step):
                yield " " * (at > 0) + b" ".join(map(self.pieces.__getitem__, ids[at:at + step].tolist())).decode()
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), step):
            yield state.decode(b"".join(map(self.pieces.__getitem__, ids[at:at + step].tolist())))
        yield state.decode(b"", True)


@lru_cache(maxsize=4)
def transducer(path: str) -> Transducer:
    """The worker's transducer for a tokenizer file, shared by its tasks."""
    return Transducer(path)


@lru_cache(maxsize=4)
def text_decoder(path: str) -> TextDecoder:
    return TextDecoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: each whole text's token ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every worker can read.  A null text counts as
    empty and an empty text has no ids; repeated rows stay repeated; other columns are left out.
    """
    def encode(texts: list) -> list[pa.Array]:
        return [pa.array(list(transducer(tokenizer).encode(texts)), pa.binary())]

    return map_texts(docs, id_col, text_col, "ids binary", encode)


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col, ids, text``: the text that each row's ids decode to (null ids count as none)."""
    def decode(rows: list) -> list[pa.Array]:
        texts = ["".join(text_decoder(tokenizer).decode(np.frombuffer(ids or b"", "<u4"))) for ids in rows]
        return [pa.array(rows, pa.binary()), pa.array(texts, pa.string())]

    return map_texts(encoded, id_col, ids_col, "ids binary, text string", decode)
