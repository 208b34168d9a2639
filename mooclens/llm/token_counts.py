"""Counting a document's tokens by section from one encoding of the whole text.

Encoding sections apart gives other tokens at their edges than the model will see.  Here the whole text is
encoded once, each token's character span is joined to the section spans, and a token that crosses an edge
goes to one section by a stated rule, so a document's counts add up to its number of tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mooclens.llm.bpe import transducer

RULES = ("most", "first", "last")


def line_ends(text: str) -> list[int]:
    """Sections are lines, each with its line feed; a text without one is a single section."""
    size = np.cumsum([len(line) + 1 for line in text.split("\n")])
    size[-1] -= 1
    return size[:-1].tolist() if len(size) > 1 and size[-1] == size[-2] else size.tolist()


def character_spans(text: str, n_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last character that each token touches, from its number of UTF-8 bytes."""
    ends = np.cumsum(n_bytes)
    if text.isascii():
        return ends - n_bytes, ends
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[ends - n_bytes], character[ends - 1] + 1


def tokens_by_section(begin: np.ndarray, end: np.ndarray, section_end: np.ndarray, rule: str) -> np.ndarray:
    """How many token spans each section gets.

    ``first`` and ``last`` take the section of a token's first or last character; ``most`` the one that holds
    most of its characters, the earlier one if equal.
    """
    first = np.searchsorted(section_end, begin, "right")
    last = np.searchsorted(section_end, end - 1, "right")
    chosen = last if rule == "last" else first
    if rule == "most":
        for t in np.flatnonzero(first != last):
            inside = np.arange(first[t], last[t] + 1)
            edges = np.minimum(section_end[inside], end[t])
            chosen[t] = inside[np.argmax(np.diff(np.append(begin[t], edges)))]
    return np.bincount(chosen, minlength=len(section_end))


def count_section_tokens(docs: DataFrame, tokenizer: str, section_ends: Callable[[str], list[int]] = line_ends,
                         rule: str = "most", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, section, begin, end, n_tokens``: one row for each section of each whole text.

    ``section_ends`` gives the ascending ends of a text's sections in characters, the last being its length;
    ``tokenizer`` is a byte-level ``tokenizers`` file.  An empty or null text is one empty section without
    tokens; repeated rows are counted each; an empty table gives no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = transducer(tokenizer).token_bytes
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows = []
                for doc, text, ids in zip(part.column(0).to_pylist(), texts, transducer(tokenizer).encode(texts)):
                    edges = np.array(section_ends(text) if text else [0], np.int64)
                    begin, end = character_spans(text, lengths[np.frombuffer(ids, "<u4")]) if text else (edges[:0], edges[:0])
                    n = tokens_by_section(begin, end, edges, rule)
                    rows.append((np.full(len(edges), doc), np.arange(len(edges)), np.append(0, edges[:-1]), edges, n))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), t) for c, t in
                     zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "section", "begin", "end", "n_tokens"])

    return (docs.select(F.col(id_col).cast("bigint"), text_col)
                .mapInArrow(count, "doc_id bigint, section int, begin bigint, end bigint, n_tokens bigint"))
