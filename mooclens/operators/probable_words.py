"""Cutting Chinese text into its most probable words, each weighed by its frequency in a dictionary.

Longest match takes the longest word at hand, even where that leaves an unlikely rest. Here all words that stand
at any place of a text form a graph, and the path with the highest product of word frequencies wins. It is found
from the end of the text: the best way on from a place needs only the best ways on from later ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mooclens.operators.longest_match import RUNS

MAX_WORDS = 5_000_000  # every worker holds the dictionary, some 200 bytes a word
KNOWN_RUNS = 100_000
PAIR = (2,)  # two characters are looked up at every place


class WordGraph:
    """Words with their frequencies, and the logarithm of each frequency's share of all.

    Longer words are found by their first three characters: a general dictionary has words of nearly every length for
    a single character, but few for three.
    """

    def __init__(self, frequencies: Mapping[str, int]):
        total = math.log(max(1, sum(frequencies.values())))
        self.frequencies = frequencies
        self.weight = {n: math.log(n) - total for n in {1, *frequencies.values()}}  # a character that is no word counts as seen once
        self.lengths: dict[str, tuple[int, ...]] = {}
        same: dict[tuple[int, ...], tuple[int, ...]] = {}  # most beginnings share their lengths with others
        for word in frequencies:
            own = self.lengths.get(word[:3], PAIR)
            if len(word) > 2 and len(word) not in own:
                own = tuple(sorted((*own, len(word))))
                self.lengths[word[:3]] = same.setdefault(own, own)
        self.known: dict[str, list[str]] = {}

    def cut(self, run: str) -> list[str]:
        """The most probable words and single characters of a text without white space."""
        frequencies, weight, lengths, end = self.frequencies, self.weight, self.lengths, len(run)
        best, step = [0.0] * (end + 1), [1] * end
        for at in range(end - 1, -1, -1):
            value = best[at + 1] + weight[frequencies.get(run[at], 1)]
            for n in lengths.get(run[at:at + 3], PAIR):
                if at + n > end:
                    break
                seen = frequencies.get(run[at:at + n])
                if seen is not None and weight[seen] + best[at + n] > value:
                    value, step[at] = weight[seen] + best[at + n], n
            best[at] = value
        words, at = [], 0
        while at < end:
            words.append(run[at:at + step[at]])
            at += step[at]
        return words

    def segment(self, text: str | None) -> tuple[list[str], float]:
        """Tokens of a whole text and the logarithm of their probability; runs of ASCII letters and digits add 0."""
        tokens: list[str] = []
        values: list[float] = []
        for run in RUNS.findall(text or ""):
            if run[0].isascii() and run[0].isalnum():
                tokens.append(run)
                continue
            words = self.known.get(run)
            if words is None:
                words = self.cut(run)
                if len(run) <= 16:  # markup and short phrases come back all the time
                    if len(self.known) >= KNOWN_RUNS:
                        self.known.clear()
                    self.known[run] = words
            tokens += words
            values += [self.weight[self.frequencies.get(w, 1)] for w in words]
        return tokens, math.fsum(values)


def usable_words(dictionary: DataFrame) -> DataFrame:
    """``word, freq`` of the entries that can stand in Chinese text: no ASCII letters, digits or white space."""
    return dictionary.select("word", "freq").where((F.col("freq") >= 1) & F.col("word").rlike(r"\A[^A-Za-z0-9 \t\n\x0B\f\r]+\z"))


def most_probable_words(pages: DataFrame, dictionary: DataFrame, id_col: str = "_id", text: str | Column = "html") -> DataFrame:
    """``id_col, tokens, log_probability`` for every row of ``pages``.

    ``dictionary(word, freq)`` is reference data of at most ``MAX_WORDS`` usable words. ASCII white space separates
    tokens and is dropped, a run of ASCII letters and digits is one token, and every other character lands in one
    word or stands alone. Null and empty texts have no tokens and the value 0.
    """
    words = usable_words(dictionary).limit(MAX_WORDS + 1).collect()
    if len(words) > MAX_WORDS:
        raise ValueError(f"the dictionary has more than {MAX_WORDS} words")
    frequencies = {r["word"]: r["freq"] for r in words}
    del words  # the rows take more memory than the graph
    shared = pages.sparkSession.sparkContext.broadcast(WordGraph(frequencies))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = shared.value  # a worker loads it once for all of its tasks
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                tokens, values = zip(*map(graph.segment, part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(tokens, pa.list_(pa.string())), pa.array(values, pa.float64())],
                    names=[id_col, "tokens", "log_probability"])
        graph.known.clear()  # the worker keeps only the words for its next tasks

    id_type = pages.schema[id_col].dataType.simpleString()
    text = F.col(text) if isinstance(text, str) else text
    return pages.select(id_col, text.alias("_text")).mapInArrow(run, f"`{id_col}` {id_type}, tokens array<string>, log_probability double")
