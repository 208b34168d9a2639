"""A ledger of quality rules: every rule is evaluated once and kept as one bit beside the measurements.

Policies are named sets of rules, so a new policy version, or the question what a rule alone rejects, is
answered from the stored bits without reading any text again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
WINDOW = 3

# Rule number (its bit) -> name and failing condition over the measurements. Numbers are never reused.
RULES: dict[int, tuple[str, Callable[[], Column]]] = {
    0: ("few_words", lambda: F.col("n_words") < 50),
    1: ("repeated_words", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    2: ("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    3: ("capitals", lambda: 10 * F.col("n_capitals") > 3 * F.col("word_chars")),
    4: ("exclamations", lambda: 10 * F.col("n_exclamations") > 2 * F.col("n_words")),
    5: ("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    6: ("word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words"))
        | (F.col("word_chars") > 15 * F.col("n_words"))),
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "prose": ("few_words", "repeated_words", "symbols", "capitals", "exclamations", "repeated_lines", "word_length"),
}


def bits(rules: Iterable[str]) -> int:
    """The bit mask of named rules."""
    number = {name: bit for bit, (name, _) in RULES.items()}
    return sum(1 << number[name] for name in set(rules))


def repeated_window_words(words: Column, windows: Column) -> Column:
    """How many words lie in a window found at least twice, its first place included."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # a window equals its neighbour in sorted order exactly if it is repeated
    same = F.zip_with(F.slice(placed, 1, F.size(windows) - 1), F.slice(placed, 2, F.size(windows) - 1),
                      lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.array_distinct(F.flatten(F.filter(same, lambda p: p.isNotNull())))
    covered = F.flatten(F.transform(places, lambda i: F.array(*(i + k for k in range(WINDOW)))))
    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
             .otherwise(F.size(F.array_distinct(covered))))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of each whole text; a null text has no words.

    Words are runs of characters other than ASCII white space.  Repeated rows are measured each, and columns
    other than ``id_col`` and ``text_col`` are left out.
    """
    def without(pattern: str) -> Column:
        return F.char_length(F.regexp_replace("joined", pattern, ""))

    word = F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(SPACE_CHARS))
    split = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("body"),
                        F.when(word == "", F.array().cast("array<string>")).otherwise(F.split(word, SPACE)).alias("words"))
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))))
    lines = F.filter(F.split("body", "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    cut = split.select(id_col, "words", F.array_join("words", "").alias("joined"), lines.alias("lines"),
                       F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"))
    return cut.select(
        id_col,
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length("joined").cast("bigint").alias("word_chars"),
        without(r"[^#*$%&|<>]+").cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("words"), F.col("windows")).cast("bigint").alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        without(r"\P{Lu}+").cast("bigint").alias("n_capitals"),
        without("[^!]+").cast("bigint").alias("n_exclamations"))


def build_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``measure`` plus ``failed_rules``: bit ``k`` is set if rule ``k`` rejects the text.

    Store the ledger before filtering it (``stored_ledger``): Spark moves a filter below the measurements and
    would evaluate them again for each rule.
    """
    failed = sum((F.when(rule(), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, rule) in RULES.items()), F.lit(0))
    return measure(docs, id_col, text_col).withColumn("failed_rules", failed.cast("bigint"))


def stored_ledger(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ledger written to ``path`` and read back, for policies, ablations and later versions of both."""
    build_ledger(docs, id_col, text_col).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many texts fail it, how many fail it alone, and how many would pass without it."""
    mask = bits(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"))
                      for bit, (name, _) in RULES.items() if mask >> bit & 1))
    each = patterns.select("failed", "count", F.inline(rules))
    hits = F.col("failed").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed") == F.col("bit")
    return each.groupBy("rule").agg(
        F.sum(F.when(hits, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(alone, F.col("count")).otherwise(0)).alias("failed_alone"),
        F.sum(F.when(alone | (F.col("failed") == 0), F.col("count")).otherwise(0)).alias("passing_without"))
