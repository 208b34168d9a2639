"""Word lists (stop words, segmentation dictionaries) as DataFrames.

A list file is UTF-8 text with one entry per line.  Lines are cleaned of
leading and trailing ASCII whitespace only, so an ideographic space stays a
real entry, and case is kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mooclens.functions.text import ASCII_WHITESPACE

# The English stop words that Spark ML's StopWordsRemover removes by default.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her
hers herself it its itself they them their theirs themselves what which who whom this that these
those am is are was were be been being have has had having do does did doing a an the and but if or
because as until while of at by for with about against between into through during before after
above below to from up down in out on off over under again further then once here there when where
why how all any both each few more most other some such no nor not only own same so than too very s
t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't
weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't
couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's
would
""".split())


def clean_entry(line: Column) -> Column:
    return F.btrim(line, F.lit(ASCII_WHITESPACE))


def clean_word_list(lines: DataFrame, line_col: str = "line", extra: Iterable[str] = ()) -> DataFrame:
    """Distinct cleaned entries of a list of lines, plus configured ``extra`` words (column ``word``)."""
    spark = lines.sparkSession
    words = (lines.select(clean_entry(F.col(line_col)).alias("word"))
                  .where(F.col("word").isNotNull() & (F.col("word") != "")))
    extra = [w for w in extra if w is not None]
    if extra:
        words = words.unionByName(spark.createDataFrame([(w,) for w in extra], "word string"))
    return words.distinct()


def stop_words_from_table(table: DataFrame, list_name: str = "zh", extra: Iterable[str] = ()) -> DataFrame:
    """One list of a ``(list_name, line_no, line)`` table, cleaned as a word list."""
    return clean_word_list(table.where(F.col("list_name") == list_name), "line", extra)


def read_word_list(spark: SparkSession, path: str, extra: Iterable[str] = ()) -> DataFrame:
    """Read a UTF-8 word-list file, one entry per line, into cleaned distinct words."""
    lines = spark.read.option("wholetext", False).text(path)
    return clean_word_list(lines, "value", extra)
