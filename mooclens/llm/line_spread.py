"""Removal of boilerplate lines: lines that stand on many distinct sites.

Each line's sites are gathered in HyperLogLog sketches, which merge map-side and after the shuffle. Only lines
whose estimate lies near the threshold are counted exactly, so the decision is exact at a sketch's cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mooclens.llm.quality_ledger import SPACE_CHARS
from mooclens.storage import ensure_checkpoint_dir

MIN_SITES = 10
SKETCH_LOG_SIZE = 12  # standard error of about 1.6 %
MARGIN = 0.1  # six standard errors: estimates further from the threshold are decided by the sketch
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
SHORT_WORDS = 2  # lines of so few words get spread by chance in a large corpus, such as "}" or "Yes."


def line_hash(line: Column) -> Column:
    """The hash of a line without ASCII white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(SPACE_CHARS))
    return F.when(bare != "", F.xxhash64(bare))


def spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source",
                 text_col: str = "text") -> DataFrame:
    """``line``: hashes of the lines found on at least ``min_sites`` distinct sites; a null site counts for none."""
    own = F.array_distinct(F.transform(F.split(text_col, "\n"), line_hash))
    lines = (docs.where(F.col(site_col).isNotNull())
                 .select(F.col(site_col).cast("string").alias("site"), F.explode(own).alias("line"))
                 .where(F.col("line").isNotNull()))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG_SIZE))
    ensure_checkpoint_dir(docs.sparkSession)
    likely = (lines.groupBy("line").agg(estimate.alias("sites"))
                   .where(F.col("sites") >= min_sites * (1 - MARGIN) - 1).checkpoint())
    clear = F.col("sites") > min_sites * (1 + MARGIN) + 1
    exact = (lines.join(likely.where(~clear).select("line"), "line", "left_semi")
                  .groupBy("line").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return likely.where(clear).select("line").unionByName(exact.select("line"))


def has_more_words(line: Column, words: int) -> Column:
    """Whether a line has more than so many words; scripts without spaces count two characters as one."""
    return F.rlike(line, F.lit(rf"^(?:\s*+(?:[{UNSPACED}]{{1,2}}+\p{{P}}*+|[^\s{UNSPACED}]++)){{{words + 1}}}"))


def _size(places: Column) -> Column:
    return F.aggregate(places, F.lit(0).cast("bigint"), lambda total, place: total + place["_size"])


def remove_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, id_col: str = "doc_id",
                        site_col: str = "source", text_col: str = "text", short_words: int = 0) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text_col``; every row and column stays.

    A spread line is boilerplate, and goes from every text, if most texts that hold it consist mainly of other,
    unspread lines. One mostly found among other spread lines belongs to a copied document and stays, for
    near-duplicate removal to decide. So does a text of which nothing would be left. Null and empty texts and
    blank lines stay. Rows with equal id and text are treated alike.

    Lines of up to ``short_words`` words go only in an unbroken run of spread lines with longer boilerplate in it,
    and don't count when a text is judged. ``SHORT_WORDS`` suits corpora of any size.
    """
    key = F.struct(F.col(id_col), F.xxhash64(text_col))
    places = docs.select(key.alias("_key"), F.char_length(text_col).alias("_chars"),
                         F.posexplode(F.split(text_col, "\n")).alias("_at", "_line"))
    found = (places.select("_key", "_chars", "_at", F.char_length("_line").alias("_size"),
                           has_more_words(F.col("_line"), short_words).alias("_long"), line_hash(F.col("_line")).alias("line"))
                   .join(spread_lines(docs, min_sites, site_col, text_col), "line"))
    long = F.filter("_found", lambda place: place["_long"])
    short = F.filter("_found", lambda place: ~place["_long"])
    # in order, places of an unbroken run are equally far ahead of their index
    runs = F.transform(F.array_sort("_found"), lambda place, i: place.withField("_run", place["_at"] - i))
    texts = (found.groupBy("_key", "_chars").agg(F.collect_set(F.struct("_at", "_size", "_long", "line")).alias("_found"))
                  .where(F.exists("_found", lambda place: place["_long"]))
                  .select("_key", runs.alias("_found"), (2 * _size(long) <= F.col("_chars") - _size(short)).alias("_own"))
                  .checkpoint())
    boilerplate = (texts.select("_own", F.explode(F.array_distinct(long["line"])).alias("line"))
                        .groupBy("line").agg(F.count_if("_own").alias("own"), F.count("*").alias("all"))
                        .where(2 * F.col("own") > F.col("all")).select("line", F.lit(True).alias("_cut")))
    cuts = (texts.select("_key", F.inline("_found")).join(boilerplate, "line", "left")
                 .groupBy("_key", "_run")
                 .agg(F.bool_or("_cut").alias("_cut"), F.collect_list(F.when(F.col("_cut") | ~F.col("_long"), F.col("_at"))).alias("_places"))
                 .where("_cut").groupBy("_key").agg(F.flatten(F.collect_list("_places")).alias("_places")))
    # the row travels as one column, so that no name in it can clash
    text = F.col(f"_row.`{text_col}`")
    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), key.alias("_key")).join(cuts, "_key", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_places")
    rest = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    cleaned = F.when(F.btrim("_rest", F.lit(SPACE_CHARS)) != "", F.col("_rest")).otherwise(text)
    return (joined.withColumn("_lines", F.when(F.col("_places").isNotNull(), F.split(text, "\n"))).withColumn("_rest", rest)
                  .select(*((cleaned if c == text_col else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns)))
