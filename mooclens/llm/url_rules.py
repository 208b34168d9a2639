"""Judging URLs by allow and block rules for a host with its subdomains and the start of a path.

A rule can only fit a URL through one of a few expressions: the last labels of its host with the first folders of
its path, no deeper than any rule goes. URLs that agree in these parts get the same verdict, so each such part is
expanded once. Expressions meet the rules by the first digits of their digest, which keeps the join key short;
the full digest and the rule's own path then confirm the match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # of the hexadecimal digest
SHARES = 32


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column, labels: int) -> Column:
    """The host's last one, two, .. labels, up to ``labels`` of them."""
    last = F.transform(F.sequence(F.lit(1), F.lit(labels)), lambda k: F.call_function("substring_index", host, F.lit("."), -k))
    return F.array_distinct(last)


def path_folders(path: Column, depth: int) -> Column:
    """The starts of a path that end in ``/``, up to ``depth`` of them, and the empty one."""
    if not depth:
        return F.array(F.lit(""))
    starts = F.transform(F.sequence(F.lit(1), F.lit(depth)),
                         lambda k: F.concat(F.call_function("substring_index", path, F.lit("/"), k), F.lit("/")))
    return F.concat(F.array(F.lit("")), F.filter(starts, lambda s: F.startswith(path, s)))


def digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat_ws(" ", host, folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row of ``pages``.

    ``rules(host, path, verdict)`` fit their host and all its subdomains if the URL's path starts with theirs. The
    longest rule that fits decides; of rules for the same host and path, one that blocks wins. ``rule`` is its host
    and path, null if none fits, and then ``default`` is the verdict. Rules without a host, path or verdict are
    left out. Null URLs and those without ``://`` have an empty host and path, which fit no rule. Repeated rows and
    null ids are judged like any other; other columns are left out.
    """
    rules = (rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
                  .where("rule_host != '' and rule_path is not null and verdict is not null")
                  .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict")))  # "block" comes after "allow"
    folder = F.regexp_extract("rule_path", "(?s)^.*/", 0)
    labels, depth, longest = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.length(F.regexp_replace("rule_path", "[^/]", ""))),
        F.max(F.length("rule_path"))).first()
    rules = rules.withColumn("digest", digest(F.col("rule_host"), folder))
    rules = rules.withColumn("key", F.substring("digest", 1, PREFIX_DIGITS))

    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumns({"tail": F.substring_index("host", ".", -(labels or 1)), "head": F.substring("path", 1, longest or 0)})
    expressions = (urls.select("tail", "head").where("tail != ''").distinct()
                       .withColumn("suffix", F.explode(host_suffixes(F.col("tail"), labels or 1)))
                       .withColumn("folder", F.explode(path_folders(F.col("head"), depth or 0)))
                       .select("tail", "head", digest(F.col("suffix"), F.col("folder")).alias("own_digest"))
                       .withColumn("key", F.substring("own_digest", 1, PREFIX_DIGITS)))
    fitting = expressions.join(rules, "key").where((F.col("own_digest") == F.col("digest")) & F.startswith("head", "rule_path"))
    length = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    judged = fitting.groupBy("tail", "head").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), length).alias("found"))
    # a site may hold a large part of all pages, so its rows are spread and its one verdict is repeated for each share
    urls = urls.withColumn("share", (F.monotonically_increasing_id() % SHARES).cast("int"))
    judged = judged.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return urls.join(judged, ["tail", "head", "share"], "left").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
