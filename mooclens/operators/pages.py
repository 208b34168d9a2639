"""Cleaning of the crawled-page collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mooclens.functions import text as tx
from mooclens.functions.dates import ntz_literal, to_date
from mooclens.operators.longest_match import Entries, map_with_entries
from mooclens.sources.keyed_tables import KeyedTable


def scrub_update(pages: DataFrame, columns=("title", "html"), flag: str = "hasChange") -> DataFrame:
    """The page collection after the in-place scrub: text columns scrubbed, ``flag`` true on every row.

    No row is added or removed and every other column keeps its value.
    """
    out = pages.withColumns({c: tx.scrub(F.col(c)) for c in columns})
    return out.withColumn(flag, F.lit(True))


def clean_stored_pages(table: KeyedTable, run_date: dt.date | str | None = None) -> None:
    """Scrub title and text of stored pages and flag them, in place; all other columns keep their values.

    With a ``run_date`` only pages that are not flagged yet and were fetched on that date or earlier are cleaned, so
    running a date again, or dates in another order, changes nothing more.
    """
    where = F.lit(True)
    if run_date is not None:
        end = dt.datetime.combine(to_date(run_date) + dt.timedelta(days=1), dt.time())
        where = ~F.coalesce("hasChange", F.lit(False)) & (F.col("fetched_at") < ntz_literal(end))
    table.update({"title": tx.scrub(F.col("title")), "html": tx.scrub(F.col("html")), "hasChange": F.lit(True)}, where)


def scrub_diff(pages: DataFrame, id_col: str = "_id") -> DataFrame:
    """``_id, title_changed, html_changed``: whether the scrub alters each value (null counts as unchanged)."""
    def changed(c: str):
        return F.coalesce(tx.scrub(F.col(c)) != F.col(c), F.lit(False)).alias(f"{c}_changed")
    return pages.select(id_col, changed("title"), changed("html"))


def effective_rules(rules: DataFrame) -> DataFrame:
    """Non-empty patterns; a pattern listed twice keeps the rule with the smallest id."""
    return (rules.where(F.col("pattern").isNotNull() & (F.col("pattern") != ""))
                 .groupBy("pattern")
                 .agg(F.min_by("replacement", "rule_id").alias("replacement")))


def replace_with_rules(pages: DataFrame, rules: DataFrame, id_col: str = "_id", text_col: str = "html") -> DataFrame:
    """``_id, text``: the page text with the rules applied in one left-to-right pass, the longest pattern first."""
    mapping = {r["pattern"]: r["replacement"] for r in effective_rules(rules).collect()}
    return map_with_entries(pages, id_col, F.col(text_col), mapping, "text", "string", Entries.replace)
