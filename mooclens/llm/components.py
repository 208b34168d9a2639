"""Connected components of a table of links, by contraction in random order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mooclens.storage import job_dir


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)`` but the smallest of each component, which is ``root``.

    In each round every node joins the first of itself and its neighbours, and the joined nodes become the nodes
    of a smaller graph. The order is that of the nodes at first, which folds stars around their smallest node at
    once, and then a new random one each round, which shrinks any graph by a constant factor, long chains
    included. So all rounds together handle a small multiple of the links. Each round is written to the shared
    checkpoint folder and read again, so a lost executor repeats one round at most.
    """
    path = job_dir(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{name}")

    links = links.where("a != b").select("a", "b")
    edges = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links-0")
    rounds: list[DataFrame] = []
    while not rounds or not edges.isEmpty():
        def place(node: str, number: int = len(rounds)) -> Column:
            return F.struct((F.xxhash64(node, F.lit(number)) if number else F.lit(0)).alias("order"), F.col(node).alias("node"))

        first = edges.groupBy("a").agg(F.min(place("b")).alias("first"))
        joined = stored(first.select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("root")),
                        f"joined-{len(rounds)}")
        rounds.append(joined)
        for end in ("a", "b"):
            edges = edges.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        edges = stored(edges.where("a != b").select("a", "b").distinct(), f"links-{len(rounds)}")

    roots = rounds.pop()
    while rounds:  # a node's root is the root of the node that it joined
        later = roots.select(F.col("node").alias("via"), F.col("root").alias("last"))
        roots = (rounds.pop().withColumnRenamed("root", "via").join(later, "via", "left")
                       .select("node", F.coalesce("last", "via").alias("root")))
    roots = stored(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("least"))
    return roots.join(smallest, "root").where("node != least").select("node", F.col("least").alias("root"))
