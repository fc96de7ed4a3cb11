"""Connected components of a link table, by alternating star contractions.

Each round links every node to the smallest node it can see (first over its
larger neighbours, then over its smaller ones), as in the two-phase star
algorithm of Kiveris and others (2014).  A component ends as a star around
its smallest node.  Minima are partial aggregates, so a node with very many
links never loads one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored


def _around_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _around_smaller(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node, its component being the smallest node in it.

    ``links`` has two columns of node ids; direction, repeats and self-links do
    not matter, and links with a null end are ignored.  Nodes without links to
    another node are not returned.
    """
    left, right = links.columns
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct()
    links = stored(links, "links")
    mark = None
    while True:
        links = stored(_around_smaller(_around_larger(links).distinct()).where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = state
