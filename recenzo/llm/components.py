"""Connected components of a graph of links, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recenzo.llm.tables import saved


def connect(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``. Each step hangs the neighbours of a node on the
    smallest of them, first the larger and then the smaller neighbours, until every
    component is a star; long chains shorten by a constant factor a step. Only links
    are moved, never a node's whole neighbourhood at once.
    """
    low, high = F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")
    stars = saved(links.filter("a != b").select(high, low).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        wide = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b").distinct()
        smallest = wide.groupBy("a").agg(F.min("b").alias("least"))
        hung = wide.join(smallest, "a")
        stars = saved(
            hung.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest).distinct(), "links"
        )
