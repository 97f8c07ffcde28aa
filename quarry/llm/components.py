"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import settled


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (``node``, ``component``); ``links`` has columns ``a`` and ``b``.

    Every round hangs each node's larger neighbours, then its smaller ones,
    below its smallest neighbour, until only stars are left; the number of
    rounds grows with the logarithm of the longest path. No node's links meet
    in one task: they are reduced to a minimum and joined back. Links of a
    node with itself and NULL ends are ignored.
    """
    star = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = star.unionAll(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        star = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = star.groupBy("a").agg(F.min("b").alias("low"))
        star = star.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        star = settled(star.select("link.*").where("a <> b").distinct(), "links")
        now = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
