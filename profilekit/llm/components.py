"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``links`` (``u``, ``v``).

    Each round moves links toward smaller nodes: first every node ties its
    larger neighbours to its smallest one, then every node ties its smaller
    neighbours to the smallest of them. Both keep what is connected, and after a
    few rounds, even for long chains, every node hangs on its root. Links are
    never more than at the start.
    """
    links = stored(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        near = stored(both.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("at"), F.least("u", "v").alias("low")), "links_near")
        larger = both.join(near, F.col("u") == F.col("at")).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        larger = stored(larger, "links_larger")
        near = stored(larger.groupBy("u").agg(F.min("v").alias("low")).withColumnRenamed("u", "at"), "links_near")
        smaller = larger.join(near, F.col("u") == F.col("at")).select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        links = stored(smaller.distinct(), "links")
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(links.select("v", "v").distinct())
