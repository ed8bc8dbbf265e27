"""Connected components of a link table, found by star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.storage import stored


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: first every node ties its larger neighbours to the smallest node
    it knows, then its smaller ones. Links run from ``a`` down to ``b``."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of the
    links (``a``, ``b``) but the roots. The rounds grow with the logarithm of the longest
    chain; each is written to shared storage."""
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, seen = None, now.select(mark).first()
    while before != seen and seen[0][0]:
        before, now = seen, stored(_stars(now))
        seen = now.select(mark).first()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
