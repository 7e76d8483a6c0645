"""Connected components of a link table that may hold very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.session import write_and_read


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    Each pass hangs all neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones, so a chain shortens by a constant
    factor and a group ends as a star around its smallest node.  A node's
    neighbours are only ever reduced to their minimum, never gathered, and
    each pass is written to the shared work folder, which keeps plans short
    and survives lost executors.
    """
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    stars = write_and_read(links.where(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.select(F.col("high").alias("hub"), F.col("low").alias("node")).unionAll(stars.select("low", "high"))
        least = both.groupBy("hub").agg(F.least("hub", F.min("node")).alias("low"))
        larger = both.where("node > hub").join(least, "hub").select(F.col("node").alias("high"), "low").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
        stars = write_and_read(smaller.select("link.*").where("high > low").distinct(), "links")
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.toDF("node", "component").unionAll(roots)
