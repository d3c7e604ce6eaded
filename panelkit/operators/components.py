"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (``a``, ``b``) to the smallest node it can reach: ``node``, ``root``.

    Alternates two steps until nothing changes: every node's larger neighbours are hung on
    its smallest neighbour, then its smaller ones are.  Stars need one turn, paths of n nodes
    about log n.  Each turn is written out, so lost executors don't restart the loop.
    """
    small = lambda df: df.select(F.least("a", "b").alias("v"), F.greatest("a", "b").alias("u")).where("u > v").distinct()
    own = Window.partitionBy("u")
    now, before = stored(small(edges)), None
    while True:
        state = now.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = now.select("u", "v").union(now.select("v", "u"))
        large = both.withColumn("m", F.least("u", F.min("v").over(own))).where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        lower = small(large).withColumn("m", F.min("v").over(own))
        hung = lower.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
        now = stored(small(hung))
