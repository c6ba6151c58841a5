"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclab.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a, b) the smallest node it reaches: (node, component).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node next to it.  The
    number of rounds grows with the logarithm of the longest path.  The
    neighbours of a node are never gathered in one place; only their minimum
    is taken, and pre-aggregated before the shuffle.  Each round is written
    to the shared checkpoint folder, so a lost executor costs one round at
    most.  Edges with a null end and loops say nothing and are left out.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return materialize(df.where("hi <> lo").distinct(), "components")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first())

    now = tidy(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("a is not null and b is not null"))
    before, after = None, state(now)
    while after != before:
        both = now.select(F.col("lo").alias("at"), F.col("hi").alias("next")).union(now.select("hi", "lo"))
        near = both.groupBy("at").agg(F.least("at", F.min("next")).alias("least"))
        large = now.join(near, now.lo == near.at).select("hi", F.col("least").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(least, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        now = tidy(small.union(least))
        before, after = after, state(now)
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(now.select("lo", "lo").distinct())
