"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medaltriage.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (columns a, b); component is the smallest
    id reachable.

    Alternates two steps until nothing changes: every node first hangs its larger
    neighbours, then its smaller ones, below its smallest neighbour.  Trees flatten to
    stars in a logarithmic number of rounds.  Minima are aggregated before their shuffle
    and the joins are plain equi-joins, so a node with very many neighbours is split by
    adaptive execution.
    """
    def minima(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))

    links = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "components")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(minima(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b").distinct())
        small = large.join(minima(large), "a")
        links = stage(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(small.select("a", F.col("low").alias("b"))).filter("a > b").distinct(), "components")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))
