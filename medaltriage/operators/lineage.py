"""Table lineage: direct neighbours and the transitive closure of the edge table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lineage_table(tables: DataFrame, edges: DataFrame) -> DataFrame:
    """Per registered table: layer, purpose, and sorted distinct direct upstream and
    downstream names (empty arrays when none; a self-loop puts a table in both)."""
    distinct_edges = edges.select("source", "target").distinct()
    upstream = (distinct_edges.groupBy(F.col("target").alias("table_name"))
                .agg(F.sort_array(F.collect_set("source")).alias("upstream")))
    downstream = (distinct_edges.groupBy(F.col("source").alias("table_name"))
                  .agg(F.sort_array(F.collect_set("target")).alias("downstream")))
    empty = F.array().cast("array<string>")
    return (tables.join(upstream, "table_name", "left").join(downstream, "table_name", "left")
            .select("table_name", "layer", "purpose",
                    F.coalesce("upstream", empty).alias("upstream"),
                    F.coalesce("downstream", empty).alias("downstream")))


def reachable(edges: DataFrame, starts: DataFrame | None = None, compact_every: int = 8) -> DataFrame:
    """(table_name, related, hops) for every node reachable from ``table_name`` along
    ``source -> target`` edges, with the fewest hops.  ``starts`` (column source) limits where
    paths begin.

    Semi-naive breadth-first search: each round joins only the newly reached pairs with the
    edges and keeps the pairs that no recent round reached.  Older pairs are looked up every
    ``compact_every`` rounds and at the end, so that long paths don't shuffle all of them once
    per round; a pair that was reached again in between has more hops than before, and goes.
    Each round's new pairs are checkpointed in the shared checkpoint folder, and so are the
    older ones, so the plan stays small however long the paths; the loop ends when nothing new
    is left.
    """
    pair = ["table_name", "related"]
    step = edges.select("source", "target").distinct().checkpoint(eager=True)
    first = step if starts is None else step.join(starts, "source", "left_semi")
    first = first.select(F.col("source").alias("table_name"), F.col("target").alias("related"),
                         F.lit(1).alias("hops")).checkpoint(eager=True)
    onward, ends = step.filter("target IS NOT NULL"), step.filter("target IS NULL")
    frontier = recent = first.filter("related IS NOT NULL")
    older = recent.limit(0)
    for round_no in count(1):
        extended = _one_step_on(frontier, onward).dropDuplicates(pair)
        frontier = extended.join(recent, pair, "left_anti").checkpoint(eager=True)
        recent = recent.unionByName(frontier)
        ended = frontier.isEmpty()
        if ended or round_no % compact_every == 0:
            if round_no > compact_every:
                # Stored first, as one table: a union would be joined part by part, each with all older pairs.
                recent = recent.checkpoint(eager=True).join(older, pair, "left_anti").checkpoint(eager=True)
            older = older.unionByName(recent.filter(F.col("hops") <= round_no)).checkpoint(eager=True)
            frontier = recent = recent.filter(F.col("hops") > round_no)
            if ended or frontier.isEmpty():
                break
    if ends.isEmpty():
        return older
    # An edge to NULL leads nowhere, and each distance at which one is met is a row.
    return older.unionByName(first.filter("related IS NULL")).unionByName(_one_step_on(older, ends).distinct())


def _one_step_on(reached: DataFrame, step: DataFrame) -> DataFrame:
    return (reached.join(step, reached["related"] == step["source"])
            .select("table_name", F.col("target").alias("related"), (F.col("hops") + 1).alias("hops")))


def lineage_closure(edges: DataFrame) -> DataFrame:
    """(table_name, direction, related, hops): every table upstream (edges followed
    backwards) and downstream of each table, with the shortest distance."""
    down = reachable(edges).withColumn("hops", F.col("hops").cast("int"))
    return (down.select("table_name", F.lit("downstream").alias("direction"), "related", "hops")
            .unionByName(down.select(F.col("related").alias("table_name"), F.lit("upstream").alias("direction"),
                                     F.col("table_name").alias("related"), "hops")))


def lineage_impact(log: DataFrame, targets: DataFrame, edges: DataFrame) -> DataFrame:
    """(table_name, at_risk, hops): every table downstream of a table with open errors.

    An error belongs to a table when both its id and its time are listed for it.  Only paths
    that start at such tables are followed."""
    opened = log.filter(F.col("status") == "open").select("error_id", "timestamp")
    failing = targets.join(opened, ["error_id", "timestamp"], "left_semi").select(F.col("table_name").alias("source")).distinct()
    return (reachable(edges, failing).select("table_name", F.col("related").alias("at_risk"), F.col("hops").cast("int").alias("hops")))
