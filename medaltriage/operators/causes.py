"""Root causes: errors traced back through earlier errors on upstream tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["error_id", "timestamp", "table_name"]


def upstream_tables(edges: DataFrame) -> DataFrame:
    """(upstream, table_name) for every table and those it is built from, however indirectly.

    Each round extends the paths found last by all paths known, so their length doubles and a
    chain of n tables takes log n rounds."""
    paths = edges.select(F.col("source").alias("upstream"), F.col("target").alias("table_name")).distinct().checkpoint(eager=True)
    latest = paths
    while not latest.isEmpty():
        longer = latest.join(paths.select(F.col("upstream").alias("table_name"), F.col("table_name").alias("_end")), "table_name")
        latest = (longer.select("upstream", F.col("_end").alias("table_name")).distinct()
                  .join(paths, ["upstream", "table_name"], "left_anti").checkpoint(eager=True))
        paths = paths.unionByName(latest).checkpoint(eager=True)
    return paths.filter("upstream <> table_name")


def time_lines(errors: DataFrame, upstream: DataFrame, hours: int = 24) -> DataFrame:
    """(line, busy, day, timestamp, cause, table_name): the time lines, cut by day, on which errors
    (rows with a ``table_name``) meet their possible causes (rows with a ``cause``).

    An upstream table with fewer errors
    than the table below it puts them on that table's line.  One with more keeps a line of its own,
    where the table below looks up its errors.  So a pair of tables costs as many rows as the one
    with fewer errors has, also where every table is built from a busy one."""
    day = F.unix_date(F.to_date("timestamp"))
    first = errors.groupBy("table_name", "timestamp").agg(F.min("error_id").alias("error_id")).checkpoint(eager=True)
    above = first.withColumnRenamed("table_name", "upstream")
    pairs = (upstream.join(first.groupBy("table_name").agg(F.count(F.lit(1)).alias("_below")), "table_name")
             .join(above.groupBy("upstream").agg(F.count(F.lit(1)).alias("_above")), "upstream").checkpoint(eager=True))
    quiet, busy = pairs.filter("_above <= _below").select("upstream", "table_name"), pairs.filter("_above > _below").select("upstream", "table_name")

    error = F.struct("error_id", "timestamp", F.col("upstream").alias("table_name")).alias("cause")
    causes = (above.join(quiet, "upstream").select(F.col("table_name").alias("line"), F.lit(False).alias("busy"), "timestamp", error)
              .unionByName(above.join(busy, "upstream", "left_semi").select(F.col("upstream").alias("line"), F.lit(True).alias("busy"), "timestamp", error))
              .withColumn("day", F.explode(F.sequence(day, day + (hours + 23) // 24))))
    looked_up = (first.select(F.col("table_name").alias("line"), F.lit(False).alias("busy"), "timestamp", "table_name")
                 .unionByName(first.join(busy, "table_name").select(F.col("upstream").alias("line"), F.lit(True).alias("busy"), "timestamp", "table_name"))
                 .withColumn("day", day))
    return causes.unionByName(looked_up, allowMissingColumns=True)


def direct_causes(errors: DataFrame, upstream: DataFrame, hours: int = 24) -> DataFrame:
    """(table_name, timestamp, cause): the latest earlier error on an upstream table within
    ``hours``; of several at that time, the one with the smallest table name, then id."""
    # At equal times errors looked up come first, so that they meet earlier causes only.
    earlier = (Window.partitionBy("line", "busy", "day")
               .orderBy("timestamp", F.col("cause").isNotNull(), F.desc("cause.table_name"), F.desc("cause.error_id"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = (time_lines(errors, upstream, hours).withColumn("cause", F.last("cause", ignorenulls=True).over(earlier))
           .filter(F.col("table_name").isNotNull() & (F.col("cause.timestamp") >= F.col("timestamp") - F.expr(f"INTERVAL {hours} HOURS"))))
    nearest = F.struct((F.col("timestamp") - F.col("cause.timestamp")).alias("age"), F.col("cause.table_name"), F.col("cause.error_id"), "cause")
    return met.groupBy("table_name", "timestamp").agg(F.min(nearest)["cause"].alias("cause"))


def trace_root_causes(log: DataFrame, targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Per open error on a table, the error at the start of its chain of causes, and ``steps``,
    the number of causes followed.  An error without a cause is its own root.

    Every round replaces an error's root so far by that one's root, so a chain of n errors takes
    log n rounds."""
    logged = log.select("error_id", "timestamp").distinct()
    errors = (targets.select(*KEY).distinct().join(logged, ["error_id", "timestamp"], "left_semi")
              .withColumn("node", F.monotonically_increasing_id()).checkpoint(eager=True))
    causes = direct_causes(errors, upstream_tables(edges))
    node_of = errors.select(F.struct(*KEY).alias("cause"), F.col("node").alias("root"))
    roots = (errors.join(causes.join(node_of, "cause").select("table_name", "timestamp", "root"), ["table_name", "timestamp"], "left")
             .select("node", F.coalesce("root", "node").alias("root"), F.when(F.col("root").isNull(), 0).otherwise(1).alias("steps")).checkpoint(eager=True))
    while True:
        further = roots.filter("steps > 0").select(F.col("node").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"))
        joined = roots.join(further, "root", "left").checkpoint(eager=True)
        if joined.filter("more > 0").isEmpty():
            break
        roots = joined.select("node", F.coalesce("next", "root").alias("root"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
    open_errors = errors.join(log.filter("status = 'open'").select("error_id", "timestamp").distinct(), ["error_id", "timestamp"], "left_semi")
    start = errors.select(F.col("node").alias("root"), F.col("error_id").alias("root_error_id"), F.col("timestamp").alias("root_timestamp"),
                          F.col("table_name").alias("root_table"))
    return open_errors.join(roots, "node").join(start, "root").select(*KEY, "root_error_id", "root_timestamp", "root_table", "steps")
