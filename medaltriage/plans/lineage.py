"""Lineage jobs over the registered tables and their edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medaltriage.operators import causes as C
from medaltriage.operators import lineage as L
from medaltriage.sources.tables import source_table


def lineage_table(spark: SparkSession, root: str) -> DataFrame:
    return L.lineage_table(source_table(spark, root, "catalog_tables"),
                           source_table(spark, root, "catalog_edges"))


def lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    return L.lineage_closure(source_table(spark, root, "catalog_edges"))


def lineage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every table whose next refresh is at risk from open errors upstream of it."""
    return L.lineage_impact(*(source_table(spark, root, name) for name in ("error_log", "error_targets", "table_edges")))


def trace_root_causes(spark: SparkSession, root: str) -> DataFrame:
    """Where the trouble behind every open error on a table began."""
    return C.trace_root_causes(*(source_table(spark, root, name) for name in ("error_log", "error_targets", "table_edges")))


# --- the same results as DuckDB SQL over the input tables (registered as views) ---------

LINEAGE_TABLE_SQL = (
    "WITH e AS (SELECT DISTINCT source, target FROM catalog_edges), "
    "up AS (SELECT target AS table_name, list_sort(list(source)) AS upstream FROM e GROUP BY target), "
    "down AS (SELECT source AS table_name, list_sort(list(target)) AS downstream FROM e GROUP BY source) "
    "SELECT t.table_name, t.layer, t.purpose, COALESCE(up.upstream, []) AS upstream, "
    "COALESCE(down.downstream, []) AS downstream FROM catalog_tables t "
    "LEFT JOIN up ON t.table_name = up.table_name LEFT JOIN down ON t.table_name = down.table_name")

LINEAGE_CLOSURE_SQL = (
    "WITH RECURSIVE e AS (SELECT DISTINCT source, target FROM catalog_edges), "
    "n AS (SELECT COUNT(*) AS nodes FROM (SELECT source FROM e UNION SELECT target FROM e)), "
    "walk(table_name, related, hops) AS (SELECT source, target, 1 FROM e UNION "
    "SELECT w.table_name, e.target, w.hops + 1 FROM walk w JOIN e ON w.related = e.source "
    "WHERE w.hops < (SELECT nodes FROM n)), "
    "down AS (SELECT table_name, related, MIN(hops) AS hops FROM walk GROUP BY 1, 2) "
    "SELECT table_name, 'downstream' AS direction, related, CAST(hops AS INTEGER) AS hops FROM down "
    "UNION ALL SELECT related, 'upstream', table_name, CAST(hops AS INTEGER) FROM down")

LINEAGE_IMPACT_SQL = (
    "WITH RECURSIVE e AS (SELECT DISTINCT source, target FROM table_edges), "
    "s AS (SELECT DISTINCT t.table_name FROM error_targets t JOIN error_log l USING (error_id, timestamp) WHERE l.status = 'open'), "
    "walk(table_name, at_risk, hops) AS (SELECT s.table_name, e.target, 1 FROM s JOIN e ON e.source = s.table_name UNION "
    "SELECT w.table_name, e.target, w.hops + 1 FROM walk w JOIN e ON w.at_risk = e.source WHERE w.hops < 70) "
    "SELECT table_name, at_risk, CAST(MIN(hops) AS INTEGER) AS hops FROM walk GROUP BY 1, 2")

TRACE_ROOT_CAUSES_SQL = (
    "WITH RECURSIVE up(u, t) AS (SELECT source, target FROM table_edges UNION SELECT e.source, up.t FROM table_edges e JOIN up ON e.target = up.u), "
    "x AS (SELECT DISTINCT error_id, timestamp, table_name FROM error_targets SEMI JOIN error_log USING (error_id, timestamp)), "
    "c AS (SELECT x.*, y.error_id AS c_id, y.timestamp AS c_time, y.table_name AS c_table, ROW_NUMBER() OVER ("
    "PARTITION BY x.error_id, x.timestamp, x.table_name ORDER BY y.timestamp DESC, y.table_name, y.error_id) AS place "
    "FROM x JOIN up ON up.t = x.table_name AND up.u <> x.table_name JOIN x y ON y.table_name = up.u "
    "AND y.timestamp < x.timestamp AND y.timestamp >= x.timestamp - INTERVAL 24 HOUR), "
    "r(error_id, timestamp, table_name, root_error_id, root_timestamp, root_table, steps) AS ("
    "SELECT error_id, timestamp, table_name, error_id, timestamp, table_name, 0 FROM x UNION ALL "
    "SELECT r.error_id, r.timestamp, r.table_name, c.c_id, c.c_time, c.c_table, r.steps + 1 FROM r JOIN c ON c.place = 1 "
    "AND c.error_id = r.root_error_id AND c.timestamp = r.root_timestamp AND c.table_name = r.root_table) "
    "SELECT error_id, timestamp, table_name, root_error_id, root_timestamp, root_table, steps FROM r "
    "SEMI JOIN (SELECT * FROM error_log WHERE status = 'open') o USING (error_id, timestamp) "
    "QUALIFY ROW_NUMBER() OVER (PARTITION BY error_id, timestamp, table_name ORDER BY steps DESC) = 1")
