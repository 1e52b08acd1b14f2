"""Error-log jobs: appends, maintenance rewrites, searches and summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medaltriage.operators import errors as E
from medaltriage.operators import expectations as X
from medaltriage.operators import quality as Q
from medaltriage.operators.spelling import correct_searches as correct_words
from medaltriage.schemas import ERROR_COLUMNS, ERROR_LOG
from medaltriage.session import run_folder, utc_now
from medaltriage.sources.tables import append_table, rewrite_table, scan_table, source_table, update_table

LOG_TABLE = "error_log"
LOG_QUARANTINE = "error_log_quarantine"

# Parameters of the standard searches.
SEARCH_KEYWORDS = ["null", "customer_id"]
SEARCH_LAYER = "silver"
REPORT_DAY = dt.date(2026, 6, 15)
SINCE = dt.datetime(2026, 12, 1)
MONITOR_NOW = dt.datetime(2026, 12, 31)


def error_log(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "error_log")


def append_errors(spark: SparkSession, rows: DataFrame, warehouse: str) -> None:
    """Append rows to the warehouse error log, creating the log when absent."""
    append_table(rows.select(*[F.col(f.name).cast(f.dataType) for f in ERROR_LOG]), warehouse, LOG_TABLE)


def log_errors(spark: SparkSession, errors: DataFrame, warehouse: str,
               now: dt.datetime | None = None) -> DataFrame:
    """Append new errors with generated ids, the logging time and status 'open';
    returns the appended rows.  Existing rows are never rewritten."""
    batch = E.log_errors(errors, now or utc_now()).checkpoint(eager=True)
    append_errors(spark, batch, warehouse)
    return batch


# --- searches and summaries over the log ---------------------------------------------

def search_errors(spark: SparkSession, root: str) -> DataFrame:
    return E.search_errors(error_log(spark, root), SEARCH_KEYWORDS, 10)


def search_errors_in_layer(spark: SparkSession, root: str) -> DataFrame:
    return E.search_errors(error_log(spark, root), SEARCH_KEYWORDS, 10, layer=SEARCH_LAYER)


def errors_on_date(spark: SparkSession, root: str) -> DataFrame:
    return E.errors_on_date(error_log(spark, root), REPORT_DAY)


def errors_since(spark: SparkSession, root: str) -> DataFrame:
    return E.errors_since(error_log(spark, root), SINCE)


def error_history(spark: SparkSession, root: str) -> DataFrame:
    return E.error_history(error_log(spark, root))


def recent_errors(spark: SparkSession, root: str) -> DataFrame:
    return E.recent_errors(error_log(spark, root), 10)


def recent_violations(spark: SparkSession, root: str) -> DataFrame:
    return E.recent_violations(error_log(spark, root), 10)


def common_errors(spark: SparkSession, root: str) -> DataFrame:
    return E.common_errors(error_log(spark, root), 10)


def error_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.error_counts(error_log(spark, root))


def error_stats(spark: SparkSession, root: str) -> DataFrame:
    return E.error_stats(error_log(spark, root))


def error_resolution_summary(spark: SparkSession, root: str) -> DataFrame:
    return E.error_resolution_summary(error_log(spark, root))


def errors_by_layer(spark: SparkSession, root: str) -> DataFrame:
    return E.errors_by_layer(error_log(spark, root))


def error_resolution_time(spark: SparkSession, root: str) -> DataFrame:
    return E.error_resolution_time(error_log(spark, root), source_table(spark, root, "error_updates"))


def errors_by_pipeline(spark: SparkSession, root: str) -> DataFrame:
    return E.errors_by_pipeline(error_log(spark, root))


def daily_error_trend(spark: SparkSession, root: str) -> DataFrame:
    return E.daily_error_trend(error_log(spark, root))


def log_monitor(spark: SparkSession, root: str, warehouse: str | None = None,
                now: dt.datetime = MONITOR_NOW) -> DataFrame:
    """The hourly monitor: the last day's errors by layer, type and status.

    Each group that holds open errors is appended to the warehouse log as one
    ``MonitorAlert`` finding, so the next run of the assistant sees it."""
    warehouse = warehouse or run_folder(spark, "log_monitor")
    summary = E.log_monitor(error_log(spark, root), now).checkpoint(eager=True)
    findings = (summary.filter(F.col("status") == "open")
                .select(F.lit("log_monitor").alias("pipeline_name"), "layer",
                        F.lit("MonitorAlert").alias("error_type"),
                        F.format_string("%d open %s errors in the 24 hours before %s", F.col("errors"),
                                        F.coalesce(F.col("error_type"), F.lit("untyped")),
                                        F.lit(now.isoformat(sep=" "))).alias("error_message"),
                        F.lit(None).cast("string").alias("solution")))
    append_errors(spark, E.log_errors(findings, utc_now()), warehouse)
    return summary


# --- maintenance jobs that rewrite the log ------------------------------------------------

def rewrite_log(spark: SparkSession, root: str, warehouse: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the rows of the warehouse log by what ``change`` makes of them and return the log.
    A warehouse without a log starts from the input log, which itself never changes."""
    rewrite_table(spark, warehouse, LOG_TABLE, lambda log: {LOG_TABLE: change(log)}, error_log(spark, root))
    return scan_table(spark, warehouse, LOG_TABLE)


def update_log(spark: SparkSession, root: str, warehouse: str, changed: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Like :func:`rewrite_log`, for a change to the errors whose ids are in ``changed``: only the
    parts of the log that hold them are written again."""
    update_table(spark, warehouse, LOG_TABLE, "error_id", changed, change, error_log(spark, root))
    return scan_table(spark, warehouse, LOG_TABLE)


def apply_error_updates(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge status updates into the log in place; replaying them changes nothing."""
    updates = source_table(spark, root, "error_updates")
    return update_log(spark, root, warehouse or run_folder(spark, "apply_error_updates"), updates,
                      lambda log: E.apply_error_updates(log, updates))


def resolve_errors(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Mark errors resolved whose ids an update resolved; every other row unchanged."""
    listed = source_table(spark, root, "error_updates").filter(F.col("new_status") == "resolved")
    return update_log(spark, root, warehouse or run_folder(spark, "resolve_errors"), listed, lambda log: E.resolve_errors(log, listed))


def dedupe_error_log(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the log without double appends."""
    return rewrite_log(spark, root, warehouse or run_folder(spark, "dedupe_error_log"), E.dedupe_error_log)


def rekey_error_log(spark: SparkSession, root: str) -> DataFrame:
    return E.rekey_error_log(error_log(spark, root))


def quarantine_error_log(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Set aside log rows breaking a declared log rule: they go to
    ``error_log_quarantine`` with the broken rules, passing rows stay in the log."""
    warehouse = warehouse or run_folder(spark, "quarantine_error_log")
    rules = X.load_rules(source_table(spark, root, "expectation_rules"), "error_log")

    def split(log: DataFrame) -> dict[str, DataFrame]:
        checked = log.withColumn("failed_rules", Q.failed_checks([(r.name, r.violated()) for r in rules]))
        return {LOG_TABLE: checked.filter(F.size("failed_rules") == 0).select(*ERROR_COLUMNS),
                LOG_QUARANTINE: checked.filter(F.size("failed_rules") > 0)}

    return rewrite_table(spark, warehouse, LOG_TABLE, split, error_log(spark, root))[LOG_QUARANTINE]


def suggest_solutions(spark: SparkSession, root: str) -> DataFrame:
    return E.suggest_solutions(error_log(spark, root))


def correct_searches(spark: SparkSession, root: str) -> DataFrame:
    """What was probably meant by the misspelled words typed into the error search."""
    return correct_words(source_table(spark, root, "help_texts").filter("kind = 'error_search'"), error_log(spark, root))


# --- the same results as DuckDB SQL over the input tables (registered as views) ---------

NEWEST_FIRST_SQL = ("timestamp DESC, error_id ASC NULLS FIRST, pipeline_name ASC NULLS FIRST, "
                    "layer ASC NULLS FIRST, error_type ASC NULLS FIRST, error_message ASC NULLS FIRST, "
                    "solution ASC NULLS FIRST, status ASC NULLS FIRST")
SEARCH_COLUMNS_SQL = "error_id, timestamp, layer, error_type, error_message, solution, status"
KEYWORD_MATCH_SQL = ("(error_message LIKE '%null%' OR error_type LIKE '%null%' "
                     "OR error_message LIKE '%customer_id%' OR error_type LIKE '%customer_id%')")

SEARCH_ERRORS_SQL = (f"SELECT {SEARCH_COLUMNS_SQL} FROM error_log WHERE {KEYWORD_MATCH_SQL} "
                     f"ORDER BY {NEWEST_FIRST_SQL} LIMIT 10")

SEARCH_ERRORS_IN_LAYER_SQL = (f"SELECT {SEARCH_COLUMNS_SQL} FROM error_log WHERE {KEYWORD_MATCH_SQL} "
                              f"AND layer = 'silver' ORDER BY {NEWEST_FIRST_SQL} LIMIT 10")

ERRORS_ON_DATE_SQL = (f"SELECT {SEARCH_COLUMNS_SQL} FROM error_log WHERE timestamp >= TIMESTAMP '2026-06-15' "
                      "AND timestamp < TIMESTAMP '2026-06-16' ORDER BY timestamp DESC")

ERRORS_SINCE_SQL = "SELECT * FROM error_log WHERE timestamp >= TIMESTAMP '2026-12-01' ORDER BY timestamp DESC"

ERROR_HISTORY_SQL = "SELECT * FROM error_log ORDER BY timestamp DESC"

RECENT_ERRORS_SQL = f"SELECT * FROM error_log ORDER BY {NEWEST_FIRST_SQL} LIMIT 10"

RECENT_VIOLATIONS_SQL = (f"SELECT * FROM error_log WHERE starts_with(error_type, 'EXPECTATION_VIOLATION_') "
                         f"ORDER BY {NEWEST_FIRST_SQL} LIMIT 10")

COMMON_ERRORS_SQL = (
    "SELECT error_type, layer, COUNT(*) AS occurrence_count, MAX(timestamp) AS last_occurred, "
    "MAX(error_message) AS example_message, MAX(solution) AS solution FROM error_log "
    "GROUP BY error_type, layer "
    "ORDER BY occurrence_count DESC, error_type ASC NULLS FIRST, layer ASC NULLS FIRST LIMIT 10")

ERROR_COUNTS_SQL = "SELECT status, layer, COUNT(*) AS count FROM error_log GROUP BY status, layer"

ERROR_STATS_SQL = (
    "SELECT COUNT(*) AS total_errors, COUNT(*) FILTER (WHERE status = 'open') AS open_errors, "
    "COUNT(*) FILTER (WHERE layer = 'bronze') AS bronze_errors, "
    "COUNT(*) FILTER (WHERE layer = 'silver') AS silver_errors, "
    "COUNT(*) FILTER (WHERE layer = 'gold') AS gold_errors FROM error_log")

ERROR_RESOLUTION_SUMMARY_SQL = (
    "SELECT COUNT(*) AS total_errors, COUNT(*) FILTER (WHERE status = 'open') AS open_errors, "
    "COUNT(*) - COUNT(*) FILTER (WHERE status = 'open') AS resolved_errors FROM error_log")

ERRORS_BY_LAYER_SQL = ("SELECT layer, COUNT(*) AS count FROM error_log GROUP BY layer "
                       "ORDER BY count DESC, layer ASC NULLS FIRST")

DAILY_ERROR_TREND_SQL = (
    "SELECT CAST(timestamp AS DATE) AS day, layer, COUNT(*) AS errors, "
    "COUNT(*) FILTER (WHERE status = 'open') AS open_errors FROM error_log GROUP BY 1, 2")

LOG_MONITOR_SQL = (
    "SELECT layer, error_type, status, COUNT(*) AS errors, MAX(timestamp) AS last_seen FROM error_log "
    "WHERE timestamp >= TIMESTAMP '2026-12-30' AND timestamp < TIMESTAMP '2026-12-31' "
    "GROUP BY layer, error_type, status")

APPLY_ERROR_UPDATES_SQL = (
    "WITH u AS (SELECT DISTINCT update_id, error_id, new_status, updated_at FROM error_updates), "
    "w AS (SELECT error_id, new_status FROM (SELECT *, ROW_NUMBER() OVER "
    "(PARTITION BY error_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1) "
    "SELECT l.error_id, l.timestamp, l.pipeline_name, l.layer, l.error_type, l.error_message, l.solution, "
    "COALESCE(w.new_status, l.status) AS status FROM error_log l LEFT JOIN w ON l.error_id = w.error_id")

RESOLVE_ERRORS_SQL = (
    "SELECT error_id, timestamp, pipeline_name, layer, error_type, error_message, solution, "
    "CASE WHEN error_id IN (SELECT error_id FROM error_updates WHERE new_status = 'resolved') "
    "THEN 'resolved' ELSE status END AS status FROM error_log")

DEDUPE_ERROR_LOG_SQL = "SELECT DISTINCT * FROM error_log"

ERRORS_BY_PIPELINE_SQL = (
    "SELECT pipeline_name, COUNT(*) AS errors, COUNT(*) FILTER (WHERE status = 'open') AS open_errors, "
    "COUNT(DISTINCT layer) AS layers, MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen FROM error_log "
    "GROUP BY pipeline_name ORDER BY errors DESC, pipeline_name ASC NULLS FIRST")

ERROR_RESOLUTION_TIME_SQL = (
    "WITH f AS (SELECT error_id, logged_at, error_type FROM (SELECT error_id, timestamp AS logged_at, error_type, "
    "ROW_NUMBER() OVER (PARTITION BY error_id ORDER BY timestamp, error_type NULLS FIRST) AS rn FROM error_log) "
    "WHERE rn = 1), "
    "r AS (SELECT f.error_id, MIN(u.updated_at) AS resolved_at FROM f JOIN error_updates u ON f.error_id = u.error_id "
    "WHERE u.new_status = 'resolved' AND u.updated_at >= f.logged_at GROUP BY f.error_id), "
    "h AS (SELECT f.error_type, r.resolved_at, (epoch_us(r.resolved_at) - epoch_us(f.logged_at)) / 3.6e9 AS hours "
    "FROM f LEFT JOIN r ON f.error_id = r.error_id) "
    "SELECT error_type, COUNT(*) AS errors, COUNT(resolved_at) AS resolved_errors, AVG(hours) AS mean_hours, "
    "MEDIAN(hours) AS median_hours, MAX(hours) AS max_hours FROM h GROUP BY error_type")

SUGGEST_SOLUTIONS_SQL = (
    "WITH l AS (SELECT *, regexp_replace(lower(error_message), '[0-9]+', '#', 'g') AS m, "
    "COALESCE(solution NOT IN ('', 'Under investigation'), false) AS solved FROM error_log), "
    "k AS (SELECT error_type, m, solution, COUNT(*) AS n FROM l WHERE status = 'resolved' AND solved GROUP BY ALL), "
    "b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY error_type, m ORDER BY n DESC, solution) AS place FROM k) "
    "SELECT l.error_id, l.timestamp, l.error_type, l.error_message, b.solution, COALESCE(b.n, 0) AS support "
    "FROM l LEFT JOIN b ON l.error_type = b.error_type AND l.m = b.m AND b.place = 1 WHERE l.status = 'open' AND NOT l.solved")
