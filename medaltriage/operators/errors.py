"""The error log: appending, searching, summarizing and maintaining it.

Searches are filters plus a top-k sort (``TakeOrderedAndProject``), summaries are one
partially aggregated ``groupBy`` or a single conditional aggregate, and maintenance
jobs (status merges, de-duplication, re-keying) are joins and aggregates keyed by
``error_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.ids import content_hash, ntz_literal, time_stamp_text, with_copy_ordinal
from medaltriage.functions.joins import spread_join
from medaltriage.functions.rules import DEFAULT_SOLUTION, EXPECTATION_VIOLATION_PREFIX, MEDALLION_LAYERS
from medaltriage.functions.text import like_any_literal
from medaltriage.schemas import ERROR_COLUMNS

SEARCH_COLUMNS = ["error_id", "timestamp", "layer", "error_type", "error_message", "solution",
                  "status"]


def newest_first(columns: list[str] = ERROR_COLUMNS) -> list[Column]:
    """Newest first; equal times by error id, then the other columns ascending."""
    rest = [c for c in columns if c not in ("timestamp", "error_id")]
    return ([F.col("timestamp").desc_nulls_last(), F.col("error_id").asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in rest])


def log_errors(errors: DataFrame, now: dt.datetime) -> DataFrame:
    """Error-log rows for new errors: id ``ERR_<yyyyMMdd_HHmmss>_<suffix>``, the logging
    time, status 'open' and 'Under investigation' where no solution is given.

    The suffix is a digest of the error's content and full logging time, and numbers
    identical errors, so ids are distinct and a rerun of the same batch produces the same ids.
    """
    base = errors.select("pipeline_name", "layer", "error_type", "error_message",
                         F.coalesce(F.col("solution"), F.lit(DEFAULT_SOLUTION)).alias("solution"))
    numbered = with_copy_ordinal(base).withColumn("_logged", F.lit(now.isoformat()))
    suffix = F.concat(content_hash([*base.columns, "_logged"], 64), F.lit("_"), F.col("copy_no").cast("string"))
    return numbered.select(
        F.concat(F.lit(f"ERR_{time_stamp_text(now)}_"), suffix).alias("error_id"),
        ntz_literal(now).alias("timestamp"),
        "pipeline_name", "layer", "error_type", "error_message", "solution",
        F.lit("open").alias("status"))


def search_errors(log: DataFrame, keywords: list[str], limit: int = 10,
                  layer: str | None = None, ignore_case: bool = False) -> DataFrame:
    """The newest ``limit`` rows whose message or type is ``LIKE '%kw%'`` for any keyword
    (case-sensitive unless ``ignore_case``, ``_`` a wildcard; no keywords match every row), optionally only
    rows of one exact ``layer``, without ``pipeline_name``."""
    searched = [F.col("error_message"), F.col("error_type")]
    if ignore_case:
        searched, keywords = [F.lower(c) for c in searched], [kw.lower() for kw in keywords]
    rows = log.filter(like_any_literal(searched, keywords))
    if layer is not None:
        rows = rows.filter(F.col("layer") == layer)
    return rows.orderBy(*newest_first()).limit(limit).select(*SEARCH_COLUMNS)


def errors_on_date(log: DataFrame, day: dt.date) -> DataFrame:
    """Every error logged on ``day`` (UTC), newest first, without ``pipeline_name``.

    The day is a half-open time range so the filter reaches the Parquet scan."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return (log.filter((F.col("timestamp") >= ntz_literal(start)) & (F.col("timestamp") < ntz_literal(end)))
            .orderBy(F.col("timestamp").desc()).select(*SEARCH_COLUMNS))


def errors_since(log: DataFrame, start: dt.datetime) -> DataFrame:
    """Every error at or after ``start``, all columns, newest first."""
    return log.filter(F.col("timestamp") >= ntz_literal(start)).orderBy(F.col("timestamp").desc())


def error_history(log: DataFrame) -> DataFrame:
    """The whole log, newest first."""
    return log.orderBy(F.col("timestamp").desc())


def recent_errors(log: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest rows with all columns."""
    return log.orderBy(*newest_first(log.columns)).limit(limit)


def recent_violations(log: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` newest expectation violations."""
    return recent_errors(log.filter(F.col("error_type").startswith(EXPECTATION_VIOLATION_PREFIX)),
                         limit)


def common_errors(log: DataFrame, limit: int = 10) -> DataFrame:
    """Per (error_type, layer): rows, latest time, greatest message and greatest solution
    (independent maxima); the ``limit`` most frequent groups."""
    return (log.groupBy("error_type", "layer")
            .agg(F.count(F.lit(1)).alias("occurrence_count"),
                 F.max("timestamp").alias("last_occurred"),
                 F.max("error_message").alias("example_message"),
                 F.max("solution").alias("solution"))
            .orderBy(F.col("occurrence_count").desc(), F.col("error_type").asc_nulls_first(),
                     F.col("layer").asc_nulls_first())
            .limit(limit))


def error_counts(log: DataFrame) -> DataFrame:
    """Rows per (status, layer) as stored."""
    return log.groupBy("status", "layer").agg(F.count(F.lit(1)).alias("count"))


def error_stats(log: DataFrame, layers: list[str] = MEDALLION_LAYERS) -> DataFrame:
    """Total, open and per medallion layer counts in one aggregate; zeros when empty."""
    return log.agg(F.count(F.lit(1)).alias("total_errors"),
                   F.count_if(F.col("status") == "open").alias("open_errors"),
                   *[F.count_if(F.col("layer") == lay).alias(f"{lay}_errors") for lay in layers])


def error_resolution_summary(log: DataFrame) -> DataFrame:
    """Total, open, and resolved as every row that is not exactly 'open'."""
    return (log.agg(F.count(F.lit(1)).alias("total_errors"),
                    F.count_if(F.col("status") == "open").alias("open_errors"))
            .withColumn("resolved_errors", F.col("total_errors") - F.col("open_errors")))


def errors_by_layer(log: DataFrame) -> DataFrame:
    """Rows per layer as stored, largest first."""
    return (log.groupBy("layer").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("layer").asc_nulls_first()))


def errors_by_pipeline(log: DataFrame) -> DataFrame:
    """Per pipeline (NULL a value): errors, open errors, distinct layers, first and last
    error time; largest first."""
    return (log.groupBy("pipeline_name")
            .agg(F.count(F.lit(1)).alias("errors"),
                 F.count_if(F.col("status") == "open").alias("open_errors"),
                 F.count_distinct("layer").alias("layers"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .orderBy(F.col("errors").desc(), F.col("pipeline_name").asc_nulls_first()))


def daily_error_trend(log: DataFrame) -> DataFrame:
    """Per (day, layer): errors and how many are still exactly 'open'."""
    return (log.groupBy(F.to_date("timestamp").alias("day"), "layer")
            .agg(F.count(F.lit(1)).alias("errors"),
                 F.count_if(F.col("status") == "open").alias("open_errors")))


def log_monitor(log: DataFrame, now: dt.datetime, lookback: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Errors of the window ``[now - lookback, now)`` per (layer, type, status)."""
    return (log.filter((F.col("timestamp") >= ntz_literal(now - lookback))
                       & (F.col("timestamp") < ntz_literal(now)))
            .groupBy("layer", "error_type", "status")
            .agg(F.count(F.lit(1)).alias("errors"), F.max("timestamp").alias("last_seen")))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per error_id the winning update: greatest ``updated_at``, then greatest
    ``update_id``.  Repeated update rows count once because ``max`` is idempotent."""
    return (updates.groupBy("error_id")
            .agg(F.max(F.struct("updated_at", "update_id", "new_status")).alias("_w"))
            .select("error_id", F.col("_w.new_status").alias("new_status"),
                    F.col("_w.updated_at").alias("updated_at"),
                    F.col("_w.update_id").alias("update_id")))


def apply_error_updates(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Every log row, with status set to its error's winning update where one exists.

    A left join on ``error_id``; updates for ids absent from the log change nothing and
    replaying the same updates gives the same table."""
    winners = latest_updates(updates).select("error_id", F.col("new_status").alias("_new_status"))
    return (log.join(winners, "error_id", "left")
            .withColumn("status", F.coalesce(F.col("_new_status"), F.col("status")))
            .select(*log.columns))


def error_resolution_time(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Per error type: how many error ids were logged, how many got a resolving update
    ('resolved' exactly) at or after their first logging, and the mean, median and
    longest hours until the first such update.  An id's type is that of its earliest
    log row.  Both sides are reduced to one row per id before they are joined."""
    first = (log.groupBy("error_id")
             .agg(F.min(F.struct("timestamp", "error_type")).alias("_f"))
             .select("error_id", F.col("_f.timestamp").alias("logged_at"), F.col("_f.error_type").alias("error_type")))
    resolving = (updates.filter(F.col("new_status") == "resolved")
                 .select("error_id", "updated_at"))
    resolved = (first.join(resolving, "error_id")
                .filter(F.col("updated_at") >= F.col("logged_at"))
                .groupBy("error_id").agg(F.min("updated_at").alias("resolved_at")))
    hours = F.timestamp_diff("MICROSECOND", F.col("logged_at"), F.col("resolved_at")) / F.lit(3.6e9)
    return (first.join(resolved, "error_id", "left")
            .withColumn("hours", hours)
            .groupBy("error_type")
            .agg(F.count(F.lit(1)).alias("errors"), F.count("resolved_at").alias("resolved_errors"),
                 F.avg("hours").alias("mean_hours"), F.median("hours").alias("median_hours"),
                 F.max("hours").alias("max_hours")))


def resolve_errors(log: DataFrame, error_ids: DataFrame) -> DataFrame:
    """Every log row, with status 'resolved' where its ``error_id`` is listed."""
    listed = error_ids.select("error_id").distinct().withColumn("_listed", F.lit(True))
    return (log.join(listed, "error_id", "left")
            .withColumn("status", F.when(F.col("_listed"), F.lit("resolved")).otherwise(F.col("status")))
            .select(*log.columns))


def dedupe_error_log(log: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; ids shared by different rows stay."""
    return log.distinct()


def rekey_error_log(log: DataFrame) -> DataFrame:
    """Every row plus ``new_error_id``: the old id, '_', a hash of the row's content and
    its ordinal among identical rows.  Unique, and the same on every rerun."""
    numbered = with_copy_ordinal(log)
    return numbered.select(
        *log.columns,
        F.concat(F.col("error_id"), F.lit("_"), content_hash(log.columns, 12), F.lit("-"),
                 F.col("copy_no").cast("string")).alias("new_error_id"))


def suggest_solutions(log: DataFrame) -> DataFrame:
    """For every open error without a solution, the one that resolved most errors of its kind and
    how many rows support it; ties go to the first in order, NULL and 0 where there is none.

    Errors are of one kind when their types are equal and their messages differ only in case
    and numbers; a row without type or message is like no other."""
    solved = F.coalesce(~F.col("solution").isin("", DEFAULT_SOLUTION), F.lit(False))
    message = F.regexp_replace(F.lower("error_message"), "[0-9]+", "#")
    kind = F.when(F.col("error_type").isNotNull() & message.isNotNull(), F.struct("error_type", message.alias("message")))
    known = (log.filter((F.col("status") == "resolved") & solved).select(kind.alias("kind"), "solution")
             .filter(F.col("kind").isNotNull()).groupBy("kind", "solution").agg(F.count(F.lit(1)).alias("support"))
             .groupBy("kind").agg(F.min(F.struct((-F.col("support")).alias("less"), "solution")).alias("best")))
    unsolved = log.filter((F.col("status") == "open") & ~solved).select(
        "error_id", "timestamp", "error_type", "error_message", kind.alias("kind"))
    return spread_join(unsolved, known, "kind", "left").select(
        "error_id", "timestamp", "error_type", "error_message", F.col("best.solution").alias("suggested_solution"),
        F.coalesce(-F.col("best.less"), F.lit(0)).alias("support"))
