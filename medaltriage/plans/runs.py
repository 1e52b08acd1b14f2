"""Jobs over the event log of pipeline runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medaltriage.operators import runs as R
from medaltriage.plans.errors import LOG_TABLE, append_errors
from medaltriage.session import run_folder
from medaltriage.sources.tables import overwrite_table, scan_table, source_table, table_exists

BROKEN_EVENTS = "broken_pipeline_events"


def run_history(spark: SparkSession, root: str) -> DataFrame:
    return R.run_history(source_table(spark, root, "pipeline_events"))


def log_run_errors(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append every failure that the event log reports to the error log, once however often the
    job runs, and list events with unreadable details in ``BROKEN_EVENTS``.  Returns all failures."""
    warehouse = warehouse or run_folder(spark, "log_run_errors")
    events = source_table(spark, root, "pipeline_events")
    read = R.read_events(events).checkpoint(eager=True)
    overwrite_table(read.filter("broken").select(*events.columns), warehouse, BROKEN_EVENTS)
    failures = new = R.run_failures(read).checkpoint(eager=True)
    if table_exists(spark, warehouse, LOG_TABLE):
        # Later events may move a failure's time, but never the end of its id.
        kind = F.substring_index("error_id", "_", -1)
        known = scan_table(spark, warehouse, LOG_TABLE).select(kind.alias("_kind")).distinct()
        new = failures.join(known, kind == F.col("_kind"), "left_anti")
    append_errors(spark, new, warehouse)
    return failures


# --- the same results as DuckDB SQL over the input tables (registered as views) ---------

RUN_HISTORY_SQL = (
    "WITH e AS (SELECT DISTINCT ON (event_id) * FROM pipeline_events), "
    "d AS (SELECT *, CASE WHEN json_valid(details) THEN details END AS j FROM e), "
    "f AS (SELECT *, j ->> '$.status' AS status, CAST(j ->> '$.output_rows' AS BIGINT) AS output_rows, j ->> '$.state' AS end_state FROM d), "
    "g AS (SELECT pipeline_name, run_id, MIN(timestamp) AS started_at, MAX(timestamp) AS last_event_at, "
    "COUNT(*) FILTER (WHERE event_type = 'run_finished') AS ends, "
    "list(end_state ORDER BY event_id DESC) FILTER (WHERE event_type = 'run_finished') AS states, "
    "COALESCE(SUM(output_rows) FILTER (WHERE event_type = 'flow_progress'), 0) AS output_rows, "
    "COALESCE(list(DISTINCT dataset) FILTER (WHERE event_type = 'flow_progress' AND status = 'FAILED' AND dataset IS NOT NULL), []) AS f, "
    "COALESCE(list(DISTINCT dataset) FILTER (WHERE event_type = 'flow_progress' AND status = 'COMPLETED' AND dataset IS NOT NULL), []) AS c "
    "FROM f GROUP BY pipeline_name, run_id) "
    "SELECT pipeline_name, run_id, started_at, last_event_at, CASE WHEN ends = 0 THEN 'UNFINISHED' ELSE states[1] END AS state, "
    "CAST(output_rows AS BIGINT) AS output_rows, list_sort(list_filter(f, lambda x: NOT list_contains(c, x))) AS failed, "
    "list_sort(list_filter(f, lambda x: list_contains(c, x))) AS retried FROM g")
