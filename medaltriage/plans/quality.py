"""Quality jobs: metrics, bands, snapshot checks and table health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medaltriage.operators import quality as Q
from medaltriage.plans.orders import bronze, silver_keep_condition
from medaltriage.schemas import QUALITY_COLUMNS, QUALITY_METRICS
from medaltriage.session import run_folder, utc_now
from medaltriage.sources.tables import append_table, live_folders, rewrite_table, source_table

METRICS_TABLE = "data_quality_metrics"
METRICS_QUARANTINE = "data_quality_quarantine"


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "quality_snapshots")


def append_metrics(spark: SparkSession, rows: DataFrame, warehouse: str) -> None:
    append_table(rows.select(*[F.col(f.name).cast(f.dataType) for f in QUALITY_METRICS]), warehouse, METRICS_TABLE)


def quality_metrics(spark: SparkSession, root: str, warehouse: str | None = None,
                    now: dt.datetime | None = None) -> DataFrame:
    """How many order rows drop-mode silver filtered out of bronze, appended to the
    metrics table.  Both counts come from one aggregate over bronze."""
    warehouse = warehouse or run_folder(spark, "quality_metrics")
    counts = Q.count_kept(bronze(spark, root), silver_keep_condition(), "orders")
    row = Q.quality_metrics(counts, now or utc_now()).checkpoint(eager=True)
    append_metrics(spark, row, warehouse)
    return row


def quality_bands(spark: SparkSession, root: str) -> DataFrame:
    return Q.quality_bands(snapshots(spark, root))


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.quality_summary(snapshots(spark, root))


def latest_quality_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Q.latest_quality_snapshot(snapshots(spark, root))


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    return Q.quality_trend(snapshots(spark, root))


def quarantine_bad_snapshots(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Move inconsistent snapshots of the metrics table to ``data_quality_quarantine``; a
    warehouse without a metrics table starts from the given snapshots.  Returns the rows moved."""
    def split(metrics: DataFrame) -> dict[str, DataFrame]:
        checked = Q.snapshot_reasons(metrics)
        return {METRICS_TABLE: checked.filter(F.size("reasons") == 0).select(*QUALITY_COLUMNS),
                METRICS_QUARANTINE: checked.filter(F.size("reasons") > 0)}

    return rewrite_table(spark, warehouse or run_folder(spark, "quarantine_bad_snapshots"), METRICS_TABLE, split,
                         snapshots(spark, root))[METRICS_QUARANTINE]


def table_health_rows(names: DataFrame, warehouse: str, pipeline_name: str = "table_health") -> DataFrame:
    """New-error rows (not yet stamped) for the tables of ``names.table_name`` that the warehouse
    lacks (``TableNotFound``) or that hold no rows (``EmptyTable``).

    The warehouse's list of commits knows the rows of every table, so no table is read."""
    spark = names.sparkSession
    held = spark.createDataFrame([(name, sum(f.rows for f in folders)) for name, folders in live_folders(spark, warehouse).items()],
                                 "table_name string, rows long")
    layer = F.regexp_extract(F.lower("table_name"), "^(bronze|silver|gold)", 1)
    missing = F.col("rows").isNull()
    return names.select("table_name").distinct().join(held, "table_name", "left").filter(missing | (F.col("rows") == 0)).select(
        F.lit(pipeline_name).alias("pipeline_name"), F.nullif(layer, F.lit("")).alias("layer"),
        F.when(missing, "TableNotFound").otherwise("EmptyTable").alias("error_type"),
        F.concat(F.lit("Table "), "table_name", F.when(missing, " was not found").otherwise(" exists but holds no rows")).alias("error_message"),
        F.lit(None).cast("string").alias("solution"))


def table_health(spark: SparkSession, root: str, warehouse: str | None = None,
                 now: dt.datetime | None = None) -> DataFrame:
    """Check every registered table in the warehouse and log ``EmptyTable`` or
    ``TableNotFound`` for the empty or missing ones; returns the logged rows.  Without a
    warehouse, one is built first by a refresh in drop mode."""
    from medaltriage.plans.errors import log_errors
    from medaltriage.plans.refresh import refresh_orders_drop
    if warehouse is None:
        warehouse = run_folder(spark, "table_health")
        refresh_orders_drop(spark, root, warehouse)
    return log_errors(spark, table_health_rows(source_table(spark, root, "catalog_tables"), warehouse), warehouse, now)


# --- the same results as DuckDB SQL over the input tables (registered as views) ---------

BAND_SQL = ("CASE WHEN data_quality_score >= 95 THEN 'healthy' WHEN data_quality_score >= 85 THEN 'warning' "
            "WHEN data_quality_score IS NOT NULL THEN 'critical' END")

QUALITY_BANDS_SQL = f"SELECT *, {BAND_SQL} AS band FROM quality_snapshots"

QUALITY_SUMMARY_SQL = ("SELECT layer, bronze_count, silver_count, filtered_count, filter_rate_pct, "
                       "data_quality_score, metric_timestamp FROM quality_snapshots ORDER BY layer")

LATEST_QUALITY_SNAPSHOT_SQL = (
    "SELECT layer, metric_timestamp, bronze_count, silver_count, data_quality_score, "
    f"{BAND_SQL} AS band, snapshots FROM (SELECT *, COUNT(*) OVER (PARTITION BY layer) AS snapshots, "
    "ROW_NUMBER() OVER (PARTITION BY layer ORDER BY metric_timestamp DESC, bronze_count DESC, "
    "silver_count DESC NULLS LAST, data_quality_score DESC NULLS LAST) AS rn "
    "FROM quality_snapshots WHERE metric_timestamp IS NOT NULL) WHERE rn = 1")

QUARANTINE_BAD_SNAPSHOTS_SQL = (
    "SELECT * FROM (SELECT *, list_sort(list_filter(["
    "CASE WHEN silver_count IS NULL THEN 'silver_missing' END, "
    "CASE WHEN silver_count > bronze_count THEN 'silver_above_bronze' END, "
    "CASE WHEN filtered_count <> bronze_count - silver_count THEN 'filtered_mismatch' END, "
    "CASE WHEN metric_timestamp IS NULL THEN 'no_timestamp' END], lambda x: x IS NOT NULL)) AS reasons "
    "FROM quality_snapshots) WHERE len(reasons) > 0")

QUALITY_TREND_SQL = (
    "WITH d AS (SELECT layer, day, data_quality_score FROM (SELECT layer, CAST(metric_timestamp AS DATE) AS day, "
    "data_quality_score, ROW_NUMBER() OVER (PARTITION BY layer, CAST(metric_timestamp AS DATE) ORDER BY "
    "metric_timestamp DESC, bronze_count DESC, silver_count DESC NULLS LAST, data_quality_score DESC NULLS LAST) "
    "AS rn FROM quality_snapshots WHERE metric_timestamp IS NOT NULL) WHERE rn = 1) "
    "SELECT layer, day, data_quality_score, LAG(data_quality_score) OVER (PARTITION BY layer ORDER BY day) "
    "AS previous_score, data_quality_score - LAG(data_quality_score) OVER (PARTITION BY layer ORDER BY day) "
    f"AS change, {BAND_SQL} AS band FROM d")
