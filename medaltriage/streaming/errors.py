"""Streaming error jobs: hourly alert counts and status updates applied as they come.

Both are stateful aggregations without a watermark, so rows appended days after their
timestamp still land in their own hour, and updates arriving out of order still
resolve to the latest one.  Each micro-batch writes only the keys it changed (see
:mod:`medaltriage.streaming.sinks`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medaltriage.operators import errors as E
from medaltriage.schemas import ERROR_LOG, ERROR_UPDATES
from medaltriage.streaming.sinks import batch_limit, latest_values, start_with_state_partitions, write_changes


def _run(df: DataFrame, path: str, checkpoint: str, available_now: bool, name: str,
         state_partitions: int | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update")
              .foreachBatch(lambda batch, epoch: write_changes(batch, epoch, path))
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(df.sparkSession, writer, state_partitions)


def start_error_alerts(spark: SparkSession, log_folder: str, alerts: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Hourly error counts per layer (and how many are open) from appended log files."""
    log = spark.readStream.schema(ERROR_LOG).options(**batch_limit(files_per_batch)).parquet(log_folder)
    hourly = (log.groupBy(F.window("timestamp", "1 hour").alias("w"), "layer")
              .agg(F.count(F.lit(1)).alias("errors"),
                   F.count_if(F.col("status") == "open").alias("open_errors"))
              .select(F.col("w.start").alias("window_start"), "layer", "errors", "open_errors"))
    return _run(hourly, alerts, checkpoint, available_now, "error_alerts", state_partitions)


def read_error_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return latest_values(spark, alerts, ["window_start", "layer"])


def start_error_updates(spark: SparkSession, updates_folder: str, winners: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Keep each error's winning update (latest ``updated_at``, then ``update_id``) as
    updates stream in; repeated update rows count once."""
    updates = (spark.readStream.schema(ERROR_UPDATES).options(**batch_limit(files_per_batch))
               .parquet(updates_folder))
    return _run(E.latest_updates(updates), winners, checkpoint, available_now, "error_updates", state_partitions)


def apply_streamed_updates(spark: SparkSession, log: DataFrame, winners: str) -> DataFrame:
    """The log with each error's current status from the streamed winners."""
    current = latest_values(spark, winners, ["error_id"])
    return (log.join(current.select("error_id", F.col("new_status").alias("_new")), "error_id", "left")
            .withColumn("status", F.coalesce("_new", "status")).select(*log.columns))
