"""Pipeline runs read from their event log: how each ended, and what failed in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.ids import content_hash
from medaltriage.functions.rules import DEFAULT_SOLUTION, EXPECTATION_VIOLATION_PREFIX

DETAILS = ("state string, status string, output_rows long, error struct<type:string,message:string>, "
           "expectations array<struct<name:string,passed_records:long,failed_records:long>>, _broken string")


def read_events(events: DataFrame) -> DataFrame:
    """Each event once, with ``details`` taken apart (all fields NULL if it is NULL or no JSON
    object) and ``broken``, whether that was so."""
    parsed = F.from_json("details", DETAILS, {"columnNameOfCorruptRecord": "_broken"})
    read = events.dropDuplicates(["event_id"]).withColumn("parsed", parsed)
    broken = F.col("parsed").isNull() | F.col("parsed._broken").isNotNull()
    return read.withColumn("broken", broken).withColumn("parsed", F.when(~broken, F.col("parsed"))).select(
        *events.columns, "parsed.state", "parsed.status", "parsed.output_rows", "parsed.error", "parsed.expectations", "broken")


def run_history(events: DataFrame) -> DataFrame:
    """One row per run: when it started and was last heard of, its final state ('UNFINISHED'
    without a final event), rows written, and the datasets that failed for good or were retried."""
    finished, progress = F.col("event_type") == "run_finished", F.col("event_type") == "flow_progress"

    def datasets(status: str) -> Column:
        return F.collect_set(F.when(progress & (F.col("status") == status), F.col("dataset"))).alias(status)

    runs = read_events(events).groupBy("pipeline_name", "run_id").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("last_event_at"),
        F.when(F.count_if(finished) == 0, "UNFINISHED").otherwise(F.max_by("state", F.when(finished, F.col("event_id")))).alias("state"),
        F.coalesce(F.sum(F.when(progress, F.col("output_rows"))), F.lit(0)).alias("output_rows"), datasets("FAILED"), datasets("COMPLETED"))
    return runs.select("pipeline_name", "run_id", "started_at", "last_event_at", "state", "output_rows",
                       F.sort_array(F.array_except("FAILED", "COMPLETED")).alias("failed"),
                       F.sort_array(F.array_intersect("FAILED", "COMPLETED")).alias("retried"))


FAILURE_KEYS = ["pipeline_name", "run_id", "layer", "dataset", "error_type"]


def run_failures(read: DataFrame) -> DataFrame:
    """One new error-log row, with run_id, dataset and failed_records, per kind of failure of a
    dataset in a run, from the result of :func:`read_events`.

    Errors and expectations with failed records count, even if a retry succeeded.  The end of an
    error id depends only on run, dataset and kind, so the same failure always gets the same."""
    violations = F.transform(F.filter("expectations", lambda e: e.failed_records > 0), lambda e: F.struct(
        F.concat(F.lit(EXPECTATION_VIOLATION_PREFIX), e["name"]).alias("error_type"), e.failed_records.alias("failed_records"),
        F.lit(None).cast("string").alias("message")))
    error = F.when(F.col("error").isNotNull(), F.array(F.struct(
        F.col("error.type").alias("error_type"), F.lit(0).cast("long").alias("failed_records"), F.col("error.message").alias("message"))))
    none = F.array().cast("array<struct<error_type:string,failed_records:long,message:string>>")
    reported = read.select("*", F.inline(F.concat(F.coalesce(error, none), F.coalesce(violations, none))))
    failures = reported.groupBy(*FAILURE_KEYS).agg(
        F.min("timestamp").alias("timestamp"), F.sum("failed_records").alias("failed_records"), F.min("message").alias("message"))
    counted = F.format_string("%s: %d records failed", F.coalesce("dataset", F.lit("whole run")), F.col("failed_records"))
    return failures.select(
        F.concat(F.lit("ERR_"), F.date_format("timestamp", "yyyyMMdd_HHmmss"), F.lit("_"), content_hash(FAILURE_KEYS, 24)).alias("error_id"),
        "timestamp", "pipeline_name", "run_id", "layer", "dataset", "error_type", F.coalesce("message", counted).alias("error_message"),
        "failed_records", F.lit(DEFAULT_SOLUTION).alias("solution"), F.lit("open").alias("status"))
