"""Data-quality metrics, bands, snapshots and their validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.ids import ntz_literal
from medaltriage.functions.rules import LOWEST_BAND, QUALITY_BANDS
from medaltriage.schemas import QUALITY_COLUMNS


def quality_metrics(counts: DataFrame, now: dt.datetime) -> DataFrame:
    """Per dataset from (layer, bronze_count, silver_count): filtered rows, filter rate
    and quality score in percent, NULL when bronze is empty, stamped with the run time."""
    bronze, silver = F.col("bronze_count"), F.col("silver_count")
    return counts.select(
        "layer", bronze.cast("long").alias("bronze_count"), silver.cast("long").alias("silver_count"),
        (bronze - silver).cast("long").alias("filtered_count"),
        F.try_divide((bronze - silver) * 100.0, bronze.cast("double")).alias("filter_rate_pct"),
        F.try_divide(silver * 100.0, bronze.cast("double")).alias("data_quality_score"),
        ntz_literal(now).alias("metric_timestamp"))


def count_kept(df: DataFrame, keep: Column, layer: str) -> DataFrame:
    """(layer, bronze_count, silver_count) of ``df`` and of its rows satisfying ``keep``,
    from one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("bronze_count"),
                  F.count_if(F.coalesce(keep, F.lit(False))).alias("silver_count")) \
             .select(F.lit(layer).alias("layer"), "bronze_count", "silver_count")


def band(score: Column) -> Column:
    """'healthy' from 95, 'warning' from 85, else 'critical'; NULL score gives NULL."""
    result = F.lit(LOWEST_BAND)
    for lowest, name in reversed(QUALITY_BANDS):
        result = F.when(score >= lowest, F.lit(name)).otherwise(result)
    return F.when(score.isNotNull(), result)


def quality_bands(metrics: DataFrame) -> DataFrame:
    """Every snapshot plus its band, from the stored score."""
    return metrics.withColumn("band", band(F.col("data_quality_score")))


def quality_summary(metrics: DataFrame) -> DataFrame:
    """All metric rows ordered by dataset name."""
    return metrics.select(*QUALITY_COLUMNS).orderBy("layer")


def latest_quality_snapshot(metrics: DataFrame) -> DataFrame:
    """Per dataset the snapshot with the latest time (ties by larger bronze, then silver
    count), its band, and how many timed snapshots the dataset has.  One partially
    aggregated ``groupBy``: no window, so a dataset with many snapshots is cheap."""
    timed = metrics.filter(F.col("metric_timestamp").isNotNull())
    latest = (timed.groupBy("layer")
              .agg(F.max(F.struct("metric_timestamp", "bronze_count", "silver_count",
                                  "data_quality_score")).alias("_w"),
                   F.count(F.lit(1)).alias("snapshots")))
    return latest.select(
        "layer", F.col("_w.metric_timestamp").alias("metric_timestamp"),
        F.col("_w.bronze_count").alias("bronze_count"), F.col("_w.silver_count").alias("silver_count"),
        F.col("_w.data_quality_score").alias("data_quality_score"),
        band(F.col("_w.data_quality_score")).alias("band"), "snapshots")


def snapshot_checks() -> list[tuple[str, Column]]:
    """Consistency checks of a quality snapshot, by name.  A NULL comparison (for
    example a mismatch test when silver is missing) does not fail the check."""
    return [
        ("silver_missing", F.col("silver_count").isNull()),
        ("silver_above_bronze", F.col("silver_count") > F.col("bronze_count")),
        ("filtered_mismatch", F.col("filtered_count") != F.col("bronze_count") - F.col("silver_count")),
        ("no_timestamp", F.col("metric_timestamp").isNull()),
    ]


def failed_checks(checks: list[tuple[str, Column]]) -> Column:
    """Sorted names of the checks that hold (a NULL check does not hold)."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def snapshot_reasons(metrics: DataFrame) -> DataFrame:
    """Every snapshot plus ``reasons``, the failed consistency checks (may be empty)."""
    return metrics.withColumn("reasons", failed_checks(snapshot_checks()))


def quarantine_bad_snapshots(metrics: DataFrame) -> DataFrame:
    """Snapshots whose counts or percentages are inconsistent, with the reasons."""
    return snapshot_reasons(metrics).filter(F.size("reasons") > 0)


def quality_trend(metrics: DataFrame) -> DataFrame:
    """Per dataset and day: the day's latest score, the previous recorded day's score and
    the change, with the band, so a falling score shows before it crosses a band.

    One partially aggregated ``groupBy`` picks each day's latest snapshot; the window
    that finds the previous day then holds one row per day of one dataset."""
    from pyspark.sql import Window
    days = (metrics.filter(F.col("metric_timestamp").isNotNull())
            .groupBy("layer", F.to_date("metric_timestamp").alias("day"))
            .agg(F.max(F.struct("metric_timestamp", "bronze_count", "silver_count",
                                "data_quality_score")).alias("_w"))
            .select("layer", "day", F.col("_w.data_quality_score").alias("data_quality_score")))
    previous = F.lag("data_quality_score").over(Window.partitionBy("layer").orderBy("day"))
    return (days.withColumn("previous_score", previous)
            .withColumn("change", F.col("data_quality_score") - F.col("previous_score"))
            .withColumn("band", band(F.col("data_quality_score"))))
