"""Global positions of sorted rows, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medaltriage.session import run_folder


def numbered(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Rows with their position from 0 in the given order.

    The sorted rows are stored in the shared folder; a position is the place in a file plus
    the rows of the files before it, so only one row per file is ever gathered."""
    folder = run_folder(rows.sparkSession, "sorted")
    rows.orderBy(*order).write.parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).select(
        "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return stored.join(files, "_file").withColumn(name, F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def numbered_in_groups(rows: DataFrame, group: str, order: list[Column], name: str = "position", size: str = "size") -> DataFrame:
    """Rows with their position from 1 within their group and the group's size.  NULL is a
    group of its own.  One group may hold most rows: it is sorted by many tasks."""
    placed = numbered(rows, [F.col(group).asc_nulls_first(), *order], "_place")
    starts = placed.groupBy(F.col(group).alias("_group")).agg(F.min("_place").alias("_start"), F.count(F.lit(1)).alias(size))
    return (placed.join(starts, F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(name, F.col("_place") - F.col("_start") + 1).drop("_place", "_start", "_group"))
