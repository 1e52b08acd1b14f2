"""Stable row identities: content hashes and ordinals among identical rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one identical-content group are numbered in blocks of this many rows, and the
# blocks are spread over tasks, so a group holding a large share of the table is not
# generated by a single task.
ORDINAL_BLOCK_ROWS = 200_000


def content_hash(columns: list[str], length: int = 12) -> Column:
    """Hex digest prefix of the row's values (NULL and empty string differ)."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n"))
             for c in columns]
    return F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, length)


def with_copy_ordinal(df: DataFrame, name: str = "copy_no",
                      block_rows: int = ORDINAL_BLOCK_ROWS) -> DataFrame:
    """Each row plus its ordinal (1..n) among the rows identical to it in every column.

    Identical rows are counted with a partially aggregated ``groupBy`` and then
    regenerated with their ordinals, so the result is deterministic whatever the
    partitioning.  Groups larger than ``block_rows`` are regenerated in blocks that
    are spread over tasks.
    """
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    small = counted.filter(F.col("_copies") <= block_rows).select(
        *columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias(name))
    blocks = (counted.filter(F.col("_copies") > block_rows)
              .select(*columns, "_copies",
                      F.explode(F.sequence(F.lit(0).cast("long"),
                                           ((F.col("_copies") - 1) / block_rows).cast("long")))
                      .alias("_block"))
              .repartition("_block", *columns))
    big = blocks.select(
        *columns,
        F.explode(F.sequence(F.col("_block") * block_rows + 1,
                             F.least(F.col("_copies"), (F.col("_block") + 1) * block_rows)))
        .alias(name))
    return small.unionByName(big)


def time_stamp_text(now: dt.datetime) -> str:
    """``yyyyMMdd_HHmmss`` of a run time, as used in error ids."""
    return now.strftime("%Y%m%d_%H%M%S")


def ntz_literal(now: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of ``now`` without any time-zone conversion."""
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
