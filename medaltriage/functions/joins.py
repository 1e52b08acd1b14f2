"""Joins that stay balanced when one key holds much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_PARTS = 8  # a power of two


def spread_join(many: DataFrame, few: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Joins on ``key``, where NULL equals NULL, and returns it once.

    Rows of ``many`` with the same key are shared out over several tasks by a hash of the
    whole row, and each row of ``few`` is copied to all of them."""
    left = many.withColumn("_share", F.xxhash64(*many.columns).bitwiseAND(HOT_KEY_PARTS - 1))
    right = (few.withColumnRenamed(key, "_key")
             .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOT_KEY_PARTS - 1).cast("long")))))
    same = (F.col("_share") == F.col("_part")) & F.col(key).eqNullSafe(F.col("_key"))
    return left.join(right, same, how).drop("_share", "_part", "_key")
