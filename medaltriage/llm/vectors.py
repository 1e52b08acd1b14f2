"""Which vectors can be compared, and copies among them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is present, all its components are finite and one is not zero."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def with_vector_identity(rows: DataFrame, vector: str) -> DataFrame:
    """Adds ``same_a`` and ``same_b``: a 128-bit identity of the vector's exact components."""
    return rows.withColumns({"same_a": F.xxhash64(vector), "same_b": F.xxhash64(F.lit(1), vector)})
