"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def normal(value, digits: int = 6):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return normal(value.tolist(), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records, digits: int = 6) -> list[tuple]:
    return sorted((tuple(normal(v, digits) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, duck_relation, digits: int = 6) -> None:
    spark_rows = rows_of(spark_df.collect(), digits)
    duck_rows = rows_of(duck_relation.fetchall(), digits)
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows vs {len(duck_rows)} expected"
    for got, want in zip(spark_rows, duck_rows):
        assert got == want, f"{got} != {want}"
