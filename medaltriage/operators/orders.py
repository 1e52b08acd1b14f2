"""Order transforms of the bronze, silver and gold layers.

Every function is a narrow DataFrame transform except the revenue aggregates, which
are partially aggregated before their shuffle, so a customer or day holding a large
share of the orders costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.ids import ntz_literal
from medaltriage.schemas import BRONZE_COLUMNS, BRONZE_ORDERS


def bronze_orders(raw: DataFrame) -> DataFrame:
    """The five bronze columns, values copied unchanged; bad and repeated rows stay."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_ORDERS])


def exclude_cancelled(orders: DataFrame) -> DataFrame:
    """Orders whose status is not exactly 'cancelled'; NULL status is dropped too."""
    return orders.filter(F.col("status") != "cancelled")


def stamp_processed(orders: DataFrame, now: dt.datetime | None = None,
                    column: str = "processed_date") -> DataFrame:
    """Add the run time, identical on every row of one run."""
    stamp = ntz_literal(now) if now else F.current_timestamp().cast("timestamp_ntz")
    return orders.withColumn(column, stamp)


def strict_date(text: Column) -> Column:
    """``text`` as a DATE when it is exactly ``yyyy-MM-dd`` naming a real calendar day,
    else NULL.  Padding, time suffixes, other layouts and impossible dates give NULL.

    The pattern fixes the layout; a ``try_cast`` then checks the calendar with Spark's
    own date parser, which is cheaper than a formatter-based ``try_to_date``."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def parse_dates(orders: DataFrame, column: str = "order_date") -> DataFrame:
    """Parse ``column`` strictly as ``yyyy-MM-dd`` and drop rows where that fails."""
    return (orders.withColumn(column, strict_date(F.col(column)))
            .filter(F.col(column).isNotNull()))


def drop_nulls(orders: DataFrame, columns: tuple[str, ...] = ("customer_id", "amount")) -> DataFrame:
    """Rows where every one of ``columns`` is present."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return orders.filter(condition)


def fill_default(orders: DataFrame, column: str = "customer_id", value=-1) -> DataFrame:
    """Replace a missing value of ``column`` with a sentinel."""
    return orders.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(
        orders.schema[column].dataType)))


def positive_amounts(orders: DataFrame) -> DataFrame:
    """Orders with ``amount > 0``; zero and NULL amounts go."""
    return orders.filter(F.col("amount") > 0)


def absolute_amounts(orders: DataFrame) -> DataFrame:
    """Each amount replaced by its magnitude; NULL stays NULL."""
    return orders.withColumn("amount", F.abs(F.col("amount")))


def flag_refunds(orders: DataFrame) -> DataFrame:
    """``is_refund`` is true for a negative amount, false otherwise (NULL included)."""
    return orders.withColumn("is_refund", F.coalesce(F.col("amount") < 0, F.lit(False)))


def split_refunds(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(positive orders, refunds); zero and NULL amounts are in neither."""
    return orders.filter(F.col("amount") > 0), orders.filter(F.col("amount") < 0)


def exact(amount: Column) -> Column:
    """An amount as a decimal, so sums are exact and independent of row order.  Amounts that
    are no numbers (NaN) or infinite become NULL: they count as missing."""
    return amount.try_cast("decimal(28,6)")


def money_sum(amount: Column) -> Column:
    """Exact sum of amounts, as a double; NULL when no amount is present."""
    return F.sum(exact(amount)).cast("double")


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Total amount per customer (NULL customer is one group); 0 when every amount is
    NULL."""
    return (orders.groupBy("customer_id")
            .agg(F.coalesce(money_sum(F.col("amount")), F.lit(0.0)).alias("total_revenue")))


def daily_revenue(silver: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Gold daily revenue: per ``order_date`` value, the count of non-NULL order ids,
    the sum of amounts and the mean amount.  Repeated rows count each time."""
    total = money_sum(F.col("amount"))
    return (silver.groupBy(date_column)
            .agg(F.count("order_id").alias("total_orders"),
                 total.alias("total_revenue"),
                 (total / F.count(exact(F.col("amount")))).alias("avg_order_value")))


def valid_daily_revenue(silver: DataFrame) -> DataFrame:
    """Daily revenue over the rows whose ``order_date`` is a real ``yyyy-MM-dd`` day."""
    return daily_revenue(parse_dates(silver.select(*BRONZE_COLUMNS)))


def late_order_restatement(silver_with_ingest: DataFrame,
                           lateness: str = "INTERVAL 24 HOURS") -> DataFrame:
    """Order dates whose valid revenue changes once late deliveries are counted.

    A row is late when it was ingested more than ``lateness`` after the start of its
    order date.  Per date with a late row: how many, revenue of the on-time rows, and
    revenue of all rows.
    """
    day = strict_date(F.col("order_date"))
    rows = (silver_with_ingest.withColumn("order_date", day)
            .filter(F.col("order_date").isNotNull())
            .withColumn("late", F.col("ingested_at") >
                        F.col("order_date").cast("timestamp_ntz") + F.expr(lateness)))
    return (rows.groupBy("order_date")
            .agg(F.count_if(F.col("late")).alias("late_rows"),
                 F.coalesce(money_sum(F.when(~F.col("late"), F.col("amount"))), F.lit(0.0)).alias("on_time_revenue"),
                 F.coalesce(money_sum(F.col("amount")), F.lit(0.0)).alias("restated_revenue"))
            .filter(F.col("late_rows") > 0))


def latest_deliveries(raw: DataFrame, key: str = "order_id",
                      version: str = "ingested_at") -> DataFrame:
    """One row per non-NULL ``key``: the delivery with the greatest ``version``.

    The winner is the greatest struct (version first, then the other columns), which is
    an ordinary partially aggregated ``max``: merging the same deliveries again, in any
    batch split or order, gives the same rows.
    """
    others = [c for c in raw.columns if c not in (key, version)]
    return (raw.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max(F.struct(version, *others)).alias("_w"))
            .select(key, *[F.col(f"_w.{c}").alias(c) for c in others], F.col(f"_w.{version}")
                    .alias(version)))


def rejected_orders(raw: DataFrame, rules) -> DataFrame:
    """Raw rows, neither cancelled nor without status, that break a rule: ``reasons`` (sorted
    rule names) and ``corrected_at``, the earliest later delivery of the same order that
    passes.  Each order's passing deliveries become one sorted array, so repeats of a
    rejected row meet a single row."""
    live = exclude_cancelled(raw)
    broken = F.array_compact(F.array(*(F.when(r.violated(), F.lit(r.name)) for r in sorted(rules, key=lambda r: r.name))))
    checked = live.withColumn("reasons", broken)
    passing = (checked.filter((F.size("reasons") == 0) & F.col("order_id").isNotNull())
               .groupBy("order_id").agg(F.sort_array(F.collect_set("ingested_at")).alias("_passed")))
    later = F.filter("_passed", lambda t: t > F.col("ingested_at"))
    return (checked.filter(F.size("reasons") > 0).join(passing, "order_id", "left")
            .select(*raw.columns, "reasons", F.try_element_at(later, F.lit(1)).alias("corrected_at")))
