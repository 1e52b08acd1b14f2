"""Order layers, rules and the refresh jobs on small hand-built orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from medaltriage.operators import expectations as X
from medaltriage.operators import orders as O
from medaltriage.plans import orders as PO
from medaltriage.schemas import BRONZE_ORDERS, RAW_ORDERS
from medaltriage.sources.tables import scan_table

NOW = dt.datetime(2026, 7, 11, 8, 30, 0)

# Made-up orders: two good ones, one without a customer, one with an impossible date, one free.
SAMPLE = [(11, 7, "2026-03-01", 19.99, "completed"), (12, 7, "2026-03-01", 0.01, "pending"), (13, None, "2026-03-02", 40.0, "completed"),
          (14, 8, "2026-02-30", 5.0, "completed"), (15, 9, "2026-03-01", 0.0, "refunded")]


@pytest.fixture
def sample(spark):
    return spark.createDataFrame(SAMPLE, BRONZE_ORDERS)


def raw_rows(spark, rows):
    stamped = [r + ("landing/a.csv", dt.datetime(2026, 7, 10, 12)) for r in rows]
    return spark.createDataFrame(stamped, RAW_ORDERS)


def test_fail_mode_raises_with_one_entry_per_rule(sample):
    with pytest.raises(X.ExpectationFailed) as failure:
        X.expect_or_fail(O.exclude_cancelled(sample), PO.SHIPPED_RULES)
    assert failure.value.violations == {"valid_amount": 1, "valid_customer": 1}


def test_drop_mode_keeps_good_rows_and_gold_matches(sample):
    silver = PO.build_silver_drop(sample, NOW)
    assert sorted(r.order_id for r in silver.collect()) == [11, 12, 14]
    gold = {r.order_date: tuple(r)[1:] for r in O.daily_revenue(silver).collect()}
    assert gold == {"2026-03-01": (2, 20.0, 10.0), "2026-02-30": (1, 5.0, 5.0)}
    valid = O.valid_daily_revenue(silver).collect()
    assert [(r.order_date, r.total_orders, r.total_revenue) for r in valid] == [(dt.date(2026, 3, 1), 2, 20.0)]


def test_cancelled_bad_order_is_harmless_and_odd_values(spark):
    rows = [(1, 101, "2026-07-10", 10.0, "completed"), (2, None, "2026-07-10", -5.0, "cancelled"),
            (3, 103, "2026-07-10", 0.0, None), (4, 104, " 2026-07-10", None, "completed")]
    df = spark.createDataFrame(rows, BRONZE_ORDERS)
    assert X.expect_or_fail(O.exclude_cancelled(df).filter(F.col("order_id") == 1), PO.SHIPPED_RULES).count() == 1
    assert [r.order_id for r in PO.build_silver_drop(df, NOW).collect()] == [1]
    assert [r.order_id for r in O.parse_dates(df).collect()] == [1, 2, 3]
    flags = {r.order_id: r.is_refund for r in O.flag_refunds(df).collect()}
    assert flags == {1: False, 2: True, 3: False, 4: False}
    positives, refunds = O.split_refunds(df)
    assert [r.order_id for r in positives.collect()] == [1] and [r.order_id for r in refunds.collect()] == [2]


def test_empty_input(spark):
    empty = spark.createDataFrame([], BRONZE_ORDERS)
    assert X.expect_or_fail(empty, PO.SHIPPED_RULES).count() == 0
    assert O.daily_revenue(PO.build_silver_drop(empty, NOW)).count() == 0
    report = {r.rule_name: (r.passed, r.failed) for r in X.expect_report(empty, PO.SHIPPED_RULES).collect()}
    assert report == {"valid_amount": (0, 0), "valid_customer": (0, 0)}


def test_kept_plus_dropped_is_input(sample):
    rules = [X.Rule("valid_amount", "amount > 0", "drop"), X.Rule("valid_customer", "customer_id IS NOT NULL", "drop")]
    kept = X.expect_or_drop(sample, rules).count()
    report = {r.rule_name: r.failed for r in X.expect_report(sample, rules).collect()}
    assert kept == 3 and report == {"valid_amount": 1, "valid_customer": 1}
    assert {r.rule_name: r.dropped for r in X.drop_report(sample, rules).collect()} == report
    assert kept + sample.filter("NOT (amount > 0 AND customer_id IS NOT NULL) OR amount IS NULL").count() == 5


def test_upsert_is_idempotent_in_any_split(spark, tmp_path):
    deliveries = [(1, 10, "2026-01-01", 5.0, "pending", "f1", dt.datetime(2026, 1, 1, 1)),
                  (1, 10, "2026-01-01", 6.0, "completed", "f2", dt.datetime(2026, 1, 3, 1)),
                  (2, 20, "2026-01-02", 7.0, "pending", "f1", dt.datetime(2026, 1, 2, 1)),
                  (2, 20, "2026-01-02", 7.0, "pending", "f1", dt.datetime(2026, 1, 2, 1)),
                  (None, 30, "2026-01-02", 1.0, "pending", "f3", dt.datetime(2026, 1, 2, 2))]
    raw = spark.createDataFrame(deliveries, RAW_ORDERS)
    one = PO.upsert_bronze_orders(spark, "", str(tmp_path / "a"), raw=raw).collect()
    wh = str(tmp_path / "b")
    PO.upsert_bronze_orders(spark, "", wh, raw=raw.filter(F.col("source_file") == "f2"))
    PO.upsert_bronze_orders(spark, "", wh, raw=raw.filter(F.col("source_file") != "f2"))
    two = PO.upsert_bronze_orders(spark, "", wh, raw=raw).collect()
    assert sorted(one) == sorted(two)
    assert {r.order_id: r.status for r in two} == {1: "completed", 2: "pending"}
    assert scan_table(spark, wh, "bronze_orders_quarantine").count() == 1


def test_late_rows_restate_their_day(spark):
    rows = [(1, 1, "2026-03-01", 10.0, "completed", "f", dt.datetime(2026, 3, 1, 20)),
            (2, 1, "2026-03-01", 5.0, "completed", "f", dt.datetime(2026, 3, 4, 0)),
            (3, 1, "2026-03-02", 1.0, "completed", "f", dt.datetime(2026, 3, 3, 0))]
    df = spark.createDataFrame(rows, RAW_ORDERS).drop("source_file")
    out = [tuple(r) for r in O.late_order_restatement(df).collect()]
    assert out == [(dt.date(2026, 3, 1), 1, 10.0, 15.0)]


def test_dates_with_a_line_feed_are_not_dates(spark):
    rows = spark.createDataFrame([(1, 1, "2026-03-01\n", 1.0, "completed"), (2, 1, "2026-03-01", 1.0, "completed")], BRONZE_ORDERS)
    assert [r.order_id for r in O.parse_dates(rows).collect()] == [2]


def test_rejected_orders_show_their_later_correction(spark):
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    rows = [(1, None, "2026-03-01", 5.0, "completed", "a", at(1)), (1, 7, "2026-03-01", 5.0, "completed", "b", at(3)),
            (1, 7, "2026-03-01", 6.0, "completed", "c", at(2)), (2, None, "2026-03-01", None, "pending", "a", at(1)),
            (3, 7, "2026-03-01", -1.0, "cancelled", "a", at(1)), (None, 7, "2026-03-01", 0.0, "completed", "a", at(1))]
    found = O.rejected_orders(spark.createDataFrame(rows, RAW_ORDERS), PO.SHIPPED_RULES).collect()
    assert sorted((r.order_id or 0, r.reasons, r.corrected_at) for r in found) == [
        (0, ["valid_amount"], None), (1, ["valid_customer"], at(2)), (2, ["valid_amount", "valid_customer"], None)]


def test_amounts_that_are_no_numbers_or_below_a_cent(spark):
    rows = [(1, 1, "d", float("nan"), "completed"), (2, 1, "d", 2.5, "completed"), (3, 2, "d", 0.004, "completed"),
            (4, 2, "d", 0.004, "completed"), (5, 2, "d", 0.004, "completed"), (6, 3, "d", float("inf"), "completed")]
    orders = spark.createDataFrame(rows, BRONZE_ORDERS)
    assert {r.customer_id: r.total_revenue for r in O.customer_revenue(orders).collect()} == {1: 2.5, 2: 0.012, 3: 0.0}
    assert [tuple(r) for r in O.daily_revenue(orders).collect()] == [("d", 6, 2.512, 0.628)]


def test_more_rules_than_one_aggregate_takes(sample, monkeypatch):
    monkeypatch.setattr(X, "RULES_AT_ONCE", 2)
    rules = [X.Rule(f"r{i}", f"order_id > {i}") for i in range(10, 15)]
    assert X.violation_counts(sample, rules) == {"r10": 0, "r11": 1, "r12": 2, "r13": 3, "r14": 4}
    assert {r.rule_name: r.failed for r in X.expect_report(sample, rules).collect()} == X.violation_counts(sample, rules)
    assert X.violations_to_errors(sample, rules, NOW).count() == 4
