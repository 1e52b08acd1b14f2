"""Order jobs: land bronze, build silver and gold, and the order-level queries.

Each job takes the SparkSession and the folder holding the input tables; jobs that
write take a warehouse folder (a new one under ``spark.checkpoint.dir`` by default)
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from medaltriage.functions.rules import ALLOWED_ORDER_STATUSES, SHIPPED_ORDER_RULES
from medaltriage.operators import expectations as X
from medaltriage.operators import orders as O
from medaltriage.schemas import BRONZE_COLUMNS
from medaltriage.session import run_folder, utc_now
from medaltriage.sources.csv import read_csv
from medaltriage.sources.order_files import order_records, parse_order_files, unreadable_order_files
from medaltriage.sources.tables import overwrite_table, rewrite_table, source_table

SHIPPED_RULES = [X.Rule(name, predicate, "fail") for name, predicate in SHIPPED_ORDER_RULES]


def raw_orders(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "raw_orders")


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze view of ``raw_orders``: five columns, every row."""
    return O.bronze_orders(raw_orders(spark, root))


def silver_candidates(bronze_rows: DataFrame) -> DataFrame:
    return O.exclude_cancelled(bronze_rows)


def silver_keep_condition(rules=SHIPPED_RULES):
    """True for rows drop-mode silver keeps; NULL (not a keep) when a value is missing."""
    keep = (F.col("status") != "cancelled")
    for r in rules:
        keep = keep & F.expr(r.predicate)
    return keep


# --- narrow order transforms -------------------------------------------------------

def exclude_cancelled(spark: SparkSession, root: str) -> DataFrame:
    return O.exclude_cancelled(bronze(spark, root))


def stamp_processed(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return O.stamp_processed(bronze(spark, root), now or utc_now())


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return O.parse_dates(bronze(spark, root))


def drop_nulls(spark: SparkSession, root: str) -> DataFrame:
    return O.drop_nulls(bronze(spark, root))


def fill_default(spark: SparkSession, root: str) -> DataFrame:
    return O.fill_default(bronze(spark, root), "customer_id", -1)


def positive_amounts(spark: SparkSession, root: str) -> DataFrame:
    return O.positive_amounts(bronze(spark, root))


def absolute_amounts(spark: SparkSession, root: str) -> DataFrame:
    return O.absolute_amounts(bronze(spark, root))


def flag_refunds(spark: SparkSession, root: str) -> DataFrame:
    return O.flag_refunds(bronze(spark, root))


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    return O.customer_revenue(bronze(spark, root))


def expect_values(spark: SparkSession, root: str) -> DataFrame:
    return X.expect_values(raw_orders(spark, root).select("status"), "status", ALLOWED_ORDER_STATUSES)


# --- layers that write tables --------------------------------------------------------

def ingest_orders(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land raw orders as the bronze table, keeping bad and repeated rows."""
    warehouse = warehouse or run_folder(spark, "ingest_orders")
    return overwrite_table(bronze(spark, root), warehouse, "bronze_orders")


def ingest_orders_csv(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Read a folder of headered CSV order files with the declared bronze schema and
    write the bronze table; returns it."""
    return overwrite_table(read_csv(spark, folder), warehouse, "bronze_orders")


def ingest_order_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land order files as delivered as the bronze table, with file and record number.  Records that
    can't be read go to ``order_quarantine`` as well, and files that can't be to ``unreadable_order_files``."""
    warehouse = warehouse or run_folder(spark, "ingest_order_files")
    parsed = overwrite_table(parse_order_files(source_table(spark, root, "order_files")), warehouse, "order_file_records")
    landed = order_records(parsed)
    overwrite_table(landed.drop("bad_record"), warehouse, "bronze_orders")
    overwrite_table(landed.filter("bad_record IS NOT NULL").select("path", "record_no", "bad_record"), warehouse, "order_quarantine")
    overwrite_table(unreadable_order_files(parsed), warehouse, "unreadable_order_files")
    return landed


def split_refunds(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write positive orders and refunds as two tables; return both, tagged by table."""
    warehouse = warehouse or run_folder(spark, "split_refunds")
    positives, refunds = O.split_refunds(bronze(spark, root))
    return (overwrite_table(positives, warehouse, "orders").withColumn("target", F.lit("orders"))
            .unionByName(overwrite_table(refunds, warehouse, "refunds").withColumn("target", F.lit("refunds"))))


def silver_orders(spark: SparkSession, root: str, warehouse: str | None = None,
                  now: dt.datetime | None = None, rules=SHIPPED_RULES) -> DataFrame:
    """Silver with fail rules: raises :class:`ExpectationFailed` before writing when a
    kept row breaks a rule; otherwise writes silver and returns it."""
    candidates = silver_candidates(bronze(spark, root))
    X.expect_or_fail(candidates, rules)
    warehouse = warehouse or run_folder(spark, "silver_orders")
    return overwrite_table(O.stamp_processed(candidates, now or utc_now()), warehouse, "silver_orders")


def build_silver_drop(bronze_rows: DataFrame, now: dt.datetime, rules=SHIPPED_RULES,
                      observation: Observation | None = None) -> DataFrame:
    """Drop-mode silver: not cancelled (NULL status dropped), then every rule holds."""
    if observation is not None:
        stats = [F.count(F.lit(1)).alias("bronze_rows"),
                 F.count_if(F.coalesce(silver_keep_condition(rules), F.lit(False))).alias("silver_rows")]
        for i, r in enumerate(rules):
            checked = (F.col("status") != "cancelled") & r.violated()
            stats += [F.count_if(F.coalesce(checked, F.lit(False))).alias(f"dropped_{i}"),
                      F.min(F.when(checked, F.col("order_id"))).alias(f"example_{i}")]
        bronze_rows = bronze_rows.observe(observation, *stats)
    return O.stamp_processed(X.expect_or_drop(O.exclude_cancelled(bronze_rows), rules), now)


def dropped_per_rule(metrics: dict, rules=SHIPPED_RULES) -> list[tuple[str, int, int | None]]:
    """(rule, rows dropped, smallest dropped order id) from a drop-mode observation."""
    return [(r.name, int(metrics.get(f"dropped_{i}", 0) or 0), metrics.get(f"example_{i}"))
            for i, r in enumerate(rules)]


def write_drop_report(spark: SparkSession, dropped: list[tuple[str, int, int | None]], warehouse: str,
                      name: str) -> None:
    """Write (rule_name, dropped, example_order_id) rows, one per rule, as a small table."""
    rows = [(rule, count, example) for rule, count, example in dropped]
    overwrite_table(spark.createDataFrame(rows, "rule_name string, dropped bigint, example_order_id bigint"),
                    warehouse, name)


def silver_orders_drop(spark: SparkSession, root: str, warehouse: str | None = None,
                       now: dt.datetime | None = None) -> DataFrame:
    """Write drop-mode silver and return it.  Rows dropped per rule are observed while
    silver is written and saved as the ``silver_drop_report`` table."""
    warehouse = warehouse or run_folder(spark, "silver_orders_drop")
    observation = Observation("silver_drop")
    silver = overwrite_table(build_silver_drop(bronze(spark, root), now or utc_now(), observation=observation),
                             warehouse, "silver_orders")
    write_drop_report(spark, dropped_per_rule(observation.get), warehouse, "silver_drop_report")
    return silver


def daily_revenue(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Gold daily revenue per order_date text over drop-mode silver."""
    return O.daily_revenue(build_silver_drop(bronze(spark, root), now or utc_now()))


def valid_daily_revenue(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Revenue per real calendar day over drop-mode silver."""
    return O.valid_daily_revenue(build_silver_drop(bronze(spark, root), now or utc_now()))


def late_order_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Order dates whose valid revenue changes once late deliveries count."""
    raw = raw_orders(spark, root)
    silver = raw.filter(silver_keep_condition())
    return O.late_order_restatement(silver.select(*BRONZE_COLUMNS, "ingested_at"))


def upsert_bronze_orders(spark: SparkSession, root: str, warehouse: str | None = None,
                         raw: DataFrame | None = None) -> DataFrame:
    """Merge deliveries into a bronze table keyed by order_id, latest delivery winning.

    The table is rebuilt from its old rows plus the new deliveries with the same
    partially aggregated ``max``, so replaying deliveries in any split or order gives
    the same table.  Rows without an order id go to ``bronze_orders_quarantine``.
    """
    warehouse = warehouse or run_folder(spark, "upsert_bronze_orders")
    raw = raw if raw is not None else raw_orders(spark, root)
    deliveries = raw.select(*BRONZE_COLUMNS, "ingested_at")
    table, quarantine = "bronze_orders_latest", "bronze_orders_quarantine"
    keyed, orphans = deliveries.filter(F.col("order_id").isNotNull()), raw.filter(F.col("order_id").isNull())
    merged = rewrite_table(spark, warehouse, table, lambda old: {table: O.latest_deliveries(old.unionByName(keyed))}, keyed.limit(0))
    rewrite_table(spark, warehouse, quarantine, lambda old: {quarantine: old.unionByName(orphans).distinct()}, orphans.limit(0))
    return merged[table]


def quarantine_orders(spark: SparkSession, root: str, warehouse: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Orders that silver rejects, with the broken rules and when the source delivered the
    order anew in good shape.  Writes them to ``orders_quarantine``, and silver without them."""
    warehouse = warehouse or run_folder(spark, "quarantine_orders")
    found = O.rejected_orders(raw_orders(spark, root), SHIPPED_RULES)
    rejected = overwrite_table(found, warehouse, "orders_quarantine")
    overwrite_table(build_silver_drop(bronze(spark, root), now or utc_now()), warehouse, "silver_orders")
    return rejected


# --- declared rules over bronze ----------------------------------------------------------

def order_rules(spark: SparkSession, root: str, actions: tuple[str, ...] | None = None) -> list[X.Rule]:
    return X.load_rules(source_table(spark, root, "expectation_rules"), "orders", actions)


def expect_or_fail(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows unchanged when no declared fail rule is violated; raises otherwise."""
    return X.expect_or_fail(bronze(spark, root), order_rules(spark, root, ("fail",)))


def expect_or_drop(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the bronze rows breaking no declared drop rule and return them.  Rows
    dropped per rule are observed while writing and saved as ``drop_report``."""
    warehouse = warehouse or run_folder(spark, "expect_or_drop")
    rules = order_rules(spark, root, ("drop",))
    observation = Observation("expect_or_drop")
    kept = overwrite_table(X.expect_or_drop(bronze(spark, root), rules, observation), warehouse, "bronze_orders_kept")
    metrics = observation.get if rules else {}
    write_drop_report(spark, [(r.name, int(metrics.get(r.name, 0) or 0), None) for r in rules], warehouse,
                      "drop_report")
    return kept


def expect_report(spark: SparkSession, root: str) -> DataFrame:
    """Passing and failing bronze rows for every declared order rule."""
    return X.expect_report(bronze(spark, root), order_rules(spark, root))


def violations_to_errors(spark: SparkSession, root: str, warehouse: str | None = None,
                         now: dt.datetime | None = None) -> DataFrame:
    """One error-log row per declared order rule violated by the silver candidates,
    appended to the warehouse error log; returns the appended rows with their counts."""
    from medaltriage.plans.errors import append_errors
    now = now or utc_now()
    rules = order_rules(spark, root)
    found = X.violations_to_errors(silver_candidates(bronze(spark, root)), rules, now)
    rows = spark.createDataFrame(found.collect(), found.schema)
    warehouse = warehouse or run_folder(spark, "violations_to_errors")
    append_errors(spark, rows.drop("violating_rows", "example_order_id")
                  .withColumn("solution", F.lit("Under investigation")), warehouse)
    return rows.select("error_id", "timestamp", "pipeline_name", "layer", "error_type",
                       "violating_rows", "example_order_id", "status")


# --- the same results as DuckDB SQL over the input tables (registered as views) ---------
# The given amounts have two decimals, so sums of whole cents are exact.

BRONZE_SQL = "SELECT order_id, customer_id, order_date, amount, status FROM raw_orders"

SILVER_DROP_SQL = (BRONZE_SQL + " WHERE status <> 'cancelled' AND amount > 0 AND customer_id IS NOT NULL")

STRICT_DATE_SQL = ("regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                   "AND TRY_CAST(order_date AS DATE) IS NOT NULL")

CENTS_TOTAL_SQL = "CAST(SUM(CAST(ROUND(amount * 100) AS BIGINT)) AS DOUBLE) / 100"

EXCLUDE_CANCELLED_SQL = BRONZE_SQL + " WHERE status <> 'cancelled'"

PARSE_DATES_SQL = (f"SELECT order_id, customer_id, TRY_CAST(order_date AS DATE) AS order_date, amount, status "
                   f"FROM raw_orders WHERE {STRICT_DATE_SQL}")

DROP_NULLS_SQL = BRONZE_SQL + " WHERE customer_id IS NOT NULL AND amount IS NOT NULL"

FILL_DEFAULT_SQL = ("SELECT order_id, COALESCE(customer_id, -1) AS customer_id, order_date, amount, status "
                    "FROM raw_orders")

POSITIVE_AMOUNTS_SQL = BRONZE_SQL + " WHERE amount > 0"

ABSOLUTE_AMOUNTS_SQL = "SELECT order_id, customer_id, order_date, abs(amount) AS amount, status FROM raw_orders"

FLAG_REFUNDS_SQL = ("SELECT order_id, customer_id, order_date, amount, status, "
                    "COALESCE(amount < 0, FALSE) AS is_refund FROM raw_orders")

SPLIT_REFUNDS_SQL = (BRONZE_SQL.replace("status FROM", "status, 'orders' AS target FROM") + " WHERE amount > 0 "
                     "UNION ALL " + BRONZE_SQL.replace("status FROM", "status, 'refunds' AS target FROM")
                     + " WHERE amount < 0")

CUSTOMER_REVENUE_SQL = (f"SELECT customer_id, COALESCE({CENTS_TOTAL_SQL}, 0.0) AS total_revenue "
                        f"FROM raw_orders GROUP BY customer_id")

EXPECT_VALUES_SQL = ("SELECT status, COUNT(*) AS rows FROM raw_orders "
                     "WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'refunded') GROUP BY status")

UPSERT_BRONZE_ORDERS_SQL = (
    "SELECT order_id, customer_id, order_date, amount, status, ingested_at FROM ("
    " SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY ingested_at DESC,"
    " customer_id DESC NULLS LAST, order_date DESC NULLS LAST, amount DESC NULLS LAST,"
    " status DESC NULLS LAST) AS rn"
    " FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1")

DAILY_REVENUE_SQL = (
    f"SELECT order_date, COUNT(order_id) AS total_orders, {CENTS_TOTAL_SQL} AS total_revenue, "
    f"{CENTS_TOTAL_SQL} / COUNT(amount) AS avg_order_value FROM ({SILVER_DROP_SQL}) GROUP BY order_date")

VALID_DAILY_REVENUE_SQL = (
    f"SELECT TRY_CAST(order_date AS DATE) AS order_date, COUNT(order_id) AS total_orders, "
    f"{CENTS_TOTAL_SQL} AS total_revenue, {CENTS_TOTAL_SQL} / COUNT(amount) AS avg_order_value "
    f"FROM ({SILVER_DROP_SQL}) WHERE {STRICT_DATE_SQL} GROUP BY 1")

LATE_ORDER_RESTATEMENT_SQL = (
    "WITH s AS (SELECT TRY_CAST(order_date AS DATE) AS d, amount, ingested_at FROM raw_orders "
    f" WHERE status <> 'cancelled' AND amount > 0 AND customer_id IS NOT NULL AND {STRICT_DATE_SQL}), "
    "l AS (SELECT d, amount, ingested_at > CAST(d AS TIMESTAMP) + INTERVAL 24 HOUR AS late FROM s) "
    "SELECT d AS order_date, COUNT(*) FILTER (WHERE late) AS late_rows, "
    "COALESCE(CAST(SUM(CAST(ROUND(amount * 100) AS BIGINT)) FILTER (WHERE NOT late) AS DOUBLE) / 100, 0.0) "
    "AS on_time_revenue, "
    f"COALESCE({CENTS_TOTAL_SQL}, 0.0) AS restated_revenue "
    "FROM l GROUP BY d HAVING COUNT(*) FILTER (WHERE late) > 0")

# The enabled order rules of the shipped rules table, written in DuckDB's dialect.
ORDER_RULES_SQL = (
    "SELECT * FROM (VALUES "
    "('valid_amount', 'fail'), ('valid_customer', 'fail'), ('valid_date', 'drop'), "
    "('valid_status', 'warn'), ('has_order_id', 'drop'), ('sane_amount', 'warn')) AS r(rule_name, action)")

EXPECT_OR_DROP_SQL = BRONZE_SQL + f" WHERE {STRICT_DATE_SQL} AND order_id IS NOT NULL"

EXPECT_REPORT_SQL = (
    "WITH c AS (SELECT COUNT(*) AS total, "
    "COUNT(*) FILTER (WHERE NOT COALESCE(amount > 0, FALSE)) AS valid_amount, "
    "COUNT(*) FILTER (WHERE customer_id IS NULL) AS valid_customer, "
    f"COUNT(*) FILTER (WHERE NOT COALESCE({STRICT_DATE_SQL}, FALSE)) AS valid_date, "
    "COUNT(*) FILTER (WHERE NOT COALESCE(status IN ('completed', 'pending', 'refunded'), FALSE)) AS valid_status, "
    "COUNT(*) FILTER (WHERE order_id IS NULL) AS has_order_id, "
    "COUNT(*) FILTER (WHERE NOT COALESCE(abs(amount) < 1000000, FALSE)) AS sane_amount FROM raw_orders), "
    "f AS (UNPIVOT c ON valid_amount, valid_customer, valid_date, valid_status, has_order_id, sane_amount "
    "INTO NAME rule_name VALUE failed) "
    f"SELECT f.rule_name, r.action, f.total - f.failed AS passed, f.failed FROM f JOIN ({ORDER_RULES_SQL}) r "
    "USING (rule_name)")
