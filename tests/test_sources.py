"""CSV orders, table health checks and quarantining log rows."""

from __future__ import annotations

import datetime as dt

from medaltriage.sources.tables import scan_table
from medaltriage.operators import quality as Q
from medaltriage.plans import errors as PE
from medaltriage.plans.quality import table_health, table_health_rows
from medaltriage.schemas import ERROR_LOG, EXPECTATION_RULES
from medaltriage.sources.tables import ensure_table, overwrite_table


def test_table_health_finds_missing_and_empty_tables(spark, tmp_path):
    warehouse = str(tmp_path)
    ensure_table(spark, warehouse, "silver_orders", ERROR_LOG)
    overwrite_table(spark.createDataFrame([(1,)], "x int"), warehouse, "gold_daily_revenue")
    names = spark.createDataFrame([("bronze_orders",), ("silver_orders",), ("silver_orders",), ("gold_daily_revenue",), ("Orders",)], "table_name string")
    found = table_health_rows(names, warehouse).collect()
    assert sorted((r.error_type, r.layer or "") for r in found) == [("EmptyTable", "silver"), ("TableNotFound", ""), ("TableNotFound", "bronze")]
    catalog = tmp_path / "in" / "catalog_tables.parquet"
    names.write.parquet(str(catalog))
    assert table_health(spark, str(catalog.parent), warehouse).count() == 3 == scan_table(spark, warehouse, "error_log").count()


def test_log_quarantine_names_sorted_failed_rules(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    root = tmp_path / "in"
    spark.createDataFrame([("E1", t, "p", "silver", "T", "ok", None, "open"),
                           ("E2", t, "p", "Silver", "T", "  ", None, "closed"),
                           ("E3", t, "p", None, "T", None, None, "open")], ERROR_LOG) \
        .write.parquet(str(root / "error_log.parquet"))
    spark.createDataFrame([("known_layer", "error_log", "layer IN ('bronze', 'silver', 'gold')", "warn", True),
                           ("known_status", "error_log", "status IN ('open', 'resolved', 'investigating')", "warn",
                            True),
                           ("has_message", "error_log", "error_message IS NOT NULL AND length(trim(error_message)) > 0",
                            "drop", True),
                           ("off", "error_log", "false", "drop", False)], EXPECTATION_RULES) \
        .write.parquet(str(root / "expectation_rules.parquet"))
    warehouse = str(tmp_path / "wh")
    bad = {r.error_id: r.failed_rules for r in PE.quarantine_error_log(spark, str(root), warehouse).collect()}
    assert bad == {"E2": ["has_message", "known_layer", "known_status"], "E3": ["has_message", "known_layer"]}
    kept = [r.error_id for r in scan_table(spark, warehouse, "error_log").collect()]
    assert kept == ["E1"]


def test_quality_metrics_is_null_on_empty_bronze(spark):
    counts = spark.createDataFrame([("orders", 0, 0), ("customers", 200, 150)],
                                   "layer string, bronze_count bigint, silver_count bigint")
    rows = {r.layer: r for r in Q.quality_metrics(counts, dt.datetime(2026, 1, 1)).collect()}
    assert rows["orders"].data_quality_score is None and rows["orders"].filter_rate_pct is None
    assert (rows["customers"].filtered_count, rows["customers"].filter_rate_pct,
            rows["customers"].data_quality_score) == (50, 25.0, 75.0)
    bands = [r.band for r in Q.quality_bands(spark.createDataFrame(
        [(95.0,), (94.99,), (85.0,), (84.99,), (None,)], "data_quality_score double")).collect()]
    assert bands == ["healthy", "warning", "warning", "critical", None]


def test_monitor_appends_open_findings_to_the_log(spark, tmp_path):
    now = dt.datetime(2026, 12, 31)
    rows = [("E1", now - dt.timedelta(hours=2), "p", "silver", "Timeout", "slow", None, "open"),
            ("E2", now - dt.timedelta(hours=3), "p", "silver", "Timeout", "slow", None, "open"),
            ("E3", now - dt.timedelta(hours=5), "p", "gold", "EmptyTable", "empty", None, "resolved"),
            ("E4", now - dt.timedelta(hours=30), "p", "gold", "Timeout", "old", None, "open"),
            ("E5", now, "p", "gold", "Timeout", "at the boundary", None, "open")]
    root = tmp_path / "in"
    spark.createDataFrame(rows, ERROR_LOG).write.parquet(str(root / "error_log.parquet"))
    warehouse = str(tmp_path / "wh")
    summary = {(r.layer, r.error_type, r.status): r.errors
               for r in PE.log_monitor(spark, str(root), warehouse, now=now).collect()}
    assert summary == {("silver", "Timeout", "open"): 2, ("gold", "EmptyTable", "resolved"): 1}
    findings = scan_table(spark, warehouse, "error_log").collect()
    assert [(r.error_type, r.layer, r.status) for r in findings] == [("MonitorAlert", "silver", "open")]
    assert findings[0].error_message.startswith("2 open Timeout errors")


def test_jobs_write_below_the_shared_checkpoint_folder(spark):
    from medaltriage.session import run_folder, shared_dir
    base = shared_dir(spark)
    assert base and spark.sparkContext.getCheckpointDir() is not None
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first.startswith(f"{base}/medaltriage-runs/job-") and first != second


def test_failed_write_leaves_the_old_table(spark, tmp_path):
    from pyspark.sql import functions as F
    from medaltriage.sources.tables import append_table, overwrite_table, scan_table, table_exists
    place = str(tmp_path)
    assert not table_exists(spark, place, "t")
    overwrite_table(spark.range(3), place, "t")
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id"))
    try:
        overwrite_table(broken, place, "t")
    except Exception:
        pass
    assert scan_table(spark, place, "t").count() == 3
    append_table(spark.range(2), place, "t")
    overwrite_table(scan_table(spark, place, "t").filter("id > 0"), place, "t")
    assert sorted(r.id for r in scan_table(spark, place, "t").collect()) == [1, 1, 2]


def test_log_jobs_keep_rows_logged_in_the_warehouse(spark, tables_dir, tmp_path):
    from medaltriage.plans import errors
    root, place = f"{tables_dir}/sf0.001", str(tmp_path)
    errors.apply_error_updates(spark, root, place)
    before = errors.scan_table(spark, place, errors.LOG_TABLE)
    errors.append_errors(spark, before.limit(2), place)
    for job in (errors.apply_error_updates, errors.resolve_errors):
        assert job(spark, root, place).count() == errors.error_log(spark, root).count() + 2


def test_lineage_is_complete_on_a_long_chain(spark):
    from medaltriage.operators.lineage import lineage_closure, lineage_impact
    chain = spark.createDataFrame([(f"t{i}", f"t{i + 1}") for i in range(12)] + [("t3", "t3")], "source string, target string")
    rows = lineage_closure(chain).collect()
    assert len(rows) == 2 * (12 * 13 // 2 + 1) and max(r.hops for r in rows) == 12
    log = spark.createDataFrame([("e", 1, "open"), ("e", 2, "closed")], "error_id string, timestamp long, status string")
    targets = spark.createDataFrame([("e", 1, "t10"), ("e", 2, "t5")], "error_id string, timestamp long, table_name string")
    assert sorted(map(tuple, lineage_impact(log, targets, chain).collect())) == [("t10", "t11", 1), ("t10", "t12", 2)]


def test_rows_appended_during_a_rewrite_stay(spark, tmp_path):
    from medaltriage.sources.tables import append_table, rewrite_table
    place, runs = str(tmp_path), []
    overwrite_table(spark.range(3), place, "t")

    def change(old):
        runs.append(old.count())
        append_table(spark.range(10, 12), place, "t")
        if len(runs) == 1:  # another job rewrites the table first, so this one must run again
            rewrite_table(spark, place, "t", lambda rows: {"t": rows.filter("id <> 1")})
        return {"t": old.filter("id <> 2"), "moved": old.filter("id = 2")}

    written = rewrite_table(spark, place, "t", change)
    assert sorted(r.id for r in scan_table(spark, place, "t").collect()) == [0, 10, 10, 11, 11] and runs == [3, 4]
    assert [r.id for r in written["moved"].collect()] == [r.id for r in scan_table(spark, place, "moved").collect()] == [2]


def test_a_stopped_quarantine_job_adds_nothing_twice(spark, tables_dir, tmp_path, monkeypatch):
    from medaltriage.sources import tables
    root, place, commit = f"{tables_dir}/sf0.001", str(tmp_path), tables._commit

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "_commit", stopped)
    try:
        PE.quarantine_error_log(spark, root, place)
    except KeyboardInterrupt:
        pass
    monkeypatch.setattr(tables, "_commit", commit)
    moved = PE.quarantine_error_log(spark, root, place).count()
    assert PE.quarantine_error_log(spark, root, place).count() == 0 < moved
    assert scan_table(spark, place, PE.LOG_QUARANTINE).count() == moved
    assert scan_table(spark, place, PE.LOG_TABLE).count() + moved == PE.error_log(spark, root).count()
