"""Error log operators on small hand-built logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medaltriage.functions.ids import with_copy_ordinal
from medaltriage.operators import errors as E
from medaltriage.operators import reports as P
from medaltriage.schemas import ERROR_LOG, ERROR_UPDATES

T = dt.datetime(2026, 7, 10, 9, 0, 0)

# A made-up log around ties in time, a repeated row, missing values and odd spellings.
LOG = [("E-a", T, "loads", "bronze", "Timeout", "read took 31 s", None, "open"),
       ("E-b", T, "loads", "bronze", "Timeout", "read took 31 s", "retry", "resolved"),
       ("E-b", T, "loads", "bronze", "Timeout", "read took 31 s", "retry", "resolved"),
       ("E-c", T + dt.timedelta(hours=1), None, "Silver", None, "column store_id has NULLs", "", "open"),
       ("E-d", T + dt.timedelta(hours=2), "loads", "gold", "EmptyTable", None, None, None),
       ("E-e", T + dt.timedelta(days=1), "exports", "silver", "SchemaMismatch", "store_id is text in 100% of rows", "cast it", "investigating")]


def log(spark, rows=LOG):
    return spark.createDataFrame(rows, ERROR_LOG)


def test_stats_and_groups(spark):
    stats = E.error_stats(log(spark)).first().asDict()
    assert stats == {"total_errors": 6, "open_errors": 2, "bronze_errors": 3, "silver_errors": 1, "gold_errors": 1}
    assert {(r.error_type, r.layer): r.occurrence_count for r in E.common_errors(log(spark)).collect()} == {
        ("Timeout", "bronze"): 3, (None, "Silver"): 1, ("EmptyTable", "gold"): 1, ("SchemaMismatch", "silver"): 1}
    empty = E.error_stats(spark.createDataFrame([], ERROR_LOG)).first().asDict()
    assert set(empty.values()) == {0}


def test_keyword_search_is_case_sensitive_like(spark):
    found = lambda words, **more: [r.error_id for r in E.search_errors(log(spark), words, **more).collect()]
    assert found(["store_id"]) == ["E-e", "E-c"] and found(["store_id"], layer="silver") == ["E-e"]
    assert found(["nulls"], ignore_case=True) == found(["NULLS"], ignore_case=True) == ["E-c"]
    assert found(["nulls"]) == [] and found(["NULLs"]) == ["E-c"] and found(["Empty"]) == ["E-d"]
    assert found(["store?id"]) == [] and found([]) == ["E-e", "E-d", "E-c", "E-a", "E-b", "E-b"]


def test_updates_merge_latest_and_replay_is_idempotent(spark):
    updates = spark.createDataFrame([
        (1, "E-a", "resolved", T + dt.timedelta(hours=1), "kim", None), (2, "E-a", "open", T + dt.timedelta(hours=2), "kim", "back again"),
        (2, "E-a", "open", T + dt.timedelta(hours=2), "kim", "back again"), (3, "E-b", "RESOLVED", T + dt.timedelta(hours=1), "lee", None),
        (4, "E-b", "investigating", T + dt.timedelta(hours=1), "lee", None), (5, "E-unknown", "resolved", T, "lee", None)], ERROR_UPDATES)
    once = E.apply_error_updates(log(spark), updates)
    assert sorted((r.error_id, r.status or "") for r in once.collect()) == [
        ("E-a", "open"), ("E-b", "investigating"), ("E-b", "investigating"), ("E-c", "open"), ("E-d", ""), ("E-e", "investigating")]
    twice = E.apply_error_updates(once, updates.unionByName(updates))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    resolved = E.resolve_errors(log(spark), updates.filter(F.col("new_status") == "resolved"))
    assert [r.error_id for r in resolved.collect() if r.status == "resolved"].count("E-a") == 1


def test_rekey_is_unique_stable_and_keeps_copies(spark):
    rows = LOG + [LOG[0], LOG[0]]
    first = E.rekey_error_log(log(spark, rows).repartition(3)).collect()
    second = E.rekey_error_log(log(spark, rows).coalesce(1)).collect()
    assert len(first) == 8 and len({r.new_error_id for r in first}) == 8
    assert sorted(r.new_error_id for r in first) == sorted(r.new_error_id for r in second)
    assert all(r.new_error_id.startswith(r.error_id + "_") for r in first)


def test_copy_ordinals_split_large_groups(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("k"))
    numbered = with_copy_ordinal(df, block_rows=50)
    counts = {r.k: (r.n, r.lo, r.hi) for r in numbered.groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.min("copy_no").alias("lo"), F.max("copy_no").alias("hi")).collect()}
    assert counts == {0: (334, 1, 334), 1: (333, 1, 333), 2: (333, 1, 333)}
    assert numbered.select("k", "copy_no").distinct().count() == 1000


def test_log_errors_defaults_and_distinct_ids(spark):
    new = spark.createDataFrame([("p", "silver", "Timeout", "slow", None), ("p", "silver", "Timeout", "slow", None)],
                                "pipeline_name string, layer string, error_type string, error_message string, "
                                "solution string")
    rows = E.log_errors(new, T).collect()
    assert {r.solution for r in rows} == {"Under investigation"} and {r.status for r in rows} == {"open"}
    assert len({r.error_id for r in rows}) == 2 and all(r.error_id.startswith("ERR_20260710_090000_") for r in rows)


def test_report_has_every_error_once_and_in_order(spark):
    rows = sorted((r.error_type or "", r.position, r.errors, r.error_id, r.entry) for r in P.error_report(log(spark), "error_type").collect())
    assert [r[:4] for r in rows] == [("", 1, 1, "E-c"), ("EmptyTable", 1, 1, "E-d"), ("SchemaMismatch", 1, 1, "E-e"),
                                     ("Timeout", 1, 3, "E-a"), ("Timeout", 2, 3, "E-b"), ("Timeout", 3, 3, "E-b")]
    assert "store_id is text in 100% of rows" in rows[2][4] and "open" in rows[2][4] and "resolved" in rows[4][4]
    assert P.error_report(spark.createDataFrame([], ERROR_LOG)).count() == 0


def test_common_errors_report_ranks_kinds(spark):
    common = P.common_errors_report(E.common_errors(log(spark))).first()
    assert common.groups == 4 and common.report.startswith("1. `Timeout` in bronze came up 3 times")
    assert P.common_errors_report(E.common_errors(spark.createDataFrame([], ERROR_LOG))).first().groups == 0


def test_sql_over_named_frames_binds_parameters(spark):
    from medaltriage.sources.tables import run_sql
    out = run_sql(spark, "SELECT error_id FROM log_view WHERE layer = :layer ORDER BY error_id",
                  args={"layer": "silver"}, views={"log_view": log(spark)})
    assert [r.error_id for r in out.collect()] == ["E-e"]


def test_new_ids_are_unique_on_tables_with_repeated_rows(spark, tables_dir):
    from medaltriage.sources.tables import source_table
    log_table = source_table(spark, f"{tables_dir}/odd", "error_log")
    rekeyed = E.rekey_error_log(log_table)
    assert rekeyed.count() == log_table.count() == rekeyed.select("new_error_id").distinct().count()
    groups = (log_table.groupBy("pipeline_name", "layer", "error_type")
              .agg(F.max("error_message").alias("error_message"), F.max("solution").alias("solution")))
    new = E.log_errors(groups.unionByName(groups), T)
    assert new.count() == 2 * groups.count() == new.select("error_id").distinct().count()
