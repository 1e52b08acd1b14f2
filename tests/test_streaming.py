"""Streaming jobs over small generated files: stopped and restarted from their
checkpoints, they end with the same tables as the batch operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from medaltriage.operators import documents as D
from medaltriage.operators import errors as E
from medaltriage.plans.orders import build_silver_drop
from medaltriage.schemas import DOC_TEXTS, ERROR_LOG, ERROR_UPDATES
from medaltriage.sources.tables import scan_table
from medaltriage.streaming import documents as SD
from medaltriage.streaming import errors as SE

BASE = dt.datetime(2026, 3, 1, 8)


def orders_rows(start: int, count: int):
    rows = []
    for i in range(start, start + count):
        day = f"2026-03-{1 + i % 5:02d}" if i % 7 else "2026-02-30"
        status = ["completed", "pending", "cancelled", None, "refunded"][i % 5]
        amount = None if i % 11 == 0 else (-1.5 if i % 13 == 0 else 10.25 + i)
        customer = None if i % 17 == 0 else 100 + i % 4
        # A delivery weeks after its order date, so it reaches a day already summed.
        ingested = BASE + dt.timedelta(days=40 if i % 9 == 0 else 0, minutes=i)
        rows.append((i, customer, day, amount, status, f"file{i // 40}", ingested))
    return rows


def rows(df):
    return sorted(df.collect(), key=repr)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_error_streams_match_batch_results(spark, tmp_path):
    log_rows = [(f"E{i % 6}", BASE + dt.timedelta(minutes=37 * i), "p", ["silver", "gold", None][i % 3], "T",
                 "m", None, "open" if i % 2 else "resolved") for i in range(40)]
    update_rows = [(j, f"E{j % 6}", ["resolved", "open", "RESOLVED"][j % 3], BASE + dt.timedelta(hours=j % 5),
                    "ops", None) for j in range(30)]
    updates = spark.createDataFrame(update_rows, ERROR_UPDATES)
    log = spark.createDataFrame(log_rows, ERROR_LOG)
    logs, ups = str(tmp_path / "logs"), str(tmp_path / "ups")
    # Later updates arrive first, and the log arrives in two appends around a restart.
    land(spark, update_rows[15:], ERROR_UPDATES, ups)
    land(spark, log_rows[:25], ERROR_LOG, logs)
    SE.start_error_updates(spark, ups, str(tmp_path / "w"), str(tmp_path / "ck_u"), state_partitions=4).awaitTermination()
    SE.start_error_alerts(spark, logs, str(tmp_path / "a"), str(tmp_path / "ck_a"), state_partitions=4).awaitTermination()
    land(spark, update_rows[:15] + update_rows[:3], ERROR_UPDATES, ups)
    land(spark, log_rows[25:], ERROR_LOG, logs)
    SE.start_error_updates(spark, ups, str(tmp_path / "w"), str(tmp_path / "ck_u"), state_partitions=4).awaitTermination()
    SE.start_error_alerts(spark, logs, str(tmp_path / "a"), str(tmp_path / "ck_a"), state_partitions=4).awaitTermination()
    streamed = SE.apply_streamed_updates(spark, log, str(tmp_path / "w"))
    assert rows(streamed) == rows(E.apply_error_updates(log, updates))
    alerts = SE.read_error_alerts(spark, str(tmp_path / "a"))
    expected = (log.groupBy(F.date_trunc("hour", "timestamp").alias("window_start"), "layer")
                .agg(F.count(F.lit(1)).alias("errors"), F.count_if(F.col("status") == "open").alias("open_errors")))
    assert rows(alerts.select(*expected.columns)) == rows(expected)


def test_document_versions_in_any_order_equal_a_full_rebuild(spark, tmp_path):
    # Made-up documents: grown, shortened, emptied and repeated, with old versions arriving last.
    text = lambda *names: "\n".join(f"about {name}" for name in names)
    versions = [(1, 1, text(*"abcdefg")), (2, 1, text("x")), (3, 2, text(*"klmnop")), (1, 3, text(*"abcdehi")), (2, 2, ""), (3, 3, "k"),
                (3, 1, text(*"abcdefghijklmn")), (1, 2, text("old")), (2, 1, text("x")), (4, 1, " \n\t")]
    rows = [(doc, version, "p", None, body, BASE) for doc, version, body in versions]
    embedded = []

    def embed(df, text, output):
        embedded.append(sorted(r.text for r in df.select("text").collect()))
        return df.withColumn(output, F.array(F.length(text).cast("float")))

    landing = str(tmp_path / "in")
    for start in range(0, len(rows), 3):
        land(spark, rows[start: start + 3], DOC_TEXTS, landing)
        SD.start_document_index(spark, landing, str(tmp_path), str(tmp_path / "ck"), embed=embed).awaitTermination()
    full = D.categorize_chunks(D.chunk_paragraphs(spark.createDataFrame(rows, DOC_TEXTS)))
    assert rows_of(SD.documentation(spark, str(tmp_path))) == rows_of(full.select("doc_id", "id", "category", "text"))
    index = scan_table(spark, str(tmp_path), SD.LIVE_INDEX)
    assert index.filter("text IS NOT NULL AND embedding IS NULL").count() == 0
    # The first chunk of document 1 is the same in versions 1 and 3, so only its second is embedded again.
    assert embedded[1:] == [["about h\n\nabout i", "k"], [], []]


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_few_updates_write_few_buckets(spark, tmp_path):
    from medaltriage.sources.tables import append_table, live_folders, update_table
    place, start = str(tmp_path), spark.range(1_000).withColumn("n", F.lit(0))
    add = lambda ids: update_table(spark, place, "t", "id", ids, lambda old: old.join(ids.withColumn("hit", F.lit(1)), "id", "left")
                                   .select("id", (F.col("n") + F.coalesce("hit", F.lit(0))).alias("n")), start)
    add(spark.range(3))
    before = {f.folder for f in live_folders(spark, place)["t"]}
    append_table(spark.range(5_000, 5_001).withColumn("n", F.lit(7)), place, "t")
    add(spark.range(2, 4))
    after = {f.folder for f in live_folders(spark, place)["t"]}
    assert len(before) == 16 and 1 <= len(before - after) <= 2
    found = {r.id: r.n for r in scan_table(spark, place, "t").collect()}
    assert len(found) == 1_001 and {i: n for i, n in found.items() if n} == {0: 1, 1: 1, 2: 2, 3: 1, 5_000: 7}
    assert sum(f.rows for f in live_folders(spark, place)["t"]) == 1_001
