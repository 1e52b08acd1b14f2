"""Jobs over run events, delivered order files and help searches, against plain Python."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import io
import json
import re

import pytest
from pyspark.sql import functions as F

from medaltriage.operators.causes import time_lines, trace_root_causes
from medaltriage.operators.meaning import matching_articles, search_by_meaning
from medaltriage.operators.spelling import correct_searches
from medaltriage.plans import errors, orders, runs
from medaltriage.schemas import ERROR_LOG
from medaltriage.sources.order_files import fields, records
from medaltriage.sources.tables import scan_table, source_table


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, tables_dir):
    return f"{tables_dir}/{request.param}"


def reported(events):
    """Failures by (pipeline, run, layer, dataset, type): first time and failed records."""
    found, seen = {}, set()
    for e in events:
        if e.event_id in seen:
            continue
        seen.add(e.event_id)
        try:
            details = json.loads(e.details or "null") or {}
        except json.JSONDecodeError:
            continue
        kinds = [(details["error"].get("type"), 0)] if details.get("error") else []
        kinds += [("EXPECTATION_VIOLATION_" + x["name"], x["failed_records"]) for x in details.get("expectations") or [] if x["failed_records"] > 0]
        for kind, n in kinds:
            key = (e.pipeline_name, e.run_id, e.layer, e.dataset, kind)
            first, total = found.get(key, (e.timestamp, 0))
            found[key] = (min(first, e.timestamp), total + n)
    return found


def test_every_reported_failure_is_logged_once(spark, root, tmp_path):
    wanted = reported(source_table(spark, root, "pipeline_events").collect())
    rows = runs.log_run_errors(spark, root, str(tmp_path)).collect()
    assert {(r.pipeline_name, r.run_id, r.layer, r.dataset, r.error_type): (r.timestamp, r.failed_records) for r in rows} == wanted
    assert len(rows) == len(wanted) == len({r.error_id for r in rows})
    assert all(r.error_id.startswith(r.timestamp.strftime("ERR_%Y%m%d_%H%M%S_")) and r.error_message for r in rows)
    runs.log_run_errors(spark, root, str(tmp_path))
    assert scan_table(spark, str(tmp_path), errors.LOG_TABLE).count() == len(wanted)
    assert scan_table(spark, str(tmp_path), runs.BROKEN_EVENTS).count() > 0


def delivered(content: bytes):
    """(header, records) of a file as Python's own CSV reader sees them; None for unreadable ones."""
    try:
        found = [r for r in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")) if r]
    except UnicodeDecodeError:
        return None
    return ([h.strip().lower() for h in found[0]], found[1:]) if found else None


def plain_orders(content: bytes):
    """The typed columns of each record, and whether it is a bad one."""
    header, rows = delivered(content) or ([], [])
    for row in rows:
        known = dict(zip(header, row)) if len(row) == len(header) else {}
        number = lambda c, pattern, kind: kind(known[c]) if re.fullmatch(pattern, known.get(c, ""), re.ASCII) else None
        values = (number("order_id", r"\d+", int), number("customer_id", r"\d+", int), known.get("order_date") or None,
                  number("amount", r"-?(\d+\.?\d*|\.\d+)", float), known.get("status") or None)
        lost = any(known.get(c) and values[i] is None for i, c in ((0, "order_id"), (1, "customer_id"), (3, "amount")))
        yield (*values, len(row) != len(header) or lost)


def test_order_files_land_as_delivered(spark, root, tmp_path):
    files = {r.path: bytes(r.content) for r in source_table(spark, root, "order_files").collect()}
    found = collections.defaultdict(dict)
    for r in orders.ingest_order_files(spark, root, str(tmp_path)).collect():
        found[r.path][r.record_no] = (r.order_id, r.customer_id, r.order_date, r.amount, r.status, r.bad_record is not None)
        assert r.bad_record is None or r.bad_record.encode() in files[r.path]
    wanted = {path: dict(enumerate(plain_orders(content), start=1)) for path, content in files.items()}
    assert {p: rows for p, rows in wanted.items() if rows} == dict(found)
    bad = sum(row[-1] for rows in wanted.values() for row in rows.values())
    assert scan_table(spark, str(tmp_path), "order_quarantine").count() == bad > 0
    assert scan_table(spark, str(tmp_path), "unreadable_order_files").count() == sum(delivered(c) is None for c in files.values())


def test_records_and_fields_of_odd_csv():
    # Deliberately odd: quoted line ends and quotes, blank lines, and a file that breaks off.
    assert list(records('a,b\r\n\r\n1,"x\ny"\n\n"2 ""q""",\r\n3,"broken\noff')) == ["a,b", '1,"x\ny"', '"2 ""q""",', '3,"broken\noff']
    assert [fields(r) for r in ('1,"x\ny"', '"2 ""q""",', "", ",", 'a"b,c')] == [["1", "x\ny"], ['2 "q"', ""], [""], ["", ""], ['a"b', "c"]]


def test_a_repeated_micro_batch_adds_nothing(spark, tmp_path):
    from medaltriage.sources.tables import append_once
    for _ in range(2):
        append_once({"a": spark.range(3), "b": spark.range(1)}, str(tmp_path), "batch 7")
    assert [scan_table(spark, str(tmp_path), name).count() for name in ("a", "b")] == [3, 1]


def changes(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelled_searches_find_the_nearest_word(spark):
    # Made-up log texts and searches with missing, extra, swapped and wrong letters.
    texts = ["Column customer_id is NULL", "column customer_id is null", "timeout während Größe", "tablespace 42x full", "colour of the table", None]
    log = spark.createDataFrame([("e", None, "p", "silver", "SchemaMismatch", t, None, "open") for t in texts], ERROR_LOG)
    asked = ["custmer_id", "CUSTOMER_ID", "colum", "colmun", "tabel", "grosse größe", "grösse", "timeuot timeuot", "space", "tabl", "nul", "xyzzy", "", None, "42y", "fulll of"]
    searches = spark.createDataFrame([(a, "x") for a in asked], "text string, word string")
    words = lambda t: set(re.findall(r"\w+", (t or "").lower()))
    known = collections.Counter(w for t in texts for w in words(t) | {"schemamismatch"})
    whole = " ".join((t or "").lower() for t in texts) + " schemamismatch"
    wanted = {}
    for word, n in collections.Counter(w for a in asked for w in words(a) if len(w) >= 3).items():
        if word not in whole:
            near = sorted((changes(word, w), -e, w) for w, e in known.items() if len(w) >= 3 and not re.search("[0-9]", w))
            d, e, w = near[0]
            wanted[word] = (n, w, d, -e) if d <= (2 if len(word) >= 6 else 1) else (n, None, None, 0)
    found = {r.word: (r.searches, r.suggestion, r.changes, r.errors) for r in correct_searches(searches, log).collect()}
    assert found == wanted and found["custmer_id"] == (1, "customer_id", 1, 2)


def test_articles_nobody_opened_are_found_by_subject(spark, tables_dir):
    texts = source_table(spark, f"{tables_dir}/sf0.01", "help_texts")
    hidden = F.pmod(F.xxhash64("opened_article"), F.lit(10)) == 3
    asked = {r.text_id: r.opened_article for r in texts.filter(hidden).collect()}
    found = collections.defaultdict(list)
    for r in search_by_meaning(texts.withColumn("opened_article", F.when(~F.coalesce(hidden, F.lit(False)), F.col("opened_article")))).orderBy("search_id", "rank").collect():
        found[r.search_id].append((r.article_id, r.score))
    assert all(len({a for a, _ in f}) == len(f) == 10 and f == sorted(f, key=lambda x: (-x[1], x[0])) for f in found.values())
    assert sum(article in [a for a, _ in found[search]] for search, article in asked.items()) >= 0.85 * len(asked)


def test_meaning_search_on_tiny_tables(spark):
    schema = "text_id long, kind string, title string, text string, opened_article long"
    rows = [(1, "article", None, "about frogs", None), (2, "article", "Toads", None, None), (10, "question", None, " Frogs?", None),
            (11, "question", None, "frogs?", None), (12, "question", None, "!?", None), (13, "question", None, None, None), (14, "question", None, "newt", 99)]
    found = sorted((r.search_id, r.rank, r.article_id) for r in search_by_meaning(spark.createDataFrame(rows, schema)).collect())
    assert found == [(10, 1, 1), (10, 2, 2), (11, 1, 1), (11, 2, 2)]
    assert search_by_meaning(spark.createDataFrame([], schema)).count() == 0


def test_a_chain_of_causes_leads_to_its_start(spark):
    at = lambda hour: dt.datetime(2026, 3, 28, 12) + dt.timedelta(hours=hour)
    edges = spark.createDataFrame([(f"t{i}", f"t{i + 1}") for i in range(40)] + [("t5", "t5")], "source string, target string")
    errors_ = [(f"e{i}", at(20 * i), f"t{i}") for i in range(41)] + [("far", at(900), "t40"), ("own", at(901), "t40")]
    log = spark.createDataFrame([(e, t, "p", "silver", "T", "m", None, "open" if e in ("e40", "far", "own") else "resolved") for e, t, _ in errors_], ERROR_LOG)
    targets = spark.createDataFrame(errors_ + errors_[:3], "error_id string, timestamp timestamp_ntz, table_name string")
    found = {r.error_id: (r.root_error_id, r.steps) for r in trace_root_causes(log, targets, edges).collect()}
    assert found == {"e40": ("e0", 40), "far": ("far", 0), "own": ("own", 0)}


def test_a_busy_table_above_many_is_not_copied_to_each(spark):
    at = lambda minute: dt.datetime(2026, 3, 28) + dt.timedelta(minutes=minute)
    errors_ = [(f"h{i}", at(10 * i), "hub") for i in range(60)] + [(f"e{i}", at(5 * i), f"t{i}") for i in range(1, 101)]
    targets = spark.createDataFrame(errors_, "error_id string, timestamp timestamp_ntz, table_name string")
    upstream = spark.createDataFrame([("hub", f"t{i}") for i in range(1, 101)], "upstream string, table_name string")
    assert time_lines(targets, upstream).count() <= 3 * len(errors_)
    log = spark.createDataFrame([(e, t, "p", "silver", "T", "m", None, "open") for e, t, _ in errors_], ERROR_LOG)
    found = {r.error_id: (r.root_error_id, r.steps) for r in trace_root_causes(log, targets, upstream.toDF("source", "target")).collect()}
    # An error of the hub at the very time of another error is not its cause.
    assert found == {f"h{i}": (f"h{i}", 0) for i in range(60)} | {f"e{i}": (f"h{min(59, (i - 1) // 2)}", 1) for i in range(1, 101)}


def test_common_meanings_give_few_rows_and_the_best_articles(spark):
    held = {a: {m for m in range(12) if (a * 7 + m * m) % 3} for a in range(90)}
    words = spark.createDataFrame([(a, f"m{m}", 1.0 + m / 8) for a, ms in held.items() for m in ms], "article_id long, meaning string, weight double")
    meanings = spark.createDataFrame([(f"w{m % 4}", f"m{m}", 0.5) for m in range(12)], "word string, meaning string, strength double")
    asked = spark.createDataFrame([(i, f"w{i % 4} w{(i + 1) % 4}") for i in range(40)], "asked_id long, asked string")
    found = collections.defaultdict(list)
    for r in matching_articles(asked, meanings, words, 5).collect():
        found[r.asked_id].append((-r.score, r.article_id))
    for i in range(40):
        score = {a: sum(0.5 * (1 + m / 8) for m in ms if m % 4 in (i % 4, (i + 1) % 4)) for a, ms in held.items()}
        assert sorted(found[i]) == sorted((-s, a) for a, s in score.items())[:5]
