"""Intents, keywords, corrected keywords, error matching and triage outcomes."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from medaltriage.operators import questions as N
from medaltriage.operators.keywords import keyword_matches, keyword_top_rows
from medaltriage.plans import questions as PQ
from medaltriage.schemas import CHAT_QUESTIONS, CHUNK_VECTORS, ERROR_LOG, QUALITY_METRICS

CASES = [
    ("Draw me the pipeline layers, please", "pipeline_overview", ["draw", "pipeline", "layers", "please"]),
    ("Which tables sit upstream of gold_sales?", "data_lineage", ["which", "tables", "sit", "upstream", "gold_sales"]),
    ("Is data quality getting worse?", "dlt_expectations", ["data", "quality", "getting", "worse"]),
    ("Rewrite my rule with expect_or_drop", "dlt_expectations", ["rewrite", "rule", "with", "expect_or_drop"]),
    ("Plot the filter rate per week", "data_quality", ["plot", "filter", "rate", "per", "week"]),
    ("Rank the frequent errors of May", "common_errors", ["rank", "frequent", "errors", "may"]),
    ("Which loads were broken this morning?", "specific_error", ["which", "loads", "broken", "morning"]),
    ("Orders without store_id fail again", "specific_error", ["orders", "without", "store_id", "fail", "again"]),
    ("What was that today?", "specific_error", []),
    ("How can one partition the log?", "documentation", ["one", "partition", "log"]),
    ("Notes on loading parquet", "general", ["notes", "loading", "parquet"]),
    ("failuer yesterday", "specific_error", ["failuer", "yesterday"]),
    (None, "general", []),
    ("   ", "general", []),
]


def questions(spark, texts):
    rows = [(i, 1, dt.datetime(2026, 5, 1, 12), t, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, CHAT_QUESTIONS)


def test_intents_and_keywords(spark):
    q = questions(spark, [c[0] for c in CASES])
    intents = {r.question_id: r.intent for r in N.detect_intent(q).collect()}
    words = {r.question_id: r.keywords for r in N.extract_keywords(q).collect()}
    for i, (_, intent, keywords) in enumerate(CASES):
        assert (intents[i], words[i]) == (intent, keywords), CASES[i]


def test_routes(spark):
    q = questions(spark, ["Which loads were broken this morning?", "How can one partition the log?", "Plot the filter rate per week"])
    routes = {r.question_id: (r.doc_query, r.k, r.evidence, r.response_type)
              for r in N.route_questions(q).collect()}
    assert routes[0] == ("troubleshooting which loads broken morning", 10, "matched_errors", "error_analysis")
    assert routes[1] == ("one partition log", 10, "none", "general")
    assert routes[2] == ("data quality expectation filter rate", 10, "quality_metrics", "quality_analysis")


def test_corrected_keywords_from_hits(spark):
    hits = spark.createDataFrame([(1, "Troubleshooting", "null customer_id failure in silver")],
                                 "question_id long, category string, text string")
    probes = spark.createDataFrame([(1,), (2,)], "question_id long")
    got = {r.question_id: r.keywords for r in N.corrected_keywords(probes, hits).collect()}
    assert got == {1: "troubleshooting customer_id failure silver null", 2: ""}


def test_match_errors_semantics(spark):
    t = dt.datetime(2026, 1, 1)
    log = spark.createDataFrame([
        ("E1", t, "p", "silver", "TypeA", "customer_id missing", None, "open"),
        ("E2", t + dt.timedelta(hours=1), "p", "gold", "TypeB", "customerXid odd", None, "open"),
        ("E3", t + dt.timedelta(hours=2), "p", "gold", None, None, None, "open"),
        ("E3", t + dt.timedelta(hours=2), "p", "gold", None, None, None, "open")], ERROR_LOG)
    kw = spark.createDataFrame([(1, ["customer_id"]), (2, []), (3, ["zzz"]), (4, ["TypeA", "odd"])],
                               "question_id long, keywords array<string>")
    got = {}
    for r in N.match_errors(kw, log, 3).collect():
        got.setdefault(r.question_id, []).append((r.rank, r.error_id))
    assert got[1] == [(1, "E2"), (2, "E1")]
    assert got[2] == [(1, "E3"), (2, "E3"), (3, "E2")]
    assert 3 not in got
    assert got[4] == [(1, "E2"), (2, "E1")]


def unit(i, dim=1024):
    return [1.0 if j == i else 0.0 for j in range(dim)]


def test_triage_reaches_prompts_and_no_result_outcomes(spark):
    t = dt.datetime(2026, 1, 1)
    texts = ["Draw me the pipeline layers, please", "Rank the frequent errors of May", "Plot the filter rate per week",
             "Rows lacking a customer_id fail", "zzzqqq broken", "How to zzzqqq", "zzzqqq", "   "]
    q = questions(spark, texts)
    log = spark.createDataFrame([("E1", t, "p", "silver", "EXPECTATION_VIOLATION_valid_customer",
                                  "NULL customer_id", "Drop the row", "open")], ERROR_LOG)
    index = spark.createDataFrame([(1, 1, 1, "Pipeline", "The bronze pipeline keeps raw rows.", unit(0), t),
                                   (2, 1, 2, "Troubleshooting", "A NULL customer_id fails silver.", unit(1), t)],
                                  CHUNK_VECTORS)
    empty_metrics = spark.createDataFrame([], QUALITY_METRICS)
    out = {r.question_id: r for r in PQ.triage(q, log, index, empty_metrics).collect()}
    assert out[0].outcome == "prompt" and out[0].doc_ids == [1, 2]
    nothing = {r.question_id: r for r in PQ.triage(q, log.limit(0), index.limit(0), empty_metrics).collect()}
    assert {i: r.outcome for i, r in nothing.items()} == {i: "prompt" if i in (0, 6, 7) else "no_result" for i in range(8)}
    assert "keywords" in nothing[4].text and "documentation" in nothing[5].text
    assert out[1].outcome == "prompt" and "Errors that come up most" in out[1].text
    assert out[2].outcome == "no_result"
    assert out[3].outcome == "prompt" and out[3].error_ids == ["E1"]
    # Its keywords find nothing; those of the nearest chunks find the logged error.
    assert out[4].outcome == "prompt" and out[4].error_ids == ["E1"]
    # Any text has nearest chunks.
    assert sorted(out[5].doc_ids) == sorted(out[6].doc_ids) == [1, 2]
    # No keywords at all: every chunk and every error qualifies.
    assert out[7].outcome == "prompt" and out[7].doc_ids == [1, 2] and out[7].error_ids == ["E1"]


def test_keywords_match_as_like_does(spark):
    words = ["null", "a_b", "___", "%", "x%z", "customer_id", "back\\slash", "é", "none", "ab", "-"]
    texts = ["NULL null", "a-b and ab", "xyz", "customer id", "back\\slash", "café", "", None, "ab"]
    keywords = spark.createDataFrame([(w,) for w in words] + [(None,), ("null",)], "kw string")
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = sorted((r.kw, r.id) for r in keyword_matches(keywords, rows, ["text"]).collect())
    patterns = {w: re.compile("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in w), re.DOTALL) for w in words}
    assert found == sorted((w, i) for w in words for i, t in enumerate(texts) if t is not None and patterns[w].search(t))


def test_answers_reach_everyone_who_asked_the_same(spark):
    q = questions(spark, ["show null errors", None, "show null errors", ""])
    asked = PQ.distinct_questions(q)
    answers = asked.withColumn("answer", F.length("question"))
    assert sorted((r.question_id, r.answer) for r in PQ.to_all_questions(q, answers.drop("keywords")).collect()) == [(0, 16), (1, 0), (2, 16), (3, 0)]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hits_of_keywords_are_shuffled_once(spark):
    keywords = spark.createDataFrame([("null",), ("late",)], "kw string")
    rows = spark.createDataFrame([(i, f"null and late {i % 5}") for i in range(20)], "id int, text string")
    plan = physical_plan(keyword_matches(keywords, rows, ["text"]))
    # One shuffle of the rows and one of the hits.
    assert len(re.findall(r"Exchange hashpartitioning\(_one#", plan)) == 2, plan


def test_first_rows_of_keywords_with_repeated_and_missing_texts(spark):
    # One text holds most rows; some rows come twice, and some have one text or none.
    rows = [(i, "null id", "TypeA") for i in range(20, 60)] + [(7, "null id", None), (7, "null id", None), (3, None, "null id"), (5, None, None), (9, "late", "null")]
    log = spark.createDataFrame(rows, "id int, text string, kind string")
    keywords = spark.createDataFrame([("null",), ("null",), ("late",), ("TypeA",), ("none",), (None,)], "kw string")
    found = keyword_top_rows(keywords, log, ["text", "kind"], [F.col("id").asc()], 3).select("kw", "id").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [("null", 3), ("null", 7), ("null", 7), ("late", 9), ("TypeA", 20), ("TypeA", 21), ("TypeA", 22), (None, 3), (None, 5), (None, 7)], key=repr)


def test_few_keywords_are_looked_up_without_a_shuffle_of_the_vocabulary(spark, monkeypatch):
    keywords = spark.createDataFrame([("null",), ("late",)], "kw string")
    rows = spark.createDataFrame([(i, f"null and late {i % 5}") for i in range(20)], "id int, text string")
    join, plans = type(rows).join, []

    def seen(self, other, on=None, how=None):
        joined = join(self, other, on, how)
        if isinstance(on, str) and on == "_start":
            plans.append(physical_plan(joined))
        return joined

    monkeypatch.setattr(type(rows), "join", seen)
    keyword_matches(keywords, rows, ["text"])
    assert len(plans) == 1 and "Exchange hashpartitioning(_start" not in plans[0]
