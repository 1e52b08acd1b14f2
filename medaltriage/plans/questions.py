"""Assistant jobs over the table of asked questions: classify, route, retrieve
evidence, and assemble prompts or no-result outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medaltriage.functions.joins import spread_join
from medaltriage.functions.rules import CORRECTION_VOCABULARY, GENERAL_FALLBACK_QUERY
from medaltriage.operators import errors as E
from medaltriage.operators import questions as N
from medaltriage.operators import quality as Q
from medaltriage.operators import reports as P
from medaltriage.operators import retrieval as R
from medaltriage.plans.retrieval import chat_questions, chunk_vectors
from medaltriage.sources.tables import source_table


def error_log(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "error_log")


def detect_intent(spark: SparkSession, root: str) -> DataFrame:
    return N.detect_intent(chat_questions(spark, root))


def extract_keywords(spark: SparkSession, root: str) -> DataFrame:
    return N.extract_keywords(chat_questions(spark, root))


def route_questions(spark: SparkSession, root: str) -> DataFrame:
    return N.route_questions(chat_questions(spark, root))


def intent_trends(spark: SparkSession, root: str) -> DataFrame:
    return N.intent_trends(chat_questions(spark, root))


def top_questions(spark: SparkSession, root: str) -> DataFrame:
    return N.top_questions(chat_questions(spark, root), 20)


def match_errors(spark: SparkSession, root: str) -> DataFrame:
    return N.match_errors(N.extract_keywords(chat_questions(spark, root)), error_log(spark, root), 3)


def distinct_questions(questions: DataFrame) -> DataFrame:
    """(question_id, question, keywords): each text asked once, under its smallest id; NULL is ''.
    Popular questions are answered once and share the answer."""
    text = F.coalesce("question", F.lit(""))
    return (questions.groupBy(text.alias("question")).agg(F.min("question_id").alias("question_id"))
            .select("question_id", "question", N.question_keywords(F.col("question")).alias("keywords")))


def to_all_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers to distinct questions, given to everyone who asked them."""
    everyone = questions.select("question_id", F.coalesce("question", F.lit("")).alias("question"))
    return spread_join(everyone, answers.drop("question_id"), "question").drop("question")


def error_lists(asked: DataFrame, log: DataFrame, index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest errors of every keyword that a search or its corrected retry may use."""
    categories = index.select("category").distinct()
    words = F.explode(F.array(*[F.lit(w) for w in CORRECTION_VOCABULARY]))
    terms = (N.keyword_rows(asked.select("keywords").distinct()).select("kw")
             .unionByName(categories.select(F.lower("category").alias("kw")))
             .unionByName(asked.limit(1).select(words.alias("kw"))))
    return N.errors_per_keyword(terms, log, k)


def errors_with_retry(asked: DataFrame, log: DataFrame, index: DataFrame, k: int = 5, retry_k: int = 10,
                      per_keyword: DataFrame | None = None, embed=R.embed_texts) -> DataFrame:
    """(question_id, rank, error columns, attempt): error matches with ``k``; a question of
    ``asked`` (question_id, question, keywords) whose keywords find nothing is retried once with
    keywords corrected from the ten chunks nearest to its text (``retry_k`` results), when those
    are non-empty and differ.

    ``per_keyword`` may pass the lists of :func:`error_lists`.  The first matches are
    checkpointed, so the retry reads them instead of repeating the search behind them."""
    if per_keyword is None:
        per_keyword = error_lists(asked, log, index, max(k, retry_k))
    first = (N.match_errors(asked, log, k, per_keyword).withColumn("attempt", F.lit("keywords"))
             .checkpoint(eager=True))
    missed = (asked.filter(F.size("keywords") > 0)
              .join(first.select("question_id").distinct(), "question_id", "left_anti"))
    near = R.search_texts(missed.select(F.col("question").alias("query")), index, 10, embed)
    hits = (near.join(index.select("id", "category", "text"), "id")
            .join(missed.select("question_id", F.col("question").alias("query")), "query"))
    original = missed.select("question_id", F.array_join("keywords", " ").alias("_original"))
    corrected = (N.corrected_keywords(missed, hits).join(original, "question_id")
                 .filter((F.col("keywords") != "") & (F.col("keywords") != F.col("_original")))
                 .select("question_id", F.split(F.col("keywords"), " ").alias("keywords")))
    retry = N.match_errors(corrected, log, retry_k, per_keyword).withColumn("attempt", F.lit("corrected"))
    return first.unionByName(retry)


def match_errors_with_retry(spark: SparkSession, root: str) -> DataFrame:
    questions = chat_questions(spark, root)
    asked = distinct_questions(questions).checkpoint(eager=True)
    found = errors_with_retry(asked, error_log(spark, root), chunk_vectors(spark, root))
    return to_all_questions(questions, found.join(asked.select("question_id", "question"), "question_id"))


def _evidence(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    return (P.quality_evidence(Q.latest_quality_snapshot(snapshots))
            .unionByName(P.common_error_evidence(E.common_errors(log, 5))))


def document_sections(searches: DataFrame, index: DataFrame, embed=R.embed_texts) -> DataFrame:
    """(search, docs, doc_ids): for each distinct ``search``, a struct of a document query and a
    number of chunks ``k``, its nearest chunks as prompt text.  A query that the embedder makes
    nothing of, such as a blank one, takes the chunks holding any of its words."""
    wanted = searches.select("search", F.col("search.doc_query").alias("query"), F.col("search.k").alias("k")).distinct()
    near = R.search_texts(wanted, index, N.MOST_CHUNKS, embed).select("query", "rank", "id").checkpoint(eager=True)
    words = F.filter(F.split("query", " "), lambda w: w != "")
    rest = wanted.join(near.select("query").distinct(), "query", "left_anti").select("query").distinct()
    holding = (N.keyword_doc_hits(rest.select(F.col("query").alias("question_id"), words.alias("keywords")), index, N.MOST_CHUNKS)
               .withColumnRenamed("question_id", "query"))
    hits = wanted.join(near.unionByName(holding), "query").filter(F.col("rank") <= F.col("k"))
    return P.chunk_section(hits.join(index.select("id", "category", "text"), "id"), "search")


def triage(questions: DataFrame, log: DataFrame, index: DataFrame, snapshots: DataFrame,
           embed=R.embed_texts) -> DataFrame:
    """One row per question: intent, keywords, response type, the chunk and error ids
    used, and either a prompt or a no-result message.

    Routes decide the evidence: quality metrics, the five most common errors, or the
    question's matched errors (with one corrected retry for specific errors; the three
    newest for general questions).  A route with nothing to show ends with a
    no-result message instead of a prompt; a general question without chunks or
    errors searches the documentation for a fixed fallback query instead.

    Each distinct question is answered once, each distinct document query is searched once,
    and the log is searched once for all keywords.  ``embed`` makes the vectors of both the
    chunks and the queries."""
    asked = distinct_questions(questions)
    search = F.struct("doc_query", "k")
    routed = (N.route_questions(asked).join(asked, "question_id").withColumn("search", search).checkpoint(eager=True))
    fallback = F.struct(F.lit(GENERAL_FALLBACK_QUERY).alias("doc_query"), F.lit(10).alias("k"))
    sections = document_sections(routed.select("search").unionByName(routed.limit(1).select(fallback.alias("search"))),
                                 index, embed).checkpoint(eager=True)
    # Specific errors: five matches, or a corrected retry with ten; general: three matches.
    needs_errors = routed.filter(F.col("evidence") == "matched_errors")
    lists = error_lists(needs_errors, log, index)
    specific, general = needs_errors.filter(F.col("intent") == "specific_error"), needs_errors.filter(F.col("intent") == "general")
    tried = errors_with_retry(specific, log, index, per_keyword=lists, embed=embed).drop("attempt")
    errors = P.error_section(tried.unionByName(N.match_errors(general, log, 3, lists)))
    evidence = _evidence(log, snapshots).checkpoint(eager=True)
    found = spread_join(routed.join(errors, "question_id", "left"), sections, "search", "left")
    lost = (F.col("intent") == "general") & F.col("docs").isNull() & F.col("errors").isNull()
    instead = sections.select("search", F.col("docs").alias("_docs"), F.col("doc_ids").alias("_ids"))
    found = (spread_join(found.withColumn("search", F.when(lost, fallback)), instead, "search", "left")
             .withColumns({"docs": F.coalesce("docs", "_docs"), "doc_ids": F.coalesce("doc_ids", "_ids")}))
    out = P.build_prompts(found, evidence)
    no_errors = F.size("error_ids") == 0
    stop = (F.when((F.col("intent") == "data_quality") & F.col("evidence_text").isNull(),
                   F.lit("No data quality metrics are available yet."))
            .when((F.col("intent") == "common_errors") & F.col("evidence_text").isNull(),
                  F.lit("The error log holds no errors to rank yet."))
            .when((F.col("intent") == "specific_error") & no_errors & F.lower("question").contains("today"),
                  F.lit("No logged errors match today's question."))
            .when((F.col("intent") == "specific_error") & no_errors & (F.size("keywords") > 0),
                  F.concat(F.lit("No logged errors match the keywords: "), F.array_join("keywords", ", ")))
            .when((F.col("intent") == "specific_error") & no_errors, F.lit("No errors found."))
            .when((F.col("intent") == "documentation") & (F.size("doc_ids") == 0),
                  F.lit("No documentation found for this question.")))
    answers = out.select(
        "question", "intent", "keywords", "response_type", "doc_ids", "error_ids",
        F.when(stop.isNull(), F.lit("prompt")).otherwise(F.lit("no_result")).alias("outcome"),
        F.coalesce(stop, F.col("prompt")).alias("text"))
    return to_all_questions(questions, answers)


def triage_questions(spark: SparkSession, root: str) -> DataFrame:
    return triage(chat_questions(spark, root), error_log(spark, root), chunk_vectors(spark, root),
                  source_table(spark, root, "quality_snapshots"))


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Prompts of every triaged question that has evidence to show."""
    return triage_questions(spark, root).filter(F.col("outcome") == "prompt").select(
        "question_id", "response_type", "doc_ids", "error_ids", F.col("text").alias("prompt"))


def question_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Where logged errors and documentation say nothing about what users ask."""
    return N.question_coverage(chat_questions(spark, root), error_log(spark, root), chunk_vectors(spark, root))


def error_report(spark: SparkSession, root: str) -> DataFrame:
    """Every logged error as a Markdown entry, in one section per layer."""
    return P.error_report(error_log(spark, root), "layer")


def error_report_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Every logged error as a Markdown entry, in one section per error type."""
    return P.error_report(error_log(spark, root), "error_type")


def common_errors_report(spark: SparkSession, root: str) -> DataFrame:
    return P.common_errors_report(E.common_errors(error_log(spark, root), 10))


# --- the same results as DuckDB SQL over the input tables (registered as views) ---------

# Lower case as Spark and Python do it: capital dotted I becomes i plus a combining dot.
LOWER_QUESTION_SQL = "lower(replace(question, chr(304), 'i' || chr(775)))"


def _any_sql(words: list[str]) -> str:
    return " OR ".join(f"contains(q, '{w}')" for w in words)


INTENT_SQL = (
    "CASE "
    f"WHEN {_any_sql(['explain pipeline', 'what is this pipeline', 'what is the pipeline', 'pipeline overview', 'pipeline architecture', 'pipeline structure', 'pipeline flow', 'pipeline layers', 'how does pipeline work'])} THEN 'pipeline_overview' "
    f"WHEN {_any_sql(['lineage', 'upstream', 'downstream', 'dependency', 'data flow'])} THEN 'data_lineage' "
    f"WHEN {_any_sql(['dlt', 'expectation', 'expect_or_drop', 'expect_or_fail', 'data quality', 'quality check', 'validation'])} THEN 'dlt_expectations' "
    f"WHEN {_any_sql(['quality score', 'quality metrics', 'quality dashboard', 'quality summary', 'filter rate', 'how many filtered', 'data health', 'pipeline health'])} THEN 'data_quality' "
    f"WHEN {_any_sql(['common error', 'common issue', 'common problem', 'frequent error', 'typical error', 'most common'])} THEN 'common_errors' "
    f"WHEN {_any_sql(['error', 'fail', 'issue', 'problem', 'bug', 'broken', 'wrong', 'happened'])} "
    "OR (contains(q, 'today') AND contains(q, 'what')) THEN 'specific_error' "
    f"WHEN {_any_sql(['how to', 'how do', 'how can', 'explain ', 'what is ', 'what does', 'difference between', 'best practice', 'show me example'])} THEN 'documentation' "
    "ELSE 'general' END")

KEYWORDS_SQL = (
    r"list_slice(list_filter(COALESCE(regexp_extract_all(" + LOWER_QUESTION_SQL + r", '[\p{L}\p{N}_]+'), []), "
    "lambda t: length(t) >= 3 AND NOT list_contains(['are', 'can', 'does', 'for', 'happened', 'how', 'show', 'tell', "
    "'that', 'the', 'these', 'this', 'those', 'today', 'was', 'were', 'what', 'why'], t)), 1, 5)")

DETECT_INTENT_SQL = f"SELECT question_id, {INTENT_SQL} AS intent FROM (SELECT *, " + LOWER_QUESTION_SQL + " AS q FROM chat_questions)"

EXTRACT_KEYWORDS_SQL = f"SELECT question_id, {KEYWORDS_SQL} AS keywords FROM chat_questions"

ROUTE_QUESTIONS_SQL = (
    f"WITH t AS (SELECT question_id, {INTENT_SQL} AS intent, array_to_string({KEYWORDS_SQL}, ' ') AS kw "
    "FROM (SELECT *, " + LOWER_QUESTION_SQL + " AS q FROM chat_questions)) "
    "SELECT question_id, intent, CASE intent "
    "WHEN 'pipeline_overview' THEN 'pipeline architecture medallion bronze silver gold' "
    "WHEN 'data_lineage' THEN 'data lineage upstream downstream source bronze silver gold joins' "
    "WHEN 'dlt_expectations' THEN 'expectation expect_or_drop expect_or_fail quality' "
    "WHEN 'data_quality' THEN 'data quality expectation filter rate' "
    "WHEN 'common_errors' THEN 'troubleshooting error common' "
    "WHEN 'specific_error' THEN 'troubleshooting ' || kw ELSE kw END AS doc_query, "
    "CAST(CASE intent WHEN 'data_lineage' THEN 15 ELSE 10 END AS INTEGER) AS k, "
    "CASE intent WHEN 'data_quality' THEN 'quality_metrics' WHEN 'common_errors' THEN 'common_errors' "
    "WHEN 'specific_error' THEN 'matched_errors' WHEN 'general' THEN 'matched_errors' ELSE 'none' END AS evidence, "
    "CASE intent WHEN 'pipeline_overview' THEN 'pipeline_overview' WHEN 'data_lineage' THEN 'data_lineage' "
    "WHEN 'dlt_expectations' THEN 'dlt_expectations' WHEN 'data_quality' THEN 'quality_analysis' "
    "WHEN 'common_errors' THEN 'error_analysis' WHEN 'specific_error' THEN 'error_analysis' "
    "ELSE 'general' END AS response_type FROM t")

INTENT_TRENDS_SQL = (
    f"SELECT CAST(asked_at AS DATE) AS day, {INTENT_SQL} AS intent, COUNT(*) AS questions, "
    "COUNT(DISTINCT session_id) AS sessions FROM (SELECT *, " + LOWER_QUESTION_SQL + " AS q FROM chat_questions) GROUP BY 1, 2")

TOP_QUESTIONS_SQL = (
    r"WITH f AS (SELECT lower(regexp_replace(regexp_replace(question, '^[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+|"
    r"[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+$', '', 'g'), '[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+', ' ', 'g')) AS question, "
    "asked_at FROM chat_questions) "
    "SELECT question, COUNT(*) AS asked, MIN(asked_at) AS first_asked FROM f "
    "WHERE question IS NOT NULL AND question <> '' GROUP BY question ORDER BY asked DESC, question ASC LIMIT 20")

MATCH_ERRORS_SQL = (
    f"WITH q AS (SELECT question_id, {KEYWORDS_SQL} AS kw FROM chat_questions), "
    "m AS (SELECT q.question_id, l.* FROM q JOIN error_log l ON len(q.kw) = 0 OR EXISTS ("
    "SELECT 1 FROM unnest(q.kw) AS t(k) WHERE l.error_message LIKE '%' || t.k || '%' "
    "OR l.error_type LIKE '%' || t.k || '%')), "
    "r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY timestamp DESC, "
    "error_id ASC NULLS FIRST, layer ASC NULLS FIRST, error_type ASC NULLS FIRST, error_message ASC NULLS FIRST, "
    "solution ASC NULLS FIRST, status ASC NULLS FIRST) AS rank FROM m) "
    "SELECT question_id, CAST(rank AS INTEGER) AS rank, error_id, timestamp, layer, error_type, error_message, "
    "solution, status FROM r WHERE rank <= 3")

QUESTION_COVERAGE_SQL = (
    f"WITH k AS (SELECT kw, COUNT(*) AS questions FROM (SELECT unnest(list_distinct({KEYWORDS_SQL})) AS kw FROM chat_questions) GROUP BY kw) "
    "SELECT kw AS keyword, questions, "
    "(SELECT COUNT(*) FROM error_log WHERE lower(error_message) LIKE '%' || kw || '%' OR lower(error_type) LIKE '%' || kw || '%') AS errors, "
    "(SELECT COUNT(*) FROM chunk_vectors WHERE lower(text) LIKE '%' || kw || '%' OR lower(category) LIKE '%' || kw || '%') AS chunks FROM k")
