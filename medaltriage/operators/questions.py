"""Question triage: intents, keywords, routes, trends, and matching questions to errors
and documentation.

Questions are matched by substring.  Every distinct keyword finds its first rows once
(:mod:`medaltriage.operators.keywords`), every distinct list of keywords merges those of its
keywords, and the questions with that list share the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.blocks import top_k_per
from medaltriage.functions.joins import spread_join
from medaltriage.functions.rules import (CORRECTION_VOCABULARY, DEFAULT_INTENT, INTENT_RULES,
                                         MAX_KEYWORDS, MIN_KEYWORD_LENGTH, ROUTES, SPECIFIC_ERROR_ALL_OF,
                                         STOP_WORDS)
from medaltriage.functions.text import first_matching_rule, keywords, squeeze_unicode
from medaltriage.operators.keywords import keyword_matches, keyword_top_rows

# Chunks that the route with the largest appetite fetches.
MOST_CHUNKS = max(route[3] for route in ROUTES)


def intent(question: Column, rules=INTENT_RULES, default: str = DEFAULT_INTENT) -> Column:
    """First intent whose phrase occurs in the lower-cased question; NULL is general."""
    text = F.lower(question)
    both = F.lit(True)
    for word in SPECIFIC_ERROR_ALL_OF:
        both = both & text.contains(word)
    return F.coalesce(first_matching_rule(text, rules, default, extra=[("specific_error", both)]),
                      F.lit(default))


def question_keywords(question: Column) -> Column:
    """Up to five keywords of a question in order of appearance (repeats stay)."""
    return keywords(question, STOP_WORDS, MIN_KEYWORD_LENGTH, MAX_KEYWORDS)


def detect_intent(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", intent(F.col("question")).alias("intent"))


def extract_keywords(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", question_keywords(F.col("question")).alias("keywords"))


def _route_lookup(position: int, cast: str | None = None) -> Column:
    pairs = []
    for route in ROUTES:
        pairs += [F.lit(route[0]), F.lit(route[position])]
    value = F.create_map(*pairs)[F.col("intent")]
    return value.cast(cast) if cast else value


def route_questions(questions: DataFrame) -> DataFrame:
    """Per question: intent, the document query, chunks to fetch, table evidence and
    response type.  Routes are an eight-entry literal map, so no join is needed."""
    tagged = questions.select("question_id", intent(F.col("question")).alias("intent"),
                              question_keywords(F.col("question")).alias("keywords"))
    fixed, prefix = _route_lookup(1), _route_lookup(2)
    doc_query = F.coalesce(fixed, F.concat(prefix, F.array_join("keywords", " ")))
    return tagged.select("question_id", "intent", doc_query.alias("doc_query"),
                         _route_lookup(3, "int").alias("k"), _route_lookup(4).alias("evidence"),
                         _route_lookup(5).alias("response_type"))


def intent_trends(questions: DataFrame) -> DataFrame:
    """Questions and distinct sessions per (UTC day, intent)."""
    return (questions.groupBy(F.to_date("asked_at").alias("day"), intent(F.col("question")).alias("intent"))
            .agg(F.count(F.lit(1)).alias("questions"),
                 F.count_distinct("session_id").alias("sessions")))


def top_questions(questions: DataFrame, limit: int = 20) -> DataFrame:
    """The most asked question forms (lower-cased, white space squeezed)."""
    form = F.lower(squeeze_unicode(F.col("question")))
    return (questions.select(form.alias("question"), "asked_at")
            .filter(F.col("question").isNotNull() & (F.col("question") != ""))
            .groupBy("question")
            .agg(F.count(F.lit(1)).alias("asked"), F.min("asked_at").alias("first_asked"))
            .orderBy(F.col("asked").desc(), F.col("question").asc())
            .limit(limit))


def correction_terms(category: Column, text: Column, vocabulary=CORRECTION_VOCABULARY) -> Column:
    """Terms one hit contributes: its lower-cased category when longer than three
    characters, and each vocabulary word occurring in its lower-cased text."""
    low = F.lower(text)
    cat = F.lower(category)
    from_category = F.when(F.length(cat) > 3, F.array(cat)).otherwise(F.array().cast("array<string>"))
    found = F.filter(F.array(*[F.lit(w) for w in vocabulary]), lambda w: F.coalesce(low.contains(w), F.lit(False)))
    return F.concat(from_category, found)


def corrected_keywords(probes: DataFrame, hits: DataFrame, limit: int = MAX_KEYWORDS) -> DataFrame:
    """(question_id, keywords): distinct terms of each question's hits, longest first
    then alphabetical, the first ``limit`` joined by spaces; '' without hits."""
    terms = (hits.select("question_id", F.explode(correction_terms(F.col("category"), F.col("text"))).alias("t"))
             .groupBy("question_id").agg(F.collect_set("t").alias("terms")))
    ordered = F.transform(
        F.sort_array(F.transform("terms", lambda t: F.struct((-F.length(t)).alias("l"), t.alias("t")))),
        lambda s: s["t"])
    chosen = terms.select("question_id", F.array_join(F.slice(ordered, 1, limit), " ").alias("keywords"))
    return (probes.select("question_id").join(chosen, "question_id", "left")
            .select("question_id", F.coalesce("keywords", F.lit("")).alias("keywords")))


# --- matching questions to errors and documentation ----------------------------------------

def keyword_rows(lists: DataFrame) -> DataFrame:
    """``lists`` with a column ``kw``: a row for each of its ``keywords``; a list without any gets
    one row with a NULL keyword, which matches every row."""
    return lists.withColumn("kw", F.explode(
        F.when(F.size("keywords") > 0, F.col("keywords")).otherwise(F.array(F.lit(None).cast("string")))))


ERROR_COLUMNS = ["error_id", "timestamp", "layer", "error_type", "error_message", "solution", "status"]


def _newest(row_id: str = "row_id") -> list[Column]:
    ties = ["error_id", "layer", "error_type", "error_message", "solution", "status", row_id]
    return [F.col("timestamp").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties]]


def errors_per_keyword(keywords: DataFrame, log: DataFrame, k: int) -> DataFrame:
    """(kw, row_id, seven error columns): the ``k`` newest log rows for each distinct keyword.
    Stored, so that the ids that tell repeated rows apart are drawn once."""
    rows = log.select(F.monotonically_increasing_id().alias("row_id"), *ERROR_COLUMNS)
    return keyword_top_rows(keywords, rows, ["error_message", "error_type"], _newest(), k).checkpoint(eager=True)


def match_errors(question_keywords: DataFrame, log: DataFrame, k: int = 3,
                 per_keyword: DataFrame | None = None) -> DataFrame:
    """(question_id, rank, seven error columns): each question's ``k`` newest log rows
    matching any of its keywords (LIKE on message or type; no keywords match every row).
    Repeated log rows each take a place.  ``per_keyword`` may pass lists computed once
    for a larger keyword set with at least ``k`` rows per keyword."""
    lists = keyword_rows(question_keywords.select("keywords").distinct())
    if per_keyword is None:
        per_keyword = errors_per_keyword(lists, log, k)
    found = spread_join(lists, per_keyword, "kw").drop("kw").dropDuplicates(["keywords", "row_id"])
    ranked = top_k_per(found, ["keywords"], _newest(), k).withColumn("rank", F.col("rank").cast("int"))
    return (spread_join(question_keywords.select("question_id", "keywords"), ranked, "keywords")
            .select("question_id", "rank", *ERROR_COLUMNS))


def keyword_doc_hits(question_keywords: DataFrame, chunks: DataFrame, k: int = 5) -> DataFrame:
    """(question_id, rank, id): per question the ``k`` smallest chunk ids whose text or
    category LIKE-contains any keyword (no keywords match every chunk)."""
    lists = keyword_rows(question_keywords.select("keywords").distinct())
    per_keyword = keyword_top_rows(lists, chunks.select("id", "category", "text"), ["text", "category"], [F.col("id").asc()], k)
    found = spread_join(lists, per_keyword.select("kw", "id"), "kw").select("keywords", "id").distinct()
    ranked = top_k_per(found, ["keywords"], [F.col("id").asc()], k).withColumn("rank", F.col("rank").cast("int"))
    return spread_join(question_keywords.select("question_id", "keywords"), ranked, "keywords").select("question_id", "rank", "id")


def mentions(keywords: DataFrame, rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """(kw, count): rows with the keyword in any of ``columns``, ignoring case.  Equal texts are
    searched once."""
    texts = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    return keyword_matches(keywords, texts, columns, ignore_case=True).groupBy("kw").agg(F.sum("_rows").alias(name))


def question_coverage(questions: DataFrame, log: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per keyword that questions hold: the questions with it, and the logged errors and chunks
    that mention it, 0 where none does."""
    asked = (questions.select(F.explode(F.array_distinct(question_keywords(F.col("question")))).alias("kw"))
             .groupBy("kw").agg(F.count(F.lit(1)).alias("questions")))
    found = (asked.join(mentions(asked, log, ["error_message", "error_type"], "errors"), "kw", "left")
             .join(mentions(asked, chunks, ["text", "category"], "chunks"), "kw", "left"))
    return found.select(F.col("kw").alias("keyword"), "questions", F.coalesce("errors", F.lit(0)).alias("errors"),
                        F.coalesce("chunks", F.lit(0)).alias("chunks"))
