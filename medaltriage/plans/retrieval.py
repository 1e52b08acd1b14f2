"""Retrieval jobs: nearest chunks per question, corrected keywords and doc hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medaltriage.functions.joins import spread_join
from medaltriage.operators import meaning as M
from medaltriage.operators import questions as N
from medaltriage.operators import retrieval as R
from medaltriage.sources.tables import source_table


def chat_questions(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "chat_questions")


def chunk_vectors(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "chunk_vectors")


def similarity_search(spark: SparkSession, root: str) -> DataFrame:
    return R.similarity_search(chat_questions(spark, root), chunk_vectors(spark, root), 10)


def approx_similarity_search(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_similarity_search(chat_questions(spark, root), chunk_vectors(spark, root), 10)


def search_by_meaning(spark: SparkSession, root: str) -> DataFrame:
    """Help articles for every question after which no reader opened one."""
    return M.search_by_meaning(source_table(spark, root, "help_texts"))


def corrected_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Replacement keywords for every embedded question, from its nearest chunks."""
    questions = chat_questions(spark, root)
    hits = R.similarity_search(questions, chunk_vectors(spark, root), 10)
    embedded = questions.filter(F.col("question_vec").isNotNull())
    return N.corrected_keywords(embedded, hits)


def doc_hits(questions: DataFrame, index: DataFrame, k_vector: int = 10, k_keyword: int = 5,
             question_keywords: DataFrame | None = None) -> DataFrame:
    """(question_id, rank, id, source, score): vector hits for questions that have any,
    otherwise keyword hits (score NULL); the two are never blended."""
    vector = (R.similarity_search(questions, index, k_vector)
              .select("question_id", "rank", "id", F.lit("vector").alias("source"), "score"))
    if question_keywords is None:
        question_keywords = N.extract_keywords(questions)
    # A question has vector hits exactly when its vector is usable and the index holds
    # any usable entry, so the fallback set is known without running the search twice.
    if R.index_entries(index).isEmpty():
        without = question_keywords
    else:
        embedded = R.question_probes(questions).select("question_id")
        without = question_keywords.join(embedded, "question_id", "left_anti")
    keyword = (N.keyword_doc_hits(without, index, k_keyword)
               .select("question_id", "rank", "id", F.lit("keyword").alias("source"),
                       F.lit(None).cast("double").alias("score")))
    return vector.unionByName(keyword)


def search_docs(spark: SparkSession, root: str) -> DataFrame:
    return doc_hits(chat_questions(spark, root), chunk_vectors(spark, root))


def search_docs_by_text(spark: SparkSession, root: str, embed=R.embed_texts) -> DataFrame:
    """(question_id, search, rank, id, score): the chunks nearest to each question by text alone,
    for its own words (search 'question', 10 chunks) and for the document query of its route
    (search 'route', as many chunks as the route takes)."""
    questions = chat_questions(spark, root)
    own = questions.select("question_id", F.lit("question").alias("search"), F.col("question").alias("query"), F.lit(10).alias("k"))
    routed = N.route_questions(questions).select("question_id", F.lit("route").alias("search"), F.col("doc_query").alias("query"), "k")
    searches = own.unionByName(routed)
    hits = R.search_texts(searches, chunk_vectors(spark, root), N.MOST_CHUNKS, embed)
    return (spread_join(searches, hits, "query").filter(F.col("rank") <= F.col("k"))
            .select("question_id", "search", "rank", "id", "score"))


# --- the same results as DuckDB SQL over the input tables (registered as views) ---------

SIMILARITY_SEARCH_SQL = (
    "WITH p AS (SELECT question_id, CAST(question_vec AS DOUBLE[]) AS v FROM chat_questions "
    "WHERE question_vec IS NOT NULL AND len(question_vec) = 1024 AND list_bool_or(list_transform(question_vec, lambda x: x <> 0))), "
    "e AS (SELECT id, category, text, CAST(embedding AS DOUBLE[]) AS v FROM chunk_vectors "
    "WHERE embedding IS NOT NULL AND len(embedding) = 1024 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))), "
    "s AS (SELECT p.question_id, e.id, e.category, e.text, list_cosine_similarity(p.v, e.v) AS score FROM p, e), "
    "r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY score DESC, id ASC) AS rank FROM s) "
    "SELECT question_id, CAST(rank AS INTEGER) AS rank, id, category, text, score FROM r WHERE rank <= 10")
