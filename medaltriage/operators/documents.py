"""Documentation: latest versions, cleaned paragraphs, chunks and categories.

A document arrives as one row, so paragraphs and chunks are computed with array
expressions inside that row: splitting, stripping, numbering and grouping by five
need no shuffle.  Only picking each document's latest version groups rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.rules import CHUNK_CATEGORY_RULES, DEFAULT_CATEGORY
from medaltriage.functions.text import first_matching_rule, like_any_literal, strip_unicode

CHUNK_SIZE = 5
CHUNK_SEPARATOR = "\n\n"


def latest_versions(docs: DataFrame) -> DataFrame:
    """Per doc_id the row with the greatest version (exact repeats collapse)."""
    others = [c for c in docs.columns if c not in ("doc_id", "version")]
    return (docs.groupBy("doc_id")
            .agg(F.max(F.struct("version", *others)).alias("_d"))
            .select("doc_id", *[F.col(f"_d.{c}").alias(c) for c in ["version", *others]]))


def kept_paragraphs(body: Column) -> Column:
    """Paragraphs of a body split at each line feed, stripped of Unicode white space,
    empty ones dropped, in order."""
    stripped = F.transform(F.split(body, "\n", -1), strip_unicode)
    return F.filter(stripped, lambda p: p != "")


def chunk_texts(paragraphs: Column, size: int = CHUNK_SIZE) -> Column:
    """Consecutive groups of ``size`` paragraphs, the last possibly shorter, each joined
    by two line feeds.  ``paragraphs`` should be a column reference: the lambda reads
    it once per chunk, so an expression there would be recomputed for every chunk."""
    count = F.size(paragraphs)
    starts = F.sequence(F.lit(0), F.ceil(count / F.lit(size)).cast("int") - 1)
    chunks = F.transform(starts, lambda i: F.array_join(F.slice(paragraphs, i * size + 1, size),
                                                        CHUNK_SEPARATOR))
    return F.when(count > 0, chunks).otherwise(F.array().cast("array<string>"))


def clean_paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, para_no, text) of the latest versions: stripped, non-blank, numbered from
    1 among the kept paragraphs."""
    return (latest_versions(docs)
            .select("doc_id", F.posexplode(kept_paragraphs(F.col("body"))).alias("pos", "text"))
            .select("doc_id", (F.col("pos") + 1).cast("int").alias("para_no"), "text"))


def chunk_paragraphs(docs: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """(doc_id, id, text) chunks of five cleaned paragraphs of the latest versions, ids
    from 1 within each document; chunks never span documents."""
    return (latest_versions(docs)
            .select("doc_id", kept_paragraphs(F.col("body")).alias("_p"))
            .select("doc_id", F.posexplode(chunk_texts(F.col("_p"), size)).alias("pos", "text"))
            .select("doc_id", (F.col("pos") + 1).cast("long").alias("id"), "text"))


def chunk_paragraph_rows(paragraphs: DataFrame, key: str = "path", size: int = CHUNK_SIZE) -> DataFrame:
    """Chunks from paragraph rows (key, para_no, text): strip, drop blanks, group by
    five in paragraph order.  A document's paragraphs are gathered into one row, which
    is the size of the file they came from."""
    ordered = (paragraphs.groupBy(key)
               .agg(F.array_sort(F.collect_list(F.struct("para_no", "text"))).alias("_p")))
    texts = F.filter(F.transform(F.col("_p"), lambda p: strip_unicode(p["text"])), lambda t: t != "")
    return (ordered.select(key, texts.alias("_t"))
            .select(key, F.posexplode(chunk_texts(F.col("_t"), size)).alias("pos", "text"))
            .select(key, (F.col("pos") + 1).cast("long").alias("id"), "text"))


def category(text: Column, rules=CHUNK_CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    """First rule whose substring occurs in the lower-cased text, else the default."""
    return first_matching_rule(F.lower(text), rules, default)


def categorize_chunks(chunks: DataFrame, rules=CHUNK_CATEGORY_RULES,
                      default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Chunks plus ``category`` from their text (any stored category is replaced)."""
    return chunks.withColumn("category", category(F.col("text"), rules, default))


def chunk_distribution(categorized: DataFrame) -> DataFrame:
    """Chunks per category."""
    return categorized.groupBy("category").agg(F.count(F.lit(1)).alias("chunks"))


def preview_chunks(chunks: DataFrame, n: int = 3, key: tuple[str, ...] = ("doc_id", "id")) -> DataFrame:
    """The ``n`` chunks with the smallest key, each with the total chunk count (a scalar
    subquery, so the count is one aggregate)."""
    total = chunks.select(F.count(F.lit(1))).scalar()
    return chunks.orderBy(*key).limit(n).withColumn("total_chunks", total)


def search_docs_keyword(chunks: DataFrame, keywords: list[str], limit: int = 5) -> DataFrame:
    """The ``limit`` chunks with the smallest id whose text or category is
    ``LIKE '%kw%'`` for any keyword (case-sensitive; no keywords match every chunk)."""
    hits = chunks.filter(like_any_literal([F.col("text"), F.col("category")], keywords))
    return hits.orderBy("id").limit(limit).select("id", "category", "text")
