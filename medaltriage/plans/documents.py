"""Documentation jobs: paragraphs, chunks, categories, the DOCX indexer and index sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medaltriage.operators import documents as D
from medaltriage.operators import retrieval as R
from medaltriage.schemas import CHUNK_VECTORS
from medaltriage.session import run_folder
from medaltriage.sources import docx
from medaltriage.sources.tables import overwrite_table, rewrite_table, source_table

SEARCH_KEYWORDS = ["schema", "NULL"]
SOURCE_TABLE = "documentation_source"
INDEX_TABLE = "documentation_index"


def doc_texts(spark: SparkSession, root: str) -> DataFrame:
    return source_table(spark, root, "doc_texts")


def chunks(spark: SparkSession, root: str) -> DataFrame:
    return D.chunk_paragraphs(doc_texts(spark, root))


def clean_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    return D.clean_paragraphs(doc_texts(spark, root))


def chunk_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    return chunks(spark, root)


def categorize_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Categories of the indexed chunks, recomputed from their text."""
    return D.categorize_chunks(source_table(spark, root, "chunk_vectors").select("id", "text")).select(
        "id", "category")


def chunk_distribution(spark: SparkSession, root: str) -> DataFrame:
    return D.chunk_distribution(D.categorize_chunks(chunks(spark, root)))


def preview_chunks(spark: SparkSession, root: str) -> DataFrame:
    return D.preview_chunks(chunks(spark, root), 3)


def embed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """One trigram-hash embedding per chunk of the latest documents."""
    return R.embed_texts(chunks(spark, root)).select("doc_id", "id", "embedding")


def search_docs_keyword(spark: SparkSession, root: str) -> DataFrame:
    return D.search_docs_keyword(source_table(spark, root, "chunk_vectors"), SEARCH_KEYWORDS, 5)


def read_docx_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Body paragraphs of the uploaded DOCX files.  Files that cannot be read are reported in
    the table ``unreadable_files``."""
    parsed = docx.parse_docx(source_table(spark, root, "doc_files"))
    overwrite_table(docx.unreadable_files(parsed), run_folder(spark, "read_docx_paragraphs"), "unreadable_files")
    return docx.docx_paragraphs(parsed)


def sync_index(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring the search index in line with the latest documents.

    A warehouse without an index starts from ``chunk_vectors``.  The actions are computed by key, inserted and updated chunks are embedded, deleted ones dropped, and the new
    index is written; returns the actions.  Rerunning after a stop recomputes the same
    actions from the same inputs, and the rebuilt index equals a full rebuild's keys
    and texts."""
    return synced(chunks(spark, root), warehouse or run_folder(spark, "sync_index"), source_table(spark, root, "chunk_vectors"))


def synced(source: DataFrame, warehouse: str, start: DataFrame) -> DataFrame:
    """Bring the warehouse's index in line with ``source`` (doc_id, id, text); the actions taken."""
    done = []

    def sync(index: DataFrame) -> dict[str, DataFrame]:
        done.append(R.sync_actions(source, index).checkpoint(eager=True))
        return {INDEX_TABLE: rebuilt_index(source, index, done[-1])}

    rewrite_table(source.sparkSession, warehouse, INDEX_TABLE, sync, start)
    return done[-1]


def rebuilt_index(source: DataFrame, index: DataFrame, actions: DataFrame, embed=R.embed_texts,
                  embedder: str = "character trigrams") -> DataFrame:
    """Index rows after a sync, equal to those of a full rebuild but for ``indexed_at``.

    Each row names its ``embedder``.  Unchanged entries of this embedder stay; inserted and
    updated chunks, and those another embedder made, get new vectors; deleted entries are gone."""
    key = ["doc_id", "chunk_no"]
    if "embedder" not in index.columns:
        index = index.withColumn("embedder", F.lit(None).cast("string"))
    kept = (index.withColumn("chunk_no", F.col("chunk_no").cast("long")).filter(F.col("embedder") == embedder)
            .join(actions.filter(F.col("action") == "unchanged").select(*key), key, "left_semi").dropDuplicates(key))
    todo = source.withColumn("chunk_no", F.col("id").cast("long")).join(kept.select(*key), key, "left_anti")
    fresh = embed(D.categorize_chunks(todo), "text", "embedding").select(
        F.xxhash64("doc_id", "chunk_no").alias("id"), *key, "category", "text", "embedding",
        F.current_timestamp().cast("timestamp_ntz").alias("indexed_at"), F.lit(embedder).alias("embedder"))
    return kept.select(*fresh.columns).unionByName(fresh)


def index_documents(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The indexing job: read the uploaded DOCX files, report unreadable ones in
    ``unreadable_files``, chunk and categorize the paragraphs, overwrite the
    documentation source table and sync the search index with it."""
    warehouse = warehouse or run_folder(spark, "index_documents")
    parsed = docx.parse_docx(source_table(spark, root, "doc_files")).checkpoint(eager=True)
    overwrite_table(docx.unreadable_files(parsed), warehouse, "unreadable_files")
    documented = D.categorize_chunks(D.chunk_paragraph_rows(docx.docx_paragraphs(parsed), "path"))
    source = overwrite_table(documented.select("path", "id", "category", "text"), warehouse, SOURCE_TABLE)
    synced(source.select(F.xxhash64("path").alias("doc_id"), "id", "text"), warehouse, spark.createDataFrame([], CHUNK_VECTORS))
    return source


# --- the same results as DuckDB SQL over the input tables (registered as views) ---------

WHITESPACE_RUN_SQL = r"[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+"

CLEAN_PARAGRAPHS_SQL = (
    "WITH latest AS (SELECT doc_id, body FROM (SELECT doc_id, body, ROW_NUMBER() OVER "
    "(PARTITION BY doc_id ORDER BY version DESC) AS rn FROM doc_texts) WHERE rn = 1), "
    "parts AS (SELECT doc_id, unnest(string_split(body, chr(10))) AS raw, "
    "generate_subscripts(string_split(body, chr(10)), 1) AS pos FROM latest), "
    f"stripped AS (SELECT doc_id, pos, regexp_replace(raw, '^{WHITESPACE_RUN_SQL}|{WHITESPACE_RUN_SQL}$', '', 'g') "
    "AS text FROM parts) "
    "SELECT doc_id, CAST(ROW_NUMBER() OVER (PARTITION BY doc_id ORDER BY pos) AS INTEGER) AS para_no, text "
    "FROM stripped WHERE text <> ''")

CHUNK_PARAGRAPHS_SQL = (
    f"WITH p AS ({CLEAN_PARAGRAPHS_SQL}) "
    "SELECT doc_id, CAST((para_no - 1) // 5 + 1 AS BIGINT) AS id, "
    "string_agg(text, chr(10) || chr(10) ORDER BY para_no) AS text FROM p GROUP BY 1, 2")

CATEGORY_SQL = (
    "CASE WHEN contains(lower(text), 'error') OR contains(lower(text), 'fail') "
    "OR contains(lower(text), 'exception') THEN 'Troubleshooting' "
    "WHEN contains(lower(text), 'schema') OR contains(lower(text), 'table') "
    "OR contains(lower(text), 'column') THEN 'Tables' "
    "WHEN contains(lower(text), 'pipeline') OR contains(lower(text), 'layer') OR contains(lower(text), 'bronze') "
    "OR contains(lower(text), 'silver') OR contains(lower(text), 'gold') THEN 'Pipeline' ELSE 'General' END")

CATEGORIZE_CHUNKS_SQL = f"SELECT id, {CATEGORY_SQL} AS category FROM chunk_vectors"

CHUNK_DISTRIBUTION_SQL = (f"SELECT {CATEGORY_SQL} AS category, COUNT(*) AS chunks "
                          f"FROM ({CHUNK_PARAGRAPHS_SQL}) GROUP BY 1")

PREVIEW_CHUNKS_SQL = (f"WITH c AS ({CHUNK_PARAGRAPHS_SQL}) SELECT doc_id, id, text, "
                      "(SELECT COUNT(*) FROM c) AS total_chunks FROM c ORDER BY doc_id, id LIMIT 3")

SEARCH_DOCS_KEYWORD_SQL = (
    "SELECT id, category, text FROM chunk_vectors WHERE text LIKE '%schema%' OR category LIKE '%schema%' "
    "OR text LIKE '%NULL%' OR category LIKE '%NULL%' ORDER BY id LIMIT 5")
