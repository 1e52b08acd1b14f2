"""Turns a corpus of documents into token ids for training, in five stages.

Each stage is a function of (spark, docs, sf_dir) and works on what the one before it kept.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medaltriage.llm.backtracking_bpe import encode_documents
from medaltriage.llm.jobs import table, vocabulary_path
from medaltriage.llm.mixing import mix_sources
from medaltriage.llm.near_duplicates import near_duplicates
from medaltriage.llm.personal_data import redact
from medaltriage.llm.quality import keep_good, learn_quality
from medaltriage.llm.staging import stage


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; each row is judged by its own text."""
    return keep_good(docs, learn_quality(docs, table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, once.

    Null, empty and blank texts have no duplicates but exact copies under the same id."""
    dropped = near_duplicates(docs).filter("NOT first").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).hint("shuffle_hash")
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_text"))
    return docs.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; null and empty texts stay as they are."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights.  Texts
    without words add nothing and are left out."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).filter("_copies > 0").hint("shuffle_hash")
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and the token ids of each text; null and empty texts have no tokens."""
    return encode_documents(docs, vocabulary_path()).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [("quality", keep_quality), ("near-duplicates", drop_near_duplicates), ("personal data", mask_personal_data),
          ("mix", mix), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result is stored before the next starts."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
