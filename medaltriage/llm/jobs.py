"""Corpus jobs of (spark, root): each reads its table under ``root`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from medaltriage.llm.backtracking_bpe import token_digests
from medaltriage.llm.licences import find_licences
from medaltriage.llm.mixing import word_shares
from medaltriage.llm.multi_index import search
from medaltriage.llm.near_duplicates import near_duplicates as link_documents
from medaltriage.llm.near_vectors import near_vectors
from medaltriage.llm.personal_data import personal_data_digests
from medaltriage.llm.quality import quality_scores
from medaltriage.llm.quality_rules import judge_texts
from medaltriage.llm.vector_codes import vector_codes

VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary_path() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in documents."""
    return find_licences(table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in documents, counted and located."""
    return personal_data_digests(table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return link_documents(table(spark, root, "documents"), width=4, percent=80)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(table(spark, root, "embeddings"), cosine=0.98)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digests of every document's tokens, and of the text they decode to."""
    return token_digests(table(spark, root, "documents"), vocabulary_path())


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return word_shares(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    return quality_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = table(spark, root, "embeddings")
    return search(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """A code of four bytes for every embedding, with its error."""
    return vector_codes(table(spark, root, "embeddings"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's verdict under rules that follow its language and source."""
    return judge_texts(table(spark, root, "documents"))
