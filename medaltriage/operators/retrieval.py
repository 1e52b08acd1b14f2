"""Vector retrieval: embedding chunks, exact and approximate nearest neighbours, and
keeping the search index in step with the documents.

Exact search pairs question blocks with index blocks (see
:mod:`medaltriage.functions.blocks`) and scores each pair of blocks with one matrix
product; approximate search first routes questions and entries to k-means cells
(an inverted-file index) so each question meets only a few cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.blocks import Arrays, cogroup_blocks, cross_blocks, packed_blocks, top_k_per
from medaltriage.functions.text import strip_unicode
from medaltriage.operators.documents import categorize_chunks, chunk_texts, kept_paragraphs, latest_versions

EMBEDDING_DIM = 1024
# Rows of a block: 16 MB of vectors.  Each core holds a few blocks at a time.  Blocks of one cell are smaller, since their rows are not packed.
BLOCK_ROWS = 4_000
CELL_PROBE_ROWS, CELL_ENTRY_ROWS = 1_000, 10_000
# Probes scored at once, which bounds the matrix of their scores.
SCORED_ROWS = 500
HITS_SCHEMA = "question_id long, id long, score double"
# k-means rounds for inverted-file cells, and the cost of one training distance relative
# to one pair scored in a block matrix product (row-at-a-time versus BLAS).
TRAINING_ROUNDS = 10
# Candidates within this margin of a block's k-th float32 score are re-scored in float64.
RESCORE_MARGIN = 1e-4


def valid_vector(vec: Column, dim: int = EMBEDDING_DIM) -> Column:
    """A vector that is present, has ``dim`` values and is not all zeros."""
    return (vec.isNotNull() & (F.size(vec) == dim)
            & F.exists(vec, lambda x: x != 0))


def index_entries(index: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """(id, vec) of index rows with a usable embedding."""
    return index.filter(valid_vector(F.col("embedding"), dim)).select("id", F.col("embedding").alias("vec"))


def question_probes(questions: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """(question_id, vec) of questions with a usable embedding."""
    return (questions.filter(valid_vector(F.col("question_vec"), dim))
            .select("question_id", F.col("question_vec").alias("vec")))


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float32) for v in vectors])


def _pack(key: str) -> Callable[[pd.DataFrame], Arrays]:
    return lambda rows: (rows[key].to_numpy(dtype=np.int64), _stack(rows["vec"]))


def cosine_top_k(k: int) -> Callable[[Arrays, Arrays], pd.DataFrame]:
    """A block function on (ids, vectors): each probe's ``k`` best entries of the block by cosine
    similarity, ties by smaller entry id.  Scores are computed in float64 for the
    candidates a float32 matrix product selects."""
    def score_blocks(probes: Arrays, entries: Arrays) -> pd.DataFrame:
        (qids, p32), (ids, e32) = probes, entries
        p_norm = np.sqrt(np.einsum("ij,ij->i", p32, p32, dtype=np.float64))
        e_norm = np.sqrt(np.einsum("ij,ij->i", e32, e32, dtype=np.float64))
        kk = min(k, len(ids))
        out_q, out_id, out_s = [], [], []
        for start in range(0, len(qids), SCORED_ROWS):
            some = slice(start, start + SCORED_ROWS)
            approx = (p32[some] @ e32.T) / np.outer(p_norm[some], e_norm).astype(np.float32)
            kth = np.partition(approx, -kk, axis=1)[:, -kk]
            for i, row in enumerate(approx, start=start):
                cand = np.flatnonzero(row >= kth[i - start] - RESCORE_MARGIN)
                exact = (e32[cand].astype(np.float64) @ p32[i].astype(np.float64)) / (e_norm[cand] * p_norm[i])
                order = np.lexsort((ids[cand], -exact))[:kk]
                out_q.append(np.full(len(order), qids[i], dtype=np.int64))
                out_id.append(ids[cand][order])
                out_s.append(exact[order])
        return pd.DataFrame({"question_id": np.concatenate(out_q), "id": np.concatenate(out_id),
                             "score": np.concatenate(out_s)})
    return score_blocks


def _nearest_hits(hits: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each probe's ``k`` best rows, ties by smaller entry id."""
    return hits.sort_values(["score", "id"], ascending=[False, True]).groupby("question_id").head(k)


def nearest_ids(probes: DataFrame, entries: DataFrame, k: int = 10, partition: str | None = None,
                probe_block_rows: int | None = None, entry_block_rows: int | None = None) -> DataFrame:
    """(question_id, rank, id, score): each probe's ``k`` nearest entries by cosine, of all or of
    those in the same ``partition``."""
    best, pack_probes, pack_entries = cosine_top_k(k), _pack("question_id"), _pack("id")

    def score_cell(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"question_id": [], "id": [], "score": []})
        return best(pack_probes(some), pack_entries(others))

    if partition:
        per_block = cogroup_blocks(probes, entries, "question_id", "id", score_cell, HITS_SCHEMA, partition,
                                   probe_block_rows or CELL_PROBE_ROWS, entry_block_rows or CELL_ENTRY_ROWS)
    else:
        cores = probes.sparkSession.sparkContext.defaultParallelism
        per_block = cross_blocks(packed_blocks(probes, "question_id", pack_probes, probe_block_rows or BLOCK_ROWS, "probes"),
                                 packed_blocks(entries, "id", pack_entries, entry_block_rows or BLOCK_ROWS, "entries", cores),
                                 best, HITS_SCHEMA, lambda hits: _nearest_hits(hits, k))
    ranked = top_k_per(per_block, ["question_id"], [F.col("score").desc(), F.col("id").asc()], k)
    return ranked.select("question_id", F.col("rank").cast("int"), "id", "score")


def similarity_search(questions: DataFrame, index: DataFrame, k: int = 10,
                      dim: int = EMBEDDING_DIM) -> DataFrame:
    """Exact nearest ``k`` indexed chunks to every embedded question, with the chunk's
    category, text and cosine ``score``."""
    hits = nearest_ids(question_probes(questions, dim), index_entries(index, dim), k)
    chunks = index.select("id", "category", "text")
    return (hits.join(chunks, "id")
            .select("question_id", "rank", "id", "category", "text", "score"))


def _nearest_cells(shared_centers, count: int):
    """A ``mapInPandas`` function: (key, cell) for each row's ``count`` nearest cells.
    Only ids leave Python; vectors are joined back on the JVM side."""
    def assign(batches):
        centers = shared_centers.value
        for batch in batches:
            if batch.empty:
                continue
            vecs = _stack(batch["vec"]).astype(np.float64)
            vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
            scores = vecs @ centers.T
            take = min(count, centers.shape[0])
            best = np.argpartition(-scores, take - 1, axis=1)[:, :take] if take < centers.shape[0] \
                else np.tile(np.arange(centers.shape[0]), (len(batch), 1))
            repeat = np.repeat(np.arange(len(batch)), take)
            yield pd.DataFrame({"key": batch["key"].to_numpy()[repeat],
                                "cell": best.reshape(-1).astype(np.int32)})
    return assign


def approx_similarity_search(questions: DataFrame, index: DataFrame, k: int = 10,
                             cells: int | None = None, probe_cells: int | None = None,
                             dim: int = EMBEDDING_DIM, seed: int = 7, probe_fraction: float = 0.1,
                             min_candidates_per_k: int = 200) -> DataFrame:
    """Approximate nearest ``k`` entries per embedded question with an inverted-file
    index: k-means (cosine) cells are trained on the index, each entry lives in its
    nearest cell, and each question is compared exactly with the entries of its
    ``probe_cells`` nearest cells.  Returned scores are exact cosines.

    By default about ``sqrt(n)`` cells are trained and a question visits ``probe_fraction``
    of them, but always enough cells to meet about ``min_candidates_per_k * k`` entries; on a
    small index these are all cells."""
    spark = index.sparkSession
    entries = index_entries(index, dim)
    probes = question_probes(questions, dim)
    n = entries.count()
    if n == 0:
        return spark.createDataFrame([], "question_id long, rank int, id long, score double")
    cells = cells or max(1, round(math.sqrt(n)))
    if probe_cells is None:
        by_fraction = math.ceil(cells * probe_fraction)
        by_candidates = math.ceil(min_candidates_per_k * k * cells / n)
        probe_cells = max(1, by_fraction, by_candidates)
    features = entries.select(array_to_vector("vec").alias("features"))
    model = KMeans(k=cells, distanceMeasure="cosine", seed=seed, maxIter=TRAINING_ROUNDS,
                   initMode="random").fit(features)
    centers = np.array(model.clusterCenters(), dtype=np.float64)
    centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-12)
    shared = spark.sparkContext.broadcast(centers)
    cell_schema = "key long, cell int"
    entry_cells = (entries.select(F.col("id").alias("key"), "vec")
                   .mapInPandas(_nearest_cells(shared, 1), cell_schema).checkpoint(eager=True))
    probe_cells_of = (probes.select(F.col("question_id").alias("key"), "vec")
                      .mapInPandas(_nearest_cells(shared, probe_cells), cell_schema).checkpoint(eager=True))
    entry_rows = entry_cells.select(F.col("key").alias("id"), "cell").join(entries, "id")
    probe_rows = probe_cells_of.select(F.col("key").alias("question_id"), "cell").join(probes, "question_id")
    return nearest_ids(probe_rows, entry_rows, k, partition="cell")


def embed_texts(df: DataFrame, text: str = "text", output: str = "embedding",
                dim: int = EMBEDDING_DIM) -> DataFrame:
    """Add a unit-length vector of hashed character trigram counts of ``text``.

    Built from Spark ML transformers (trigrams, feature hashing, L2 normalization), so
    embedding runs in the JVM next to the data.  It matches text lexically and
    tolerates typos; a team with a semantic model can embed with
    ``pyspark.ml.functions.predict_batch_udf`` instead and keep the same column.
    """
    chars = df.withColumn("_chars", F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), ""))
    pipeline = Pipeline(stages=[
        NGram(n=3, inputCol="_chars", outputCol="_grams"),
        HashingTF(numFeatures=dim, inputCol="_grams", outputCol="_tf"),
        Normalizer(p=2.0, inputCol="_tf", outputCol="_unit"),
    ])
    embedded = pipeline.fit(chars).transform(chars)
    return (embedded.withColumn(output, vector_to_array("_unit", "float32"))
            .drop("_chars", "_grams", "_tf", "_unit"))


def search_texts(queries: DataFrame, index: DataFrame, k: int = 10, embed: Callable[..., DataFrame] = embed_texts) -> DataFrame:
    """(query, rank, id, score): the ``k`` indexed texts nearest to each distinct ``queries.query``
    by the cosine of the vectors that ``embed`` makes of both; ties go to the smaller id.

    ``embed(df, text, output)`` adds a vector of the column ``text`` as the column ``output``.
    Texts whose vector is all zeros, such as blank ones, find nothing and are never found."""
    entries = embed(index.select("id", "text"), "text", "vec").select("id", "vec")
    # Stored, since the numbers that stand for the texts must not change between uses.
    numbered = (queries.select("query").distinct().filter(strip_unicode(F.col("query")) != "")
                .withColumn("question_id", F.monotonically_increasing_id()).checkpoint(eager=True))
    probes = embed(numbered, "query", "vec").select("question_id", "vec")
    used = F.exists("vec", lambda x: x != 0)
    hits = nearest_ids(probes.filter(used), entries.filter(used), k)
    return hits.join(numbered, "question_id").select("query", "rank", "id", "score")


def sync_actions(source_chunks: DataFrame, index: DataFrame) -> DataFrame:
    """(doc_id, chunk_no, action) for every chunk key in the source or the index:
    'insert' (source only), 'delete' (index only), 'update' (texts differ; wins if the
    index holds the key twice) or 'unchanged'.  A full outer join and an aggregate on
    the same key, so the join's partitioning is reused."""
    src = source_chunks.select("doc_id", F.col("id").cast("long").alias("chunk_no"),
                               F.col("text").alias("_src"), F.lit(True).alias("_in_src"))
    idx = index.select("doc_id", F.col("chunk_no").cast("long").alias("chunk_no"),
                       F.col("text").alias("_idx"), F.lit(True).alias("_in_idx"))
    joined = src.join(idx, ["doc_id", "chunk_no"], "full_outer")
    grouped = joined.groupBy("doc_id", "chunk_no").agg(
        F.max(F.col("_in_src").cast("int")).alias("_s"), F.max(F.col("_in_idx").cast("int")).alias("_i"),
        F.max(F.coalesce((F.col("_src") != F.col("_idx")).cast("int"), F.lit(0))).alias("_changed"))
    action = (F.when(F.col("_i").isNull(), "insert").when(F.col("_s").isNull(), "delete")
              .when(F.col("_changed") == 1, "update").otherwise("unchanged"))
    return grouped.select("doc_id", "chunk_no", action.alias("action"))


VERSIONED_INDEX = "doc_id long, version int, id long, category string, text string, embedding array<float>"


def merge_versions(index: DataFrame, docs: DataFrame, embed: Callable[..., DataFrame] = embed_texts) -> DataFrame:
    """The index (``VERSIONED_INDEX``) after document versions arrived, in any order.

    Chunks of a document are replaced when a greater version than the indexed one is among
    ``docs``; older and repeated versions change nothing.  Chunks whose text stays under the same
    id keep their vector, only the others are embedded.  A document without paragraphs leaves
    one row with a NULL ``id``, which remembers its version."""
    known = index.groupBy("doc_id").agg(F.max("version").alias("_known"))
    newer = (latest_versions(docs.select("doc_id", "version", "body")).join(known, "doc_id", "left")
             .filter(F.coalesce(F.col("version") > F.col("_known"), F.lit(True))).drop("_known"))
    texts = newer.select("doc_id", "version", kept_paragraphs(F.col("body")).alias("_p")).select(
        "doc_id", "version", F.posexplode_outer(chunk_texts(F.col("_p"))).alias("_at", "text"))
    fresh = categorize_chunks(texts).select(
        "doc_id", "version", (F.col("_at") + 1).cast("long").alias("id"), F.when(F.col("text").isNotNull(), F.col("category")).alias("category"), "text")
    before = index.select("doc_id", "id", "text", "embedding").filter("embedding IS NOT NULL").dropDuplicates(["doc_id", "id"])
    # Stored, because the vectors of all batches so far hang on this join.
    met = fresh.join(before, ["doc_id", "id", "text"], "left").select(*index.columns).checkpoint(eager=True)
    missing = F.col("embedding").isNull() & F.col("text").isNotNull()
    return (index.join(newer.select("doc_id"), "doc_id", "left_anti").select(*index.columns)
            .unionByName(met.filter(~missing)).unionByName(embed(met.filter(missing).drop("embedding"), "text", "embedding").select(*index.columns)))
