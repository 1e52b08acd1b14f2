"""Nearest-neighbour search, index sync and lineage on generated vectors and tables."""

from __future__ import annotations

import datetime as dt
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from medaltriage.functions.blocks import TASKS_PER_BLOCK, cross_blocks, packed_blocks
from medaltriage.operators import lineage as L
from medaltriage.operators import retrieval as R
from medaltriage.plans import retrieval as PR
from medaltriage.schemas import CHAT_QUESTIONS, CHUNK_VECTORS

T = dt.datetime(2026, 1, 1)


def vectors(spark, n_entries=300, n_probes=40, dim=1024, seed=3):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(12, dim))
    def draw(n):
        v = centers[rng.integers(0, 12, n)] + 0.5 * rng.normal(size=(n, dim))
        return (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)
    entries = draw(n_entries)
    probes = draw(n_probes)
    index = spark.createDataFrame([(i, 1, i, "General", f"chunk {i}", entries[i].tolist(), T)
                                   for i in range(n_entries)], CHUNK_VECTORS)
    questions = spark.createDataFrame([(1000 + i, 1, T, "q", probes[i].tolist()) for i in range(n_probes)],
                                      CHAT_QUESTIONS)
    return index, questions, entries, probes


def brute_force(entries, probes, k):
    e = entries.astype(np.float64)
    p = probes.astype(np.float64)
    scores = (p @ e.T) / np.outer(np.linalg.norm(p, axis=1), np.linalg.norm(e, axis=1))
    return {1000 + i: [int(j) for j in np.lexsort((np.arange(len(e)), -scores[i]))[:k]] for i in range(len(p))}, scores


def test_exact_search_equals_brute_force_with_small_blocks(spark):
    index, questions, entries, probes = vectors(spark)
    expected, scores = brute_force(entries, probes, 10)
    hits = R.nearest_ids(R.question_probes(questions), R.index_entries(index), 10,
                         probe_block_rows=7, entry_block_rows=50).collect()
    got = {}
    for r in sorted(hits, key=lambda r: (r.question_id, r.rank)):
        got.setdefault(r.question_id, []).append(r.id)
        assert r.score == pytest.approx(scores[r.question_id - 1000, r.id], abs=1e-9)
    assert got == expected


def test_hits_stored_by_exact_search_grow_with_the_probes_only(spark, monkeypatch):
    index, questions, entries, probes = vectors(spark, n_entries=1000)
    stored = []
    def watched(*args):
        stored.append(cross_blocks(*args))
        return stored[-1]
    monkeypatch.setattr(R, "cross_blocks", watched)
    hits = R.nearest_ids(R.question_probes(questions), R.index_entries(index), 10, entry_block_rows=10).collect()
    got = {}
    for r in sorted(hits, key=lambda r: (r.question_id, r.rank)):
        got.setdefault(r.question_id, []).append(r.id)
    assert got == brute_force(entries, probes, 10)[0]
    # 40 probes meet 110 blocks of entries; each task keeps ten hits for a probe.
    tasks = TASKS_PER_BLOCK * spark.sparkContext.defaultParallelism
    assert stored[0].count() <= 40 * 10 * tasks < 40 * len(entries)


def test_packed_blocks_hold_every_row_and_no_more_than_asked(spark):
    rows = spark.range(1000).repartition(3)
    stored = packed_blocks(rows, "id", lambda some: (some["id"].to_numpy(),), 50, "entries").collect()
    blocks = [pickle.loads(r.entries)[0].tolist() for r in stored]
    assert max(map(len, blocks)) <= 50
    assert sorted(i for block in blocks for i in block) == list(range(1000))


def test_approximate_search_recall_and_exact_scores(spark):
    index, questions, entries, probes = vectors(spark)
    expected, scores = brute_force(entries, probes, 10)
    hits = R.approx_similarity_search(questions, index, 10).collect()
    found = {}
    for r in hits:
        found.setdefault(r.question_id, set()).add(r.id)
        assert r.score == pytest.approx(scores[r.question_id - 1000, r.id], abs=1e-6)
    recall = np.mean([len(found.get(q, set()) & set(ids)) / 10 for q, ids in expected.items()])
    assert recall >= 0.9
    assert len(hits) == len({(r.question_id, r.id) for r in hits})


def test_bad_vectors_are_skipped(spark):
    index = spark.createDataFrame([(1, 1, 1, "General", "a", [0.0] * 1024, T), (2, 1, 2, "General", "b", None, T),
                                   (3, 1, 3, "General", "c", [1.0] * 768, T), (4, 1, 4, "General", "d", [1.0] * 1024, T)],
                                  CHUNK_VECTORS)
    questions = spark.createDataFrame([(1, 1, T, "q", [1.0] * 1024), (2, 1, T, "q", [0.0] * 1024)], CHAT_QUESTIONS)
    hits = [(r.question_id, r.id) for r in R.similarity_search(questions, index, 10).collect()]
    assert hits == [(1, 4)]


def test_keyword_fallback_only_without_vector_hits(spark):
    index = spark.createDataFrame([(5, 1, 1, "Tables", "schema of silver", [1.0] * 1024, T),
                                   (3, 1, 2, "General", "NULL handling", [0.5] * 1024, T)], CHUNK_VECTORS)
    questions = spark.createDataFrame([(1, 1, T, "Find NULL handling docs", None),
                                       (2, 1, T, "anything", [1.0] * 1024)], CHAT_QUESTIONS)
    rows = sorted((r.question_id, r.rank, r.id, r.source) for r in PR.doc_hits(questions, index).collect())
    assert rows[0] == (1, 1, 3, "keyword")
    assert {r[3] for r in rows if r[0] == 2} == {"vector"}


def test_sync_actions_cover_every_case(spark):
    source = spark.createDataFrame([(1, 1, "same"), (1, 2, "new text"), (2, 1, "added")],
                                   "doc_id long, id long, text string")
    index = spark.createDataFrame([(10, 1, 1, "General", "same", None, T), (11, 1, 2, "General", "old text", None, T),
                                   (12, 3, 1, "General", "gone", None, T), (13, 1, 1, "General", "same", None, T)],
                                  CHUNK_VECTORS)
    actions = {(r.doc_id, r.chunk_no): r.action for r in R.sync_actions(source, index).collect()}
    assert actions == {(1, 1): "unchanged", (1, 2): "update", (2, 1): "insert", (3, 1): "delete"}


def test_lineage_closure_follows_cycles_and_long_paths(spark):
    chain = [(f"t{i}", f"t{i + 1}") for i in range(12)] + [("a", "b"), ("b", "a"), ("a", "b"), ("s", "s")]
    edges = spark.createDataFrame(chain, "source string, target string")
    rows = {(r.table_name, r.direction, r.related): r.hops for r in L.lineage_closure(edges).collect()}
    assert rows[("t0", "downstream", "t12")] == 12 and rows[("t12", "upstream", "t0")] == 12
    assert rows[("a", "downstream", "a")] == 2 and rows[("s", "upstream", "s")] == 1


def test_inverted_file_path_keeps_recall_on_clustered_vectors(spark):
    index, questions, entries, probes = vectors(spark, n_entries=1500, n_probes=30, seed=5)
    expected, scores = brute_force(entries, probes, 10)
    hits = R.approx_similarity_search(questions, index, 10, probe_fraction=0.35, min_candidates_per_k=1).collect()
    found = {}
    for r in hits:
        found.setdefault(r.question_id, set()).add(r.id)
        assert r.score == pytest.approx(scores[r.question_id - 1000, r.id], abs=1e-6)
    recall = np.mean([len(found.get(q, set()) & set(ids)) / 10 for q, ids in expected.items()])
    assert recall >= 0.9


def test_synced_index_equals_a_full_rebuild(spark):
    from medaltriage.plans.documents import rebuilt_index
    source = spark.createDataFrame([(1, 1, "same"), (1, 2, "new text"), (2, 1, "added")],
                                   "doc_id long, id long, text string")
    index = spark.createDataFrame([(10, 1, 1, "General", "same", [0.5] * 1024, T),
                                   (11, 1, 2, "General", "old text", [0.5] * 1024, T),
                                   (12, 3, 1, "General", "gone", [0.5] * 1024, T)], CHUNK_VECTORS)
    synced = rebuilt_index(source, index, R.sync_actions(source, index))
    empty = spark.createDataFrame([], CHUNK_VECTORS)
    full = rebuilt_index(source, empty, R.sync_actions(source, empty))
    keys = lambda df: sorted((r.doc_id, r.chunk_no, r.text) for r in df.collect())
    rows = lambda df: sorted(df.drop("indexed_at").collect(), key=lambda r: r.id)
    assert rows(synced) == rows(full)
    assert keys(synced) == keys(full) == [(1, 1, "same"), (1, 2, "new text"), (2, 1, "added")]
    again = rebuilt_index(source, synced, R.sync_actions(source, synced))
    assert keys(again) == keys(full)
    assert {r.action for r in R.sync_actions(source, synced).collect()} == {"unchanged"}


def test_half_a_text_finds_the_whole(spark, tables_dir):
    index = PR.chunk_vectors(spark, f"{tables_dir}/sf0.01")
    words = F.split(F.trim("text"), r"\s+")
    halves = index.filter(F.size(words) >= 10).select(
        "text", F.array_join(F.slice(words, F.lit(1), (F.size(words) / 2).cast("int")), " ").alias("query"))
    hits = R.search_texts(halves, index, 10).join(index.select("id", "text"), "id").select("query", "text")
    assert halves.join(hits, ["query", "text"], "left_semi").count() >= 0.9 * halves.count() > 0
    assert R.search_texts(spark.createDataFrame([("",), (None,), (" ",)], "query string"), index).isEmpty()


def test_long_paths_are_not_compared_with_all_pairs_in_every_round(spark, monkeypatch):
    edges = spark.createDataFrame([(f"t{i}", f"t{i + 1}") for i in range(30)], "source string, target string")
    join, compared = type(edges).join, []

    def counted(self, other, on=None, how=None):
        if how == "left_anti":
            compared.append(other.count())
        return join(self, other, on, how)

    monkeypatch.setattr(type(edges), "join", counted)
    found = L.reachable(edges, spark.createDataFrame([("t0",)], "source string")).collect()
    assert sorted(r.hops for r in found) == list(range(1, 31))
    # Comparing every round with all pairs before it takes 1 + 2 + ... + 30 = 465.
    assert sum(compared) < 250


def test_pairs_reached_again_keep_their_fewest_hops(spark):
    ring = [(f"t{i}", f"t{(i + 1) % 7}") for i in range(7)]
    edges = spark.createDataFrame([*ring, *ring, ("t0", "t3"), ("t5", "t5"), ("t2", None), ("t4", None)], "source string, target string")
    found = L.reachable(edges, spark.createDataFrame([("t0",), ("t0",), ("t9",), (None,)], "source string"), compact_every=2).collect()
    hops = {"t1": [1], "t2": [2], "t3": [1], "t4": [2], "t5": [3], "t6": [4], "t0": [5], None: [3]}
    assert sorted(map(tuple, found), key=repr) == sorted([("t0", t, h) for t, hs in hops.items() for h in hs], key=repr)
