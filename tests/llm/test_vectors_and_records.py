"""Vector, archive and conversation operators on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import io
import math

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medaltriage.llm.archives import arc_records, convert_arc, read_arc, read_warc
from medaltriage.llm.conversations import conversation_digests, escape, fold_messages, format_conversations, parse, render, unescape
from medaltriage.llm.multi_index import search, visited_cells
from medaltriage.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def made_up_vectors(seed=1):
    r, rows = np.random.default_rng(seed), []
    for label in (1, 2, None):
        for _ in range(8):
            centre = r.standard_normal(16)
            rows += [((centre + 0.05 * s * r.standard_normal(16)).astype(np.float32).tolist(), label) for s in (0, 0, 1, 2, 4)]
    odd = [(None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), ([1.0, 2.0], 1), ([math.inf] * 16, 1)]
    return [(i, v, label, "x") for i, (v, label) in enumerate(rows + odd)], len(rows)


def test_near_vectors_equal_brute_force(spark):
    rows, good = made_up_vectors()
    units = np.array([np.array(r[1]) / np.linalg.norm(r[1]) for r in rows[:good]])
    linked = np.array([[a[2] is not None and a[2] == b[2] and a[0] != b[0] for b in rows[:good]] for a in rows[:good]]) & (units @ units.T >= 0.98)
    group = np.arange(len(rows))
    for _ in range(good):
        for i in range(good):
            group[i] = min([group[i], *group[:good][linked[i]]])
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i].n_links for i in range(len(rows))] == [*linked.sum(axis=1), *[0] * (len(rows) - good)]
    assert [found[i].component_id for i in range(len(rows))] == group.tolist()
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_recall_order_and_ties(spark):
    r = np.random.default_rng(4)
    rows = [(i, v.astype(np.float32).tolist(), 0, "x") for i, v in enumerate(r.standard_normal((1_200, 16)))]
    rows += [(2_000 + i, [9.0] * 16, 0, "x") for i in range(60)] + made_up_vectors()[0][-6:]
    table = spark.createDataFrame(rows, SCHEMA).dropDuplicates(["vec_id"])
    found = {}
    for x in search(table.filter("vec_id % 20 = 0"), table, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
    known = {x[0]: np.array(x[1], dtype=float) for x in rows if x[1] and len(x[1]) == 16 and None not in x[1] and np.isfinite(x[1]).all() and any(x[1])}
    ids, points, hits = np.array(list(known)), np.array(list(known.values())), 0
    for query in (i for i in known if i % 20 == 0):
        scores = points @ known[query]
        best = [i for i in np.lexsort((ids, -scores.round(9))) if ids[i] != query][:10]
        hits += len({int(ids[i]) for i in best} & {i for i, _ in found[query]})
        assert all(abs(score - known[i] @ known[query]) < 1e-9 for i, score in found[query])
    assert hits / (10 * len(found)) >= 0.9
    assert [i for i, _ in found[2_000]] == list(range(2_001, 2_011))
    assert search(table.filter("false"), table).count() == 0 and search(table, table.filter("false")).count() == 0


def test_cells_are_visited_by_summed_distance():
    first, second, sizes = np.array([0.0, 5.0]), np.array([1.0, 2.0, 9.0]), np.array([[1, 1, 1], [1, 1, 1]])
    # Summed distances are 1, 2 and 9 in the first row and 6, 7 and 14 in the second.
    assert [visited_cells(first, second, sizes, n).tolist() for n in (1, 2, 3, 4, 5, 6, 9)] == [
        [1, 0], [3, 0], [3, 1], [3, 3], [7, 3], [7, 7], [7, 7]]
    assert visited_cells(np.zeros(1), np.zeros(64), np.ones((1, 64)), 64).tolist() == [-1]


def test_small_tables_give_every_query_all_its_neighbours(spark):
    for n in (12, 30):
        rows = [(i, v.astype(np.float32).tolist(), 0, "x") for i, v in enumerate(np.random.default_rng(n).standard_normal((n, 8)))]
        table = spark.createDataFrame(rows, SCHEMA)
        counts = {r["count"] for r in search(table, table).groupBy("query_id").count().collect()}
        assert counts == {min(20, n - 1)}


def arc(fields: str, version: int, records: list[tuple[str, bytes]]) -> bytes:
    head = f"{version} 0 Made-up\n{fields}\n"
    extra = " 200 - - 0 f" if version == 2 else ""
    lines = [f"filedesc://x 0.0.0.0 20000101000000 text/plain{extra} {len(head)}\n{head}".encode()]
    lines += [f"{url} 192.0.2.9 20010203040506 text/html{extra} {len(body)}\n".encode() + body for url, body in records]
    return b"\n".join(lines) + b"\n"


def test_archives_of_both_versions_become_warc(spark, tmp_path):
    http = lambda payload: b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + payload
    page, binary = b"<p>same</p>" * 200, bytes(range(256)) * 5
    (tmp_path / "arc").mkdir()
    one = arc("URL IP-address Archive-date Content-type Archive-length", 1, [("http://a/", http(page)), ("http://b/", http(b"")), ("dns:a", b"a 1\n")])
    two = arc("URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", 2,
              [("http://c/", http(page)), ("http://d/", http(binary)), ("http://e/", http(b"short")), ("http://f/", http(b"short"))])
    (tmp_path / "arc" / "one.arc").write_bytes(one)
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(two))
    source, target = str(tmp_path / "arc"), str(tmp_path / "warc")
    assert read_arc(spark, source).count() == 7
    convert_arc(spark, source, target, order=[F.col("uri")])
    rows = {r.uri: r for r in read_warc(spark, target, payload=True).collect()}
    assert {u: r.type for u, r in rows.items()} == {
        "http://a/": "response", "http://b/": "response", "dns:a": "resource", "http://c/": "revisit", "http://d/": "response",
        "http://e/": "response", "http://f/": "response"}
    assert rows["http://c/"].refers_to == rows["http://a/"].record_id and rows["http://c/"].digest == hashlib.sha1(page).hexdigest()
    assert bytes(rows["http://d/"].payload) == binary and all(r.intact and r.date == "2001-02-03T04:05:06Z" for r in rows.values())


def test_records_behind_a_damaged_header_are_read():
    body = b"HTTP/1.1 200 OK\r\n\r\n<p>some text 12</p>\nand 3\n"
    whole = arc("URL IP-address Archive-date Content-type Archive-length", 1, [(f"http://{x}/", body) for x in "abc"])
    damaged = whole.replace(b"http://b/ 192.0.2.9 20010203040506 text/html ", b"http://b/ 192.0.2.9 20010203040506 text/html x").replace(b"//c/", b"//c/d e")
    assert [r["uri"] for r in arc_records(io.BytesIO(damaged), "x")] == ["http://a/", "http://c/d e"]


TEXT = st.text(st.sampled_from("<|\\im_startend>\nab"), max_size=30)


@given(st.lists(st.tuples(st.one_of(TEXT, st.just("assistant")), TEXT), max_size=5))
def test_rendered_conversations_read_back(messages):
    formatted, spans = render(messages)
    assert parse(formatted) == messages
    assert [unescape(formatted[a:b]) for a, b in spans] == [t for r, t in messages if r == "assistant"]
    assert all("<|" not in escape(t) for _, t in messages)


def test_events_fold_into_final_messages(spark):
    rows = [(1, 1, 1, "start", "user", "helo"), (1, 1, 4, "edit", None, "hello"), (1, 2, 2, "start", "assistant", ""), (1, 2, 3, "delta", None, "wrong"),
            (1, 2, 5, "regenerate", None, None), (1, 2, 7, "delta", None, " there"), (1, 2, 6, "delta", None, "hi"), (1, 2, 6, "delta", None, "hi"),
            (2, 1, 1, "delta", None, None), (None, 1, 1, "start", "user", "no id")]
    events = spark.createDataFrame(rows, "conv_id long, message long, seq long, kind string, role string, text string")
    assert sorted((r.conv_id or 0, r.seq, r.role, r.text) for r in fold_messages(events).collect()) == [
        (0, 1, "user", "no id"), (1, 1, "user", "hello"), (1, 2, "assistant", "hi there"), (2, 1, "", "")]
    assert format_conversations(events).filter("conv_id = 1").first().formatted == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi there<|im_end|>\n"
    assert conversation_digests(events.filter("false")).count() == 0
