"""Vector codes, adaptive quality rules and repaired conversations against plain Python, on
small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from medaltriage.llm.quality_rules import count_text, judge_texts
from medaltriage.llm.turn_repair import repair_report, repaired_turns
from medaltriage.llm.vector_codes import decode, encode, learn_codebooks, vector_codes, whole_vectors

VECTORS = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(kept, parts=4, entries=256, rounds=4):
    """(code, error) per vector and all codebooks, by plain loops over whole numbers."""
    whole = [[math.floor(1024 * x) for x in v] for _, v, _ in kept]
    width = len(whole[0]) // parts
    cut = [[v[p * width: (p + 1) * width] for v in whole] for p in range(parts)]
    books = [own[:entries] for own in cut]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            got = {}
            for x in cut[p]:
                got.setdefault(nearest(x, book)[1], []).append(x)
            books[p] = [[sum(c) // len(got[i]) for c in zip(*got[i])] if i in got else e for i, e in enumerate(book)]
    found = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(whole))]
    return [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found], books


def test_vector_codes_equal_plain_loops(spark):
    r = np.random.default_rng(2)
    good = [(i, v.astype(np.float32).tolist(), (1, 2, None)[i % 3]) for i, v in enumerate(r.standard_normal((300, 8)))]
    good += [(300 + i, good[5][1], 1) for i in range(3)] + [(400, [0.0] * 8, 2)]
    bad = [(500, None, 1), (501, [None] * 8, 1), (502, [float("nan")] * 8, 2), (503, [math.inf] * 8, 2)]
    odd = [(600, [1.0, 2.0], 1), (601, [1e9] * 8, 1), (602, [], 2)]
    rows = [(*row, "another column") for row in good + bad + odd]
    found = {x.vec_id: x for x in vector_codes(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()}
    codes, books = plain_codes(good)
    assert [(found[i].code, found[i].error) for i, _, _ in good] == codes
    for i, _, label in good:
        assert found[i].label_error == sum(e for (_, _, other), (_, e) in zip(good, codes) if other == label)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {x.codebooks_sha256 for x in found.values()} == {digest}
    assert set(found) == {i for i, _, _ in good + odd} and all(found[i].code is None and found[i].error is None for i, _, _ in odd)
    assert vector_codes(spark.createDataFrame([], VECTORS)).count() == 0


def test_codes_stand_for_vectors_like_the_given_ones(spark):
    centres = np.random.default_rng(6).standard_normal((20, 8))
    rows = [(i, centres[i % 20].tolist(), 0, "") for i in range(200)]
    whole = whole_vectors(spark.createDataFrame(rows, VECTORS))
    books = learn_codebooks(whole, parts=2, entries=32)
    for row in encode(whole, books).collect():
        assert np.abs(decode(row.code, books) - centres[row.vec_id % 20]).max() <= 1 / 1024


DOCUMENTS = "doc_id long, text string, lang string, source string, limits string"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            sum(x in lines[:i] for i, x in enumerate(lines)), len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}))


@pytest.mark.parametrize("text", [
    "", " \n\t ", "one", "a b c a b c", "a a a a a", "x\n\nx\n x\nx", "naïve word   #1 $5\r\na|b <c>\r\na|b <c>\r\n", "a b c d a b c d e a b c"])
def test_counts_of_texts(text):
    assert count_text(text.encode()) == plain_counts(text)


def test_rules_follow_each_source(spark):
    r = random.Random(4)

    def text(length, signs=0.0, words=80):
        return " ".join("".join(r.choices("abcdefghij", k=max(1, round(r.gauss(length, 1))))) + ("#" if r.random() < signs else "") for _ in range(words))

    rows = [(i, text(5), "en", "news") for i in range(300)] + [(1_000 + i, text(12), "de", "law") for i in range(300)]
    rows += [(2_000 + i, text(5, signs=0.9), "en", "forum") for i in range(300)]
    rows += [(3_000, text(12), "en", "news"), (3_001, text(5), "de", "law"), (3_002, text(5, signs=0.9), "en", "news"),
             (3_003, text(12), "de", "rare"), (3_004, text(5), None, None), (3_005, "the same three words " * 40, "en", "news"),
             (3_006, None, "en", "news"), (3_007, "", None, "news"), (3_008, text(5, words=49), "en", "news"), (3_009, text(5, words=90_000), "en", "news")]
    found = {x.doc_id: x for x in judge_texts(spark.createDataFrame([(*row, "another column") for row in rows], DOCUMENTS)).collect()}
    assert all(found[i].kept for i, *_ in rows[:900])
    assert [found[3_000 + i].failed for i in range(5)] == [["word_length"], ["word_length"], ["symbols"], [], []]
    assert [found[3_000 + i].base_failed for i in range(10)] == [False] * 5 + [True] * 4 + [False]
    assert found[3_009].kept and not any(found[i].kept for i in (3_000, 3_001, 3_002, 3_005, 3_006, 3_007, 3_008))
    assert judge_texts(spark.createDataFrame([], DOCUMENTS)).count() == 0


TURNS = "conv_id long, turn long, role string, text string, position int"


def plain_repair(turns):
    """The cheapest repair by a search over (cost, audit): edits and repaired lines."""
    allowed, seen, codes = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}], set(), []
    for _, role, text in turns:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        codes.append((role[:1], not said or (role, text) in seen, int(bool(said) and said[-1] not in ".!?")))
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            return cost, audit, "\n".join(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        made = "assistant" if state == 2 else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", at, allowed[state][made[0]], (*lines, made + ":")))
        if at < len(turns):
            (_, role, text), (initial, must_go, cut_off) = turns[at], codes[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, lines))
            if not must_go:
                heapq.heappush(heap, (cost + 2 + cut_off, audit + "R", at + 1, allowed[state][made[0]], (*lines, f"{made}:{text}")))
                if initial in allowed[state]:
                    heapq.heappush(heap, (cost + cut_off, audit + "K", at + 1, allowed[state][initial], (*lines, f"{role}:{text}")))


@pytest.mark.parametrize("block_turns", [3, 10_000])
def test_repairs_are_the_cheapest(spark, block_turns):
    # Made-up turns, many of them blank, repeated, cut off or under a wrong role.
    r = random.Random(8)
    talks = {c: [(None if r.random() < 0.1 else r.randint(0, 20), r.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]),
                  r.choice(["Yes.", "No!", "Why?", "and then", " ", "", f"Number {i}.", f"Number {i} "])) for i in range(r.randint(1, 12))]
             for c in range(150)}
    talks |= {900: [(0, "user", "x" * 200_000)], 901: [(None, "", "")] * 5}
    rows = [(c, turn, role or None, text or None, 1) for c, turns in talks.items() for turn, role, text in turns]
    table = spark.createDataFrame(rows, TURNS).repartition(6)
    found = {x.conv_id: x for x in repair_report(table, block_turns).collect()}
    assert len(found) == len(talks)
    lines = {}
    for x in repaired_turns(table, block_turns).orderBy("conv_id", "position", "step").collect():
        lines.setdefault(x.conv_id, []).append(f"{x.role}:{x.text}")
    for c, turns in talks.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, text = plain_repair(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        x = found[c]
        assert (x.cost, x.audit, "\n".join(lines.get(c, []))) == (cost, audit, text)
        assert x.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert x.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert x.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
