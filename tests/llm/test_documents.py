"""Document operators on small rows: near-duplicates, mixing, licences, personal data, quality
and encoding.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from medaltriage.llm import backtracking_bpe as bpe
from medaltriage.llm import personal_data as pd_
from medaltriage.llm.licences import NOTICES, find_licences
from medaltriage.llm.mixing import mix_sources, source_targets
from medaltriage.llm.near_duplicates import estimated_jaccard, near_duplicates, registers
from medaltriage.llm.quality import keep_good, learn_quality, quality_scores
from medaltriage.llm.shingles import BLOCK_BYTES, shingle_set, word_hashes

#: Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, component long, size string, kept string"


def documents(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i, "s"), 0, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(r, words):
    return " ".join("".join(r.choice("aeinrst") for _ in range(r.randint(2, 8))) for _ in range(words))


def plain_shingles(text, width):
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_shingle_sets_equal_plain_ones():
    r = random.Random(1)
    for text in [None, "", " \n", "One", "a b c", "É É É É É É", *(prose(r, n) for n in (3, 4, 5, 300)), prose(r, 9) * 40]:
        assert len(shingle_set(text, 4)) == len(plain_shingles(text, 4))
    long = prose(r, 60_000)
    assert len(long) > BLOCK_BYTES and len(shingle_set(long, 4)) == len(plain_shingles(long, 4))
    assert len(word_hashes(b"x" * (3 * BLOCK_BYTES) + b" y")) == 2


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(5)
    texts = [None, "", "  ", "two words", "Two  WORDS", "one"]
    for _ in range(6):
        base = prose(r, r.choice([6, 30, 120])).split()
        for _ in range(7):
            copy = list(base)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = "changed" + str(r.randint(0, 2))
            texts.append(" ".join(copy))
    sets = [plain_shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = {x.doc_id: x for x in near_duplicates(documents(spark, texts), 4).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(x.kept == (x.doc_id == x.component_id) for x in rows.values())


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e F")], "doc_id long, text string")
    found = sorted((x.doc_id or 0, x.component_id or 0, x.kept) for x in near_duplicates(rows).collect())
    assert found == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_repeated_ids_are_judged_by_their_texts(spark):
    base = prose(random.Random(2), 60)
    near, other = base + " more", prose(random.Random(3), 60)
    rows = [(0, base), (1, other), (1, near), (5, near + " words"), (7, other), (7, "quite alone here")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.text): r for r in table.join(near_duplicates(table).withColumnRenamed("doc_id", "id"), F.expr(
        "doc_id = id AND xxhash64(text) = text_id")).collect()}
    assert [found[row].component_id for row in rows] == [0, 1, 0, 0, 1, 7]
    assert [found[row].first for row in rows] == [True, True, False, False, False, True]


def test_registers_estimate_similarity():
    r = np.random.default_rng(3)
    pool = r.integers(0, 1 << 63, 3_000, dtype=np.uint64)
    a, b = pool[:2_000], pool[500:2_500]
    estimate = estimated_jaccard((registers(a) == registers(b)).mean(), np.float64(len(a)), np.float64(len(b)))
    assert abs(estimate - 0.6) < 0.15


def test_mix_reaches_targets_without_too_many_copies(spark):
    r = random.Random(2)
    texts = [None, "", *(prose(r, r.randint(1, 60)) for _ in range(400))]
    sources = {i: r.choice(["a", "a", "a", "b", "c", None]) for i in range(len(texts))}
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts) and sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())
    for source in ("a", "b", "c", None):
        own = [x for x in rows if x.source == source]
        assert abs(sum(x.taken for x in own) - own[0].target) <= 0.01 * own[0].target
    assert all(x.taken in {0, x.size, 2 * x.size, 3 * x.size} for x in rows)
    assert mix_sources(documents(spark, [])).count() == 0 and mix_sources(documents(spark, [None])).first().taken == 0


def test_mix_reaches_targets_past_very_long_documents(spark):
    r = random.Random(6)
    sizes = [(source, n) for source in "abcdefgh" for n in [60_000, *(r.randint(50, 200) for _ in range(500))]]
    docs = spark.createDataFrame([(i, source, n) for i, (source, n) in enumerate(sizes)], "doc_id long, source string, n int")
    rows = mix_sources(docs.selectExpr("doc_id", "source", "repeat('a ', n) AS text"), (1, 2, 3)).collect()
    for source in "abcdefgh":
        own = [x for x in rows if x.source == source]
        assert abs(sum(x.taken for x in own) - own[0].target) <= 0.002 * own[0].target


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 1_000), ("b", 10), ("c", 90)], "source string, source_size long")
    found = {x.source: x.target for x in source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 800.0, "b": 30.0, "c": 270.0})


def test_documents_are_taken_by_their_odds(spark):
    # A part of the words of "a" is wanted, and its large texts have four times the odds of the small ones.
    sizes = [(i, 10 if i % 2 else 40, "a") for i in range(8_000)] + [(9_000 + i, 100, "b") for i in range(1)]
    rows = spark.createDataFrame(sizes, "doc_id long, n int, source string").selectExpr("doc_id", "source", "repeat('a ', n) AS text")
    mixed = mix_sources(rows.unionByName(rows.filter("source = 'a'").selectExpr("doc_id + 20000 AS doc_id", "'c' AS source", "text")), (1, 1, 3)).collect()
    own = [x for x in mixed if x.source == "a"]
    assert abs(sum(x.taken for x in own) - own[0].target) < 10 and own[0].target < own[0].source_size
    rate = {n: sum(x.copies for x in own if x.size == n) / 4_000 for n in (10, 40)}
    assert 3 < rate[40] / (1 - rate[40]) / (rate[10] / (1 - rate[10])) < 5


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "one two three", "ab"[i % 2], float(1 + 9 * (i % 4 == 0))) for i in range(2_000)]
    taken = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, liked double"), (1, 3), preference="liked").collect()
    share = lambda rest: np.mean([x.copies for x in taken if x.source == "a" and x.doc_id % 4 == rest])
    assert share(0) > share(2) + 0.2


def test_licences_in_lines_and_paragraphs(spark):
    texts = ["Prose.\nLicensed under the Apache License, Version 2.0.\nMore prose.", "no licence here, only the word license", None, "",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the\nfollowing conditions are met:",
             "this work is LICENSED under the gnu general public license version 3", "licence " * 5_000]
    found = sorted((x.doc_id, x.licence, round(x.similarity, 2)) for x in find_licences(documents(spark, texts)).collect())
    assert found == [(0, "Apache-2.0", 1.0), (4, "BSD", 1.0), (5, "GPL-3.0", 1.0)]
    assert find_licences(documents(spark, [])).count() == 0


def test_licences_amid_other_words(spark):
    mit = next(text for licence, text in NOTICES if text.startswith("Permission is hereby granted")).split()
    header = "\n".join([" * Copyright (c) 2020 Some Author", " *", *(" * " + " ".join(mit[i: i + 9]) for i in range(0, len(mit), 9)), " *",
                        " * The above notice shall be included in all copies.", " *", " * " + "More words on the file. " * 20])
    texts = ["This project is licensed under the MIT License - see the LICENSE file for details.",
             "The text was found online. Licensed under the Apache License, Version 2.0. It has three parts and an index.", header,
             header.replace(" *\n", " * and\n"), "See also: this work is licensed under the GNU General Public License, version 3, as are its parts and all that comes with it.",
             "Our own version of the public software is released under a licence of its own, subject to conditions."]
    found = sorted((x.doc_id, x.licence, round(x.similarity, 2)) for x in find_licences(documents(spark, texts)).collect())
    assert found == [(0, "MIT", 1.0), (1, "Apache-2.0", 1.0), (2, "MIT", 1.0), (3, "MIT", 1.0), (4, "GPL-3.0", 1.0)]


def test_patterns_equal_plain_expressions():
    r = random.Random(4)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    count = lambda s: len(re.sub("[^0-9]", "", s))
    passes = {"email": lambda s: True, "ip": lambda s: all(int(p) < 256 for p in s.split(".")),
              "card": lambda s: 12 <= count(s) <= 19 and pd_.luhn(re.sub("[ -]", "", s)), "phone": lambda s: 9 <= count(s) <= 15}
    for _ in range(5_000):
        text = "".join(r.choice("11234 0.-+()@@ab_%") for _ in range(r.randint(5, 60)))
        wanted = [(*m.span(), k) for k, p in plain.items() for m in re.finditer(p, text) if passes[k](m[0])]
        assert pd_.pattern_spans(text) == sorted(wanted, key=lambda s: (s[0], pd_.KINDS.index(s[2])))


def test_field_finds_held_out_examples_and_texts_are_redacted(spark):
    field, right, found, wanted = pd_.trained_field(), 0, 0, 0
    for tokens, glued, spans in pd_.made_up_examples(150, seed=77):
        own = set(field.decode(tokens, glued))
        right, found, wanted = right + len(own & set(spans)), found + len(own), wanted + len(spans)
    assert right / found > 0.93 and right / wanted > 0.93
    texts = ["write to ann@mail.example.org or 10.0.0.1", None, "", "plain words only"]
    rows = documents(spark, texts).selectExpr("*", "0L AS n_chars")
    assert [x.text for x in pd_.redact(rows).orderBy("doc_id").collect()] == ["write to [email] or [ip]", None, "", "plain words only"]
    # Made up: a long key with one digit, and an address masked with brackets.
    key = "k" + "abcdefXYZ" * 13 + "7abc"
    for text, masked in ((f"the token is {key} ok", "the token is [secret] ok"), (f"{'x' * 90} token {key}", f"{'x' * 90} token [secret]"),
                         ("mail john [dot] smith [at] example [dot] com today", "mail [email] today")):
        assert pd_.redact(documents(spark, [text]).selectExpr("*", "0L AS n_chars")).first().text == masked
    first = pd_.personal_data_digests(rows).orderBy("doc_id").first()
    assert (first.n_email, first.n_ip, first.spans) == (1, 1, "email:9:29,ip:33:41")


def test_quality_is_learned_without_negatives(spark):
    r = random.Random(6)
    texts = [prose(r, 60) + "." if i % 4 else " | ".join(prose(r, 60).upper().split()) for i in range(800)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 800, 2)], "doc_id long, quality int")
    rows = quality_scores(docs, labels).collect()
    held = [x for x in rows if x.held_out and x.doc_id < 800]
    assert len(rows) == 802 and all(0 <= x.score <= 1 for x in rows)
    assert np.mean([x.predicted == int(x.doc_id % 4 > 0) for x in held]) > 0.95
    kept = keep_good(docs, learn_quality(docs, labels))
    assert kept.columns == docs.columns and 550 < kept.count() < 650
    assert {x.score for x in quality_scores(docs, labels.filter("false")).collect()} == {0.5}


def test_encoder_equals_the_vocabulary_owners_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs, r = tokenizers.Tokenizer.from_file(path), random.Random(8)
    texts = ["", " \n ", "Hello WORLD's <|endoftext|>x", "ΑΣ İstanbul ﬁ 12½", "a" * 300, "</w> a</w>b", "日本語 😀😀!!??"]
    texts += ["".join(r.choice("abcdeinothers .'-9") for _ in range(120)) for _ in range(300)]
    rows = {x.doc_id: x for x in bpe.encode_documents(documents(spark, [None, *texts]), path, decoded=True).collect()}
    assert rows[0].ids == [] and rows[0].decoded == ""
    for i, text in enumerate(texts, 1):
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert rows[i].ids == ids and rows[i].decoded == theirs.decode(ids, skip_special_tokens=False)
