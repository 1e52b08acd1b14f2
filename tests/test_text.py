"""Text helpers agree with Python's own string semantics on random Unicode strings."""

from __future__ import annotations

import random
import re
import sys

from pyspark.sql import functions as F

from medaltriage.functions.text import squeeze_unicode, strip_unicode, word_tokens

WHITESPACE = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]
# Letters, digits of other scripts, marks, punctuation, a zero-width space, emoji.
OTHERS = list("aZ_9é中ßİ²٣-.,!́​\U0001F600")


def random_strings(count: int, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    pool = WHITESPACE + OTHERS * 3
    return ["".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(count)]


def test_strip_and_squeeze_match_python(spark):
    texts = random_strings(600)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", strip_unicode(F.col("t")).alias("s"), squeeze_unicode(F.col("t")).alias("q")).collect()
    for r in rows:
        text = texts[r.i]
        assert r.s == text.strip(), repr(text)
        assert r.q == " ".join(text.split()), repr(text)


def test_word_tokens_match_python_word_runs(spark):
    texts = random_strings(600, seed=5)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in df.select("i", word_tokens(F.col("t")).alias("w")).collect():
        assert r.w == re.findall(r"\w+", texts[r.i].lower()), repr(texts[r.i])


def python_intent(text):
    from medaltriage.functions.rules import DEFAULT_INTENT, INTENT_RULES, SPECIFIC_ERROR_ALL_OF
    if text is None:
        return DEFAULT_INTENT
    low = text.lower()
    for intent, phrases in INTENT_RULES:
        if any(p in low for p in phrases):
            return intent
        if intent == "specific_error" and all(w in low for w in SPECIFIC_ERROR_ALL_OF):
            return intent
    return DEFAULT_INTENT


def python_keywords(text):
    from medaltriage.functions.rules import MAX_KEYWORDS, MIN_KEYWORD_LENGTH, STOP_WORDS
    if text is None:
        return []
    words = [w for w in re.findall(r"\w+", text.lower()) if len(w) >= MIN_KEYWORD_LENGTH and w not in STOP_WORDS]
    return words[:MAX_KEYWORDS]


def python_category(text):
    from medaltriage.functions.rules import CHUNK_CATEGORY_RULES, DEFAULT_CATEGORY
    low = text.lower()
    for category, words in CHUNK_CATEGORY_RULES:
        if any(w in low for w in words):
            return category
    return DEFAULT_CATEGORY


def test_rules_agree_with_a_plain_python_reading(spark):
    from medaltriage.functions.rules import CHUNK_CATEGORY_RULES, INTENT_RULES
    from medaltriage.operators.documents import category
    from medaltriage.operators.questions import intent, question_keywords
    phrases = [p for _, ps in INTENT_RULES for p in ps] + [w for _, ws in CHUNK_CATEGORY_RULES for w in ws]
    noise = ["stable", "debug", "tablespace", "golden", "TODAY", "What", "İS", "the", "a", "   ", "\t", "zzz",
             "customer_id", "ÉRROR", "Fail", "how", "to"]
    rng = random.Random(3)
    texts = [None] + [" ".join(rng.choice(phrases + noise * 2) for _ in range(rng.randint(0, 6)))
                      for _ in range(800)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", intent(F.col("t")).alias("intent"), question_keywords(F.col("t")).alias("kw"),
                     category(F.coalesce(F.col("t"), F.lit(""))).alias("cat")).collect()
    for r in rows:
        text = texts[r.i]
        assert r.intent == python_intent(text), repr(text)
        assert r.kw == python_keywords(text), repr(text)
        assert r.cat == python_category(text or ""), repr(text)
