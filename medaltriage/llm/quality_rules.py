"""Quality rules whose thresholds follow each language and source.

A fixed cutoff for, say, word length is wrong for some language.  Here each measure's spread is
sketched per language and source, and a text fails where it lies far outside.  A sketch counts
texts per bucket of equal relative width, so sketches merge by adding counts: groups too small
to judge by themselves take the merged sketch of their language, or of all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medaltriage.llm.staging import stage

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
#: Measures: numerator, denominator, and the least spread assumed, so that a group of nearly
#: equal texts doesn't fail small differences.
MEASURES = {"word_length": ("word_chars", "n_words", 0.25), "symbols": ("n_symbols", "n_words", 0.05),
            "repeated_lines": ("n_dup_lines", "n_lines", 0.1), "repeated_words": ("n_repeat_words", "n_words", 0.1)}
#: Measures for which too little is as bad as too much.
TWO_SIDED = ["word_length"]
#: A text may lie this many quartile distances from its group's median.
SPREADS = 5
#: Texts that a group needs for thresholds of its own.
GROUP_TEXTS = 200
#: Relative width of a sketch's buckets; smaller values than the first count as zero.
BUCKET_WIDTH, FIRST_BUCKET = 1.02, 0.001


def count_text(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one text in UTF-8.  Words end at ASCII white space."""
    words = text.split()
    windows = list(zip(words, words[1:], words[2:]))
    found, repeated, end = Counter(windows), 0, 0
    if len(found) < len(windows):
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    spaces = len(text) - sum(map(len, words))
    return (len(words), len(text.decode(errors="replace")) - spaces, sum(text.count(s) for s in SYMBOLS),
            len(lines), len(lines) - len(set(lines)), repeated)


def text_counts(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the ``COUNTS`` of each whole text; null texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [count_text(text.as_py() or b"") for text in batch.column("text")]
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "lang", "source")), *columns],
                                             ["doc_id", "lang", "source", *COUNTS])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                            F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def measured() -> Column:
    """An array of (name, value) for the ``MEASURES`` of a text."""
    return F.array(*(F.struct(F.lit(name).alias("name"), (F.col(part) / F.col(whole)).alias("value"))
                     for name, (part, whole, _) in MEASURES.items()))


def sketches(texts: DataFrame) -> DataFrame:
    """Texts per language, source, measure and bucket (0: zero)."""
    value = F.col("measure.value")
    bucket = F.when(value >= FIRST_BUCKET, F.ceil(F.log(value / FIRST_BUCKET) / F.log(F.lit(BUCKET_WIDTH))) + 1).otherwise(0)
    return (texts.select("lang", "source", F.explode(measured()).alias("measure"))
            .groupBy("lang", "source", F.col("measure.name").alias("name"), bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("texts")))


def quartiles(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, the measure's name, and the merged sketch's number of texts and quartiles as ``of``."""
    group = Window.partitionBy(*keys, "name")
    merged = sketch.groupBy(*keys, "name", "bucket").agg(F.sum("texts").alias("texts"))
    up_to = F.sum("texts").over(group.orderBy("bucket")) / F.sum("texts").over(group)
    value = F.when(F.col("bucket") == 0, 0.0).otherwise(
        FIRST_BUCKET * F.pow(F.lit(BUCKET_WIDTH), F.col("bucket") - 1) * 2 / (1 + BUCKET_WIDTH))
    found = [F.min(F.when(F.col("up_to") >= i / 4, F.col("value"))).alias(f"q{i}") for i in (1, 2, 3)]
    return (merged.withColumns({"up_to": up_to, "value": value}).groupBy(*keys, "name")
            .agg(F.sum("texts").alias("texts"), *found).select(*keys, "name", F.struct("texts", "q1", "q2", "q3").alias("of")))


def thresholds(texts: DataFrame) -> DataFrame:
    """lang, source and ``limits``: a map of each measure's name to the least and most that pass."""
    sketch = stage(sketches(texts), "sketches")
    own = quartiles(sketch, ["lang", "source"])
    language = quartiles(sketch, ["lang"]).select(F.col("lang").alias("_lang"), F.col("name").alias("_name"), F.col("of").alias("of_language"))
    every = quartiles(sketch, []).select("name", F.col("of").alias("of_all"))
    used = F.when(F.col("of.texts") >= GROUP_TEXTS, F.col("of")).when(
        F.col("of_language.texts") >= GROUP_TEXTS, F.col("of_language")).otherwise(F.col("of_all"))
    spread = F.create_map(*(F.lit(x) for name, (_, _, spread) in MEASURES.items() for x in (name, spread)))[F.col("name")]
    reach = SPREADS * F.greatest(F.col("used.q3") - F.col("used.q1"), spread)
    least = F.when(F.col("name").isin(TWO_SIDED), F.col("used.q2") - reach).otherwise(0.0)
    return (own.join(language, (F.col("name") == F.col("_name")) & F.col("lang").eqNullSafe(F.col("_lang"))).join(every, "name")
            .withColumn("used", used).groupBy("lang", "source")
            .agg(F.map_from_entries(F.collect_list(F.struct("name", F.struct(least.alias("least"), (F.col("used.q2") + reach).alias("most"))))).alias("limits")))


def judge_texts(documents: DataFrame) -> DataFrame:
    """Which documents (doc_id, text, lang, source) pass the rules.

    Returns per row: doc_id, the ``COUNTS``, base_failed (under 50 words, or more than half of
    them in repeated three-word windows), failed (the measures outside their thresholds) and
    kept.  Only texts that pass the base rules shape the thresholds.  Null, empty and blank texts
    have no words and fail.  A null language or source is a group of its own.  Repeated rows and
    ids are judged each by their own text."""
    counted = stage(text_counts(documents), "text-counts").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    limits = thresholds(counted.filter("NOT base_failed")).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    outside = F.filter(measured(), lambda m: ~m.value.between(F.col("limits")[m["name"]].least, F.col("limits")[m["name"]].most))
    failed = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.transform(outside, lambda m: m["name"]))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (counted.join(limits, same, "left").withColumn("failed", failed)
            .select("doc_id", *COUNTS, "base_failed", "failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept")))
