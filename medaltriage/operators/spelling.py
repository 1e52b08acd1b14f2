"""Misspelled search words and the words of the error log that were probably meant.

Two words at most two changes apart become equal once at most two characters are deleted from
each.  So words are joined on what deletions leave of them, and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.blocks import top_k_per
from medaltriage.functions.text import word_tokens

MIN_LENGTH = 3
#: Searched words from this length on may differ by two changes, shorter ones by one.
TWO_CHANGES_FROM = 6


def without_one(word: Column) -> Column:
    """What deleting one character leaves of a word of at least one character."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def remains(word: Column, two: Column) -> Column:
    """The word, what one deletion leaves of it, and where ``two`` is true what two leave."""
    one = without_one(word)
    more = F.when(two, F.flatten(F.transform(one, without_one))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(word), one, more))


def log_words(log: DataFrame) -> DataFrame:
    """(meant, errors): the words of messages and types, with the rows that hold them.  Repeated
    texts are taken apart once."""
    texts = log.groupBy("error_message", "error_type").agg(F.count(F.lit(1)).alias("rows"))
    words = F.explode(F.array_distinct(word_tokens(F.concat_ws(" ", "error_message", "error_type"))))
    return texts.select(words.alias("meant"), "rows").groupBy("meant").agg(F.sum("rows").alias("errors"))


def correct_searches(searches: DataFrame, log: DataFrame) -> DataFrame:
    """(word, searches, suggestion, changes, errors) for every searched word that no error holds.

    Reads ``searches.text``.  A word has three characters or more; the suggestion is the log word
    without digits that the fewest changes lead to (one character inserted, deleted or replaced),
    then the one in more errors, then the first by spelling; NULL if none is near."""
    asked = (searches.select(F.explode(F.array_distinct(word_tokens(F.col("text")))).alias("word")).filter(F.length("word") >= MIN_LENGTH)
             .groupBy("word").agg(F.count(F.lit(1)).alias("searches")))
    known = log_words(log).checkpoint(eager=True)
    # A word may stand inside a longer one, which then also holds the word's first three characters.
    starts = F.array_distinct(F.regexp_extract_all("meant", F.lit("(?=(...))"), F.lit(1)))
    held = (asked.withColumn("start", F.substring("word", 1, MIN_LENGTH)).join(known.select("meant", F.explode(starts).alias("start")), "start")
            .filter(F.contains("meant", "word")).select("word").distinct())
    unknown = asked.join(held, "word", "left_anti").checkpoint(eager=True)
    two = F.length("word") >= TWO_CHANGES_FROM
    near = (unknown.select("word", F.explode(remains(F.col("word"), two)).alias("left"))
            .join(known.filter((F.length("meant") >= MIN_LENGTH) & ~F.col("meant").rlike("[0-9]")).select(
                "meant", "errors", F.explode(remains(F.col("meant"), F.length("meant") >= TWO_CHANGES_FROM - 2)).alias("left")), "left")
            .dropDuplicates(["word", "meant"]).withColumn("changes", F.levenshtein("word", "meant"))
            .filter(F.col("changes") <= F.when(two, 2).otherwise(1)))
    best = top_k_per(near, ["word"], [F.col("changes"), F.desc("errors"), F.col("meant")], 1)
    return unknown.join(best.select("word", F.col("meant").alias("suggestion"), "changes", "errors"), "word", "left").select(
        "word", "searches", "suggestion", "changes", F.coalesce("errors", F.lit(0)).alias("errors"))
