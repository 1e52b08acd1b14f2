"""Search by meaning: help articles about a question's subject, though in other words.

Readers and writers call the same things by different names.  Which of a writer's words stand
for a reader's word is learned from the articles that readers opened after asking: an article
word that comes with a question word more often than chance would have it is one of its
meanings.  Articles are then found by the meanings of a question's words, so an article that
nobody opened yet is found like any other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.blocks import Arrays, cross_blocks, packed_blocks, top_k_per
from medaltriage.functions.text import squeeze_unicode, word_tokens

#: Article words in more than this share of the articles tell nothing about a subject.
COMMON_SHARE = 0.2
#: Meanings kept for each question word; times that a word and a meaning must have met.
MEANINGS, LEAST_MEETINGS = 5, 2
#: Searches and articles that are scored in one go.
SEARCH_ROWS, ARTICLE_ROWS = 5_000, 50_000


def _words(text: Column) -> Column:
    return F.explode(F.array_distinct(word_tokens(text)))


def telling_words(articles: DataFrame) -> DataFrame:
    """(article_id, meaning, weight): the words of each article that few others have; the fewer,
    the greater the weight."""
    words = articles.select("article_id", _words(F.concat_ws(" ", "title", "text")).alias("meaning"))
    total = articles.select(F.count(F.lit(1))).scalar()
    known = (words.groupBy("meaning").agg(F.count(F.lit(1)).alias("articles")).withColumn("total", total)
             .filter((F.col("articles") <= COMMON_SHARE * F.col("total")) | (F.col("articles") == 1))
             .select("meaning", F.log((F.col("total") + 1) / F.col("articles")).alias("weight")))
    return words.join(known, "meaning").select("article_id", "meaning", "weight")


def learn_meanings(opened: DataFrame, words: DataFrame) -> DataFrame:
    """(word, meaning, strength) from questions and the articles opened after them (text,
    article_id), and the articles' telling words.

    The strength is the share of a word's openings that led to its meaning, beyond the share
    that openings in general lead there.  Meetings are counted per word and article first, so a
    popular article costs one row per word."""
    met = opened.select("article_id", _words(F.col("text")).alias("word")).groupBy("word", "article_id").agg(F.count(F.lit(1)).alias("n"))
    openings = opened.groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))
    total = openings.select(F.sum("n")).scalar()
    usual = openings.join(words, "article_id").groupBy("meaning").agg((F.sum("n")).alias("usual"))
    asked = met.groupBy("word").agg(F.sum("n").alias("asked"))
    pairs = met.join(words, "article_id").groupBy("word", "meaning").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_MEETINGS)
    strength = F.col("n") / F.col("asked") - F.col("usual") / total
    found = pairs.join(asked, "word").join(usual, "meaning").withColumn("strength", strength).filter("strength > 0")
    return top_k_per(found, ["word"], [F.desc("strength"), F.col("meaning")], MEANINGS).select("word", "meaning", "strength")


def _pack_searches(rows: pd.DataFrame) -> Arrays:
    return (rows["asked_id"].to_numpy(np.int64), rows["codes"].str.len().to_numpy(np.int64),
            np.concatenate(rows["codes"].to_list()).astype(np.int64), np.concatenate(rows["weights"].to_list()).astype(np.float64))


def _pack_articles(rows: pd.DataFrame) -> Arrays:
    return (rows["article_id"].to_numpy(np.int64), rows["codes"].str.len().to_numpy(np.int64),
            np.concatenate(rows["codes"].to_list()).astype(np.int64))


def best_articles(k: int) -> Callable[[Arrays, Arrays], pd.DataFrame]:
    """A block function: the ``k`` articles of the block with the greatest sum of weights over the
    meanings that a search and an article share, ties by smaller id."""
    def score_blocks(searches: Arrays, articles: Arrays) -> pd.DataFrame:
        asked, sizes, codes, weights = searches
        ids, lengths, held = articles
        order = np.argsort(held, kind="stable")
        holders = np.repeat(np.arange(len(ids)), lengths)[order]
        first, last = np.searchsorted(held[order], codes, "left"), np.searchsorted(held[order], codes, "right")
        ends = np.cumsum(sizes)
        found = []
        for i, (start, end) in enumerate(zip(ends - sizes, ends)):
            places = np.concatenate([holders[a:b] for a, b in zip(first[start:end], last[start:end])])
            scores = np.round(np.bincount(places, np.repeat(weights[start:end], (last - first)[start:end]), len(ids)), 9)
            some = np.flatnonzero(scores)
            if len(some) > k:
                some = some[scores[some] >= np.partition(scores[some], -k)[-k]]
            best = some[np.lexsort((ids[some], -scores[some]))[:k]]
            found.append((np.full(len(best), asked[i]), ids[best], scores[best]))
        return pd.DataFrame(dict(zip(("asked_id", "article_id", "score"), map(np.concatenate, zip(*found)))))
    return score_blocks


def matching_articles(asked: DataFrame, meanings: DataFrame, words: DataFrame, k: int) -> DataFrame:
    """(asked_id, article_id, score): for each search of ``asked`` (asked_id, asked) the ``k``
    articles that hold most of its meanings, and possibly some that hold fewer.

    Common meanings link nearly every search with nearly every article.  These pairs are scored
    block by block and never become rows."""
    codes = words.select("meaning", "weight").distinct().withColumn("code", F.monotonically_increasing_id()).checkpoint(eager=True)
    weighed = (asked.select("asked_id", _words(F.col("asked")).alias("word")).join(meanings, "word").join(codes, "meaning")
               .groupBy("asked_id", "code").agg(F.sum(F.col("strength") * F.col("weight")).alias("weight"))
               .groupBy("asked_id").agg(F.sort_array(F.collect_list(F.struct("code", "weight"))).alias("_m"))
               .select("asked_id", F.col("_m.code").alias("codes"), F.col("_m.weight").alias("weights")))
    held = words.join(codes.select("meaning", "code"), "meaning").groupBy("article_id").agg(F.collect_list("code").alias("codes"))
    return cross_blocks(packed_blocks(weighed.checkpoint(eager=True), "asked_id", _pack_searches, SEARCH_ROWS, "probes"),
                        packed_blocks(held.checkpoint(eager=True), "article_id", _pack_articles, ARTICLE_ROWS, "entries"),
                        best_articles(k), "asked_id long, article_id long, score double")


def search_by_meaning(texts: DataFrame, k: int = 10) -> DataFrame:
    """(search_id, rank, article_id, score): the ``k`` best articles for every question after
    which nothing was opened.

    Reads text_id, kind ('article' or 'question'), title, text and opened_article.  A question's
    words also stand for themselves.  Questions that differ only in case and white space are
    searched once; those without a letter or digit find nothing.  Where fewer than ``k`` articles
    share a subject, the articles opened most often follow with a score of 0."""
    articles = texts.filter("kind = 'article'").select(F.col("text_id").alias("article_id"), "title", "text")
    questions = texts.filter("kind = 'question'")
    words = telling_words(articles).checkpoint(eager=True)
    opened = questions.select("text", F.col("opened_article").alias("article_id")).join(articles.select("article_id"), "article_id", "left_semi")
    itself = words.select(F.col("meaning").alias("word"), "meaning", F.lit(1.0).alias("strength")).distinct()
    meanings = (learn_meanings(opened, words).unionByName(itself).groupBy("word", "meaning").agg(F.max("strength").alias("strength")))

    asked = F.lower(squeeze_unicode(F.col("text")))
    searches = questions.filter(F.col("opened_article").isNull() & F.col("text").rlike(r"[\p{L}\p{N}]")).select(
        F.col("text_id").alias("search_id"), asked.alias("asked"))
    each = searches.select("asked").distinct().withColumn("asked_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    found = matching_articles(each, meanings, words, k)
    popular = (articles.select("article_id").join(opened.groupBy("article_id").count(), "article_id", "left")
               .orderBy(F.desc_nulls_last("count"), "article_id").limit(k).agg(F.collect_list("article_id").alias("ids")))
    rest = each.withColumn("ids", popular.scalar()).select("asked_id", F.explode("ids").alias("article_id"), F.lit(0.0).alias("score"))
    best = found.unionByName(rest).groupBy("asked_id", "article_id").agg(F.max("score").alias("score"))
    ranked = top_k_per(best, ["asked_id"], [F.desc("score"), F.col("article_id")], k)
    return searches.join(each, "asked").join(ranked, "asked_id").select("search_id", F.col("rank").cast("int"), "article_id", "score")
