"""Finding many keywords in a table of texts, as SQL's ``LIKE '%keyword%'`` does.

A substring condition is no join key, so keywords are first looked up in the vocabulary of the
texts, which is far smaller than they are.  Texts are then joined on their words, and ``LIKE``
confirms the pairs found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medaltriage.functions.blocks import top_k_per
from medaltriage.functions.joins import spread_join
from medaltriage.session import run_folder

WORD = r"[\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _longest_word(keyword: Column) -> Column:
    """The longest word in a keyword; '' if it has none."""
    longest = F.array_max(F.transform(_words(keyword), lambda w: F.struct(F.length(w), w.alias("word"))))
    return F.coalesce(longest["word"], F.lit(""))


def _short_parts(word: Column) -> Column:
    """All parts of a word with one to three characters; '' for the empty word."""
    parts = [F.regexp_extract_all(word, F.lit(f"(?=({'.' * size}))"), F.lit(1)) for size in (1, 2, 3)]
    return F.when(word == "", F.array(F.lit(""))).otherwise(F.array_distinct(F.concat(*parts)))


def _contains(text: Column, keyword: Column) -> Column:
    pattern = F.concat(F.lit("%"), F.replace(keyword, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    hit = F.when(keyword.rlike("[_%]"), F.call_function("like", text, pattern)).otherwise(F.contains(text, keyword))
    return F.coalesce(hit, F.lit(False))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written and read again, so that Spark knows their size when it plans a join."""
    folder = run_folder(rows.sparkSession, "keywords")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def keyword_matches(keywords: DataFrame, rows: DataFrame, columns: list[str], ignore_case: bool = False,
                    order: list[Column] | None = None, k: int | None = None) -> DataFrame:
    """``rows`` with a column ``kw``: one row for each distinct keyword of ``keywords.kw`` that
    any of ``columns`` contains.  In a keyword ``_`` stands for any character and ``%`` for any
    run.  NULL keywords and NULL texts match nothing.  With ``order``, only the first ``k`` of
    the rows with equal texts are searched: the others can't be among a keyword's first ``k``.

    Only words and hashes of the texts go through the join with the keywords.  The texts of the
    hits are fetched afterwards, so what is shuffled grows with the texts, not with their square."""
    def folded(column: str) -> Column:
        return F.lower(F.col(column)) if ignore_case else F.col(column)

    identity = [F.xxhash64(*columns).alias("_one"), F.xxhash64(F.lit(1), *columns).alias("_two")]
    # Every text also holds the empty word, for keywords made of wildcards or signs.
    words = F.array_distinct(F.concat(F.array(F.lit("")), *[F.coalesce(_words(folded(c)), F.array().cast("array<string>")) for c in columns]))
    # Repeated texts are taken apart once, by as many tasks as a shuffle has.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = rows.select(*columns, *identity).repartition(parts, "_one", "_two").dropDuplicates(["_one", "_two"])
    told = texts.select("_one", "_two", words.alias("words")).checkpoint(eager=True).select("_one", "_two", F.explode("words").alias("word"))
    vocabulary = told.select("word").distinct().withColumn("_start", F.explode(_short_parts(F.col("word"))))
    wanted = _stored(keywords.filter(F.col("kw").isNotNull()).select("kw").distinct()
                     .withColumn("longest", _longest_word(folded("kw"))).withColumn("_start", F.substring("longest", 1, 3)))
    lookup = _stored(wanted.join(vocabulary, "_start").filter(F.contains("word", "longest")).select("kw", "word").distinct())
    # Shuffled and sorted once, by text: that serves both the removal of repeats and the join with
    # the rows, and needs no hash table of all hits beside the join.
    hits = spread_join(told, lookup, "word").select("_one", "_two", "kw").repartition("_one", "_two")
    likely = top_k_per(hits, ["_one", "_two", "kw"], [F.col("kw")], 1, "_copy").drop("_copy")
    searched = rows.select("*", *identity)
    if order is not None:
        searched = top_k_per(searched, ["_one", "_two"], order, k, "_place").drop("_place")
    hit = F.lit(False)
    for column in columns:
        hit = hit | _contains(folded(column), folded("kw"))
    return searched.join(likely, ["_one", "_two"]).filter(hit).select("kw", *rows.columns)


def keyword_top_rows(keywords: DataFrame, rows: DataFrame, columns: list[str], order: list[Column], k: int) -> DataFrame:
    """(kw, columns of ``rows``): the first ``k`` rows by ``order`` for each distinct keyword that
    :func:`keyword_matches` finds, and for a NULL keyword the first ``k`` rows of all."""
    best = top_k_per(keyword_matches(keywords, rows, columns, order=order, k=k), ["kw"], order, k, "_place").drop("_place")
    return best.unionByName(rows.orderBy(*order).limit(k).withColumn("kw", F.lit(None).cast("string")))
