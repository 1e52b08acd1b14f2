"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Its documents are taken whole as many times as
all of them fit; the rest of the target is a sample of fixed size: documents are ranked by
random odds divided by their inclusion odds, and are taken in this order wherever they still fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medaltriage.functions.ranking import numbered
from medaltriage.llm.staging import stage

#: Slices of the ranking whose words are summed before the slice at its cut is ranked row by row.
SLICES = 65_536


def word_count(text: str) -> Column:
    """Runs of characters other than space, tab, line feed and the like; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, null last, weigh ``weights``, repeating, and share the sum of
    all sizes.  A target above ``most_copies`` times its source's size stops there, and the
    excess is shared again by weight until no target is above."""
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("position") % len(weights) + 1).cast("int"))
    weighed = stage(numbered(sizes, [F.asc_nulls_last("source")]).select("source", "source_size", weight.alias("weight"))
                    .withColumn("most", F.col("source_size") * float(most_copies)), "sources")
    level, before = 0.0, None
    while level != before:
        full = F.col("weight") * level > F.col("most")
        row = weighed.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("most"))).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        before, level = level, ((row.all or 0) - (row.full or 0)) / row.open if row.open else level
    return weighed.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3,
                preference: str | None = None, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Reads doc_id, text, source and, if named, a positive ``preference`` column.  A document's
    inclusion odds grow with its size, as in sampling proportional to size, and with its preference.  Returns doc_id, size (words), source, source_size, target
    (see :func:`source_targets`), copies (at most ``most_copies``) and taken (words taken,
    copies counted).  Null and empty texts have size 0 and no copies.  Rows repeating both id
    and size are taken alike.  Reruns give the same mix.

    A document larger than what is still missing is passed over, and those ranked after it are
    tried.  Once nothing fits, the smallest document left may replace taken ones, ranked last
    first, if that brings the source nearer to its target.
    """
    liked = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(1.0)), F.lit(1e-6)) if preference else F.lit(1.0)
    sized = stage(documents.select(F.col("doc_id").cast("long"), "source", word_count("text").alias("size"), liked.alias("liked"))
                  .groupBy("doc_id", "source", "size", "liked").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("words", F.col("size") * F.col("rows")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies)
    texts = sized.filter("size > 0").groupBy(F.col("source").alias("_source")).agg(F.sum("rows").alias("texts"))
    targets = targets.join(texts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    share = F.col("target") / F.col("source_size")
    targets = stage(targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(share + 1e-12)).otherwise(0))
                    .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    relative = F.greatest(F.lit(1e-3), F.col("size") * F.coalesce("texts", F.lit(1)) / F.greatest("source_size", F.lit(1)))
    ranked = stage(sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
                   .withColumn("part", F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), F.col("rest") / F.greatest("source_size", F.lit(1)))))
                   .withColumn("odds", chance / (1 - chance) / (F.col("part") / (1 - F.col("part")) * F.col("liked") * relative))
                   .withColumn("place", F.col("odds") / (1 + F.col("odds"))).drop("liked", "part", "odds", "texts"), "ranking")
    chosen, missing = take_fitting(ranked, targets.select("source", F.col("rest").alias("missing")))
    settled = exchange_last(stage(chosen.withColumnRenamed("fits", "extra"), "mix"), missing)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra").cast("long")).otherwise(0).cast("long")
    return settled.withColumn("copies", copies).withColumn("_row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id", "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_fitting(ranked: DataFrame, room: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Goes through each source's documents by place and takes those that fit what is missing.

    Reads source, place, doc_id, size and words, and (source, missing).  Returns the documents
    with ``fits``, and (source, missing) after it.

    The ranking is never gathered: words are summed in slices of it, and only the slice where
    they exceed what is missing is ranked row by row.  The document found there is passed over,
    and the next round goes on behind it with the documents that fit the rest, until none does.
    """
    spot = F.struct("place", "doc_id", "size")
    placed = ranked.filter("words > 0").select("source", "words", spot.alias("spot"), (F.col("place") * SLICES).cast("int").alias("slice"))
    state = room.select(F.col("source").alias("of"), "missing", F.lit(None).cast(placed.schema["spot"].dataType).alias("until"))
    rounds = [stage(state.withColumn("after", F.col("until")).withColumn("room", F.lit(0.0)), "round")]
    state = rounds[0].select("of", "missing", F.col("until").alias("after"))
    while not state.isEmpty():
        open_ = placed.join(state, F.col("source").eqNullSafe(F.col("of"))).filter("words <= missing AND (after IS NULL OR spot > after)")
        through = F.sum("words").over(Window.partitionBy("of").orderBy("slice"))
        sums = (open_.groupBy("of", "slice").agg(F.sum("words").alias("words"), F.first("missing").alias("room"), F.first("after").alias("after"))
                .withColumn("through", through).groupBy("of").agg(
                    F.first("room").alias("room"), F.first("after").alias("after"), F.max("through").alias("all"),
                    F.min(F.when(F.col("through") > F.col("room"), F.struct("slice", (F.col("through") - F.col("words")).alias("before")))).alias("cut")))
        cuts = sums.filter("cut IS NOT NULL").select(F.col("of").alias("cut_of"), "cut.*").withColumnRenamed("slice", "cut_slice")
        passed = (open_.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("slice") == F.col("cut_slice")))
                  .withColumn("sum", F.col("before") + F.sum("words").over(Window.partitionBy("of").orderBy("spot")))
                  .filter("sum > missing").groupBy(F.col("of").alias("passed_of"))
                  .agg(F.min(F.struct("spot", (F.col("sum") - F.col("words")).alias("taken"))).alias("passed")))
        rounds.append(stage(sums.join(passed, F.col("of").eqNullSafe(F.col("passed_of")), "left").select(
            "of", (F.col("room") - F.coalesce("passed.taken", "all")).alias("missing"), F.col("passed.spot").alias("until"), "after", "room"), "round"))
        state = rounds[-1].filter("until IS NOT NULL").select("of", "missing", F.col("until").alias("after"))
    steps = stage(reduce(DataFrame.unionByName, rounds).groupBy("of").agg(
        F.min("missing").alias("missing"), F.collect_list(F.struct("after", "until", "room")).alias("steps")), "steps")
    fits = F.exists("steps", lambda s: (F.col("words") <= s["room"]) & (s["after"].isNull() | (spot > s["after"])) & (s["until"].isNull() | (spot < s["until"])))
    return (ranked.join(steps.select("of", "steps"), F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("fits", F.coalesce((F.col("words") > 0) & fits, F.lit(False))).drop("of", "steps"), steps.select(F.col("of").alias("source"), "missing"))


def exchange_last(settled: DataFrame, missing: DataFrame) -> DataFrame:
    """Also takes, in each source that still lacks words, the smallest document left, and gives
    back taken ones that fit the excess, if that brings the source nearer to its target."""
    turned = settled.withColumn("place", 1 - F.col("place"))
    last = F.struct(F.col("size") * F.col("rows"), "place", "doc_id", "size")
    lacking = missing.filter("missing >= 1").select(F.col("source").alias("of"), F.col("missing").alias("lack"))
    added = stage(turned.filter("NOT extra AND words > 0").join(lacking, F.col("source").eqNullSafe(F.col("of")))
                  .groupBy("of").agg(F.min(last).alias("added"), F.first("lack").alias("lack"), F.min(F.col("words") - F.col("lack")).alias("excess")), "added")
    back, excess = take_fitting(turned.withColumn("words", F.when(F.col("extra"), F.col("words")).otherwise(0)),
                                added.select(F.col("of").alias("source"), F.col("excess").alias("missing")))
    better = (added.join(excess, F.col("of").eqNullSafe(F.col("source"))).filter("missing < lack").select("of", "added"))
    return (back.join(better, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("extra", F.when(F.col("added").isNull(), F.col("extra")).otherwise((F.col("extra") & ~F.col("fits")) | (last == F.col("added")))))


def word_shares(documents: DataFrame) -> DataFrame:
    """The mix with the default weights, without the number of copies."""
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")
