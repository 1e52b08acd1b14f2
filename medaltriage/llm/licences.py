"""Licence notices in texts, by Dice similarity of word bigrams with known notices."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices that authors put beside their work, by SPDX identifier where there is one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: Lines that are blank but for comment signs part paragraphs; sentences end with a sign and a space.
BLANK_LINE, SENTENCE_END = r"\n[ \t\r*#/;%-]*(?=\n)", r"(?<=[.!?])\s+"
#: A word, and a word with the signs behind it.
WORD, TOKEN = r"[\p{L}\p{N}]+", r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"


def bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring words of the text, in lower case and without signs."""
    words = F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def telling_words(templates: list[list[str]], ratio: float) -> list[str]:
    """Words of which every match holds at least one.  A match shares ``ratio`` of a notice's
    bigrams or more, so it cannot miss all of any larger part of them."""
    chosen: set[str] = set()
    for pairs in templates:
        open_pairs = [p.split(" ") for p in pairs if not chosen & set(p.split(" "))]
        while len(pairs) - len(open_pairs) <= (1 - ratio) * len(pairs):
            chosen.add(max((w for pair in open_pairs for w in pair), key=lambda w: (len(w), w)))
            open_pairs = [pair for pair in open_pairs if not chosen & set(pair)]
    return sorted(chosen)


def dice(pairs: Column, known: Column) -> Column:
    return 2 * F.size(F.array_intersect(pairs, known)) / (F.size(pairs) + F.size(known))


def notices_in_windows(told: DataFrame, known: DataFrame, words: list[str], least: float) -> DataFrame:
    """(doc_id, licence, similarity, passage) of notices amid other words.

    Each telling word of a text is laid over the same word of each notice, and as many words as
    the notice has are compared with it.  Of the notices that fit around one word, the most
    similar counts."""
    tokens = F.regexp_extract_all("notice", F.lit(TOKEN), F.lit(0))
    word = lambda token: F.lower(F.regexp_extract(token, WORD, 0))
    laid = (known.select("place", "licence", bigrams(F.col("notice")).alias("known"), F.size(tokens).alias("length"), F.posexplode(tokens).alias("at", "token"))
            .withColumn("word", word(F.col("token"))).filter(F.col("word").isin(words)).drop("token"))
    reach = known.agg(F.max(F.size(tokens))).first()[0] or 0
    margin = F.array_repeat(F.lit(""), reach)
    texts = told.select("doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
                        F.concat(margin, F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0)), margin).alias("padded"))
    spots = F.filter(F.transform("words", lambda w, i: F.struct(F.lower(w).alias("word"), i.alias("i"))), lambda x: x["word"].isin(words))
    around = texts.select("doc_id", F.inline(F.transform(spots, lambda x: F.struct(
        x["word"].alias("word"), F.slice("padded", x["i"] + 1, F.lit(2 * reach)).alias("around"))))).distinct()
    passage = F.array_join(F.slice("around", reach + 1 - F.col("at"), F.col("length")), "")
    return (around.join(F.broadcast(laid), "word").withColumn("passage", F.regexp_replace(passage, r"\s+$", ""))
            .withColumn("similarity", dice(bigrams(F.col("passage")), F.col("known"))).filter(F.col("similarity") >= least)
            .groupBy("doc_id", "around").agg(F.max(F.struct("similarity", (-F.col("place")).alias("place"), "licence", "passage")).alias("best"))
            .select("doc_id", "best.licence", "best.similarity", "best.passage"))


def find_licences(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """Licence notices in whole texts: doc_id, licence, similarity and passage.

    Compares each paragraph (lines up to a blank one), its lines and its sentences with every
    notice of a fitting size, and words around telling ones with the notices that hold them.  Returns the most similar notice where the Dice coefficient reaches
    ``least``; of equal ones the first in ``notices``.  A document has one row for each licence,
    with the passage closest to a notice; one without notices, null or empty has none.  Rows
    without an id count as one document.

    Two sets can only reach ``least`` if the smaller has at least least / (2 - least) times as
    many bigrams as the larger, and if enough bigrams are known at all.  Both tests run before
    any comparison.
    """
    spark, ratio = documents.sparkSession, least / (2 - least)
    known = spark.createDataFrame([(i, licence, text) for i, (licence, text) in enumerate(notices)], "place int, licence string, notice string")
    templates = [(r.place, r.licence, r.pairs) for r in known.select("place", "licence", bigrams(F.col("notice")).alias("pairs")).collect()]
    vocabulary = sorted({pair for _, _, pairs in templates for pair in pairs})
    fewest, most = (f(len(pairs) for _, _, pairs in templates) for f in (min, max))

    words = telling_words([pairs for _, _, pairs in templates], ratio)
    # As an array's element, the text is put in lower case once and not for each word.
    tells = lambda text: F.exists(F.array(F.lower(text)), lambda lowered: reduce(or_, (F.contains(lowered, F.lit(w)) for w in words)))
    told = documents.select("doc_id", "text").filter(tells("text"))
    paragraphs = told.select("doc_id", F.explode(F.split("text", BLANK_LINE)).alias("paragraph")).filter(tells("paragraph"))
    passages = paragraphs.select("doc_id", F.explode(F.array_distinct(F.concat(
        F.array("paragraph"), F.split("paragraph", "\n"), F.split("paragraph", SENTENCE_END)))).alias("passage")).filter(tells("passage"))
    size = F.size("pairs")
    sized = (passages.withColumn("pairs", bigrams(F.col("passage"))).filter((size >= ratio * fewest) & (size <= most / ratio))
             .withColumn("met", F.filter("pairs", lambda pair: pair.isin(vocabulary))).filter(2 * F.size("met") >= least * (size + fewest)))
    scores = [F.when((size >= ratio * len(pairs)) & (size <= len(pairs) / ratio), F.struct(
        (2 * F.size(F.array_intersect("met", F.array(*map(F.lit, pairs)))) / (size + len(pairs))).alias("similarity"),
        F.lit(-place).alias("place"), F.lit(licence).alias("licence"))) for place, licence, pairs in templates]
    whole = sized.withColumn("best", F.array_max(F.array(*scores))).filter(F.col("best.similarity") >= least).select(
        "doc_id", "best.licence", "best.similarity", "passage", F.lit(True).alias("whole"))
    amid = notices_in_windows(told, known, words, least).withColumn("whole", F.lit(False))
    return (whole.unionByName(amid).groupBy("doc_id", "licence").agg(F.max(F.struct("similarity", "whole", "passage")).alias("found"))
            .select("doc_id", "licence", "found.similarity", "found.passage"))
