"""Licence notices in documents, found by a trained paragraph classifier."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Lines over which one sentence of a notice may be wrapped.
MOST_LINES = 8

#: Usual wordings of short licence notices, by SPDX-like family name.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
        "This software is distributed under the Apache 2.0 license.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Distributed under the GPL, version 2 or later.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
}


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _template_words(text: str) -> set[str]:
    return set("".join(c if c.isalnum() else " " for c in text.lower()).split())


VOCABULARY = sorted(set().union(*(_template_words(text) for texts in TEMPLATES.values() for text in texts)))


def _telling(words: Column) -> Column:
    """The words that any template has, in order."""
    return F.filter(words, lambda word: word.isin(VOCABULARY))


def _overlap(words: Column) -> Column:
    """Largest share of any template's words that a paragraph has."""
    shares = []
    for texts in TEMPLATES.values():
        for text in texts:
            template = sorted(_template_words(text))
            shares.append(F.size(F.array_intersect(words, F.array(*map(F.lit, template)))) / len(template))
    return F.greatest(*shares)


def _paragraphs(docs: DataFrame, least_overlap: float) -> DataFrame:
    """Lines of each text, and runs of adjacent non-blank lines that have enough of a template's words.

    ``block`` tells which of them stand together between blank lines, ``words`` are the telling ones,
    ``filled`` is true if there are any words, ``likely`` if enough of a template's. ``other`` lines
    have less than half of any template, also together with the lines beside them.
    """
    # Cut before each blank line, which then leads the next block.
    blocks = F.split("text", r"\n(?=[^\S\n]*(?:\n|\z))")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.posexplode_outer(blocks).alias("place", "block"))
    rows = rows.select("doc_id", F.struct("row", "place").alias("block"), F.transform(F.split("block", r"\n"), _words).alias("lines"))
    rows = rows.select("doc_id", "block", F.transform("lines", lambda line: F.size(line) > 0).alias("filled"), F.transform("lines", _telling).alias("lines"))
    # No part of a block has more of a template than the whole.
    rows = rows.withColumn("all", F.array_distinct(F.flatten("lines"))).withColumn("most", _overlap("all"))

    def line(words: Column, i: Column) -> Column:
        # A line is judged with its neighbours, or parts of wrapped notices would be taken for other text.
        near = F.flatten(F.slice("lines", F.greatest(i, F.lit(1)), F.lit(3)))
        other = F.when(F.col("most") < 0.5, True).otherwise(_overlap(near) < 0.5)
        filled = F.get("filled", i)
        return F.struct(words.alias("words"), F.lit(False).alias("joined"), filled.alias("filled"), (filled & other).alias("other"))

    def runs(first: Column) -> Column:
        lengths = F.sequence(F.lit(2), F.least(F.lit(MOST_LINES), F.size("full") - first + 1))
        return F.transform(lengths, lambda n: F.struct(F.flatten(F.slice("full", first, n)).alias("words"), F.lit(True).alias("joined"), F.lit(True).alias("filled"), F.lit(False).alias("other")))

    possible = F.col("most") >= least_overlap
    joined = F.when(possible & (F.size("full") > 1), F.flatten(F.transform(F.sequence(F.lit(1), F.size("full") - 1), runs)))
    none = F.array().cast("array<struct<words:array<string>,joined:boolean,filled:boolean,other:boolean>>")
    rows = rows.withColumn("full", F.filter("lines", lambda words, i: F.get("filled", i)))
    rows = rows.select("doc_id", "block", possible.alias("possible"), F.explode_outer(F.concat(F.transform("lines", line), F.coalesce(joined, none))).alias("part"))
    likely = F.coalesce(F.when(F.col("possible"), _overlap("part.words") >= least_overlap), F.lit(False))
    rows = rows.select("doc_id", "block", F.coalesce("part.words", F.array().cast("array<string>")).alias("words"), "part.joined", "part.filled", "part.other", likely.alias("likely"))
    return rows.where(~F.coalesce("joined", F.lit(False)) | F.col("likely"))


def find_licenses(docs: DataFrame, false_alarms: float = 1e-3, least_overlap: float = 0.6) -> DataFrame:
    """Licence families named in each document.

    Paragraphs are lines, and runs of up to ``MOST_LINES`` adjacent lines over which a notice may be
    wrapped. They are classified by multinomial logistic regression on the hashed words that any
    template has, and pairs of these. It learns the families from :data:`TEMPLATES`, each also with single words left out, and
    the class ``unknown`` from all lines of ``docs`` that share less than half of any template, also together
    with the lines beside them. The same lines calibrate it: a family counts from
    the score that a share of ``false_alarms`` of them exceeds. A found paragraph must also have
    ``least_overlap`` of the words of a template.

    Returns one row per ``doc_id``: ``n_paragraphs`` (lines), ``n_notices``, ``families`` (sorted) and
    ``best_score``. Wrapped notices of one family between two blank lines count as one. Rows that share an id, or have none, are reported together. Null and empty
    texts have no paragraphs. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *TEMPLATES]
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 13, binary=True)

    def features(rows: DataFrame) -> DataFrame:
        return hashed.transform(pairs.transform(rows).withColumn("terms", F.concat("words", "pairs"))).drop("words", "pairs", "terms")

    # Texts are cut into words once; learning, calibrating and judging read the features, which stay on disk while the session lasts.
    paragraphs = features(_paragraphs(docs, least_overlap)).persist(StorageLevel.DISK_ONLY)
    others = paragraphs.where("other")

    notices = F.array(*[F.struct(F.lit(float(families.index(family))).alias("label"), F.lit(text).alias("text")) for family, texts in TEMPLATES.items() for text in texts])
    known = spark.range(1).select(F.inline(notices)).select("label", _words(F.col("text")).alias("words"))
    shorter = known.select("label", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("gap"), "words")
    shorter = shorter.select("label", F.concat(F.slice("words", F.lit(1), F.col("gap") - 1), F.slice("words", F.col("gap") + 1, F.size("words"))).alias("words"))
    # Templates keep their share of the weight however much other text there is.
    weight = max(20.0, others.count() / 500)
    known = features(known.union(shorter).coalesce(1)).select("label", "features", F.lit(weight).alias("weight"))
    learned = known.union(others.select(F.lit(0.0), "features", F.lit(1.0)))
    model = LogisticRegression(family="multinomial", maxIter=40, regParam=0.001, weightCol="weight").fit(learned)

    def scored(rows: DataFrame) -> DataFrame:
        chances = vector_to_array("probability")
        return model.transform(rows).withColumn("score", 1 - chances[0]).withColumn("family", F.element_at(F.array(*map(F.lit, families)), F.array_position(F.slice(chances, 2, len(TEMPLATES)), F.array_max(F.slice(chances, 2, len(TEMPLATES)))).cast("int") + 1))

    limit = scored(others).agg(F.percentile_approx("score", 1 - false_alarms, 100_000)).first()[0]
    limit = max(limit or 0.0, 0.5)
    found = scored(paragraphs).withColumn("notice", F.col("likely") & (F.col("score") > limit))
    # Runs overlap each other and their lines, so the notices of a block are counted together.
    blocks = found.groupBy("doc_id", F.when(F.col("notice"), F.col("block")).alias("block"), F.when(F.col("notice"), F.col("family")).alias("family")).agg(
        F.count_if(~F.col("joined")).alias("lines"),
        F.max(F.when(F.col("filled"), F.col("score"))).alias("best_score"),
    )
    return blocks.groupBy("doc_id").agg(
        F.sum("lines").alias("n_paragraphs"),
        F.coalesce(F.sum(F.when(F.col("family").isNotNull(), F.greatest("lines", F.lit(1)))), F.lit(0)).alias("n_notices"),
        F.array_sort(F.collect_set("family")).alias("families"),
        F.max("best_score").alias("best_score"),
    )
