"""License mentions and notices in texts, found by diagonal voting.

Every run of two (in notices: four) words of a text is hashed and joined with
the places where the known phrases and notices hold the same words. A match at
word ``at`` of the text and word ``place`` of the template votes for the
diagonal ``at - place``: the word at which the template would start. All votes
of a full copy fall on one diagonal. A word added or left out moves the rest of
a notice to a neighbouring diagonal, so diagonals close to each other are merged.
A span counts when it holds enough of its template's word runs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Everything in ASCII that is neither digit nor letter separates words.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words that tell of a license. ``run`` is how many words in a row are matched at once."""

    label: str
    text: str
    run: int = 2


# Names by which texts mention a license; the most common ones first.
COMMON_PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
PHRASES = COMMON_PHRASES + (
    Template("bsd", "bsd license"),
    Template("mpl", "mozilla public license"),
    Template("cc-by", "cc by 4 0"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by", "creative commons attribution"),
)

# Opening sentences of common license notices, which often stand without the license's name.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files, to deal in the Software without restriction", 4),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at", 4),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU", 4),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met", 4),
)


def words(text: Column) -> Column:
    """The words of a text, only A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, GAPS), "")


def _runs(words: Column, size: int) -> Column:
    """Per word: its place and two hashes (96 bits together) of the ``size`` words from there on."""
    def run(word: Column, at: Column) -> Column:
        parts = [F.lit(size), word, *[F.get(words, at + i) for i in range(1, size)]]
        return F.struct(at.alias("at"), F.xxhash64(*parts).alias("digest"), F.hash(*parts).alias("check"))

    return F.transform(words, run)


def _template_places(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row per word run of every template, and one for the mark that each text carries."""
    listed = F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(t.label).alias("label"), F.lit(t.run).alias("run"), F.lit(t.text).alias("text"))
        for i, t in enumerate(templates)
    ])
    known = spark.range(1).select(F.inline(listed)).withColumn("words", words(F.col("text")))
    found = [
        known.where(F.col("run") == size).select("template", "label", (F.size("words") - size + 1).alias("runs"),
                                                 F.size("words").alias("length"), F.explode(_runs(F.col("words"), size)).alias("r"))
        for size in sorted({t.run for t in templates})
    ]
    places = found[0]
    for more in found[1:]:
        places = places.unionByName(more)
    places = places.where("r.at < runs").select("template", "label", "runs", "length", F.col("r.at").alias("place"), "r.digest", "r.check")
    mark = spark.range(1).select(
        F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"), F.lit(1).alias("runs"), F.lit(0).alias("length"),
        F.lit(-1).alias("place"), F.lit(0).cast("bigint").alias("digest"), F.lit(0).alias("check"))
    return places.unionByName(mark)


def find_licenses(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, key: str = "doc_id",
                  text: str = "text", least: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: (``key``, n_words, spans).

    spans lists (template, label, first, share): the template's number, its
    label, the word at which it starts (from 0) and the share of its word runs
    that were found, ``least`` or more. Phrases must be there in full. Null and
    empty texts have no words and no spans. Repeated rows repeat in the result,
    rows without a key included; other columns are not read.

    Only matches and one row per text are shuffled. The templates are a short,
    fixed list, so they are broadcast.
    """
    whole = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), words(F.col(text)).alias("words"))
    mark = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).cast("bigint").alias("digest"), F.lit(0).alias("check")))
    runs = F.concat(mark, *[_runs(F.col("words"), size) for size in sorted({t.run for t in templates})])
    rows = whole.select("key", "version", F.size("words").cast("bigint").alias("n_words"), F.inline(runs))
    places = F.broadcast(_template_places(docs.sparkSession, templates))
    # Repeated rows vote for the same places; their marks tell how many there are.
    votes = rows.join(places, ["digest", "check"]).groupBy(
        "key", "version", "n_words", "template", "label", "runs", "length", (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(F.collect_set("place").alias("places"), F.count(F.lit(1)).alias("rows"))

    by_text = Window.partitionBy("key", "version").orderBy("template", "diagonal")
    slack = F.floor(F.col("length") / 10)
    apart = (F.col("template") != F.lag("template").over(by_text)) | (F.col("diagonal") - F.lag("diagonal").over(by_text) > slack)
    merged = votes.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("starts").over(by_text))
    found = merged.groupBy("key", "version", "n_words", "template", "label", "runs", "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"),
        F.min(F.col("diagonal") + F.array_min("places")).alias("first"), F.max("rows").alias("rows"),
    ).where(F.col("held") >= F.ceil(F.col("runs") * F.lit(least)))
    span = F.struct("template", "label", F.col("first").cast("bigint").alias("first"), (F.col("held") / F.col("runs")).alias("share"))
    per_text = found.groupBy("key", "version", "n_words").agg(
        F.sort_array(F.collect_list(F.when(F.col("template") >= 0, span))).alias("spans"),
        F.max(F.when(F.col("template") < 0, F.col("rows"))).cast("int").alias("copies"),
    )
    return per_text.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(F.col("key").alias(key), "n_words", "spans")
