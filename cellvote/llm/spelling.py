"""Spelling variants of words, grouped by permuterm rotations.

Each word gets a terminator, and all rotations of that are sorted. Two words
that differ in one replaced character have rotations that are equal but for
their last character, the replaced one. Where one word has a character more, its
rotation that ends in it starts with a whole rotation of the other word. So the
words around a word are those whose rotations share a prefix that skips one
character: one range of the sorted rotations, with at most two rows for each
character of the alphabet. Long prefixes are compared by their SHA-256, so that a
very long word costs its rotations little room.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

END = "$"  # the terminator; no word holds it


def count_words(docs: DataFrame, pattern: str, key: str = "doc_id", text: str = "text", drop_every: int | None = None) -> DataFrame:
    """(word, n) for every match of ``pattern`` in the whole texts, with only A-Z lower-cased.

    With ``drop_every``, words lose one character where the CRC-32 of ``key:word``
    is a multiple of it: repeatable typing errors, to measure how well variants
    are found. A null key counts as empty there. Null texts have no words.
    """
    lowered = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    found = docs.select(F.col(key).cast("string").alias("key"), F.explode(F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0))).alias("word"))
    word = F.col("word")
    if drop_every:
        found = found.withColumn("crc", F.crc32(F.concat(F.coalesce("key", F.lit("")), F.lit(":"), word)))
        at = (F.col("crc") % F.length(word)).cast("int")
        word = F.when(F.col("crc") % drop_every == 0, F.concat(word.substr(F.lit(1), at), word.substr(at + 2, F.length(word)))).otherwise(word)
    return found.groupBy(word.alias("word")).agg(F.count(F.lit(1)).alias("n"))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for every word of ``words`` (word, n) that has a word near it.

    Near are words that differ in exactly one inserted, deleted or replaced
    character. form is the near word with the largest n, the first in character
    order if several have it. ``words`` holds each word once.
    """
    size = F.length("word")
    # A rotation splits the word at ``i``. Full: all of it. Cut: without its last character, word[i - 1].
    rotation = F.concat(F.expr("substr(word, i + 1)"), F.lit(END), F.expr("left(word, i)"))
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("i")).withColumn("rotation", rotation)
    # In a row of equal characters, leaving out any gives the same shorter word: only the first one counts for that.
    first = F.expr("i = 1 or substr(word, i, 1) <> substr(word, i - 1, 1)")
    full = F.struct(F.col("rotation").alias("prefix"), F.lit(False).alias("cut"), F.lit(True).alias("joins"))
    cut = F.struct(F.expr("left(rotation, length(word))").alias("prefix"), F.lit(True).alias("cut"), first.alias("joins"))
    entries = turned.select("word", "n", F.inline(F.array_compact(F.array(full, F.when(F.col("i") > 0, cut)))))

    entries = entries.withColumn("prefix", F.when(F.length("prefix") > 64, F.sha2("prefix", 256)).otherwise(F.col("prefix")))
    member = F.struct((-F.col("n")).alias("order"), "word", "cut", "joins")
    ranges = entries.groupBy("prefix").agg(F.sort_array(F.collect_list(member)).alias("range")).where("size(range) > 1")

    def near(m):
        """The members of the range that are near ``m``: of two cut ones a character was replaced, else one was added."""
        return F.filter("range", lambda o: (o["word"] != m["word"]) & F.when(o["cut"] & m["cut"], F.lit(True)).otherwise(
            (o["cut"] != m["cut"]) & o["joins"] & m["joins"]))

    scanned = ranges.select(F.explode(F.transform("range", lambda m: F.struct(
        m["word"].alias("word"), F.size(near(m)).alias("n_near"), F.get(near(m), F.lit(0)).alias("best")))).alias("m")).where("m.n_near > 0")
    best = F.min(F.struct("m.best.order", "m.best.word"))
    return scanned.groupBy("m.word").agg(F.sum("m.n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.order")).alias("form_n"))


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``words`` (word, n) with form, root, n_near and form_n.

    form is the most frequent word near a word if it is at least ``ratio`` times
    as frequent, else null; root is reached by following forms to the last. Words
    with equal counts never become each other's form. An empty table gives an
    empty result; null words are left out, and repeated words count together.
    """
    words = materialize(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    found = words.join(neighbours(words), "word", "left")
    chosen = F.col("form_n") >= ratio * F.col("n")
    found = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("form")).alias("form"),
                                     F.when(chosen, F.col("form_n")).alias("form_n")))
    # Each step follows twice as many forms as the last. Counts grow tenfold with each form, so few steps are needed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
