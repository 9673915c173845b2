"""Numeric profile of a text, shared by the document classifiers."""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linear import Softmax, fit_softmax

SAMPLE_ROWS = 20_000  # labelled documents that a classifier is fitted on, at most
LEXICON_WORDS = 200
LEXICON_SUPPORT = 5
SIZE = 10

_CLASS = np.full(256, 3, dtype=np.int8)  # other symbols
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789")):
    _CLASS[list(_bytes)] = _kind
_CLASS[128:] = 0  # letters outside ASCII, mostly
_CLASS[list(b".,;:'\"?()-")] = 4
_CLASS[list(b" \t\n\r\x0b\x0c")] = 5


def profile(text: str | None, lexicon: frozenset[bytes] = frozenset()) -> list[float]:
    """Shares of character classes, word shape, repetition and telling words; linear in the text's length."""
    data = (text or "").encode("utf-8", "replace")
    words = data.lower().split()
    n, w = max(1, len(data)), max(1, len(words))
    share = np.bincount(_CLASS, weights=np.bincount(np.frombuffer(data, np.uint8), minlength=256), minlength=6) / n
    distinct = set(words)
    telling = len(lexicon & distinct)
    return [
        share[1], share[2], share[3] ** 0.5, share[4], n / w / 10, sum(map(eq, words, words[1:])) / w,
        len(distinct) / w, np.log1p(w), min(telling, 4), float(telling > 0),
    ]


def probabilities(docs: DataFrame, model: Softmax, lexicon: frozenset[bytes], text: str, out: str) -> DataFrame:
    """``docs`` with ``out``: array of class probabilities and, last, the number of words. Null counts as empty."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # else idle workers keep the memory of earlier batches
        rows = np.array([profile(t.as_py(), lexicon) for t in texts]).reshape(len(texts), SIZE)
        table = np.column_stack([model.probabilities(rows), np.round(np.expm1(rows[:, 7]))])
        table[:, -1] *= [t.is_valid and len(t.as_py().split(None, 1)) > 0 for t in texts]
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * table.shape[1], table.ravel())

    return docs.withColumn(out, of(F.col(text)))


def fit_labelled(
    docs: DataFrame, labelled: DataFrame, classes: tuple[str, ...], telling: str | None = None,
    key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS,
) -> tuple[Softmax, frozenset[bytes]]:
    """A classifier of ``classes`` from ``labelled`` (``key``, label), and the lexicon it uses.

    It is fitted on at most ``sample_rows`` labelled documents, chosen by a hash
    of the key; labels outside ``classes`` and null ones are left out. The
    lexicon holds the words that mark class ``telling`` most clearly in the
    sample, at most LEXICON_WORDS of them. The sample's keys are broadcast:
    their number is bounded by ``sample_rows``.
    """
    chosen = (
        labelled.select(F.col(key).alias("_key"), F.col("label").alias("_label"))
        .where(F.col("_label").isin(*classes)).dropDuplicates(["_key"]).orderBy(F.xxhash64("_key"), "_key").limit(sample_rows)
    )
    sample = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")
    lexicon: frozenset[bytes] = frozenset()
    if telling is not None:
        marked = F.col("_label") == telling
        words = sample.select(marked.alias("m"), F.explode(F.array_distinct(F.split(F.lower("_text"), r"[\s]+"))).alias("word"))
        size = sample.agg(F.sum(marked.cast("int")).alias("m"), F.count(F.lit(1)).alias("n")).first()
        rate, rest = max(size["m"] or 0, 1), max(size["n"] - (size["m"] or 0), 1)
        seen = words.where("word <> ''").groupBy("word").agg(F.sum(F.col("m").cast("int")).alias("m"), F.count(F.lit(1)).alias("n"))
        odds = F.log((F.col("m") + 0.5) / rate) - F.log((F.col("n") - F.col("m") + 0.5) / rest)
        top = seen.where((F.col("m") >= LEXICON_SUPPORT) & (odds > 2)).orderBy(odds.desc(), "word").limit(LEXICON_WORDS)
        lexicon = frozenset(r["word"].encode() for r in top.collect())

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([profile(t.as_py(), lexicon) for t in texts], pa.list_(pa.float64()))

    rows = sample.select("_label", features(F.col("_text")).alias("x")).collect()
    x = np.array([r["x"] for r in rows]).reshape(len(rows), SIZE)
    y = np.array([[r["_label"] == c for c in classes] for r in rows], dtype=float).reshape(len(rows), len(classes))
    return fit_softmax(x, y), lexicon
