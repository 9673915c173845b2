"""SimHash near-duplicates found by multi-index hashing.

A text's fingerprint is the bitwise majority over the 64-bit hashes of its word
shingles. Equal fingerprints are collapsed first, so thousands of exact copies
cost one row. The rest are indexed by three segments of the fingerprint. Two
fingerprints that differ in at most r bits must be close in one segment: with
radii r1..r3 that satisfy (r1+1)+(r2+1)+(r3+1) = r+1, they differ there by at
most that segment's radius. Each fingerprint therefore looks up, per segment,
the small Hamming ball around its own value, and the full distance of every
match is verified inside the join.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components

SEGMENTS = ((0, 21), (21, 21), (42, 22))  # (lowest bit, bits)
SEED = 42
CHUNK = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit fingerprint of one text; 0 for null or a text without words.

    Only A-Z are lower-cased, and words are split at ASCII white space
    (``bytes.lower`` and ``bytes.split`` do exactly that on UTF-8).
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, CHUNK):
        hashes = [digest(join(tokens[i : i + words]), SEED) for i in range(start, min(n, start + CHUNK))]
        octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str, words: int, out: str = "fingerprint") -> DataFrame:
    """``docs`` with ``out``: the fingerprint of column ``text`` as a signed bigint.

    Every other column is kept; an existing column named ``out`` is replaced.
    """

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # else idle workers keep the memory of earlier batches
        values = (fingerprint(t.as_py(), words) for t in texts)
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return docs.withColumn(out, of(F.col(text)))


def _radii(distance: int) -> list[int]:
    """Radii per segment with sum(radius + 1) = distance + 1, as even as possible; -1: not searched."""
    total = distance + 1
    return [total // len(SEGMENTS) + (i < total % len(SEGMENTS)) - 1 for i in range(len(SEGMENTS))]


def _flips(bits: int, radius: int) -> list[tuple[int, int]]:
    """Every change of at most ``radius`` of ``bits`` bits, with its highest bit."""
    changes = [c for r in range(radius + 1) for c in combinations(range(bits), r)]
    return [(sum(1 << b for b in c), 1 << c[-1] if c else 0) for c in changes]


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``distance`` bits, each pair once.

    ``prints`` (id, fingerprint) holds each fingerprint once.
    """
    entries, probes, first = [], [], F.when(F.lit(False), F.lit(0))
    differs = F.col("f").bitwiseXOR(F.col("g"))
    for i, ((low, bits), radius) in enumerate(zip(SEGMENTS, _radii(distance), strict=True)):
        if radius < 0:
            continue
        key = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << bits) - 1))
        entries.append(F.struct(F.lit(i).alias("segment"), key.alias("key")))
        # Of two different keys, the one that lacks the highest differing bit looks up the other: half the ball
        # finds every pair once.
        ball = F.array(*[
            F.when(key.bitwiseAND(F.lit(high)) == 0, F.struct(
                F.lit(i).alias("segment"), key.bitwiseXOR(F.lit(flip)).alias("key"), F.lit(flip == 0).alias("same")))
            for flip, high in _flips(bits, radius)
        ])
        probes.append(F.array_compact(ball))
        # A pair that several segments find is reported by the first of them.
        part = F.shiftrightunsigned(differs, low).bitwiseAND(F.lit((1 << bits) - 1))
        first = first.when(F.bit_count(part) <= radius, F.lit(i))
    table = prints.select(F.col("id").alias("a"), F.col("fingerprint").alias("f"), F.inline(F.array(*entries)))
    looked_up = prints.select(F.col("id").alias("b"), F.col("fingerprint").alias("g"), F.inline(F.concat(*probes)))
    verified = (F.bit_count(differs) <= distance) & (first == F.col("t.segment")) & (~F.col("same") | F.expr("a < b"))
    matches = (F.col("t.segment") == F.col("p.segment")) & (F.col("t.key") == F.col("p.key"))
    return table.alias("t").join(looked_up.alias("p"), matches & verified).select("a", "b")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """One row per row of ``docs``: (``key``, fingerprint bigint, component_id).

    component_id is the smallest ``key`` that can be reached over links, a row's
    own included; a row stays as its group's representative where the two are
    equal. Texts that are null or hold no word have fingerprint zero and link
    like any other. Rows without a key take the component of their fingerprint,
    which is null when no row with a key has it. Repeated rows repeat in the
    result; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "text", words).drop("text"))
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    components = connected_components(linked_fingerprints(groups, distance))
    named = groups.join(components, groups["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
