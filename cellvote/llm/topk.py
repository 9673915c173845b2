"""Exact top-k search by inner product, with a uniform threshold in three phases.

The coordinates are cut into slices; a slice's part of the inner product is a
score list of its own. First, one block of rows per query names its best entries per
list, and their full scores give the query a safe cutoff: k rows reach it.
A row that stays below cutoff/slices in every list cannot reach the cutoff, so
in the second phase blocks collect only entries above that in some list. The
third phase resolves the full scores of those and ranks them. Queries and rows
meet in blocks of bounded size, scored for a few queries at a time; only cutoffs
and at most k entries per query and block are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import block, blocks_of, finite, matrix, with_dimension

SLICES = 2
ROWS = 16_384  # candidate rows per block
QUERIES = 1_024  # queries per block
AT_ONCE = 64  # queries scored at once: 8 MB per matrix of scores

_ENTRIES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Partial scores per slice; exact, because sums of products stay below 2**53 or integers are used."""
    limit = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    kind = np.float64 if limit < 2**53 else np.int64
    cuts = np.array_split(np.arange(rows.shape[1]), SLICES)
    return [queries[:, c].astype(kind) @ rows[:, c].astype(kind).T for c in cuts]


def _entries(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table([pa.array(x.astype(np.int64)) for x in (query, row, score)], schema=_ENTRIES)


def _local_best(query_ids: np.ndarray, ids: np.ndarray, totals: np.ndarray, open_: np.ndarray, k: int) -> pa.Table:
    """Per query the k best of the marked entries of a block, ties to the smaller id."""
    q, r = np.nonzero(open_)
    s = totals[q, r]
    order = np.lexsort((ids[r], -s, q))
    q, r, s = q[order], r[order], s[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    keep = rank < k
    return _entries(query_ids[q[keep]], ids[r[keep]], s[keep])


def top_k(rows: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, ``key``, score): for each row of ``queries`` its k highest inner products among ``rows``.

    ``vector`` holds integers. A query's own row (equal ``key``) is no candidate;
    ties go to the smaller key; with fewer than k candidates, all are returned.
    Vectors that are null or hold null take no part, and only vectors of equal
    length are compared. Empty tables give an empty result.
    """
    table = materialize(with_dimension(rows.select(F.col(key).alias("id"), F.col(vector).alias("v")), "v").where("id is not null"))
    asked = materialize(with_dimension(queries.select(F.col(key).alias("id"), F.col(vector).alias("v")), "v").where("id is not null"))
    row_blocks, query_blocks = blocks_of(table.count(), ROWS), blocks_of(asked.count(), QUERIES)
    left = asked.withColumn("q", block(F.col("id"), query_blocks, "query")).withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    right = table.withColumn("r", block(F.col("id"), row_blocks)).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    pair = ("q", "r", "dim")
    schema = "query_id bigint, vec_id bigint, score bigint"

    def entries(a: pa.Table, b: pa.Table, choose) -> pa.Table:
        """The k best per query of those entries of a block that ``choose`` marks, given partial scores and cutoffs."""
        if not (len(a) and len(b)):
            return _ENTRIES.empty_table()
        ids, vectors, found = np.asarray(b["id"]), matrix(b["v"], np.int64), []
        for start in range(0, len(a), AT_ONCE):
            part = a.slice(start, AT_ONCE)
            query_ids, lists = np.asarray(part["id"]), _scores(matrix(part["v"], np.int64), vectors)
            other = query_ids[:, None] != ids[None, :]
            found.append(_local_best(query_ids, ids, sum(lists), choose(part, lists, other) & other, k))
        return pa.concat_tables(found)

    def leading(part: pa.Table, lists: list[np.ndarray], other: np.ndarray) -> np.ndarray:
        named = np.zeros(other.shape, dtype=bool)
        for scores in lists:
            best = np.argpartition(np.where(other, -scores, np.inf), min(k, other.shape[1]) - 1, axis=1)[:, :k]
            np.put_along_axis(named, best, True, axis=1)
        return named

    def sufficient(part: pa.Table, lists: list[np.ndarray], other: np.ndarray) -> np.ndarray:
        cutoff = np.asarray(part["cutoff"].fill_null(np.iinfo(np.int64).min).combine_chunks(), dtype=np.float64)[:, None]
        reach = np.zeros(other.shape, dtype=bool)
        for scores in lists:
            reach |= scores >= cutoff / SLICES
        return reach & (sum(lists) >= cutoff)

    def gather(a: pa.Table, b: pa.Table) -> pa.Table:
        return entries(a, b, leading)

    def collect(a: pa.Table, b: pa.Table) -> pa.Table:
        return entries(a, b, sufficient)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = F.pmod(F.col("q"), F.lit(row_blocks)) == F.col("r")  # any k rows give a safe cutoff, so one block is enough
    seen = left.where(first).groupBy(*pair).cogroup(right.where(first).groupBy(*pair)).applyInArrow(gather, schema)
    cutoffs = seen.withColumn("n", F.row_number().over(best)).where(F.col("n") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    known = asked.join(cutoffs, "id", "left").withColumn("q", block(F.col("id"), query_blocks, "query"))
    known = known.withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    found = known.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(collect, schema)
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("vec_id").alias(key), "score")


__all__ = ["finite", "top_k"]
