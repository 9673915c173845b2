"""Near-duplicate vectors: spherical k-means cells, blocked cosines inside cells.

Centres are fitted on a bounded sample; every vector is then assigned to its
nearest centre's cell and visits every other cell whose border is within half the
distance of a link. Of two linked vectors in different cells, at least one is that
near to the border between them, so they always meet. Each pair is compared in one
cell only. Cells larger than a block are compared block by block. A block returns,
per vector, how many others it links to and one link towards its group, never the
pairs themselves. Equal vectors are collapsed beforehand and counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .vectors import block, blocks_of, matrix, with_dimension

CELL_ROWS = 1_000  # vectors per cell, on average
MAX_CELLS = 4_096  # bounds the table of centres that every task holds
SAMPLE_PER_CELL = 20  # vectors per cell that the centres are fitted on
BLOCK_ROWS = 2_048
AT_ONCE = 512  # vectors compared with all centres at once: at most 16 MB per matrix
ROUNDING = 1e-7  # allowance for rounding when a vector's distance from a cell's border is compared

_OUT = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("towards", pa.int64())])


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Unit centres of a spherical k-means over unit vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:cells]]
    for _ in range(rounds):
        nearest = np.concatenate([np.argmax(sample[i : i + AT_ONCE] @ centres.T, axis=1) for i in range(0, len(sample), AT_ONCE)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def cells_near(unit: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """How many cells each unit vector belongs to, and these cells, one vector after the other, each one's own cell first.

    For linked x and y with nearest centres a and b, (xa - xb) + (yb - ya) = (x - y)(a - b) is at most |x - y| |a - b|.
    Neither term is negative, so one is at most half of that: x visits b's cell, or y visits a's.
    """
    cosine = unit @ centres.T
    order = np.argsort(-cosine, axis=1, kind="stable")
    apart = np.sqrt(np.maximum(0, 2 - 2 * (centres[order[:, 0]] @ centres.T)))
    reach = np.sqrt(max(0, 2 - 2 * threshold)) / 2 * apart + ROUNDING
    near = np.take_along_axis(cosine >= cosine.max(axis=1, keepdims=True) - reach, order, axis=1)
    return near.sum(axis=1), order[near]


def _links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after spreading minima over links a-b (positions) until nothing changes."""
    label = np.arange(max(a.max(), b.max()) + 1)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == label).all():
            return label
        label = new


def compare_block(rows: pa.Table, threshold: float) -> pa.Table:
    """Links of one block pair.

    ``rows``: id, copies, v, home (cell), visits (cells), cell, i and j (blocks), side: 0 for rows of block i at home
    here, 1 for rows of block j at home here, 2 for visitors.
    """
    side, ids = np.asarray(rows["side"]), np.asarray(rows["id"])
    copies, home = np.asarray(rows["copies"]), np.asarray(rows["home"])
    unit = matrix(rows["v"])
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    cell, same_block = rows["cell"][0].as_py(), rows["i"][0].as_py() == rows["j"][0].as_py()
    here, there = np.nonzero(side == 0)[0], np.nonzero(side > 0)[0]
    if not (len(here) and len(there)):
        return _OUT.empty_table()
    x, y = np.nonzero(unit[here] @ unit[there].T >= threshold)
    a, b = here[x], there[y]
    visitor = side[b] == 2
    # Block i meets itself once; a pair that visits each other's cells counts in the smaller one.
    keep = visitor | (ids[a] < ids[b] if same_block else np.ones(len(a), dtype=bool))
    visits = rows["visits"].combine_chunks()
    lengths = np.diff(np.asarray(visits.offsets))
    pairs = np.repeat(np.arange(len(ids)), lengths) * (MAX_CELLS + 1) + np.asarray(visits.flatten())
    mutual = visitor & np.isin(a * (MAX_CELLS + 1) + home[b], pairs)
    keep &= ~(mutual & (home[b] < cell))
    a, b = a[keep], b[keep]
    if not len(a):
        return _OUT.empty_table()
    # A row can stand on both sides: positions become distinct ids.
    distinct, at = np.unique(ids, return_inverse=True)
    counts = np.bincount(at[a], weights=copies[b], minlength=len(distinct)) + np.bincount(at[b], weights=copies[a], minlength=len(distinct))
    label = _links(at[a], at[b])
    linked = np.nonzero(counts)[0]
    return pa.table([pa.array(distinct[linked]), pa.array(counts[linked].astype(np.int64)), pa.array(distinct[label[linked]])], schema=_OUT)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: (``key``, n_links, component_id, kept).

    n_links counts the other rows linked directly, that is with a cosine of at
    least ``threshold`` in double precision; component_id is the smallest key
    reachable over links, the row's own included; kept marks that row. Null,
    empty, zero and non-finite vectors link with nothing. Vectors of different
    length are never linked. Keys should be unique: where different vectors share
    a key, their links are counted together.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = with_dimension(rows, "v").where("id is not null and exists(v, x -> x <> 0)")
    groups = materialize(usable.groupBy("v", "dim").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    edges, counts = [], []
    for dim in [r["dim"] for r in groups.select("dim").distinct().orderBy("dim").collect()]:
        found = materialize(_compare(groups.where(F.col("dim") == dim), threshold))
        edges.append(found.select(F.col("id").alias("a"), F.col("towards").alias("b")))
        counts.append(found.select("id", "links"))
    keys = rows.select(F.col("id").alias(key))
    if not edges:
        return keys.select(key, F.lit(0).cast("bigint").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    for more in (edges, counts):
        while len(more) > 1:
            more[:2] = [more[0].unionByName(more[1])]
    components = connected_components(edges[0])
    linked = counts[0].groupBy("id").agg(F.sum("links").alias("links"))
    named = groups.join(linked, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = rows.join(named, "v", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _compare(groups: DataFrame, threshold: float) -> DataFrame:
    """(id, links, towards) of distinct vectors of one length; ids may repeat."""
    cells = min(MAX_CELLS, blocks_of(groups.count(), CELL_ROWS))
    sample = groups.orderBy(F.xxhash64("id"), "id").limit(cells * SAMPLE_PER_CELL).select("v").toArrow()
    points = matrix(sample["v"])
    centres = fit_centres(points / np.linalg.norm(points, axis=1, keepdims=True), cells)

    @F.arrow_udf("array<int>")
    def near_cells(v: pa.Array) -> pa.Array:
        x = matrix(v)
        if not len(x):
            return pa.array([], pa.list_(pa.int32()))
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        parts = [cells_near(x[i : i + AT_ONCE], centres, threshold) for i in range(0, len(x), AT_ONCE)]
        ends = np.cumsum(np.concatenate([[0], *[sizes for sizes, _ in parts]]))
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate([flat for _, flat in parts]).astype(np.int32))

    placed = materialize(groups.select("id", "copies", "v", near_cells(F.col("v")).alias("near")).select(
        "id", "copies", "v", F.col("near")[0].alias("home"), F.expr("slice(near, 2, size(near))").alias("visits")))
    sizes = placed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    stays = placed.withColumn("cell", F.col("home")).withColumn("own", F.lit(True))
    comes = placed.withColumn("cell", F.explode("visits")).withColumn("own", F.lit(False))
    rows = stays.unionByName(comes).join(F.broadcast(sizes), "cell")  # at most MAX_CELLS rows
    rows = rows.withColumn("b", block(F.col("id"), F.col("blocks")))
    # Home rows of block b stand on the left of pairs (b, j), b <= j or all j for visitors, and on the right of (i, b).
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = F.transform(every, lambda j: F.struct(F.col("b").alias("i"), j.alias("j"), F.lit(0).alias("side")))
    right = F.transform(F.when(F.col("own"), F.sequence(F.lit(0), F.col("b"))).otherwise(every), lambda i: F.struct(
        i.alias("i"), F.col("b").alias("j"), F.when(F.col("own"), 1).otherwise(2).alias("side")))
    roles = F.when(F.col("own"), F.concat(left, right)).otherwise(right)
    tasks = rows.select("id", "copies", "v", "home", "visits", "cell", F.inline(roles))
    return tasks.groupBy("cell", "i", "j").applyInArrow(lambda t: compare_block(t, threshold), "id bigint, links bigint, towards bigint")
