"""Exact k-nearest-neighbour join, vote and class probabilities.

Comparing every test row with every training row is quadratic, so rows are cut
into cells of neighbouring positions in feature space, and most cells are never
compared:

* a search tree, fitted on a bounded sample of training rows, gives each row its
  cell; a group uses as many levels of it as its size asks for;
* every test row first searches its own cell. Its k-th distance there is as far
  as the true neighbours can be;
* it then visits only the cells whose bounding box begins within that distance,
  and a window keeps the k best of all.

Grades are whole numbers, so many rows have equal features, the more the larger the
table. Equal test rows are searched once and share the answer, and of equal training
rows only the first k by id can be neighbours. So the search grows with the number of
different rows.

Each of the two searches is blocked: a cell's test rows and training rows are
hashed into blocks of about ``block_rows`` rows, and one
``cogroup(...).applyInPandas`` call compares one pair of blocks with NumPy. So no
task holds more than two blocks, however many rows are equal. Ties: squared
distances are compared to a relative 1e-12, so values equal up to floating-point
noise count as equal, and then the lower training id wins. Training rows may
carry a weight (bootstrap draws): a row of weight w counts as w neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import seeded_hash
from ..session import materialize
from ..spec import MALIGNANT

# Significant bits kept when comparing squared distances: a relative 1e-12.
TIE_BITS = 40
DEFAULT_BLOCK_ROWS = 2048


def _block_counts(df: DataFrame, group: Sequence[str], block_rows: int, name: str) -> DataFrame:
    """Per group: the number of blocks of about ``block_rows`` rows its side is hashed into."""
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(*group, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int").alias(name))


def _tie_key(d2: np.ndarray) -> np.ndarray:
    """Squared distances without floating-point noise, on any scale of the features."""
    fraction, exponent = np.frexp(d2)
    return np.ldexp(np.round(np.ldexp(fraction, TIE_BITS)), exponent - TIE_BITS)


def _squared_distances(a: np.ndarray, b: np.ndarray, inv: np.ndarray | None, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Exact squared distances of row pairs, added up feature by feature."""
    out = np.zeros(len(rows))
    for j in range(a.shape[1]):
        diff = a[rows, j] - b[cols, j]
        if inv is not None:
            diff *= inv[rows, j]
        out += diff * diff
    return out


PAIRS = 1 << 17  # distances computed at once: they stay in the processor's cache


def _nearest(a: np.ndarray, b: np.ndarray, inv: np.ndarray | None, take: int, banned: Callable[[slice], np.ndarray] | None,
             reach: np.ndarray | None = None):
    """(row of a, row of b, squared distance, tie key) of each row's ``take`` nearest, lower rows of b first on ties.

    A matrix product gives all distances up to a small error. Only pairs that
    can be among the nearest despite it are computed exactly and sorted. ``banned``
    gives the pairs that don't count for some rows of a; rows of b farther than a
    row's squared distance ``reach`` may be left out.
    """
    centre = b.mean(axis=0)
    x, y = a - centre, b - centre
    squares, turned = (y * y).T, np.ascontiguousarray(-2 * y.T)
    total, found, step = squares.sum(axis=0), [], max(1, PAIRS // len(b))
    for start in range(0, len(a), step):
        part = slice(start, start + step)
        scale = np.ones_like(x[part]) if inv is None else inv[part] ** 2
        near, far = (scale * x[part] ** 2).sum(axis=1), total[None, :] if inv is None else scale @ squares
        rough = (scale * x[part]) @ turned
        rough += far
        rough += near[:, None]
        if banned is not None:
            rough[banned(part)] = np.inf
        limit = np.full(len(near), np.inf) if reach is None else reach[part].copy()
        wide = np.flatnonzero(np.isinf(limit))
        if take < len(b) and len(wide):
            limit[wide] = np.partition(rough[wide], take - 1, axis=1)[:, take - 1]
        error = 1e-12 * (near + np.max(far, axis=1))
        rows, cols = np.nonzero(rough <= np.minimum(limit * (1 + 1e-11) + 2 * error, np.finfo(float).max)[:, None])
        found.append((rows + start, cols))
    rows, cols = (np.concatenate(side) for side in zip(*found, strict=True))
    d2 = _squared_distances(a, b, inv, rows, cols)
    key = _tie_key(d2)
    order = np.lexsort((cols, key, rows))
    rows, cols, d2, key = rows[order], cols[order], d2[order], key[order]
    starts = np.r_[0, np.flatnonzero(np.diff(rows)) + 1] if len(rows) else np.zeros(0, dtype=np.int64)
    rank = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    keep = rank < take
    return rows[keep], cols[keep], d2[keep], key[keep]


KERNEL_LISTS = ["neighbor_id", "neighbor_label", "weight", "d2", "dkey"]
# Optional columns that keep some training rows from some test rows; see ``knn_join``.
TRAIN_LIMITS, TEST_LIMITS = ["since", "held_out"], ["until", "held_out"]


def _object_column(parts: list[np.ndarray]) -> np.ndarray:
    """A 1-D object array holding one array per row (pandas would stack equal-length arrays into 2-D)."""
    col = np.empty(len(parts), dtype=object)
    for i, part in enumerate(parts):
        col[i] = part
    return col


def _kernel(k: int, exclude_self: bool, has_inv: bool, timed: bool, parted: bool, group: Sequence[str]):
    """Block-pair task: each test row's local k best as parallel lists, one output row per test row.

    Emitting lists keeps the output at most one row per test row whatever k
    is, so an Arrow batch never holds more rows than the block.
    """

    def run(key, test: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        cols = [*group, "test_id", *KERNEL_LISTS]
        empty = pd.DataFrame({c: pd.Series([], dtype=object) for c in cols})
        if test.empty or train.empty:
            return empty
        train = train.sort_values("train_id", kind="stable")
        a = np.stack(test["features"].to_numpy()).astype(np.float64)
        b = np.stack(train["features"].to_numpy()).astype(np.float64)
        inv = np.stack(test["inv_range"].to_numpy()).astype(np.float64) if has_inv else None
        tid = test["test_id"].to_numpy()
        rid = train["train_id"].to_numpy()
        rules = [(tid, rid, np.equal)] if exclude_self else []
        rules += [(test["until"].to_numpy(), train["since"].to_numpy(), np.less_equal)] if timed else []
        rules += [(test["held_out"].to_numpy(), train["held_out"].to_numpy(), np.equal)] if parted else []

        def banned(rows: slice) -> np.ndarray:
            return np.logical_or.reduce([unfit(left[rows, None], right[None, :]) for left, right, unfit in rules])

        reach = test["_reach"].fillna(np.inf).to_numpy(dtype=np.float64) * (1 + 1e-9) if "_reach" in test.columns else None
        rows, picks, d2, dkey = _nearest(a, b, inv, min(k, b.shape[0]), banned if rules else None, reach)
        if len(rows) == 0:
            return empty
        cuts = np.flatnonzero(np.diff(rows)) + 1
        owners = rows[np.r_[0, cuts]]
        values = {
            "neighbor_id": rid[picks],
            "neighbor_label": train["label"].to_numpy()[picks],
            "weight": train["weight"].to_numpy()[picks],
            "d2": d2,
            "dkey": dkey,
        }
        out = {g: np.repeat(test[g].to_numpy()[:1], len(owners)) for g in group}
        out["test_id"] = tid[owners]
        for name, flat in values.items():
            out[name] = _object_column(np.split(flat, cuts))
        return pd.DataFrame(out, columns=cols)

    return run


def _columns(df: DataFrame, group: Sequence[str], needed: Sequence[str], optional: Sequence[str]) -> list[str]:
    return [*group, *needed, *[c for c in optional if c in df.columns]]


def _blocked_search(train: DataFrame, test: DataFrame, k: int, group: list[str], exclude_self: bool, block_rows: int) -> DataFrame:
    """Each test row's k best of every training block of its group: group..., test_id and the kernel's values."""
    has_inv, timed, parted = (c in test.columns for c in ("inv_range", "until", "held_out"))
    train_columns = _columns(train, group, ["train_id", "label", "features", "weight"], TRAIN_LIMITS)
    test_columns = _columns(test, group, ["test_id", "features"], ["inv_range", *TEST_LIMITS, "_reach"])
    # Block counts per group are aggregates with one row per group; groups missing
    # a side drop out here, as they have no pairs. They are few and go to every
    # task, or Spark might send the rows instead, as it takes arrays for small values.
    sizes = F.broadcast(_block_counts(test, group, block_rows, "_ntb").join(_block_counts(train, group, block_rows, "_nrb"), group))
    # Fresh aliases give each side its own attributes, so both may come from one DataFrame.
    types = {**{g: test.schema[g].dataType for g in group}, "label": T.IntegerType(), "weight": T.LongType()}
    tr = train.select(*[(F.col(c).cast(types[c]) if c in types else F.col(c)).alias(c) for c in train_columns]).join(sizes, group).select(
        *train_columns,
        F.pmod(F.xxhash64("train_id"), F.col("_nrb")).cast("int").alias("_rb"),
        F.explode(F.sequence(F.lit(0), F.col("_ntb") - 1)).alias("_tb"),
    )
    te = test.select(*[F.col(c).alias(c) for c in test_columns]).join(sizes, group).select(
        *test_columns,
        F.pmod(F.xxhash64("test_id"), F.col("_ntb")).cast("int").alias("_tb"),
        F.explode(F.sequence(F.lit(0), F.col("_nrb") - 1)).alias("_rb"),
    )
    schema_fields = [test.schema[g] for g in group] + [
        T.StructField("test_id", test.schema["test_id"].dataType),
        T.StructField("neighbor_id", T.ArrayType(train.schema["train_id"].dataType)),
        T.StructField("neighbor_label", T.ArrayType(T.IntegerType())),
        T.StructField("weight", T.ArrayType(T.LongType())),
        T.StructField("d2", T.ArrayType(T.DoubleType())),
        T.StructField("dkey", T.ArrayType(T.DoubleType())),
    ]
    # Block ids are int on both sides: both sides are hash-partitioned on
    # them, and an int and a long of equal value hash differently.
    keys = [*group, "_tb", "_rb"]
    # The block pairs are few, small in bytes and heavy in arithmetic, so
    # byte-based coalescing would pack them into a handful of tasks. An
    # explicit partition count is left as it is by AQE, and the cogroup
    # reuses this partitioning without another shuffle.
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    te, tr = te.repartition(parts, *keys), tr.repartition(parts, *keys)
    lists = te.groupBy(*keys).cogroup(tr.groupBy(*keys)).applyInPandas(
        _kernel(k, exclude_self, has_inv, timed, parted, group), T.StructType(schema_fields)
    )
    return lists.select(*group, "test_id", F.inline(F.arrays_zip(*KERNEL_LISTS)))


def _first_rows(local: DataFrame, take: int, group: list[str]) -> DataFrame:
    """Ranks the candidates of each test row and keeps the first ``take``."""
    order = Window.partitionBy(*group, "test_id").orderBy("dkey", "neighbor_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


class SearchTree:
    """Halves the space again and again, each time across the widest feature, at the median of a sample."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels, self.axis, self.cut = levels, np.zeros(1 << levels, dtype=int), np.zeros(1 << levels)
        parts = {1: sample}
        for node in range(1, 1 << levels):
            part = parts.pop(node)
            if len(part):
                axis = int(part.var(axis=0).argmax())
                low, middle = part[:, axis].min(), np.median(part[:, axis])
                # Where the upper half is all one value, the cut lies below it.
                self.axis[node], self.cut[node] = axis, middle if middle < part[:, axis].max() else (low + middle) / 2
            right = part[:, self.axis[node]] > self.cut[node]
            parts[2 * node], parts[2 * node + 1] = part[~right], part[right]

    def cell(self, features: Column, levels: Column) -> Column:
        """The node that ``features`` reach after so many ``levels``."""
        # One text each: thousands of separate literals would take long to plan.
        axis, cut = (F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast(f"array<{kind}>")
                     for values, kind in ((self.axis, "int"), (self.cut, "double")))
        leaf = F.aggregate(F.sequence(F.lit(1), F.lit(self.levels)), F.lit(1), lambda node, _: node * 2 + (
            F.get(features, F.get(axis, node)) > F.get(cut, node)).cast("int"))
        return F.call_function("shiftright", leaf, F.lit(self.levels) - levels)


MAX_LEVELS = 13
TREE_SAMPLE = 20_000  # training rows that place the cuts, at least; exact results don't depend on them
CELL_SAMPLE = 16  # and for every cell


def _tree_sample(train: DataFrame, total: int, levels: int) -> np.ndarray:
    """The features of a bounded sample of the ``total`` training rows."""
    size = max(TREE_SAMPLE, CELL_SAMPLE << levels)
    rows = train.select("features").sample(min(1.0, size / total), seed=1).limit(2 * size).toPandas()
    return np.stack(rows["features"].to_numpy()) if len(rows) else np.zeros((0, 1))


BOX_ROWS = 1024  # test rows that meet all boxes of their group at once


def _boxes(train: DataFrame, group: list[str]) -> DataFrame:
    """Per group and cell, the lowest and highest value of every feature."""
    sides = train.select(*group, "_cell", F.posexplode("features").alias("_j", "_x")).groupBy(*group, "_cell", "_j").agg(
        F.min("_x").alias("low"), F.max("_x").alias("high"))
    cells = sides.groupBy(*group, "_cell").agg(F.sort_array(F.collect_list(F.struct("_j", "low", "high"))).alias("sides"))
    return cells.select(*group, "_cell", F.col("sides.low").alias("low"), F.col("sides.high").alias("high"))


def _boxes_within(x: np.ndarray, inv: np.ndarray | None, reach: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each row of x has some point of each box within its squared distance ``reach``."""
    total = np.zeros((len(x), len(low)))
    for j in range(x.shape[1]):
        gap = np.maximum(low[:, j] - x[:, j, None], x[:, j, None] - high[:, j])
        np.maximum(gap, 0, out=gap)
        if inv is not None:
            gap *= inv[:, j, None]
        gap *= gap
        total += gap
    # A little more than the reach, as both sides carry rounding errors.
    return total <= (reach * (1 + 1e-9))[:, None]


class Boxes:
    """The cells of one group with their boxes, and families of cells that stand close in the search tree."""

    def __init__(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray):
        above = cells >> int(cells.max()).bit_length() // 2
        order = np.argsort(above, kind="stable")
        starts = np.r_[0, np.flatnonzero(np.diff(above[order])) + 1]
        self.families = [(cells[at], low[at], high[at]) for at in np.split(order, starts[1:])]
        self.low, self.high = np.minimum.reduceat(low[order], starts), np.maximum.reduceat(high[order], starts)

    def within(self, x: np.ndarray, inv: np.ndarray | None, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of x, cell) for every cell whose box begins within the row's ``reach``; only near families are looked into."""
        rows, cells = [np.zeros(0, dtype=int)], [np.zeros(0, dtype=int)]
        for near, (names, low, high) in zip(_boxes_within(x, inv, reach, self.low, self.high).T, self.families, strict=True):
            at = np.flatnonzero(near)
            if len(at):
                row, box = np.nonzero(_boxes_within(x[at], None if inv is None else inv[at], reach[at], low, high))
                rows.append(at[row])
                cells.append(names[box])
        return np.concatenate(rows), np.concatenate(cells)


def _open_cells(boxes: DataFrame, test: DataFrame, group: list[str]) -> Column:
    """The other cells of its group that a test row can't rule out, by its ``_reach``; without one, all of them.

    The boxes of divided groups are few, about one for every block of training rows, and go to every task.
    """
    name = F.to_json(F.struct(*group))
    found = boxes.where("_cell > 1").select(name.alias("name"), "_cell", "low", "high").toPandas()
    shared = boxes.sparkSession.sparkContext.broadcast({
        key: Boxes(part["_cell"].to_numpy(), np.stack(part["low"].to_numpy()), np.stack(part["high"].to_numpy()))
        for key, part in found.groupby("name")})

    @F.pandas_udf("array<int>")
    def find(*columns: pd.Series) -> pd.Series:
        names, own, reach, *vectors = columns
        out = np.empty(len(names), dtype=object)
        for key, places in names.groupby(names).indices.items():
            if key not in shared.value:
                continue
            for start in range(0, len(places), BOX_ROWS):
                at = places[start : start + BOX_ROWS]
                x, *inv = [np.stack(v.to_numpy()[at]).astype(np.float64) for v in vectors]
                limit = reach.to_numpy(dtype=np.float64, na_value=np.nan)[at]
                rows, cells = shared.value[key].within(x, inv[0] if inv else None, np.where(np.isnan(limit), np.inf, limit))
                other = cells != own.to_numpy()[at][rows]
                rows, cells = rows[other], cells[other]
                order = np.lexsort((cells, rows))
                for i, part in zip(at, np.split(cells[order], np.searchsorted(rows[order], np.arange(1, len(at)))), strict=True):
                    out[i] = part
        return pd.Series(out)

    return find(name, "_cell", "_reach", "features", *[c for c in ("inv_range",) if c in test.columns])


def knn_join(
    train: DataFrame,
    test: DataFrame,
    k: int,
    group: Sequence[str] = (),
    exclude_self: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The k nearest training rows of every test row, within matching groups.

    train: group..., train_id, label, features array<double>, optional weight.
    test:  group..., test_id, features array<double>, optional inv_range
           (per-feature multipliers applied to the differences, for per-row
           scaling such as leave-one-out).
    With ``since`` in train and ``until`` in test, a test row has only training
    rows with since < until as neighbours; so rows of all times share one search.
    With ``held_out`` in both, it has only training rows with another value as neighbours; so
    all folds of a cross-validation share one search.
    Returns group..., test_id, rank (1-based), neighbor_id, neighbor_label,
    weight, votes (neighbours this row counts for), distance.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    group = list(group)
    if "weight" not in train.columns:
        train = train.withColumn("weight", F.lit(1).cast("long"))
    return _shared_search(train, test, k, group, exclude_self,
                          lambda rows, asked, take: _pruned_search(rows, asked, take, group, False, block_rows))


def _shared_search(train: DataFrame, test: DataFrame, k: int, group: list[str], exclude_self: bool,
                   search: Callable[[DataFrame, DataFrame, int], DataFrame]) -> DataFrame:
    """The columns of ``knn_join``, from one ``search`` for all test rows that ask the same.

    ``search`` gets different training and test rows and the number of neighbours to find.
    """
    take = k + exclude_self  # a row may find itself, and gives that neighbour up afterwards
    # Rows are sorted by a hash first, as comparing arrays is slow.
    kind = _columns(train, group, ["features"], TRAIN_LIMITS)
    equals = Window.partitionBy("_hash", *kind).orderBy("train_id")
    train = train.withColumn("_hash", F.xxhash64(*kind)).withColumn("_copy", F.row_number().over(equals))
    train = train.where(F.col("_copy") <= take).drop("_hash", "_copy")
    question = _columns(test, group, ["features"], ["inv_range", *TEST_LIMITS])
    test = test.select(F.xxhash64(*question).alias("_hash"), *question, "test_id")
    question = ["_hash", *question]
    asked = materialize(test.select(*question).distinct().withColumn("test_id", F.monotonically_increasing_id()))
    best = _first_rows(search(train, asked, take), take, group)
    lists = best.groupBy(*group, "test_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "neighbor_id", "neighbor_label", "weight", "d2"))).alias("_near"))
    # Spark takes arrays for small values and would send all answers to every task; merging has no such limit.
    answers = asked.join(lists.hint("merge"), [*group, "test_id"]).select(*question, "_near")
    rows = test.select(*question, "test_id").join(answers.hint("merge"), question)
    if exclude_self:
        rows = rows.withColumn("_near", F.filter("_near", lambda n: n["neighbor_id"] != F.col("test_id")))
    before = F.aggregate(F.slice("_near", F.lit(1), F.col("_at")), F.lit(0).cast("long"), lambda total, n: total + n["weight"])
    near = rows.select(*group, "test_id", "_near", F.posexplode("_near").alias("_at", "_n")).withColumn("_before", before)
    return near.where(F.col("_before") < k).select(
        *group, "test_id", (F.col("_at") + 1).alias("rank"), "_n.neighbor_id", "_n.neighbor_label", "_n.weight",
        F.least(F.col("_n.weight"), F.lit(k) - F.col("_before")).cast("long").alias("votes"), F.sqrt("_n.d2").alias("distance"))


def _pruned_search(train: DataFrame, test: DataFrame, k: int, group: list[str], exclude_self: bool, block_rows: int) -> DataFrame:
    """Candidates that hold each test row's k nearest: from its own cell, then from the cells it can't rule out."""
    on = group or ["_all"]
    if not group:
        train, test = train.withColumn("_all", F.lit(0)), test.withColumn("_all", F.lit(0))
    train = materialize(train.select(*[F.col(g).cast(test.schema[g].dataType).alias(g) for g in on],
                                     *_columns(train, [], ["train_id", "label", "features", "weight"], TRAIN_LIMITS)))
    sizes = train.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    largest, total = sizes.agg(F.max("_n"), F.sum("_n")).first()
    levels = min(MAX_LEVELS, math.ceil(math.log2(max(1, (largest or 0) / block_rows))))
    if levels < 2:
        return _blocked_search(train, test, k, on, exclude_self, block_rows).drop("_all")
    tree = SearchTree(_tree_sample(train, total, levels), levels)
    depth = F.least(F.lit(levels), F.greatest(F.lit(0), F.ceil(F.log2(F.col("_n") / block_rows)))).cast("int")
    sizes = sizes.select(*on, depth.alias("_depth"))

    def with_cells(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(sizes), on).withColumn("_cell", tree.cell(F.col("features"), F.col("_depth"))).drop("_depth")

    train, test = materialize(with_cells(train)), materialize(with_cells(test))
    own = materialize(_blocked_search(train, test, k, [*on, "_cell"], exclude_self, block_rows))

    reach = _first_rows(own, k, on).groupBy(*on, "test_id").agg(F.when(F.count(F.lit(1)) >= k, F.max("d2")).alias("_reach"))
    inside = test.where("_cell > 1").join(reach.hint("merge"), [*on, "test_id"], "left")  # cell 1 is a whole group
    opened = inside.withColumn("_open", _open_cells(_boxes(train, on), test, on))
    visits = materialize(opened.select(*[c for c in test.columns if c != "_cell"], "_reach", F.explode("_open").alias("_cell")))
    others = _blocked_search(train, visits, k, [*on, "_cell"], exclude_self, block_rows)
    return own.unionByName(others).drop("_cell", *[c for c in ("_all",) if c not in group])


def _turned(features: str, turn: np.ndarray) -> Column:
    """The vector ``features`` multiplied by the matrix ``turn``."""
    return F.array(*[sum((F.get(features, F.lit(j)) * float(w) for j, w in enumerate(row)), F.lit(0.0)) for row in turn])


def approx_knn_join(train: DataFrame, test: DataFrame, k: int, trees: int = 4, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Nearly the ``k`` nearest training rows of every test row, at a cost that doesn't grow with the training side.

    Each of the ``trees`` cuts the space along directions of its own into cells of about
    ``block_rows`` training rows. A test row meets only the training rows of its own cell
    in each tree; the ``k`` nearest of all these are its neighbours. A true neighbour is
    missed only if every tree cuts between the two. Up to ``2 * block_rows`` training rows
    share one cell, and the result is exact. Columns as in ``knn_join``, without groups.
    """
    train = train.select("train_id", "label", "features", F.lit(1).cast("long").alias("weight"))
    return _shared_search(train, test.select("test_id", "features"), k, [], False,
                          lambda rows, asked, take: _forest_search(rows, asked, take, trees, block_rows))


def _forest_search(train: DataFrame, test: DataFrame, k: int, trees: int, block_rows: int) -> DataFrame:
    """Candidates from each test row's own cell in every tree."""
    train = materialize(train)
    total = train.count()
    levels = min(MAX_LEVELS, math.floor(math.log2(max(1, total / block_rows))))
    if levels < 1:
        return _pruned_search(train, test, k, [], False, block_rows)
    sample = _tree_sample(train, total, levels)
    random = np.random.default_rng(0)
    turns = [np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0] for _ in range(trees)]  # rotations
    forest = [SearchTree(sample @ turn.T, levels) for turn in turns]

    def with_cells(side: DataFrame) -> DataFrame:
        turned = side.select("*", F.posexplode(F.array(*[_turned("features", turn) for turn in turns])).alias("_tree", "_turned"))
        cell = F.coalesce(*[F.when(F.col("_tree") == i, tree.cell(F.col("_turned"), F.lit(levels))) for i, tree in enumerate(forest)])
        return turned.withColumn("_cell", cell).drop("_turned")

    found = _blocked_search(materialize(with_cells(train)), materialize(with_cells(test)), k, ["_tree", "_cell"], False, block_rows)
    return found.drop("_tree", "_cell").dropDuplicates(["test_id", "neighbor_id"])


def vote(neighbors: DataFrame, k: int, group: Sequence[str] = (), seed: int = 0,
         positive: int = MALIGNANT) -> DataFrame:
    """Majority label of each test row's neighbours, and the positive-class score.

    Returns group..., test_id, prediction, votes (of the winning label) and
    score = votes for the positive label / k. Tied labels are broken by the
    lowest seeded hash of (seed, test_id, label): unbiased and repeatable.
    """
    group = list(group)
    per_label = neighbors.groupBy(*group, "test_id", "neighbor_label").agg(F.sum("votes").alias("n"))
    tie = seeded_hash(F.lit(seed), F.col("test_id"), F.col("neighbor_label"))
    best = per_label.groupBy(*group, "test_id").agg(
        F.min_by(F.col("neighbor_label"), F.struct(-F.col("n"), tie)).alias("prediction"),
        F.max("n").alias("votes"),
        F.sum(F.when(F.col("neighbor_label") == positive, F.col("n")).otherwise(0)).alias("_pos"),
    )
    return best.select(
        *group, "test_id", F.col("prediction").cast("int").alias("prediction"),
        F.col("votes").cast("int").alias("votes"), (F.col("_pos") / F.lit(float(k))).alias("score"),
    )


def class_probabilities(neighbors: DataFrame, train: DataFrame, test_ids: DataFrame, k: int,
                        group: Sequence[str] = ()) -> DataFrame:
    """Votes / k for every (test row, training class), zero for classes without votes.

    Classes are the distinct labels of the training side of the row's group;
    the divisor is k even when fewer than k training rows exist.
    """
    group = list(group)
    on = group or ["_all"]
    classes = train.select(*group, F.col("label").cast("int").alias("class")).distinct().withColumn("_all", F.lit(0))
    grid = test_ids.select(*group, "test_id").withColumn("_all", F.lit(0)).join(F.broadcast(classes), on).drop("_all")
    votes = neighbors.groupBy(*group, "test_id", F.col("neighbor_label").alias("class")).agg(
        F.sum("votes").alias("n")
    )
    return grid.join(votes.hint("merge"), [*group, "test_id", "class"], "left").select(
        *group, "test_id", "class", (F.coalesce("n", F.lit(0)) / F.lit(float(k))).alias("probability")
    )
