"""The blocked k-NN join, vote and class probabilities against a brute-force NumPy search."""

from __future__ import annotations

import numpy as np
import pytest

from cellvote.operators import neighbors as N


def brute_force(train, test, k, exclude_self=False):
    """test_id -> [(neighbor_id, votes)] with ties to the lower training id, weights as repeated rows."""
    out = {}
    for tid, tx in test:
        cands = sorted(
            ((float(np.sum((np.array(tx) - np.array(x)) ** 2)), rid, lab, w) for rid, lab, x, w in train
             if not (exclude_self and rid == tid)),
            key=lambda c: (round(c[0], 9), c[1]),
        )
        picked, used = [], 0
        for d2, rid, lab, w in cands:
            if used >= k:
                break
            votes = min(w, k - used)
            picked.append((rid, lab, votes))
            used += w
        out[tid] = picked
    return out


def frames(spark, train, test):
    tr = spark.createDataFrame([(r, lab, [float(v) for v in x], w) for r, lab, x, w in train],
                               "train_id long, label int, features array<double>, weight long")
    te = spark.createDataFrame([(t, [float(v) for v in x]) for t, x in test], "test_id long, features array<double>")
    return tr, te


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(7)
    # Small integer grades give many equal distances, so tie handling is exercised.
    train = [(int(i), int(rng.choice([2, 4])), rng.integers(1, 4, size=3).tolist(), int(rng.integers(1, 3)))
             for i in rng.permutation(40) + 100]
    test = [(int(i), rng.integers(1, 4, size=3).tolist()) for i in range(15)]
    return train, test


@pytest.mark.parametrize("block_rows", [4, 1000])
def test_knn_join_matches_brute_force(spark, points, block_rows):
    train, test = points
    tr, te = frames(spark, train, test)
    got = N.knn_join(tr, te, 5, block_rows=block_rows).orderBy("test_id", "rank").collect()
    expected = brute_force(train, test, 5)
    by_test = {}
    for r in got:
        by_test.setdefault(r["test_id"], []).append((r["neighbor_id"], r["neighbor_label"], r["votes"]))
    assert by_test == {t: v for t, v in expected.items()}
    ranks = {}
    for r in got:
        ranks.setdefault(r["test_id"], []).append(r["rank"])
    assert all(v == list(range(1, len(v) + 1)) for v in ranks.values())


def test_knn_join_exclude_self_and_fewer_rows_than_k(spark):
    train = [(1, 2, [0, 0], 1), (2, 4, [1, 0], 1), (3, 4, [5, 5], 1)]
    test = [(1, [0, 0]), (3, [5, 5])]
    tr, te = frames(spark, train, test)
    got = N.knn_join(tr, te, 5, exclude_self=True).orderBy("test_id", "rank").collect()
    assert [(r["test_id"], r["neighbor_id"]) for r in got] == [(1, 2), (1, 3), (3, 2), (3, 1)]
    assert got[0]["distance"] == pytest.approx(1.0)


def test_knn_join_rejects_non_positive_k(spark, points):
    tr, te = frames(spark, *points)
    with pytest.raises(ValueError):
        N.knn_join(tr, te, 0)


def test_vote_majority_score_and_repeatable_ties(spark):
    nn = spark.createDataFrame(
        [(1, 1, 2, 1), (1, 2, 4, 1), (1, 3, 4, 1), (2, 1, 2, 1), (2, 2, 4, 1)],
        "test_id long, neighbor_id long, neighbor_label int, votes long",
    )
    a = {r["test_id"]: r for r in N.vote(nn, 3, seed=5).collect()}
    assert a[1]["prediction"] == 4 and a[1]["votes"] == 2 and a[1]["score"] == pytest.approx(2 / 3)
    b = {r["test_id"]: r for r in N.vote(nn.repartition(3), 3, seed=5).collect()}
    assert a[2]["prediction"] in (2, 4) and a[2]["prediction"] == b[2]["prediction"]
    assert a[2]["score"] == pytest.approx(1 / 3)


def test_class_probabilities_include_zero_classes(spark):
    train = spark.createDataFrame([(1, 2), (2, 4), (3, 6)], "train_id long, label int")
    nn = spark.createDataFrame([(10, 1, 2, 2), (10, 2, 4, 1)],
                               "test_id long, neighbor_id long, neighbor_label int, votes long")
    ids = spark.createDataFrame([(10,)], "test_id long")
    got = {r["class"]: r["probability"] for r in N.class_probabilities(nn, train, ids, 3).collect()}
    assert got == {2: pytest.approx(2 / 3), 4: pytest.approx(1 / 3), 6: 0.0}


def test_grouped_join_with_differently_typed_group_columns(spark, points):
    train, test = points
    tr, te = frames(spark, train, test)
    tr2 = tr.crossJoin(spark.range(1, 4).selectExpr("CAST(id AS INT) AS fold"))
    te2 = te.crossJoin(spark.range(1, 4).selectExpr("id AS fold"))
    got = N.knn_join(tr2, te2, 5, group=["fold"], block_rows=4).collect()
    expected = brute_force(train, test, 5)
    for fold in (1, 2, 3):
        by_test = {}
        for r in sorted((r for r in got if r["fold"] == fold), key=lambda r: (r["test_id"], r["rank"])):
            by_test.setdefault(r["test_id"], []).append((r["neighbor_id"], r["neighbor_label"], r["votes"]))
        assert by_test == expected


def test_pruned_search_skips_far_cells_and_stays_exact(spark):
    rng = np.random.default_rng(3)
    # Two crowded spots with many equal rows, and scattered rows around them, in two groups of different sizes.
    spots = np.concatenate([rng.integers(0, 3, (900, 4)), rng.integers(7, 10, (500, 4)), rng.integers(0, 10, (400, 4))]) / 9
    train = [("a" if i % 5 else "b", i, 2 + 2 * (i % 2), spots[i].tolist(), 1 + i % 3 // 2) for i in range(len(spots))]
    test = [("a" if i % 4 else "b", i, (spots[i] + rng.choice([0, 1e-3])).tolist()) for i in range(0, len(spots), 9)]
    tr = spark.createDataFrame(train, "side string, train_id long, label int, features array<double>, weight long")
    te = spark.createDataFrame(test, "side string, test_id long, features array<double>")
    found = {}
    for r in N.knn_join(tr, te, 5, group=["side"], exclude_self=True, block_rows=64).orderBy("test_id", "rank").collect():
        found.setdefault((r["side"], r["test_id"]), []).append((r["neighbor_id"], r["neighbor_label"], r["votes"]))
    for side in "ab":
        expected = brute_force([t[1:] for t in train if t[0] == side], [t[1:] for t in test if t[0] == side], 5, exclude_self=True)
        assert {t: v for (s, t), v in found.items() if s == side} == expected
    candidates = N._pruned_search(tr.where("side = 'a'"), te.where("side = 'a'"), 5, ["side"], False, 64)
    whole = N._blocked_search(tr.where("side = 'a'"), te.where("side = 'a'"), 5, ["side"], False, 64)
    assert candidates.count() < whole.count() / 2


def test_block_counts_are_broadcast_and_not_the_rows(spark, points, capsys):
    train, test = (side.withColumn("side", side[name] % 2) for side, name in zip(frames(spark, *points), ("train_id", "test_id"), strict=True))
    N._blocked_search(train, test, 5, ["side"], False, 4).explain()
    first_join = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "BroadcastHashJoin" in first_join and "BuildRight" in first_join


def test_rough_distances_lose_no_neighbour():
    rng = np.random.default_rng(4)
    b = np.concatenate([rng.normal(size=(300, 3)), np.full((50, 3), 1e6), 1e6 + rng.normal(size=(50, 3)) * 1e-6])
    a, inv = b[::7] + rng.choice([0, 1e-9], size=(len(b[::7]), 3)), rng.choice([0, 0.5, 2], size=(len(b[::7]), 3))
    for scale in (None, inv):
        exact = ((((a[:, None] - b[None]) * (1 if scale is None else scale[:, None])) ** 2).sum(axis=2))
        rows, cols, d2, _ = N._nearest(a, b, scale, 4, None)
        assert np.allclose(d2.reshape(-1, 4), np.sort(exact, axis=1)[:, :4], rtol=1e-9, atol=0)
        assert np.allclose(exact[rows, cols], d2, rtol=1e-12, atol=0)


def test_boxes_within_reach_are_those_whose_nearest_point_is(spark):
    boxes = spark.createDataFrame([("a", 2, [0.0, 0.0], [1.0, 1.0]), ("a", 3, [3.0, 0.0], [4.0, 1.0]), ("a", 5, [9.0, 9.0], [9.0, 9.0]), ("b", 1, [0.0, 0.0], [9.0, 9.0])],
                                  "side string, _cell int, low array<double>, high array<double>")
    rows = [("a", 1, 2, 4.0, [1.0, 0.5]), ("a", 2, 2, 3.9, [1.0, 0.5]), ("a", 3, 3, None, [3.0, 3.0]), ("b", 4, 1, 1.0, [0.0, 0.0])]
    test = spark.createDataFrame(rows, "side string, test_id long, _cell int, _reach double, features array<double>")
    found = {r["test_id"]: r["open"] for r in test.select("test_id", N._open_cells(boxes, test, ["side"]).alias("open")).collect()}
    assert found == {1: [3], 2: [], 3: [2, 5], 4: None}


@pytest.mark.parametrize("exclude_self", [False, True])
def test_equal_rows_share_one_search(spark, monkeypatch, exclude_self):
    rng = np.random.default_rng(5)
    spots = rng.integers(1, 4, size=(600, 2)).tolist()  # nine different rows
    train = [(i, 2 + 2 * (i % 2), x, 1 + i % 2) for i, x in enumerate(spots)]
    searched = []
    search = N._pruned_search
    monkeypatch.setattr(N, "_pruned_search", lambda train, test, *rest: searched.append((train.count(), test.count())) or search(train, test, *rest))
    tr, te = frames(spark, train, list(enumerate(spots)))
    found = {}
    for r in N.knn_join(tr, te, 5, exclude_self=exclude_self).orderBy("test_id", "rank").collect():
        found.setdefault(r["test_id"], []).append((r["neighbor_id"], r["neighbor_label"], r["votes"]))
    assert found == brute_force(train, list(enumerate(spots)), 5, exclude_self)
    assert searched == [(9 * (5 + exclude_self), 9)]


@pytest.mark.parametrize("block_rows", [32, 1000])
def test_rows_of_the_same_part_are_no_neighbours(spark, block_rows):
    rng = np.random.default_rng(6)
    rows = [(i, 2 + 2 * (i % 2), x, 1, i % 3) for i, x in enumerate(rng.integers(1, 9, size=(600, 3)).tolist())]
    side = spark.createDataFrame([(i, label, [float(v) for v in x], part) for i, label, x, _, part in rows],
                                 "id long, label int, features array<double>, held_out int")
    found = {}
    near = N.knn_join(side.withColumnRenamed("id", "train_id"), side.select(side["id"].alias("test_id"), "features", "held_out"), 4, block_rows=block_rows)
    for r in near.orderBy("test_id", "rank").collect():
        found.setdefault(r["test_id"], []).append((r["neighbor_id"], r["neighbor_label"], r["votes"]))
    for part in range(3):
        expected = brute_force([r[:4] for r in rows if r[4] != part], [(r[0], r[2]) for r in rows if r[4] == part], 4)
        assert {t: v for t, v in found.items() if t % 3 == part} == expected
