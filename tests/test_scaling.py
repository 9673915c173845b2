"""Min-max scaling: constant features, no clipping, no leakage, leave-one-out ranges."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellvote.operators import scaling as S

FEATURES = ("a", "b")


def frame(spark, rows):
    return spark.createDataFrame(rows, "sample_id long, g long, a int, b int")


def test_constant_feature_scales_to_zero_and_test_rows_are_not_clipped(spark):
    train = frame(spark, [(1, 0, 1, 5), (2, 0, 3, 5)])
    test = frame(spark, [(3, 0, 7, 9)])
    params = S.fit(train, features=FEATURES)
    assert S.apply(train, params, features=FEATURES).orderBy("sample_id").select("features").collect()[1][0] == [1.0, 0.0]
    assert S.apply(test, params, features=FEATURES).first()["features"] == [3.0, 0.0]


def test_fold_parameters_ignore_the_fold_test_rows(spark):
    rows = [(i, i % 3, i, 10 - i) for i in range(1, 10)]
    per_fold = S.fit(frame(spark, rows), ["g"], FEATURES)
    folds = spark.createDataFrame([(0,), (1,), (2,)], "g long")
    base = {r["g"]: r for r in S.combine_excluding(per_fold, "g", folds, FEATURES).collect()}
    changed = [(i, g, 500 if g == 0 else a, b) for i, g, a, b in rows]
    per_fold2 = S.fit(frame(spark, changed), ["g"], FEATURES)
    after = {r["g"]: r for r in S.combine_excluding(per_fold2, "g", folds, FEATURES).collect()}
    assert after[0] == base[0]
    assert after[1]["max_a"] == 500


def test_leave_one_out_ranges_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(i % 2), int(rng.integers(1, 5)), int(rng.integers(1, 3))) for i in range(12)]
    got = {r["sample_id"]: r["inv_range"] for r in S.leave_one_out_ranges(frame(spark, rows), ["g"], FEATURES).collect()}
    for i, g, _, _ in rows:
        others = [r for r in rows if r[1] == g and r[0] != i]
        expected = []
        for col in (2, 3):
            values = [r[col] for r in others]
            span = max(values) - min(values)
            expected.append(1.0 / span if span > 0 else 0.0)
        assert got[i] == pytest.approx(expected)


def test_params_long_form(spark):
    params = S.fit(frame(spark, [(1, 0, 2, 3), (2, 0, 4, 1)]), features=FEATURES)
    got = sorted(tuple(r) for r in S.params_long(params, features=FEATURES).collect())
    assert got == [("a", 2.0, 4.0), ("b", 1.0, 3.0)]
    assert params.select(F.col("min_a")).first()[0] == 2.0
