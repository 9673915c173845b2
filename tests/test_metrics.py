"""Metric formulas, zero divisors, AUC with tied scores, ROC points and fold reports."""

from __future__ import annotations

import itertools

import pytest

from cellvote.operators import metrics as M
from cellvote.operators import reports as R


def scored(spark, rows):
    return spark.createDataFrame(rows, "run_id long, k int, fold long, label int, prediction int, score double")


def test_confusion_and_rates(spark):
    df = scored(spark, [(1, 3, 1, 4, 4, 1.0), (1, 3, 1, 4, 2, 0.3), (1, 3, 1, 2, 2, 0.0), (1, 3, 1, 2, 4, 0.7),
                        (1, 3, 1, 2, 2, 0.0)])
    r = M.with_rates(M.confusion_counts(df, ["run_id"])).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (2, 1, 1, 1)
    assert r["accuracy"] == pytest.approx(3 / 5) and r["error_rate"] == pytest.approx(2 / 5)
    assert r["sensitivity"] == pytest.approx(1 / 2) and r["specificity"] == pytest.approx(2 / 3)
    assert r["geometric_mean"] == pytest.approx((1 / 2 * 2 / 3) ** 0.5)


def test_rates_with_zero_divisors(spark):
    df = scored(spark, [(1, 3, 1, 2, 2, 0.0), (1, 3, 1, 2, 2, 0.0)])
    r = M.with_rates(M.confusion_counts(df, ["run_id"])).first()
    assert (r["accuracy"], r["sensitivity"], r["specificity"], r["geometric_mean"]) == (1.0, 0.0, 1.0, 0.0)


def brute_auc(rows):
    pos = [s for y, s in rows if y == 4]
    neg = [s for y, s in rows if y != 4]
    if not pos or not neg:
        return 0.5
    total = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_groups_ties_and_ignores_nulls(spark):
    data = [(4, 1.0), (4, 0.6), (2, 0.6), (2, 0.6), (4, 0.2), (2, 0.0), (4, None), (2, 0.2)]
    df = scored(spark, [(1, 5, 1, y, 2, s) for y, s in data])
    got = M.auc(df, ["run_id"]).first()["auc"]
    assert got == pytest.approx(brute_auc([(y, s) for y, s in data if s is not None]))
    one_class = scored(spark, [(1, 5, 1, 4, 4, 0.5), (1, 5, 1, 4, 4, 0.7)])
    assert M.auc(one_class, ["run_id"]).first()["auc"] == 0.5
    all_null = scored(spark, [(1, 5, 1, 4, 4, None)])
    assert M.auc(all_null, ["run_id"]).count() == 0


def test_roc_curve_points(spark):
    df = scored(spark, [(1, 3, 1, 4, 4, 1.0), (1, 3, 1, 2, 4, 1.0), (1, 3, 1, 4, 2, 0.0), (1, 3, 1, 2, 2, 0.0)])
    got = [(r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in M.roc_curve(df, ["run_id"]).orderBy("point").collect()]
    assert got == [(0, None, 0.0, 0.0), (1, 1.0, 0.5, 0.5), (2, 0.0, 1.0, 1.0)]


def folds_of(spark, values):
    rows = [(1, 5, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "run_id long, k int, fold long, accuracy double")


def test_box_stats_worked_example(spark):
    folds = folds_of(spark, [.95, .96, .94, .97, .95, .96, .93, .95, .96, .94])
    r = R.accuracy_box_stats(folds).first()
    assert r["mean"] == pytest.approx(0.951) and r["median"] == pytest.approx(0.95)
    assert r["q1"] == pytest.approx(0.9425) and r["q3"] == pytest.approx(0.96)
    assert r["outliers"] == 0 and r["whisker_low"] == pytest.approx(0.93)


def test_histogram_bins_close_last_bin_and_widen_equal_bounds(spark):
    got = R.accuracy_histogram(folds_of(spark, [0.5, 0.6, 0.7, 1.0])).orderBy("bin").collect()
    # Width 0.125 from 0.5: 0.5 and 0.6 share bin 1, 0.7 is in bin 2, 1.0 closes bin 4.
    assert [r["count"] for r in got] == [2, 1, 0, 1]
    same = R.accuracy_histogram(folds_of(spark, [0.8, 0.8])).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in same] == [(pytest.approx(0.3), pytest.approx(0.8), 0),
                                                                    (pytest.approx(0.8), pytest.approx(1.3), 2)]


def test_best_k_worked_example_and_smallest_k_on_ties(spark):
    accs = {1: .92, 3: .95, 5: .97, 7: .96, 9: .95, 11: .94}
    sweep = spark.createDataFrame([(1, k, a, 1 - a) for k, a in accs.items()] + [(2, 3, .9, .1), (2, 1, .9, .1)],
                                  "run_id long, k int, accuracy double, error_rate double")
    got = {r["run_id"]: r for r in R.best_k(sweep).collect()}
    assert got[1]["best_k_accuracy"] == 5 and got[1]["best_k_error"] == 5
    assert got[2]["best_k_accuracy"] == 1 and got[2]["best_k_error"] == 1


def test_fold_metrics_keep_empty_folds(spark):
    preds = spark.createDataFrame([(7, 3, 1, 1, 4, 4, 1.0), (7, 3, 1, 2, 2, 2, 0.0)],
                                  "run_id long, k int, fold long, sample_id long, label int, prediction int, score double")
    runs = spark.createDataFrame([(7, 3)], "run_id long, n_splits int")
    got = {r["fold"]: r for r in R.fold_metrics(preds, runs).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["accuracy"] == 1.0 and got[1]["auc"] == 1.0
    assert (got[2]["accuracy"], got[2]["error_rate"], got[2]["auc"], got[2]["tp"]) == (0.0, 1.0, 0.5, 0)


def test_selected_metrics_canonical_order(spark):
    runs = spark.createDataFrame([(1, [" AUC", "accuracy", "bogus"]), (2, None), (3, ["All"])],
                                 "run_id long, metrics array<string>")
    got = sorted(tuple(r) for r in R.selected_metrics(runs).collect())
    assert [g for g in got if g[0] == 1] == [(1, "accuracy", 1), (1, "auc", 6)]
    assert sum(1 for g in got if g[0] == 2) == 6 and sum(1 for g in got if g[0] == 3) == 6
