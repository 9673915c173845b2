"""Evaluations of many groups, months and feature sets at once, against a plain one-at-a-time version."""

from __future__ import annotations

import numpy as np

from cellvote.plans import evaluation
from cellvote.spec import FEATURES

COLUMNS = "part bigint, sample_id bigint, label int, " + ", ".join(f"{f} int" for f in FEATURES)


def plain_votes(train, test, k=3):
    """Per test row, the share of its k nearest training rows with label 4; rows are (id, label, features)."""
    x = np.array([r[2] for r in train], dtype=float)
    low, span = x.min(axis=0), np.ptp(x, axis=0)

    def scaled(rows):
        return np.where(span > 0, (np.array([r[2] for r in rows], dtype=float) - low) / np.where(span > 0, span, 1), 0)

    out = []
    for point in scaled(test):
        near = sorted((round(float(((point - p) ** 2).sum()), 10), r[0], r[1]) for p, r in zip(scaled(train), train, strict=True))[:k]
        out.append(sum(label == 4 for *_, label in near))
    return out


def plain_counts(test, votes):
    pairs = [(r[1] == 4, 2 * v > 3) for r, v in zip(test, votes, strict=True)]
    return tuple(pairs.count(p) for p in ((False, False), (False, True), (True, False), (True, True)))


def samples(rng, n, first=0):
    labels = rng.choice([2, 4], n)
    return [(first + i, int(y), np.clip(rng.integers(1, 6, 9) + 3 * (y == 4), 1, 10).tolist()) for i, y in enumerate(labels)]


def test_each_group_is_evaluated_alone(spark):
    rng = np.random.default_rng(6)
    parts = {p: samples(rng, n) for p, n in {1: 1, 2: 3, 3: 10, 4: 57, 5: 240}.items()}  # ids repeat between the groups
    frame = spark.createDataFrame([(p, i, y, *x) for p, rows in parts.items() for i, y, x in rows], COLUMNS)
    found = {r["part"]: r for r in evaluation.evaluate_each(frame, "part").collect()}
    assert {p: (r["n_samples"], r["n_test"]) for p, r in found.items()} == {p: (len(r), int(len(r) * 0.3)) for p, r in parts.items()}
    tested = evaluation.SP.holdout_per_group(frame, ["part"]).where("is_test").select("part", "sample_id").collect()
    for p, rows in parts.items():
        held = {r["sample_id"] for r in tested if r["part"] == p}
        train, test = [r for r in rows if r[0] not in held], [r for r in rows if r[0] in held]
        if len(train) >= 3:
            assert tuple(found[p][c] for c in ("tn", "fp", "fn", "tp")) == plain_counts(test, plain_votes(train, test) if test else [])
    assert (found[1]["accuracy"], found[1]["error_rate"], found[1]["auc"]) == (0.0, 1.0, 0.5)
    alone = evaluation.evaluate_each(frame.where("part = 4"), "part").collect()
    assert alone == [found[4]]


def test_delivered_files_cover_their_samples(spark, data_dir):
    found = evaluation.evaluate_delivered_files(spark, data_dir).collect()
    clean = evaluation.intake.ingest_tagged(spark, data_dir).select("file_id", "id").distinct().groupBy("file_id").count().collect()
    assert {r["file_id"]: r["n_samples"] for r in found} == dict(map(tuple, clean))
    assert all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"] == int(r["n_samples"] * 0.3) for r in found)
    assert {"csv", "json"} <= {r["format"] for r in found} <= {"csv", "txt", "tsv", "xlsx", "json"}


def test_backtest_looks_back_only(spark):
    rng = np.random.default_rng(8)
    months = {m: samples(rng, n, first=1000 * m) for m, n in {1: 2, 2: 40, 4: 90, 5: 1, 12: 60}.items()}
    stamps = ["{:02}-01 00:00:00", "{:02}-28 23:59:59"]  # the first and last moments of a month, in UTC
    frame = spark.createDataFrame([(f"2023-{stamps[i % 2].format(m)}", 0, i, y, *x) for m, rows in months.items() for i, y, x in rows], "stamp string, " + COLUMNS)
    frame = frame.withColumn("entered_at", frame["stamp"].cast("timestamp"))
    found = [(r["month"].month, r["n_train"], r["n_test"], r["tn"], r["fp"], r["fn"], r["tp"]) for r in evaluation.backtest_months(frame).collect()]
    expected, train = [], []
    for m, rows in months.items():
        if len(train) >= 3:
            expected.append((m, len(train), len(rows), *plain_counts(rows, plain_votes(train, rows))))
        train = train + rows
    assert sorted(found) == expected
    earlier = evaluation.backtest_months(frame.where("stamp < '2023-05'")).collect()
    assert [r["month"].month for r in earlier] == [4]
    assert tuple(earlier[0])[1:7] == expected[0][1:]


def test_ablation_agrees_with_the_usual_classifier(spark, data_dir):
    found = {r["dropped"]: r for r in evaluation.feature_ablation(spark, data_dir).collect()}
    usual = evaluation.knn_classify(spark, data_dir).collect()
    assert set(found) == {"none", *FEATURES}
    assert found["none"]["correct"] == sum(r["label"] == r["prediction"] for r in usual)
    assert found["none"]["changed"] == 0 and all(r["n"] == len(usual) for r in found.values())

    scaled = evaluation._baseline_scaled(spark, data_dir).collect()
    keep = [i for i, f in enumerate(FEATURES) if f != "mitoses"]
    rows = [(r["sample_id"], r["label"], np.array(r["features"])[keep], r["cohort"] == "baseline") for r in scaled]
    train = sorted((r for r in rows if r[3]), key=lambda r: r[0])
    points, labels = np.array([r[2] for r in train]), np.array([r[1] for r in train])
    votes = [(labels[np.argsort(np.round(((points - r[2]) ** 2).sum(axis=1), 10), kind="stable")[:3]] == 4).sum() for r in rows if not r[3]]
    assert found["mitoses"]["correct"] == sum((v >= 2) == (r[1] == 4) for v, r in zip(votes, (r for r in rows if not r[3]), strict=True))


def test_predictions_meet_their_samples_by_merging(spark, data_dir, capsys):
    evaluation.knn_score_intake(spark, data_dir).explain()
    first_join = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "SortMergeJoin" in first_join
