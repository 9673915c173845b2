"""Inputs that rounding or fixed limits would spoil."""

from __future__ import annotations

from cellvote.functions import cleaning as C
from cellvote.operators import neighbors as N
from cellvote.streaming import jobs


def test_ids_are_cut_not_rounded(spark):
    texts = ["1.99999999999", "7.9999999999999999999999", "-1.99999999999", "1.5e3", "12e-1", "9223372036854775807", "1e40", "x", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(C.id_value("t")).collect()]
    assert got == [1, 7, -1, 1500, 1, 9223372036854775807, None, None, None]


def test_small_features_keep_their_order(spark):
    train = spark.createDataFrame([(1, 2, [3e-5, 0.0]), (2, 4, [1e-5, 0.0])], "train_id long, label int, features array<double>")
    test = spark.createDataFrame([(9, [1e-5, 0.0])], "test_id long, features array<double>")
    assert [r["neighbor_id"] for r in N.knn_join(train, test, 1).collect()] == [2]


def test_streams_read_tables_of_many_files(spark, tmp_path):
    rows = [(1, 3, 1, i, 2, 2 if i % 4 else 4, 0.1) for i in range(40)]
    table = spark.createDataFrame(rows, "run_id long, k int, fold long, sample_id long, label int, prediction int, score double")
    table.repartition(4).write.parquet(str(tmp_path / "scored_cases.parquet"))
    got = jobs.scored_case_metrics_stream(spark, str(tmp_path), str(tmp_path / "work")).collect()
    assert [(r["tn"], r["fp"]) for r in got] == [(30, 10)]
