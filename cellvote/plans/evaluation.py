"""Classification and validation jobs over the reviewed samples.

Splits (eight strategies), per-fold scaling without leakage, the exact k-NN
join, majority vote, cross-validated predictions, leave-one-out accuracy,
cohort hold-out evaluation, nested k selection and intake scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..operators import ingest as I
from ..operators import metrics as M
from ..operators import neighbors as N
from ..operators import scaling as S
from ..operators import splits as SP
from ..session import materialize, output_dir
from ..sinks.tables import write_table
from ..sources.tables import table, usable, with_features
from ..spec import FEATURES, MALIGNANT
from . import intake

BASELINE = "baseline"


def _train(df: DataFrame, group: list[str] | None = None) -> DataFrame:
    cols = [*(group or []), F.col("sample_id").alias("train_id"), "label", "features"]
    if "weight" in df.columns:
        cols.append("weight")
    return df.select(*cols)


def _test(df: DataFrame, group: list[str] | None = None) -> DataFrame:
    cols = [*(group or []), F.col("sample_id").alias("test_id"), "features"]
    if "inv_range" in df.columns:
        cols.append("inv_range")
    return df.select(*cols)


def _baseline_scaled(spark: SparkSession, base_dir: str):
    df = usable(spark, base_dir)
    params = S.fit(df.where(F.col("cohort") == BASELINE))
    return S.apply(df, params)


# ---- splits ------------------------------------------------------------------------------------


def split_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """One seeded train/test split of the usable samples with exactly floor(0.3 n) test rows."""
    return SP.holdout(usable(spark, base_dir), 0.3, 42)


def split_random_subsampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten independent seeded holdouts of the usable samples."""
    return SP.random_subsampling(usable(spark, base_dir), 10, 0.3, 42)


def split_kfold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffled 5-fold test membership of the usable samples."""
    return SP.kfold(usable(spark, base_dir), 5, 42)


def split_leave_one_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-out folds in dataset order (entered_at, then sample_id)."""
    return SP.leave_one_out(usable(spark, base_dir), ["entered_at"])


def split_leave_p_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 100 random 2-sample test sets."""
    return SP.leave_p_out(usable(spark, base_dir), 2, 100, 42)


def split_stratified_kfold(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-fold split made within each class."""
    return SP.stratified_kfold(usable(spark, base_dir), 5, 42)


def split_stratified_shuffle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten seeded holdouts taking 30% of every class as test rows."""
    return SP.stratified_shuffle(usable(spark, base_dir), 10, 0.3, 42)


def split_bootstrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten bootstrap folds: n draws with replacement train, undrawn samples test."""
    return SP.bootstrap(usable(spark, base_dir), 10, 42)


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of folds each requested evaluation yields on its samples."""
    from ..functions.names import canonical_strategy

    runs = table(spark, base_dir, "eval_runs")
    samples = usable(spark, base_dir)
    per_cohort = samples.groupBy("cohort").agg(F.count(F.lit(1)).alias("n"))
    total = samples.agg(F.count(F.lit(1)).alias("n_all"))
    df = runs.select("run_id", canonical_strategy(F.col("strategy")).alias("strategy"), "cohort", "n_splits", "p")
    df = df.join(per_cohort, "cohort", "left").join(F.broadcast(total.withColumn("_all", F.lit(1))),
                                                   F.lit(1) == F.col("_all"))
    n = F.when(F.col("cohort").isNull(), F.col("n_all")).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("long")
    s = F.col("strategy")
    # C(n, p) as a running product in double precision; exact for the small
    # values that can fall below n_splits, and capped by n_splits anyway.
    p = F.col("p")
    comb = F.when((p >= 0) & (p <= n), F.aggregate(
        F.sequence(F.lit(0), F.greatest(p - 1, F.lit(0))), F.lit(1.0),
        lambda acc, i: F.when(p == 0, acc).otherwise(acc * (n - i) / (i + 1)),
    )).otherwise(F.lit(0.0))
    lpo = F.least(F.col("n_splits").cast("double"), F.round(comb))
    folds = (
        F.when(s == "holdout", F.lit(1).cast("long"))
        .when(s.isin("random_subsampling", "kfold", "stratified_kfold", "stratified_shuffle", "bootstrap"),
              F.col("n_splits").cast("long"))
        .when(s == "leave_one_out", n)
        .when(s == "leave_p_out", lpo.cast("long"))
    )
    return df.select("run_id", "strategy", n.alias("n"), folds.alias("folds"))


# ---- neighbours --------------------------------------------------------------------------------


def knn_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest baseline samples of every archive_94 sample over the nine raw grades."""
    df = with_features(usable(spark, base_dir))
    train = _train(df.where(F.col("cohort") == BASELINE))
    test = _test(df.where(F.col("cohort") == "archive_94"))
    nn = N.knn_join(train, test, 5)
    return nn.select("test_id", "rank", "neighbor_id", "neighbor_label", "distance")


def _baseline_classifier(spark: SparkSession, base_dir: str, k: int):
    scaled = _baseline_scaled(spark, base_dir)
    train = scaled.where(F.col("cohort") == BASELINE)
    test = scaled.where(F.col("cohort") != BASELINE)
    return train, test, N.knn_join(_train(train), _test(test), k)


def knn_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """3-NN prediction of every non-baseline sample, trained on the scaled baseline cohort."""
    _, test, nn = _baseline_classifier(spark, base_dir, 3)
    votes = N.vote(nn, 3)
    return test.select("sample_id", "label").join(
        votes.select(F.col("test_id").alias("sample_id"), "prediction").hint("merge"), "sample_id"
    )


def knn_class_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the 3 nearest baseline samples holding each training class, per test sample."""
    train, test, nn = _baseline_classifier(spark, base_dir, 3)
    probs = N.class_probabilities(nn, train, _test(test), 3)
    return probs.select(F.col("test_id").alias("sample_id"), "class", "probability")


def approx_knn_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """The classification of knn_classify with nearly the nearest neighbours, for very large training sides.

    At least 98% of the predictions are those of the exact search.
    """
    scaled = _baseline_scaled(spark, base_dir)
    test = scaled.where(F.col("cohort") != BASELINE)
    votes = N.vote(N.approx_knn_join(_train(scaled.where(F.col("cohort") == BASELINE)), _test(test), 3), 3)
    return test.select("sample_id", "label").join(
        votes.select(F.col("test_id").alias("sample_id"), "prediction").hint("merge"), "sample_id")


def knn_vote_any_label_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-class 5-NN vote over embedding vectors: even ids train, odd ids test."""
    emb = table(spark, base_dir, "embeddings").where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    emb = emb.select(F.col("vec_id").alias("sample_id"), "label",
                     F.col("embedding").cast("array<double>").alias("features"))
    train = _train(emb.where(F.col("sample_id") % 2 == 0))
    test = emb.where(F.col("sample_id") % 2 == 1)
    votes = N.vote(N.knn_join(train, _test(test), 5), 5)
    return test.select(F.col("sample_id").alias("vec_id"), "label").join(
        votes.select(F.col("test_id").alias("vec_id"), "prediction", "votes"), "vec_id"
    )


def label_noise_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline samples whose 5 nearest other baseline samples mostly (4+) carry the other class."""
    scaled = _baseline_scaled(spark, base_dir).where(F.col("cohort") == BASELINE)
    nn = N.knn_join(_train(scaled), _test(scaled), 5, exclude_self=True)
    labels = scaled.select(F.col("sample_id").alias("test_id"), "label")
    disagree = nn.join(labels.hint("merge"), "test_id").groupBy("test_id", "label").agg(
        F.sum(F.when(F.col("neighbor_label") != F.col("label"), F.col("votes")).otherwise(0)).cast("int")
        .alias("disagree")
    )
    return disagree.where(F.col("disagree") >= 4).select(F.col("test_id").alias("sample_id"), "label", "disagree")


def leave_one_out_knn_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort, leave-one-out accuracy of 5-NN, scaling without the held-out sample."""
    df = usable(spark, base_dir)
    with_inv = with_features(S.leave_one_out_ranges(df, ["cohort"]))
    train = _train(with_features(df), ["cohort"])
    test = with_inv.select("cohort", F.col("sample_id").alias("test_id"), "features", "inv_range")
    votes = N.vote(N.knn_join(train, test, 5, group=["cohort"], exclude_self=True), 5, ["cohort"])
    labelled = votes.join(df.select("cohort", F.col("sample_id").alias("test_id"), "label").hint("merge"), ["cohort", "test_id"])
    return labelled.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).cast("long").alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def cohort_holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train 3-NN on the baseline cohort and report all metrics for each other cohort."""
    _, test, nn = _baseline_classifier(spark, base_dir, 3)
    votes = N.vote(nn, 3)
    scored = test.select(F.col("sample_id").alias("test_id"), "cohort", "label").join(votes.hint("merge"), "test_id")
    out = M.metrics_with_auc(scored, ["cohort"])
    return out.select("cohort", *M.COUNTS, *M.RATES, "auc")


def evaluate_each(samples: DataFrame, group: str, k: int = 3, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """One holdout evaluation for every ``group``, scaled by and searched in the group's own training rows only.

    ``samples`` (``group``, sample_id, label, the features) may hold any number
    of groups, from a single row to most of the table: small ones share tasks and
    large ones are searched in blocks. Returns ``group``, n_samples, n_test, counts and metrics.
    """
    split = materialize(SP.holdout_per_group(samples, [group], test_size, seed))
    scaled = S.apply(split, S.fit(split.where("not is_test"), [group]), [group])
    test = scaled.where("is_test")
    votes = N.vote(N.knn_join(_train(scaled.where("not is_test"), [group]), _test(test, [group]), k, group=[group]), k, [group])
    scored = test.select(group, F.col("sample_id").alias("test_id"), "label").join(votes.hint("merge"), [group, "test_id"])
    sizes = split.groupBy(group).agg(F.max("n_samples").alias("n_samples"), F.count_if("is_test").alias("n_test"))
    return M.metrics_or_empty(sizes, scored, [group])


def evaluate_delivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well 3-NN does within each delivered file alone: clean the file, hold out 30% and score them."""
    rows = intake.ingest_tagged(spark, base_dir, copies=True)
    samples = I.first_per_id(rows, ["source_order"], [*FEATURES, "label"], key=("file_id", "id")).withColumnRenamed("id", "sample_id")
    formats = I.with_format(table(spark, base_dir, "source_files")).select("file_id", F.col("ext").alias("format"))
    found = evaluate_each(samples.drop("source_order"), "file_id").join(formats, "file_id")
    return found.select("file_id", "format", "n_samples", "n_test", *M.COUNTS, *M.RATES, "auc")


def backtest_months(samples: DataFrame, k: int = 3) -> DataFrame:
    """For each UTC month of entered_at, k-NN trained on all earlier months' samples and tested on its own.

    All months share one search: training rows are sent out once, unscaled, and a
    test row brings the ranges of its month's training side and the month it may
    look back from. Months with fewer than ``k`` training rows are left out.
    """
    month = F.trunc(utc_date("entered_at"), "month")
    rows = with_features(samples.withColumn("month", month)).withColumn("since", F.unix_date("month"))
    per_month = S.fit(rows, ["month"]).join(rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_test")), "month")
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)  # over one row per month
    spans = [F.max(f"max_{f}").over(earlier) - F.min(f"min_{f}").over(earlier) for f in FEATURES]
    inverse = F.transform(F.array(*spans), lambda span: F.when(span > 0, 1 / span).otherwise(F.lit(0.0)))
    months = materialize(per_month.select("month", F.sum("n_test").over(earlier).alias("n_train"), "n_test", inverse.alias("inv_range")).where(F.col("n_train") >= k))

    test = rows.join(months.select("month", "inv_range"), "month")
    votes = N.vote(N.knn_join(rows.select(F.col("sample_id").alias("train_id"), "label", "features", "since"),
                              test.select(F.col("sample_id").alias("test_id"), "features", "inv_range", F.col("since").alias("until")), k), k)
    scored = test.select("month", F.col("sample_id").alias("test_id"), "label").join(votes.hint("merge"), "test_id")
    return M.metrics_or_empty(months.drop("inv_range"), scored, ["month"])


def monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well 3-NN would have done each month, knowing only the samples reviewed before it."""
    return backtest_months(usable(spark, base_dir))


def feature_ablation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the baseline classifier with all features and without each one in turn.

    One search answers all ten questions: a test row asks once per feature set,
    with a weight of 0 for the feature left out, of the same training rows.
    """
    scaled = _baseline_scaled(spark, base_dir)
    test = scaled.where(F.col("cohort") != BASELINE)
    sets = F.array(*[F.struct(F.lit(out).alias("dropped"), F.array(*[F.lit(float(f != out)) for f in FEATURES]).alias("inv_range"))
                     for out in ("none", *FEATURES)])
    asked = test.select("sample_id", "label", "features", F.inline(sets))
    asked = materialize(asked.withColumn("test_id", F.concat_ws(":", "sample_id", "dropped")))
    nn = N.knn_join(_train(scaled.where(F.col("cohort") == BASELINE)), asked.select("test_id", "features", "inv_range"), 3)
    voted = asked.select("test_id", "sample_id", "label", "dropped").join(N.vote(nn, 3).hint("merge"), "test_id")
    # A sample's ten predictions side by side: the one with all features is what the others are compared with.
    same = voted.groupBy("sample_id", "label").agg(
        F.max(F.when(F.col("dropped") == "none", F.col("prediction"))).alias("usual"),
        F.collect_list(F.struct("dropped", "prediction")).alias("sets")).select("label", "usual", F.inline("sets"))
    return same.groupBy("dropped").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.count_if(F.col("prediction") != F.col("usual")).alias("changed"),
    ).select("dropped", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"), "changed")


def knn_score_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """5-NN scores of freshly ingested samples against all reviewed samples, flagging disagreement."""
    train_rows = usable(spark, base_dir)
    params = S.fit(train_rows)
    train = S.apply(train_rows, params)
    ingested = intake.ingest_landing_files(spark, base_dir)
    test = S.apply(ingested, params).select(F.col("id").alias("test_id"), "features")
    votes = N.vote(N.knn_join(_train(train), test, 5), 5)
    pred = F.when(F.col("score") > 0.5, F.lit(MALIGNANT)).otherwise(F.lit(2)).cast("int")
    out = ingested.select(F.col("id").alias("test_id"), "label").join(votes.select("test_id", "score").hint("merge"), "test_id")
    out = out.select(F.col("test_id").alias("id"), "label", pred.alias("prediction"), "score")
    return out.withColumn("agrees", F.col("prediction") == F.col("label"))


# ---- cross-validation --------------------------------------------------------------------------


def fold_neighbours(samples: DataFrame, folds: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """(tested, neighbours): fold, test_id and label of every test row, and its ``k`` nearest training rows.

    ``folds`` lists test membership (fold, sample_id, ...), each sample once; a
    fold trains on every sample of the other folds. All folds share one search:
    training rows are sent out once, unscaled, and a test row brings the ranges of
    its fold's training rows, so scaling never sees test rows.
    """
    # Spark would send all samples to every task, as their compressed file is small.
    tagged = materialize(with_features(samples.join(folds.select("fold", "sample_id").hint("merge"), "sample_id")).withColumn("held_out", F.col("fold")))
    params = S.combine_excluding(S.fit(tagged, ["fold"]), "fold", tagged.select("fold").distinct())
    test = tagged.join(F.broadcast(params.select("fold", S.inverse_ranges().alias("inv_range"))), "fold")
    nn = N.knn_join(tagged.select(F.col("sample_id").alias("train_id"), "label", "features", "held_out"),
                    test.select(F.col("sample_id").alias("test_id"), "features", "inv_range", "held_out"), k)
    return tagged.select("fold", F.col("sample_id").alias("test_id"), "label"), nn


def cross_validated_predictions(samples: DataFrame, folds: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """k, fold, sample_id, label, prediction, score for every test row of every fold."""
    tested, nn = fold_neighbours(samples, folds, k)
    labelled = tested.join(N.vote(nn, k, seed=seed).hint("merge"), "test_id")
    return labelled.select(F.lit(k).cast("int").alias("k"), F.col("fold").cast("long").alias("fold"),
                           F.col("test_id").alias("sample_id"), "label", "prediction", "score")


def cv_predictions(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """5-fold cross-validated 5-NN predictions of the usable samples, scaled per fold.

    They are written to ``out_path``, or to a new folder in the shared checkpoint folder, and read back.
    """
    samples = usable(spark, base_dir)
    found = cross_validated_predictions(samples, SP.kfold(samples, 5, 42), 5)
    return write_table(found, out_path or output_dir(spark, "predictions"))


def k_sweep_predictions(spark: SparkSession, base_dir: str, ks=(1, 3, 5, 7, 9)) -> DataFrame:
    """The predictions of cv_predictions for several k, all from one neighbour search at the largest."""
    samples = usable(spark, base_dir)
    tested, nn = fold_neighbours(samples, SP.kfold(samples, 5, 42), max(ks))
    nn = nn.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
    votes = _vote_per_k(_truncate_to_k(nn, F.col("k")), ["k"])
    labelled = votes.join(tested.hint("merge"), "test_id")
    return labelled.select("k", F.col("fold").cast("long").alias("fold"), F.col("test_id").alias("sample_id"), "label",
                           F.col("prediction").cast("int").alias("prediction"), (F.col("_pos") / F.col("k").cast("double")).alias("score"))


def nested_cv_k_selection(spark: SparkSession, base_dir: str, ks=(1, 3, 5, 7, 9)) -> DataFrame:
    """Per outer fold, k chosen by an inner 5-fold CV, and the outer accuracy with that k.

    All inner folds of all outer folds form one plan: the inner split is
    computed per outer training set, groups are (outer fold, inner fold), and
    one neighbour search at max(k) serves every candidate k.
    """
    samples = usable(spark, base_dir)
    outer = SP.kfold(samples, 5, 42).select(F.col("fold").alias("outer"), "sample_id")
    outer_folds = outer.select("outer").distinct()
    train_sets = samples.join(outer, "sample_id").withColumnRenamed("outer", "_own").join(
        F.broadcast(outer_folds), F.col("outer") != F.col("_own")
    ).drop("_own")
    kmax = max(ks)
    # Inner folds: shuffled 5-fold of each outer training set (seed 43), by exact rank within the set.
    from ..functions.hashing import seeded_hash
    from ..operators.ordering import fold_of_rank, positions

    keyed = train_sets.withColumn("_h", seeded_hash(43, 0, F.col("sample_id")))
    ranked = positions(keyed, ["_h", "sample_id"], group=["outer"], name="_rank")
    sizes = train_sets.groupBy("outer").agg(F.count(F.lit(1)).alias("_m"))
    inner = ranked.join(F.broadcast(sizes), "outer").withColumn(
        "inner", fold_of_rank(F.col("_rank"), F.col("_m"), F.lit(5)) + 1
    )
    inner = inner.withColumn("cell", F.col("outer") * 100 + F.col("inner"))
    folds = inner.select(F.col("cell").alias("fold"), "sample_id")
    members = inner.select(F.col("cell").alias("fold"), "outer", "sample_id", *FEATURES, "label")
    tagged = members
    all_cells = folds.select("fold").distinct().withColumn("_outer", F.floor(F.col("fold") / 100))
    # Inner parameters: min/max over the other inner folds of the same outer fold.
    per_cell = S.fit(tagged, ["fold"])
    other = per_cell.withColumnRenamed("fold", "_other")
    pairs = all_cells.join(other, (F.col("fold") != F.col("_other")) & (F.floor(F.col("_other") / 100) == F.col("_outer")))
    aggs = []
    for f in FEATURES:
        aggs += [F.min(f"min_{f}").alias(f"min_{f}"), F.max(f"max_{f}").alias(f"max_{f}")]
    params = pairs.groupBy("fold").agg(*aggs)
    test = S.apply(tagged, params, ["fold"])
    train_rows = tagged.withColumnRenamed("fold", "_own").join(
        F.broadcast(all_cells), (F.col("fold") != F.col("_own")) & (F.floor(F.col("_own") / 100) == F.col("_outer"))
    ).drop("_own", "_outer")
    train = S.apply(train_rows, params, ["fold"])
    nn = N.knn_join(_train(train, ["fold"]), _test(test, ["fold"]), kmax, group=["fold"])
    inner_acc = _accuracy_by_k(nn, test, ks)
    inner_acc = inner_acc.withColumn("outer", F.floor(F.col("fold") / 100).cast("long"))
    mean_acc = inner_acc.groupBy("outer", "k").agg(F.round(F.avg("accuracy"), 12).alias("acc"))
    chosen = mean_acc.groupBy("outer").agg(F.max_by("k", F.struct(F.col("acc"), -F.col("k"))).alias("chosen_k"))
    # Outer evaluation: one search at max(k), then each outer fold keeps its chosen k.
    tested, onn = fold_neighbours(samples, outer.select(F.col("outer").alias("fold"), "sample_id"), kmax)
    onn = onn.join(tested.select("test_id", "fold").hint("merge"), "test_id").join(F.broadcast(chosen.withColumnRenamed("outer", "fold")), "fold")
    limited = _truncate_to_k(onn, F.col("chosen_k"))
    votes = _vote_per_k(limited, ["fold", "chosen_k"])
    labelled = votes.join(tested.hint("merge"), ["fold", "test_id"])
    return labelled.groupBy("fold", "chosen_k").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    ).select(F.col("fold").cast("long").alias("fold"), F.col("chosen_k").cast("int").alias("chosen_k"), "n", "accuracy")


def _truncate_to_k(nn: DataFrame, k) -> DataFrame:
    """Keeps the neighbours within the first k (by weight) of a max(k) search; recounts votes."""
    before = F.col("_cum") - F.col("weight")
    w = Window.partitionBy(*[c for c in nn.columns if c in ("run_id", "fold", "k", "chosen_k")], "test_id").orderBy("rank")
    nn = nn.withColumn("_cum", F.sum("weight").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return nn.where(before < k).withColumn("votes", F.least(F.col("weight"), k - before))


def _vote_per_k(nn: DataFrame, group: list[str]) -> DataFrame:
    per_label = nn.groupBy(*group, "test_id", "neighbor_label").agg(F.sum("votes").alias("n"))
    from ..functions.hashing import seeded_hash

    tie = seeded_hash(F.lit(0), F.col("test_id"), F.col("neighbor_label"))
    return per_label.groupBy(*group, "test_id").agg(
        F.min_by("neighbor_label", F.struct(-F.col("n"), tie)).alias("prediction"),
        F.sum(F.when(F.col("neighbor_label") == MALIGNANT, F.col("n")).otherwise(0)).alias("_pos"),
    )


def _accuracy_by_k(nn: DataFrame, test: DataFrame, ks) -> DataFrame:
    """Accuracy per (fold, k) for every candidate k from one max(k) neighbour search."""
    expanded = nn.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
    limited = _truncate_to_k(expanded, F.col("k"))
    votes = _vote_per_k(limited, ["fold", "k"])
    labelled = votes.join(test.select("fold", F.col("sample_id").alias("test_id"), "label"), ["fold", "test_id"])
    return labelled.groupBy("fold", "k").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    )
