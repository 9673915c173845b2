"""Report tables over kept predictions: per-fold metrics, summaries, k sweeps.

Inputs are the prediction table (run_id, k, fold, sample_id, label,
prediction, score) and the run requests (run_id, strategy, n_splits, metrics,
...). The fold grid comes from the requests, so folds without predictions
still appear and score as empty folds. All heavy work is one grouped
aggregation of the predictions; everything after it runs on tables with one
row per (run, k, fold) or fewer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import canonical_strategy, metric_position
from ..spec import METRICS
from . import metrics as M

RUN_K = ["run_id", "k"]
RUN_K_FOLD = ["run_id", "k", "fold"]


def fold_grid(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Every (run, k, fold): the ks a run has predictions for, folds 1..n_splits."""
    ks = scored.select(*RUN_K).distinct()
    return ks.join(runs.select("run_id", "n_splits"), "run_id").select(
        *RUN_K, F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_splits").cast("long"))).alias("fold")
    )


def fold_metrics(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """All metrics for every cell of the fold grid; empty folds score 0 (error 1, AUC 0.5)."""
    counts = M.confusion_counts(scored, RUN_K_FOLD)
    area = M.auc(scored, RUN_K_FOLD)
    cells = fold_grid(scored, runs).join(counts, RUN_K_FOLD, "left").join(area, RUN_K_FOLD, "left")
    cells = cells.select(*RUN_K_FOLD, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in M.COUNTS],
                         F.coalesce(F.col("auc"), F.lit(0.5)).alias("auc"))
    return cells.select(*RUN_K_FOLD, *M.COUNTS, *M.rate_columns(), "auc")


def metric_stats(folds: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each metric over the folds of a run and k."""
    long = folds.unpivot(RUN_K, list(METRICS), "metric", "value")
    return long.groupBy(*RUN_K, "metric").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )


def selected_metrics(runs: DataFrame) -> DataFrame:
    """(run_id, metric, position) for every metric a run asked for, in report order.

    Names compare lower-cased and trimmed; a null list or one holding ``all``
    selects all six; unknown names are ignored.
    """
    names = F.transform(F.col("metrics"), lambda m: F.lower(F.trim(m)))
    wants_all = F.col("metrics").isNull() | F.array_contains(names, "all")
    chosen = F.when(wants_all, F.array(*[F.lit(m) for m in METRICS])).otherwise(names)
    exploded = runs.select("run_id", F.explode(chosen).alias("metric"))
    return (
        exploded.select("run_id", "metric", metric_position(F.col("metric")).alias("position"))
        .where(F.col("position").isNotNull())
        .distinct()
    )


def strategy_names(runs: DataFrame) -> DataFrame:
    strategy = canonical_strategy(F.col("strategy"))
    return runs.select(
        "run_id", F.col("strategy").alias("strategy_raw"), strategy.alias("strategy"),
        strategy.isNotNull().alias("valid"),
    )


def k_sweep(folds: DataFrame) -> DataFrame:
    """Mean of each of the six metrics over folds for every (run, k)."""
    return folds.groupBy(*RUN_K).agg(*[F.avg(m).alias(m) for m in METRICS])


def best_k(sweep: DataFrame) -> DataFrame:
    """Per run the k with the highest mean accuracy and the k with the lowest mean error.

    Means are rounded to 12 places first so summation order cannot break a
    tie; ties go to the smallest k.
    """
    acc = F.round("accuracy", 12)
    err = F.round("error_rate", 12)
    rounded = sweep.select("run_id", "k", acc.alias("acc"), err.alias("err"))
    return rounded.groupBy("run_id").agg(
        F.max_by("k", F.struct(F.col("acc"), -F.col("k"))).alias("best_k_accuracy"),
        F.max("acc").alias("best_accuracy"),
        F.min_by("k", F.struct(F.col("err"), F.col("k"))).alias("best_k_error"),
        F.min("err").alias("best_error"),
    )


def summary(scored: DataFrame, runs: DataFrame, folds: DataFrame | None = None) -> DataFrame:
    """One row per (run, k): settings, prediction count, mean/std per selected metric, counts."""
    folds = fold_metrics(scored, runs) if folds is None else folds
    stats = metric_stats(folds)
    chosen = selected_metrics(runs).select("run_id", "metric", F.lit(True).alias("_sel"))
    stats = stats.join(chosen, ["run_id", "metric"], "left")
    wide = stats.groupBy(*RUN_K).agg(
        *[F.max(F.when(F.col("_sel") & (F.col("metric") == m), F.col("mean"))).alias(f"avg_{m}") for m in METRICS],
        *[F.max(F.when(F.col("_sel") & (F.col("metric") == m), F.col("std"))).alias(f"std_{m}") for m in METRICS],
    )
    pooled = folds.groupBy(*RUN_K).agg(*[F.sum(c).cast("long").alias(c) for c in M.COUNTS])
    n_samples = scored.groupBy(*RUN_K).agg(F.count(F.lit(1)).alias("n_samples"))
    settings = runs.select("run_id", canonical_strategy(F.col("strategy")).alias("strategy"),
                           F.col("n_splits").cast("int").alias("n_splits"))
    columns = []
    for m in METRICS:
        columns += [f"avg_{m}", f"std_{m}"]
    return (
        pooled.join(settings, "run_id").join(n_samples, RUN_K, "left").join(wide, RUN_K, "left")
        .select(*RUN_K, "strategy", "n_splits", F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
                *columns, *M.COUNTS)
    )


def metric_comparison(summary_rows: DataFrame) -> DataFrame:
    """Five headline metrics (no AUC) as rows; a metric the run did not select reads 0.0."""
    five = [m for m in METRICS if m != "auc"]
    wide = summary_rows.select(*RUN_K, *[F.coalesce(F.col(f"avg_{m}"), F.lit(0.0)).alias(m) for m in five])
    return wide.unpivot(RUN_K, five, "metric", "value")


def pooled_confusion_grid(scored: DataFrame) -> DataFrame:
    """Counts summed over folds as a 2x2 true-by-predicted grid, zeros included."""
    counts = M.confusion_counts(scored, RUN_K)
    return counts.select(
        *RUN_K,
        F.explode(F.array(
            F.struct(F.lit(2).alias("actual"), F.lit(2).alias("predicted"), F.col("tn").alias("count")),
            F.struct(F.lit(2).alias("actual"), F.lit(4).alias("predicted"), F.col("fp").alias("count")),
            F.struct(F.lit(4).alias("actual"), F.lit(2).alias("predicted"), F.col("fn").alias("count")),
            F.struct(F.lit(4).alias("actual"), F.lit(4).alias("predicted"), F.col("tp").alias("count")),
        )).alias("cell"),
    ).select(*RUN_K, "cell.actual", "cell.predicted", F.col("cell.count").cast("long").alias("count"))


def pooled_roc(scored: DataFrame, folds: DataFrame) -> DataFrame:
    """ROC over all folds pooled, each point carrying the mean per-fold AUC."""
    curve = M.roc_curve(scored, RUN_K)
    mean_auc = folds.groupBy(*RUN_K).agg(F.avg("auc").alias("mean_fold_auc"))
    return curve.join(mean_auc, RUN_K, "left")


def accuracy_box_stats(folds: DataFrame) -> DataFrame:
    """Mean, median, population std, linear-interpolated quartiles, 1.5 IQR whiskers, outliers."""
    acc = folds.select(*RUN_K, "accuracy")
    q = acc.groupBy(*RUN_K).agg(
        F.avg("accuracy").alias("mean"),
        F.percentile("accuracy", 0.5).alias("median"),
        F.stddev_pop("accuracy").alias("std"),
        F.percentile("accuracy", 0.25).alias("q1"),
        F.percentile("accuracy", 0.75).alias("q3"),
    )
    low = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    high = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    fences = q.select(*RUN_K, low.alias("_low"), high.alias("_high"))
    whiskers = acc.join(fences, RUN_K).groupBy(*RUN_K).agg(
        F.min(F.when(F.col("accuracy") >= F.col("_low"), F.col("accuracy"))).alias("whisker_low"),
        F.max(F.when(F.col("accuracy") <= F.col("_high"), F.col("accuracy"))).alias("whisker_high"),
        F.count_if((F.col("accuracy") < F.col("_low")) | (F.col("accuracy") > F.col("_high"))).cast("long")
        .alias("outliers"),
    )
    return q.join(whiskers, RUN_K).select(*RUN_K, "mean", "median", "std", "q1", "q3",
                                          "whisker_low", "whisker_high", "outliers")


def accuracy_histogram(folds: DataFrame) -> DataFrame:
    """min(10, m) equal-width bins of fold accuracies; the last bin is closed; empty bins count 0."""
    acc = folds.select(*RUN_K, "accuracy")
    rng = acc.groupBy(*RUN_K).agg(
        F.count(F.lit(1)).alias("m"), F.min("accuracy").alias("lo"), F.max("accuracy").alias("hi")
    )
    same = F.col("lo") == F.col("hi")
    rng = rng.select(
        *RUN_K,
        F.least(F.lit(10), F.col("m")).cast("int").alias("bins"),
        F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    edges = rng.select(*RUN_K, "bins", "lo", "hi", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    edges = edges.select(
        *RUN_K, "bins", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == F.col("bins"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
        .alias("upper"),
    )
    inside = (F.col("accuracy") >= F.col("lower")) & (
        (F.col("accuracy") < F.col("upper")) | ((F.col("bin") == F.col("bins")) & (F.col("accuracy") <= F.col("upper")))
    )
    hits = edges.join(acc, RUN_K, "left").groupBy(*RUN_K, "bin", "lower", "upper").agg(
        F.count_if(F.coalesce(inside, F.lit(False))).cast("long").alias("count")
    )
    return hits.select(*RUN_K, F.col("bin").cast("int").alias("bin"), "lower", "upper", "count")


def _binomial_interval(pdf: pd.DataFrame) -> pd.DataFrame:
    """Percentiles of resampled accuracy in the limit of infinitely many resamples.

    Resampling m rows with replacement makes the number correct binomial
    (m, c/m), so the limit percentiles are binomial quantiles divided by m.
    Only a +-12 standard deviation window of the distribution is evaluated.
    """
    out = []
    for row in pdf.itertuples(index=False):
        m, c = int(row.m), int(row.correct)
        p = c / m
        if c in (0, m):
            out.append((row.run_id, row.k, p, p, p))
            continue
        sd = math.sqrt(m * p * (1 - p))
        lo = max(0, int(m * p - 12 * sd) - 2)
        hi = min(m, int(m * p + 12 * sd) + 2)
        j = np.arange(lo, hi + 1, dtype=np.float64)
        log_pmf = (math.lgamma(m + 1) - np.array([math.lgamma(x + 1) + math.lgamma(m - x + 1) for x in j])
                   + j * math.log(p) + (m - j) * math.log1p(-p))
        cdf = np.cumsum(np.exp(log_pmf))

        def quantile(q: float) -> float:
            return float(j[min(int(np.searchsorted(cdf, q, side="left")), len(j) - 1)]) / m

        out.append((row.run_id, row.k, p, quantile(0.025), quantile(0.975)))
    return pd.DataFrame(out, columns=["run_id", "k", "point", "lower", "upper"])


def bootstrap_accuracy_interval(scored: DataFrame) -> DataFrame:
    """95% bootstrap interval of pooled accuracy per (run, k), plus the exact point accuracy."""
    counts = M.confusion_counts(scored, RUN_K)
    per_group = counts.select(*RUN_K, (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("m"),
                              (F.col("tn") + F.col("tp")).alias("correct"))
    return per_group.groupBy(*RUN_K).applyInPandas(
        _binomial_interval, "run_id long, k int, point double, lower double, upper double"
    )
