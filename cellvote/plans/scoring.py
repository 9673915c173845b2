"""Jobs that score kept predictions and summarise evaluation runs.

They read ``scored_cases`` (test predictions kept from evaluation runs) and
``eval_runs`` (the requests), and build every report the evaluation prints:
confusion counts, rates, ROC/AUC, fold statistics, k sweeps and the best k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators import reports as R
from ..sources.tables import table


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "scored_cases")


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "eval_runs")


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """tn, fp, fn, tp per (run_id, k, fold) present in the predictions."""
    return M.confusion_counts(_scored(spark, base_dir), R.RUN_K_FOLD)


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rates per (run_id, k) over all its predictions pooled."""
    counts = M.confusion_counts(_scored(spark, base_dir), R.RUN_K)
    return counts.select(*R.RUN_K, *M.rate_columns())


def auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC per (run_id, k, fold), equal scores grouped, null scores ignored."""
    return M.auc(_scored(spark, base_dir), R.RUN_K_FOLD)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points per (run_id, k, fold), the origin first."""
    return M.roc_curve(_scored(spark, base_dir), R.RUN_K_FOLD)


def all_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, rates and AUC per (run_id, k) pooled over folds; AUC null without scores."""
    df = M.metrics_with_auc(_scored(spark, base_dir), R.RUN_K)
    return df.select(*R.RUN_K, *M.COUNTS, *M.RATES, "auc")


def cv_fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """All metrics for every fold 1..n_splits of every run and k, empty folds included."""
    return R.fold_metrics(_scored(spark, base_dir), _runs(spark, base_dir))


def cv_metric_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population std of each metric over the folds of a run and k."""
    return R.metric_stats(cv_fold_metrics(spark, base_dir))


def cv_pooled_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts summed over folds, as a 2x2 true-by-predicted grid."""
    return R.pooled_confusion_grid(_scored(spark, base_dir))


def cv_pooled_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC over all folds pooled, with the mean per-fold AUC beside each point."""
    scored = _scored(spark, base_dir)
    folds = R.fold_metrics(scored, _runs(spark, base_dir))
    return R.pooled_roc(scored, folds).select(*R.RUN_K, "point", "threshold", "fpr", "tpr", "mean_fold_auc")


def accuracy_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of the fold accuracies of each run and k."""
    return R.accuracy_box_stats(cv_fold_metrics(spark, base_dir))


def accuracy_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-width histogram of the fold accuracies of each run and k."""
    return R.accuracy_histogram(cv_fold_metrics(spark, base_dir))


def k_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the six metrics over folds for every k a run tried."""
    return R.k_sweep(cv_fold_metrics(spark, base_dir))


def best_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the k with the best mean accuracy and the k with the lowest mean error."""
    return R.best_k(k_sweep(spark, base_dir))


def select_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics each run asked to report, with their place in report order."""
    return R.selected_metrics(_runs(spark, base_dir))


def normalize_strategy_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested strategy name mapped to its canonical strategy, or flagged unknown."""
    return R.strategy_names(_runs(spark, base_dir))


def cv_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per run and k."""
    return R.summary(_scored(spark, base_dir), _runs(spark, base_dir))


def metric_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five headline metrics per run and k as rows, for a comparison chart."""
    return R.metric_comparison(cv_summary(spark, base_dir))


def bootstrap_accuracy_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap 95% interval of accuracy per run and k from kept predictions."""
    return R.bootstrap_accuracy_interval(_scored(spark, base_dir))
