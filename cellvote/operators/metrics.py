"""Binary classification metrics as grouped aggregations.

Every function takes the grouping columns, so one pass scores every
(run, k, fold) at once. Class 4 is positive and any other label negative.
Counting is a hash aggregate with map-side partial aggregation; ROC and AUC
first collapse rows to one row per (group, distinct score), so the ordered
window only ever sees that compressed table, never sample rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..spec import MALIGNANT

COUNTS = ("tn", "fp", "fn", "tp")
RATES = ("accuracy", "error_rate", "sensitivity", "specificity", "geometric_mean")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0 (ANSI-safe)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(
    df: DataFrame,
    group: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    positive: int = MALIGNANT,
) -> DataFrame:
    """tn, fp, fn, tp per group; every row counts, repeats included."""
    y = F.coalesce(F.col(label) == positive, F.lit(False))
    p = F.coalesce(F.col(prediction) == positive, F.lit(False))
    return df.groupBy(*group).agg(
        F.count_if(~y & ~p).cast("long").alias("tn"),
        F.count_if(~y & p).cast("long").alias("fp"),
        F.count_if(y & ~p).cast("long").alias("fn"),
        F.count_if(y & p).cast("long").alias("tp"),
    )


def rate_columns() -> list[Column]:
    """Accuracy, error rate, sensitivity, specificity and geometric mean from counts."""
    tn, fp, fn, tp = (F.col(c) for c in COUNTS)
    accuracy = _ratio(tp + tn, tn + fp + fn + tp)
    sensitivity = _ratio(tp, tp + fn)
    specificity = _ratio(tn, tn + fp)
    return [
        accuracy.alias("accuracy"),
        (F.lit(1.0) - accuracy).alias("error_rate"),
        sensitivity.alias("sensitivity"),
        specificity.alias("specificity"),
        F.sqrt(sensitivity * specificity).alias("geometric_mean"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    return counts.select("*", *rate_columns())


def score_counts(
    df: DataFrame,
    group: Sequence[str],
    label: str = "label",
    score: str = "score",
    positive: int = MALIGNANT,
) -> DataFrame:
    """One row per (group, distinct non-null score) with its positive and negative rows."""
    y = F.coalesce(F.col(label) == positive, F.lit(False))
    return (
        df.where(F.col(score).isNotNull())
        .groupBy(*group, F.col(score).alias("score"))
        .agg(F.count_if(y).cast("long").alias("pos"), F.count_if(~y).cast("long").alias("neg"))
    )


def _above(per_score: DataFrame, group: Sequence[str]) -> DataFrame:
    """Adds P, N and the positives/negatives with a strictly higher score."""
    by_group = Window.partitionBy(*group)
    desc = by_group.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return per_score.select(
        "*",
        F.sum("pos").over(by_group).alias("P"),
        F.sum("neg").over(by_group).alias("N"),
        F.coalesce(F.sum("pos").over(desc), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("neg").over(desc), F.lit(0)).alias("neg_above"),
    )


def auc(
    df: DataFrame,
    group: Sequence[str],
    label: str = "label",
    score: str = "score",
    positive: int = MALIGNANT,
) -> DataFrame:
    """Area under the ROC curve per group, equal scores grouped; 0.5 when a class is absent.

    Sum over negatives of (positives scored higher + half the positives scored
    equal) / (P * N): the trapezoidal area stepping one distinct score at a
    time, independent of row order. Groups whose scores are all null are absent.
    """
    ranked = _above(score_counts(df, group, label, score, positive), group)
    area = ranked.groupBy(*group).agg(
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("_u"),
        F.first("P").alias("_p"),
        F.first("N").alias("_n"),
    )
    value = F.when((F.col("_p") == 0) | (F.col("_n") == 0), F.lit(0.5)).otherwise(
        F.col("_u") / (F.col("_p").cast("double") * F.col("_n").cast("double"))
    )
    return area.select(*group, value.alias("auc"))


def roc_curve(
    df: DataFrame,
    group: Sequence[str],
    label: str = "label",
    score: str = "score",
    positive: int = MALIGNANT,
) -> DataFrame:
    """ROC points per group: the origin, then one point per distinct score, descending.

    fpr = negatives scored >= t / N and tpr = positives scored >= t / P, a rate
    being 0 when its class is absent. ``point`` numbers the rows from 0.
    """
    ranked = _above(score_counts(df, group, label, score, positive), group)
    points = ranked.select(
        *group,
        F.col("score").alias("threshold"),
        _ratio(F.col("neg_above") + F.col("neg"), F.col("N")).alias("fpr"),
        _ratio(F.col("pos_above") + F.col("pos"), F.col("P")).alias("tpr"),
    )
    origin = ranked.select(*group).distinct().select(
        *group, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    order = Window.partitionBy(*group).orderBy(F.col("threshold").desc_nulls_first())
    return origin.unionByName(points).select(
        *group, (F.row_number().over(order) - 1).cast("int").alias("point"), "threshold", "fpr", "tpr"
    )


def metrics_with_auc(
    df: DataFrame,
    group: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    score: str | None = "score",
    positive: int = MALIGNANT,
) -> DataFrame:
    """Counts, the five rates, and AUC where scores exist (null when a group has none)."""
    counts = with_rates(confusion_counts(df, group, label, prediction, positive))
    if score is None:
        return counts.withColumn("auc", F.lit(None).cast("double"))
    area = auc(df, group, label, score, positive)
    return counts.join(area, list(group), "left")


def metrics_or_empty(groups: DataFrame, df: DataFrame, group: Sequence[str]) -> DataFrame:
    """``groups`` with counts, rates and AUC over their rows in ``df``; without any, all 0 but error_rate 1 and AUC 0.5."""
    found = groups.join(confusion_counts(df, group), list(group), "left").join(auc(df, group), list(group), "left")
    found = found.select(*groups.columns, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNTS], F.coalesce("auc", F.lit(0.5)).alias("auc"))
    return found.select(*groups.columns, *COUNTS, *rate_columns(), "auc")
