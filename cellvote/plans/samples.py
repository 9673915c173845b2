"""Jobs over the reviewed sample table ``curated_samples``.

Table-level operations (class counts, lookups, positions, vectors, records),
strict validation, feature profiles, and min-max scaling per cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..operators import scaling as S
from ..operators.ordering import positions
from ..session import output_dir
from ..sinks.tables import write_table
from ..sources.tables import curated, table, usable, usable_samples, with_features
from ..spec import BENIGN, CANONICAL_COLUMNS, FEATURES, MALIGNANT

BASELINE = "baseline"
CURATED_COLUMNS = ["sample_id", *FEATURES, "label", "cohort"]


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature vector (nine doubles, canonical order) per sample with all nine features."""
    df = curated(spark, base_dir)
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return with_features(df.where(cond)).select("sample_id", "features", "label")


def unpack_features(vectors: DataFrame) -> DataFrame:
    """Feature vectors back to nine integer columns, rounded half to even.

    A vector of the wrong length, or with a rounded value outside 1..10, is
    rejected (absent from the result).
    """
    rounded = [F.bround(F.element_at("features", i + 1), 0) for i in range(len(FEATURES))]
    ok = F.size("features") == len(FEATURES)
    for r in rounded:
        ok = ok & F.coalesce(r.between(1, 10), F.lit(False))
    return vectors.where(ok).select("sample_id", *[r.cast("int").alias(f) for r, f in zip(rounded, FEATURES)])


def flatten_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sample as a flat text map of its eleven fields (id, nine features, class)."""
    df = curated(spark, base_dir)
    values = [F.col("sample_id"), *[F.col(f) for f in FEATURES], F.col("label")]
    pairs = []
    for name, value in zip(CANONICAL_COLUMNS, values):
        pairs += [F.lit(name), value.cast("string")]
    return df.select("sample_id", F.create_map(*pairs).alias("record"))


def class_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples per (cohort, class) for both classes, zeros included, beside the cohort total."""
    df = curated(spark, base_dir)
    per = df.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == BENIGN).alias("_b"),
        F.count_if(F.col("label") == MALIGNANT).alias("_m"),
    )
    rows = F.array(F.struct(F.lit(BENIGN).alias("label"), F.col("_b").alias("samples")),
                   F.struct(F.lit(MALIGNANT).alias("label"), F.col("_m").alias("samples")))
    return per.select("cohort", "total", F.explode(rows).alias("c")).select(
        "cohort", F.col("c.label").cast("int").alias("label"), F.col("c.samples").cast("long").alias("samples"),
        F.col("total").cast("long").alias("total"),
    )


def samples_of_class(spark: SparkSession, base_dir: str, label: int = MALIGNANT) -> DataFrame:
    """Samples of one class (default malignant) with a boolean flag per class."""
    df = curated(spark, base_dir).where(F.col("label") == label)
    return df.select("sample_id", "label", "cohort", (F.col("label") == MALIGNANT).alias("is_malignant"),
                     (F.col("label") == BENIGN).alias("is_benign"))


def lookup_ids(samples: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``samples`` whose sample_id is among ``ids.sample_id``; repeats give one row."""
    return samples.join(ids.select("sample_id").distinct(), "sample_id", "left_semi")


def lookup_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The samples whose ids were scored in run 1; unknown ids return nothing."""
    requested = table(spark, base_dir, "scored_cases").where(F.col("run_id") == 1)
    return lookup_ids(curated(spark, base_dir), requested).select(*CURATED_COLUMNS)


def list_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sample id with its 0-based position in dataset order (entered_at, then sample_id)."""
    df = curated(spark, base_dir).select("sample_id", "entered_at")
    return positions(df, ["entered_at", "sample_id"]).select("pos", "sample_id")


def take_positions(ordered: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows at requested positions; a negative position q means q + n; repeats give one row.

    ``ordered`` has pos (0..n-1) and the row's columns; ``requests`` has
    ``position`` and ``request_order``. Each resolved position reports the
    smallest request_order that asked for it.
    """
    n = ordered.agg(F.count(F.lit(1))).first()[0]
    resolved = requests.select(
        F.when(F.col("position") < 0, F.col("position") + n).otherwise(F.col("position")).alias("pos"),
        "request_order",
    ).groupBy("pos").agg(F.min("request_order").alias("request_order"))
    return ordered.join(resolved, "pos")


def check_constraints(spark: SparkSession, base_dir: str, strict: bool = False, out_path: str | None = None) -> DataFrame:
    """Violations per rule (each feature non-null in 1..10; label 2 or 4) and an example id.

    The table is written first, to ``out_path`` or to a new folder in the shared
    checkpoint folder; with ``strict`` the run then fails if any rule is violated.
    """
    df = curated(spark, base_dir)
    aggs = []
    for f in FEATURES:
        bad = ~F.coalesce(F.col(f).between(1, 10), F.lit(False))
        aggs += [F.count_if(bad).alias(f"n_{f}"), F.min(F.when(bad, F.col("sample_id"))).alias(f"e_{f}")]
    bad_label = ~F.coalesce(F.col("label").isin(BENIGN, MALIGNANT), F.lit(False))
    aggs += [F.count_if(bad_label).alias("n_label"), F.min(F.when(bad_label, F.col("sample_id"))).alias("e_label")]
    wide = df.agg(*aggs)
    rules = [*FEATURES, "label"]
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"n_{r}").cast("long").alias("violations"),
                              F.col(f"e_{r}").alias("example_id")) for r in rules])
    result = wide.select(F.explode(rows).alias("r")).select("r.rule", "r.violations", "r.example_id")
    result = write_table(result, out_path or output_dir(spark, "violations"))
    if strict:
        total = result.agg(F.sum("violations")).first()[0] or 0
        if total > 0:
            raise ValueError(f"{total} constraint violations in the sample table")
    return result


def _long_features(df: DataFrame, keep: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    return df.select(*keep, F.explode(rows).alias("f")).select(*keep, "f.feature", "f.value")


def feature_profile_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort, class and feature: non-null count, mean, minimum and maximum."""
    df = curated(spark, base_dir).where(F.col("label").isin(BENIGN, MALIGNANT))
    long = _long_features(df, ["cohort", "label"])
    return long.groupBy("cohort", "label", "feature").agg(
        F.count("value").alias("samples"), F.avg("value").alias("mean"),
        F.min("value").cast("int").alias("min"), F.max("value").cast("int").alias("max"),
    )


def feature_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly mean of each feature and the month's malignant share, to spot drift."""
    df = curated(spark, base_dir).where(F.col("label").isin(BENIGN, MALIGNANT)).withColumn(
        "month", F.trunc(utc_date("entered_at"), "month")
    )
    share = df.groupBy("month").agg(F.avg((F.col("label") == MALIGNANT).cast("double")).alias("malignant_share"))
    long = _long_features(df, ["month"])
    stats = long.groupBy("month", "feature").agg(F.count("value").alias("samples"), F.avg("value").alias("mean"))
    return stats.join(share, "month").select("month", "feature", "samples", "mean", "malignant_share")


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of each feature per class (rank error well under 1%)."""
    df = usable(spark, base_dir)
    long = _long_features(df, ["label"])
    qs = [0.25, 0.5, 0.75]
    per = long.groupBy("label", "feature").agg(F.percentile_approx("value", qs, 10000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return per.select("label", "feature", F.explode(pairs).alias("p")).select(
        "label", "feature", F.col("p.q").alias("q"), F.col("p.value").cast("int").alias("value")
    )


def minmax_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and feature, the minimum and maximum min-max scaling is fitted with."""
    return S.params_long(S.fit(usable(spark, base_dir), ["cohort"]), ["cohort"])


def minmax_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-baseline samples scaled with parameters fitted on the baseline cohort, unclipped."""
    df = usable(spark, base_dir)
    params = S.fit(df.where(F.col("cohort") == BASELINE))
    return S.apply(df.where(F.col("cohort") != BASELINE), params).select("sample_id", "cohort", "features")


def minmax_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable sample scaled with the parameters of its own cohort."""
    df = usable(spark, base_dir)
    return S.apply(df, S.fit(df, ["cohort"]), ["cohort"]).select("sample_id", "cohort", "features")


def minmax_per_fold(samples: DataFrame, folds: DataFrame) -> DataFrame:
    """Per fold and feature, parameters fitted on that fold's training rows only.

    ``folds`` lists test membership (fold, sample_id); a fold trains on the
    samples of every other fold. Built from per-fold aggregates, so a test
    row's value never reaches its own fold's parameters.
    """
    tagged = samples.join(folds.select("fold", "sample_id"), "sample_id")
    per_fold = S.fit(tagged, ["fold"])
    return S.params_long(S.combine_excluding(per_fold, "fold", folds.select("fold").distinct()), ["fold"])


__all__ = ["usable_samples"]
