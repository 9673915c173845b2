"""Min-max scaling fitted per group and applied without clipping.

A parameter table has one row per group (cohort, fold) holding the minimum
and maximum of every feature. It is an aggregate of the samples, bounded by
the number of groups, so it is broadcast to the samples it scales. A feature
whose range is not positive scales to 0 for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import FEATURES


def fit(df: DataFrame, group: Sequence[str] = (), features: Sequence[str] = FEATURES) -> DataFrame:
    """Per group: ``min_<f>`` and ``max_<f>`` (doubles) of every feature."""
    aggs = []
    for f in features:
        aggs += [F.min(F.col(f).cast("double")).alias(f"min_{f}"), F.max(F.col(f).cast("double")).alias(f"max_{f}")]
    return df.groupBy(*group).agg(*aggs)


def params_long(params: DataFrame, group: Sequence[str] = (), features: Sequence[str] = FEATURES) -> DataFrame:
    """Parameter table in long form: group..., feature, min, max."""
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"min_{f}").alias("min"), F.col(f"max_{f}").alias("max"))
                     for f in features])
    return params.select(*group, F.explode(rows).alias("p")).select(*group, "p.feature", "p.min", "p.max")


def scaled(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo), or 0 when the range is not positive."""
    rng = hi - lo
    return F.when(rng > 0, (x.cast("double") - lo) / rng).otherwise(F.lit(0.0))


def apply(
    df: DataFrame,
    params: DataFrame,
    group: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    name: str = "features",
) -> DataFrame:
    """Adds ``name``: the scaled feature vector, using the parameters of the row's group."""
    # One row is always broadcast; a table with a row per group may be long, so there the join is Spark's choice.
    joined = df.join(params, list(group)) if group else df.crossJoin(F.broadcast(params))
    vec = F.array(*[scaled(F.col(f), F.col(f"min_{f}"), F.col(f"max_{f}")) for f in features])
    drop = [c for f in features for c in (f"min_{f}", f"max_{f}")]
    return joined.withColumn(name, vec).drop(*drop)


def combine_excluding(per_part: DataFrame, part: str, parts: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Parameters of "all parts but p" for every part p, from per-part parameters.

    Used for K-fold scaling: the training side of fold f is every other fold,
    so its min is the min over the other folds' mins. Works on the K x K table
    of per-fold aggregates, never on sample rows.
    """
    other = per_part.withColumnRenamed(part, "_other")
    pairs = parts.select(F.col(part)).join(other, F.col(part) != F.col("_other"))
    aggs = []
    for f in features:
        aggs += [F.min(f"min_{f}").alias(f"min_{f}"), F.max(f"max_{f}").alias(f"max_{f}")]
    return pairs.groupBy(part).agg(*aggs)


def inverse_ranges(features: Sequence[str] = FEATURES) -> Column:
    """1 / (max - min) of each feature in a parameter table, or 0 when the range is not positive."""
    spans = F.array(*[F.col(f"max_{f}") - F.col(f"min_{f}") for f in features])
    return F.transform(spans, lambda span: F.when(span > 0, 1 / span).otherwise(F.lit(0.0)))


def leave_one_out_ranges(df: DataFrame, group: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds ``inv_range``: per row, 1 / (max - min) of each feature over the other rows of its group.

    Removing one row changes a feature's minimum only if that row holds it
    alone; then the next larger value takes over (likewise for the maximum).
    Four aggregates per feature and group give every row's parameters, with
    no n x n table. A range that is not positive gives 0.
    """
    stats = []
    for f in features:
        x = F.col(f).cast("double")
        stats += [F.min(x).alias(f"_mn_{f}"), F.max(x).alias(f"_mx_{f}")]
    first = df.groupBy(*group).agg(*stats)
    joined = df.join(F.broadcast(first), list(group))
    second = []
    for f in features:
        x = F.col(f).cast("double")
        second += [
            F.count_if(x == F.col(f"_mn_{f}")).alias(f"_cmn_{f}"),
            F.min(F.when(x > F.col(f"_mn_{f}"), x)).alias(f"_mn2_{f}"),
            F.count_if(x == F.col(f"_mx_{f}")).alias(f"_cmx_{f}"),
            F.max(F.when(x < F.col(f"_mx_{f}"), x)).alias(f"_mx2_{f}"),
        ]
    stats2 = joined.groupBy(*group).agg(*second)
    full = joined.join(F.broadcast(stats2), list(group))
    inv = []
    for f in features:
        x = F.col(f).cast("double")
        lo = F.when((x == F.col(f"_mn_{f}")) & (F.col(f"_cmn_{f}") == 1), F.col(f"_mn2_{f}")).otherwise(F.col(f"_mn_{f}"))
        hi = F.when((x == F.col(f"_mx_{f}")) & (F.col(f"_cmx_{f}") == 1), F.col(f"_mx2_{f}")).otherwise(F.col(f"_mx_{f}"))
        rng = hi - lo
        inv.append(F.when(rng > 0, F.lit(1.0) / rng).otherwise(F.lit(0.0)))
    helper = [c for c in full.columns if c.startswith("_")]
    return full.withColumn("inv_range", F.array(*inv)).drop(*helper)
