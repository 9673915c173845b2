"""Access to the stored Parquet tables under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import FEATURES, SAMPLES


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def usable_samples(curated: DataFrame, spec=SAMPLES) -> DataFrame:
    """Reviewed samples fit for evaluation: all features present and a known class."""
    cond = F.col(spec.label).isin(*spec.classes)
    for f in spec.features:
        cond = cond & F.col(f).isNotNull()
    return curated.where(cond)


def with_features(df: DataFrame, spec=SAMPLES, name: str = "features") -> DataFrame:
    """Adds the feature vector (array<double> in canonical order)."""
    return df.withColumn(name, F.array(*[F.col(f).cast("double") for f in spec.features]))


def curated(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "curated_samples")


def usable(spark: SparkSession, base_dir: str, cohort: str | None = None) -> DataFrame:
    df = usable_samples(curated(spark, base_dir))
    if cohort is not None:
        df = df.where(F.col("cohort") == cohort)
    return df


__all__ = ["table", "usable_samples", "with_features", "curated", "usable", "FEATURES"]
