"""Exact dense positions without a single-partition window.

``positions`` numbers rows 0..n-1 (within optional groups) in a given order.
A global ``row_number()`` would pull every row into one task; instead rows are
range-partitioned on the order key, numbered inside each partition, and
shifted by the sizes of the earlier partitions (a table with one row per
partition and group). The numbered rows are checkpointed to the shared
checkpoint folder once, so every branch that reads them sees the same
partition layout, and a lost executor does not renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def positions(
    df: DataFrame,
    order: Sequence,
    group: Sequence[str] = (),
    name: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``: the 0-based position of each row within its group, by ``order``.

    ``order`` must make rows unique within a group (add the id as the last key).
    """
    spark = df.sparkSession
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [*[F.col(g) for g in group], *[F.col(o) if isinstance(o, str) else o for o in order]]
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    tagged = materialize(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    starts = tagged.groupBy("_part", *group).agg(F.min("_mid").alias("_start"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    starts = starts.drop("_n")
    # Ungrouped, there is one row per partition: broadcasting it spares the rows a second shuffle.
    out = tagged.join(starts if group else F.broadcast(starts), ["_part", *group])
    return out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_start")).cast("long")).drop(
        "_part", "_mid", "_start", "_offset"
    )


def fold_of_rank(rank, n, k):
    """0-based block of a 0-based rank when n rows are cut into k contiguous blocks.

    The first ``n mod k`` blocks hold ``n div k + 1`` rows, the others ``n div k``.
    ``rank``, ``n`` and ``k`` are columns.
    """
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(r + F.floor((rank - big) / q)).cast("long")
