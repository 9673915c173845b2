"""Spark session and checkpoint helpers.

Jobs take the session they are given. ``checkpoint_dir`` reads the shared
folder that the cluster names in ``spark.checkpoint.dir``; only when that is
unset on a local master (a laptop, a test) does it fall back to a fresh folder
of its own; a cluster without a shared folder is an error.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


# Session settings the jobs are tuned for. Constraint propagation is off
# because the ingest plans project many aliased cleaning expressions, and
# Spark's constraint inference grows combinatorially with them once a join
# follows (planning took minutes on the full ingest); it only adds inferred
# IsNotNull filters, which the jobs already state where they matter.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cellvote") -> SparkSession:
    """A local session configured the way the jobs expect: UTC, AQE, no UI."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="cellvote-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where one intermediate feeds several branches that must see exactly
    the same rows (positions, nondeterministic ids), and to survive executor
    loss without recomputing a long plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's output under the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/cellvote-output/{name}-{uuid.uuid4().hex[:12]}"
