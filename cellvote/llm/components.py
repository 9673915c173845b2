"""Connected components of a link table, by alternating star contractions.

Each round rewires every link towards the smallest known id around it: first
larger neighbours move to the smallest neighbour (large star), then smaller
ones do (small star). The link table never grows, and after about log(n)
rounds every component is a star around its smallest id. Minima are combined
before the shuffle, so a hub with very many links costs no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _rewire(links: DataFrame, larger_only: bool) -> DataFrame:
    """Moves every v of ``links`` (u, v) to the smallest id around u; gives links (a, b) with a <> b, once each."""
    low = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moving = links.where("v > u") if larger_only else links
    moved = moving.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        moved = moved.unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: bigint); component is its smallest reachable id.

    Links with a null end and links of a node to itself are ignored, so a node
    without any other link is absent from the result. An empty table gives an
    empty result. Every round is checkpointed in the shared checkpoint folder.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _signature(stars)
    for _ in range(max_rounds):
        if not state[0]:
            break
        ends = stars.select(F.col("a").alias("u"), F.col("b").alias("v"))
        large = _rewire(ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v"))), larger_only=True)
        stars = materialize(_rewire(large.select(F.col("a").alias("u"), F.col("b").alias("v")), larger_only=False))
        before, state = state, _signature(stars)
        if state == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    centres = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal link tables."""
    row = links.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("s"),
    ).first()
    return row["n"], row["s"]
