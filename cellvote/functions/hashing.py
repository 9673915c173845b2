"""Seeded, partition-independent pseudo-random numbers.

``seeded_hash(seed, a, b)`` is the first 15 hex digits of ``md5('seed:a:b')``
read as a 60-bit integer. Unlike ``rand(seed)`` it depends only on its inputs,
so splits do not change with partitioning, retries or executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(*parts) -> Column:
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    text = F.concat_ws(":", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
