"""Helpers to compare a Spark result with a DuckDB result or with expected rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["source_files", "intake_rows", "loose_records", "curated_samples", "eval_runs", "scored_cases",
          "embeddings"]


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "hour"):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat() + "T00:00:00"
    return v


def _cell(x):
    if isinstance(x, np.ndarray):
        x = x.tolist()
    if isinstance(x, (list, tuple)):
        return _norm(x)
    return _norm(None if pd.isna(x) else x)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_cell(x) for x in rec) for rec in df[columns].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for i, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(v)), (columns[i], x, y)
            elif isinstance(u, tuple) and isinstance(v, tuple):
                assert len(u) == len(v) and all(
                    (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(u, v)
                ), (columns[i], x, y)
            else:
                assert u == v, (columns[i], x, y)
