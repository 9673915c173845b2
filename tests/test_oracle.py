"""Every job that has reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest stored scale and on the copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from cellvote.plans import evaluation, intake, samples, scoring
from cellvote.plans.sql import reference_sql
from cellvote.streaming import jobs

from .compare import assert_same, duckdb_frame

MODULES = (scoring, samples, intake, evaluation, jobs)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def folders() -> list[str]:
    root = os.environ["TEST_DATA_DIR"]
    return [d for d in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(d)]


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, folder, name):
    expected = duckdb_frame(folder, reference_sql()[name])
    assert_same(job(name)(spark, folder), expected)
