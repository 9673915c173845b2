"""Tables and report files that jobs leave behind."""

from __future__ import annotations

import pytest

from cellvote.plans import samples


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_strict_constraints_fail_after_the_table_is_written(spark, data_dir, tmp_path):
    path = str(tmp_path / "violations")
    with pytest.raises(ValueError, match="violations"):
        samples.check_constraints(spark, data_dir, strict=True, out_path=path)
    assert rows(spark.read.parquet(path)) == rows(samples.check_constraints(spark, data_dir))
