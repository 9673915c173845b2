"""Streams reach the batch result, and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import os
import tempfile

from cellvote.operators import metrics as M
from cellvote.plans import intake
from cellvote.sources.tables import table
from cellvote.streaming import jobs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_scored_case_stream_equals_batch_and_survives_restart(spark, data_dir):
    work = tempfile.mkdtemp(prefix="cellvote-stream-")
    first = rows(jobs.scored_case_metrics_stream(spark, data_dir, work))
    batch = M.confusion_counts(table(spark, data_dir, "scored_cases"), ["run_id", "k"])
    assert [r[:6] for r in first] == rows(batch)
    assert rows(jobs.scored_case_metrics_stream(spark, data_dir, work)) == first


def test_ingest_stream_equals_batch_ingest_and_restarts(spark, data_dir):
    work = tempfile.mkdtemp(prefix="cellvote-stream-")
    streamed = rows(jobs.ingest_stream(spark, data_dir, work))
    assert streamed == rows(intake.ingest_landing_files(spark, data_dir))
    assert rows(jobs.ingest_stream(spark, data_dir, work)) == streamed
    assert os.path.isdir(os.path.join(work, "quarantine"))
