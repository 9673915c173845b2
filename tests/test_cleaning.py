"""Cleaning rules for delivered cells, on made-up cells including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellvote.functions import cleaning as C
from cellvote.operators import ingest as I
from cellvote.plans.intake import TRIAGE
from cellvote.spec import SAMPLES

FEATURE_CASES = [
    ("3", 3), (" 3 ", 3), ("\t7\t", 7), ("3,5", 4), ("2.5", 2), ("3.5", 4), ("4.0", 4), ("10.5", 10),
    ("1e1", 10), ("0.5", None), ("0", None), ("11", None), ("-1", None), ("inf", None), ("nan", None),
    ("5d", None), ("0x1p2", None), ("1_0", None), ("３", None), ("abc", None), ("?", None), ("", None),
    ("   ", None), (None, None),
]
LABEL_CASES = [
    ("2", 2), ("4", 4), ("benign", 2), (" Benign\t", 2), ("MALIGNANT", 4), ("maligant", 4), ("non-malignant", 4),
    ("2.0", 2), ("4.0", 4), ("2,0", None), ("3", None), ("unknown", None), ("", None), (None, None),
    ("benign tumour", None),
]
ID_CASES = [
    ("1016310", 1016310), (" 1016310 ", 1016310), ("1016310.0", 1016310), ("12.7", 12), ("-5.9", -5),
    ("n/a", None), ("123a", None), ("", None), (None, None), ("99999999999999999999999", None),
]


def apply(spark, cases, fn):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, cell string")
    got = dict(df.select("i", fn(F.col("cell")).alias("v")).collect())
    return [got[i] for i in range(len(cases))]


def parsed(spark, cases, column, spec=SAMPLES):
    """The cases as cells of one column, parsed the way delivered lines are; the other cells are empty."""
    rows = [(i, [cell if c == column else None for c in spec.columns]) for i, (cell, _) in enumerate(cases)]
    return I.parse_cells(spark.createDataFrame(rows, "i int, cells array<string>"), ["i"], spec)


@pytest.mark.parametrize("cases,column", [(FEATURE_CASES, "bare_nuclei"), (LABEL_CASES, "class"), (ID_CASES, "id")])
def test_cleaning_rules(spark, cases, column):
    got = dict(parsed(spark, cases, column).select("i", f"val_{column}").collect())
    assert [got[i] for i in range(len(cases))] == [expected for _, expected in cases]


def test_kinds_of_failing_cells(spark):
    cases = [("3", "ok"), (" ", None), (None, None), ("abc", "unparsable"), ("11", "out_of_range")]
    found = I.cell_statuses(parsed(spark, cases, "mitoses")).where("canonical = 'mitoses'").collect()
    assert sorted(r["kind"] for r in found) == sorted(kind for _, kind in cases if kind)  # lines without any text are blank


def test_rules_of_another_schema(spark):
    cells = [("0", 0), ("12,4", 12), ("12.5", 12), ("13", None), ("-0.5", 0), ("-1", None)]
    classes = [("benign", 0), (" MALIGNANT ", 1), ("non-malignant", None), ("4.0", 1), ("3", 2), ("Unknown", 2), ("1", None)]
    for cases, column in ((cells, "bland_chromatin"), (classes, "class")):
        got = dict(parsed(spark, cases, column, TRIAGE).select("i", f"val_{column}").collect())
        assert [got[i] for i in range(len(cases))] == [expected for _, expected in cases]


def test_record_rules_truncate_and_match_words_exactly(spark):
    assert apply(spark, [("3.7", 3), ("10.9", 10), ("0.9", None), ("x", None)], C.record_feature_value) == [
        3, 10, None, None]
    assert apply(spark, [("malignant", 4), ("non-malignant", None), ("2", 2)], C.record_label_value) == [4, None, 2]
