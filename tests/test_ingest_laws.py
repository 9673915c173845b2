"""Laws of the ingest: coverage, order independence, and agreement between the ingest paths."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cellvote.operators import ingest as I
from cellvote.plans import intake
from cellvote.sources.tables import table
from cellvote.spec import CANONICAL_COLUMNS, SAMPLES


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_and_quarantine_cover_non_blank_lines_without_overlap(spark, data_dir):
    clean = intake.clean_intake_rows(spark, data_dir).select("file_id", "line_no")
    bad = intake.quarantine_invalid_rows(spark, data_dir).select("file_id", "line_no")
    assert clean.join(bad, ["file_id", "line_no"]).count() == 0
    parsed = I.parsed_lines(table(spark, data_dir, "source_files"), table(spark, data_dir, "intake_rows"))
    blank = F.lit(True)
    for c in CANONICAL_COLUMNS:
        blank = blank & F.col(f"miss_{c}")
    non_blank = parsed.where(~blank).select("file_id", "line_no")
    assert rows(clean.unionByName(bad)) == rows(non_blank)


def test_ingest_does_not_depend_on_input_partitioning(spark, data_dir):
    files = table(spark, data_dir, "source_files")
    lines = table(spark, data_dir, "intake_rows")
    records = table(spark, data_dir, "loose_records")
    a = I.keep_first_valid(I.ingest_rows(I.clean_lines(I.parsed_lines(files, lines)),
                                         I.records_to_samples(records, files)))
    b = I.keep_first_valid(I.ingest_rows(I.clean_lines(I.parsed_lines(files.repartition(3), lines.repartition(11))),
                                         I.records_to_samples(records.repartition(5), files)))
    assert rows(a.drop("received_at")) == rows(b.drop("received_at"))


def test_lines_are_not_broadcast_to_their_files(spark, data_dir, capsys):
    I.resolved_lines(table(spark, data_dir, "source_files"), table(spark, data_dir, "intake_rows"), copies=True).explain()
    last_join = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "ShuffledHashJoin" in last_join and "BuildRight" in last_join


def test_header_cells_and_records_are_not_broadcast(spark, data_dir, capsys):
    files = table(spark, data_dir, "source_files")
    I.resolve_columns(files).explain()
    I.typed_records(table(spark, data_dir, "loose_records"), files).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_table_grown_by_batches_equals_whole_ingest_and_reruns_add_nothing(spark, data_dir, tmp_path):
    whole = rows(intake.ingest_landing_files(spark, data_dir).drop("source_order"))
    dates = [r[0] for r in intake.append_new_ids(spark, data_dir).select("batch_date").distinct().orderBy("batch_date").collect()]
    path = str(tmp_path / "samples")
    early = rows(intake.append_new_ids(spark, data_dir, path, until=dates[len(dates) // 2]))
    assert 0 < len(early) < len(whole)
    grown = rows(intake.append_new_ids(spark, data_dir, path))
    assert [r[:-1] for r in grown] == whole and set(early) <= set(grown)
    stored = sorted(str(p) for p in tmp_path.rglob("*.parquet"))
    assert rows(intake.append_new_ids(spark, data_dir, path)) == grown
    assert sorted(str(p) for p in tmp_path.rglob("*.parquet")) == stored


def test_ingest_run_writes_its_tables_and_replaces_none(spark, data_dir, tmp_path):
    out = str(tmp_path / "run")
    samples = rows(intake.run_ingest(spark, data_dir, out))
    assert rows(spark.read.parquet(f"{out}/samples")) == samples
    assert spark.read.parquet(f"{out}/quarantine").count() == intake.quarantine_invalid_rows(spark, data_dir).count() > 0
    assert spark.read.parquet(f"{out}/rejected").count() > 0
    with pytest.raises(AnalysisException):
        intake.ingest_landing_files(spark, data_dir, out)


def test_caller_schema_needs_only_its_own_columns(spark, tmp_path):
    # Made-up deliveries: file 1 lacks most features, file 2 holds cells that only the full schema rejects.
    stamp = "2024-01-0{} 00:00:00"
    files = [(1, "a.csv", ["id", "clump_thickness", "uni!", "bland_chromatin", "classtype"], None, stamp.format(2)),
             (2, "b.TSV", ["bare_nuclei", "class", "Clump Thickness", "uniformity_cell_size", "bland_chromatin", "id"], None, stamp.format(1)),
             (3, "c.csv", ["id", "class"], None, stamp.format(1))]
    lines = [(1, 1, ["10", "0", "12", "3", "malignant"]), (1, 2, ["11", "1", "1", "1", "3"]), (1, 3, ["12", "1", "1", "13", "2"]),
             (2, 1, ["?", "2", "5", "5", "5", "10"]), (2, 2, ["1", "non-malignant", "5", "5", "5", "11"]), (3, 1, ["10", "2"])]
    files = spark.createDataFrame(files, "file_id bigint, path string, header array<string>, aliases map<string,string>, received string")
    files = files.withColumn("received_at", F.col("received").cast("timestamp"))
    lines = spark.createDataFrame(lines, "file_id bigint, line_no bigint, cells array<string>")
    found = intake.first_valid_lines(files, lines, intake.TRIAGE)
    assert found.columns == ["id", "file_id", "line_no", *intake.TRIAGE.features, "label"]
    assert rows(found) == [(10, 2, 1, 5, 5, 5, 0), (11, 1, 2, 1, 1, 1, 2)]


def test_built_in_schema_gives_the_usual_first_lines(spark, data_dir):
    assert rows(intake.ingest_caller_schema(spark, data_dir, SAMPLES)) == rows(intake.dedup_keep_first(spark, data_dir))
