"""Ingest jobs over the delivery tables.

``source_files`` is the manifest of delivered files, ``intake_rows`` holds the
cells of delimited and workbook lines by position, and ``loose_records`` the
key-value records of json deliveries. These jobs resolve, clean, quarantine
and de-duplicate them, and audit the deliveries per file and per lab.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions.dates import utc_date
from ..operators import ingest as I
from ..session import output_dir
from ..sinks.tables import append_missing, read_stored, write_table
from ..sources.tables import table
from ..spec import FEATURES, MALIGNANT, SAMPLES, Spec


def _files(spark, base_dir):
    return table(spark, base_dir, "source_files")


def _lines(spark, base_dir):
    return table(spark, base_dir, "intake_rows")


def _records(spark, base_dir):
    return table(spark, base_dir, "loose_records")


def resolve_file_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file with a header, the header position holding each canonical column."""
    return I.resolve_columns(_files(spark, base_dir))


def header_spelling_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct header spellings across deliveries and the canonical column each resolves to."""
    return I.header_spelling_catalog(_files(spark, base_dir))


def rejected_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files that cannot be loaded at all, with the reason."""
    return I.rejected(_files(spark, base_dir), _lines(spark, base_dir), _records(spark, base_dir))


def _run_dir(spark, out_dir):
    """The folder of one ingest run: the caller's, or a new one in the shared checkpoint folder."""
    return (out_dir or output_dir(spark, "ingest")).rstrip("/")


def _resolved(spark, base_dir):
    return I.parsed_lines(_files(spark, base_dir), _lines(spark, base_dir))


def clean_intake_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of loadable files that cleans into a typed sample, before de-duplication."""
    return I.clean_lines(_resolved(spark, base_dir)).select("file_id", "line_no", *I.SAMPLE_COLUMNS)


def quarantine_invalid_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-blank lines of loadable files that fail validation, with the first failing column.

    They are written as table ``quarantine`` under ``out_dir``, beside the clean samples of the same run.
    """
    return write_table(I.quarantine_lines(_resolved(spark, base_dir)), f"{_run_dir(spark, out_dir)}/quarantine")


def first_valid_lines(files: DataFrame, lines: DataFrame, spec: Spec = SAMPLES) -> DataFrame:
    """Per id, the first delivered line that is valid under ``spec``."""
    clean = I.clean_lines(I.parsed_lines(files, lines, copies=True, spec=spec), spec)
    first = I.first_per_id(clean, ["received_at", "file_id", "line_no"], [*spec.features, "label"])
    return first.select("id", "file_id", "line_no", *spec.features, "label")


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first valid delivered line per sample id among cleaned lines."""
    return first_valid_lines(_files(spark, base_dir), _lines(spark, base_dir))


# A short form for triage: three features, graded from 0 to 12, and a class of its own for unreviewed samples.
TRIAGE = Spec(
    features=("clump_thickness", "uniformity_cell_size", "bland_chromatin"), low=0, high=12, classes=(0, 1, 2), positive=1,
    class_words={"benign": 0, "malignant": 1, "maligant": 1, "unknown": 2}, class_parts={}, class_numbers={2: 0, 4: 1, 3: 2},
)


def ingest_caller_schema(spark: SparkSession, base_dir: str, spec: Spec = TRIAGE) -> DataFrame:
    """The first valid line per id under the caller's own features, value range and class words."""
    return first_valid_lines(_files(spark, base_dir), _lines(spark, base_dir), spec)


def duplicate_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample ids with two or more valid lines, and whether those lines disagree."""
    clean = I.clean_lines(_resolved(spark, base_dir))
    feature_conflict = F.lit(False)
    aggs = [F.count(F.lit(1)).alias("n_lines"), F.countDistinct("file_id").alias("n_files"),
            (F.min("label") != F.max("label")).alias("label_conflict")]
    for f in FEATURES:
        aggs.append((F.min(f) != F.max(f)).alias(f"_d_{f}"))
        feature_conflict = feature_conflict | F.col(f"_d_{f}")
    grouped = clean.groupBy("id").agg(*aggs)
    return grouped.where(F.col("n_lines") >= 2).select(
        "id", "n_lines", "n_files", "label_conflict", feature_conflict.alias("feature_conflict")
    )


def records_from_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed samples from the key-value records of json deliveries."""
    recs = I.records_to_samples(_records(spark, base_dir), _files(spark, base_dir))
    return recs.select("record_id", "file_id", *I.SAMPLE_COLUMNS)


def ingest_tagged(spark: SparkSession, base_dir: str, copies: bool = False, files: DataFrame | None = None) -> DataFrame:
    """All valid lines and records, each tagged with received_at, file_id and order; ``copies`` keeps repeated lines.

    ``files`` restricts them to some of the delivered files.
    """
    files = _files(spark, base_dir) if files is None else files
    clean = I.clean_lines(I.parsed_lines(files, _lines(spark, base_dir), copies))
    recs = I.records_to_samples(_records(spark, base_dir), files)
    return I.ingest_rows(clean, recs)


def ingest_landing_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole validated ingest: at most one clean typed sample per id, the first valid delivery.

    The samples are written as table ``samples`` under ``out_dir`` and read back.
    """
    kept = I.keep_first_valid(ingest_tagged(spark, base_dir, copies=True))
    return write_table(kept.select(*I.SAMPLE_COLUMNS, "file_id", "source_order"), f"{_run_dir(spark, out_dir)}/samples")


def run_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Writes the tables ``samples``, ``quarantine`` and ``rejected`` under ``out_dir`` and returns the clean samples.

    Each run needs a folder of its own: tables that exist are not replaced.
    """
    samples = ingest_landing_files(spark, base_dir, out_dir)
    quarantine_invalid_rows(spark, base_dir, out_dir)
    write_table(rejected_files(spark, base_dir), f"{_run_dir(spark, out_dir)}/rejected")
    return samples


def blank_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, delivered lines and the blank ones ingest drops before validation."""
    lines = I.distinct_lines(_lines(spark, base_dir))
    blank = F.lit(True)
    for c in I.CELLS:
        blank = blank & C.is_missing(F.col(c))
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(blank).cast("long").alias("blank")
    )
    return per_file.select("file_id", "lines", "blank", (F.col("blank") / F.col("lines")).alias("blank_share"))


def file_row_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's declared line count against the lines or records actually delivered."""
    lines = _lines(spark, base_dir).groupBy("file_id").agg(
        F.countDistinct("line_no").alias("_distinct"), F.count(F.lit(1)).alias("_rows")
    )
    recs = _records(spark, base_dir).groupBy("file_id").agg(F.count(F.lit(1)).alias("_records"))
    df = _files(spark, base_dir).select("file_id", "declared_rows").join(lines, "file_id", "left").join(
        recs, "file_id", "left"
    )
    delivered = F.coalesce("_distinct", F.lit(0)) + F.coalesce("_records", F.lit(0))
    copies = F.coalesce(F.col("_rows") - F.col("_distinct"), F.lit(0))
    status = (
        F.when(F.col("declared_rows").isNull(), "unknown")
        .when(F.col("delivered") < F.col("declared_rows"), "short")
        .when(F.col("delivered") > F.col("declared_rows"), "over")
        .otherwise("ok")
    )
    out = df.select("file_id", "declared_rows", delivered.cast("long").alias("delivered"), copies.cast("long").alias("copies"))
    return out.withColumn("status", status)


def label_vocabulary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct class text seen in loadable files, the class it maps to, and its frequency."""
    parsed = _resolved(spark, base_dir)
    text = F.lower(C.trim_ws(F.col(I.raw("class"))))
    return parsed.groupBy(text.alias("class_text")).agg(
        F.first("val_class").alias("label"), F.count(F.lit(1)).alias("lines")
    )


def cell_corruption_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per canonical column, how many cells of loadable files fail cleaning, and why."""
    statuses = I.cell_statuses(_resolved(spark, base_dir))
    return statuses.groupBy("canonical", "kind").agg(F.count(F.lit(1)).alias("cells"))


def late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that landed more than a day after they were written, by lab and month written."""
    files = _files(spark, base_dir)
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("written_at")) / 3.6e9
    late = delay_hours > 24.0
    return files.groupBy("lab", F.trunc(utc_date("written_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(late).cast("long").alias("late"),
        F.max(F.when(late, delay_hours)).alias("max_delay_hours"),
    )


def _kept_with_lab(spark, base_dir):
    files = _files(spark, base_dir).select("file_id", "lab")
    kept = I.keep_first_valid(ingest_tagged(spark, base_dir))
    return kept.join(files, "file_id")


def class_balance_by_lab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of malignant samples among the de-duplicated samples each lab sent."""
    kept = _kept_with_lab(spark, base_dir)
    per_lab = kept.groupBy("lab").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("label") == MALIGNANT).cast("long").alias("malignant")
    )
    return per_lab.withColumn("malignant_share", F.col("malignant") / F.col("samples"))


def lab_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sending lab: files, rejected files, delivered lines, valid share and resubmissions."""
    files = _files(spark, base_dir)
    labs = files.select("file_id", "lab")
    per_file_lines = I.distinct_lines(_lines(spark, base_dir)).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    per_file_recs = _records(spark, base_dir).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    delivered = per_file_lines.unionByName(per_file_recs).join(labs, "file_id").groupBy("lab").agg(
        F.sum("n").alias("lines")
    )
    tagged = ingest_tagged(spark, base_dir)
    valid = tagged.join(labs, "file_id").groupBy("lab").agg(F.count(F.lit(1)).alias("valid"))
    kept = I.keep_first_valid(tagged).join(labs, "file_id").groupBy("lab").agg(F.count(F.lit(1)).alias("kept"))
    rejected = I.rejected(files, _lines(spark, base_dir), _records(spark, base_dir)).join(labs, "file_id")
    rejected = rejected.groupBy("lab").agg(F.count(F.lit(1)).alias("rejected"))
    per_lab = files.groupBy("lab").agg(F.count(F.lit(1)).alias("files"))
    df = per_lab
    for other in (rejected, delivered, valid, kept):
        other = other.withColumnRenamed("lab", "_lab")
        df = df.join(other, F.col("lab").eqNullSafe(F.col("_lab")), "left").drop("_lab")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    valid_n = F.coalesce(F.col("valid"), F.lit(0)).cast("long")
    return df.select(
        "lab", "files", F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"), lines.alias("lines"),
        valid_n.alias("valid"), F.when(lines > 0, valid_n / lines).alias("valid_share"),
        (valid_n - F.coalesce("kept", F.lit(0))).cast("long").alias("resubmitted"),
    )


def approx_distinct_codes_by_lab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct cleaned sample codes each lab delivered (HyperLogLog++)."""
    parsed = _resolved(spark, base_dir)
    ids = parsed.select("file_id", F.col("val_id").alias("id")).where(F.col("id").isNotNull())
    labs = _files(spark, base_dir).select("file_id", "lab")
    return ids.join(labs, "file_id").groupBy("lab").agg(
        F.approx_count_distinct("id", rsd=0.01).alias("distinct_codes")
    )


def append_new_ids(spark: SparkSession, base_dir: str, out_dir: str | None = None, until: date | None = None) -> DataFrame:
    """The stored table of clean samples after merging the files received up to ``until`` (default: all) into it.

    A batch is the files received on one UTC date. Each batch is cleaned and
    de-duplicated on its own; an id enters the table from the first batch that
    holds a valid row for it, and its row never changes after that. All waiting
    batches are merged at once (the earliest one per id wins), which equals
    merging them day by day. The table lies in ``out_dir``, and running the job
    again adds only what is new.
    """
    tagged = ingest_tagged(spark, base_dir, copies=True).withColumn("batch_date", utc_date("received_at"))
    if until is not None:
        tagged = tagged.where(F.col("batch_date") <= F.lit(until))
    payload = [c for c in I.SAMPLE_COLUMNS if c != "id"]
    first = I.first_per_id(tagged, ["received_at", "file_id", "source_order"], [*payload, "batch_date"])
    merged = first.select("id", *payload, "file_id", "batch_date")
    path = out_dir or output_dir(spark, "clean_samples")
    append_missing(merged, path)
    return read_stored(spark, path, merged.schema).drop("bucket")
