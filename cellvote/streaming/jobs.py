"""Streaming jobs over the stored tables.

Each stream reads one table, a file or a folder of part files, keeps its progress in a checkpoint folder under the shared
checkpoint directory, and is run with ``availableNow`` so one call processes
everything that has landed and stops. Restarting with the same checkpoint
resumes where the last run stopped. Results are written by ``foreachBatch``
with per-batch partitions overwritten idempotently, so a replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..operators import ingest as I
from ..operators import metrics as M
from ..session import output_dir
from ..sources.tables import table


def _stream(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    schema = table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a glob, the path may name one file or a folder of part files.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def scored_case_metrics_stream(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """Runs (or resumes) the running confusion-count stream and returns the current result."""
    rows = _stream(spark, base_dir, "scored_cases")
    counts = M.confusion_counts(rows, ["run_id", "k"])
    result = f"{work_dir}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{work_dir}/checkpoint")
    out = spark.read.parquet(result)
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return out.select("run_id", "k", *M.COUNTS, ((F.col("tp") + F.col("tn")) / total).alias("accuracy"))


def stream_scored_case_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running confusion counts and accuracy per run and k as prediction rows stream in."""
    return scored_case_metrics_stream(spark, base_dir, output_dir(spark, "scored-metrics"))


def daily_intake_stream(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """Per arrival day: files, delivered lines and valid lines, kept by a stateful stream.

    The manifest streams in; each file is joined to a static per-file summary
    of its lines (distinct lines, lines that clean), and a streaming
    aggregation by UTC arrival date keeps the running totals. Late files add
    to the day they are received.
    """
    files = table(spark, base_dir, "source_files")
    lines = I.distinct_lines(table(spark, base_dir, "intake_rows")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    valid = I.clean_lines(I.parsed_lines(files, table(spark, base_dir, "intake_rows"))).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("valid")
    )
    per_file = lines.join(valid, "file_id", "left")
    manifest = _stream(spark, base_dir, "source_files").select("file_id", "received_at")
    joined = manifest.join(per_file, "file_id", "left")
    daily = joined.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce("lines", F.lit(0))).cast("long").alias("lines"),
        F.sum(F.coalesce("valid", F.lit(0))).cast("long").alias("valid"),
    )
    result = f"{work_dir}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(daily.writeStream.outputMode("complete").foreachBatch(publish), f"{work_dir}/checkpoint")
    return spark.read.parquet(result).select("day", "files", "lines", "valid")


def daily_intake_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: files received, delivered lines and valid lines."""
    return daily_intake_stream(spark, base_dir, output_dir(spark, "daily-intake"))


def ingest_stream(spark: SparkSession, base_dir: str, work_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Continuous ingest of delivered files as the manifest streams in; returns the clean table.

    Each micro-batch takes the newly listed files, reads their lines and
    records, rejects unloadable files, quarantines invalid lines, and appends
    per id the batch's first valid row to a state table partitioned by batch
    id (a replayed batch overwrites its own partition). The clean table is
    the first row per id by (received_at, file_id, order) over the state, so
    the result is the same whatever the batching, arrival order or restarts.
    """
    all_lines = table(spark, base_dir, "intake_rows")
    all_records = table(spark, base_dir, "loose_records")
    state, quarantine, rejected = f"{work_dir}/state", f"{work_dir}/quarantine", f"{work_dir}/rejected"

    def process(batch_files: DataFrame, batch_id: int) -> None:
        lines = all_lines.join(batch_files.select("file_id"), "file_id", "left_semi")
        records = all_records.join(batch_files.select("file_id"), "file_id", "left_semi")
        parsed = I.parsed_lines(batch_files, lines)
        tagged = I.ingest_rows(I.clean_lines(parsed), I.records_to_samples(records, batch_files))
        firsts = I.keep_first_valid(tagged).withColumn("batch_id", F.lit(batch_id))
        opts = {"partitionOverwriteMode": "dynamic"}
        firsts.write.mode("overwrite").options(**opts).partitionBy("batch_id").parquet(state)
        I.quarantine_lines(parsed).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(
            **opts).partitionBy("batch_id").parquet(quarantine)
        I.rejected(batch_files, lines, records).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite").options(**opts).partitionBy("batch_id").parquet(rejected)

    manifest = _stream(spark, base_dir, "source_files", files_per_trigger)
    _run(manifest.writeStream.foreachBatch(process), f"{work_dir}/checkpoint")
    rows = spark.read.parquet(state)
    return I.keep_first_valid(rows.drop("batch_id")).select(*I.SAMPLE_COLUMNS, "file_id", "source_order")


def stream_ingest_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous, restartable ingest of delivered files; the clean sample table it maintains."""
    return ingest_stream(spark, base_dir, output_dir(spark, "ingest-stream"))
