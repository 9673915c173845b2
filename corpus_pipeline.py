"""From raw documents to training tokens: reject, de-duplicate, redact, mix, encode.

STAGES lists the steps. Each takes (spark, docs, sf_dir) and returns the next
one's documents; ``run`` applies them to the stored documents and writes every
step's result as Parquet in the shared folder before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvote.llm import bpe, mixing, pii, quality, simhash
from cellvote.llm.queries import TARGETS, kind_labels
from cellvote.session import output_dir
from cellvote.sources.tables import table


def limit_batches(spark: SparkSession) -> None:
    """Sends Python workers 1,000 rows at a time, for the rest of the session.

    Whole documents are long: Spark's usual 10,000 rows keep far more text in memory at once.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that text and site together make more likely good than bad."""
    limit_batches(spark)
    return quality.score_quality(docs, table(spark, sf_dir, "labels")).where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest id.

    Documents without an id stay. Texts that share an id are told apart, so each is judged by
    itself; of repeated rows with one id and text, one stays.
    """
    limit_batches(spark)
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("digest")))
    found = simhash.near_duplicates(docs.select(row.alias("row"), "text"), key="row").where("row is not null").groupBy("row")
    marks = found.agg((F.count(F.lit(1)) > 1).alias("repeats"), F.max(F.col("row") != F.col("component_id")).alias("dropped"))
    # Written first, so that the join knows the true size of this short list and texts are shuffled only if it is long.
    folder = output_dir(spark, "near-duplicates")
    marks.where("repeats or dropped").select("row.doc_id", "row.digest", "repeats", "dropped").write.parquet(folder)
    marks = spark.read.parquet(folder)

    def among(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        return rows.join(listed, (rows["doc_id"] == listed["doc_id"]) & (F.xxhash64(rows["text"]) == listed["digest"]), how)

    kept = among(docs, marks.where("dropped"), "left_anti")
    repeated = marks.where("repeats and not dropped").select("doc_id", "digest")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    once = among(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return among(kept, repeated, "left_anti").unionByName(once).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and secrets by their kind, and counts characters anew."""
    limit_batches(spark)
    redacted = pii.redact(docs, pii.fit_secret_classifier(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thins out the kinds of documents that exceed their share of tokens; no document is repeated."""
    limit_batches(spark)
    labels = kind_labels(table(spark, sf_dir, "labels"))
    return mixing.mixed(docs, mixing.fit_mixture(docs, labels, TARGETS, telling="toxic", max_rate=1.0))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as byte-level BPE ids: doc_id, source, lang, n_tokens, tokens."""
    limit_batches(spark)
    encoded = bpe.encode(docs, bpe.default_vocabulary(), release=True)
    return encoded.select("doc_id", "source", "lang", F.size("tokens").cast("bigint").alias("n_tokens"), "tokens")


STAGES = [
    ("quality", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_to_targets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; an empty table passes through all of them."""
    docs, folder = table(spark, sf_dir, "documents"), output_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
