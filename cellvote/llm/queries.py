"""Jobs over the stored tables, one per operator: each reads its whole table and returns checkable digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from ..sources.tables import table
from . import bpe, collocations, html, licenses, mixing, neardup, pii, quality, simhash, spelling, topk, urls, warc

URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}
# Words in host names that mark labelled URLs as bad.
BAD_HOST_TERMS = ("ads", "adult", "bets", "casino", "pills", "spam")

# Wanted share of tokens per kind of document.
TARGETS = {"clean": 0.97, "low_quality": 0.02, "toxic": 0.01}


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data per document.

    base_sha256 covers the spans of the four checkable kinds, spans lists all of them, as kind:start:end.
    """
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = pii.personal_spans(docs, pii.fit_secret_classifier(docs))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*pii.ANCHOR_KINDS)
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more; one of each group is kept."""
    return neardup.near_duplicate_vectors(table(spark, base_dir, "embeddings"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allows or blocks every page's URL, by rule or else by trees trained on hosts with telling words."""
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    model = urls.fit_urls(urls.labels_from_terms(pages, BAD_HOST_TERMS))
    return urls.judge_urls(pages, model, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "p_bad")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html.extract_text(table(spark, base_dir, "pages")).select("page_id", "url", "text")
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def token_digests(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document as byte-level BPE ids and back: counts and digests of the ids and of the decoded bytes."""
    vocabulary = vocabulary or bpe.default_vocabulary()
    encoded = bpe.encode(table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document from its text, its source and its language section there."""
    scored = quality.score_quality(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    return scored.drop("text", "n_chars")


def kind_labels(labels: DataFrame) -> DataFrame:
    """Labelled documents (doc_id, label) by the kinds of TARGETS."""
    kind = F.when(F.col("quality") == 0, "low_quality").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", kind.alias("label"))


def mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document should occur for the token shares in TARGETS."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    mixture = mixing.fit_mixture(docs, kind_labels(table(spark, base_dir, "labels")), TARGETS, telling="toxic")
    return mixing.apply_mixture(docs, mixture).drop("text")


def warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every page to WARC archives in the shared folder and reads the records back."""
    folder = output_dir(spark, "warc")
    files = warc.write_warc(table(spark, base_dir, "pages"), folder)
    return warc.read_warc(spark, files, folder).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector among all others, on components scaled to integers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = table(spark, base_dir, "embeddings").select("vec_id", F.when(topk.finite(F.col("embedding")), whole).alias("vector"))
    return topk.top_k(rows, rows.where("vec_id % 50 = 0"), 5)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that each document names or quotes.

    n_base, first_word, last_word and base_labels cover the plain names of three licenses, labels and score all.
    """
    found = licenses.find_licenses(table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["template"] < len(licenses.COMMON_PHRASES))

    def listed(spans):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))

    starts = F.transform(base, lambda s: s["first"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"), listed(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(table(spark, base_dir, "documents"))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of seven letters or more with the more frequent words they are variants of.

    One word in 31 loses a letter before it is counted, so that there are variants to find.
    """
    words = spelling.count_words(table(spark, base_dir, "documents"), "[A-Za-z\u00C0-\u00FF]+", drop_every=31)
    return spelling.variants(words.where((F.length("word") >= 7) & (F.col("n") >= 2)))
