"""URL filtering: rules first, then gradient-boosted trees on lexical features.

Everything runs as DataFrame expressions and Spark ML trees inside the JVM.
The trees see the URL's shape (length, depth, digits, entropy, parameters) and
how often labelled URLs of the same host suffix were bad, so they also judge
hosts that no rule and no label covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

SAMPLE_ROWS = 20_000  # labelled URLs the trees are fitted on, at most
SUFFIX_PRIOR = 5.0  # labelled URLs that the overall share counts as, in a suffix's share
FEATURES = (
    "length", "host_length", "depth", "path_length", "digit_ratio", "host_digits", "host_hyphens", "labels",
    "parameters", "entropy", "host_entropy", "encoded", "suffix_bad",
)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    kinds = F.array_distinct(F.split(text, ""))
    shares = F.transform(kinds, lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("double")


def _features(urls: DataFrame, suffixes: DataFrame, overall: float) -> DataFrame:
    """``urls`` (_url, _host, _path, _suffix, ...) with the columns of FEATURES."""
    url, host, path = F.coalesce("_url", F.lit("")), F.col("_host"), F.col("_path")
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    columns = {
        "length": F.length(url), "host_length": F.length(host), "depth": _count(path, "/"), "path_length": F.length(path),
        "digit_ratio": _count(url, "0123456789") / size, "host_digits": _count(host, "0123456789"),
        "host_hyphens": _count(host, "-"), "labels": _count(host, "."),
        "parameters": F.when(query != "", _count(query, "&") + 1).otherwise(0), "entropy": _entropy(url),
        "host_entropy": _entropy(host), "encoded": _count(url, "%@"),
    }
    known = urls.join(suffixes, "_suffix", "left")
    return known.withColumns({k: v.cast("double") for k, v in columns.items()} | {
        "suffix_bad": F.coalesce("_bad", F.lit(overall))})


def _suffix(host: Column) -> Column:
    """The last three labels of a host: its site under a common ending."""
    return F.substring_index(host, ".", -3)


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, the table of suffix shares, and the overall share of bad URLs."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    overall: float


def fit_urls(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, trees: int = 12, depth: int = 4) -> UrlModel:
    """Trains on ``labelled`` (url, bad: 0 or 1). Null labels are left out.

    Suffix shares count all labelled URLs; the trees see at most ``sample_rows``
    of them, chosen by hash. A URL's own label is taken out of the share it is
    trained with. With labels of one kind only, every URL gets that kind.
    """
    rows = labelled.where("bad is not null").select(F.col("url").alias("_url"), F.col("bad").cast("double").alias("bad"))
    rows = rows.withColumns({"_host": host_of(F.col("_url")), "_path": path_of(F.col("_url"))}).withColumn("_suffix", _suffix(F.col("_host")))
    counts = rows.groupBy("_suffix").agg(F.sum("bad").alias("_b"), F.count(F.lit(1)).alias("_n"))
    counts = materialize(counts)
    total = counts.agg(F.sum("_b").alias("b"), F.sum("_n").alias("n")).first()
    overall = (total["b"] or 0.0) / (total["n"] or 1)
    share = counts.select("_suffix", ((F.col("_b") + SUFFIX_PRIOR * overall) / (F.col("_n") + SUFFIX_PRIOR)).alias("_bad"))
    if overall in (0.0, 1.0):
        return UrlModel(None, share, overall)
    sample = rows.orderBy(F.xxhash64("_url"), "_url").limit(sample_rows)
    table = _features(sample, share, overall).join(counts, "_suffix")
    own = (F.col("_b") - F.col("bad") + SUFFIX_PRIOR * overall) / (F.col("_n") - 1 + SUFFIX_PRIOR)
    table = table.withColumn("suffix_bad", own)
    vectors = materialize(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table).select("features", "bad"))
    model = GBTClassifier(labelCol="bad", featuresCol="features", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(vectors)
    return UrlModel(model, share, overall)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path-prefix``) that fits a host, its subdomains included, and a path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, model: UrlModel, rules: Mapping[str, str], url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, p_bad (double) and verdict (``allow`` or ``block``).

    ``rules`` maps each rule to its verdict and wins over the trees. Null URLs
    and those without ``://`` have empty host and path and are judged by their
    shape. Existing columns of these names are replaced.
    """
    new = ("host", "path", "rule", "p_bad", "verdict")
    kept = [c for c in pages.columns if c.lower() not in new]
    rows = pages.select(*kept, F.col(url).alias("_url")).withColumns({"_host": host_of(F.col("_url")), "_path": path_of(F.col("_url"))})
    rows = _features(rows.withColumn("_suffix", _suffix(F.col("_host"))), model.suffixes, model.overall)
    if model.trees is None:
        scored = rows.withColumn("p_bad", F.lit(float(model.overall)))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
        scored = model.trees.transform(vectors).withColumn("p_bad", vector_to_array("probability")[1])
    scored = scored.withColumn("rule", matching_rule(F.col("_host"), F.col("_path"), list(rules)))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    verdict = F.coalesce(verdicts[F.col("rule")], F.when(F.col("p_bad") > threshold, "block").otherwise("allow"))
    return scored.select(*kept, F.col("_host").alias("host"), F.col("_path").alias("path"), "rule", "p_bad", verdict.alias("verdict"))


def labels_from_terms(pages: DataFrame, terms: Sequence[str], url: str = "url") -> DataFrame:
    """Labelled URLs (url, bad) for training: bad where the host holds one of ``terms`` as a word between dots or hyphens."""
    pattern = r"(^|[.-])(" + "|".join(terms) + r")([.-]|$)"
    return pages.select(F.col(url).alias("url"), host_of(F.col(url)).rlike(pattern).cast("int").alias("bad")).where("url is not null")
