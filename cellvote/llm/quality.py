"""Quality of documents from their text and from where they were found.

A classifier gives each document evidence of its own. Sites add theirs through
a hierarchy of Beta posteriors: a host's share of good documents is shrunk
towards the corpus mean, a path's towards its host's, each by a prior strength
estimated from how much sites differ. A sparse site thus says little, and a
large one says what its documents say. Only sums per site are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .profile import fit_labelled, probabilities

#: Bounds of the estimated prior strength, in documents.
STRENGTH = (2.0, 1000.0)


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(sites: DataFrame) -> float:
    """Prior strength by the method of moments, from ``sites`` (n, good): how many documents the prior counts as."""
    row = sites.where("n >= 2").agg(
        F.sum("good").alias("g"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("s"), F.sum(F.col("n") * F.col("n")).alias("nn"),
    ).first()
    if (row["k"] or 0) < 2:
        return STRENGTH[0]
    mean = row["g"] / row["n"]
    within = mean * (1 - mean)
    spread = row["s"] - row["n"] * mean**2 - (row["k"] - 1) * within
    between = spread / max(row["n"] - row["nn"] / row["n"], 1e-9)
    return STRENGTH[1] if between <= 0 else min(STRENGTH[1], max(STRENGTH[0], within / between - 1))


def score_quality(
    docs: DataFrame, labels: DataFrame, host: Sequence[str] = ("source",), path: Sequence[str] = ("lang",),
    key: str = "doc_id", text: str = "text", threshold: float = 0.5,
) -> DataFrame:
    """``docs`` with p_text, p_host, p_path, p_quality (double) and accepted (boolean).

    ``labels`` (``key``, quality: 1 good, 0 bad) trains the text classifier on a
    bounded sample. ``host`` and ``path`` name the columns that locate a
    document; null is a site of its own. A null text counts as empty. Columns of
    ``docs`` with a result's name are replaced. Without labels every document
    gets 0.5 and is accepted.
    """
    label = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "bad")
    model, lexicon = fit_labelled(docs, labels.select(key, label.alias("label")), ("bad", "good"), key=key, text=text)
    kept = [c for c in docs.columns if c.lower() not in ("p_text", "p_host", "p_path", "p_quality", "accepted")]
    scored = probabilities(docs, model, lexicon, text, "_p").withColumn("p_text", F.col("_p")[1])
    for name, columns in (("_host", host), ("_path", [*host, *path])):
        scored = scored.withColumn(name, F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns]))

    paths = scored.groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("n"), F.sum("p_text").alias("good"))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    paths = paths.persist()
    total = paths.agg(F.sum("good").alias("g"), F.sum("n").alias("n")).first()
    mean = (total["g"] or 0.5) / (total["n"] or 1)
    by_host, by_path = _strength(hosts), _strength(paths)
    p_host = (F.col("good") + by_host * mean) / (F.col("n") + by_host)
    sites = paths.join(hosts.select("_host", p_host.alias("p_host")), "_host").select("_path", "n", "good", "p_host")

    # A document's own evidence is taken out of its site's, so that it counts once.
    p_path = (F.col("good") - F.col("p_text") + by_path * F.col("p_host")) / (F.col("n") - 1 + by_path)
    out = scored.join(sites, "_path").withColumn("p_path", p_path)
    logit = _logit(F.col("p_text")) + _logit(F.col("p_path")) - _logit(F.lit(mean))
    out = out.withColumn("p_quality", 1 / (1 + F.exp(-logit)))
    return out.select(*kept, "p_text", "p_host", "p_path", "p_quality", (F.col("p_quality") >= threshold).alias("accepted"))
