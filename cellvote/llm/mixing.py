"""Mixing documents to target weights per domain, with soft membership.

A classifier trained from a table of labelled documents gives every document a
probability per domain. Each document then gets a rate, the number of times it
should occur, such that the expected tokens per domain match the targets. The
rates solve a nonnegative least-squares problem by projected gradient descent.
All documents take part in every step, yet only one sum per domain leaves the
executors: a document's rate follows from its own probabilities and the short
list of earlier residuals, so no state is kept per document.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .linear import Softmax
from .profile import fit_labelled, probabilities


@dataclass(frozen=True)
class Mixture:
    """Fitted rates: the classifier and the residuals of every gradient step."""

    domains: tuple[str, ...]
    classifier: Softmax
    lexicon: frozenset[bytes]
    residuals: tuple[tuple[float, ...], ...]
    stay: float
    max_rate: float
    snap: float
    targets: tuple[float, ...]
    reached: tuple[float, ...]


def _rate(p: Column, mixture_steps, stay: float, max_rate: float, domains: int) -> Column:
    """The rate of a document with domain probabilities ``p`` after all steps; starts at 1."""
    if not mixture_steps:
        return F.lit(1.0)
    steps = F.array(*[F.array(*[F.lit(float(g)) for g in s]) for s in mixture_steps])

    def step(rate: Column, g: Column) -> Column:
        pull = sum((p[i] * g[i] for i in range(domains)), F.lit(0.0))
        return F.least(F.lit(max_rate), F.greatest(F.lit(0.0), rate - pull - stay * (rate - 1)))

    return F.aggregate(steps, F.lit(1.0), step)


def _copies(rate: Column, draw: Column, snap: float) -> Column:
    """A rate rounded up or down by a draw from 0 to 1; rates within ``snap`` of 1 become 1."""
    return F.when(F.abs(rate - 1) <= snap, 1).otherwise(F.floor(rate + draw)).cast("int")


def _draw(key: Column, text: Column) -> Column:
    """A number from 0 to 1 per row, always the same for the same key and text."""
    return F.pmod(F.xxhash64(key, text, F.lit("mixture")), F.lit(1 << 20)) / (1 << 20)


def fit_mixture(
    docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], telling: str | None = None,
    key: str = "doc_id", text: str = "text", max_rate: float = 4.0, stay: float = 0.001, steps: int = 40,
    tolerance: float = 0.02, snap: float = 0.05,
) -> Mixture:
    """Fits document rates to ``targets``, the wanted share of tokens per domain.

    ``labelled`` (``key``, label) holds a domain per labelled document. The total
    is set so that the domain with the largest target keeps the tokens it has.
    ``stay`` pulls rates towards 1 and makes the solution unique. Descent ends
    after ``steps`` or when every domain is within ``tolerance`` of its own target.
    As documents occur a whole number of times, a few long ones can still miss the
    targets: up to ``steps`` further steps measure the rounded copies instead of the
    rates, and the best of them is kept. Rates within ``snap`` of 1 round to 1.
    Tokens are words. Without documents or without labels the mixture leaves every rate at 1.
    """
    domains = tuple(targets)
    whole = sum(targets.values())
    model, lexicon = fit_labelled(docs, labelled, domains, telling, key=key, text=text)
    drawn = docs.select(F.col(text).alias("text"), _draw(F.col(key), F.col(text)).alias("draw"))
    table = materialize(probabilities(drawn, model, lexicon, "text", "p").select("p", "draw"))
    k, tokens = len(domains), F.col("p")[len(domains)]

    def masses(times: Column) -> list[float]:
        row = table.withColumn("times", times).agg(*[F.sum(tokens * F.col("p")[i] * F.col("times")) for i in range(k)]).first()
        return [x or 0.0 for x in row]

    mass = masses(F.lit(1.0))
    lead = max(range(k), key=lambda i: targets[domains[i]])
    total = mass[lead] * whole / targets[domains[lead]]
    wanted = [total * targets[d] / whole for d in domains]

    def miss(reached: list[float]) -> float:
        """The largest error of a domain, as a share of its own target."""
        return max(abs(a - w) / max(w, 1e-6 * total, 1e-9) for a, w in zip(reached, wanted, strict=True))

    def descend(history: list[tuple[float, ...]], rounded: bool) -> tuple[list[tuple[float, ...]], list[float]]:
        """Gradient steps after ``history``, up to the one with the smallest miss, and the tokens reached there."""
        best = None
        for left in range(steps, -1, -1):
            rate = _rate(F.col("p"), history, stay, max_rate, k)
            now = masses(_copies(rate, F.col("draw"), snap) if rounded else rate)
            if best is None or miss(now) < miss(best[1]):
                best = list(history), now
            if not left or miss(now) <= tolerance:
                break
            history = [*history, tuple((a - w) / max(m, 1e-9) for a, w, m in zip(now, wanted, mass, strict=True))]
        return best

    history, reached = [], mass
    if sum(mass) and model.weights.any():
        history, _ = descend(history, rounded=False)
        history, reached = descend(history, rounded=True)
    return Mixture(domains, model, lexicon, tuple(history), stay, max_rate, snap, tuple(wanted), tuple(reached))


def _counted(docs: DataFrame, mixture: Mixture, key: str, text: str) -> DataFrame:
    """``docs`` with _mix_p (probabilities, then tokens), _mix_rate and _mix_copies."""
    scored = probabilities(docs, mixture.classifier, mixture.lexicon, text, "_mix_p")
    rate = _rate(F.col("_mix_p"), mixture.residuals, mixture.stay, mixture.max_rate, len(mixture.domains))
    scored = scored.withColumn("_mix_rate", rate)
    return scored.withColumn("_mix_copies", _copies(F.col("_mix_rate"), _draw(F.col(key), F.col(text)), mixture.snap))


def apply_mixture(docs: DataFrame, mixture: Mixture, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with domains (map of probabilities), n_tokens, rate (double) and copies (int).

    copies rounds the rate up or down by a hash of key and text, so that it is right
    on average, however small the rate is; repeated rows share their draw. Rates close
    to 1 become 1, so that documents of a kind that keeps its tokens are neither lost
    nor repeated. Existing columns of these names are replaced. A null text has no tokens.
    """
    k = len(mixture.domains)
    names = F.array(*[F.lit(d) for d in mixture.domains])
    return (
        _counted(docs, mixture, key, text).withColumn("domains", F.map_from_arrays(names, F.slice("_mix_p", 1, k)))
        .withColumn("n_tokens", F.col("_mix_p")[k].cast("long")).withColumn("rate", F.col("_mix_rate"))
        .withColumn("copies", F.col("_mix_copies")).drop("_mix_p", "_mix_rate", "_mix_copies")
    )


def mixed(docs: DataFrame, mixture: Mixture, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as its copies say; columns and their values stay as they are."""
    counted = _counted(docs, mixture, key, text).where("_mix_copies > 0")
    return counted.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select(*docs.columns)


__all__ = ["Mixture", "apply_mixture", "fit_mixture", "mixed"]
