"""Personal data and secrets in text, by weak supervision.

Four kinds have a checkable form (e-mail, IPv4 address, payment card, phone):
their spans are anchors that always stay. Secrets have none, so any long mixed
run of letters and digits, and any value assigned to a telling name, is only a
candidate. Labelers of three sorts vote on it: patterns of known key formats, a
gazetteer of telling names, and the context around the span. The votes of all
candidates are counted in Spark, expectation-maximisation estimates how
reliable each labeler is, and its posteriors train the span classifier that
decides. Anchors and candidates are cut from whole texts in linear time.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linear import Softmax, fit_softmax

ANCHOR_KINDS = ("email", "ip", "card", "phone")
KINDS = (*ANCHOR_KINDS, "secret")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

# Names that tell of a secret when a value is assigned to them.
SECRET_NAMES = frozenset({
    "api_key", "apikey", "auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "private_key",
    "pwd", "secret", "secret_key", "token",
})

# A match starts where its run starts; the look-behind only spares repeated attempts inside one run.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_RUN = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{12,}")
_ASSIGNED = re.compile(r"([A-Za-z_]{3,20})(\"?[\x20]{0,3}[=:][\x20]{0,3}[\"']?)([^\s\"',;<>]{6,})")
_KEY_FORMATS = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,}|xox[abprs]-[A-Za-z0-9-]{10,}|[0-9a-f]{32,}")
_HAS_DIGIT = re.compile("[0-9]")


def _may_assign(text: str) -> bool:
    return "=" in text or ":" in text


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def anchors(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the four checkable kinds; per kind leftmost and without overlap."""
    found = [("email", *x) for x in _emails(text)]
    if not _HAS_DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


@dataclass(frozen=True)
class Candidate:
    """A possible secret: its span, the labelers' votes (1 yes, -1 no, 0 none) and its binned features."""

    start: int
    end: int
    votes: tuple[int, ...]
    features: tuple[int, ...]


def _clear_of(spans: list[tuple[int, int]], busy: list[tuple[int, int]]) -> set[int]:
    """Starts of the spans that overlap none in ``busy``."""
    busy = sorted(busy)
    starts, reach = [s for s, _ in busy], list(accumulate((e for _, e in busy), max))
    return {s for s, e in spans if not (i := bisect_left(starts, e)) or reach[i - 1] <= s}


def _outside(spans: list[tuple[int, int]], cover: list[tuple[int, int]]) -> set[int]:
    """Starts of the spans that lie within none in ``cover``."""
    cover = sorted(cover)
    starts, reach = [s for s, _ in cover], list(accumulate((e for _, e in cover), max))
    return {s for s, e in spans if not (i := bisect_right(starts, s)) or reach[i - 1] < e}


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[Candidate]:
    """Candidates of ``text`` that are no part of a span in ``taken``."""
    assigned = {m.start(3): (m.end(3), m[1].lower(), m[2]) for m in _ASSIGNED.finditer(text)} if _may_assign(text) else {}
    runs = [m.span() for m in _RUN.finditer(text) if _HAS_DIGIT.search(m[0])] if _HAS_DIGIT.search(text) else []
    alone = _clear_of(runs, [(s, x[0]) for s, x in assigned.items()])
    spans = assigned | {s: (e, "", "") for s, e in runs if s in alone}
    clear = _outside([(s, x[0]) for s, x in spans.items()], [(s, e) for _, s, e in taken])
    out = []
    for start in sorted(clear):
        end, name, sign = spans[start]
        value = text[start:end]
        digits = sum("0" <= c <= "9" for c in value)
        letters = sum(c.isalpha() for c in value)
        switches = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:], strict=False))
        mixed = digits > 0 and letters > 0 and switches >= 3
        votes = (
            1 if _KEY_FORMATS.fullmatch(value) else 0,  # pattern
            1 if name in SECRET_NAMES else -1 if name else 0,  # gazetteer
            1 if sign and mixed else -1 if not mixed else 0,  # context and shape
            -1 if value.isalpha() or value.isdigit() else 1 if len(set(value)) >= 8 else 0,  # variety
        )
        features = (
            min(len(value) // 8, 6), 5 * digits // len(value), min(switches, 9) // 3, int(value.isupper()),
            int(name in SECRET_NAMES), int(bool(sign)), int(len(set(value)) >= 8),
        )
        out.append(Candidate(start, end, votes, features))
    return out


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior of each distinct vote row being a secret, by expectation-maximisation.

    Every labeler has its own probability of voting 1, 0 or -1 for secrets and
    for other spans. The start is the majority vote; a smoothing count keeps
    probabilities off 0 and 1.
    """
    posterior = np.clip(0.5 + votes.sum(axis=1) / (2 * votes.shape[1]), 0.05, 0.95)
    one_hot = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        logs = []
        for mass in ((1 - posterior) * counts, posterior * counts):
            table = np.einsum("n,nlv->lv", mass, one_hot) + 1
            logs.append(np.log(mass.sum() + 1) + np.einsum("nlv,lv->n", one_hot, np.log(table / table.sum(1, keepdims=True))))
        posterior = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return posterior


def fit_secret_classifier(docs: DataFrame, text: str = "text") -> Softmax:
    """The span classifier, trained on the votes and features of every candidate in ``docs``.

    Candidates are counted by votes and binned features before they leave the
    executors, so the driver gets at most one row per combination (81 vote rows
    by 7*6*4*2*2*2*2 bins), however large the corpus is. Without candidates the
    classifier is undecided (0.5) and adds nothing.
    """

    @F.arrow_udf("array<string>")
    def cells(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # else idle workers keep the memory of earlier batches
        rows = []
        for value in texts:
            t = value.as_py() or ""
            found = candidates(t, anchors(t))
            rows.append([",".join(map(str, c.votes + c.features)) for c in found] or None)
        return pa.array(rows, pa.list_(pa.string()))

    counted = docs.select(F.explode(cells(F.col(text))).alias("cell")).groupBy("cell").count().collect()
    table = np.array([[int(x) for x in r["cell"].split(",")] for r in counted]).reshape(len(counted), 11)
    counts = np.array([r["count"] for r in counted], dtype=float)
    votes, features = table[:, :4], table[:, 4:]
    posterior = reliabilities(votes, counts) if len(table) else np.zeros(0)
    return fit_softmax(features, np.column_stack([1 - posterior, posterior]), counts)


def find_spans(text: str | None, classifier: Softmax) -> list[tuple[str, int, int]]:
    """All spans of one text: anchors in the order of KINDS, then the secrets the classifier accepts."""
    if not text:
        return []
    found = anchors(text)
    maybe = candidates(text, found)
    if maybe:
        accepted = classifier.probabilities(np.array([c.features for c in maybe]))[:, 1] > 0.5
        found += [("secret", c.start, c.end) for c, yes in zip(maybe, accepted, strict=True) if yes]
    return found


def personal_spans(docs: DataFrame, classifier: Softmax, text: str = "text", out: str = "spans") -> DataFrame:
    """``docs`` with ``out``: array of (kind, start, end) in code points, end exclusive, by kind and start.

    Null and empty texts give an empty array. Other columns are kept; an
    existing column named ``out`` is replaced.
    """

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # else idle workers keep the memory of earlier batches
        rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py(), classifier)] for t in texts]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return docs.withColumn(out, spans(F.col(text)))


def redact(docs: DataFrame, classifier: Softmax, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; null stays null.

    Overlapping spans are replaced as one, named after the first.
    """

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # else idle workers keep the memory of earlier batches
        out = []
        for value in texts:
            t = value.as_py()
            parts, at = [], 0
            for kind, start, end in sorted(find_spans(t, classifier), key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [t[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append("".join([*parts, t[at:]]) if parts else t)
        return pa.array(out, pa.string())

    return docs.withColumn(text, clean(F.col(text)))
