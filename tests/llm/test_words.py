"""License mentions, phrase collocations and spelling variants against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cellvote.llm import collocations, licenses, queries, spelling

DOCS = "doc_id bigint, text string, lang string, source string, n string"


@pytest.fixture
def stored(spark, tmp_path):
    """Writes documents where queries look for them."""
    def write(rows):
        spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# ---- licenses ----------------------------------------------------------------------------------

PLAIN_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain_mentions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    found = [(i, label) for p, label in PLAIN_PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_license_mentions_match_plain_search(spark, stored):
    rng = random.Random(5)
    parts = ["MIT", "License", "license,", "Apache", "General", "Public", "GNU", "\n", "é", "the", "-", "ＭＩＴ"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "mit", "license", "MIT-License", "mit license " * 30_000, "x" * 100_000]
    rows = [(i, t, None, None, "n") for i, t in enumerate(texts)] + [(3, texts[3], None, None, "n")] * 2 + [(7, "Another MIT license.", "en", None, None)]
    found = sorted(map(tuple, queries.license_mentions(spark, stored(rows)).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()), key=str)
    assert found == sorted(((r[0], *plain_mentions(r[1])) for r in rows), key=str)


def test_changed_notices_are_found_and_clean_texts_are_not(spark):
    grant = next(t.text for t in licenses.NOTICES if t.label == "mit")
    texts = [grant, grant.replace("obtaining", "who is obtaining"), "A story. " * 50 + grant.upper() + " The end.", " ".join(grant.split()[:8]),
             "Permission to obtain a copy of the software is charged.", "Licensed under CC BY-NC 4.0."]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[(s["label"], s["first"]) for s in r["spans"]] for r in found] == [[("mit", 0)], [("mit", 0)], [("mit", 100)], [], [], [("cc-by-nc", 2)]]
    assert found[0]["spans"][0]["share"] == 1.0 > found[1]["spans"][0]["share"]


def test_licenses_of_an_empty_table_and_rows_without_key(spark):
    assert licenses.find_licenses(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "mit license", None, None, None)] * 2 + [(None, None, None, None, None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["n_words"], len(r["spans"])) for r in found) == [(0, 0), (2, 1), (2, 1)]


# ---- collocations ------------------------------------------------------------------------------


def plain_collocations(rows, least=10, top=2000):
    n, f = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i : i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang in n:
        phrases = {p: a for (at, p), a in f.items() if at == lang and len(p) > 1 and a >= least}
        kept = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in phrases.items()):
                continue
            score, k = min((10**6 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def test_collocations_match_plain_counts(spark):
    rng = random.Random(9)
    words = ["the", "The", "a", "new", "york", "city", "São", "paulo", "of", "ｗide", "x" * 300, "o'clock"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "pt", None, "e n"]), None, None)
            for i in range(400)]
    rows += [(None, None, None, None, None), (1, "", "en", None, None), (2, "only", "xx", None, None), (5, "again and again " * 20_000, "en", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    expected = plain_collocations(rows)
    assert len(expected) > 100
    for settings in ({}, {"trie_phrases": 97}, {"top": 5}):  # one trie, many tries, a short report
        found = sorted(map(tuple, collocations.collocations(docs, **settings).collect()))
        assert found == plain_collocations(rows, top=settings.get("top", 2000))


def test_collocations_without_frequent_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "one two", "en", None, None)], DOCS)).count() == 0


def test_counts_are_handed_on_in_small_parts_and_add_up(spark):
    rng = np.random.default_rng(3)
    tasks = [np.unique(rng.integers(0, 1 << 32, 200_000, dtype=np.uint32) >> 8, return_counts=True) for _ in range(3)]
    packed = [collocations._packed(numbers, n, 12) for numbers, n in tasks]
    assert sum(b["data"].nbytes for b in packed) < 3 * sum(len(numbers) for numbers, _ in tasks)  # a row takes 8 bytes or more
    expected = Counter()
    for numbers, n in tasks:
        expected.update(dict(zip(numbers.tolist(), n.tolist(), strict=True)))

    def listed(part, numbers, sums):
        return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int64) + (part << 12)), pa.array(sums)], ["number", "n"])

    rows = spark.createDataFrame(pa.Table.from_batches(packed))
    found = collocations._summed(rows, 12, 2, listed, "number bigint, n bigint").collect()
    assert sorted(map(tuple, found)) == sorted((number, n) for number, n in expected.items() if n >= 2)


def test_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(1)
    rows = {tuple(int(x) for x in rng.zipf(1.3, rng.integers(1, 4)) % 500) for _ in range(5000)}
    paths = np.array([[*r, *[-1] * (3 - len(r))] for r in rows])
    trie = collocations.Trie(paths, 500)
    listed = {r: i for i, r in enumerate(map(tuple, paths.tolist()))}
    for probe in [*rows, *[tuple(rng.integers(-1, 500, 3).tolist()) for _ in range(2000)]]:
        state, i = np.zeros(1, dtype=np.int64), 0
        while i < len(probe) and len(state):
            state, i = trie.step(state, np.array([probe[i]]))[1], i + 1
        wanted = -1 if -1 in probe else listed.get((*probe, *[-1] * (3 - len(probe))), -1)
        assert (int(trie.ends[state[0]]) if len(state) else -1) == wanted


# ---- spelling ----------------------------------------------------------------------------------


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, ratio=10):
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def test_variants_match_plain_search(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabé", k=rng.randint(0, 6))) for _ in range(400)} | {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in words}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert sorted(map(tuple, found)) == plain_variants(counts)
    assert spelling.variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_spelling_query_counts_words_of_whole_texts(spark, stored):
    rng = random.Random(8)
    vocabulary = ["Reading", "writings", "ÉCOLIERS", "arithmétique", "ab", "counting", "countings"]
    rows = [(i, rng.choice([" ", "1", "-"]).join(rng.choices(vocabulary, k=60)), "en", None, None) for i in range(200)]
    rows += [(7, None, None, None, None), (8, "", None, None, None), (9, "Zz" * 5000, None, None, None), (9, "Zz" * 5000, None, None, None)]
    counts = Counter()
    for key, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            h = zlib.crc32(f"{key}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
    expected = plain_variants({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    assert any(e[1] for e in expected)
    assert sorted(map(tuple, queries.spelling_variants(spark, stored(rows)).collect())) == expected
