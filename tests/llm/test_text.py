"""Text operators: fingerprints, personal data, tokens, quality and mixing. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
import xxhash

from cellvote.llm import bpe, components, mixing, pii, quality, simhash
from cellvote.llm.profile import fit_labelled

DOCS = "doc_id bigint, text string, lang string, source string, component_id string"
LABELS = "doc_id bigint, quality int, toxic int"


def plain_fingerprint(text: str | None, n: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_search(values: dict[int, int], distance: int) -> dict[int, int]:
    label = {k: k for k in values}
    for _ in values:
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance:
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_fingerprint_matches_plain_form():
    odd = [None, "", " \t\n", "One", "ÉTÉ Über x y z", "a b c d e f", "a  b\x0bc\x1fd e " * 30, "ß" * 9000]
    for text in odd:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_linked_fingerprints_find_every_pair(spark):
    rng = random.Random(3)
    values = {0: 0, 1: (1 << 64) - 1}
    for centre in range(6):
        base = rng.getrandbits(64)
        for i in range(12):
            flips = rng.sample(range(64), rng.randint(0, 6))
            values[2 + centre * 12 + i] = base ^ sum(1 << b for b in flips)
    once = {v: k for k, v in sorted(values.items(), reverse=True)}
    rows = [(k, v - (1 << 64) if v >> 63 else v) for v, k in once.items()]
    for distance in (0, 1, 4, 6):
        found = simhash.linked_fingerprints(spark.createDataFrame(rows, "id bigint, fingerprint bigint"), distance).collect()
        pairs = [tuple(sorted(r)) for r in found]
        expected = {
            (a, b) for v, a in once.items() for w, b in once.items() if a < b and (v ^ w).bit_count() <= distance
        }
        assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_near_duplicates_group_copies_and_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    text = " ".join(words)
    rows = [
        (7, text, "en", "a", "x"), (3, text.upper(), None, None, "x"), (9, " ".join([*words[:-1], "other"]), "en", "a", None),
        (5, "something else", "en", "a", "x"), (1, None, None, None, None), (2, "", "en", "a", "x"), (None, text, "en", "a", "x"),
        (7, text, "en", "a", "x"),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=str)
    prints = {i: plain_fingerprint(t, 4) for i, t, *_ in rows if i}
    expected = groups_by_search(prints, 4)
    assert len(found) == len(rows)
    assert {i: c for i, _, c in found if i} == expected and expected[7] == 3
    assert [c for i, _, c in found if i is None] == [3]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(5, i) for i in range(200, 300)]
    links = spark.createDataFrame([*chain, *hub, (130, 299), (8, 8), (None, 4), (20, 10)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**{i: 5 for i in (5, *range(100, 161), *range(200, 300))}, 20: 10, 10: 10}


@pytest.mark.parametrize(("text", "spans"), [
    ("mail a.b+c@x-1.example.org, now", [("email", 5, 26)]),
    ("a@b a@b.c@d.e @x.y", [("email", 4, 9)]),
    ("10.0.0.256 1.2.3.4.5.6.7.8", [("ip", 11, 18), ("ip", 19, 26)]),
    ("card 4111 1111-1111 1111 4111111111111112", []),
    ("card 4111 1111-1111 1111.", [("card", 5, 24)]),
    ("é +1 (415) 555-0100 ) +12", [("phone", 2, 19)]),
    ("", []),
])
def test_anchors(text, spans):
    assert pii.anchors(text) == spans


def test_anchors_stay_fast_on_long_runs():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000, "a=1" * 100_000):
        pii.candidates(text, pii.anchors(text))


def secrets_corpus() -> list[tuple]:
    rng, rows = random.Random(5), []
    for i in range(300):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        odd = {0: f'token = "{key}"', 1: f"password={key[:18]}", 2: "version: second-edition", 3: "see chapter1234567890 there"}.get(i % 10, "plain words")
        rows.append((i, f"Some text before {odd} and after", "en", "s", None))
    return rows


def test_secrets_are_learnt_and_redacted(spark):
    docs = spark.createDataFrame([*secrets_corpus(), (900, None, None, None, None)], DOCS)
    model = pii.fit_secret_classifier(docs)
    found = {r["doc_id"]: r["spans"] for r in pii.personal_spans(docs, model).collect()}
    # A key may hold digits that pass for a card; then both spans are reported.
    assert all(("secret" in [s["kind"] for s in found[i]]) == (i % 10 < 2) for i in range(300)) and found[900] == []
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs, model).collect()}
    assert clean[1] == "Some text before password=<secret> and after" and clean[900] is None
    assert pii.find_spans("x", pii.fit_secret_classifier(docs.limit(0))) == []


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(bpe.default_vocabulary())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("reference", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_tokens_equal_the_merge_procedure(vocabulary, reference):
    rng = random.Random(1)
    parts = ["a", "aa", "b", " ", "  ", "\n", "é", "\x1c", "　", "1", "½", "一", "'s", "!!", "==", "\t", "th", "ing", "😀", "\xa0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 15))) for _ in range(4000)]
    texts += ["".join(rng.choice("abelnorst") for _ in range(300)), "a" * 20_000, "<|endoftext|>"]
    for text in texts:
        ids = vocabulary.encode(text)
        assert ids == reference.encode_ordinary(text)
        assert vocabulary.decode(ids).decode() == text


def test_known_words_are_not_encoded_again(reference):
    vocabulary, encoded = bpe.Vocabulary.load(bpe.default_vocabulary()), []
    plain = vocabulary._encode_pieces
    vocabulary._encode_pieces = lambda pieces: encoded.extend(pieces) or plain(pieces)
    for text in ("a thonblery, word", "one thonblery; more", "no thonblery"):
        assert vocabulary.encode(text) == reference.encode(text)
    assert encoded.count(b" thonblery") == 1


def test_prefix_table_appends_and_edits(vocabulary):
    rng = random.Random(2)
    word = "".join(rng.choice("etaoinshr") for _ in range(3000)).encode()
    table = bpe.PrefixTable(vocabulary, word[:1000])
    table.append(word[1000:])
    assert table.tokens() == bpe.PrefixTable(vocabulary, word).tokens()
    computed = table.replace(500, 503, b"other")
    assert table.tokens() == bpe.PrefixTable(vocabulary, word[:500] + b"other" + word[503:]).tokens()
    assert computed < 1000


def test_encode_and_decode_columns(spark, reference):
    rows = [(1, "Hello there,  world", "en", "s", "x"), (2, None, None, None, None), (3, "", "en", "s", "x"), (1, "é" * 5000, "en", "s", "x")]
    path = bpe.default_vocabulary()
    out = bpe.decode(bpe.encode(spark.createDataFrame(rows, DOCS), path), path).collect()
    for row in out:
        assert row["tokens"] == reference.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def labelled_corpus(n: int = 400) -> tuple[list, list]:
    rng, docs, labels = random.Random(9), [], []
    vocabulary = ["river", "stone", "walks", "under", "green", "light", "seven", "houses", "and", "the"]
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(40)]
        bad, toxic = i % 5 == 0, i % 7 == 0
        if toxic:
            words[3] = "blockhead"
        text = " ".join(f"{w.upper()}$$" for w in words) if bad else " ".join(words)
        docs.append((i, text, "en" if i % 2 else None, f"s{i % 3}", "x"))
        if i % 2:
            labels.append((i, int(not bad), int(toxic)))
    return docs, labels


def test_quality_on_held_out_documents(spark):
    rows, labels = labelled_corpus()
    docs = spark.createDataFrame([*rows, (9000, None, None, None, None)], DOCS)
    scored = quality.score_quality(docs, spark.createDataFrame([*labels, (3, None, None), (None, 1, 0)], LABELS)).collect()
    assert len(scored) == len(rows) + 1
    held_out = [r for r in scored if r["doc_id"] % 2 == 0 and r["doc_id"] < 9000]
    assert np.mean([r["accepted"] == (r["doc_id"] % 5 != 0) for r in held_out]) > 0.98
    unlabelled = quality.score_quality(docs, spark.createDataFrame([], LABELS)).collect()
    assert all(r["accepted"] for r in unlabelled)
    assert quality.score_quality(docs.limit(0), spark.createDataFrame(labels, LABELS)).count() == 0


def test_sparse_sites_shrink_towards_the_mean(spark):
    rows, labels = labelled_corpus()
    rows = [(i, t, "en", "bad-host" if i % 5 == 0 else "good-host", "x") for i, t, *_ in rows] + [(9001, rows[0][1], "en", "new-host", "x")]
    scored = quality.score_quality(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    host = {r["source"]: r["p_host"] for r in scored}
    assert host["bad-host"] < host["new-host"] < host["good-host"]


def test_mixture_reaches_targets(spark):
    rows, labels = labelled_corpus()
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], DOCS)
    kinds = [(i, "toxic" if t else "clean") for i, _, t in labels]
    targets = {"clean": 0.95, "toxic": 0.05}
    mixture = mixing.fit_mixture(docs, spark.createDataFrame(kinds, "doc_id bigint, label string"), targets, telling="toxic")
    assert mixture.lexicon and np.allclose(mixture.reached, mixture.targets, rtol=0.1, atol=50)
    got = mixing.apply_mixture(docs, mixture).collect()
    assert all(r["copies"] == 1 for r in got if r["doc_id"] and r["doc_id"] % 7) and all(r["rate"] >= 0 for r in got)
    assert np.mean([r["copies"] for r in got if r["doc_id"] is not None and r["doc_id"] % 7 == 0]) < 0.7
    assert mixing.mixed(docs, mixture).columns == docs.columns
    empty = mixing.fit_mixture(docs.limit(0), spark.createDataFrame([], "doc_id bigint, label string"), targets)
    assert {r["copies"] for r in mixing.apply_mixture(docs, empty).collect()} == {1}


@pytest.mark.parametrize("toxic", [0.02, 0.2])
def test_copies_hold_the_target_tokens(spark, toxic):
    rows, labels = labelled_corpus(4000)  # a seventh is toxic: to be thinned out to a fraction, or repeated
    docs = spark.createDataFrame(rows, DOCS)
    kinds = spark.createDataFrame([(i, "toxic" if t else "clean") for i, _, t in labels], "doc_id bigint, label string")
    mixture = mixing.fit_mixture(docs, kinds, {"clean": 1 - toxic, "toxic": toxic}, telling="toxic")
    got = mixing.apply_mixture(docs, mixture).collect()
    tokens = [sum(r["copies"] * r["n_tokens"] * r["domains"][d] for r in got) for d in mixture.domains]
    assert np.allclose(tokens, mixture.targets, rtol=0.05)


def test_long_documents_do_not_spoil_the_targets(spark):
    rows, labels = labelled_corpus(2000)
    rows = [(i, f"{t} " * (60 if i % 70 == 0 else 1), *rest) for i, t, *rest in rows]  # some toxic texts are very long
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "-1 as rate", "'own' as n_tokens", "7 as copies", "'d' as domains")
    kinds = spark.createDataFrame([(i, "toxic" if t else "clean") for i, _, t in labels], "doc_id bigint, label string")
    mixture = mixing.fit_mixture(docs, kinds, {"clean": 0.95, "toxic": 0.05}, telling="toxic")
    got = mixing.apply_mixture(docs, mixture).collect()
    tokens = [sum(r["copies"] * r["n_tokens"] * r["domains"][d] for r in got) for d in mixture.domains]
    assert np.allclose(tokens, mixture.targets, rtol=0.1)
    kept = mixing.mixed(docs, mixture)
    assert kept.columns == docs.columns
    assert {(r["rate"], r["n_tokens"], r["copies"], r["domains"]) for r in kept.collect()} == {(-1, "own", 7, "d")}


def test_classifier_sample_is_bounded(spark):
    rows, labels = labelled_corpus(60)
    kinds = spark.createDataFrame([(i, "good" if q else "bad") for i, q, _ in labels], "doc_id bigint, label string")
    model, lexicon = fit_labelled(spark.createDataFrame(rows, DOCS), kinds, ("bad", "good"), sample_rows=10)
    assert model.weights.shape[1] == 2 and not lexicon
