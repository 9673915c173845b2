"""The corpus pipeline on small tables. All documents are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cellvote.session import materialize

DOCS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
        "tokens string, rate string, fingerprint string, spans string, dropped string, label string")
LABELS = "doc_id bigint, quality int, toxic int"
EXTRA = ("tokens", "rate", "fingerprint", "spans", "dropped", "label")


def prose(rng: random.Random, words: int = 60) -> str:
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(words)).capitalize() + "."


def junk(rng: random.Random) -> str:
    return " ".join("".join(rng.choices("0123456789#$%!", k=12)) for _ in range(40))


def stored(spark, folder, docs, labels) -> str:
    rows = [(i, t, lang, source, None if t is None else len(t), *EXTRA) for i, t, lang, source in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    rng = random.Random(5)
    docs = [(i, prose(rng), "en", f"s{i % 3}") for i in range(100, 160)]
    docs += [(i, junk(rng), "en", f"s{i % 3}") for i in range(200, 260)]
    labels = [(i, int(i < 200), 0) for i, *_ in docs]
    copied = docs[0][1]
    docs += [
        (300, copied, "de", "s9"), (301, copied.upper(), None, None),  # copies of document 100
        (302, prose(rng) + " Write to some.one@example.org today.", "en", "s1"),
        (303, None, None, None), (304, "", "en", "s1"), (305, " \t\n", "en", "s1"), (None, prose(rng), "en", "s1"),
        (306, prose(rng, 20_000), "en", "s2"), docs[5], docs[5],
    ]
    return stored(spark, tmp_path_factory.mktemp("corpus"), docs, labels)


def test_stages_reject_copies_and_junk_and_keep_clean_documents(spark, base_dir):
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir))
        assert docs.columns == columns, name
        left[name] = docs.collect()
    ids = {name: [r["doc_id"] for r in rows] for name, rows in left.items()}
    assert set(range(100, 160)) <= set(ids["quality"]) and not set(range(200, 260)) & set(ids["quality"])
    kept = ids["near duplicates"]
    assert set(range(100, 160)) <= set(kept) and not {300, 301} & set(kept)
    assert kept.count(105) == 1 and {302, 306, None} <= set(kept)
    texts = {r["doc_id"]: r for r in left["personal data"]}
    assert texts[302]["text"].endswith(" Write to <email> today.") and texts[302]["n_chars"] == len(texts[302]["text"])
    assert set(range(100, 160)) <= set(ids["mixing"])


def test_near_duplicates_are_dropped_by_text_where_ids_repeat(spark):
    rng = random.Random(8)
    a, b, c = prose(rng), prose(rng), prose(rng)
    rows = [(1, a), (2, a), (2, b), (3, b), (4, c), (4, c), (None, a)]
    docs = spark.createDataFrame([(i, t, "en", "s1", len(t), *EXTRA) for i, t in rows], DOCS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, a), (2, b), (4, c), (None, a)], key=str)


def test_run_returns_tokens_of_whole_texts(spark, base_dir):
    out = corpus_pipeline.run(spark, base_dir)
    assert out.columns == ["doc_id", "source", "lang", "n_tokens", "tokens"]
    rows = {r["doc_id"]: r for r in out.collect()}
    assert rows[306]["n_tokens"] == len(rows[306]["tokens"]) > 20_000


@pytest.mark.parametrize("docs", [[], [(1, "Some words without any label.", "en", "s1"), (2, None, None, None)]])
def test_tables_without_labels_pass_whole(spark, tmp_path, docs):
    out = corpus_pipeline.run(spark, stored(spark, tmp_path, docs, []))
    assert sorted(r["doc_id"] for r in out.collect()) == [i for i, *_ in docs]
