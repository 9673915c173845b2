"""Page and vector operators against brute force and round trips. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import random

import numpy as np
import pyarrow as pa
import pytest

from cellvote.llm import html, neardup, topk, urls, warc
from cellvote.session import output_dir

PAGES = "page_id bigint, url string, html string, path string"
VECTORS = "vec_id bigint, embedding array<float>, v string"


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("just text", "just text"),
    ("<nav>Menu</nav><article><h1>A&amp;B</h1><p>one\n  two</p><div class='ad'>Buy</div><p>three<br>four</article><footer>c</footer>",
     "A&B\none two\nthree four"),
    ("<body><article><p>Text<section id=comments><p>Nice!</p></section></article><script>var a='</p>';</script>", "Text"),
    ("<ul class=menu><li><a href=/>Home</a></ul><div><p>Long enough text of a page.</p><p>More.</p></div><nav>Menu</nav><div><a href=/>x y z</a></div>",
     "Long enough text of a page.\nMore."),
    ("<article><p>a<!-- gone --> &lt;b&gt; <b>c</b>d</p><form><p>Name</p></form><p>&#233;", None),
])
def test_main_text(page, text):
    assert html.main_text(page) == ("a <b> cd\né" if text is None else text)


@pytest.mark.parametrize(("page", "text"), [
    ("<article><p class=notice>Sale<p>one<p>two</article>", "one\ntwo"),
    ("<article><ul><li>a<li class=share>Share<li>b<li class=share>Share</ul><p>c</article>", "a\nb\nc"),
    ("<article><div><p class=ad>Buy</div>one<p class=ad>Buy<h2>two</h2></article>", "one\ntwo"),
    ("<head><title>t</title><body><p>one", "one"),
    ("<div class=has-sidebar><ul class=menu><li>m</ul><article>one</article><div id=comments><article>Nice!</article></div></div>", "one"),
    ("<div class=related><article>Other</article></div><article>one</article>", "one"),
    ("<article class='post category-social'><p>one</article>", "one"),
    ("<article><h2 id=related-work>Related work</h2><section id=social-history><p>one</section><h3 id=comments>On comments</h3><p>two</article>",
     "Related work\none\nOn comments\ntwo"),
    ("<article><p>one<div id=related-posts>x</div><div id=div-gpt-ad-12>x</div><div id=sidebar_left>x</div></article>", "one"),
])
def test_dropped_elements_end_where_html_ends_them_and_spare_the_article(page, text):
    assert html.main_text(page) == text


def test_adverts_split_an_article_without_its_element():
    ad, long = "<div class=ad>Buy</div>", "Long enough text of a page. " * 9
    parts = ["Opening.", long.strip(), "Between.", long.strip(), "Closing.", "The end."]
    page = f"<div>Other</div><form>Search</form><div>{ad.join(f'<p>{x}</p>' for x in parts)}</div><nav>Menu</nav><div>Imprint</div>"
    assert html.main_text(page) == "\n".join(parts)


def test_regions_surge_and_dive():
    assert html.regions([0, 0, 0, 5, 1, 0, 7, 0, 0, 0, 2]) == [(3, 7), (10, 11)]
    assert html.regions([]) == []


def test_extract_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>x", "p"), (2, None, None, None)], PAGES)
    assert [tuple(r) for r in html.extract_text(pages).orderBy("page_id").collect()] == [(1, "u", "<p>x", "p", "x"), (2, None, None, None, "")]


def test_urls_learn_bad_hosts_and_rules_win(spark):
    rng, rows = random.Random(4), []
    for i in range(600):
        bad = i % 6 == 0
        name = f"{rng.choice(['win-cash', 'hot-deals'])}-{i % 12}.promo-{i % 5}.net" if bad else f"{rng.choice(['library', 'garden', 'weather'])}.example.{rng.choice(['net', 'org'])}"
        rows.append((f"https://{name}/en/{i}{'?a=1&b=2&c=3' if bad else ''}", int(bad)))
    labelled = spark.createDataFrame([*rows[:400], (None, 1), ("https://x.net/", None)], "url string, bad int")
    pages = [(i, u, None, "old") for i, (u, _) in enumerate(rows[400:])]
    odd = [(1000, None, None, None), (1001, "no scheme", None, None), (1002, "http://A.Example.ORG?x=/es/", None, None),
           (1003, "http://a.example.org/es/1", None, None), (1004, "http://notexample.org/es/1#a?b", None, None)]
    rules = {"org/": "allow", "example.org/es/": "block"}
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame([*pages, *odd], PAGES), urls.fit_urls(labelled), rules).collect()}
    free = [i for i in range(200) if got[i]["rule"] is None]
    assert len(got) == 205 and np.mean([(got[i]["verdict"] == "block") == bool(rows[400 + i][1]) for i in free]) > 0.95
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(1000, 1005)] == [
        ("", "", None), ("", "", None), ("a.example.org", "", None), ("a.example.org", "/es/1", "example.org/es/"),
        ("notexample.org", "/es/1", "org/")]
    assert got[1003]["verdict"] == "block" and got[1004]["verdict"] == "allow"


def test_urls_without_labels_allow(spark):
    model = urls.fit_urls(spark.createDataFrame([], "url string, bad int"))
    pages = spark.createDataFrame([(1, "http://a.b/c", None, None)], PAGES)
    assert [r["verdict"] for r in urls.judge_urls(pages, model, {}).collect()] == ["allow"]


def test_warc_round_trip_with_small_ranges(spark):
    rng = random.Random(6)
    noise = "".join(chr(rng.randint(32, 0x2FF)) for _ in range(60_000))
    rows = [(i, f"http://h/{i}\r\nX: y", noise[: rng.randint(0, 900)], "p") for i in range(40)]
    rows += [(100 + i, "http://copy/", "é" * 500, "p") for i in range(5)] + [(200 + i, None, "s" * 999, "p") for i in range(3)]
    rows += [(300, None, None, None), (301, "http://long/", noise, "p"), (302, "http://trap/", "\x1f\x8b\x08 WARC/1.1", "p")]
    folder = output_dir(spark, "warc-test")
    files = warc.write_warc(spark.createDataFrame(rows, PAGES), folder)
    for size in (700, 16 << 20):
        got = warc.read_warc(spark, files, folder, range_bytes=size).collect()
        assert sorted(int(r["record_id"]) for r in got) == sorted(r[0] for r in rows)
        for r in got:
            body = (dict((x[0], x[2]) for x in rows)[int(r["record_id"])] or "").encode()
            copy = 100 <= int(r["record_id"]) < 104
            assert r["payload_digest"] == hashlib.sha1(body).hexdigest() and r["payload_bytes"] == len(body)
            assert (r["record_type"], r["refers_to"]) == (("revisit", "104") if copy else ("response", None))
            assert r["payload"] is None if copy else bytes(r["payload"]) == body


def test_warc_of_no_pages(spark):
    folder = output_dir(spark, "warc-empty")
    assert warc.read_warc(spark, warc.write_warc(spark.createDataFrame([], PAGES), folder), folder).count() == 0


def test_range_without_a_record():
    source = pa.PythonFile(io.BytesIO(b"\x1f\x8b\x08" * 50), mode="r")
    assert list(warc.read_range(source, 0, 150)) == []


def vectors_with_copies() -> list[tuple]:
    rng, rows = np.random.default_rng(8), []
    for i in range(60):
        centre = rng.normal(size=16)
        for _ in range(1 + 8 * (i % 4 == 0)):
            rows.append((int(len(rows) * 3 % 1009), (centre + rng.normal(size=16) * 0.05).astype(np.float32).tolist(), "x"))
    return rows + [(2001, rows[0][1], "x"), (2002, [2 * x for x in rows[0][1]], "x")]


ODD = [(3001, None, None), (3002, [], "x"), (3003, [0.0] * 16, "x"), (3004, [float("nan")] * 16, "x"), (3005, [1.0, None], "x"),
       (3006, [float("inf")] * 16, "x"), (3007, [1.0] * 4, "x"), (3008, [1.0] * 4, "x")]


@pytest.mark.parametrize(("cell", "block"), [(1000, 2048), (40, 16)])
def test_near_duplicate_vectors_match_brute_force(spark, monkeypatch, cell, block):
    monkeypatch.setattr(neardup, "CELL_ROWS", cell)
    monkeypatch.setattr(neardup, "BLOCK_ROWS", block)
    rows = vectors_with_copies()
    got = {r["vec_id"]: r for r in neardup.near_duplicate_vectors(spark.createDataFrame([*rows, *ODD], VECTORS)).collect()}
    x = np.array([r[1] for r in rows], dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    ids = np.array([r[0] for r in rows])
    label = ids.copy()
    for _ in range(10):
        label = np.where(linked, label[None, :], 1 << 40).min(axis=1)
    assert len(got) == len(rows) + len(ODD)
    assert [got[i]["n_links"] for i in ids] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in ids] == label.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(3001, 3007))
    assert (got[3008]["n_links"], got[3008]["component_id"], got[3008]["kept"]) == (1, 3007, False)


def test_near_duplicates_meet_across_the_border_of_distant_cells(spark, monkeypatch):
    monkeypatch.setattr(neardup, "fit_centres", lambda sample, cells: np.eye(2))
    rows = [(i, [float(np.cos(np.radians(a))), float(np.sin(np.radians(a)))], "x") for i, a in enumerate([40, 50, 5, 85])]
    got = neardup.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == [(1, 0), (1, 0), (0, 2), (0, 3)]


def test_near_duplicates_of_no_vectors(spark):
    assert neardup.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS", 50)
    monkeypatch.setattr(topk, "QUERIES", 7)
    rng = np.random.default_rng(2)
    x = rng.integers(-6, 7, size=(300, 9))
    x[100:180] = x[100]  # a large group of copies: many ties
    rows = [(int(i), v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, "x"), (901, [1, None], "x"), (902, [1, 2], "x"), (904, [1, 1], "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, score string")
    got = topk.top_k(table, table.where("vec_id % 10 = 0 or vec_id = 902"), 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 10):
        scores = x @ x[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert [tuple(r) for r in got] == [*expected, (902, 1, 904, 3)]
    assert topk.top_k(table.limit(0), table, 5).count() == 0
