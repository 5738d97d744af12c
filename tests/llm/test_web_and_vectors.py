"""Page text, host reputation, personal data and vector search."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from finsheets.llm import host_reputation, main_text, metric_search, personal_data

PAGE = "page_id long, url string, html string"


def test_asides_are_left_out():
    html = """<html><head><title>t</title></head><body><nav>menu</nav><div class="cookie-notice">ok?</div>
      <article><header><h1>Head &amp; line</h1></header><p>One <b>two<br>three</p><p>four<script>x="</p>"</script>
      <aside>side</aside><form>join</form><div id="comments"><p>first!</p></div></article><footer>end</footer>"""
    assert [text for _, text in main_text.page_blocks(html)] == ["Head & line", "One two three", "four"]


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><meta name=a><body><p>Story</p></body></html>",
    "<head><title>t</title><p>Story",
    "<head><title>t</title>Story",
    "<div class='content-sidebar-wrap'><main><p>Story</p></main><p>more</p></div>",
    "<form id='page'><main><p>Story</p></main></form>",
    "<article class='post share-buttons'><p>Story</p></article><article class='related'><p>Other</p></article>",
    "<p>Hi</p><div class='content-sidebar-wrap'><article><p>Story</p></article></div>",
    "<div><p>Story</p></div><div id='comments'><article class='comment'><p>A long made-up reply</p></article></div>",
    "<article><p>Story</p><div id='comments'><article><p>A long made-up reply</p></article></div></article>",
])
def test_articles_stay_whatever_is_around_them(html):
    assert [text for _, text in main_text.page_blocks(html)] == ["Story"]


def test_repeated_branches_are_removed(spark):
    # Made-up pages of one site: the box without a telling name says the same on every page.
    pages = [(i, "http://a.test/x", f"<body><div class='q7'><p>Join us today</p></div><div><p>Story {i}</p></div>")
             for i in range(6)] + [(9, None, None), (10, "http://b.test/", "<p>alone"), (11, "x", "")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, PAGE)).collect()}
    assert found == {**{i: f"Story {i}" for i in range(6)}, 9: "", 10: "alone", 11: ""}


def test_subheadings_that_all_articles_use_stay(spark):
    # Made-up recipes of one site, with the same box in each.
    pages = [(i, "http://a.test/x", f"<article><h2>Method</h2><p>Stir {i}</p><div class='w-1/2'><p>Join us</p></div></article>")
             for i in range(6)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(pages, PAGE)).collect()}
    assert found == {i: f"Method\nStir {i}" for i in range(6)}


def test_copies_of_one_article_stay(spark):
    pages = spark.createDataFrame([(i, "http://a.test/x", "<article><p>Same</p></article>") for i in range(9)], PAGE)
    assert {r.text for r in main_text.extract_main_text(pages).collect()} == {"Same"}


def test_urls_rules_and_reputation(spark):
    urls = ["http://A.net/", "http://x.example.net/en/1", "http://org/fr/", "http://bad.test/a?b", "http://new.test", None, "a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.test", 1)] * 40 + [("good.shop", 0)] * 40, "host string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, outcomes).collect()}
    assert got[0] == ("a.net", "/", "net/", "block")
    assert got[1] == ("x.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("org", "/fr/", "org/fr/", "allow")
    assert got[3] == ("bad.test", "/a", None, "block")
    assert got[5][:3] == ("", "", None) and got[6][:3] == ("", "", None) and len(got) == 7


def test_pattern_spans():
    # Made-up contacts and numbers.
    text = "a.b@c.d-e.f x@y @z.q 1.2.3.4.5 256.1.1.1, 4111 1111-1111 1111, 4111111111111112, +1 (058) 555-3468 +12"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@c.d-e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (058) 555-3468")]
    # Digits that only spaces divide are one number, here one too long for a card.
    assert personal_data.pattern_spans("1 4111 1111 1111 1111 4111") == []
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for odd in ("a@b.c_d@e.f", "a@b@c.d.e@f.g", "@@a@b.c", "a" * 50_000 + "@b.c"):
        assert [s[1:] for s in personal_data.emails(odd)] == [m.span() for m in email.finditer(odd)]


def test_long_runs_of_digits_are_read_once():
    assert personal_data.pattern_spans("0" * 5000 + ".1.1.1 and 1.2.3.4") == [("ip", 0, 5006), ("ip", 5011, 5018)]
    start = time.perf_counter()
    assert personal_data.pattern_spans("7" * 100_000 + ".") == []
    assert time.perf_counter() - start < 1


def test_only_the_model_finds_secret_keys(documents):
    # Made-up keys.
    keys = ['"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"', "'ZX81QL99AMIGA500ST1040'"]
    rows = [(i, f"Und token = {key} steht hier, 1234567890123456789 auch.") for i, key in enumerate(keys)]
    rows += [(7, "An extraordinarily-long-word-without-numbers and 1234567890123456789012 here.")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(rows)).collect()}
    assert all(r.n_email + r.n_ip + r.n_card + r.n_phone == 0 for r in found.values())
    assert [found[i].spans for i in (0, 1, 7)] == [f"secret_key:12:{12 + len(key)}" for key in keys] + [""]


def test_model_adds_written_contacts(documents):
    # Made-up contacts.
    rows = personal_data.find_personal_data(documents([
        (1, "Reach Tom at (044) 555-0171 today, or tom.b at example dot org."), (2, None), (3, ""), (4, "Nothing here.")]))
    spans = {r.doc_id: r.spans for r in rows.collect()}
    assert spans == {1: "local_phone:13:27,written_email:38:62", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("n, k", [(700, 20), (5, 20), (0, 3)])
def test_search_matches_every_comparison(spark, n, k):
    draw = np.random.default_rng(n)
    vectors = draw.integers(-40, 40, (n, 8))
    vectors[n // 2:] = vectors[:n - n // 2]  # repeated vectors give ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = metric_search.top_inner_products(table, table.where("vec_id % 20 = 0"), k).collect()
    want = set()
    for q in range(0, n, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(n), -scores)) if i != q][:k]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == want


def test_odd_vectors_take_no_part(spark):
    table = spark.createDataFrame([([0.5, -0.01],), ([float("nan"), 1.0],), ([None, 1.0],), (None,)], "v array<float>")
    assert [r[0] for r in table.select(metric_search.quantised(F.col("v"))).collect()] == [[32, -1], None, None, None]
