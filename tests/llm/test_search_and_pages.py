"""Top-k search, URL verdicts and page text against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from timberflow.llm import html_text, top_k, url_filters


def test_search_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(0, 0.2, 12).round(1).tolist() for i in range(300)}
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (None, [0.1] * 12), (903, [0.5, 0.5])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 300, 20):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(ranked, 1)]
    got = top_k.top_k(spark, df, F.col("vec_id") % 20 == 0, k=7)
    assert sorted(map(tuple, got.collect())) == expected
    assert top_k.top_k(spark, df.limit(0), F.lit(True)).count() == 0
    few = top_k.top_k(spark, df.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2


def test_url_verdicts(spark):
    pages = spark.createDataFrame(enumerate([
        "https://A.Example.org/es/x?q", "http://example.org/en/12", "http://example.org", "ftp://b.com/de/#t", "no-scheme", None,
        "http://www.casino.example.net/win?x=1", "http://www.casino.example.net/other"]), "page_id long, url string")
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, host string, path string")
    listed = spark.createDataFrame([("www.casino.example.net", "/win")], "host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.url_verdicts(pages, rules, listed).collect()}
    assert got[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[1][2:] == ("example.org/en/1", "block") and got[2] == ("example.org", "", None, "allow")
    assert got[3][2:] == ("com/de/", "block") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2:] == (None, "block") and got[7][2:] == (None, "allow")
    assert url_filters.url_verdicts(pages.limit(0), rules, listed).count() == 0
    clashing = pages.withColumns({c: F.lit("own") for c in ("verdict", "rule", "host", "path", "key")})
    again = url_filters.url_verdicts(clashing, rules, listed)
    assert sorted(map(str, again.select("page_id", "host", "path", "rule", "verdict").collect())) == sorted(
        map(str, url_filters.url_verdicts(pages, rules, listed).select("page_id", "host", "path", "rule", "verdict").collect()))


def test_filter_passes_every_listed_key_and_few_others(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    others = spark.range(5000).select(F.concat(F.lit("x"), "id").alias("key"))
    passed = url_filters.possible_hits(keys.unionAll(others), keys).collect()
    assert sum(r.key[0] == "k" for r in passed) == 5000 and len(passed) < 5250


def page(body: str) -> str:
    return (f"<html><head><title>t</title><style>p{{}}</style></head><body><ul class='menu'><li>Home</ul><div class=ad>Buy</div>"
            f"<div id=main>{body}<form>Name <input></form></div><div class=comments><p>First!</p></div><footer>&copy;</footer></body></html>")


def test_page_text_is_the_varying_slot(spark):
    rng = random.Random(2)
    bodies = [f"<h1>Title {i}</h1><p>Some <b>bold</b> &amp; plain\n text<br>{' '.join(rng.choices('abcdef', k=40))}<p>End" for i in range(12)]
    rows = [(i, f"http://site.example/{i}", page(b)) for i, b in enumerate(bodies)]
    rows += [(20, None, None), (21, "http://other.example/", ""), (22, "http://third.example", "<article><p>Only <i>page</i></article><nav>x</nav>")]
    got = {r.page_id: r.text for r in html_text.extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].startswith("Title 3 Some bold & plain text ") and got[3].endswith(" End")
    assert not any(word in got[3] for word in ("Home", "Buy", "Name", "First", "©"))
    assert got[20] == got[21] == "" and got[22] == "Only page"


def site_texts(spark, layout: str) -> list[str]:
    """The texts of eight pages that fill a layout with a title and two parts of their own."""
    rows = [(i, f"http://site.example/{i}", layout.format(title=f"Title {i}", first=f"first {i} " * 12, second=f"second {i} " * 8)) for i in range(8)]
    got = html_text.extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    return [r.text for r in got]


def whole_texts() -> list[str]:
    return [" ".join([f"Title {i}", *[f"first {i}"] * 12, *[f"second {i}"] * 8]) for i in range(8)]


def test_all_varying_parts_of_a_page_stay(spark):
    layout = "<nav>Menu</nav><article><h1>{title}</h1><div class=content><p>{first}</div><div class=more><p>{second}</div></article>"
    assert site_texts(spark, layout) == whole_texts()


def test_text_of_the_template_goes(spark):
    layout = "<article><h1>{title}</h1><p>All rights are with the authors.</p><p>{first}</p><div>Read on below</div><p>{second}</p></article>"
    assert site_texts(spark, layout) == whole_texts()


def test_layout_wrappers_keep_their_text(spark):
    layout = ("<div class='site no-sidebar'><div id=page class='header'><div class='article-header'><h1>{title}</h1></div>"
              "<p>{first}</p><p>{second}</p><div class=ad>Buy {title}</div></div></div>")
    assert site_texts(spark, layout) == whole_texts()


def test_names_within_an_article_keep_its_text(spark):
    layout = ("<article><h1 class='share'>{title}</h1><section id='social-history'><p class='share-price'>{first}</section>"
              "<h2 id='related-work' data-id='comment'>{second}</h2></article>")
    assert site_texts(spark, layout) == whole_texts()


def test_varying_parts_beside_the_article_go(spark):
    layout = ("<h1>{title}</h1><div class='trending'>Read {title}</div><article><p>{first}</p><div class='share'>Share {title}</div><p>{second}</p>"
              "<article class='comment'>I liked {title}</article></article><div class='talk'>Wrong, {title}!</div>")
    assert site_texts(spark, layout) == whole_texts()


def test_replies_go_without_an_article_element(spark):
    layout = "<div><h1>{title}</h1><p>{first}</p><p>{second}</p></div><section class='replies'><p>Wrong, {title}!</p></section><div class='trending'>{title}</div>"
    assert site_texts(spark, layout) == whole_texts()
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract(spark, empty).count() == 0
