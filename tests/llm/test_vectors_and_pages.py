"""Vectors, web pages and the whole pipeline, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowdeck.llm.embedding_dedup import link_similar
from flowdeck.llm.html_text import main_text
from flowdeck.llm.url_filter import Rule, filter_urls


def test_similar_vectors(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 20))
    vectors = np.vstack([base, base[:20] + 0.1 * draw.normal(size=(20, 20)), base[:5], 3 * base[:5]])
    rows = [(i, row.tolist(), i % 2) for i, row in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 20, 1), (902, [float("nan")] * 20, 1), (903, [None] * 20, 1),
           (904, vectors[0].tolist(), None), (905, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    for _ in rows:
        root = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(root[i]), int(root[i]) == i) for i in range(len(rows))}
    expected |= {i: (0, i, True) for i, _, _ in odd}
    assert {row.vec_id: tuple(row)[1:] for row in link_similar(frame).collect()} == expected
    assert link_similar(frame.limit(0)).count() == 0


@pytest.mark.parametrize(("html", "text"), [
    ("", ""), ("<p>", ""), ("<nav>Menu</nav>", ""),
    ("<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
     "<p>One <b>two</b>\n three<p>four</article><section id=comments>Nice</section><footer>F</footer>",
     "A & B One two three four"),
    ("<script>var t='<p>no</p>'</script><main><p>Long text of the page, with many words in it.</p></main>",
     "Long text of the page, with many words in it."),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("part", ["<div>{}</div>", "<section><div>{}</div></section>", "<table><tr><td>{}</td></tr></table>"])
def test_short_sections_beside_a_long_one_stay(part):
    texts = ["many words " * 150, *(f"short section no. {k}" for k in range(8))]
    page = "<body><nav>Menu</nav>" + "".join(part.format(text) for text in texts) + "<div class=ad>Buy</div></body>"
    assert main_text(page) == " ".join(" ".join(texts).split())


LONG = "many plain words of a story " * 40


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="content no-sidebar"><p>{}</p></div>', "{}"),
    ('<article class="post has-sidebar"><p>{}</p></article>', "{}"),
    ('<section class="topic social-sciences"><p>{}</p></section>', "{}"),
    ('<p class="ad">Buy<p>{}', "{}"), ('<ul><li class="ad">Buy<li>{}</ul>', "{}"),
    ("<div><a>Home</a> <a>News</a></div><div><p>{}</p><p>End</p></div><div>© 2024 Nobody</div>", "{} End"),
    ("<div><ul><li><a>One</a><li><a>Two</a></ul><div id=c><h1>T</h1><p>{}<h2>U</h2><p>x</div><div id=s>Else</div></div>", "T {} U x"),
    ("<div class=comments><p>{}</p></div>", "{}"), ("<nav>{}</nav><p>Short</p>", "Short"),
    ("<p>{}</p><div class='comment-list other'><p>{}</p></div>", "{}"),
    ("<article><p>{}</p><div id=share>Share</div><ul><li><a>A source</a></ul></article><p>Else</p>", "{} A source"),
])
def test_density_finds_the_content(html, text):
    assert main_text(html.replace("{}", LONG)) == text.replace("{}", LONG.strip())


def test_blocks_reach_aliases(spark):
    rules = [Rule("bad.com", "/", "block"), Rule("bad.com", "/fine", "allow")]
    pages = spark.createDataFrame([
        (1, "https://a.bad.com/x?q", None), (2, "http://ok.net/1", '<link rel="canonical" href="https://a.bad.com/x/">'),
        (3, "http://www.ok.net/1.html#top", ""), (4, "http://ok.net/2", '<link rel=canonical href=http://bad.com/fine/1>'),
        (5, None, None), (6, "no address", ""), (7, "http://notbad.com/", "")], "page_id int, url string, html string")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in filter_urls(pages, rules).collect()}
    assert found == {
        1: ("a.bad.com", "/x", "bad.com/", "block"), 2: ("ok.net", "/1", None, "block"),
        3: ("www.ok.net", "/1.html", None, "allow"), 4: ("ok.net", "/2", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("notbad.com", "/", None, "allow")}


def test_aliases_equal_brute_force(spark):
    """Made-up redirects among few addresses: a blocked address blocks its class, unless one of it is allowed."""
    draw = random.Random(0)
    hosts = ["bad.com/x", "bad.com/fine", *[f"ok.net/item?id={k}" for k in range(60)]]
    links = [(f"http://{draw.choice(hosts)}#{k}", f"http://{draw.choice(hosts)}") for k in range(45)]
    rows = [(url, f'<meta http-equiv=refresh content="0; url={to}">', 1, "clash", 2) for url, to in links]
    pages = spark.createDataFrame(rows, "url string, html string, root int, _key string, node int")
    group = {host: {host} for host in hosts}
    for url, to in links:
        both = group[url[7:].split("#")[0]] | group[to[7:]]
        group.update({host: both for host in both})
    found = filter_urls(pages, [Rule("bad.com", "/", "block"), Rule("bad.com", "/fine", "allow")]).collect()
    assert len(found) == len(rows) and {row.verdict for row in found if "item" in row.url} == {"allow", "block"}
    for row in found:
        host = row.url[7:].split("#")[0]
        blocked = host == "bad.com/x" or "bad.com/x" in group[host] and "bad.com/fine" not in group[host]
        assert (row.verdict, row.root, row._key, row.node) == ("block" if blocked else "allow", 1, "clash", 2)


def test_link_targets_need_not_be_pages(spark):
    rules = [Rule("bad.com", "/", "block"), Rule("bad.com", "/fine", "allow"), Rule("ok.net", "/x/no", "block")]
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = spark.createDataFrame([
        (1, "http://ok.net/1", refresh.format("https://bad.com/gone")),
        (2, "http://ok.net/2", '<link rel="canonical" href="//bad.com/fine/2">' + refresh.format("http://bad.com/2")),
        (3, "http://ok.net/x/3?q=/a/", refresh.format("no.html")), (4, "http://ok.net/x/y/4", refresh.format("../no/more")),
        (5, "http://ok.net/x/y/5", refresh.format("no")), (6, "http://ok.net/z/6", refresh.format("./../x/y/5")),
        (7, "http://ok.net", refresh.format("x/no")), (8, "http://ok.net/8", "<base href='/x/'>" + refresh.format("no")),
        (9, "http://ok.net/9", refresh.format("?to=http://bad.com/"))], "page_id int, url string, html string")
    found = {row.page_id: row.verdict for row in filter_urls(pages, rules).collect()}
    assert found == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "block", 8: "block",
                     9: "allow"}


def test_different_texts_under_one_id_stay(spark, tmp_path):
    same, other, more = "the first text of them all", "another text with other words", "one more text under an id"
    rows = [(1, same), (2, same), (2, other), (2, other), (3, more), (3, "and " + other[::-1]), (3, None), (None, same)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = corpus_pipeline.keep_first_of_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, {*rows} - {(2, same)}))


def test_pipeline_stages_keep_the_columns(spark, docs, no_docs, tmp_path):
    clash = {name: F.lit(1) for name in ("_removed", "_link", "_first", "target", "kept", "_id")}
    for name, frame in (("some", docs.withColumns(clash)), ("none", no_docs)):
        columns = frame.columns
        for _, step in corpus_pipeline.STAGES[:-1]:
            frame = step(spark, frame, str(tmp_path))
            assert frame.columns == columns
        ids = corpus_pipeline.STAGES[-1][1](spark, frame, str(tmp_path))
        assert (ids.count() > 0) == (name == "some")
