"""Main texts of made-up pages, and neighbours against brute force."""

import random
import re

import numpy as np

from rankweave.llm import main_text
from rankweave.llm.main_text import extracted
from rankweave.llm.neighbours import hilbert_keys, nearest

NAV = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>"
#: Made-up pages with their main text.
PAGES = [
    (f"<html><head><title>t</title><script>var x='</p>';</script></head><body>{NAV}<div class='ad'>Buy</div><article>"
     "<h1>Head &amp; tail</h1><p>One<b>two</b>  three<br>four<p>five</article><footer>&copy;</footer></body></html>",
     "Head & tail Onetwo three four five"),
    (f"<body>{NAV}<article><p>Cut off &lt;here&gt; <!-- no --> and &am", "Cut off <here> and &am"),
    ("<article><header><h1>A</h1></header><p>b</p><form>no</form><div class='comments'><p>no</p></div><p>c</article>", "A b c"),
    ("", ""), (None, ""), ("plain &eacute; text", "plain é text"), ("<p title='a > b'>quoted</p><p class=\"x", "quoted"),
    ("<div class='site no-sidebar'><div class='sidebar-left'>Menu</div><article>Whole</article></div>", "Whole"),
    ("<form id='search'><div class='banner'><main><p>Wrapped</p></main></div></form>", "Wrapped"),
    ("<article><h2 id='search'>Search</h2><section id='related-work' class='social-history'>trees</section>"
     "<div class='share'>no</div></article>", "Search trees"),
    ("<div class='has-sidebar'><p>No article element</p></div><div class='main-menu'>no</div>", "No article element"),
]


def test_main_text_of_single_pages(spark):
    rows = [(i, f"http://h{i}.example/", page, 1) for i, (page, _) in enumerate(PAGES)]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id int, url string, html string, host int")).collect()}
    assert [got[i] for i in range(len(PAGES))] == [text for _, text in PAGES]


def test_template_of_a_host_is_removed(spark):
    rows = [(i, "http://h.example/" + str(i), f"<div id=top>Welcome</div><div id=body><p>Story {i}</p><p>ends</p></div>"
             "<div id=end>All rights reserved</div>") for i in range(5)]
    rows += [(9, None, "<p>alone</p>"), (None, "http://h.example/1", rows[1][2])]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in extracted(df).collect()}
    assert got == {**{i: f"Story {i} ends" for i in range(5)}, 9: "alone", None: "Story 1 ends"}
    assert extracted(df.where("false")).count() == 0


def test_constant_siblings_and_second_layouts(spark):
    first = "<div>Story {0}</div><div>All rights reserved</div>"
    second = "<section><h2>Item {0}</h2><table><tr><td>Price {0}</td></tr></table><div class='terms'>Terms apply</div></section>"
    rows = [(i, "http://h.example/", (first if i < 6 else second).format(i)) for i in range(10)]
    rows.append((10, "http://h.example/", "<div>Story 10</div><div>goes on</div><div>All rights reserved</div>"))
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {**{i: f"Story {i}" if i < 6 else f"Item {i} Price {i}" for i in range(10)}, 10: "Story 10 goes on"}


def test_long_alignments_are_split(monkeypatch):
    page, template = (
        main_text.blocks(main_text.parse("".join(f"<div>{x}</div>" for x in texts)))[0]
        for texts in (["a", *range(40), "b", "c"], ["a", "b", *range(50, 60), "c"])
    )
    whole = main_text.partners(page, template)
    monkeypatch.setattr(main_text, "CELLS", 20)
    split = main_text.partners(page, template)
    assert len(whole) == len(split) == len(template.names)
    assert whole[1] == split[1] == 1 and whole[43] == split[43] == 13


def test_article_is_a_hint_among_the_slots(spark):
    body = "The whole story of day {0} is told below its teaser, outside of the article element."
    rows = [(i, "http://a.example/", f"<article><p>Story {i}</p><div>All rights reserved</div></article><div>More {i}</div>") for i in range(4)]
    rows += [(10 + i, "http://b.example/", f"<article>Teaser {i}</article><div>{body.format(i)}</div>") for i in range(4)]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {**{i: f"Story {i}" for i in range(4)}, **{10 + i: f"Teaser {i} {body.format(i)}" for i in range(4)}}


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 16))
    vectors = [(centres[i % 5] * (i % 3) + rng.normal(size=16)).astype(np.float32).tolist() for i in range(3000)]
    vectors[40:80] = [vectors[7]] * 40
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [None] + [1.0] * 15), (3060, [float("nan")] * 16), (3080, [1.0, 2.0]),
           (None, vectors[0]), (3100, []), (20, vectors[20])]
    df = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").repartition(3)
    got = {}
    for r in nearest(df.selectExpr("*", "1 AS id", "'x' AS curve"), "vec_id % 20 = 0", k=7).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    data = np.array(vectors, np.float64)
    assert sorted(got) == list(range(0, 3000, 20))
    for query, found in got.items():
        scores = (data * data[query]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:7]
        assert [f[:2] for f in sorted(found)] == [(k + 1, i) for k, i in enumerate(want)]
        assert np.allclose([f[2] for f in sorted(found)], scores[want], rtol=1e-12)
    assert nearest(df.where("false"), "true").count() == 0


def test_constant_headings_stay_in_the_article(spark):
    """Made-up pages whose menu and closing line have names that tell nothing,
    so that only the other pages show what they are."""
    page = ("<div class='x1'><p>Start</p><p>Contact</p></div><article><h3>By the editors</h3><h1>Title {0}</h1><p>Text {0}</p>"
            "<h2>Summary</h2><p>End {0}</p><div class='x2'>Printed on paper</div></article>")
    rows = [(i, "http://h.example/", page.format(i)) for i in range(6)]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"By the editors Title {i} Text {i} Summary End {i}" for i in range(6)}
    bare = page.replace("article>", "section>")
    rows = [(i, "http://h.example/", bare.format(i)) for i in range(6)]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Title {i} Text {i} Summary End {i}" for i in range(6)}


def test_copies_of_queries_are_not_broadcast(spark):
    vectors = np.random.default_rng(3).normal(size=(200, 8)).tolist()
    found = nearest(spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>"), "vec_id % 20 = 0")
    assert found.count() == 200
    found.collect()
    joins = re.findall(r"\w+Join \[[^\]]*\bpart#", found._jdf.queryExecution().executedPlan().toString())
    assert joins and not any("Broadcast" in j for j in joins)
