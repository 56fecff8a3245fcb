import itertools
import time

import numpy as np
import pytest
from postlens.llm import articles
from postlens.llm.sample_pages import labelled_pages
from pyspark.sql import functions as F

#: Made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>Bread</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">Baking</a></li></ul></nav>
<div class="ad">Cheap ovens for every kitchen, only this week.</div>
<article><h1>How to bake   bread</h1><p><b>Flour &amp; water<br>make dough.<p>Let it rest for
two hours.</p><p>Bake.</p></article>
<section class="comments"><h3>Comments</h3><div class="comment"><p>I tried this and it was very good indeed.</p></div></section>
<form><label>Your mail</label><input></form><footer>&copy; Bakers &middot; All rights reserved.</footer></body></html>"""


def test_article_without_the_rest(spark):
    want = "How to bake bread\n\nFlour & water make dough.\n\nLet it rest for two hours.\n\nBake."
    cut = PAGE[:PAGE.index("two hours")] + "two &am"
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p></p><br>"), (5, cut)], "id int, html string")
    got = {r.id: r.text for r in rows.select("id", articles.article_text(F.col("html")).alias("text")).collect()}
    assert got[1] == want
    assert [got[i] for i in (2, 3, 4)] == ["", "", ""]
    assert got[5].endswith("Let it rest for two &am")


@pytest.mark.parametrize(("renamed", "share"), [(0, 0.97), (1, 0.93)])
def test_held_out_pages(renamed, share):
    """Without names, some adverts look just like paragraphs."""
    field = articles.sample_field()
    right = total = 0
    for page in labelled_pages(80, seed=99, renamed=renamed):
        blocks = articles.blocks_of(page)
        right += sum(bool(x) == b.label for x, b in zip(field.label(blocks), blocks, strict=True))
        total += len(blocks)
    assert right > share * total


#: Made up for the test: pages with tags and names that the sample pages don't have.  Each + stands for
#: a sentence; text of the article is in elements marked with data-article.
LAYOUTS = [
    "<div class=topnav><span><a href=1>Start</a></span> <span><a href=2>News</a></span></div><div class=story><h1 data-article>Floods"
    "</h1><div class=byline data-article>By A. Writer</div><p data-article>+ +</p><h3 data-article>Later</h3><p data-article>+ + +</p>"
    "<p data-article>+</p></div><div class=talkback><div class=opinion><i>Ann</i><p>+</p></div><div class=opinion><i>Bob</i><p>+ +</p>"
    "</div></div><div class=imprint>© 2020 The Paper</div>",
    "<table><tr><td><a href=1>One</a><br><a href=2>Two</a></td><td><h2 data-article>A walk</h2><p data-article>+ + +<p data-article>+ +"
    "<p data-article>+ + + +</td></tr></table><center>© 1999 <a href=3>Mail me</a></center>",
    "<header><h2>Our site</h2></header><section class=longread><h1 data-article>Stars</h1><p data-article>+ +</p><figure><figcaption "
    "data-article>A star at night</figcaption></figure><p data-article>+ + +</p><ul><li data-article>+</li><li data-article>+</li></ul>"
    "</section><section class=visitors><h3>4 voices</h3><div>+</div><div>+ +</div><div>+</div></section><div class=linkfarm><a href=1>"
    "More</a> <a href=2>And more</a></div><footer><p>© Stars. +</p></footer>",
    "<div class=brandbar><b>Garden weekly</b></div><div class=hub><div class=lefty><h4>Topics</h4><ul><li><a href=1>Trees</a><li><a href=2>"
    "Roses and more</a></ul></div><div class=mid><h1 data-article>Pruning roses</h1><div data-article>+ +</div><div data-article>+ + +</div>"
    "<h2 data-article>When to cut</h2><div data-article>+</div><ol><li data-article>+<li data-article>Clean the shears.</ol><div "
    "data-article>+ +</div></div></div><div class=partner>Buy our shears. +</div><div class=bottomline>© Garden weekly | <a href=3>Terms"
    "</a></div>",
]
SENTENCES = ["The river rose by two metres during the night.", "Nobody in the village had seen anything like it before, they said.",
             "We left early, and by noon the path had turned to the north, where the old mill stands."]


def test_unknown_layouts():
    field = articles.sample_field()
    right = total = 0
    for layout, first in itertools.product(LAYOUTS, range(3)):
        sentences = itertools.cycle(SENTENCES[first:] + SENTENCES[:first])
        blocks = articles.blocks_of("".join(next(sentences) if c == "+" else c for c in layout))
        right += sum(bool(x) == b.label for x, b in zip(field.label(blocks), blocks, strict=True))
        total += len(blocks)
    assert right >= 0.95 * total


def test_deep_pages_take_linear_time():
    start = time.monotonic()
    for opening in ("<div><b>x", "<h2>x<i>", "<p class='a'><span>x", "<li>x<td>", "<b><div>x</i>"):
        assert len(articles.blocks_of(opening * 50_000)) >= 50_000
    assert time.monotonic() - start < 60


def test_best_labels_equal_those_of_all_labellings():
    rng = np.random.default_rng(5)
    names = {f"f{i}": i for i in range(6)}
    for length in range(1, 8):
        field = articles.Field(names, rng.normal(size=(6, 2)), rng.normal(size=(2, 2)))
        page = [articles.Block("x", frozenset(rng.choice([*names, "unknown"], 3)), False) for _ in range(length)]
        at = [field.weights[[names[f] for f in b.features if f in names]].sum(axis=0) for b in page]

        def score(labels, at=at, moves=field.moves):
            return sum(a[y] for a, y in zip(at, labels, strict=True)) + sum(moves[y] for y in itertools.pairwise(labels))

        assert tuple(field.label(page)) == max(itertools.product((0, 1), repeat=length), key=score)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "html string")
    assert rows.select(articles.article_text(F.col("html"))).collect() == []
