"""Labelled web pages that the article extractor learns from.

Pages are put together from fragments of common page layouts.  Fragments of the article are
marked with the attribute ``data-article``, which the extractor reads as the label only.  The
words are placeholders: the extractor looks at tags, lengths and marks, not at words.  Some
pages have no class names or random ones, so that the extractor doesn't depend on them.
"""

from __future__ import annotations

import random
import re

WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore magna".split()
#: Each fragment is one way to write a part of a page; # stands for words and $ for a sentence.
HEADERS = ["<header><a href='/'>#</a><p>#</p></header>", "<div class='site-header'><h2>#</h2></div>",
           "<div id='masthead'><span>#</span></div>", ""]
MENUS = ["<nav><ul><li><a href='/a'>#</a></li><li><a href='/b'>#</a></li><li><a href='/c'>#</a></li></ul></nav>",
         "<div class='menu'><a href='/a'>#</a> <a href='/b'>#</a> <a href='/c'>#</a></div>",
         "<ul class='breadcrumb'><li><a href='/'>#</a></li><li><a href='/x'>#</a></li></ul>"]
ADVERTS = ["<div class='ad'>$</div>", "<div class='advert banner'><p>$ $</p></div>", "<aside class='sponsored'>$</aside>",
           "<div id='ads-top'><a href='/buy'>#</a> $</div>", ""]
NOTICES = ["<div class='cookie-notice'><p>$</p><button>#</button></div>", "<div role='alert' class='notice'>$</div>",
           "<div class='gdpr consent'>$ $</div>", "", ""]
FORMS = ["<form action='/s'><label>#</label><input><button>#</button></form>",
         "<div class='newsletter'><form><p>$</p><input></form></div>", "", ""]
SIDEBARS = ["<aside><h3>#</h3><ul><li><a href='/r'>#</a></li><li><a href='/s'>#</a></li></ul></aside>",
            "<div class='sidebar'><h4>#</h4><p>$</p></div>", "<div class='related'><h3>#</h3><a href='/t'># #</a></div>", ""]
COMMENTS = ["<section class='comments'><h3>#</h3><div class='comment'><p>$</p></div><div class='comment'><p>$ $</p>"
            "</div></section>", "<div id='comments'><ul><li><b>#</b><p>$ $ $</p></li></ul></div>",
            "<ol class='comment-list'><li>$</li><li>$ $</li></ol>", "", ""]
COMMENTS += ["<div class='discussion'><h2>#</h2><div class='reply'><b>#</b><div>$ $</div></div><div class='reply'><b>#</b><div>$</div>"
             "</div><div class='reply'><b>#</b><div>$ $ $</div></div></div>"]
MENUS += ["<table class='toolbar'><tr><td><a href='/a'>#</a></td><td><a href='/b'>#</a></td></tr></table>",
          "<div class='links'><a href='/a'>#</a> | <a href='/b'>#</a> | <a href='/c'>#</a></div>",
          "<div class='links'><a href='/a'>#</a><br><a href='/b'>#</a></div>"]
SIDEBARS += ["<div class='widget'><h2>#</h2><ul><li><a href='/r'># #</a></li><li><a href='/s'># #</a></li><li><a href='/t'>#</a></li></ul></div>"]
FOOTERS = ["<footer>&copy; # &middot; $</footer>", "<div class='footer'><p>&copy; #</p><a href='/p'>#</a></div>",
           "<div id='site-footer'>© # $</div>",
           "<div class='legal'><ul><li><a href='/i'>#</a></li><li><a href='/p'>#</a></li></ul><p>© #. $</p></div>"]
BODIES = ["<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>", "<div class='content'>{}</div>",
          "<div class='post'><div class='entry-content'>{}</div></div>", "<section id='article-body'>{}</section>"]
TEXTS = ["<p data-article>$ $ $</p>", "<p data-article>$</p>", "<p data-article>#.</p>", "<p data-article><b>$<br>$",
         "<h2 data-article>#</h2>", "<h3 data-article>#</h3><p data-article>$ $</p>", "<h4 data-article># #</h4>",
         "<ul><li data-article>$</li><li data-article>#</li></ul>",
         "<ol><li data-article>$</li><li data-article>$ $</li><li data-article>#.</li></ol>",
         "<blockquote data-article>$ $</blockquote>", "<p data-article>$ <a href='/l'>#</a> $ $ $</p>",
         "<div data-article>$ $</div>", "<pre data-article>#</pre>", "<table><tr><td data-article>#</td></tr></table>"]


def _fill(rng: random.Random, fragment: str) -> str:
    def words(low: int, high: int) -> str:
        return " ".join(rng.choice(WORDS) for _ in range(rng.randint(low, high)))

    return "".join(words(1, 4) if c == "#" else words(6, 30).capitalize() + "." if c == "$" else c for c in fragment)


def _renamed(rng: random.Random, page: str) -> str:
    """The page without class and id names, or with random ones."""
    names: dict[str, str] = {}
    drop = rng.random() < 0.5

    def rename(match: re.Match) -> str:
        return "" if drop else names.setdefault(match[0], f" class='{''.join(rng.choices('abcdefghijklmnop', k=6))}'")

    return re.sub(r" (?:class|id|role)='[^']*'", rename, page)


def labelled_pages(count: int = 1200, seed: int = 8, renamed: float = 0.5) -> list[str]:
    """The same pages for the same arguments; a share of ``renamed`` has lost its class names."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        texts = [rng.choice(["<h1 data-article>#</h1>", "<h1 data-article># $</h1>", ""])]
        for _ in range(rng.randint(1, 8)):
            texts.append(rng.choice(TEXTS[:4] + TEXTS))
            if rng.random() < 0.1:
                texts.append(rng.choice(ADVERTS + SIDEBARS))
        before = [rng.choice(HEADERS), rng.choice(MENUS), rng.choice(ADVERTS), rng.choice(NOTICES), rng.choice(FORMS)]
        after = [rng.choice(SIDEBARS), rng.choice(COMMENTS), rng.choice(FORMS), rng.choice(FOOTERS)]
        parts = [*before, rng.choice(BODIES).format("".join(texts)), *after]
        body = _fill(rng, "".join(parts))
        if rng.random() < renamed:
            body = _renamed(rng, body)
        pages.append(f"<html><head><title>#</title></head><body>{body}</body></html>")
    return pages
