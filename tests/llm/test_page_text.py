import random
import tracemalloc

import pytest

from tidemark.llm import page_text
from tidemark.llm.page_blocks import page_blocks
from tidemark.llm.page_layouts import Layouts

# A made-up page with the parts that sites put around an article.
PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{margin:0}</style><script>var a = "</p>";</script></head><body>
<div class="cookie-notice"><p>We use cookies. Accept all cookies?</p></div>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">About</a></li></ul></nav>
<article><h1>A day at the &lt;sea&gt;</h1><p>It was   warm&nbsp;and the
water was <b>calm</b>, so we went for a long swim before lunch.<p>Later we walked home along the old harbour wall.</article>
<section class="comments"><div class="comment"><p>Nice post, I was there last year and it rained.</p></div></section>
<aside class="sidebar"><h3>Related</h3><ul><li><a href="/c">More news</a></li></ul></aside>
<form class="newsletter"><label>Email</label></form><!-- note --><footer>&copy; 2026 Site</footer></body></html>"""


def test_article_of_a_page():
    lines = ["A day at the <sea>", "It was warm and the water was calm, so we went for a long swim before lunch.", "Later we walked home along the old harbour wall."]
    assert page_text.main_texts(page_text.trained_weights(), [PAGE, None, "", "<p", "<div>" * 3000 + "x"])[:3] == ["\n".join(lines), "", ""]


@pytest.mark.parametrize("head", [
    '<noscript><div><img src="/pixel"></div></noscript>', "<template><div>x</div></template>", "<template><div>x</template>", "<title>The <section> element</title>",
])
def test_elements_in_hidden_parts_of_the_head_hide_nothing_else(head):
    assert [b.text for b in page_blocks(f"<html><head>{head}</head><body><p>a</p><div>b</div></body></html>")] == ["a", "b"]
    assert [b.text for b in page_blocks(f"<div><p>a{head}<p>b</div>c")] == ["a", "b", "c"]


def test_held_out_layouts():
    layouts = Layouts(77)
    pages = [b for b in (page_blocks(layouts.page()) for _ in range(200)) if b]
    found = page_text.judge(page_text.trained_weights(), pages)
    right = [(x >= 0.5) == b.marked for p, f in zip(pages, found) for b, x in zip(p, f)]
    assert sum(right) / len(right) > 0.98


@pytest.mark.parametrize("html, texts", [
    ("a<br>b<p>c<div>d</div>e", ["a b", "c", "d", "e"]), ("<ul><li>1<li>2</ul>3", ["1", "2", "3"]),
    ("<script>x</script>y<textarea>z</textarea>", ["y"]), ("&eacute;&#x41;&bogus;", ["éA&bogus;"]), ("</p></div>x", ["x"]),
])
def test_blocks(html, texts):
    assert [b.text for b in page_blocks(html)] == texts


@pytest.mark.parametrize("html, texts", [
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> holds</p>", ["so x=2 holds"]),
    ("<p>a <script>b</script>c <svg><text>d</text></svg>e</p>f", ["a c e", "f"]), ("<p>a<template><div>b</div>", ["a"]),
])
def test_formulas_and_hidden_elements_do_not_end_a_block(html, texts):
    assert [b.text for b in page_blocks(html)] == texts


def test_no_paragraph_of_an_article_is_lost():
    # made-up pages whose paragraphs are often of one to three words
    rng = random.Random(5)
    words = lambda low, high: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(low, high))).capitalize() + "."
    pages, articles = [], []
    for _ in range(200):
        lines = [words(3, 9), *(words(1, 3) if rng.random() < 0.4 else words(10, 80) for _ in range(rng.randint(2, 15)))]
        articles.append("\n".join(lines))
        pages.append(f'<nav><ul><li><a href="/">{words(1, 2)}</a></ul></nav><div class="ad">{words(3, 30)}</div><article><h1>{lines[0]}</h1>'
                     + "".join(f"<p>{x}</p>" for x in lines[1:]) + f"</article><footer>&copy; {words(4, 20)}</footer>")
    found = page_text.main_texts(page_text.trained_weights(), pages)
    assert sum(f == a for f, a in zip(found, articles)) >= 198


def test_inputs_of_a_very_long_page_are_not_laid_out_at_once():
    blocks = page_blocks("<table>" + "<tr><td>a cell" * 20_000 + "</table>")
    tracemalloc.start()
    assert len(page_text.judge(page_text.new_weights(), [blocks])[0]) == 20_000
    assert tracemalloc.get_traced_memory()[1] < 20_000 * page_text.INPUTS * 4 / 2
    tracemalloc.stop()


def test_odd_rows_and_an_empty_table(spark, scratch):
    rows = [(1, "u", PAGE, 7), (1, "u", PAGE, 7), (2, None, None, None), (3, "v", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    pages.write.parquet(f"{scratch}/full/pages.parquet")
    pages.limit(0).write.parquet(f"{scratch}/empty/pages.parquet")
    got = sorted((r.page_id, r.url, len(r.text), r.n_chars) for r in page_text.page_texts(spark, f"{scratch}/full").collect())
    assert [r[:2] for r in got] == [(1, "u"), (1, "u"), (2, None), (3, "v")] and [r[3] for r in got][2:] == [0, 0]
    assert all(length == n for _, _, length, n in got) and got[0][3] > 100
    assert page_text.page_texts(spark, f"{scratch}/empty").count() == 0
