import random
import time

import pytest

from shoppulse.llm import site_style
from shoppulse.llm.site_style import main_text


def _text(seed, n=12):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_article_without_furniture():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <header><h1>Site</h1></header><nav><ul><li>Home</li></ul></nav><div class="ad">Buy</div>
      <main><article><h1>Caf&eacute; &amp; more</h1><p><b>Bold<br>
      text <i>here</i><p>Second&nbsp; one<script>var x="</p>";</script> ends</p><!-- no -->
      <ul><li>first<li>second</ul><form>Name <input></form><aside>See also</aside>
      <div class="cookieNotice">We use cookies</div><table><tr><td>a</td><td>b</td></tr></table>
      <section id="comments"><article class="comment"><p>Nice!</p></article></section></article></main>
      <section class="comments"><article><p>Great!</p></article></section>
      <footer>&copy; Site</footer></body></html>"""
    assert site_style.main_text(page, set()).split("\n\n") == [
        "Café & more", "Bold text here", "Second one ends", "first", "second", "a b"]
    assert site_style.main_text(None, set()) == site_style.main_text("", set()) == ""
    assert site_style.main_text("plain <b>text", set()) == "plain text"


def test_undeclared_furniture_is_found_by_comparing_pages(spark):
    rows = []
    for i in range(40):
        rows.append((i, f"http://a.example/{i}", "<div class=top><p>All about us</p></div>"
                     f"<div class=x1><p>{_text(i)}</p><p>{_text(-i)}</p></div><div><p>Call 555</p></div>", "t"))
    rows += [(100, "http://b.example/1", "<div class=top><p>All about us</p></div>", "t"),
             (101, None, None, None), (102, "no url", "", "t"),
             (103, "http://b.example/2", "<p>" + "long " * 40_000, "t"), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = site_style.with_main_text(pages)
    assert out.columns == pages.columns
    got = {r["page_id"]: r["text"] for r in out.collect()}
    assert all(got[i] == f"{_text(i)}\n\n{_text(-i)}" for i in range(40))
    assert got[100] == "All about us" and got[101] == got[102] == "" and len(got[103]) == 199_999
    assert out.count() == len(rows) and site_style.with_main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_are_no_evidence(spark):
    pages = spark.createDataFrame([(i, "http://c.example/", f"<div><p>{_text(1)}</p></div>") for i in range(50)],
                                  "page_id long, url string, html string")
    assert {r["text"] for r in site_style.with_main_text(pages).collect()} == {_text(1)}


def test_names_make_no_furniture_of_the_main_text():
    text = _text(1, 60)
    for page in (f'<article><h2 id="related-work">{text}</h2></article>',
                 f'<article><p>{text}</p><section id="search"><p>{text}</p></section></article>',
                 f'<main><div class="with-sidebar"><p>{text}</p><div class="sidebar">Tags</div></div></main>',
                 f'<div class="has-sidebar"><p>{text}</p><div class="sidebar">Tags</div></div>',
                 f'<form><nav>Home</nav><div><p>{text}</p></div><form>Name</form></form>',
                 f'<form><div class="menu">Home</div><main><p>{text}</p></main></form>',
                 f'<body class="no-comments"><div class="with-comments"><article>{text}</article></div></body>',
                 f'<article><p>{text}</p><div class="comments"><p>{text * 3}</p></div></article>'):
        assert set(site_style.main_text(page, set()).split("\n\n")) - {"Name"} == {text}, page


def test_copies_with_changing_adverts_are_no_evidence(spark):
    texts = [_text(1)] * 18 + [_text(2), _text(3)]
    pages = spark.createDataFrame([
        (i, f"http://d.example/{i}", f'<div class="ad">{_text(100 + i)}</div><article><p>{text}</p></article>')
        for i, text in enumerate(texts)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in site_style.with_main_text(pages).collect()} == dict(enumerate(texts))


@pytest.mark.parametrize("inside, kept", [
    ('<p class="share-price">X</p>', True), ('<div class="social-sciences">X</div>', True),
    ('<h2 class="related-work">X</h2>', True), ('<table class="widget-sales"><tr><td>X</table>', True),
    ('<div class="related-posts">X</div>', False), ('<div style="display: none">X</div>', False),
    ("<![foo[ X", False), ("<!-- y <p>X", False), ("<![> <p>X", True)])
def test_names_and_broken_markup_inside_an_article(inside, kept):
    text = main_text(f"<!DOCTYPE html [<!ENTITY a 'b'>]><article><p>What the page is about.</p>{inside}</article>", set())
    assert text == "What the page is about." + "\n\nX" * kept


def test_a_teaser_does_not_hide_the_main_text():
    text = "All that the page has to say. " * 20
    assert text.strip() in main_text(f"<div>{text}</div><article>More</article>", set())


def test_time_grows_with_the_page_not_its_depth():
    start = time.process_time()
    assert main_text("<div>x" * 5000, set()).count("x") == 5000
    assert time.process_time() - start < 10
