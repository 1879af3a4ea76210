"""Main text of web pages; all pages here are made up for the tests."""

from valuescope.llm.page_text import extract_text, main_text

LONG = "It was the best of times and it was the worst of times, as all that is told in the story of the two cities."


def test_text_stays_and_everything_around_it_goes():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar">
        <header><h1>Site</h1></header><div id="main-menu"><a href="/">Home</a> | <a href="/n">News</a></div>
        <div class="cookie-notice"><p>{LONG}</div><div class="content"><h2>A &amp; B</h2><p>{LONG}<p>Short   <b>line</b>.
        <ul><li><a href="/1">One other page of this site that is linked</a></ul><p>{LONG}</div><script>var a = "</p>";</script>
        <section class="comments"><p>{LONG}</section><form><p>{LONG}</form><footer>&copy; Site</footer>"""
    assert main_text(page) == f"A & B\n{LONG}\nShort line.\n{LONG}"


def test_a_marked_main_part_keeps_short_and_foreign_blocks():
    page = """<nav>Menu</nav><div class="ad">Buy</div><article class="post has-comments"><header><h1>Title</h1></header><p>Kurz.
        <table><tr><td>1<td>2</table><p>&#1055;&#1088;&#1080;&#1074;&#1077;&#1090;<br>!<div class="share">Share</div></article><footer>End</footer>"""
    assert main_text(page) == "Title\nKurz.\n1\n2\nПривет !"
    assert main_text(f"<form><main><p>{LONG}</main><p>{LONG}</form>") == LONG


def test_broken_and_empty_pages():
    assert [main_text(p) for p in (None, "", "   ", "<", "<p", "<!-- x", "<script>x", "</p></div>")] == ["", "", "", "", "", "", "", ""]
    assert main_text(f"<article><p>a < b &am<p title='x>{LONG}") == "a < b &am"
    assert main_text(f"</div></nav><p>{LONG}<span class=") == LONG


def test_time_grows_with_the_page_only():
    for part in ("<p>", "<div class='a'>", "</b>", "<!-- ", "<a href=\"", "<script>", "<", "&", "<p a=' b", "<li>x"):
        main_text(part * 100_000)


def test_each_row_gives_its_text(spark):
    rows = [(1, "u", f"<article><p>{LONG}</article>", "x"), (1, "u", f"<article><p>{LONG}</article>", "x"), (2, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "u", LONG), (1, "u", LONG), (2, None, "")]
    assert extract_text(pages.limit(0)).collect() == []
