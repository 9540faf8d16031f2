import pytest

from revgraph.llm.main_text import extract_main_text, main_text

LONG = "This is a paragraph of the article, and it has the words that one would expect in it."
MORE = "There is more to say on the matter, so here is a second one with all that it needs."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""),
    (f"<nav><a href=x>Home</a></nav><article><h1>News</h1><p>{LONG}</p><p>Short.</p></article>"
     "<footer>&copy; Site</footer>", f"News {LONG} Short."),
    (f"<div class='menu'><a>One</a></div><p>{LONG}</p><div id=comments><p>{MORE}</p></div>", LONG),
    (f"<article><p>A &amp; B&nbsp; &lt;i&gt;\n c <b>bo</b>ld</p><p>{LONG}<br>end",
     f"A & B <i> c bold {LONG} end"),
    (f"<script>var t = '<p>{LONG}</p>'</script><style>p {{}}</style><main><p>{MORE}</p></main>", MORE),
    (f"<!-- <p>{LONG}</p> --><article><p title='a > b'>{MORE}</p><aside>{LONG}</aside></article>",
     MORE),
    (f"<div class=ad>Buy<article><p>{LONG}</p></article>", LONG),
    (f"<p>{LONG}</p><p><a href=x>{MORE}</a></p><p>{MORE}</p>", f"{LONG} {MORE}"),
    (f"<div class='layout no-sidebar'><p>{LONG}</p></div><p>{MORE}</p>", f"{LONG} {MORE}"),
    (f"<article><h2 id='social-impact'>Impact</h2><p>{LONG}</p><section id='related-work'><p>{MORE}</p>"
     "</section></article>", f"Impact {LONG} {MORE}"),
    (f"<form><div><a href=x>Home</a></div><p>{LONG}</p><input><p>{MORE}</p></form>", f"{LONG} {MORE}"),
    (f"<p>{LONG}</p><form><p>{MORE}</p><label>Name</label></form><p>{MORE}</p>", f"{LONG} {MORE}"),
    (f"<article><p>{LONG}</p><form><label>Your mail</label></form></article>", LONG),
    (f"<article><p>{LONG}</p><p>It is on <a>the list of all that there is to know</a> and on more of them."
     f"</p><p><a>{MORE}</a></p></article>",
     f"{LONG} It is on the list of all that there is to know and on more of them."),
    (f"<div class='widget'><p>{LONG}</p></div>", LONG),
    (f"<p>{LONG}</p><div class='box related-posts'><p>{MORE}</p></div>", LONG),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_long_and_broken_markup_is_read_in_linear_time():
    assert main_text("<p a='" * 20_000) == ""
    assert len(main_text(f"<article>{f'<p>{LONG}' * 5000}")) == 5000 * (len(LONG) + 1) - 1


def test_rows(spark):
    pages = spark.createDataFrame(
        [(1, "u", f"<p>{LONG}é</p>", 5), (1, None, None, 5), (None, "v", "", 5)],
        "page_id bigint, url string, html string, text int")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == sorted(
        [(1, "u", LONG + "é", len(LONG) + 1), (1, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
