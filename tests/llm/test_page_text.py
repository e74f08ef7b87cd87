"""Main texts of hand-made pages in several layouts, and odd rows."""

import pytest

from eventlens.llm.page_text import extracted, main_text

LONG = "This is a sentence of the article, and it is long enough to be told from a menu by its words."
OTHER = "The second part of the story was written by the same people who had been there with us all day."


def test_article_with_everything_around_it():
    page = f"""<!DOCTYPE html><html><head><title>A title</title><style>p {{}}</style></head><body class="with-sidebar">
    <header><a href="/">Home</a><p>{OTHER}</p></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
    <div class="cookie-notice">{OTHER}</div><!-- <p>{OTHER}</p> -->
    <article><header><h1>Fish &amp; chips</h1></header><p>{LONG}<p><b>Sh</b>ort&nbsp; \n one.<script>if (a < b) "</p>";</script>
    <form><label>Your mail</label><input name=q></form><ul><li>first</li><li>5 < 6</li></ul>
    <section id="comments"><article class="comment"><p>{OTHER}</p></article></section><p>The end.</p></article>
    <aside>{OTHER}</aside><footer>&copy; us</footer>"""
    assert main_text(page) == f"Fish & chips\n{LONG}\nShort one.\nfirst\n5 < 6\nThe end."


def test_page_without_an_article_element():
    page = f"""<body><div id=top><a href="/">Home</a> | <a href="/x">Shop</a></div><div class='content'><h1>Title</h1>
    <p>{LONG}</p><p>Yes.</p><p>{OTHER}</p><h2>See also</h2><p><a href=/1>One thing</a>, <a href=/2>another</a></p></div><div>All rights reserved.</div></body>"""
    assert main_text(page) == f"Title\n{LONG}\nYes.\n{OTHER}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("no markup, no sentence", ""),
        ("<article><p>Short.", "Short."),
        ("<nav>menu</nav><article><h1>Be.</h1><p>Be.</p></article><footer>foot</footer>", "Be.\nBe."),
        (f"<p>{LONG}<script>never closed <p>{OTHER}", LONG),
        (f"<p>{LONG}</div></p><a title=\"never closed><p>{OTHER}</p>", f"{LONG}\n<a title=\"never closed>\n{OTHER}"),
        (f"<p>{LONG} &#128512;&lt;p&gt; &amp;amp;</p>", f"{LONG} \U0001f600<p> &amp;"),
        ("<article><p>" + "%%% ### " * 50 + "</p></article>", ("%%% ### " * 50).strip()),
    ],
)
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_very_long_pages():
    page = "<article>" + f"<p>{LONG}</p>" * 20_000 + "<div>" * 20_000 + "<" * 20_000
    assert main_text(page).startswith("\n".join([LONG] * 20_000))


def test_rows(spark):
    rows = [(1, "u", f"<p>{LONG}", "x"), (1, "u", f"<p>{LONG}", "x"), (None, None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extracted(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(found.collect(), key=str) == [(1, "u", LONG, len(LONG))] * 2 + [(None, None, "", 0)]
    assert extracted(pages.limit(0)).count() == 0
