"""Main text of made-up pages in several layouts, tidy and broken."""

import pytest

from encore.llm.main_text import extract_main_text, main_text

LONG = "The quick brown fox jumps over the lazy dog near the old river bank and rests there for the whole afternoon."
NEXT = "Nobody had told the dog about it, so it slept on until the evening, when the rain came down on both of them."
LAST = "Then they went home, each by another way, and never spoke of the matter again, which suited everybody well."
MENU = "<ul class='menu'>" + "".join(f"<li><a href='/{i}'>Section number {i}</a></li>" for i in range(12)) + "</ul>"

PAGES = {
    "article with all that surrounds it": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Site name</header><nav>{MENU}</nav>"
        f"<div class='cookie-notice'>{LONG}</div><article><header><h1>A &amp; B</h1></header><p>{LONG}</p>"
        f"<script>if (a < b) document.write('</p>')</script><aside>{NEXT}</aside><p>{NEXT}<div class='ad'>Buy!</div><p>{LAST}"
        f"<footer>Filed under dogs</footer><section id='comments'><p>{LONG}</p><p>{LONG}</p></section></article>"
        f"<form><p>{NEXT}</p></form><footer>&copy; us</footer></body></html>",
        f"A & B\n{LONG}\n{NEXT}\n{LAST}",
    ),
    "divisions only": (
        f"<body class='has-sidebar'><div id='top'>{MENU}</div><div class='wrap'><h1>Title</h1><div class='text'><p>{LONG}</p>"
        f"<p>{NEXT}</p><p>{LAST}</p></div><div class='sidebar'><p>{LONG}</p></div></div><div><a href='/'>Home</a></div></body>",
        f"Title\n{LONG}\n{NEXT}\n{LAST}",
    ),
    "two sections": (
        f"<body>{MENU}<div><div><p>{LONG}</p><p>{NEXT}</p><p>{LAST}</p></div><div><p>{NEXT}</p><p>{LONG}</p><p>{LAST}</p></div></div>",
        f"{LONG}\n{NEXT}\n{LAST}\n{NEXT}\n{LONG}\n{LAST}",
    ),
    "unclosed tags and a cut end": (f"<article><h1>One<p><b>{LONG}<br><p>a  <i>b</i>\n c<li>x<li>y &lt;z&gt;<p title='a>b'>{NEXT}</arti", f"One\n{LONG}\na b c\nx\ny <z>\n{NEXT}"),
    "short article beside a long advert": (f"<nav>{MENU}</nav><div class='ad'>{LONG}</div><article><p>Yes.</p></article>", "Yes."),
    "no markup": (f"1 < 2 and {LONG}", f"1 < 2 and {LONG}"),
    "nothing but menus": (f"<nav>{MENU}</nav><!-- {LONG}", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_long_and_deep_pages_end():
    assert main_text("<div>" * 20_000 + "deep" + "</div>" * 20_000) == "deep"
    assert len(main_text(f"<article>{f'<p>{LONG}</p>' * 20_000}")) == 20_000 * (len(LONG) + 1) - 1
    for odd in ("<" * 50_000, "<a '" * 20_000, "</" * 20_000, "<!--" * 20_000, "<script " * 20_000, "&" * 50_000):
        main_text(odd)


def test_pages_of_a_table(spark):
    rows = [(1, "u", PAGES["no markup"][0], "x", 1), (1, "u", None, "x", 2), (None, None, "", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string, row int")
    got = [(r.row.page_id, r.row.row, r.main_text) for r in extract_main_text(pages).collect()]
    assert sorted(got, key=str) == sorted([(1, 1, PAGES["no markup"][1]), (1, 2, ""), (None, None, "")], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
