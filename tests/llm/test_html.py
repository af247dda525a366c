"""Main texts of made-up pages."""

from __future__ import annotations

import pytest
from quarry.llm.html import extract_main_text, main_text

LONG = "The river rose by two metres in a night and the lower town was cut off until noon"


def test_article_among_boilerplate():
    page = f"""<!doctype html><html><head><title>x</title><style>p{{}}</style></head><body class="with-sidebar">
    <header><p>{LONG}</p></header><nav><ul><li><a href="/">Home</a><li><a href="/a">News</a></ul></nav>
    <div class="cookie-notice"><p>{LONG}</p></div><script>var a = "<p>{LONG}</p>";</script>
    <article><h1>A &amp; B&nbsp;&copy;</h1><p>{LONG}, <a href="#">he</a> <b>said</b>.<p>{LONG}<br>again
    <section><p>Third  part\n here &lt;b&gt; &#8364;5 {LONG}</section><aside>{LONG}</aside></article>
    <div id="comments"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>
    <form><p>{LONG}</p></form><!-- <p>{LONG}</p> --><footer>&copy; {LONG}</footer>"""
    assert main_text(page) == "\n".join([
        "A & B ©", f"{LONG}, he said.", f"{LONG} again", f"Third part here <b> €5 {LONG}",
    ])


def test_page_without_article_element():
    links = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><div><p>{LONG}</p><p>{LONG}.</p><p>{LONG}!</p></div></div></body>"
    assert main_text(page) == f"{LONG}\n{LONG}.\n{LONG}!"


def test_whole_article_in_nested_parts():
    five = "".join(f"<p>{LONG} {i}</p>" for i in range(5))
    lines = "\n".join(f"{LONG} {i}" for i in range(5))
    links = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(30))
    assert main_text(f"<article><h1>Title</h1><div>{five}</div></article>") == f"Title\n{lines}"
    parts = f"<section><h2>One</h2>{five}{five}</section><ul>{links}</ul><section><h2>Two</h2><p>{LONG}</p></section>"
    want = f"Title\nBy Ann\nOne\n{lines}\n{lines}\nTwo\n{LONG}"
    head = '<div><h1><a href="/">Title</a></h1></div><div>By <a href="/ann">Ann</a></div>'
    for outer in ("article", "div"):
        page = f"<body><ul>{links}</ul><div><{outer}>{head}<div><div>{parts}</div></div></{outer}></div><div>Small print</div></body>"
        assert main_text(page) == want


@pytest.mark.parametrize("frame", [
    '<div id="page" class="with-sidebar">', '<form action="/page.aspx">', '<div class="comments-open">', '<form><div class="header-fixed no-sidebar">',
])
@pytest.mark.parametrize("element", ["article", "div"])
def test_names_of_frames_around_the_page(frame, element):
    page = f"""<body>{frame}<div class="site-header"><p>{LONG}</p></div><form class="search"><p>Find</p></form>
    <{element}><div class="article-header"><h1>Title</h1></div><p>{LONG}</p><p>{LONG}.</p><p>{LONG}!</p></{element}>
    <div class="sidebar"><p>{LONG}</p></div></div></form>"""
    assert main_text(page) == f"Title\n{LONG}\n{LONG}.\n{LONG}!"


@pytest.mark.parametrize("element", ["article", "div"])
def test_comments_longer_than_the_article(element):
    replies = f'<article class="comment-body"><p>{LONG}</p></article><article><p>{LONG}</p></article>' * 9
    page = f'<body><{element}><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></{element}><div id="comments"><h2>18 replies</h2>{replies}</div>'
    assert main_text(page) == f"Title\n{LONG}\n{LONG}"
    page = f'<body><div class="with-sidebar">{page[6:]}</div>'
    assert main_text(page) == f"Title\n{LONG}\n{LONG}"
    assert main_text(f'<div class="ad">{LONG}</div><{element}><h1>Title</h1><p>Short</p></{element}>') == "Title\nShort"


@pytest.mark.parametrize("part", [
    "<section aria-label='The hidden cost'>{}</section>", "<div class='mb-4 hidden md:block'>{}</div>", "<section id='search-engines'>{}</section>",
    "<h2 id='social-impact'>Impact</h2>{}", "<section id='related-work'>{}</section>", "<div class='share-price'>{}</div>", "<p title=it's>Don't lose this text</p>{}",
])
@pytest.mark.parametrize("element", ["article", "div"])
def test_parts_whose_names_only_sound_like_boilerplate(part, element):
    page = f"<body><{element}><h1>Title</h1><p>{LONG}</p><p>{LONG}!</p>{part.format(f'<p>{LONG}?</p>')}</{element}>"
    extra = [t for t in ("Impact", "Don't lose this text") if t in part]
    assert main_text(page) == "\n".join(["Title", LONG, f"{LONG}!", *extra, f"{LONG}?"])


@pytest.mark.parametrize("name", ["commentlist", "responses", "user-comments", "comment-list js-thread"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_lists_of_comments(name, element):
    page = f"<body><div><{element}><h1>Title</h1><p>{LONG}</p><p>{LONG}!</p></{element}><ol class='{name}'><li><p>{LONG}</p></li><li><p>{LONG}</p></li></ol></div>"
    assert main_text(page) == f"Title\n{LONG}\n{LONG}!"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain words", "plain words"), ("<p>", ""), ("<", "<"), ("a < b", "a < b"), ('<p class="x>open', "open"),
    ("<p>one</p></p></div>two", "one\ntwo"), ("<script>never closed <p>x</p>", ""), ("<!-- never closed <p>x</p>", ""), ("<nav>only</nav>", ""),
    ("<b>" * 20_000 + "deep", "deep"), ("<div>" * 20_000 + "deep" + "</div>" * 20_000, "deep"), ("<p>" + "x " * 200_000 + "</p>", " ".join("x" * 200_000)),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_tables(spark):
    rows = [(1, "<p>a</p>", "t"), (1, "<p>a</p>", "t"), (None, None, None)]
    df = spark.createDataFrame(rows, "page_id int, html string, text string")
    assert sorted(r.text for r in extract_main_text(df).collect()) == ["", "a", "a"]
    assert extract_main_text(df.where("page_id > 5")).count() == 0
