"""Tests for HTML main text extraction. The pages defined here are synthetic."""

import re
import time
from html import unescape

import pytest

from cotejo.llm.main_text import extract_main_text, parse_main_text
from cotejo.llm.queries import html_main_text
from tests.checks import assert_same_rows, read_rows
from tests.llm.samples import table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
LONG_PARAGRAPH = " ".join(["A sentence of the article."] * 12)
BLOCKS = [
    "Title",
    "Hi.",
    LONG_PARAGRAPH,
    "No.",
    "So.",
    "Ok.",
    LONG_PARAGRAPH + " Again.",
    "End.",
]
BODY = "<h1>Title</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "<ul>" + '<li><a href="/x">Another page of this site</a>' * 30 + "</ul>"
BOILERPLATE_HTML = "<p>" + "Not part of it. " * 60 + "</p>"

LAYOUTS = {
    "semantic": f"""<header>{BOILERPLATE_HTML}<nav>{LINKS}</nav></header><main><article>{BODY}<footer>By me
        </footer></article><section id=comments><article>{BOILERPLATE_HTML}</article></section></main>
        <aside>{BOILERPLATE_HTML}</aside><form><p>Sign up<input name=a></p></form><footer>{BOILERPLATE_HTML}</footer>""",
    "named": f"""<body class="sidebar-left"><div class="cookieNotice">{BOILERPLATE_HTML}</div>
        <div class="page has-sidebar"><div class="post">{BODY}<div class="ad-slot">Buy</div></div>
        <div id='sidebar'>{BOILERPLATE_HTML}</div></div><div class="comment-list">{BOILERPLATE_HTML}</div>""",
    "nameless": f"""<div><div>The site</div><div>{LINKS}</div><div><p>Cookies!</p></div></div>
        <div><div>{BODY}</div><div class=x7><p>Nice post!</p></div></div><div>Copyright</div>""",
    "table": f"""<table><tr><td colspan=2>The site<tr><td>{LINKS}<td>{BODY}<td>Buy now
        <tr><td>Copyright</table>""",
    "divs as paragraphs": "<div>The site</div><div>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS)
    + "</div><div>Copyright</div>",
    "interrupted": BODY.replace(
        "<p>End", f'<div class="promo">{BOILERPLATE_HTML}</div><p>End'
    ),
    "long nameless comments": f"<div><div class=a>{BODY}</div><div class=b>{BOILERPLATE_HTML * 3}</div></div>",
    "comments beside the text": f"<div>{BODY}<div><div class=c><p>{LONG_PARAGRAPH}</div></div></div>",
    "headline apart": f"""<div><p>{LONG_PARAGRAPH}</div><div><div class="post-header"><h1>Title</h1></div>
        <div>{BODY.removeprefix("<h1>Title</h1>")}</div></div><div>{BOILERPLATE_HTML}</div>""",
    "nested comments": f"<article>{BODY}{LINKS}<article>{BOILERPLATE_HTML}</article></article>",
    "only teasers are marked": f"<div>{BODY}</div><div><article>{BOILERPLATE_HTML}</article></div>",
    "wrapped in a form": f"<form>Log in<div>{BODY}</div><div>Copyright</div></form>",
    "inside a form": f"<form><nav>{LINKS}</nav><main>{BODY}</main><p>Search</p></form>",
    "indented": re.sub(
        "(<[^/])",
        r"\n\n\n\n  \1",
        f"<div>{BODY}</div><div hidden>{BOILERPLATE_HTML}</div>",
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert parse_main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize(("n_leading", "n_closing"), [(6, 0), (1, 0), (0, 6), (6, 6)])
def test_keeps_lead_and_closing_paragraphs_from_separate_containers(
    n_leading, n_closing
):
    lead = " ".join(["A sentence of the lead."] * n_leading)
    closing = " ".join(["A sentence of the closing."] * n_closing)
    page = f"""<div>The site</div><div class=title><h1>Title</h1></div><div class=lead>{lead}</div>
        <div class=body><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div><div class=closing>{closing}</div>
        <div><div class=c>{BOILERPLATE_HTML[:200]}</div></div><div>Copyright</div>"""
    assert parse_main_text(page) == "\n\n".join(
        filter(None, ["Title", lead, LONG_PARAGRAPH, LONG_PARAGRAPH, closing])
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; &lt;b&gt; &#233;&#xE9; &nope;", "a &lt; <b> éé &nope;"),
        pytest.param("&#" + "9" * 5000, "\ufffd", id="overlong reference"),
        ("<p> a \n\t b&nbsp;c<br>d<br> <br>e", "a b c d\n\ne"),
        (
            '<P title="1 > 0">in<B>line</B> <a href=/x/>link</a> and 1 < 2',
            "inline link and 1 < 2",
        ),
        (
            '<title>T</title><script>"</p><p>x"</SCRIPT ><style>p{}</style>y<!-- <p>z -->',
            "y",
        ),
        (
            "<article><p>a<button>Go</button> b<p><a href=x>Source</a></article>",
            "a b\n\nSource",
        ),
        (
            "<ul><li>one<li>two</ul></div></p><p>three<svg/> four",
            "one\n\ntwo\n\nthree four",
        ),
        ("<p>cut off<script>var x", "cut off"),
        ('<p>cut off<a href="x', "cut off"),
        ("no markup", "no markup"),
        (f"<nav>Home</nav>{LINKS}", ""),
    ],
)
def test_strips_markup_using_browser_parsing_rules(html, text):
    assert parse_main_text(html) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "</div>", "<", "<!--", '<a x="', "<a x=' ", "<p>x"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_main_text(piece * 100_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>😀")] * 2,
        (3, "u", "<p>ab" * 50_000),
    ]
    long_text = "\n\n".join(["ab"] * 50_000)
    expected = [
        (*row[:2], text, len(text))
        for row, text in zip(rows, ["", "", "😀", "😀", long_text])
    ]
    assert_same_rows(
        extract_main_text(with_conflicting_columns(table(spark, PAGE_SCHEMA, rows))),
        expected,
    )
    assert extract_main_text(table(spark, PAGE_SCHEMA, [])).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample):
    expected = []
    for page in read_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(html_main_text(spark, sample), expected)
