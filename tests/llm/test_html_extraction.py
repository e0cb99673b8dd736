"""Test main-text extraction on synthetic pages with known article text."""

import html
import re

import pytest
from pyspark.sql import functions as F

from fitloom.llm.html_extraction import extract_main_text, extract_article_text
from fitloom.llm.queries import extract_page_texts
from fitloom.llm.tables import SCHEMAS
from fitloom.runtime import create_local_dataframe
from tests.llm.support import read_rows

PROSE = "The river rose in the night, quietly, and by morning the lower meadow had become a lake."
OTHER_PROSE = "Something else entirely, with commas, clauses, and enough length to look like prose."
LINK_LIST_HTML = "".join(f'<li><a href="/{n}">{OTHER_PROSE}</a></li>' for n in range(9))


def html_paragraphs(text: str, count: int) -> str:
    return f"<p>{text}</p>" * count


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINK_LIST_HTML}</ul></div><div>{html_paragraphs(PROSE, 3)}</div><div>© 2020</div>",
        f"<div>{html_paragraphs(PROSE, 3)}</div><div id='userComments'>{html_paragraphs(OTHER_PROSE, 30)}</div>",
        f"<div>{html_paragraphs(PROSE, 2)}</div><div class='ad'>{OTHER_PROSE}</div><div>{PROSE}</div>",
        f"<p>{PROSE}</p><div>{html_paragraphs(PROSE, 2)}</div><footer>{OTHER_PROSE}</footer>",
        f"<article><section><p>{PROSE}</section><aside>{OTHER_PROSE}</aside>{html_paragraphs(PROSE, 2)}",
        f"<table><tr><td><ul>{LINK_LIST_HTML}</ul><td>{PROSE}<br>{PROSE}<br><br>{PROSE}</table>",
        f"<form><div class='has-sidebar'><main>{html_paragraphs(PROSE, 3)}</main></div></form>",
        f"<div class='with-sidebar'><article>{html_paragraphs(PROSE, 3)}</article></div>",
        f"<form id='page'><div>{html_paragraphs(PROSE, 3)}</div><nav>{OTHER_PROSE}</nav></form>",
        f"<article class='post has-comments'>{html_paragraphs(PROSE, 3)}</article><p>{OTHER_PROSE}",
        f"<article>{html_paragraphs(PROSE, 3)}</article><div id='comments'>"
        f"<article>{html_paragraphs(OTHER_PROSE, 9)}</article></div>",
        f"<div role='dialog'>{OTHER_PROSE}</div><p hidden>{OTHER_PROSE}</p><div>{html_paragraphs(PROSE, 3)}"
        f"<form><p>{OTHER_PROSE}</p><input></form><script>'<p>{OTHER_PROSE}</p>'</script><!--{OTHER_PROSE}-->",
        f"<ul>{LINK_LIST_HTML}</ul>{html_paragraphs(PROSE, 3)}",
        f"<div class='page sidebar-right'><div class='post'><h1>{PROSE}</h1>{html_paragraphs(PROSE, 2)}"
        f"</div><div class='sidebar'><div class='content'><h1>About</h1>{html_paragraphs(OTHER_PROSE, 9)}",
        f"<div class='masthead'><div class='content'><h1>{OTHER_PROSE}</h1></div></div>"
        f"{html_paragraphs(PROSE, 3)}",
        f"<div class='sticky-header'><div role='main'>{html_paragraphs(PROSE, 3)}</div></div>",
        f"<div class='widget'><div itemprop='articleBody'>{html_paragraphs(PROSE, 3)}</div>"
        f"<div itemprop='comment'>{html_paragraphs(OTHER_PROSE, 9)}</div></div>",
        f"<div class='post comments-open ad-free'>{html_paragraphs(PROSE, 3)}</div>"
        f"<div class='comments comments-open'>{html_paragraphs(OTHER_PROSE, 9)}</div>",
        f"<article class='post topic-social-media'><h2>{PROSE}</h2>{html_paragraphs(PROSE, 2)}",
        f"<div class='site-header-fixed'><article class='post topic-social-media'><h2>{PROSE}</h2>"
        f"{html_paragraphs(PROSE, 2)}</article></div><p>{OTHER_PROSE}",
        f"<div class='sidebar'><article><h1>Teaser</h1><p>{OTHER_PROSE}</p></article></div>"
        f"<div>{html_paragraphs(PROSE, 3)}</div>",
        f"<aside><article><h1>Teaser</h1><p>{OTHER_PROSE}</p></article></aside>"
        f"<div>{html_paragraphs(PROSE, 3)}</div>",
        f"<article>{html_paragraphs(PROSE, 3)}<ol class='commentlist'>{f'<li>{OTHER_PROSE}' * 40}</ol>",
        f"<article>{html_paragraphs(PROSE, 3)}<div id='disqus_thread'>{html_paragraphs(OTHER_PROSE, 9)}</div>",
        f"<article>{html_paragraphs(PROSE, 3)}<section id='related-work'><ul>{LINK_LIST_HTML}</ul></section>",
        f"<article>{html_paragraphs(PROSE, 3)}<div class='share-this'>Share</div><p class='ad'>{OTHER_PROSE}",
    ],
)
def test_removes_boilerplate(page):
    assert extract_article_text(page) == "\n".join([PROSE] * 3)


def test_preserves_all_article_content_in_order():
    page = f"""<title>Site</title><header><h1>Site</h1></header><article><h1>A &amp; B</h1>
        <p>One\t <b>bo</b>ld&nbsp;<a href="x">link</a> &lt;p&gt; &#x1F600;<p>No.<ul><li>{PROSE}
        <li>{PROSE}<li>x</ul>loose<blockquote>quoted</blockquote></article>"""
    expected = [
        "A & B",
        "One bold link <p> 😀",
        "No.",
        PROSE,
        PROSE,
        "x",
        "loose",
        "quoted",
    ]
    assert extract_article_text(page).split("\n") == expected


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    ("part", "text"),
    [
        (
            f"<section id='related-work'><h2>Work</h2><p>{OTHER_PROSE}</p></section>",
            f"Work\n{OTHER_PROSE}",
        ),
        (f"<div class='market-share'>{OTHER_PROSE}</div>", OTHER_PROSE),
        (
            "<h2 id='social-impact'>Impact</h2><h2 class='section-header'>Next</h2>",
            "Impact\nNext",
        ),
        ("<div class='section-header'><h2>Next</h2></div>", "Next"),
        ("<p>Its <span class='market-share'>31%</span> fell.</p>", "Its 31% fell."),
        (
            "<pre><code>x = 1 <span class='hljs-comment'># one</span></code></pre>",
            "x = 1 # one",
        ),
    ],
)
def test_preserves_article_text_with_boilerplate_like_class_or_id(
    container, part, text
):
    page = f"<nav>{LINK_LIST_HTML}</nav><{container}><p>{PROSE}</p>{part}<p>{PROSE}</p></{container}>"
    assert extract_article_text(page) == f"{PROSE}\n{text}\n{PROSE}"


def test_preserves_headline_in_article_header():
    title = "<header class='entry-header'><h1>Flood</h1></header>"
    assert (
        extract_article_text(f"<article>{title}<p>{PROSE}</p></article>")
        == f"Flood\n{PROSE}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        (f"<nav>{LINK_LIST_HTML}</nav><footer>{OTHER_PROSE}</footer>", ""),
        (f"<ul>{LINK_LIST_HTML}</ul>", ""),
        (f"<div class='cookie-notice'>{OTHER_PROSE}</div>", ""),
        (f"<div class='ad'>{OTHER_PROSE}</div><article><p>A</article>", "A"),
        ("</div><![odd[x]]><p>a</span> b", "a b"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<P title='a>b'>1 < 2<svg/> <SCRIPT>'<p>x'</Script><a href=/x/>", "1 < 2"),
        ("cut" + "<a " * 100_000, "cut"),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\ufffdA"),
    ],
    ids=range(11),
)
def test_edge_case_markup(page, text):
    assert extract_article_text(page) == text


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        *[(None, "u", "<p>a")] * 2,
        (2, "u", html_paragraphs(PROSE, 9999)),
    ]
    pages = create_local_dataframe(spark, rows, SCHEMAS["pages"]).withColumn(
        "text", F.lit(1)
    )
    texts = [row.text for row in extract_main_text(pages).collect()]
    assert texts == ["", "a", "a", "\n".join([PROSE] * 9999)]
    assert extract_main_text(pages.filter("false")).collect() == []


def test_extracts_article_text_from_stored_pages(spark, learning_dir):
    expected = []
    for row in read_rows(learning_dir, "pages"):
        article = re.search(r"<article>(.*)</article>", row["html"], re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split(r"<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert sorted(extract_page_texts(spark, learning_dir).collect()) == sorted(expected)
