"""Tests for main text extraction from synthetic HTML pages with different markup styles."""

import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.html_text import extract_main_text, main_text
from reelrank.llm.queries import page_texts
from reelrank.sources.scan import load_table
from tests.comparing import to_dict_by_key
from tests.llm.corpus import TextGenerator, sort_rows, add_conflicting_columns

TEXT_GENERATOR = TextGenerator(11)
TITLE, ONE, TWO, THREE, NOTICE, COMMENT = (
    TEXT_GENERATOR.text(count) for count in (6, 70, 3, 50, 18, 45)
)
ARTICLE = f"<h1>{TITLE}</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS = "".join(
    f'<div><a href="/u">reader</a><p>{COMMENT}</p></div>' for _ in range(6)
)
FRAGMENTS = (
    "<p>,</p>,<div>,</div>,<li>,<td>,<tr>,<a href>,</a>,<nav>,<h1>,<svg>,x,<,&".split(
        ","
    )
)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{NOTICE}</header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f'<section id="comments"><article>{COMMENTS}</article></section></main><aside>{ONE}</aside><footer>{NOTICE}',
    "class names": f'<div class="page sidebar-layout"><div class="mainMenu">{LINKS}</div>'
    f'<div class="site-header">{NOTICE}</div><div class="post has-comments">{ARTICLE}'
    f'<div class="ad-slot">{NOTICE}</div></div><div class="comment_list">{COMMENTS}</div></div>',
    "no names at all": f"<div>{LINKS}</div><div>{NOTICE}</div><div><div>{ARTICLE}<div>{LINKS}</div></div>"
    f'<div><p>{NOTICE}</p>{LINKS}</div></div><div>{TWO} <a href="/t">terms of use</a></div>',
    "nameless comments": f"<div>{LINKS}</div><div>{ARTICLE}</div><div><h3>{TWO}</h3>{COMMENTS}</div>",
    "layout table": f"<table><tr><td>{LINKS}<td>{TITLE}<br>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>{TWO}</table>",
    "sections": f"{LINKS}<div><h1>{TITLE}</h1><section><p>{ONE}<p>{TWO}</section><section><p>{THREE}</section></div>",
    "a form around everything": f"<form>{LINKS}<div>{ARTICLE}<form><label>Mail</label>{NOTICE}</form></div></form>",
    "a header in the article": f"<article><header><h1>{TITLE}</h1></header><div><p>{ONE}<ul><li>{TWO}</ul>"
    f"<blockquote>{THREE}</blockquote></div><footer>{NOTICE}</footer></article>",
    "unclosed tags": f'<NAV><a href=x>menu</NAV><DIV><H1>{TITLE}</H1><P><B>{ONE}<BR><P><I>{TWO}<P>{THREE}<a href="',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><head><title>t</title><style>p{}</style><script>var x = "</p><p>no";</script></head>'
    assert main_text(f"{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}") == "\n".join(
        [TITLE, ONE, TWO, THREE]
    )


@pytest.mark.parametrize(
    "story", ["<h1>{}</h1><p>{}</p>", "<div><h1>{}</h1></div><div><div>{}</div></div>"]
)
def test_prefers_short_article_over_longer_unlabeled_text(story):
    text = TEXT_GENERATOR.text(30)
    logo = '<div><h1><a href="/">The longest heading here is only the name of this made-up site</a></h1></div>'
    page = f"{logo}<div><div>{story.format(TITLE, text)}</div><div><p>{THREE}</p></div></div><div>{ONE}</div>"
    assert main_text(page) == f"{TITLE}\n{text}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a&amp;amp;b\n\t&lt;p&gt;  &#x1F600;&eacute; </p>", "a&amp;b <p> 😀é"),
        (
            '<p title="a>b">un<em>broken</em> 1 < 2 <a href="x">link</a>.</p>',
            "unbroken 1 < 2 link.",
        ),
        (
            '<p>shown<span hidden>no <span>no</span> no</span> <b style="display: none">no</b>too</p>',
            "shown too",
        ),
        (
            "<nav>menu</nav><article><p>x</p></article><footer>a far longer footer</footer>",
            "x",
        ),
        ('<div class="ad">buy</div><article><p></p></article>', ""),
        ("plain text", "plain text"),
        ("<p>a</p><script>never closed <p>b</p>", "a"),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
    ],
)
def test_small_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "piece", ["<div>a", "<p>a</p>", "<b>a</div>", '<a b="', "<!--", "<", "<x ", "&a"]
)
def test_runs_in_linear_time_on_deeply_nested_or_malformed_html(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_extracts_exact_articles_from_sample_pages(spark, sample_dir):
    def extract_article(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*?)(</article>|$)", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = to_dict_by_key(load_table(spark, sample_dir, "pages"), "page_id", "html")
    assert to_dict_by_key(page_texts(spark, sample_dir), "page_id", "text") == {
        key: extract_article(pages[key]) for key in pages
    }


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [(None, None, None), (1, "u", ""), (2, None, "<p>😀"), (2, None, "<p>😀")]
    pages = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).selectExpr("*", "1 text")
    expected = [
        (None, None, "", 0),
        (1, "u", "", 0),
        (2, None, "😀", 1),
        (2, None, "😀", 1),
    ]
    assert sort_rows(extract_main_text(pages).collect()) == sort_rows(expected)
    assert extract_main_text(pages.limit(0)).collect() == []
