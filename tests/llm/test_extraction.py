"""Tests for main text extraction across HTML layouts. The pages and their reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from highground.llm.corpus import read_pages
from highground.llm.extraction import extract_main_text, main_text
from highground.llm.queries import page_main_text
from tests.compare import assert_same_rows
from tests.llm.texts import with_conflicting_columns
from tests.worlds import create_df

FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower town was cut off from the hills."
SECOND_PARAGRAPH = "Boats, carts and lorries moved the people, their animals and their seed to the school."
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} Short. {SECOND_PARAGRAPH}"
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, which is, they say, well worth reading</a></li>"
    * 6
    + "</ul>"
)
COMMENT_HTML = "<p>Well, I was there, and, frankly, it was worse, far worse, than this piece says, believe me.</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{COMMENT_HTML}</header><nav>{LINK_LIST_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{COMMENT_HTML * 5}</aside><footer>{COMMENT_HTML}</footer>",
    "classes": f"<div id=header>{COMMENT_HTML}</div><div class='post'>{ARTICLE_HTML}</div><div class=sideBar>{COMMENT_HTML * 4}</div>"
    f"<div class='cookie-notice'>{COMMENT_HTML}</div><div id='comments'>{COMMENT_HTML * 9}</div>",
    "no hints": f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINK_LIST_HTML}</div></div><div>Made in 2024</div>",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td>Made in 2024</table>",
    "bare": ARTICLE_HTML,
    "whole page in a form": f"<form><div class=menu>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "wrapper named after its sidebar": f"<div class='sidebar-layout'><div>{ARTICLE_HTML}</div><aside>Hi</aside></div>",
    "clutter inside": f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<div class=ad>{COMMENT_HTML}</div><p>Short."
    f"<form>{COMMENT_HTML}<button>Go</button></form><p hidden>Secret<p>{SECOND_PARAGRAPH}<span style='display: none'>x</span>{LINK_LIST_HTML}"
    f"<section class=comments><article>{COMMENT_HTML * 9}</article></section></article>",
    "unmarked comments": f"<main><article>{ARTICLE_HTML}</article><div>{COMMENT_HTML * 9}</div></main>",
    "comments as articles": f"<div><article>{ARTICLE_HTML}</article>{f'<article>{COMMENT_HTML}</article>' * 5}</div>",
    "unmarked comments in boxes": f"<div><div>{ARTICLE_HTML}</div><div>"
    + f"<div><a href=/u>Reader</a>{COMMENT_HTML}</div>" * 7
    + "</div></div>",
    "split by an advert": f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p></div><div class=promo>{COMMENT_HTML}</div><p>Short.</p>"
    f"<div><div><p>{SECOND_PARAGRAPH}</p></div></div><div>{LINK_LIST_HTML}</div></div>",
    "sections": f"<article><h1>Flood</h1><section><p>{FIRST_PARAGRAPH}</p></section><section><p>Short.</p></section>"
    f"<section><div><p>{SECOND_PARAGRAPH}</p></div></section></article>",
    "title in a box": f"<nav>{LINK_LIST_HTML}</nav><div><div class=post-header><h1>Flood</h1></div>"
    f"<div class=post-body><p>{FIRST_PARAGRAPH}<p>Short.<p>{SECOND_PARAGRAPH}</div></div>",
    "one heavy part": f"<div>{COMMENT_HTML}</div><div class=entry><h1>Flood</h1><div class=text><p>{FIRST_PARAGRAPH}</p></div>"
    f"<div>Short.</div><div class=text><p>{SECOND_PARAGRAPH}</p></div></div>",
    "line breaks": f"<div>{LINK_LIST_HTML}</div><div>Flood<br>{FIRST_PARAGRAPH}<br><br>Short.<br/>{SECOND_PARAGRAPH}</div>",
    "broken markup": f"<HEAD><title>No</title><script>'</p><p>x'</script><BODY><!-- <p>no --><![odd]><DIV><H1>Flood"
    f"</H1><P><B>{FIRST_PARAGRAPH}<br><P>Sh</B>ort.</span></p></p><p>{SECOND_PARAGRAPH}",
    "inline adverts": f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class=ad>Buy</span></p><ins class=adsbygoogle>Buy</ins>"
    f"<p><span class=comment>Short.</span></p><p>{SECOND_PARAGRAPH}</p><a class=share-link href=/s>Share</a></article>",
    "header without an article": f"<div><header><h1>Site</h1></header><div><header><h1>Flood</h1></header>"
    f"<p>{FIRST_PARAGRAPH}<p>Short.<p>{SECOND_PARAGRAPH}</div></div>",
    "paragraphs as boxes": f"<div class=x>{FIRST_PARAGRAPH}</div><div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>Short.</div>"
    f"<div>{SECOND_PARAGRAPH}</div></div><div class=x>{SECOND_PARAGRAPH}</div>",
    "unnamed parts": f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</div><div><p>Short.</div><div><p>{SECOND_PARAGRAPH}</div></div>",
    "loose notices": f"<div>{SECOND_PARAGRAPH}</div><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div>{FIRST_PARAGRAPH}</div>",
    "prose outside main": f"<div>{COMMENT_HTML}</div><main>{ARTICLE_HTML.replace('h1', 'h2')}</main><p>Made in 2024</p>",
    "table between parts": f"<div><h1>Flood</h1><ul><li>{FIRST_PARAGRAPH}</ul><table><tr><td>Short.</table><ul><li>{SECOND_PARAGRAPH}</ul>",
    "deep": "<div>" * 20_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_preserves_lists_tables_quotes_and_links_in_article():
    body = (
        f"{ARTICLE_HTML}<h2 id=related-work>More</h2><ul><li>one<li>two</ul><table><tr><th>a<td>b</table>"
        "<blockquote><p>said</p></blockquote><pre>x\n  y</pre><p><a href=/source>A source</a></p>"
    )
    for tag in ("article", "div"):
        assert (
            main_text(f"<nav>{LINK_LIST_HTML}</nav><{tag}>{body}</{tag}>")
            == f"{ARTICLE_TEXT} More one two a b said x y A source"
        )


def test_html_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p> caf&eacute;\n\t&#x41;&#66; &lt;b&gt; &amp;amp; un<i>believ</i>able 1 < 2 </p>"
    assert main_text(page) == "café AB <b> &amp; unbelievable 1 < 2"


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<html></html>",
        f"<nav>{LINK_LIST_HTML}</nav><footer>{COMMENT_HTML}</footer>",
        LINK_LIST_HTML,
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert main_text(page) == ""


HTML_FRAGMENTS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div a b li td tr h1 article nav script button".split()
]


@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                "<a href=x>",
                "<li hidden>",
                "<!--",
                "<![",
                "&#",
                "<",
                "word, ",
                "\0",
            ]
        )
    )
)
def test_malformed_html_returns_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_row_per_input_row(spark):
    rows = [
        (1, None, ARTICLE_HTML),
        (1, None, ARTICLE_HTML),
        (None, "u", None),
        (2, "u", f"<p>{FIRST_PARAGRAPH}" * 20_000),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows),
        "text",
        "N_CHARS",
    )
    expected = [
        (1, ARTICLE_TEXT),
        (1, ARTICLE_TEXT),
        (None, ""),
        (2, " ".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    result_df = extract_main_text(pages_df).select("page_id", "text", "n_chars")
    assert_same_rows(result_df, [(*row, len(row[1])) for row in expected])
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, medium_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row.page_id, row.url, extract_article_text(row.html))
        for row in read_pages(spark, medium_dir).collect()
    ]
    assert_same_rows(
        page_main_text(spark, medium_dir), [(*row, len(row[2])) for row in expected]
    )
