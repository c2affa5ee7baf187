"""Tests for main text extraction from synthetic HTML layouts and the sample pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import queries
from hirelake.llm.corpus import read_corpus
from hirelake.llm.html_extraction import (
    extract_pages,
    main_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, make_df, physical_plan

FIRST_PARAGRAPH = (
    "The ferry left the harbour at dawn and reached the island just after noon. " * 2
    + "So."
)
LAST_PARAGRAPH = (
    "Nobody on board had seen the lighthouse before, and all stood at the rail. " * 2
    + "Well."
)
ARTICLE_HTML = f"<h1>Ferry</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><h2>Later</h2><p>{LAST_PARAGRAPH}</p><p>End.</p>"
EXPECTED_TEXT = f"Ferry\n{FIRST_PARAGRAPH}\nYes.\nLater\n{LAST_PARAGRAPH}\nEnd."
NAV_LINKS_HTML = "<ul>" + '<li><a href="/x">Some other page</a>' * 6 + "</ul>"
COMMENT_HTML = (
    "<p>I took this ferry last year and have a great deal to say about all of it.</p>"
    * 9
)
COMMENT_THREAD_HTML = f'<div class="c7"><a href="/u">Reader</a>{COMMENT_HTML}</div>' * 3
LAYOUTS = {
    "declared": f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
    f"<aside>{COMMENT_HTML}</aside><footer>Legal</footer>",
    "named": f'<div class="page has-sidebar"><div id="cookieNotice">{COMMENT_HTML}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div class="comment-list">{COMMENT_HTML}</div></div>',
    "bare": f"<div>{NAV_LINKS_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}Legal</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Legal</table>",
    "flat": f"{NAV_LINKS_HTML}{ARTICLE_HTML}{NAV_LINKS_HTML}",
    "in a form": f"<form><label>Search</label><main>{ARTICLE_HTML}</main><button>Go</button></form>",
    "nested remarks": f'<article>{ARTICLE_HTML}<section id="comments"><article>{COMMENT_HTML}</article>',
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>", '<div class="ad">Buy</div><script>"</p>"</script><p hidden>No<h2>'
    ),
    "header": "<article>"
    + ARTICLE_HTML.replace("<h1>Ferry</h1>", "<header><h1>Ferry</h1>By</header>"),
    "in parts": f"<div>{NAV_LINKS_HTML}</div><div><h1>Ferry</h1><div><p>{FIRST_PARAGRAPH}<div>Yes.</div></div>"
    f"<div><h2>Later</h2><p>{LAST_PARAGRAPH}<p>End.</div></div><div>Legal</div>",
    "wrapper named like a sidebar": f'<div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div>'
    f'<div class="sidebar">{COMMENT_HTML}</div></div><div>Legal</div>',
    "undeclared in a form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><button>Go</button></form>",
    "unnamed thread": f'<div class="a1">{ARTICLE_HTML}</div><div class="b2">{COMMENT_THREAD_HTML}</div>',
    "headed remarks": f"<article>{ARTICLE_HTML}<section><h3>9 Comments</h3>{COMMENT_HTML}</section></article>",
    "teasers": f"<article>{ARTICLE_HTML}</article><div>"
    + f"<article>{COMMENT_HTML}</article>" * 2,
    "named header": '<div class="post">'
    + ARTICLE_HTML.replace(
        "<h1>Ferry</h1>", '<div class="post-header"><h1>Ferry</h1>By</div>'
    ),
    "boxes as paragraphs": f"{NAV_LINKS_HTML}<div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>Legal</div>",
    "linked paragraph": "<article>"
    + ARTICLE_HTML.replace("Yes.</p>", f'<a href="/y">Yes.</a>{NAV_LINKS_HTML}'),
    "closing table": "<div>"
    + ARTICLE_HTML.replace("<p>End.</p>", "<table><tr><td>End.</table>"),
}
TAGS = sorted(set(re.findall("<.*?>", "".join(LAYOUTS.values()))))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<html><head><title>Ferry - Site</title><body>{LAYOUTS[layout]}")
        == EXPECTED_TEXT
    )


def test_sidebar_with_site_heading_is_not_treated_as_content_wrapper():
    sidebar = f'<div class="sidebar"><h1>Site</h1><p>{LAST_PARAGRAPH}</p></div>'
    assert (
        main_text(f"{sidebar}<div>{ARTICLE_HTML.replace('h1>', 'h2>')}</div>")
        == EXPECTED_TEXT
    )
    assert main_text(f'<div class="nav"><h1>Site</h1>{NAV_LINKS_HTML}</div>') == ""


def test_keeps_sections_after_lead_paragraph():
    section = f'<div class="part"><p>{LAST_PARAGRAPH}<p>{LAST_PARAGRAPH}</div>'
    page = (
        f'<div class="lead"><h1>Ferry</h1><p>{FIRST_PARAGRAPH}</div>{section}{section}'
    )
    assert main_text(page).count(LAST_PARAGRAPH) == 4


@pytest.mark.parametrize("tag", ["div", "main"])
@pytest.mark.parametrize("heading", ["", "<h1>Next</h1>", "<h3>Next</h3>"])
def test_teaser_in_article_tag_does_not_replace_main_content(tag, heading):
    content = f"<{tag}>{ARTICLE_HTML}</{tag}>"
    teaser = (
        f"<article>{heading}<p>Read next how the island came by its name.</p></article>"
    )
    assert main_text(content + teaser) == main_text(teaser + content) == EXPECTED_TEXT
    assert EXPECTED_TEXT in main_text(content.replace("h1>", "h2>") + teaser)


def test_longer_comment_does_not_replace_main_content():
    assert EXPECTED_TEXT in main_text(
        f"<div>{ARTICLE_HTML}</div><article>{COMMENT_HTML}</article>{NAV_LINKS_HTML}"
    )
    assert (
        main_text(
            f"<article>{ARTICLE_HTML}</article><div>{COMMENT_HTML}</div>{NAV_LINKS_HTML}"
        )
        == EXPECTED_TEXT
    )
    assert EXPECTED_TEXT in main_text(
        f"<article>{ARTICLE_HTML}</article><div>{COMMENT_HTML * 5}</div>{NAV_LINKS_HTML}"
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> a &amp;\n\t b&#33; <b>c<i>d</b> <a href=x>e</a>&eacute;<br>f &lt;p&gt;<p>g<!--h-->"
    assert main_text(page) == "a & b! cd eé\nf <p>\ng"


# The malformed markup is synthetic test data.
@pytest.mark.parametrize(
    "section",
    [
        "<![ endif ]>",
        "<![endif-->",
        "<![ CDATA[x]]>",
        "<![foo]>",
        "<![if x>",
        "<![CDATA[>",
    ],
)
def test_extracts_text_despite_malformed_marked_section(section):
    well_formed = "<![CDATA[a > b]]><![endif]>"
    assert (
        main_text(f"<head>{section}</head><div>{ARTICLE_HTML}{well_formed}</div>")
        == EXPECTED_TEXT
    )
    assert (
        main_text("<div>" + ARTICLE_HTML.replace("<h2>", f"{section}<h2>"))
        == EXPECTED_TEXT
    )


def test_smoothing_and_clustering_separate_dense_lines():
    ratios = gaussian_smooth(np.array([0, 1, 0, 0, 90, 2, 80, 90, 0, 1, 0.0]))
    assert np.flatnonzero(ratios >= two_means_threshold(ratios)).tolist() == [
        4,
        5,
        6,
        7,
    ]
    assert gaussian_smooth(np.array([5.0])) == pytest.approx([5])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*'<>/&;#![]-=" x', *TAGS, "Comments", FIRST_PARAGRAPH]))
)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == line.strip() for line in main_text("".join(fragments)).split("\n")
    )


def test_extracts_sample_articles_without_shuffle(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_corpus(spark, data_dir, "pages")
    result = queries.page_texts(spark, data_dir)
    expected = [
        (page.page_id, page.url, extract_article_text(page.html))
        for page in pages.collect()
    ]
    assert to_multiset(result) == to_multiset((*row, len(row[2])) for row in expected)
    assert "Exchange" not in physical_plan(result)


def test_preserves_edge_case_pages_and_handles_empty_input(spark):
    schema = "page_id long, url string, html string"
    long_html = "<div><b>word 😀" * 20_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<nav>{COMMENT_HTML}"),
        *[(3, None, long_html)] * 2,
    ]
    result = extract_pages(with_conflicting_columns(make_df(spark, schema, rows)))
    expected = [(None, 0), (1, 0), (2, 0), (3, 139_999), (3, 139_999)]
    assert to_multiset(result, "page_id", "n_chars") == to_multiset(expected)
    assert extract_pages(make_df(spark, schema, [])).collect() == []
