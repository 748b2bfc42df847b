"""Tests for main-text extraction. All pages and hosts are synthetic."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statframe.llm import extract_main_text, host_paths, jobs
from statframe.llm.markup import Page
from statframe.sources.local import from_local
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, read_table_rows, with_conflicting_columns

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
LINKS = "<a href=/>Home</a> | <a href='/a>b'>News and more</a> | <a>About us</a>"
COMMENTS = f'<section id="comments"><article><h1>Re</h1><p>{generate_text(3, 900)}</article></section>'
REPLIES = [
    f"<span>reader {seed}</span><p>{generate_text(seed, 60)}</p>"
    for seed in range(10, 22)
]
BOILERPLATE = (
    '<aside>Also read</aside><div class="ad-slot">Buy</div><form><p>Sign up<input></form>'
    '<p class="cookieNotice">We use cookies</p><div hidden>Unseen</div><!-- <p>gone</p> -->'
    '<script>if (a < b) write("</p><p>x")</script><style>p {}</style><b class=share>Pass on</b>'
)
LAYOUTS = [
    f"<title>T</title><header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}",
    f"<main><article><header><h1>Title</h1></header><p>{FIRST}{BOILERPLATE}<div>{SECOND}</div>"
    f"<footer>Filed under</footer>{COMMENTS}</article></main><footer>{generate_text(4, 200)}</footer>",
    f"<div>{LINKS}</div><div>{BODY}</div><div>All rights reserved</div>{COMMENTS}",
    f"<TABLE><TR><TD>{LINKS}<TD>{BODY}<TR><TD>All rights reserved</TABLE>",
    f'<form><div class="layout-sidebar"><article>{BODY}</article>{BOILERPLATE}</div></form>',
    f'<body class="sidebar"><div class="has-sidebar">{BODY}</div><div role=navigation>Go</div>',
    f"<ul><li>{LINKS}</ul><h1>Title</h1>{FIRST}<br>\n<br>{SECOND}",
    '<div class="main-header"><div class="content"><h1>Site</h1></div></div>' + BODY,
    '<div class="post"><div class="post-header"><h1>Title</h1></div>'
    f'<div class="post-text"><p>{FIRST}<p>{SECOND}</div></div><div>Follow us</div>',
    f"<div class=q><div class=x>{BODY}</div><div class=y>"
    + "".join(f"<div class=z>{reply}</div>" for reply in REPLIES),
    f"<div>{BODY}</div><div><ol>" + "".join(f"<li>{reply}" for reply in REPLIES),
]


def main_text(html: str) -> str:
    page = Page(html)
    return page.text_at(path) if (path := page.best_path()) else ""


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        from_local(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize("html", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_only_article_text_from_each_layout(html):
    assert main_text(html) == f"Title\n\n{FIRST}\n\n{SECOND}"


def test_handles_html_entities_whitespace_and_inline_markup():
    html = "<p> A&amp;lt; <b>b</b>old\n\t<a href=x>link</a>&#x1F600;&nbsp;1 < 2<br>on<ul><li>x<li>y"
    assert main_text(html) == "A&lt; bold link😀 1 < 2 on\n\nx\n\ny"


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|.", "".join(LAYOUTS)[:400] + "<>&#;'\"=/!")
        )
    )
)
def test_parses_arbitrary_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</i>", "<a ", '<a b="', "<!--", "<p>x", "9"]
)
def test_parses_repeated_malformed_markup_in_linear_time(unit):
    assert main_text("<article>kept &#" + unit * 100_000).startswith("kept")


def test_host_consensus_overrides_page_level_path(spark, any_limits):
    def build_page(page_id: int, article: str) -> str:
        return f'<div class="b">{generate_text(0, 30)}</div><div id="n{page_id}" class="a">{article}</div>'

    rows = [
        (i, f"https://News.test:8{i}/{i}", build_page(i, generate_text(i, 90)))
        for i in range(1, 9)
    ]
    rows += [
        (10, "http://www.news.test", build_page(10, "Brief.")),
        (11, "//news.test/", "<p>Plain."),
    ]
    rows += [
        (12, "https://alone.test/", build_page(12, "Brief.")),
        (13, None, build_page(13, "Brief.")),
    ]
    rows += [
        (i, f"http://h{i // 2}.test", "<main>Other.</main>") for i in range(20, 40)
    ]
    pages = create_pages_df(spark, rows)
    assert_rows_equal(
        host_paths(pages).where("host = 'news.test'"),
        [("news.test", ["body>div.a.n#"])],
    )
    actual = extract_main_text(pages).where("page_id BETWEEN 10 AND 13")
    fallback_rows = [
        (11, "Plain.", False),
        (12, generate_text(0, 30), False),
        (13, generate_text(0, 30), False),
    ]
    assert_rows_equal(
        actual.select("page_id", "text", "by_consensus"),
        [(10, "Brief.", True), *fallback_rows],
    )


def test_preserves_article_made_of_repeated_elements():
    entries = "".join(f"<div class=z>{reply}</div>" for reply in REPLIES)
    text = main_text(
        f"<div class=x><h1>Interview</h1>{entries}</div><div>Follow us</div>"
    )
    assert text.split("\n\n") == ["Interview", *re.findall(">([^<]+)<", entries)]


def test_empty_consensus_container_does_not_fall_back_to_boilerplate(spark):
    sidebar = f'<div class="b">{generate_text(0, 10)}</div>'
    rows = [
        (i, "a.test", f'<div class="a">{generate_text(i, 90)}</div>{sidebar}')
        for i in range(3, 12)
    ]
    rows += [(1, "a.test", f'<div class="a"></div>{sidebar}')]
    rows += [(2, "a.test", f'<div class="a"></div>{sidebar}<article>Moved.</article>')]
    actual = extract_main_text(create_pages_df(spark, rows)).where("page_id < 3")
    assert_rows_equal(actual.select("page_id", "text"), [(1, ""), (2, "Moved.")])


def test_returns_one_row_per_input_row_on_edge_cases(spark):
    long_text = generate_text(5, 200_000)
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "::", f"<nav>{LINKS}</nav><footer>Bye</footer>"),
    ]
    rows += [(3, "a.test", "<p>x")] * 2 + [(3, "a.test", f"<p>{long_text}")]
    expected = [
        (*row[:2], text) for row, text in zip(rows, ["", "", "", "x", "x", long_text])
    ]
    assert_rows_equal(
        extract_main_text(create_pages_df(spark, rows)).select(
            "page_id", "url", "text"
        ),
        expected,
    )
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()


def test_job_extracts_text_blocks_from_each_article(spark, sample_dir):
    def extract_article(html: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", html)[1]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    rows = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in rows
    ]
    assert_rows_equal(
        jobs.page_texts(spark, sample_dir).drop("path", "by_consensus"), expected
    )
