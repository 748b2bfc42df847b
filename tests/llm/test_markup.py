"""Tests that article text is preserved when its ids or class names resemble boilerplate.

All pages are synthetic.
"""

from __future__ import annotations

import pytest

from statframe.llm.markup import Page

PROSE = "A sorted list can be searched by halving it again and again."


def extract_text_after_prose(markup: str) -> list[str]:
    page = Page(f"<nav>Home</nav><article><p>{PROSE}</p>{markup}</article>")
    first, *rest = page.text_at(page.best_path()).split("\n\n")
    assert first == PROSE
    return rest


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ('<h2 id="binary-search">Binary search</h2>', "Binary search"),
        ('<h3><span id="Side_effects">Side effects</span></h3>', "Side effects"),
        (
            '<pre>x = 1 <span class="token comment"># start</span></pre>',
            "x = 1 # start",
        ),
        ('<p>Call <code><span class="hl-search">find</span></code>.</p>', "Call find."),
    ],
)
def test_preserves_heading_anchors_and_highlighted_code(markup, text):
    assert extract_text_after_prose(markup) == [text]


@pytest.mark.parametrize(
    "markup",
    [
        '<h2 id="comments">Comments</h2>',
        '<h2 class="share-title">Share this</h2>',
        '<div id="site-search">Search this site</div>',
        "<pre><button>Copy</button><span hidden>Copied</span></pre>",
        '<code><div class="reader-comments">The code element was never closed.</div>',
    ],
)
def test_removes_boilerplate(markup):
    assert extract_text_after_prose(markup) == []
