"""Parse an HTML page into text blocks and scored containers for main-content extraction.

The parser accepts any string and runs in linear time. It tolerates missing or unmatched end tags,
and an unclosed tag, comment or script extends to the end of the page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(?P<raw>script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s/>])
            .*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
        |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
        |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_NAME = re.compile(
    r"(has|is|with|no|js|tag|category)[-_]|(active|current|odd|even)$", re.I
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_DOCUMENT_TAGS = {"html", "head", "body"}
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)

# Keywords in classes, ids and roles that indicate boilerplate, non-article text or main content.
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr "
    "header login masthead menu menubar modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_NON_ARTICLE_WORDS = set(
    "comment comments discussion disqus recommended related replies reply responses".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main", "text"}

# Only this fraction of a container's score propagates to its parent, favouring inner containers.
_SCORE_PROPAGATION_FACTOR = 0.75
# An element with an <h1> and at most this much text is treated as its parent's title.
_MAX_TITLE_CHARACTERS = 300
_MENU_LINKS, _MENU_LINK_SHARE = 2, 0.7
# Comment or teaser thread detection: minimum similar siblings and maximum leading text length.
_THREAD_ENTRIES, _BYLINE_CHARACTERS = 3, 60
_ENTRY_TAGS = {"article", "div", "li", "section"}
_SECTION_HEADING_TAGS = {"h1", "h2", "h3"}


class _ElementKind(NamedTuple):
    step: str
    furniture: bool
    foreign: bool
    bonus: float


# Down-weight the root so it is selected only if no container holds most of the body text.
_ROOT_KIND = _ElementKind("body", furniture=False, foreign=False, bonus=0.8)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    kind: _ElementKind
    parent: _Element | None
    path: int
    dropped: bool
    block_depth: int
    characters: int = 0
    linked_characters: int = 0
    links: int = 0
    score: float = 0.0
    titled: bool = False
    holds_article: bool = False
    # Whether the first text node could be a byline. None until text is seen.
    signed: bool | None = None


class Page:
    """A parsed page with containers addressed by paths such as ``body>div.post-#>article``.

    Each path segment holds the tag, id and classes, with numbers replaced by ``#`` and state
    classes omitted. A ``div`` or ``td`` with no id or class is identified by its index among
    unnamed siblings with the same tag.
    """

    def __init__(self, html: str) -> None:
        self._root = _Element("body", _ROOT_KIND, None, 0, False, 0)
        self._elements, self._open = [self._root], [self._root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._paths: dict[tuple[int, str], int] = {(-1, "body"): 0}
        self._unnamed: Counter[tuple[_Element, str]] = Counter()
        # (element, text) fragments in document order. None marks a block boundary.
        self._pieces: list[tuple[_Element, str] | None] = []
        self._after_break = False
        self._read(html)
        self._score()

    def best_path(self, evident: bool = False) -> str | None:
        """Return the path of the highest-scoring container, or None if none has body text.

        If ``evident`` is set, consider only containers that are marked up as an article or have
        both a main heading and body text.
        """
        candidates = (
            filter(_has_content_signal, self._containers())
            if evident
            else self._containers()
        )
        best = max(candidates, key=_content_score, default=None)
        if best is None:
            return None
        path_entries = list(self._paths)
        segments = []
        path_id = best.path
        while path_id >= 0:
            path_id, segment = path_entries[path_id]
            segments.append(segment)
        return ">".join(reversed(segments))

    def has(self, path: str) -> bool:
        """Return whether any container, including an empty one, matches ``path``."""
        return self._number_of(path) is not None

    def text_at(self, path: str) -> str:
        """Return the text of the containers matching ``path``, excluding boilerplate."""
        path_id = self._number_of(path)
        selected = {
            container for container in self._containers() if container.path == path_id
        }
        for element in self._elements:
            if element.parent in selected and not element.dropped:
                selected.add(element)
        blocks: list[list[str]] = [[]]
        for fragment in self._pieces:
            if fragment is None:
                blocks.append([])
            elif fragment[0] in selected:
                blocks[-1].append(fragment[1])
        return "\n\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def _number_of(self, path: str) -> int | None:
        path_id = -1
        for segment in path.split(">"):
            path_id = self._paths.get((path_id, segment))
        return path_id

    def _containers(self) -> Iterable[_Element]:
        return (
            elem
            for elem in self._elements
            if elem.score > 0
            and not elem.dropped
            and (elem.tag in _CONTAINER_TAGS or not elem.parent)
        )

    def _read(self, html: str) -> None:
        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if tag in _VOID_TAGS:
                self._add_void(tag)
            elif tag and tag not in _DOCUMENT_TAGS:
                if match["closing"]:
                    self._end(tag)
                else:
                    self._start(tag, match["attributes"])
        self._add_text(html[position:])

    def _add_text(self, source: str) -> None:
        element = self._open[-1]
        text = _decode_entities(source)
        self._pieces.append((element, text))
        if length := len(text.strip()):
            self._after_break = False
            element.characters += length
            if self._depths["a"]:
                element.linked_characters += length
            else:
                element.score += length
            in_section_heading = (
                self._open[element.block_depth].tag in _SECTION_HEADING_TAGS
            )
            while element and element.signed is None:
                element.signed = length <= _BYLINE_CHARACTERS and not in_section_heading
                element = element.parent

    def _add_void(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace, and two in a row or an ``<hr>`` as a block boundary."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._pieces.append(None)
        elif tag == "br":
            self._pieces.append((self._open[-1], " "))
            self._after_break = True

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._pieces.append(None)
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                block := self._open[self._open[-1].block_depth]
            ).tag in tags_to_close:
                self._close_from(block.block_depth)
        elif tag == "a":
            self._end(tag)
        elif attributes.endswith("/"):
            return
        parent, depth = self._open[-1], len(self._open)
        block = tag if tag in _BLOCK_TAGS else self._open[parent.block_depth].tag
        kind = _classify_element(
            tag,
            attributes,
            in_article=bool(self._depths["article"] or self._depths["main"]),
            in_heading=block in _HEADING_TAGS,
            in_code=tag not in _BLOCK_TAGS
            and bool(self._depths["pre"] or self._depths["code"]),
        )
        path_id = parent.path
        if tag in _CONTAINER_TAGS:
            segment = kind.step
            if segment in ("div", "td"):
                self._unnamed[parent, segment] += 1
                segment = f"{segment}[{self._unnamed[parent, segment]}]"
            path_id = self._paths.setdefault((path_id, segment), len(self._paths))
        block_depth = depth if tag in _BLOCK_TAGS else parent.block_depth
        element = _Element(
            tag, kind, parent, path_id, kind.furniture, block_depth, links=tag == "a"
        )
        self._elements.append(element)
        self._open.append(element)
        self._depths[tag].append(depth)

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS:
            self._pieces.append(None)
        closes_blocks = tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS
        if depths and (closes_blocks or depths[-1] > self._open[-1].block_depth):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _thread_sizes(self) -> dict[_Element, int]:
        """Map each thread entry to the number of entries in its thread."""
        block_parents = {
            elem.parent for elem in self._elements if elem.tag in _BLOCK_TAGS
        }
        groups = defaultdict(list)
        for element in block_parents:
            if element.signed and element.tag in _ENTRY_TAGS:
                groups[element.parent, element.kind.step].append(element)
        threads = (
            entries for entries in groups.values() if len(entries) >= _THREAD_ENTRIES
        )
        return {entry: len(entries) for entries in threads for entry in entries}

    def _score(self) -> None:
        thread_sizes = self._thread_sizes()
        for element in self._elements[:0:-1]:
            parent = element.parent
            if not element.titled:
                # Score a thread as the mean of its entries, regardless of class names.
                element.score /= thread_sizes.get(element, 1)
            element.holds_article |= _is_article(element)
            # A form or a class like "sidebar-layout" may wrap the whole page.
            if element.holds_article and not element.kind.foreign:
                element.dropped = False
            elif _is_menu(element):
                element.dropped = True
            if not element.dropped:
                parent.characters += element.characters
                parent.linked_characters += element.linked_characters
                parent.links += element.links
                parent.score += element.score * (
                    _SCORE_PROPAGATION_FACTOR if element.tag in _CONTAINER_TAGS else 1
                )
                parent.titled |= _is_title(element)
                parent.holds_article |= element.holds_article
        for element in self._elements[1:]:
            element.dropped |= element.parent.dropped


def _is_title(element: _Element) -> bool:
    return element.tag == "h1" or (
        element.titled and element.characters <= _MAX_TITLE_CHARACTERS
    )


def _is_article(element: _Element) -> bool:
    has_content_hint = (
        element.kind.bonus > 1 and not element.kind.furniture and not _is_title(element)
    )
    return element.tag == "main" or (
        element.titled and (element.tag == "article" or has_content_hint)
    )


def _has_content_signal(element: _Element) -> bool:
    return element.tag in ("article", "main") or (
        element.titled and not _is_title(element)
    )


def _is_menu(element: _Element) -> bool:
    return (
        element.links >= _MENU_LINKS
        and element.linked_characters >= _MENU_LINK_SHARE * element.characters
        and element.tag not in ("p", "article")
        and element.tag in _BLOCK_TAGS
    )


def _content_score(element: _Element) -> float:
    return (
        element.score
        * element.kind.bonus
        * (1.5 if element.titled and element.parent else 1)
    )


def _decode_entities(source: str) -> str:
    try:
        return unescape(source)
    except ValueError:
        # Numeric references over Python's int digit limit raise, and are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", source))


def _tokenize_names(names: str) -> set[str]:
    return {word.lower() for word in _NAME_PART.findall(names)}


@lru_cache(maxsize=1024)
def _classify_element(
    tag: str, source: str, in_article: bool, in_heading: bool, in_code: bool
) -> _ElementKind:
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    element_id = attributes.get("id", "")
    if (
        in_heading
        and _tokenize_names(element_id) - _BOILERPLATE_WORDS - _NON_ARTICLE_WORDS
    ):
        # Ignore ids like "binary-search", which are just slugs of the heading text.
        element_id = ""
    # In code blocks, classes like "comment" are only used for syntax highlighting.
    raw_names = [] if in_code else f"{element_id} {attributes.get('class', '')}".split()
    names = [name for name in raw_names if not _STATE_NAME.match(name)]
    hints = " ".join(
        [*names, attributes.get("role", ""), attributes.get("itemprop", "")]
    )
    words = _tokenize_names(hints)
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE.search(attributes.get("style", "")) is not None
    )
    is_excluded = is_hidden or tag == "aside" or bool(words & _NON_ARTICLE_WORDS)
    boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if in_article or words & _ARTICLE_WORDS:
        # Unlike the page header, an article header contains the title and is not boilerplate.
        boilerplate_hints.discard("header")
    bonus = (
        2.5
        if tag == "article"
        else 1.25 if tag == "main" or words & _CONTENT_WORDS else 1.0
    )
    normalized = sorted({re.sub(r"\d+|>", "#", name.lower()) for name in names})
    return _ElementKind(
        ".".join([tag, *normalized]),
        is_excluded or bool(boilerplate_hints),
        is_excluded,
        bonus,
    )
