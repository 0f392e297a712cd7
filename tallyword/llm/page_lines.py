"""Parse a web page into lines of text, one per block, and the elements that enclose them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | set(
    "p li dt dd pre blockquote td th caption figcaption article".split()
)
_BOILERPLATE_TAGS = set("nav aside footer menu dialog search".split())
_CONTAINER_TAGS = set(
    "div section main header form fieldset legend figure details summary address center hgroup"
    " ul ol dl table thead tbody tfoot tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_SKIPPED_TAGS = set(
    "title script style noscript template iframe object svg canvas audio video"
    " button select textarea label".split()
)
_IMPLICITLY_CLOSED_TAGS = set("li dt dd td th tr".split())

# ARIA roles, and keywords in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog".split()
)
_BOILERPLATE_KEYWORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer"
    " sidebar aside widget related share sharing social notice cookie cookies consent gdpr banner"
    " popup modal newsletter subscribe signup ad ads advert adverts advertisement advertising"
    " sponsor sponsored promo comment comments replies disqus".split()
)
# Names with these words don't describe the element itself, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIER_WORDS = {"has", "with", "no", "tag", "category"}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# An element's role according to its markup. FURNITURE is always boilerplate, while SUSPECT is
# boilerplate unless it wraps the main content.
Kind = Enum("Kind", "PLAIN ARTICLE HEADER FURNITURE SUSPECT")


class Line(NamedTuple):
    """The text of one block, the block's tag, and whether it is mostly link text.

    Sibling paragraphs share the same `container` id.
    """

    text: str
    tag: str
    is_linked: bool
    container: int


class Region(NamedTuple):
    """The range of lines that an element spans. Elements of the same class share a `style`."""

    start: int
    stop: int
    kind: Kind = Kind.PLAIN
    style: str = ""


@dataclass
class Page:
    """A parsed page. Nested regions are listed before their ancestors."""

    title: str = ""
    lines: list[Line] = field(default_factory=list)
    regions: list[Region] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    # Marked sections are comments in HTML, but make some versions of the parser raise an error.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.page


def _classify_element(tag: str, attributes: dict[str, str]) -> Kind:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return Kind.FURNITURE
    # Ignore heading ids: they are usually slugs of the heading text and don't indicate its role.
    names = (
        attributes.get("class", "")
        + " "
        + attributes.get("id", "") * (tag not in HEADING_TAGS)
    )
    token_sets = (
        set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name))) for name in names.split()
    )
    tokens = set().union(*filter(_QUALIFIER_WORDS.isdisjoint, token_sets))
    if tag == "form" or tokens & _BOILERPLATE_KEYWORDS:
        return Kind.SUSPECT
    if tag == "header" or "header" in tokens:
        return Kind.HEADER
    is_article = "article" in (tag, attributes.get("role"))
    return (
        Kind.ARTICLE
        if is_article or attributes.get("itemprop") == "articleBody"
        else Kind.PLAIN
    )


class _Element(NamedTuple):
    tag: str
    first_line: int
    kind: Kind
    style: str
    container: int


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_Element("body", 0, Kind.PLAIN, "", 0)]
        self._containers = count(1)
        self._n_open: Counter[str] = Counter()
        self._n_unread = 0
        self._link_depth: int | None = None
        self._parts: list[str] = []
        self._linked_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            if self._innermost() == "p" or (
                tag in _IMPLICITLY_CLOSED_TAGS and self._innermost() == tag
            ):
                self._close_element()
            attributes = {name: value or "" for name, value in attrs}
            style = attributes.get("class", tag if tag == "section" else "")
            self._open_element(tag, _classify_element(tag, attributes), style)
        elif tag in _SKIPPED_TAGS:
            self._open_element(tag, Kind.PLAIN, "")
        elif tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_depth = len(self._open)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_line()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        elif self._n_open[tag]:
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._n_unread:
            if self._innermost() == "title":
                self.page.title = self.page.title or data.strip()
            return
        self._parts.append(data)
        self._after_break &= data.isspace()
        if self._link_depth is not None:
            self._linked_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close_element()
        self._end_line()

    def _innermost(self) -> str:
        return self._open[-1].tag

    def _open_element(self, tag: str, kind: Kind, style: str) -> None:
        is_paragraph = tag in PROSE_TAGS and tag not in ("article", "li", "td")
        container = self._open[-1].container if is_paragraph else next(self._containers)
        self._open.append(_Element(tag, len(self.page.lines), kind, style, container))
        self._n_open[tag] += 1
        self._n_unread += tag in _SKIPPED_TAGS

    def _close_element(self) -> str:
        self._end_line()
        tag, start, kind, style, _ = self._open.pop()
        self._n_open[tag] -= 1
        self._n_unread -= tag in _SKIPPED_TAGS
        if self._link_depth is not None and self._link_depth > len(self._open):
            self._link_depth = None
        if start < len(self.page.lines):
            self.page.regions.append(Region(start, len(self.page.lines), kind, style))
        return tag

    def _end_line(self) -> None:
        if self._n_unread or not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            is_linked = 3 * self._linked_chars >= 2 * len(text)
            block = self._open[-1]
            self.page.lines.append(Line(text, block.tag, is_linked, block.container))
        self._parts, self._linked_chars = [], 0
