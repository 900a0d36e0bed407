"""Split an HTML page into text blocks, each with the normalized path of its container.

A path segment is a tag plus its classes (or its id if it has none), with digits removed. Layout elements with neither
are identified by their index among unnamed siblings. Each parsing pass is linear in the page size, even with
unclosed or misnested tags.

Boilerplate is detected from tags and attributes. Some flagged elements are only wrappers around the article: a
page-wide form, a layout named after its sidebar, or an unclosed menu. These are recognized by containing the headline.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_CONTAINERS = frozenset("article div main section table td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object search select svg template video".split()
)
_BLOCK_TAGS = _CONTAINERS | frozenset(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre search summary tbody tfoot th thead tr ul".split()
)
# Void elements and document-level wrappers.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Keywords in a class, id or role that flag an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment"
    " commentlist comments complementary consent contentinfo cookie cookies disqus foot footer gdpr masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sidebar"
    " signup social sponsor sponsored subscribe topbar widget".split()
)
# Boilerplate keywords that also appear on layout wrappers around the article.
_LAYOUT_WORDS = frozenset(("sidebar", "widget"))
# ARIA roles for notices and controls. Not matched as classes, where they can also name article content.
_NOTICE_ROLES = frozenset("alert alertdialog dialog menubar search toolbar".split())
_HIDDEN_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
# Classes such as has-sidebar, tag-social and overflow-hidden describe the page or a style, not the element itself.
_MODIFIER_CLASS = re.compile(
    r"(?:^|[-_])(?:has|with|no|tag|category|overflow)[-_]|[-_](?:open|closed|free|enabled|disabled)$"
    r"|content.sidebar|^elementor-widget|^hidden-(?:print|xs|sm)|:hidden$"
)
# These keywords distinguish an article header from a page header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Layout keywords are ignored on elements that also have one of these classes.
_CONTENT_CLASSES = _ARTICLE_WORDS | {"blog", "content"}
# Deeper containers are merged into their ancestor to keep paths short.
_MAX_PATH_DEPTH = 32

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?:title|iframe)(?=[\s/])[^<>]*/>
           | (script|style|title|textarea|noembed|noframes|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the largest code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Auto-generated names such as css-3ad9f carry no meaning and vary between pages.
_GENERATED_NAME = re.compile(r"\d[a-zA-Z]")

Path = tuple[str, ...]


class Block(NamedTuple):
    """A text block. ``container`` identifies the enclosing container, since several can share one ``path``."""

    path: Path
    container: int
    text: str
    links: int
    link_chars: int
    is_headline: bool


@dataclass
class _Region:
    """A boilerplate element whose start tag ends at ``position``. Its text statistics exclude nested regions."""

    tag: str = ""
    position: int = -1
    outer: _Region | None = None
    is_layout: bool = False
    is_closed: bool = False
    has_headline: bool = False
    characters: int = 0


class _Element(NamedTuple):
    """An open element and the context for its text. ``block`` is the depth of the nearest block element."""

    tag: str = ""
    path: Path = ()
    container: int = 0
    block: int = 0
    dropped_by: _Region | None = None
    in_link: bool = False
    in_article: bool = False


def page_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks in document order, excluding boilerplate."""
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    parser = _parse_page(html, frozenset())
    wrapper_positions = parser.frames()
    return (
        _parse_page(html, wrapper_positions) if wrapper_positions else parser
    ).blocks


def _parse_page(html: str, wrapper_positions: frozenset[int]) -> _PageParser:
    parser = _PageParser(wrapper_positions)
    position = 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser


class _PageParser:
    def __init__(self, wrapper_positions: frozenset[int]) -> None:
        self.blocks: list[Block] = []
        self._frames = wrapper_positions
        self._unmarked = _Region()
        self._regions: list[_Region] = []
        self._open = [_Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._links: list[int] = []
        self._containers = 0
        self._unnamed_children: Counter[int] = Counter()

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        region = element.dropped_by or self._unmarked
        if self._depths["h1"]:
            region.has_headline = True
        elif not element.in_link:
            region.characters += len(text.strip())
        if not element.dropped_by:
            self._parts.append(unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)))
            if element.in_link:
                self._links.append(len(self._parts[-1].strip()))

    def frames(self) -> frozenset[int]:
        """Return the positions of article wrappers that were misclassified as boilerplate.

        These are layout or unclosed elements that contain the headline and more text than was retained.
        """
        headline_regions = (region for region in self._regions if region.has_headline)
        region, positions = (
            max(headline_regions, key=lambda region: region.characters, default=None),
            set(),
        )
        if (
            not region
            or self._unmarked.has_headline
            or region.characters <= self._unmarked.characters
        ):
            return frozenset()
        while region and (region.is_layout or not region.is_closed):
            positions.add(region.position)
            region = region.outer
        return frozenset(positions)

    def end_block(self) -> None:
        if self._parts:
            element = self._open[-1]
            links = self._links
            is_headline = bool(self._depths["h1"])
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        element.path,
                        element.container,
                        text,
                        len(links),
                        sum(links),
                        is_headline,
                    )
                )
            self._parts, self._links = [], []

    def open(self, tag: str, attributes: str, position: int) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            for implied_end_tag in ("p", *_CLOSED_BY_SIBLING.get(tag, "").split()):
                if (
                    tag != "br"
                    and self._open[self._open[-1].block].tag == implied_end_tag
                ):
                    self.close(implied_end_tag)
        if tag in _UNTRACKED_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            return
        _, path, container, block, dropped_by, in_link, in_article = self._open[-1]
        selector, words = (
            _parse_selector_names(attributes) if attributes else ("", frozenset())
        )
        if tag == "main" or (
            tag == "article" and dropped_by and dropped_by.tag == "form"
        ):
            dropped_by = None
        if position not in self._frames and (markers := self._marks(tag, words)):
            dropped_by = _Region(
                tag, position, dropped_by, is_layout=markers <= {"form", *_LAYOUT_WORDS}
            )
            self._regions.append(dropped_by)
        if tag in _CONTAINERS and len(path) < _MAX_PATH_DEPTH:
            if not selector and tag in ("div", "td"):
                self._unnamed_children[container] += 1
                selector = f":{self._unnamed_children[container]}"
            self._containers += 1
            path = (*path, tag + selector)
            container = self._containers
        depth = len(self._open)
        in_link = in_link or tag == "a"
        in_article = in_article or tag in ("article", "main")
        self._depths[tag].append(depth)
        self._open.append(
            _Element(
                tag,
                path,
                container,
                depth if is_block else block,
                dropped_by,
                in_link,
                in_article,
            )
        )

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An inline end tag cannot close a block element."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        depths = self._depths[tag]
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or depths[-1] > self._open[-1].block
        ):
            parent_region, region = (
                element.dropped_by
                for element in self._open[depths[-1] - 1 : depths[-1] + 1]
            )
            if region and region is not parent_region:
                region.is_closed = True
            for _ in range(len(self._open) - depths[-1]):
                self._depths[self._open.pop().tag].pop()

    def _marks(self, tag: str, words: frozenset[str]) -> set[str]:
        """Return the boilerplate markers of the element being opened.

        Boilerplate keywords on spans inside ``pre`` or ``code`` are ignored, as they are only syntax highlighting.
        """
        markers = {tag} if tag in _BOILERPLATE_TAGS else set()
        if words and not (
            tag == "span" and (self._depths["pre"] or self._depths["code"])
        ):
            markers |= words & _BOILERPLATE_WORDS
        if "hidden" in words:
            markers.add("hidden")
        if (tag == "header" or "header" in words) and not (
            self._open[-1].in_article or words & _ARTICLE_WORDS
        ):
            markers.add("header")
        return markers


def _parse_selector_names(attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's normalized selector (e.g. ``.entry.post-``) and the keywords from its attributes."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes, ids, roles = (
        [
            name
            for name in values.get(key, "").split()
            if not _MODIFIER_CLASS.search(name) and not _GENERATED_NAME.search(name)
        ]
        for key in ("class", "id", "role")
    )
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        roles.append("hidden")
    if not _NOTICE_ROLES.isdisjoint(map(str.lower, roles)):
        roles.append("notice")
    selectors = [f".{name}" for name in classes] or [f"#{name}" for name in ids]
    normalized = sorted({re.sub(r"[\d>]+", "", name.lower()) for name in selectors})
    words = frozenset(
        map(str.lower, _NAME_WORD.findall(" ".join(classes + ids + roles)))
    )
    has_content_class = not _CONTENT_CLASSES.isdisjoint(map(str.lower, classes))
    return "".join(normalized), words - _LAYOUT_WORDS if has_content_class else words
