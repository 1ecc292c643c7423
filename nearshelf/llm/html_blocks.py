"""Parse HTML, including malformed markup, into blocks of visible text in one linear pass."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Container
from html import unescape
from itertools import count, takewhile
from typing import NamedTuple

from nearshelf.llm.html_zones import (
    Zone,
    is_comments_heading,
    is_boilerplate_heading,
    classify_zone,
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block tags start a new block, void tags have no content, raw tags contain no markup, and ignored tags show no prose.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = frozenset("script style title textarea iframe noscript noframes".split())
_IGNORED_TAGS = frozenset(
    "template svg canvas object audio video select datalist button".split()
)

# Block elements that define the page layout. Others, such as lists and quotations, belong to the surrounding text.
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form main nav section td".split()
)

# Maps a start tag to the elements it implicitly closes when one of them is the innermost open block.
_IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_ENDS |= {"tr": ("td", "th", "tr")}

# Matches a comment, tag or declaration. If unterminated, it extends to the end of the page, as in a browser.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}

# Matches a decimal character reference that is too long to be a valid code point.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


class Block(NamedTuple):
    """A block of text and metadata about its enclosing element.

    ``containers`` holds the ids of that element's two nearest container ancestors, innermost first. ``distance`` is
    the tree distance from the previous block. ``linked`` is the link density: the fraction of the text inside links.
    ``article`` is the id of the enclosing article, or 0 if there is none.
    """

    text: str
    tag: str
    zone: Zone
    linked: float
    containers: tuple[int, int]
    distance: int
    article: int

    @property
    def plain_length(self) -> float:
        """Number of characters outside links, or 0 for boilerplate."""
        return len(self.text) * (1 - self.linked) * (self.zone != Zone.FURNITURE)


class _Element(NamedTuple):
    """An open element. The last four fields describe the nearest block element: either itself or an ancestor."""

    tag: str
    position: int
    zone: Zone
    article: int
    in_link: bool
    block_tag: str
    containers: tuple[int, int]
    inner_containers: tuple[int, int]
    depth: int


def blocks_of(html: str) -> list[Block]:
    """Return text blocks in document order, with character references decoded and whitespace collapsed and trimmed.

    A single ``<br>`` becomes a space; two in a row end the block. Ancestors of an h1 with boilerplate-like names, such
    as "content-sidebar-wrap", are treated as article wrappers if they contain most of the page's prose.
    """

    def prose_length(blocks: list[Block]) -> float:
        return sum(block.plain_length for block in blocks if block.tag not in HEADINGS)

    first_pass = _parse_html(html, ())
    if not first_pass.around_headlines:
        return first_pass.blocks
    reparsed = _parse_html(html, first_pass.around_headlines).blocks
    return (
        reparsed
        if prose_length(reparsed) > 2 * prose_length(first_pass.blocks)
        else first_pass.blocks
    )


def _parse_html(html: str, wrappers: Container[int]) -> "_Reader":
    reader, pos = _Reader(wrappers), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            reader.text(html[pos : match.start()])
        closing, tag, attributes = match.groups()
        pos = match.end()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if closing:
            reader.close(tag)
        elif tag not in _RAW_TAGS:
            reader.open(tag, attributes, pos)
        elif not attributes.endswith("/"):
            pos = _RAW_ENDS[tag].search(html, pos).start()
    reader.text(html[pos:])
    reader.end_block()
    return reader


class _Reader:
    """Builds text blocks from parser events.

    Elements are identified by their offset in the page. ``around_headlines`` holds the offsets of h1 elements in
    boilerplate and of their ancestors.
    """

    def __init__(self, wrappers: Container[int]):
        self.blocks: list[Block] = []
        self.around_headlines: set[int] = set()
        self._wrappers = wrappers
        self._articles_with_prose: set[int] = set()
        self._comments_heading: _Element | None = None
        self._stack = [
            _Element("", 0, Zone.UNMARKED, 0, False, "", (0, -1), (0, -1), 0)
        ]
        self._open_tags: Counter[str] = Counter()
        self._numbers = count(1)
        self._parts: list[tuple[str, _Element]] = []
        self._after_break = False
        self._last_depth = self._common_depth = 0

    def text(self, raw: str) -> None:
        if self._stack[-1].zone != Zone.HIDDEN:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw))
                if "&" in raw
                else raw
            )
            self._parts.append((text, self._stack[-1]))
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str, position: int) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or (tag == "br" and self._after_break):
            self.end_block()
        if tag == "br":
            self.text(" ")
            self._after_break = True
        while is_block and self._stack[-1].block_tag in (
            "p",
            *_IMPLIED_ENDS.get(tag, ()),
        ):
            self.close(self._stack[-1].block_tag)
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and attributes.endswith("/")):
            return

        parent = self._stack[-1]
        zone = Zone.HIDDEN if tag in _IGNORED_TAGS else parent.zone
        if (is_block or attributes) and not (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            zone = classify_zone(zone, tag, attributes, position in self._wrappers)
        # An article nested in another article's text is a comment or a teaser.
        if tag == "article" and parent.article in self._articles_with_prose:
            zone = max(zone, Zone.FURNITURE)
        fields = (
            tag,
            position,
            zone,
            parent.article or (position if zone == Zone.ARTICLE else 0),
        )
        if is_block:
            containers = parent.inner_containers
            inner_containers = (
                (next(self._numbers), containers[0])
                if tag in _CONTAINER_TAGS
                else containers
            )
            child = _Element(
                *fields,
                parent.in_link,
                tag,
                containers,
                inner_containers,
                parent.depth + 1,
            )
        else:
            child = _Element(
                *fields,
                parent.in_link or (tag == "a" and "href" in attributes.lower()),
                *parent[-4:],
            )
        self._stack.append(child)
        self._open_tags[tag] += 1
        if tag == "h1" and zone == Zone.FURNITURE:
            ancestors = (element.position for element in reversed(self._stack))
            self.around_headlines |= set(
                takewhile(lambda pos: pos not in self.around_headlines, ancestors)
            )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        still_open = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(still_open, 0):
            self._open_tags[self._stack.pop().tag] -= 1
        self._common_depth = min(self._common_depth, self._stack[-1].depth)

    def end_block(self) -> None:
        """Flush the buffered text as a block, dropping inline boilerplate such as an ad within a paragraph."""
        parts, self._parts = self._parts, []
        visible = [element for text, element in parts if text.strip()]
        if not visible:
            return
        owner = min(visible, key=lambda element: element.zone == Zone.FURNITURE)
        parts = [
            part
            for part in parts
            if part[1].zone != Zone.FURNITURE or owner.zone == Zone.FURNITURE
        ]
        text = " ".join("".join(text for text, _ in parts).split())
        link_density = len(
            " ".join(
                "".join(text for text, element in parts if element.in_link).split()
            )
        ) / len(text)
        distance = self._last_depth + owner.depth - 2 * self._common_depth
        is_leading_heading = (
            owner.block_tag in HEADINGS - {"h1"}
            and owner.depth > self._common_depth + 1
        )
        zone = (
            Zone.FURNITURE
            if is_leading_heading and is_boilerplate_heading(text)
            else owner.zone
        )
        if zone != owner.zone:
            self._mark_as_furniture(owner.depth - 1)
        if self._is_among_comments(owner, text):
            zone = Zone.FURNITURE
        if zone == Zone.ARTICLE and owner.block_tag == "p":
            self._articles_with_prose.add(owner.article)
        self.blocks.append(
            Block(
                text,
                owner.block_tag,
                zone,
                link_density,
                owner.containers,
                distance,
                owner.article,
            )
        )
        self._last_depth = self._common_depth = owner.depth

    def _is_among_comments(self, owner: _Element, text: str) -> bool:
        """Track the current comments section and return whether this block is inside it.

        The section runs from its heading to the end of that heading's parent, or to the next heading of equal or
        higher rank.
        """
        is_heading = owner.block_tag in HEADINGS
        heading = self._comments_heading
        if heading and (
            self._common_depth < heading.depth - 1
            or (is_heading and owner.block_tag <= heading.block_tag)
        ):
            self._comments_heading = None
        if (
            is_heading
            and owner.block_tag != "h1"
            and not owner.in_link
            and is_comments_heading(text)
        ):
            self._comments_heading = self._comments_heading or owner
        return self._comments_heading is not None

    def _mark_as_furniture(self, depth: int) -> None:
        start = bisect_left(self._stack, depth, key=lambda element: element.depth)
        self._stack[start:] = [
            elem._replace(zone=max(elem.zone, Zone.FURNITURE))
            for elem in self._stack[start:]
        ]
