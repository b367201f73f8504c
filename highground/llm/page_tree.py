"""Parse an HTML page into a tree of block elements and a list of the text blocks they contain."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu "
    "nav ol section table tbody td tfoot th thead tr ul".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
LABEL_TAGS = frozenset("a ins label small span".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens in a class, id or role attribute that indicate boilerplate.
ADVERT_NAMES = frozenset("ad adbox ads adsbygoogle adslot advert advertisement".split())
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert alertdialog aside complementary contentinfo dialog discussion disqus gdpr masthead modal pager pagination "
    "replies reply respond share sharing signup toolbar".split()
)
# These stems also match inside a longer token, such as "cookiebar" or "topnav".
BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|consent|cookie|footer|menu|^nav(?!y|al)|nav$|newsletter|notice|popup|"
    "promo|related|sidebar|social|sponsor|subscribe(?!r)"
)

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" and "tag-cookies" don't describe the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")


@dataclass(eq=False)
class Element:
    """A block-level HTML element.

    Attributes:
        names: Lowercase tokens from its class, id and role attributes.
        article: The closest ``article`` ancestor, including the element itself.
        has_main, has_title, has_heading: Whether it is or contains a ``main``, an ``h1`` or any heading, respectively.
        headline_chars: Length of the ``h1`` among its direct paragraphs, if there is one.
        has_prose, has_own_prose: Whether it has a paragraph that is not mostly links in its subtree, or directly in it.
        links, chars, link_chars: Number of links, characters and link text characters in its subtree.
        own_points, passed_points: Content score from its direct paragraphs, and score propagated from deeper ones.
    """

    tag: str
    parent: Element | None = None
    names: frozenset[str] = frozenset()
    article: Element | None = None
    has_main: bool = False
    has_title: bool = False
    has_heading: bool = False
    headline_chars: int = 0
    has_prose: bool = False
    has_own_prose: bool = False
    links: int = 0
    chars: int = 0
    link_chars: int = 0
    own_points: float = 0.0
    passed_points: float = 0.0

    @property
    def link_density(self) -> float:
        """The fraction of the element's text that is inside links."""
        return self.link_chars / self.chars if self.chars else 0.0


class TextBlock(NamedTuple):
    """The text between two block tags, with the element that directly contains it."""

    owner: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the page's elements (root first) and visible text blocks, both in document order."""
    parser = _PageParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        parent = element.parent
        parent.links += element.links
        parent.has_main |= element.has_main
        parent.has_title |= element.has_title
        parent.has_heading |= element.has_heading
        parent.has_prose |= element.has_prose
        parent.has_own_prose |= element.has_prose and element.tag == "p"
    return parser.elements, parser.blocks


def matches_boilerplate_names(names: frozenset[str]) -> bool:
    """Return whether any class, id or role token indicates boilerplate, such as a menu, advert or comment."""
    return bool(names & BOILERPLATE_NAMES) or any(
        map(BOILERPLATE_STEM_PATTERN.search, names)
    )


class _OpenTag(NamedTuple):
    tag: str
    owner: Element
    is_hidden: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body")]
        self.blocks: list[TextBlock] = []
        self._stack = [_OpenTag("", self.elements[0], False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        elif tag == "a":
            self._close("a")
        attributes = dict(attrs)
        _, owner, is_hidden = self._stack[-1]
        is_hidden = is_hidden or tag in IGNORED_TAGS or _is_hidden(attributes)
        if (
            tag in LABEL_TAGS
            and not is_hidden
            and (names := _extract_names(attributes))
        ):
            # Inside prose or code, a class such as "comment" is only styling and doesn't indicate boilerplate.
            in_prose = owner.tag in PARAGRAPH_TAGS or self._open["code"]
            is_hidden = (
                bool(names & ADVERT_NAMES)
                if in_prose
                else matches_boilerplate_names(names)
            )
        if tag in BLOCK_TAGS and not is_hidden:
            self.end_block()
            owner = _build_element(tag, attributes, owner)
            self.elements.append(owner)
        elif tag == "a":
            if "href" not in attributes:
                return
            owner.links += 1
        self._stack.append(_OpenTag(tag, owner, is_hidden))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (tag in BLOCK_TAGS or tag == "br") and not self._stack[-1].is_hidden:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append(data)
            if self._open["a"]:
                self._link_chars += len(" ".join(data.split())) + 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do. Some versions of ``HTMLParser`` raise on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            owner = self._stack[-1].owner
            owner.has_prose |= owner.tag == "p" and 2 * self._link_chars < len(text)
            self.blocks.append(TextBlock(owner, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0

    def _close_implied(self, tag: str) -> None:
        top = self._stack[-1]
        if top.tag == "p" or not top.is_hidden:
            self._close("p")
        while (open_tag := self._stack[-1].owner.tag) in IMPLIED_END_TAGS.get(
            tag, ()
        ) and not self._stack[-1].is_hidden:
            self._close(open_tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._open[tag]:
            top = self._stack[-1]
            if top.tag in BLOCK_TAGS and not top.is_hidden:
                if tag not in BLOCK_TAGS:
                    # A misnested inline end tag, as in <b><div></b>, doesn't close the block.
                    self._open[tag] -= 1
                    return
                self.end_block()
            self._stack.pop()
            self._open[top.tag] = max(self._open[top.tag] - 1, 0)
            if top.tag == tag:
                return


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if not attributes:
        return False
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(
        tag, parent, has_title=tag == "h1", has_heading=tag in HEADING_TAGS
    )
    element.has_main = tag == "main" or attributes.get("role") == "main"
    element.article = element if tag == "article" else parent.article
    # Ignore names on headings, because a heading's id is usually a slug of its text.
    element.names = frozenset() if element.has_heading else _extract_names(attributes)
    return element


def _extract_names(attributes: dict[str, str | None]) -> frozenset[str]:
    raw_names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    return frozenset(
        map(
            str.lower,
            NAME_TOKEN_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", raw_names)),
        )
        if raw_names
        else ()
    )
