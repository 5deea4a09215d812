"""Lenient HTML parser that builds a tree of block elements and their text blocks."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

from askmill.functions.text import WHITESPACE

# Elements that contain body text. Siblings of the same kind share a node in the site's style tree.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr td th caption figcaption summary address".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Layout elements. Siblings are distinguished by position.
LAYOUT_TAGS = frozenset(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav
    ol section table tbody tfoot thead ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is never rendered as page text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Tags, roles and class or id tokens that identify an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)

# Tokens that only describe a boilerplate element's position or structure, as in "share-bar" or "post-comments".
LAYOUT_WORDS = frozenset(
    """area article articles bar block blog body bottom box btn button buttons container div entry form global icons
    inline inner item items left link links list main media outer page panel post posts primary reader right row
    secondary section site slot stories thread tools top unit user wrap wrapper""".split()
)

_WHITESPACE_RE = re.compile(f"[{WHITESPACE}]+")
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LINK_HOST_RE = re.compile(r"\s*(?:[a-zA-Z]+:)?//([^/?#]*)|")
_NEVER_SKIPPED_TAGS = VOID_TAGS | {"html", "body"}
_STATE_WORDS = frozenset(("has", "with", "no", "tag", "category"))

# Fast path: most tags have this simple form and can bypass the general parser. None is a raw text element.
_ORDINARY_TAGS = (
    TEXT_BLOCK_TAGS
    | LAYOUT_TAGS
    | VOID_TAGS
    | frozenset("a b body code em head html i span strong".split())
)
_PLAIN_START = re.compile(r'<([a-z][a-z0-9]*)((?: [a-z-]+="[^"<>&]*")*)>')
_SIMPLE_ATTRIBUTE_RE = re.compile(r' ([a-z-]+)="([^"]*)"')
_PLAIN_END = re.compile("</([a-z][a-z0-9]*)>")

# A start tag implicitly closes an open element from the first set, unless one from the second lies between them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


class BoilerplateHint(IntEnum):
    """How strongly the markup indicates boilerplate. A loose name, such as "related-work", also has other tokens."""

    NONE = 0
    LOOSE_NAME = 1
    NAME = 2
    DECLARED = 3


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``node`` is its id in the site's style tree, hashed from the host and its label path."""

    tag: str
    label: str
    node: int
    parent: "Element | None" = None
    mark: BoilerplateHint = BoilerplateHint.NONE
    is_article: bool = False
    children: dict[str, int] = field(default_factory=dict)


class TextBlock(NamedTuple):
    """A run of text between block element boundaries, with whitespace collapsed.

    ``unlinked`` is the text outside links. ``links`` holds the target host of each linked word, or an
    empty string for a relative URL.
    """

    text: str
    element: Element
    unlinked: str
    links: list[str]


@dataclass(frozen=True)
class Page:
    """A parsed page: its elements, parents before children, and its text blocks in document order."""

    elements: list[Element]
    blocks: list[TextBlock]


def parse_page(html: str, root: int = 0) -> Page:
    """Parse any string as HTML. ``root`` is the non-negative root node id of the site's style tree.

    Unclosed elements are closed with their parents, and unmatched end tags are ignored.
    """
    parser = _PageParser(root)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return Page(parser.elements, parser.blocks)


def fingerprint(label: str, seed: int = 0) -> int:
    """Return a non-negative 63-bit hash of a label, ignoring digits so that "post-17" matches "post-18"."""
    return (
        xxhash.xxh3_64_intdigest(
            label.encode(errors="replace").translate(None, b"0123456789"), seed
        )
        >> 1
    )


class _PageParser(HTMLParser):
    def __init__(self, root: int):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", "", root)]
        self.open = self.elements[:]
        # Stack depths at which each tag is open, so that end tags do not have to scan the whole stack.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[TextBlock] = []
        self.pieces: list[str] = []
        # Host of the currently open link, if any, and the host of each linked text fragment by index.
        self.link, self.linked = None, {}
        self.in_code = False
        # The tag whose content is being skipped, its nesting depth, and whether it is inline.
        self.skipped = ""
        self.skipped_depth = 0
        self.skipped_inline = False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        is_block = tag in TEXT_BLOCK_TAGS or tag in LAYOUT_TAGS
        if self.skipped and not (is_block and self.skipped_inline):
            self.skipped_depth += tag == self.skipped
            return
        attr_map = (
            {name: value or "" for name, value in attributes} if attributes else {}
        )
        if is_block:
            self.skipped = ""
            self._open_element(tag, attr_map)
        elif tag == "hr":
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in NON_CONTENT_TAGS or (
            tag not in _NEVER_SKIPPED_TAGS
            and self._mark(tag, attr_map) >= BoilerplateHint.NAME
        ):
            self.skipped, self.skipped_depth, self.skipped_inline = (
                tag,
                1,
                tag not in NON_CONTENT_TAGS,
            )
        elif tag == "a":
            # A title that links to its own page still counts as plain text.
            is_link = "href" in attr_map and self.open[-1].tag != "h1"
            self.link = (
                (_LINK_HOST_RE.match(attr_map["href"])[1] or "") if is_link else None
            )
        elif tag == "code":
            self.in_code = True

    def handle_endtag(self, tag: str) -> None:
        is_block = tag in TEXT_BLOCK_TAGS or tag in LAYOUT_TAGS
        if self.skipped and not (is_block and self.skipped_inline):
            self.skipped_depth -= tag == self.skipped
            self.skipped = self.skipped if self.skipped_depth else ""
        elif is_block:
            self.skipped, self.link, self.in_code = "", None, False
            self.end_block()
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        elif tag == "a":
            self.link = None
        elif tag == "code":
            self.in_code = False

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            if self.link is not None:
                self.linked[len(self.pieces)] = self.link
            self.pieces.append(data)

    def parse_starttag(self, start: int) -> int:
        match = _PLAIN_START.match(self.rawdata, start)
        if not match or match[1] not in _ORDINARY_TAGS:
            return super().parse_starttag(start)
        self.handle_starttag(
            match[1], _SIMPLE_ATTRIBUTE_RE.findall(match[2]) if match[2] else []
        )
        return match.end()

    def parse_endtag(self, start: int) -> int:
        match = _PLAIN_END.match(self.rawdata, start)
        if not match or self.cdata_elem:
            return super().parse_endtag(start)
        self.handle_endtag(match[1])
        return match.end()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line tracking, since positions are never reported."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base implementation fails on most of these."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := _collapse_whitespace("".join(self.pieces)):
            links = []
            for index, host in self.linked.items():
                links += [host] * len(self.pieces[index].split())
                self.pieces[index] = " "
            unlinked = _collapse_whitespace("".join(self.pieces)) if links else text
            self.blocks.append(TextBlock(text, self.open[-1], unlinked, links))
        self.pieces, self.linked = [], {}

    def _open_element(self, tag: str, attr_map: dict[str, str]) -> None:
        self.end_block()
        if self.open[-1].tag == "p" or (
            tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS
        ):
            self._close_from(len(self.open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parent = self.open[-1]
        # Ignore ids on text elements: they are mostly anchors, which vary from page to page.
        element_id = attr_map.get("id", "") if tag in LAYOUT_TAGS else ""
        label = (
            " ".join(
                [tag, *sorted(attr_map.get("class", "").split()), *element_id.split()]
            )
            if attr_map
            else tag
        )
        parent.children[label] = ordinal = parent.children.get(label, 0) + 1
        node = fingerprint(
            label, parent.node + (ordinal if tag in LAYOUT_TAGS or tag == "td" else 0)
        )
        is_article = (
            tag in ("article", "main")
            or attr_map.get("role") == "main"
            or attr_map.get("itemprop") == "articleBody"
        )
        self.elements.append(
            Element(tag, label, node, parent, self._mark(tag, attr_map), is_article)
        )
        self.depths[tag].append(len(self.open))
        self.open.append(self.elements[-1])

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        if self.open[-1].tag in tags:
            self._close_from(len(self.open) - 1)
        elif (depth := self._innermost(tags)) > self._innermost(scope_tags):
            self._close_from(depth)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()

    def _mark(self, tag: str, attr_map: dict[str, str]) -> BoilerplateHint:
        if tag in BOILERPLATE_TAGS:
            return BoilerplateHint.DECLARED
        if not attr_map:
            return BoilerplateHint.NONE
        if (
            "hidden" in attr_map
            or attr_map.get("role") in BOILERPLATE_ROLES
            or _HIDDEN_STYLE_RE.search(attr_map.get("style", ""))
        ):
            return BoilerplateHint.DECLARED
        # In code blocks, class names such as "comment" are syntax highlighting, not boilerplate.
        if self.in_code or self.depths["pre"]:
            return BoilerplateHint.NONE
        return _classify_names(
            f"{attr_map.get('class', '')} {'' if tag in HEADING_TAGS else attr_map.get('id', '')}"
        )


def _collapse_whitespace(text: str) -> str:
    # Space is the only printable whitespace character, so most texts can skip the regex.
    if "  " in text or not text.isprintable():
        text = _WHITESPACE_RE.sub(" ", text)
    return text.strip(" ")


@lru_cache(maxsize=4096)
def _classify_names(names: str) -> BoilerplateHint:
    hint = BoilerplateHint.NONE
    for name in names.split():
        tokens = {token.lower() for token in _NAME_TOKEN_RE.findall(name)}
        # A modifier class such as "has-sidebar" does not make the element itself boilerplate.
        if tokens & BOILERPLATE_WORDS and not tokens & _STATE_WORDS:
            hint = max(
                hint,
                (
                    BoilerplateHint.LOOSE_NAME
                    if tokens - BOILERPLATE_WORDS - LAYOUT_WORDS
                    else BoilerplateHint.NAME
                ),
            )
    return hint
