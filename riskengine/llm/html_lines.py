"""Parse HTML as a stream of events and split its visible text into lines at block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level tags: prose elements, and containers that divide a page into areas.
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr th td "
    "details summary hgroup".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog fieldset".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("main article section div center".split())
)

_SKIPPED_TAGS = frozenset(
    "script style title template noscript iframe svg canvas object audio video button select textarea".split()
)
_VOID_AND_ROOT_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())
_BYLINE_TAGS = frozenset("a b strong span time cite small".split())
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("dt", "dd"), {"dt", "dd"}) | dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
)

# Keywords in a class, id or role that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search "
    "header masthead footer contentinfo copyright sidebar aside complementary widget related recommended "
    "cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login "
    "share sharing social comment comments reply replies".split()
)
_IGNORED_NAME_PATTERN = re.compile(
    r"(has|with|no|tag|category)[-_]|(entry|post|article|story)[-_]+header"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

_LINK_DENSITY_THRESHOLD = 0.7


@dataclass(eq=False, slots=True)
class Block:
    """A block-level element spanning the lines from `first` to `end` (exclusive).

    `names` holds the boilerplate keywords found in its tag and attributes. `area` is the nearest
    non-prose container: either the block itself or an ancestor.
    """

    tag: str
    parent: "Block | None"
    kind: int
    names: frozenset[str] = frozenset()
    has_class: bool = False
    first: int = 0
    end: int = 0
    has_control: bool = False
    area: "Block" = field(init=False, repr=False)


class Line(NamedTuple):
    text: str
    link_characters: int
    tags: int
    is_marked_up: bool
    block: Block

    @property
    def is_link(self) -> bool:
        return self.link_characters >= _LINK_DENSITY_THRESHOLD * len(self.text)

    @property
    def area(self) -> Block:
        return self.block.area


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    unseen: bool
    in_link: bool


def parse_html_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines and its blocks in document order, starting with the root block.

    Blocks have the same `kind` if they share the same tag and class path from the root.
    """
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("�", html))
    parser.close()
    return parser.lines, parser.blocks


@lru_cache(maxsize=4096)
def _find_boilerplate_words(names: str) -> frozenset[str]:
    relevant_names = " ".join(
        name for name in names.split() if not _IGNORED_NAME_PATTERN.match(name)
    )
    return _BOILERPLATE_WORDS.intersection(
        map(str.lower, _NAME_PART.findall(relevant_names))
    )


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("body", None, 0)]
        self._stack = [_OpenElement("body", self.blocks[0], False, False)]
        self._open_tags = Counter()
        self._kinds = {}
        self._texts = []
        self._link_characters = 0
        self._tags = 0
        self._marked_up = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "hr") and not self._stack[-1].unseen:
            self._end_line()
        elif tag in _CONTROL_TAGS:
            self._stack[-1].block.has_control = True
        elif tag in _BYLINE_TAGS:
            self._marked_up = True
        if tag not in _VOID_AND_ROOT_TAGS:
            self._push(tag, dict(attrs))
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in HEADINGS and self._stack[-1].block.tag in HEADINGS:
            tag = self._stack[-1].block.tag
        if self._open_tags[tag]:
            self._pop_through(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._texts.append(data)
            # Count separators between links, such as pipes and arrows, as link text.
            if element.in_link or (
                self._link_characters and not any(map(str.isalnum, data))
            ):
                self._link_characters += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._stack:
            element.block.end = len(self.lines)
        for block in self.blocks:
            is_layout_cell = block.tag == "td" and block.end - block.first > 1
            block.area = (
                block.parent.area
                if block.tag in PROSE_TAGS and not is_layout_cell
                else block
            )

    def _push(self, tag: str, attributes: dict) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block.tag, ()):
            self._pop_through(self._stack[-1].block.tag)
        parent = self._stack[-1]
        is_hidden = parent.unseen or tag in _SKIPPED_TAGS
        keywords = _BOILERPLATE_TAGS & {tag}
        if attributes:
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
            keywords |= _find_boilerplate_words(
                " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
            )
        if self._open_tags["article"] or self._open_tags["main"]:
            keywords -= {"header"}
        block = parent.block
        if tag in _BLOCK_TAGS:
            self._end_line()
            kind = self._kinds.setdefault(
                (block.kind, tag, attributes.get("class")), len(self._kinds) + 1
            )
            names = frozenset() if tag in HEADINGS else keywords
            block = Block(
                tag, block, kind, names, bool(attributes.get("class")), len(self.lines)
            )
            self.blocks.append(block)
        elif keywords and not (self._open_tags["code"] or self._open_tags["pre"]):
            is_hidden = True
        self._stack.append(
            _OpenElement(tag, block, is_hidden, parent.in_link or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def _pop_through(self, tag: str) -> None:
        """Close the tag and its open descendants. Inline formatting tags cannot close a block."""
        may_close_blocks = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
        while True:
            element = self._stack[-1]
            if element.tag in _BLOCK_TAGS:
                if not may_close_blocks:
                    return
                self._end_line()
                element.block.end = len(self.lines)
            self._open_tags[self._stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        """Flush buffered text as a line. If there is none, the tag count carries over to the next line."""
        if text := " ".join("".join(self._texts).split()):
            link_chars = min(self._link_characters, len(text))
            self.lines.append(
                Line(
                    text, link_chars, self._tags, self._marked_up, self._stack[-1].block
                )
            )
            self._tags = 0
        self._texts, self._link_characters, self._marked_up = [], 0, False
