"""Parse a web page into blocks of visible text, each with its enclosing block-level element."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption hgroup details summary".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside center dialog div fieldset footer form header main menu nav section "
    "table thead tbody tfoot tr td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BLOCK_TAGS = TEXT_TAGS | LAYOUT_TAGS

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (["a"], ["td", "th"]),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Python rejects integers with thousands of digits, which are not valid code points anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, with the block count and total text lengths of its subtree.

    `names` holds its CSS classes and the tokens in its class, id and role attributes.
    """

    tag: str
    names: frozenset[str]
    parent: "Element | None" = field(repr=False)
    child_tags: set[str] = field(default_factory=set)
    n_blocks: int = 0
    chars: int = 0
    link_chars: int = 0

    @property
    def prose_chars(self) -> int:
        return self.chars - self.link_chars

    def count(self, n_blocks: int, chars: int, link_chars: int) -> None:
        self.n_blocks += n_blocks
        self.chars += chars
        self.link_chars += link_chars


@dataclass(slots=True)
class Block:
    """A run of text with whitespace collapsed, and the number of its characters inside links."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block-level elements (root first) and text blocks, both in document order."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html))
    parser.close()
    parser.end_block()
    for block in parser.blocks:
        block.element.count(1, len(block.text), block.link_chars)
    for element in reversed(parser.elements[1:]):
        element.parent.count(element.n_blocks, element.chars, element.link_chars)
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    """Tolerates missing and unmatched end tags, at a per-tag cost independent of nesting depth."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("body", frozenset(), None)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag name, innermost block-level element, whether it is hidden).
        self._open = [("body", self.elements[0], False)]
        self._depths = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS:
            self._break(tag)
        elif tag not in ("html", "head", "body"):
            self._end_implied(tag)
            self._start(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if depth := self._innermost(HEADINGS if tag in HEADINGS else [tag]):
            self._end_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._depths["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(text, self._link_chars, self._open[-1][1]))
        self._parts, self._link_chars = [], 0

    def _break(self, tag: str) -> None:
        """Treat one `<br>` as whitespace. End the block on two in a row, or on `<hr>`."""
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _start(self, tag: str, attributes: dict) -> None:
        _, element, is_hidden = self._open[-1]
        is_hidden = is_hidden or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS and not is_hidden:
            self.end_block()
            element.child_tags.add(tag)
            element = Element(tag, _names(attributes), element)
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, is_hidden))

    def _end_implied(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._depths["p"]:
            self._end_within(["p"], NON_CONTENT_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end_within(*_IMPLIED_END_TAGS[tag])

    def _end_within(self, tags, boundary_tags) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            self._end_from(depth)

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_from(self, depth: int) -> None:
        if self._open[depth - 1][1] is not self._open[-1][1]:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop()[0]].pop()


def _names(attributes: dict) -> frozenset[str]:
    values = [attributes.get(name) or "" for name in ("class", "id", "role")]
    return frozenset(
        [
            *values[0].split(),
            *map(str.lower, _NAME_TOKEN_PATTERN.findall(" ".join(values))),
        ]
    )


def _is_hidden(attributes: dict) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
