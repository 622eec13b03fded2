"""Parse HTML into leaf blocks: segments of visible text between block-level tags.

All other elements, including unknown ones, are treated as inline. An inline element that looks like boilerplate, such
as an ad, becomes a separate block on the same line, so it can be removed without splitting the surrounding sentence.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Block-level elements (start a new line), void elements (no content), and elements whose content is never page text.
BLOCK_LEVEL_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol optgroup option p pre "
    "search section select summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg|audio|video|canvas|datalist"
# Maps elements with an optional end tag to the start tags that close them. Any block-level tag closes a <p>.
IMPLICITLY_CLOSED_BY = {
    "head": {"body"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
# Tags, and keywords in class, id and role attributes, that commonly indicate main content or boilerplate.
MAIN_TAGS = frozenset({"article", "main"})
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav search select".split()
)
MAIN_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Generic words ignored when matching names, such as "list" in "comment-list".
FILLER_WORDS = frozenset(
    "area bar block bottom box buttons container inline inner item links list posts primary section site slot top unit "
    "wrap wrapper".split()
)
# Maximum number of nearest ancestors, and of nearest boilerplate containers, tracked for each block.
MAX_ANCESTORS = 4

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({NON_TEXT_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class BoilerplateContainer(NamedTuple):
    """An element flagged as likely boilerplate by the tag or keyword in ``cue``.

    ``naming`` is the match type: ``tag`` for a tag match, ``whole`` for a full name match such as "comment-list", or
    ``part`` for a partial name match such as "related-work".
    """

    number: int
    kind: str
    naming: str
    cue: str


class Element(NamedTuple):
    """The currently open block-level element and its ancestor context.

    ``boxes`` holds the enclosing boilerplate containers, and ``is_marked`` is true if this element or an ancestor is
    marked as main content. ``zone`` is a heuristic label based on those alone: "main", "chrome" (boilerplate) or
    empty. Inside boilerplate, only the tags in ``exits`` can start main content.
    """

    tag: str = ""
    number: int = 0
    parent: int = 0
    zone: str = ""
    lineage: tuple[tuple[str, ...], ...] = ()
    exits: frozenset[str] = MAIN_TAGS
    boxes: tuple[BoilerplateContainer, ...] = ()
    is_marked: bool = False
    is_hidden: bool = False


class Block(NamedTuple):
    """A leaf block with its normalized ``text``, output ``line`` index and ``raw`` text with whitespace preserved."""

    text: str
    link_chars: int
    element: Element
    line: int
    raw: str


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return leaf blocks in document order, with entities decoded and whitespace collapsed. Accepts any string."""
    parser, position = _ParserState(), 0
    for element_id, tag_match in enumerate(_MARKUP.finditer(html), 1):
        start, end = tag_match.span()
        if start > position:
            parser.add_text(html[position:start])
        position = end
        _, closing_slash, tag, attributes = tag_match.groups()
        if tag and closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, element_id)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


def blocks_to_lines(blocks: Iterable[Block]) -> list[str]:
    """Group consecutive blocks by line and return the text of each line."""
    lines = (list(group) for _, group in groupby(blocks, lambda block: block.line))
    return [
        (
            group[0].text
            if len(group) == 1
            else " ".join("".join(block.raw for block in group).split())
        )
        for group in lines
    ]


class _ParserState:
    """Tracks the parsed blocks and the stack of open tags, each paired with the ``Element`` for its content."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [("", Element())]
        self._depths = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._line = 0

    @property
    def _element(self) -> Element:
        return self._stack[-1][1]

    def add_text(self, raw_text: str) -> None:
        if not self._element.is_hidden:
            self._parts.append(_decode_entities(raw_text))
            self._link_chars += self._in_link and len(self._parts[-1].strip())

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        self._in_link |= tag == "a"
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in BLOCK_LEVEL_TAGS:
            self.end_block()
            while self._element.tag == "p" or tag in IMPLICITLY_CLOSED_BY.get(
                self._element.tag, ()
            ):
                self._pop(self._element.tag)
            self._push(tag, _open_element(tag, attributes, element_id, self._element))
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            inner = _open_element(tag, attributes, element_id, self._element)
            if inner.boxes != self._element.boxes:
                self.end_block(ends_line=False)
            self._push(tag, inner)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in BLOCK_LEVEL_TAGS
        if tag == "br":
            self.add_text(" ")
        elif depths := self._depths[tag]:
            outer, inner = (
                element for _, element in self._stack[depths[-1] - 1 : depths[-1] + 1]
            )
            ends_line = self._element.number != outer.number
            # Closing a plain inline element does not close a block that was opened inside it.
            if ends_line and inner is outer:
                return
            if ends_line or self._element.boxes != outer.boxes:
                self.end_block(ends_line)
            self._pop(tag)
        elif tag in BLOCK_LEVEL_TAGS:
            self.end_block()

    def end_block(self, ends_line: bool = True) -> None:
        raw = "".join(self._parts)
        if text := " ".join(raw.split()):
            self.blocks.append(
                Block(text, self._link_chars, self._element, self._line, raw)
            )
        if text or ends_line:
            self._parts, self._link_chars = [], 0
        self._line += ends_line

    def _push(self, tag: str, element: Element) -> None:
        self._depths[tag].append(len(self._stack))
        self._stack.append((tag, element))

    def _pop(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        while len(self._stack) > depth:
            self._depths[self._stack.pop()[0]].pop()


def _open_element(
    tag: str, attributes: str, element_id: int, parent: Element
) -> Element:
    """Return the ``Element`` that applies to a tag's content. Plain inline tags reuse ``parent``."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    is_hidden = (
        parent.is_hidden
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    # Ignore classes on root elements: names like "has-sidebar" describe the page layout rather than a section.
    raw_names = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    name_tokens = [
        {word.lower() for word in _NAME_WORDS.findall(name)}
        for name in [*raw_names.split(), *[tag] * ("-" in tag)]
    ]
    words = set().union(*name_tokens)
    container = _detect_boilerplate_container(tag, name_tokens, element_id, parent)
    containers = (
        (container, *parent.boxes[: MAX_ANCESTORS - 1]) if container else parent.boxes
    )
    if tag not in BLOCK_LEVEL_TAGS:
        if not container and is_hidden == parent.is_hidden:
            return parent
        return parent._replace(zone="chrome", boxes=containers, is_hidden=is_hidden)

    is_main = tag in MAIN_TAGS or bool(words & MAIN_WORDS)
    exit_tags = parent.exits
    # Main content can be nested in boilerplate: some pages are wrapped in a <form>, or in a container named after the
    # sidebar it holds alongside <main>.
    if container:
        zone = "chrome"
        exit_tags = exit_tags if tag == "form" else exit_tags & {"main"}
    elif parent.zone == "chrome" and tag not in exit_tags:
        zone = "chrome"
    else:
        zone = "main" if is_main else parent.zone
    lineage = (
        (f"in={tag}", *(f"name={word}" for word in words)),
        *parent.lineage[: MAX_ANCESTORS - 1],
    )
    return Element(
        tag,
        element_id,
        parent.number,
        zone,
        lineage,
        exit_tags,
        containers,
        parent.is_marked or is_main,
        is_hidden,
    )


def _detect_boilerplate_container(
    tag: str, name_tokens: list[set[str]], element_id: int, parent: Element
) -> BoilerplateContainer | None:
    kind = (
        tag if tag in BLOCK_LEVEL_TAGS else "code" if parent.tag == "pre" else "inline"
    )
    if tag in BOILERPLATE_TAGS or (tag == "header" and not parent.is_marked):
        return BoilerplateContainer(element_id, kind, "tag", tag)
    keywords = (
        BOILERPLATE_WORDS
        if parent.is_marked or not name_tokens
        else BOILERPLATE_WORDS | {"header"}
    )
    if not (matches := [tokens for tokens in name_tokens if tokens & keywords]):
        return None
    full_matches = [tokens for tokens in matches if tokens - keywords <= FILLER_WORDS]
    return BoilerplateContainer(
        element_id,
        kind,
        "whole" if full_matches else "part",
        min((full_matches or matches)[0] & keywords),
    )


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python's int conversion limit rejects numbers with thousands of digits, which are not valid code points.
        return unescape(re.sub(r"&#\d{1000,};?", "�", text))
