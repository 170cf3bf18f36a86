"""Parse an HTML page into text blocks, each with its tag path from the root."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!["'\s]/).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NUMBER = re.compile("[0-9]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr html img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes, in addition to `<p>`.
_TERMS, _CELLS = ("dd", "dt"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": ("tr", *_CELLS),
}


@dataclass(eq=False)
class Path:
    """A group of page elements that share a tag path, with the same class, id and role at each level.

    Elements containing an `<h1>` are grouped separately, since a page's containers may have none of these attributes.
    """

    parent: Path | None
    tag: str
    names: str
    holds_headline: bool
    elements: int = 0


@dataclass(eq=False)
class Element:
    parent: Element | None
    tag: str
    names: str
    holds_headline: bool = False
    path: Path | None = None


@dataclass(frozen=True)
class Block:
    element: Element
    text: str
    linked: int


@dataclass(frozen=True)
class _OpenTag:
    """A tag that has not been closed yet. `element` is the innermost block element, and `block` is its stack index."""

    tag: str
    element: Element
    block: int
    in_link: bool
    muted: bool


def _tokenize_html(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield each text segment with the markup that follows it."""
    offset = 0
    for markup in _MARKUP.finditer(page):
        yield page[offset : markup.start()], markup
        offset = markup.end()
    yield page[offset:], None


def _get_element_names(tag: str, attributes: dict[str, str]) -> str:
    """Join an element's class, id (with digits removed) and role, adding `hidden` if it is not displayed.

    A multi-word id on a heading is skipped because it is just a slug of the heading text.
    """
    element_id = _NUMBER.sub("", attributes.get("id", ""))
    style = attributes.get("style", "")
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE.search(style)
    )
    is_slug = tag in HEADINGS and not element_id.isalpha()
    names = [
        attributes.get("class"),
        not is_slug and element_id,
        attributes.get("role"),
        is_hidden and "hidden",
    ]
    return " ".join(filter(None, names))


class PageParser:
    """A lenient HTML parser. Like a browser, it tolerates missing or unmatched end tags and treats a lone `<` as text.

    `is_boilerplate(tag, names)` selects the inline elements to exclude from their block. `paths` lists parents first.
    """

    def __init__(self, page: str, is_boilerplate: Callable[[str, str], bool]):
        self._elements = [Element(None, "body", "")]
        self.blocks = []
        self._is_furniture = is_boilerplate
        self._stack = [_OpenTag("", self._elements[0], 0, False, False)]
        self._open = Counter()
        self._pieces, self._linked = [], 0
        for text, markup in _tokenize_html(page):
            if text and not self._stack[-1].muted:
                self._pieces.append(decoded := html.unescape(text))
                self._linked += len(decoded.strip()) * self._stack[-1].in_link
            if markup and markup["closing"]:
                self._end(markup["tag"].lower())
            elif markup and markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._end_block()
        self.paths = self._group_into_paths()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and raw_attributes.endswith("/")
        ):
            return
        while tag in _BLOCK_TAGS and (
            block_tag := self._stack[self._stack[-1].block].tag
        ) in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._end(block_tag)
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self._stack[-1]
        names = _get_element_names(tag, attributes) if attributes else ""
        if tag in _BLOCK_TAGS:
            self._elements.append(Element(parent.element, tag, names))
            open_tag = _OpenTag(
                tag, self._elements[-1], len(self._stack), parent.in_link, parent.muted
            )
        else:
            is_heading_anchor = parent.element.tag in HEADINGS and attributes.get(
                "href", ""
            ).startswith("#")
            in_link = parent.in_link or "href" in attributes and not is_heading_anchor
            # In a code block, classes such as `comment` are only used for syntax highlighting.
            is_excluded = parent.muted or self._is_furniture(
                tag, "" if parent.element.tag == "pre" else names
            )
            open_tag = _OpenTag(tag, parent.element, parent.block, in_link, is_excluded)
        self._stack.append(open_tag)
        self._open[tag] += 1

    def _group_into_paths(self) -> list[Path]:
        for element in self._elements[:0:-1]:
            element.parent.holds_headline |= (
                element.holds_headline or element.tag == "h1"
            )
        paths: dict[tuple, Path] = {}
        for element in self._elements:
            path_key = (
                element.parent and element.parent.path,
                element.tag,
                element.names,
                element.holds_headline,
            )
            element.path = paths.get(path_key) or paths.setdefault(
                path_key, Path(*path_key)
            )
            element.path.elements += 1
        return list(paths.values())

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An inline end tag does not close a block element that was opened inside it.
        while self._open[tag] and (
            tag in _BLOCK_TAGS or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._stack[-1].element, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0
