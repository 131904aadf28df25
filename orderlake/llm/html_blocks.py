"""Parse HTML into blocks of visible text, each associated with its enclosing block-level element."""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: block-level elements, void elements, and elements whose content is not body text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements with optional end tags: start tag -> (tags it implicitly closes, containers that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_TAGS_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,}")


class Element(NamedTuple):
    """A block-level element. ``parent`` is the index of an earlier element; ``names`` holds the id and role."""

    tag: str
    parent: int
    classes: str = ""
    names: str = ""


class Block(NamedTuple):
    """A run of whitespace-normalised text, with its element's index and the number of characters inside links."""

    element: int
    text: str
    linked: int


class _OpenTag(NamedTuple):
    tag: str
    element: int
    silent: bool
    in_link: bool


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's elements and text blocks in document order. The first element is a synthetic root."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("&#xfffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", 0)]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("", 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].silent:
                self.end_block()
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        attr_map = defaultdict(str, {name: value or "" for name, value in attrs})
        parent = self._stack[-1]
        is_hidden = (
            "hidden" in attr_map
            or attr_map["aria-hidden"] == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map["style"]))
        )
        element_idx = parent.element
        if tag in _BLOCK_TAGS:
            self.end_block()
            element_idx = len(self.elements)
            self.elements.append(
                Element(
                    tag,
                    parent.element,
                    attr_map["class"],
                    f"{attr_map['id']} {attr_map['role']}",
                )
            )
        self._depths[tag].append(len(self._stack))
        in_link = parent.in_link or (tag == "a" and "href" in attr_map)
        self._stack.append(
            _OpenTag(
                tag,
                element_idx,
                parent.silent or is_hidden or tag in _IGNORED_TAGS,
                in_link,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth(tag):
            open_tag = self._stack[depth]
            # Match browser behaviour: a misnested formatting end tag does not close the block it appears in.
            if (
                tag in _BLOCK_TAGS
                or open_tag.silent
                or open_tag.in_link
                or open_tag.element == self._stack[-1].element
            ):
                self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].silent:
            self._parts.append(data)
            if self._stack[-1].in_link:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._stack[-1].element, text, self._linked))
        self._parts, self._linked = [], 0

    def _end_implied(self, tag: str) -> None:
        current_tag = self.elements[self._stack[-1].element].tag
        if (
            current_tag in _TAGS_CLOSED_BY_BLOCK
            and self._stack[-1].tag not in _IGNORED_TAGS
        ):
            self._close_from(self._depth(current_tag))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        return self._depths[tag][-1] if self._depths[tag] else 0

    def _close_from(self, depth: int) -> None:
        if self._stack[depth - 1].element != self._stack[-1].element:
            self.end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
