"""A lenient, linear-time HTML parser that produces elements and blocks of visible text."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Standard HTML tags, grouped by how they affect text extraction.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "caption",
    "figcaption",
    "summary",
}
BLOCK_TAGS = PARAGRAPH_TAGS | {
    "address",
    "article",
    "aside",
    "blockquote",
    "center",
    "details",
    "dialog",
    "div",
    "dl",
    "fieldset",
    "figure",
    "footer",
    "form",
    "header",
    "hgroup",
    "hr",
    "main",
    "menu",
    "nav",
    "ol",
    "section",
    "table",
    "tbody",
    "td",
    "tfoot",
    "th",
    "thead",
    "tr",
    "ul",
}
NON_TEXT_TAGS = {
    "audio",
    "button",
    "canvas",
    "datalist",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}
# Maps a start tag to (open siblings it implicitly closes, containers that limit the scope).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
# As in browsers, unterminated markup runs to the end of the page, so matching never backtracks.
_MARKUP_PATTERN = re.compile(
    r"""<!-- (?: -?> | .*? (?: --!?> | \Z ) )
      | < (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+"? | =\s*+'[^']*+'? | = )*+) >?
      | < [!?/] [^>]*+ >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("iframe", "script", "style", "textarea", "title")
}
# Used to truncate numeric character references: eight digits already exceed the Unicode range,
# and Python raises an error when converting thousands of digits to an int.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*+(\d{0,8})\d*")
_PAGE_TAGS = {"html", "head", "body"}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    is_seen: bool = True
    is_link: bool = False
    # The nearest block-level ancestor.
    outer_block: "Element | None" = None

    @property
    def block(self) -> "Element":
        return (
            self if self.tag in BLOCK_TAGS or self.parent is None else self.outer_block
        )


@dataclass
class TextBlock:
    """The text between two block boundaries, as `(innermost element, text)` runs."""

    owner: Element
    runs: list[tuple[Element, str]]


def parse_html(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse a page into its elements (pre-order, root first) and text blocks (document order)."""
    builder, html, position = (
        _TreeBuilder(),
        _LONG_CHARREF_PATTERN.sub(r"&#0\1", html),
        0,
    )
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        (is_end_tag, tag, raw_attributes), position = markup.groups(""), markup.end()
        tag = tag.lower()
        if is_end_tag:
            builder.end_tag(tag)
        elif tag:
            attribute_matches = _ATTRIBUTE_PATTERN.findall(raw_attributes)
            builder.start_tag(
                tag,
                {name.lower(): "".join(value) for name, *value in attribute_matches},
            )
            if tag in NON_TEXT_TAGS and raw_attributes.endswith("/"):
                builder.end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder:
    def __init__(self):
        self.elements = [Element("body", {}, None)]
        self.blocks: list[TextBlock] = []
        self._open = list(self.elements)
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[Element, str]] = []

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in IMPLIED_END_TAGS:
            sibling_depth, scope_depth = (
                max(map(self._depth, tags), default=0) for tags in IMPLIED_END_TAGS[tag]
            )
            if sibling_depth > scope_depth:
                self.end_tag(self._open[sibling_depth].tag)
        if (tag in BLOCK_TAGS or tag == "br") and self._open[-1].is_seen:
            self.end_block()
            if tag != "br":
                self._close(self._depth("p"))
        if tag in VOID_TAGS or tag in _PAGE_TAGS:
            return
        parent = self._open[-1]
        is_visible = (
            parent.is_seen and tag not in NON_TEXT_TAGS and not _is_hidden(attributes)
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._depths[tag].append(len(self._open))
        self._open.append(
            Element(tag, attributes, parent, is_visible, is_link, parent.block)
        )
        self.elements.append(self._open[-1])

    def end_tag(self, tag: str) -> None:
        depth = (
            max(map(self._depth, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth(tag)
        )
        if tag == "p" and self._open[-1].is_seen:
            self.end_block()
        self._close(depth)

    def add_text(self, text: str) -> None:
        if text and self._open[-1].is_seen:
            self._runs.append((self._open[-1], unescape(text)))

    def end_block(self) -> None:
        if self._runs:
            self.blocks.append(TextBlock(self._runs[0][0].block, self._runs))
            self._runs = []

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if none is open."""
        return self._depths[tag][-1] if self._depths[tag] else 0

    def _close(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS and element.is_seen:
                self.end_block()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
