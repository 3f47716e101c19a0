"""Parse HTML into a tree of block elements, with visible text blocks as leaves."""

import re
from collections import Counter
from html import unescape

from tallywatch.llm.html.hints import get_boilerplate_hint

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML phrasing elements, which do not split a text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes script style textarea title".split()
}
# Layout containers, where a line break or a boilerplate inline element starts a new block.
_CONTAINER_TAGS = frozenset("article body div main section td".split())
# Elements implied on every page, even if their tags are omitted. Their tags create no node.
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag closes implicitly, in addition to an open <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

# Matches a tag, comment or declaration. As in browsers, an unterminated one extends to the end of
# the page, so even malformed markup is parsed in a single pass.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integer strings with thousands of digits, and eight already exceed any code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node:
    """A DOM element, or a text block if its tag is ``TEXT_TAG``.

    Attributes:
        parent: Index of the parent node, or -1 for the root.
        names: Lowercase tokens from the element's class, id, role and itemprop attributes.
        link_chars: Number of characters of ``text`` that are inside links.
    """

    __slots__ = ("tag", "parent", "names", "text", "link_chars")

    def __init__(
        self, tag: str, parent: int, names=(), text: str = "", link_chars: int = 0
    ):
        self.tag = tag
        self.parent = parent
        self.names = names
        self.text, self.link_chars = text, link_chars


def parse_page(html: str) -> list[Node]:
    """Parse HTML and return the root and all nodes containing visible text, in document order.

    Any input produces a tree. Character references are decoded, and each run of whitespace within
    a block is collapsed to one space.
    """
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
        if is_end_tag:
            builder.end_element(tag.lower())
        elif tag := tag.lower():
            builder.start_element(
                tag, _parse_attributes(attributes) if attributes else {}
            )
            if attributes.endswith("/") and tag in _INVISIBLE_TAGS:
                builder.end_element(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    builder.add_text(html[pos:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", -1)]
        self._open: list[tuple[str, tuple[str, ...]]] = [("body", ())]
        self._open_counts: Counter[str] = Counter()
        # Skipped elements inside an open element of the same tag. Their end tags must not close it.
        self._nested_counts: Counter[str] = Counter()
        # Node indices of the outermost open elements. The rest become nodes once they contain text.
        self._numbers = [0]
        self._unseen_from: int | None = None
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr"):
                self.add_text(" ")
                if self._open[-1][0] in _CONTAINER_TAGS and self._unseen_from is None:
                    self._end_block()
            return
        is_invisible = tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        is_visible_inline = (
            tag in _INLINE_TAGS and not is_invisible and self._unseen_from is None
        )
        # Skip a bare <tbody> so a table parses the same with or without the optional tag.
        is_bare_tbody = tag == "tbody" and not attributes
        if is_bare_tbody or is_visible_inline and not self._stands_apart(attributes):
            if self._open_counts[tag]:
                self._nested_counts[tag] += 1
            if tag == "a":
                self._in_link = "href" in attributes
            return
        if tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS:
            tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            while self._open[-1][0] == "p" or self._open[-1][0] in tags_to_close:
                self._close_innermost()
            if self._unseen_from is None:
                self._end_block()
        if is_invisible and self._unseen_from is None:
            self._unseen_from = len(self._open)
        self._open.append((tag, _extract_name_tokens(attributes)))
        self._open_counts[tag] += 1

    def end_element(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._nested_counts[tag] and self._unseen_from is None:
            self._nested_counts[tag] -= 1
        elif self._open_counts[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.add_text(" ")

    def add_text(self, data: str) -> None:
        if self._unseen_from is None:
            if "&" in data:
                data = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", data))
            self._pieces.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def finish(self) -> list[Node]:
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()
        return self.nodes

    def _stands_apart(self, attributes: dict[str, str]) -> bool:
        """Return whether an inline element has a boilerplate hint and is between text blocks."""
        in_container = self._open[-1][0] in _CONTAINER_TAGS
        is_boilerplate = (
            in_container
            and get_boilerplate_hint(*_extract_name_tokens(attributes)) is not None
        )
        return is_boilerplate and not any(map(str.strip, self._pieces))

    def _close_innermost(self) -> str:
        if self._unseen_from is None:
            self._end_block()
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        if not self._open_counts[tag]:
            self._nested_counts[tag] = 0
        del self._numbers[len(self._open) :]
        if self._unseen_from == len(self._open):
            self._unseen_from = None
        if tag in ("li", "td", "nav"):
            self._in_link = False
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            for tag, names in self._open[len(self._numbers) :]:
                self.nodes.append(Node(tag, self._numbers[-1], names))
                self._numbers.append(len(self.nodes) - 1)
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(Node(TEXT_TAG, self._numbers[-1], (), text, link_chars))
        self._pieces, self._link_chars = [], 0


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): value
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _extract_name_tokens(attributes: dict[str, str]) -> tuple[str, ...]:
    if not attributes:
        return ()
    values = " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES)
    return tuple(dict.fromkeys(map(str.lower, _NAME_TOKEN_PATTERN.findall(values))))
