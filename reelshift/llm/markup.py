"""A lenient, non-recursive HTML parser that runs in linear time, even on malformed pages."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

# Block-level HTML elements, which start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Void elements have no content. Raw text elements hold content that is neither markup nor page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea iframe noembed noframes".split()
}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("div", "td", "li")),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# No valid code point has more digits than this, and Python refuses to parse very long integers.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


def unescape(text: str) -> str:
    """Decode character references."""
    return (
        html.unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def attributes(source: str) -> dict[str, str]:
    """Return a start tag's undecoded attributes by lowercase name, keeping the first duplicate."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {name.lower(): "".join(value) for name, *value in matches}


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("text", "", text), ("start", tag, attribute source) and ("end", tag, "") in order.

    Skips comments, declarations and raw text elements such as scripts, including their content.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        if match.start() > pos:
            yield "text", "", page[pos : match.start()]
        pos = match.end()
        closing = match[1]
        tag = (match[2] or "").lower()
        source = match[3]
        if closing:
            yield "end", tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if source.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
            )
        elif tag:
            yield "start", tag, source
    if pos < len(page):
        yield "text", "", page[pos:]


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning its page's text fragments from `start` to `end` (exclusive).

    `digest` hashes the tags and words of the whole subtree, ignoring attributes and spacing.
    """

    tag: str
    attributes: dict[str, str]
    parent: int
    start: int
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


class Tree:
    """A parsed page: `elements` in document order, root first, and text fragments in `pieces`.

    None in `pieces` marks a block boundary. An element's `parent` is an index into `elements`.
    """

    def __init__(self, page: str):
        self.elements = [Element("", {}, 0, 0)]
        self.pieces: list[str | None] = []
        self._path = [0]
        self._depths: dict[str, list[int]] = {}
        for token_type, tag, source in tokens(page):
            if token_type == "text":
                self._add_text(unescape(source))
            elif token_type == "start":
                self._start(tag, source)
            elif tag not in ("body", "html"):
                self._end(tag)
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        self.pieces.append(text)
        if normalised := " ".join(text.split()):
            self.elements[self._path[-1]].content.append(normalised)

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _start(self, tag: str, source: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._depth_of(*tags_to_close)) > self._depth_of(*scope_tags):
                self._close_from(depth)
        if tag in BLOCK_TAGS:
            if self._depths.get("p"):
                self._close_from(self._depths["p"][-1])
            self.pieces.append(None)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in _VOID_TAGS or (
            source.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        attrs = attributes(source) if source else {}
        element = Element(tag, attrs, self._path[-1], len(self.pieces))
        self._depths.setdefault(tag, []).append(len(self._path))
        self._path.append(len(self.elements))
        self.elements.append(element)

    def _end(self, tag: str) -> None:
        if depth := (
            self._depth_of(*HEADINGS) if tag in HEADINGS else self._depth_of(tag)
        ):
            self._close_from(depth)
        elif tag in BLOCK_TAGS:
            self.pieces.append(None)

    def _close_from(self, depth: int) -> None:
        while len(self._path) > depth:
            element = self.elements[self._path.pop()]
            element.end = len(self.pieces)
            digest = xxhash.xxh3_64_intdigest(
                "\0".join([element.tag, *element.content]).encode()
            )
            element.digest = digest - (1 << 63)
            element.content.clear()
            if self._path:
                self._depths[element.tag].pop()
                self.elements[element.parent].content.append(f"<{digest}")
            if element.tag in BLOCK_TAGS:
                self.pieces.append(None)
