"""Text blocks of an HTML page, with where they stand in it."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown.
HIDDEN_TAGS = frozenset("head iframe noscript object script style svg template textarea title".split())
# Elements that may stand in a page's head. Any other one ends it, and so does text.
HEAD_TAGS = frozenset("base head html link meta noscript script style template title".split())
# Elements that end together with all that is still open inside them.
CLOSING_TAGS = BLOCK_TAGS | HIDDEN_TAGS
# Elements that end when another of their kind begins.
SELF_CLOSING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Block(NamedTuple):
    path: tuple[str, ...]  # names, classes and ids of the elements around the text
    text: str
    linked: float  # share of its characters inside links


def _names(tag: str, attributes: list[tuple[str, str | None]]) -> tuple[str, ...]:
    named = " ".join(value or "" for key, value in attributes if key in ("class", "id", "role"))
    return (tag, *("." + word for word in re.findall(r"[a-z]+", named.lower())))


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, tuple[str, ...]]] = []
        self._text: list[str] = []
        self._linked = 0

    def flush(self) -> None:
        raw = "".join(self._text)
        if text := " ".join(raw.split()):
            path = tuple(name for _, names in self._open for name in names)
            self.blocks.append(Block(path, text, self._linked / len(raw)))
        self._text, self._linked = [], 0

    def _close(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is closer."""
        for i in range(len(self._open) - 1, -1, -1):
            tag = self._open[i][0]
            if tag in tags:
                del self._open[i:]
                return
            if tag in within:
                return

    def _end_head(self) -> None:
        """Close the head if nothing else is open inside it."""
        if self._open and self._open[-1][0] == "head":
            self._open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag in BLOCK_TAGS:
            self.flush()
            self._close(("p",), CLOSING_TAGS)
            if tag == "body":
                self._close(("head",), frozenset())
            if tag in SELF_CLOSING:
                self._close(SELF_CLOSING[tag], HIDDEN_TAGS | {"ul", "ol", "dl", "table", "select"})
        if tag == "br":
            self._text.append(" ")
        if tag not in VOID_TAGS:
            self._open.append((tag, _names(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in BLOCK_TAGS:
            self._open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
        self._close((tag,), frozenset() if tag in CLOSING_TAGS else BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not any(tag in HIDDEN_TAGS for tag, _ in self._open):
            self._text.append(data)
            if any(tag == "a" for tag, _ in self._open):
                self._linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order: character references decoded, runs of white space
    made one space. Scripts, styles, comments and the page's head are no blocks."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks
