"""Extract the title and paragraphs from an HTML page, tolerating malformed markup.

Paragraph boundaries depend on tag nesting, which regular expressions cannot track, so this step
runs in Python.
"""

import html
import re
from collections import Counter

# Unicode whitespace: Python's definition, minus four separator controls that only Python includes.
_WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
# Elements that have no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that are implicitly closed at the end of their paragraph.
_INLINE_TAGS = set(
    "a b cite code em font i mark q s small span strong sub sup u".split()
)

# Unterminated markup matches to the end of the page, so that no text is scanned twice.
_MARKUP = re.compile(
    r"""
    <!--.*?(?:-->|\Z)
    | <(?P<hidden>script|style)[\s/>].*?(?:</(?P=hidden)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>?
    | <[!?][^>]*+>?
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


def read_page(page: str) -> tuple[str | None, str]:
    """Return the first title and the joined paragraphs of the first ``<article>``.

    Falls back to all paragraphs on the page if there is no ``<article>``.
    """
    extractor, start = _TextExtractor(), 0
    for match in _MARKUP.finditer(page):
        extractor.add_text(page[start : match.start()])
        if tag := match["name"]:
            (extractor.close if match["closing"] else extractor.open)(tag.lower())
        start = match.end()
    extractor.add_text(page[start:])
    paragraphs = (
        extractor.paragraphs if extractor.article is None else extractor.article
    )
    return extractor.title and _strip_whitespace(extractor.title), " ".join(
        map("".join, paragraphs)
    )


class _TextExtractor:
    """Tracks the stack of open tags and collects title, article and paragraph text."""

    def __init__(self):
        self.title: str | None = None
        self.paragraphs: list[list[str]] = []
        self.article: list[list[str]] | None = None
        self._tags: list[str] = []
        self._tag_counts = Counter()
        # Maps the current title, article or paragraph to the stack depth below which it closes.
        self._inside: dict[str, int] = {}

    def add_text(self, text: str) -> None:
        if "title" in self._inside:
            self.title += text
        if text and "p" in self._inside:
            self.paragraphs[-1].append(_strip_whitespace(text))

    def open(self, tag: str) -> None:
        if tag == "p":
            self.close("p")
            self.paragraphs.append([])
            self._inside["p"] = len(self._tags)
            if "article" in self._inside:
                self.article.append(self.paragraphs[-1])
        elif tag not in _VOID_TAGS:
            self._tags.append(tag)
            self._tag_counts[tag] += 1
            if tag == "title" and self.title is None:
                self.title, self._inside[tag] = "", len(self._tags)
            if tag == "article" and self.article is None:
                self.article, self._inside[tag] = [], len(self._tags)

    def close(self, tag: str) -> None:
        if tag == "p":
            depth = self._inside.pop("p", len(self._tags))
            while len(self._tags) > depth and self._tags[-1] in _INLINE_TAGS:
                self._pop()
        elif self._tag_counts[tag]:
            while self._tags[-1] != tag:
                self._pop()
            self._pop()

    def _pop(self) -> None:
        self._tag_counts[self._tags.pop()] -= 1
        depth = len(self._tags)
        self._inside = {
            tag: level for tag, level in self._inside.items() if level <= depth
        }


def _strip_whitespace(text: str) -> str:
    if "&" in text:
        # html.unescape also replaces out-of-range code points, but raises on thousands of digits.
        text = html.unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
    return text.strip(_WHITE_SPACE)
