"""Parse HTML into leaf blocks (runs of text between block-level tags). Accepts any string."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# Maps each page part to the tag names and class, id or role keywords that indicate it.
PART_NAMES = {
    "comments": "comment comments reply replies respond responses discussion feedback reviews"
    " disqus",
    "advert": "ad ads adv advert adverts advertisement advertising promo sponsor sponsored"
    " adsbygoogle",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer",
    "form": "form search login signup subscribe newsletter",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags",
    "aside": "aside sidebar side rail widget complementary related popular share sharing social",
    "footer": "footer foot contentinfo copyright legal bottom",
    "header": "header masthead banner topbar byline",
    "article": "article post entry story",
    "content": "main content body text",
}

MAIN_PARTS = frozenset({"article", "content"})

# Keywords in PART_NAMES that can also be a content topic or a generic layout term.
AMBIGUOUS_WORDS = frozenset(
    """advertising alert banner bottom consent cookies copyright dialog discussion feedback foot
    form legal menu navigation notice popular rail related responses reviews search share sharing
    side social sponsor widget""".split()
)

# Position and presentation words. These are ignored, so a name like "ad-slot" is unambiguous.
LAYOUT_WORDS = frozenset(
    """area bar block box buttons col column container global holder icons inline inner item items
    left links list outer page panel posts primary right row secondary section site slot thread top
    unit user wrap wrapper""".split()
)

# Page parts that form their own leaf block even when the element is inline.
_INLINE_PARTS = frozenset({"advert", "notice", "form", "menu", "aside"})
_PART_BY_NAME = {
    name: part for part, names in PART_NAMES.items() for name in names.split()
}
_PRECEDENCE = {part: rank for rank, part in enumerate(PART_NAMES)}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))

# Maps each tag to the start tags that implicitly close it when its end tag is omitted.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    **dict.fromkeys(_HEADINGS, _HEADINGS | {"p"}),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like "has-sidebar" describe an element's contents or topic, not its page part.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|is|tag|category)[-_][\w-]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


class Hint(NamedTuple):
    """A weak signal, such as the name "social-impact", that an element is a given page ``part``.

    ``source`` is the originating attribute, or "main part" if the element is also a main part.
    """

    part: str
    source: str
    is_everyday: bool
    words: frozenset[str]

    @property
    def is_likely_meant(self) -> bool:
        """Whether the keyword is unambiguous and the element is not also marked as a main part."""
        return not self.is_everyday and self.source != "main part"


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, its inherited state, and the index range of the blocks it contains.

    Among this element and its ancestors, ``clutter`` is the nearest that is unambiguously marked
    as boilerplate, and ``hinted`` is the nearest with a ``hint``.
    """

    tag: str
    holder: "Element | None" = None
    depth: int = 0
    first: int = 0
    end: int = 0
    ancestor_tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    nearest_part: str = "none"
    is_link: bool = False
    is_unseen: bool = False
    is_block: bool = True
    clutter: "Element | None" = None
    hint: Hint | None = None
    hinted: "Element | None" = None

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.is_block else self.holder


class Block(NamedTuple):
    """A leaf block's text, link density and containing element."""

    text: str
    link_share: float
    element: Element


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP.search(page, position):
        parser.add_text(page[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parser.add_text(" ")
        elif is_end_tag:
            parser.close(tag)
        elif tag in _RAW_TEXT_ENDS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(page, position).start()
        elif tag not in ("html", "head", "body"):
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    parser.close_down_to(0)
    return parser.blocks


class _BlockParser:
    """Stack-based block parser. Each element is pushed and popped once, regardless of nesting."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if text and not current.is_unseen:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF.sub("�", text))
            self._pieces.append(text)
            if current.is_link:
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                (current_block := self._stack[-1].block).tag, ()
            ):
                self.close_down_to(current_block.depth)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in _NON_TEXT_TAGS):
            return
        parent = self._stack[-1]
        part, hint, is_hidden = _classify_element(tag, attributes)
        is_leaf = part in _INLINE_PARTS and not (
            self._depths["pre"] or self._depths["code"]
        )
        if is_leaf:
            self._end_block()
        element = Element(
            tag=tag,
            holder=parent.block,
            depth=len(self._stack),
            first=len(self.blocks),
            ancestor_tags=parent.ancestor_tags | ({tag} & BLOCK_TAGS),
            parts=parent.parts | {part} if part else parent.parts,
            nearest_part=part or parent.nearest_part,
            is_link=parent.is_link or (tag == "a" and "href" in attributes.lower()),
            is_unseen=parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS,
            is_block=is_leaf or tag in BLOCK_TAGS,
            hint=hint,
        )
        element.clutter = element if part and part not in MAIN_PARTS else parent.clutter
        element.hinted = element if hint else parent.hinted
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag == "body" or not self._depths[tag]:
            return
        element = self._stack[self._depths[tag][-1]]
        current_block = self._stack[-1].block
        # A misnested inline end tag, such as </b> or </i>, must not close blocks opened inside it.
        can_contain_blocks = (
            element.is_block or "-" in tag or element.is_link or element.is_unseen
        )
        if can_contain_blocks or element.depth > current_block.depth:
            self.close_down_to(element.depth)

    def close_down_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].is_block:
                self._end_block()
            element = self._stack.pop()
            element.end = len(self.blocks)
            self._depths[element.tag].pop()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(1.0, self._link_chars / len(text))
            self.blocks.append(Block(text, link_density, self._stack[-1].block))
        self._pieces, self._link_chars = [], 0


def _classify_element(
    tag: str, attributes: str
) -> tuple[str | None, Hint | None, bool]:
    """Return an element's page part, its ambiguous part hint, and whether it is hidden."""
    if not attributes:
        return _PART_BY_NAME.get(tag), None, False
    attr_values = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
    }
    candidates = [
        c
        for source in ("class", "id", "role")
        for c in _attribute_hints(tag, source, attr_values)
    ]
    parts = [
        _PART_BY_NAME.get(tag),
        *(hint.part for hint, is_definite in candidates if is_definite),
    ]
    part = min(filter(None, parts), key=_PRECEDENCE.get, default=None)
    hints = (hint for hint, is_definite in candidates if not is_definite)
    hint = min(hints, key=lambda h: _PRECEDENCE[h.part], default=None)
    if hint and part:
        hint = hint._replace(source="main part") if part in MAIN_PARTS else None
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    return part, hint, is_hidden


def _attribute_hints(
    tag: str, source: str, attr_values: dict[str, str]
) -> Iterator[tuple[Hint, bool]]:
    """Yield ``(hint, is_definite)`` for each name in an attribute that contains a part keyword."""
    for name in _MODIFIER.sub("", attr_values.get(source, "")).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)} - LAYOUT_WORDS
        if keywords := words & _PART_BY_NAME.keys():
            part = min(map(_PART_BY_NAME.get, keywords), key=_PRECEDENCE.get)
            is_ambiguous = all(
                word in AMBIGUOUS_WORDS
                for word in keywords
                if _PART_BY_NAME[word] == part
            )
            is_title = source == "id" and (is_ambiguous or tag in _HEADINGS)
            may_be_topic = is_title or (
                part != "comments" and _PART_BY_NAME.get(tag) in MAIN_PARTS
            )
            is_definite = part in MAIN_PARTS or (keywords == words and not may_be_topic)
            yield Hint(part, source, is_ambiguous, frozenset(words)), is_definite
