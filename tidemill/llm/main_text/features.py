"""Per-block features for the conditional random field: ancestors, text and page position."""

import re
from collections import Counter
from itertools import accumulate

from tidemill.llm.main_text.blocks import MAIN_PARTS, Block, Element

_BOILERPLATE_PHRASE = re.compile(
    r"cookie|©|copyright|rights reserved|privacy|terms of|subscribe|newsletter|sign (?:in|up)"
    r"|log in|advertis|sponsored|share (?:this|on)|read more|comments?\b|reply|says:|wrote:"
    r"|related|\bago\b"
)
_COMMENT_HEADER = re.compile(
    r"(?i)(?:\d+ )?(?:comments|replies|responses)\b[^.!?]*|(?:\S+ ){0,8}(?:says:|wrote:|ago)"
)
_SENTENCE_TERMINATORS = ".!?。"
_CONTAINERS = frozenset("article div main section td".split())
_TEXT_WRAPPERS = frozenset("ul ol dl table tbody thead tr blockquote figure".split())


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the feature names for each block of a page."""
    if not blocks:
        return []
    h1_indices = [i for i, block in enumerate(blocks) if block.element.tag == "h1"]
    wrapper = _find_article_wrapper(blocks)
    hint_counts = Counter(
        e.hint for e in {block.element.hinted for block in blocks} if e
    )
    main_parts = (
        frozenset().union(*(block.element.parts for block in blocks)) & MAIN_PARTS
    )

    comment_flags = _flag_comment_blocks(blocks)
    link_cumsum = list(
        accumulate((block.link_share > 0.7 for block in blocks), initial=0)
    )
    root = _find_content_root(blocks, wrapper, comment_flags)
    root_parent = root.holder or root
    heading_index = max((i for i in h1_indices if i < root.end), default=None)
    story = root
    while heading_index is not None and story.first > heading_index:
        story = story.holder

    page_features = []
    for i, (text, link_density, element) in enumerate(blocks):
        parent = element.holder or element
        if root in (element, parent):
            position = "core"
        elif root.first <= i < root.end:
            position = "within"
        else:
            side = "before" if i < root.first else "after"
            position = (
                f"just {side}" if root_parent.first <= i < root_parent.end else side
            )
        word_bin = min((text.count(" ") + 1).bit_length(), 7)
        link_bin = (link_density > 0) + (link_density > 0.3) + (link_density > 0.7)
        is_wrapped = wrapper is not None and element.clutter is wrapper
        boilerplate = frozenset() if is_wrapped else element.parts - MAIN_PARTS
        in_story = story.first <= i < story.end
        first = blocks[parent.first]
        first_features = (
            first.element.tag,
            first.link_share > 0.7,
            first.text[-1] in _SENTENCE_TERMINATORS,
        )
        features = [
            f"tag {element.tag}",
            f"tag {element.tag}, {position}",
            f"parent {parent.tag}",
            f"parent {parent.tag}, {position}",
            f"place {position}",
            f"nearest {'wrapper' if is_wrapped else element.nearest_part}",
            f"clutter {bool(boilerplate)}, nearest main {element.nearest_part in MAIN_PARTS}",
            f"words {word_bin}",
            f"links {link_bin}",
            f"links {link_bin}, long {word_bin > 4}",
            f"sentence {text[-1] in _SENTENCE_TERMINATORS}",
            f"heading {'none' if heading_index is None else i >= heading_index}",
            f"story {in_story}, whole page {story.end == len(blocks)}",
            f"story {in_story}, {position}, deeper {max(-1, min(parent.depth - root.depth, 2))}",
            f"by readers {comment_flags[i]}, nearest main {element.nearest_part in MAIN_PARTS}",
            f"beside links {link_cumsum[parent.end] > link_cumsum[parent.first]}, {position}",
            f"parent opens with {first_features}, {position}",
            *[f"in {tag}" for tag in element.ancestor_tags],
            *[f"part {part}" for part in boilerplate | (element.parts & MAIN_PARTS)],
            *[f"outside {part}" for part in main_parts - element.parts],
        ]
        if _BOILERPLATE_PHRASE.search(text.lower()):
            features += [
                f"stock phrase, words {word_bin}",
                f"stock phrase, {element.tag}, {word_bin > 6}",
            ]
        if is_wrapped:
            features += _wrapper_features(wrapper, blocks, element, bool(h1_indices))
        if element.hinted:
            features += _hint_features(
                element.hinted, blocks, root, hint_counts, in_story
            )
        page_features.append(features)
    return page_features


def _find_article_wrapper(blocks: list[Block]) -> Element | None:
    """Find an element marked as boilerplate that may wrap the article, as some sites' forms do.

    It must contain an ``h1`` or span the whole page, and have more non-link text of its own than
    the page has outside boilerplate elements.
    """
    text_lengths: Counter[Element | None] = Counter()
    for text, link_density, element in blocks:
        text_lengths[element.clutter] += (
            len(text) * (1 - link_density) * (element.tag != "h1")
        )
    with_h1 = {block.element.clutter for block in blocks if block.element.tag == "h1"}
    candidates = (
        e
        for e in text_lengths
        if e and (e in with_h1 or e.end - e.first == len(blocks))
    )
    return max([None, *candidates], key=text_lengths.__getitem__)


def _wrapper_features(
    wrapper: Element, blocks: list[Block], element: Element, has_heading: bool
) -> list[str]:
    size = wrapper.end - wrapper.first
    return [
        f"wrapper {wrapper.nearest_part}",
        f"wrapper, of the page's head or foot {wrapper.nearest_part in ('header', 'footer')}",
        f"wrapper {wrapper.tag}, main inside {bool(element.parts & MAIN_PARTS)}",
        f"wrapper of {min(size.bit_length(), 6)}, {size == len(blocks)}, heading {has_heading}",
    ]


def _hint_features(
    hinted: Element,
    blocks: list[Block],
    root: Element,
    hint_counts: Counter,
    in_story: bool,
) -> list[str]:
    """Return features that disambiguate a name hint by its words, element and position."""
    part, source, is_common_word, words = hinted.hint
    if hinted.first <= root.first and root.end <= hinted.end:
        return [f"hint {part} on the core", f"hint from {source} on the core"]
    text, _, first_element = blocks[hinted.first]
    title_match = "as named" if words <= set(text.lower().split()) else "otherwise"
    title_match = (
        title_match if first_element.tag in ("h1", "h2", "h3", "h4") else "not"
    )
    prefix = f"hint, everyday {is_common_word}, on a main part {source == 'main part'}"
    details = [
        part,
        source,
        f"titled {title_match}",
        f"name recurs {hint_counts[hinted.hint] > 1}",
    ]
    details += [f"in article {'article' in hinted.parts}", f"in story {in_story}"]
    return [prefix, *(f"{prefix}, {detail}" for detail in details)]


def _flag_comment_blocks(blocks: list[Block]) -> list[bool]:
    """Flag blocks in elements that start with a header such as "Comments" or "Ann says:"."""
    flags, comment_end = [], 0
    for i, (text, _, element) in enumerate(blocks):
        if element.tag != "h1" and _COMMENT_HEADER.fullmatch(text):
            container = (
                element.holder
                if element.holder and element.holder.first == i
                else element
            )
            comment_end = max(comment_end, container.end if container.first == i else 0)
        flags.append(i < comment_end)
    return flags


def _find_content_root(
    blocks: list[Block], wrapper: Element | None, comment_flags: list[bool]
) -> Element:
    """Find the element whose near descendants have the most non-link text, boosting ``h1`` text."""
    scores: Counter[Element] = Counter()
    for (text, link_density, element), is_comment in zip(
        blocks, comment_flags, strict=True
    ):
        score = (len(text) + 1000 * (element.tag == "h1")) * (1 - link_density)
        if element.nearest_part in MAIN_PARTS:
            score *= 4
        if is_comment or element.clutter not in (None, wrapper):
            score /= 100
        elif element.hinted and element.hinted.hint.is_likely_meant:
            score /= 10
        # Text directly inside a container may be the whole article or just one paragraph.
        if element.tag in _CONTAINERS:
            scores[element] += score
            score *= 0.7
        ancestor = element.holder or element
        while _is_text_group(ancestor) and ancestor.depth > element.depth - 4:
            ancestor = ancestor.holder
        scores[ancestor] += score
        if ancestor.depth > 1 and ancestor.holder.tag != "body":
            scores[ancestor.holder] += score / 2
    return max(scores, key=scores.get)


def _is_text_group(element: Element) -> bool:
    """Return whether an element is likely a list, table or section within a longer text."""
    hint = element.hint
    is_section = hint is not None and hint.is_everyday and hint.source != "main part"
    return is_section or element.tag in _TEXT_WRAPPERS
