"""Synthetic training pages for use until hand-labelled pages from the target crawl are available.

The pages cover common site layouts: semantic tags, divs with descriptive class names, and divs with
opaque names. Some names are deliberately misleading, such as an article section called
"social-impact". Prose in both the article and the boilerplate consists of random syllables, so the
model learns structure rather than language.
"""

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemill.llm.main_text.blocks import AMBIGUOUS_WORDS, MAIN_PARTS, PART_NAMES

_SEMANTIC_TAGS = {
    "menu": "nav",
    "aside": "aside",
    "footer": "footer",
    "header": "header",
    "article": "article",
    "content": "main",
}
_BOILERPLATE_WORDS = " ".join(
    PART_NAMES[part] for part in PART_NAMES if part not in MAIN_PARTS
).split()
_WRAPPERS = [
    ("form", ""),
    ("div", "content-sidebar"),
    ("div", "widget"),
    ("div", "sponsored"),
    ("div", "modal"),
    ("article", "comments"),
]
_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
_NOTICES = [
    "We use cookies.",
    "Read our privacy policy.",
    "Subscribe to our newsletter!",
]
_LEGAL_LINES = ["© 2024", "Copyright 2023.", "All rights reserved.", "Terms of use"]


def starter_pages(spark: SparkSession, count: int = 2000, seed: int = 0) -> DataFrame:
    """Generate rows of ``html`` and ``main_text``, deterministically for a given seed."""
    rng = random.Random(seed)
    pages = [_SyntheticPage(rng) for _ in range(count)]
    html = [page.render() for page in pages]
    main_text = ["\n".join(page.main_blocks) for page in pages]
    return spark.createDataFrame(pa.table({"html": html, "main_text": main_text}))


class _SyntheticPage:
    """A randomly generated page that records its main-text blocks during rendering."""

    def __init__(self, rng: random.Random):
        self.main_blocks: list[str] = []
        self._chance = rng
        self._style = rng.choice(["semantic", "named", "opaque"])

    def render(self) -> str:
        top = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        side = self._some(0.15, self._sidebar, self._advert, self._menu)
        bottom = self._some(
            0.35, self._comments, self._sidebar, self._advert, self._form
        )
        article = self._article() if self._happens(0.95) else ""
        if "<h1>" in article and "<header" not in article and self._happens(0.07):
            tag, name = self._chance.choice(_WRAPPERS)
            article = f'<{tag} class="{name}">{article}</{tag}>'
        content = side + article + bottom
        if self._happens(0.4):
            content = self._part("content", content)
        elif self._happens(0.15):
            content = f"<table><tr><td>{side}</td><td>{article}</td><td>{bottom}</td></tr></table>"
        page = (
            top
            + content
            + self._some(0.85, self._footer)
            + self._some(0.15, self._notice)
        )
        if self._happens(0.02):
            page, self.main_blocks = (
                self._chance.choice([self._footer, self._sidebar])(),
                [],
            )
        elif self._happens(0.1):
            tag, name = self._chance.choice(
                [("div", "page"), ("div", "sidebar-left"), ("form", "")]
            )
            page = f'<{tag} class="{name}">{page}</{tag}>'
        return f"<html><body>{page}</body></html>"

    def _article(self) -> str:
        heading = self._main("h1", self._words(1, 12)) if self._happens(0.9) else ""
        if self._happens(0.15):
            heading = self._part("header", f"{heading}<div>By {self._link()}</div>")
        body = self._bare_text() if self._happens(0.1) else self._paragraphs()
        boilerplate = self._some(
            0.1, self._comments, self._sidebar, self._menu, self._footer
        )
        if self._happens(0.25):
            body = self._part(
                self._chance.choice(["content", "article"]), body, may_be_tag=False
            )
        part = self._chance.choice(["article", "article", "content"])
        if self._happens(0.08):
            return heading + self._part(part, body + boilerplate)
        if self._happens(0.05):
            return heading + body + boilerplate
        return self._part(part, heading + body + boilerplate)

    def _paragraphs(self) -> str:
        tag = "div" if self._happens(0.15) else "p"
        count = self._chance.choice([1, 1, 2, 3, 5, 8, 14])
        fragments = [self._interrupted(tag) + self._insert() for _ in range(count)]
        if self._happens(0.15):
            start = self._chance.randrange(min(count, 3))
            fragments[start:] = (
                self._chapter(fragments[i : i + 2]) for i in range(start, count, 2)
            )
        elif self._style != "opaque" and self._happens(0.06):
            name = f"{self._words(1, 1)}-{self._chance.choice(sorted(AMBIGUOUS_WORDS))}"
            fragments = [
                f'<div class="{name}">{fragment}</div>' for fragment in fragments
            ]
        elif self._happens(0.15):
            wrapper, step = self._chance.choice(
                [("section", 3), ("div", 2), ("div", 1)]
            )
            groups = ("".join(fragments[i : i + step]) for i in range(0, count, step))
            fragments = [
                self._block(self._some(0.5, self._subheading) + g, wrapper)
                for g in groups
            ]
        return "".join(fragments)

    def _chapter(self, fragments: list[str]) -> str:
        """Render an article section whose id or class may resemble that of another page part."""
        tag, attribute = map(self._chance.choice, (["section", "div"], ["id", "class"]))
        name = (
            self._chance.choice(sorted(AMBIGUOUS_WORDS)) if self._happens(0.8) else "x2"
        )
        if attribute == "class" or self._happens(0.7):
            name += f"-{self._words(1, 1)}"
        title = (
            name.replace("-", " ").title() if self._happens(0.5) else self._words(1, 7)
        )
        content = self._some(0.75, lambda: self._main("h2", title)) + "".join(fragments)
        return f'<{tag} {attribute}="{name}">{content}</{tag}>'

    def _misleading(self) -> str:
        return f"{self._chance.choice(_BOILERPLATE_WORDS)}-{self._words(1, 1)}"

    def _interrupted(self, tag: str) -> str:
        """Render a paragraph, occasionally split by an inline advert or aside."""
        if self._style == "opaque" or not self._happens(0.03):
            return self._main(tag, self._paragraph())
        self.main_blocks += (halves := [self._prose(3), self._prose(3)])
        name = self._chance.choice(
            PART_NAMES[self._chance.choice(["advert", "aside"])].split()
        )
        return self._block(
            f' <span class="{name}">{self._words(1, 9)}</span> '.join(halves), tag
        )

    def _bare_text(self) -> str:
        lines = [self._prose(5) for _ in range(self._chance.randint(1, 8))]
        self.main_blocks.append(" ".join(lines))
        return "<br><br>".join(lines)

    def _paragraph(self) -> str:
        if self._happens(0.06):
            phrase = self._chance.choice(_LEGAL_LINES + _NOTICES)
            return phrase + self._some(0.5, lambda: f" {self._prose(1)}")
        return self._words(1, 30) if self._happens(0.15) else self._prose(6)

    def _insert(self) -> str:
        """Render optional article content or boilerplate to follow a paragraph."""

        def items(tag: str) -> str:
            return self._several(2, 4, lambda: self._main(tag, self._words(1, 9)))

        return self._some(0.12, self._subheading) + self._some(
            0.025,
            lambda: f"<ul>{items('li')}</ul>",
            lambda: f"<ol>{items('li')}</ol>",
            lambda: f"<dl>{items('dt')}{items('dd')}</dl>",
            lambda: f"<table><tr>{items('th')}</tr><tbody><tr>{items('td')}</tr></tbody></table>",
            lambda: f"<blockquote>{self._main('p', self._prose(2))}</blockquote>",
            lambda: f"<figure>{self._main('figcaption', self._words(3, 12))}</figure>",
            lambda: self._main(
                self._chance.choice(["pre", "blockquote"]), self._prose(2)
            ),
            self._advert,
            self._advert,
            self._sidebar,
            self._form,
            self._notice,
        )

    def _subheading(self) -> str:
        return self._main(f"h{self._chance.randint(2, 4)}", self._words(1, 7))

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 3 and self._happens(0.25):
            n_linked = self._chance.randint(1, min(len(words) // 2, 6))
            text = f'<a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}'
        return f"<{tag}>{text}</{tag}>"

    def _header(self) -> str:
        site_name = self._block(
            self._link() if self._happens(0.6) else self._words(1, 3),
            "h1",
            "div",
            "div",
        )
        return self._part(
            "header", site_name + self._some(0.4, self._menu, self._text, self._form)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sidebar(self) -> str:
        title = self._block(
            self._chance.choice(["Related", self._words(1, 3)]), "h2", "h3", "h4", "div"
        )
        content = self._some(0.6, lambda: self._links(9), self._text) or self._several(
            1, 3, self._teaser
        )
        return self._part("aside", (title if self._happens(0.6) else "") + content)

    def _teaser(self) -> str:
        tag = "article" if self._style == "semantic" else "div"
        return self._block(f"<h3>{self._link(7)}</h3><p>{self._prose(1)}</p>", tag)

    def _advert(self) -> str:
        texts = [
            self._link(12),
            f"Advertisement {self._link(6)}",
            f"Sponsored: {self._prose(1)}",
        ]
        if self._style != "opaque":
            texts += [self._prose(3), self._prose(1), self._text()]
        return self._part("advert", self._chance.choice(texts))

    def _notice(self) -> str:
        text = f"{self._chance.choice(_NOTICES)} {self._prose(1)} {self._some(0.5, self._link)}"
        return self._part("notice", f"<p>{text}</p>" if self._happens(0.5) else text)

    def _form(self) -> str:
        controls = f"<label>{self._words(1, 4)}</label><input><button>Go</button>"
        return f"<form>{self._some(0.5, self._text)}{controls}</form>"

    def _comments(self) -> str:
        byline = self._chance.choice(
            ["{} says:", "{} 3 days ago", "{}", '<a href="/">{}</a>', ""]
        )
        tag = self._chance.choice(
            ["div", "div", "li", "article" if self._style == "semantic" else "div"]
        )

        def render_comment() -> str:
            author = self._block(byline.format(self._words(1, 2)), "div", "p", "h4")
            return f"<{tag}>{author}{self._several(1, 2, self._text)}</{tag}>"

        title = self._block(
            self._chance.choice(["Comments", self._words(1, 2), ""]), "h2", "h3"
        )
        thread = self._several(
            1, 5, render_comment if self._happens(0.8) else self._text
        )
        return self._part("comments", title + thread + self._some(0.3, self._form))

    def _footer(self) -> str:
        legal = f"{self._chance.choice(_LEGAL_LINES)} {self._prose(2)}"
        legal = self._block(legal, "p", "div", "span", "span")
        return self._part(
            "footer", self._some(0.4, lambda: self._links(2), self._text) + legal
        )

    def _part(self, part: str, content: str, may_be_tag: bool = True) -> str:
        """Wrap a page part in an element that matches the page's markup style."""
        has_tag = self._style == "semantic" and may_be_tag and part in _SEMANTIC_TAGS
        is_named = self._style != "opaque" and self._happens(0.93)
        name = self._chance.choice(PART_NAMES[part].split()) if is_named else "x1"
        tag = self._chance.choice(["div", "div", "div", "section"])
        if has_tag and self._happens(0.9):
            tag, name = _SEMANTIC_TAGS[part], ""
        if is_named and self._happens(0.2):
            name += (
                f" {self._misleading()}"
                if part in MAIN_PARTS
                else f"-{self._words(1, 1)}"
            )
        attribute = "id" if " " not in name and self._happens(0.25) else "class"
        return f'<{tag} {attribute}="{name}">{content}</{tag}>'

    def _links(self, max_words: int) -> str:
        if self._happens(0.3):
            return self._several(2, 7, lambda: f"{self._link(max_words)} | ")
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _text(self) -> str:
        return self._block(self._prose(4), "p", "p", "div")

    def _block(self, content: str, *tags: str) -> str:
        tag = self._chance.choice(tags)
        return f"<{tag}>{content}</{tag}>"

    def _prose(self, max_sentences: int) -> str:
        return self._several(
            1, max_sentences, lambda: f"{self._words(1, 18)}. "
        ).rstrip()

    def _words(self, min_count: int, max_count: int) -> str:
        count = self._chance.randint(min_count, max_count)
        return " ".join(
            "".join(self._chance.choices(_SYLLABLES, k=3)) for _ in range(count)
        )

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _some(self, probability: float, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._happens(probability))

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
