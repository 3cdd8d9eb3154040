"""Synthetic web pages for tests, embedding a known article in a variety of layouts."""

import random

from tests.llm.corpora import generate_prose

# How page sections are marked up: semantic tags, descriptive or opaque class names, or not at all.
MARKUP_STYLES = ("tags", "names", "codes", "none")

# How the article's text blocks are structured in the HTML.
SHAPES = ("plain", "wrapped", "sections", "parts", "divs", "breaks")

_TAGS = {"header": "header", "menu": "nav", "sidebar": "aside", "footer": "footer"}
_TAGS |= {"story": "article", "column": "main"}


class SyntheticSite:
    """A web page generated from a seed. `blocks` holds the article's text blocks."""

    def __init__(self, seed: int, markup_style: str, shape: str):
        self._chance = random.Random(seed)
        self._marking = markup_style
        self.blocks = []
        comments = "".join(
            self._part("comment", f"<b>reader {n}</b><p>{self._text(10, 70)}</p>")
            for n in range(self._chance.choice([0, 2, 5, 12]))
        )
        main_column = self._part("story", self._article(shape)) + self._part(
            "comments", comments
        )
        sidebar = f"<h3>About</h3><p>{self._text(10, 40)}</p>{self._links()}"
        self.html = (
            self._part(
                "header", "<a href=/>The site</a>" + self._part("menu", self._links())
            )
            + self._part("notice", f"<p>{self._text(10, 30)}</p><button>Agree</button>")
            + self._part(
                "row",
                self._part("column", main_column) + self._part("sidebar", sidebar),
            )
            + self._part("footer", f"<p>{self._text(8, 30)}</p>{self._links()}")
        )

    def _text(self, min_words: int, max_words: int) -> str:
        return generate_prose(
            self._chance.getrandbits(32), self._chance.randint(min_words, max_words)
        )

    def _links(self) -> str:
        return f"<ul>{''.join(f'<li><a href=x>{self._text(1, 6)}</a>' for _ in range(6))}</ul>"

    def _part(self, name: str, inner_html: str) -> str:
        if self._marking == "tags" and name in _TAGS:
            return f"<{_TAGS[name]}>{inner_html}</{_TAGS[name]}>"
        css_class = {"codes": f"k{sum(name.encode())}", "none": ""}.get(
            self._marking, name
        )
        return f"<div class='{css_class}'>{inner_html}</div>"

    def _block(self, tag: str, min_words: int = 25, max_words: int = 90) -> str:
        self.blocks.append(self._text(min_words, max_words))
        return (
            f"<{tag}>{self.blocks[-1]}</{tag}>" if tag else f"{self.blocks[-1]}<br><br>"
        )

    def _run(self, tag: str = "p") -> str:
        """Generate two to four paragraphs followed by two short blocks."""
        paragraphs = "".join(
            self._block(tag) for _ in range(self._chance.randint(2, 4))
        )
        template, item_tag = self._chance.choice(
            [
                ("{}", tag),
                ("<ul>{}</ul>", "li"),
                ("<table><tr>{}</table>", "td"),
                ("{}", "pre"),
            ]
        )
        return paragraphs + template.format(
            self._block(item_tag, 1, 6) + self._block(item_tag, 1, 6)
        )

    def _article(self, shape: str) -> str:
        headline = self._block("h1", 3, 9)
        if shape == "wrapped":
            return (
                headline
                + self._block("p")
                + self._part("body", self._run() + self._run())
            )
        if shape == "sections":
            sections = (self._block("h2", 2, 5) + self._run() for _ in range(3))
            return headline + "".join(
                f"<section>{section}</section>" for section in sections
            )
        if shape == "parts":
            lead = self._part("lead", self._run())
            advert = self._part("ad", self._text(3, 9))
            return (
                headline
                + lead
                + advert
                + self._part("rest", self._run())
                + self._links()
            )
        tag = {"plain": "p", "divs": "div", "breaks": ""}[shape]
        return headline + self._run(tag) + self._block("h2", 2, 5) + self._run(tag)
