"""Main-text extraction using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's blocks share a few root-to-leaf tag paths, and are long and well punctuated. For each
path on a page, text length and punctuation count are averaged over its blocks, and these features
are fused into one score. Scores are smoothed over the path tree, so that a headline or short list
inherits part of the score of neighbouring paragraphs. Blocks on paths that score above a threshold
are extracted as content.

Ratios alone cannot distinguish a long comment from a short article, so a path also scores zero
under an element marked as boilerplate, and is boosted near the headline and the best path. The
*story* is an element that starts with a headline and contains the best path. All of it is treated
as near.
"""

import math
import re
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from footfall.llm.columns import with_struct_fields
from footfall.llm.html_blocks import HEADINGS, TEXT_TAGS, Block, Element, parse_blocks
from footfall.llm.html_layout import HEADLINE_TAGS, PageLayout
from footfall.llm.texts import TextBatches, map_text_batches

# A path is content if its smoothed score reaches this fraction of the best score.
THRESHOLD = 0.3

# Fraction of a score that propagates through a layout element, and through part of an article.
LAYOUT_DECAY = 0.2
ARTICLE_DECAY = 0.7

# Decay factor per layout element for proximity to the headline or the best path.
PROXIMITY_DECAY = 0.6

# Maximum number of blocks, such as a summary, between a heading and the content it introduces.
MAX_LEAD_BLOCKS = 1

# Score multipliers for paths next to the headline, and for paths inside `main` or `article`.
HEADLINE_BOOST = 8.0
MAIN_BOOST = 3.0

# A path with more than this fraction of its text in links is treated as a link list.
MAX_LINK_DENSITY = 0.6

_TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())

_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?…、。，；：！？،؟।]")


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the main `text` of each page's `html`, and its length in code points as `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Markup may be malformed or arbitrarily nested, and plain text is one block.
    The text is empty if the html is null, empty or all boilerplate. Ties between paths go to the
    first. Pages are processed independently, so duplicate rows get the same result.
    """
    extract_fn = partial(_extract_batches, threshold=threshold)
    return with_struct_fields(
        pages, map_text_batches("html", extract_fn, "text string, n_chars bigint")
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of a page's content blocks, separated by blank lines."""
    elements, blocks = parse_blocks(html)
    path_by_element = _build_tag_paths(elements, PageLayout(elements, blocks))
    block_paths = [path_by_element[block.element] for block in blocks]
    for path, block in zip(block_paths, blocks):
        if not path.is_furniture:
            path.add(block)
    content_paths = _select_content_paths(
        list(dict.fromkeys(path_by_element.values())), threshold
    )
    return "\n\n".join(
        blocks[index].text
        for index in _select_content_indices(block_paths, content_paths)
    )


def _extract_batches(batches: TextBatches, threshold: float) -> Iterator[dict]:
    for pages in batches:
        texts = [extract_page_text(html, threshold) for html in pages.to_pylist()]
        yield {"text": texts, "n_chars": list(map(len, texts))}


@dataclass(eq=False, slots=True)
class TagPath:
    """A root-to-leaf sequence of tags and their names, with aggregate statistics for its blocks.

    `story` is the innermost path at or above this one that starts with a headline.
    """

    tag: str
    parent: "TagPath | None" = field(repr=False)
    in_article: bool = False
    in_main: bool = False
    is_furniture: bool = False
    is_post: bool = False
    story: "TagPath | None" = field(default=None, repr=False)
    n_blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    holders: set[Element] = field(default_factory=set, repr=False)

    def add(self, block: Block) -> None:
        self.n_blocks += 1
        self.chars += len(block.text)
        self.link_chars += block.link_chars
        self.marks += len(_PUNCTUATION_PATTERN.findall(block.text))
        self.holders.add(block.element.parent)

    def is_prose(self) -> bool:
        is_link_list = (
            self.tag not in HEADINGS and self.link_chars > MAX_LINK_DENSITY * self.chars
        )
        return not (self.is_furniture or is_link_list)

    def score(self) -> float:
        """Return the geometric mean of non-link text and punctuation, per block and per container.

        An article's paragraphs share one container, while each comment or teaser has its own.
        """
        if not self.n_blocks:
            return 0.0
        prose_chars = self.chars - self.link_chars
        n_punctuation = self.marks + self.n_blocks
        boost = MAIN_BOOST if self.in_main else 1
        return boost * math.sqrt(
            prose_chars * n_punctuation / (self.n_blocks * len(self.holders))
        )

    def decay(self, inwards: bool) -> float:
        """Return the fraction of a score propagated to the parent, or from it if `inwards`.

        A table between paragraphs is treated as data, and one that wraps them as page layout.
        """
        is_data = self.in_article or inwards and self.parent.tag != "body"
        if self.tag in TEXT_TAGS or self.tag in _TABLE_TAGS and is_data:
            return 1.0
        is_subsection = self.tag == "section" and (
            self.parent.in_main or self.parent is self.story
        )
        is_article_part = self.parent.in_article and not (inwards and self.is_post)
        return ARTICLE_DECAY if is_article_part or is_subsection else LAYOUT_DECAY


def _build_tag_paths(
    elements: list[Element], layout: PageLayout
) -> dict[Element, TagPath]:
    """Map each element to its tag path, with parents ordered before their children."""
    root, *descendants = elements
    path_by_element = {root: TagPath(root.tag, None)}
    path_by_key = {}
    for element in descendants:
        parent = path_by_element[element.parent]
        is_boilerplate = parent.is_furniture or layout.is_furniture(
            element, parent.in_main
        )
        key = (
            parent,
            element.tag,
            _element_signature(element, parent.in_article),
            is_boilerplate,
        )
        if key not in path_by_key:
            in_article = parent.in_article or element.tag == "article"
            in_main = parent.in_main or in_article or element.tag == "main"
            path_by_key[key] = TagPath(
                element.tag, parent, in_article, in_main, is_boilerplate
            )
            path_by_key[key].story = (
                path_by_key[key] if element in layout.stories else parent.story
            )
        path_by_key[key].is_post |= element in layout.posts
        path_by_element[element] = path_by_key[key]
    return path_by_element


def _element_signature(element: Element, in_article: bool) -> Hashable:
    """Return a key that distinguishes same-tag siblings by their names, or else their contents."""
    if element.names:
        return element.names
    if element.tag in ("ul", "ol"):
        return element.link_chars > MAX_LINK_DENSITY * element.chars
    if in_article or element.tag in TEXT_TAGS:
        return None
    child_tags = frozenset(element.child_tags)
    return child_tags & HEADINGS if element.tag == "section" else child_tags


def _select_content_paths(paths: list[TagPath], threshold: float) -> set[TagPath]:
    headlines = [
        path for path in paths if path.tag == "h1" and path.chars > path.link_chars
    ]
    headline_seeds = {path.story or path: 1.0 for path in headlines}
    headline_proximity = _smooth_scores(paths, headline_seeds, floor=PROXIMITY_DECAY)
    scores = {
        path: path.score() * HEADLINE_BOOST ** headline_proximity[path]
        for path in paths
    }
    best_path = max(paths, key=scores.get)
    best_path_proximity = _smooth_scores(paths, {best_path: 1.0}, floor=PROXIMITY_DECAY)
    weighted = {path: scores[path] * best_path_proximity[path] for path in paths}
    if best_path.story:
        # A path with one container per block is a list of comments or teasers, even in the story.
        story_paths = (
            path
            for path in paths
            if path.story is best_path.story and len(path.holders) == 1
        )
        story_headlines = (path for path in headlines if path.story is best_path.story)
        weighted |= {path: scores[path] for path in story_paths}
        weighted |= dict.fromkeys(
            [best_path.story, *story_headlines], scores[best_path]
        )
    smoothed = _smooth_scores(paths, weighted)
    min_score = threshold * scores[best_path]
    return {
        path for path in paths if smoothed[path] >= min_score > 0 and path.is_prose()
    }


def _select_content_indices(
    block_paths: list[TagPath], content_paths: set[TagPath]
) -> list[int]:
    """Return indices of content blocks, their heading, and blocks between them such as tables."""
    indices = [index for index, path in enumerate(block_paths) if path in content_paths]
    if not indices:
        return []
    # A trailing heading in its own container starts another section, such as the comments.
    *preceding, last = (block_paths[index] for index in indices)
    if (
        preceding
        and last.tag in HEADINGS
        and last.parent not in {path.parent for path in preceding}
    ):
        indices.pop()
    start = indices[0]
    for index in reversed(range(max(start - MAX_LEAD_BLOCKS - 1, 0), start + 1)):
        if not block_paths[index].is_prose():
            break
        if block_paths[index].tag in HEADLINE_TAGS:
            start = index
            break
    return [
        index
        for index, path in enumerate(block_paths[start : indices[-1] + 1], start)
        if path in content_paths or path.is_prose() and path.tag != "div"
    ]


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float], floor: float = 0.0
) -> dict[TagPath, float]:
    """Propagate scores through the tree with per-edge decay, keeping the maximum for each path."""
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        propagated = smoothed[path] * max(path.decay(inwards=False), floor)
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    for path in paths[1:]:
        propagated = smoothed[path.parent] * max(path.decay(inwards=True), floor)
        smoothed[path] = max(smoothed[path], propagated)
    return smoothed
