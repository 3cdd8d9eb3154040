"""Infer the roles of a page's elements from its markup."""

from collections import Counter

from footfall.llm.html_blocks import Block, Element

# Tags, and tokens in a class, id or role, that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

HEADLINE_TAGS = ("h1", "h2")

# A headline may share a wrapper with a byline and a summary.
MAX_HEAD_BLOCKS = 3

# Maximum length of the author or date block that starts a post.
MAX_BYLINE_CHARS = 60


class PageLayout:
    """Identifies a page's boilerplate, `stories` and `posts`.

    A story is an element that starts with a headline. Posts are siblings that start with bylines.
    """

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self._page = elements[0]
        self._frames = _frames(elements)
        self._heads: set[Element] = set()
        self.stories: set[Element] = set()
        leading_blocks = _find_leading_blocks(blocks)
        self.posts = _find_posts(leading_blocks)
        for block in blocks:
            if block.element.tag in HEADLINE_TAGS:
                self._add_story(block, leading_blocks)

    def is_furniture(self, element: Element, in_main: bool) -> bool:
        """Return whether an element's markup identifies it as boilerplate."""
        is_header = element.tag == "header" or "header" in element.names
        is_page_header = is_header and not in_main and element not in self._heads
        has_boilerplate_marker = element.tag in BOILERPLATE_TAGS or bool(
            element.names & BOILERPLATE_NAMES
        )
        return (
            is_page_header or has_boilerplate_marker
        ) and element not in self._frames

    def _add_story(self, headline: Block, leading_blocks: dict[Element, Block]) -> None:
        container = headline.element.parent
        is_subsection = (container.tag, headline.element.tag) == ("section", "h2")
        if (
            is_subsection
            or leading_blocks[container] is not headline
            or self._is_whole_page(container)
        ):
            return
        parent = container.parent
        is_small_div = (
            container.tag == "div" and 3 * container.prose_chars < parent.prose_chars
        )
        is_header = (
            is_small_div or container.tag == "header"
        ) and container.n_blocks <= MAX_HEAD_BLOCKS
        if (
            is_header
            and leading_blocks[parent] is headline
            and not self._is_whole_page(parent)
        ):
            self._heads.add(container)
            container = parent
        self.stories.add(container)

    def _is_whole_page(self, element: Element) -> bool:
        """Return whether an element wraps all text or all links, so its heading is the site name."""
        return (
            element.chars == self._page.chars
            or element.link_chars == self._page.link_chars > 0
        )


def _frames(elements: list[Element]) -> set[Element]:
    """Find wrappers around a headline and most of the text, such as `<div class="has-sidebar">`."""
    headline_ancestors = {
        element.parent for element in elements if element.tag in ("h1", "main")
    }
    for element in reversed(elements[1:]):
        if element in headline_ancestors:
            headline_ancestors.add(element.parent)
    return {
        element
        for element in headline_ancestors
        if element.tag in ("article", "main")
        or 2 * element.prose_chars > elements[0].prose_chars
    }


def _find_posts(leading_blocks: dict[Element, Block]) -> set[Element]:
    with_byline = [
        element
        for element, leading_block in leading_blocks.items()
        if element.tag in ("article", "div")
        and leading_block.element.tag in ("article", "div", "footer", "header", "p")
        and len(leading_block.text) <= min(MAX_BYLINE_CHARS, element.chars / 2)
    ]
    count_by_parent = Counter(element.parent for element in with_byline)
    return {element for element in with_byline if count_by_parent[element.parent] > 1}


def _find_leading_blocks(blocks: list[Block]) -> dict[Element, Block]:
    """Map each element to its first block that is a headline or mostly non-link text."""
    leading_blocks = {}
    for block in blocks:
        if block.element.tag in HEADLINE_TAGS or 2 * block.link_chars < len(block.text):
            element = block.element
            while element and element not in leading_blocks:
                leading_blocks[element], element = block, element.parent
    return leading_blocks
