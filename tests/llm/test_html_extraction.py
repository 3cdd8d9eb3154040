"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.html_extraction import extract_main_text, extract_page_text
from footfall.llm.queries import page_texts
from tests.llm.corpora import (
    changed_columns,
    generate_prose,
    stored,
    with_conflicting_columns,
)
from tests.llm.sites import MARKUP_STYLES, SHAPES, SyntheticSite
from tests.support import collect_sorted_rows

BLOCKS = ["A headline", generate_prose(1, 70), "Short one.", generate_prose(2, 50)]
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = f"<h1>{BLOCKS[0]}</h1>{BODY}"
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_prose(n, 4)}</a>" for n in range(8))
    + "</ul>"
)
COOKIE_NOTICE = "We use cookies, as everybody does. By reading on, you agree."
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{generate_prose(n, 60)}</p></div>" for n in range(10, 16)
)

LAYOUTS = {
    "semantic": f"""
        <header><h1>The site</h1>{MENU}</header><main><article>{ARTICLE}
        <aside>{generate_prose(3, 40)}</aside><div class="inlineAd">{generate_prose(4, 30)}</div></article>
        <section id="comments">{COMMENTS}</section><form><p>{COOKIE_NOTICE}</p></form></main>
        <footer>{generate_prose(5, 300)}</footer>""",
    "named": f"""
        <div class="page has-sidebar"><div id="header">{COOKIE_NOTICE}</div>
        <div class="post">{ARTICLE}<div class="comment-list">{COMMENTS}</div></div>
        <div class="sidebar"><p>{generate_prose(3, 200)}</p></div></div>""",
    "unnamed": f"""
        <div class="k1">{MENU}</div><div class="k2"><p>{COOKIE_NOTICE}</p></div>
        <div class="k3"><div class="k4">{ARTICLE}{MENU}</div><div class="k5">{COMMENTS}</div>
        <div class="k6"><h3>About</h3><p>{generate_prose(3, 30)}</p></div></div><div>{COOKIE_NOTICE}</div>""",
    "bare": f"""
        <div>{MENU}</div><div><p>{COOKIE_NOTICE}</p></div><div>{ARTICLE}</div>
        <div><h3>Readers</h3>{COMMENTS}</div><div><p>{COOKIE_NOTICE}</p></div>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{COOKIE_NOTICE}<tr><td>{COOKIE_NOTICE}</table>",
    "flat": f"<title>Tab</title>{MENU}{ARTICLE}<div>{COOKIE_NOTICE}</div>",
    "headline apart": f"""
        <div><h1>The site</h1><p>All the news, every day.</p></div>{MENU}
        <div class="a"><h2>{BLOCKS[0]}</h2></div><div class="b">{BODY}</div>""",
    "interrupted": f"""
        <div><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}</p><div class="x7">Buy now!</div>
        <table><tr><td>{BLOCKS[2]}</table><p>{BLOCKS[3]}</p></div>
        <div><p>{generate_prose(3, 120)}</p></div>""",
    "much discussed": f"<article class='has-comments'>{ARTICLE}</article><div>{COMMENTS * 9}</div>",
    "comments inside": f"{MENU}<article>{ARTICLE}<div><h3>Replies</h3>{COMMENTS}</div></article>",
    "summary in the head": f"""
        {MENU}<div><header><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}</p></header>
        <div class="b"><p>{BLOCKS[2]}</p><p>{BLOCKS[3]}</p></div></div><p>{COOKIE_NOTICE}</p>""",
    "in a form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div><button>Send</button></form>",
}


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_expected_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    urls = stored(sample, "pages", "url")
    texts = {
        n: extract_expected_text(page)
        for n, page in stored(sample, "pages", "html").items()
    }
    expected = [(n, urls[n], text, len(text)) for n, text in sorted(texts.items())]
    assert collect_sorted_rows(page_texts(spark, sample)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize("shape", SHAPES)
@pytest.mark.parametrize("marking", MARKUP_STYLES)
def test_extracts_exact_articles_from_synthetic_sites(marking, shape):
    for seed in range(30):
        site = SyntheticSite(seed, marking, shape)
        assert extract_page_text(site.html).split("\n\n") == site.blocks


def test_preserves_all_article_blocks_in_order():
    page = f"""<nav>{MENU}</nav><article><header><h1>Title</h1></header>
        <div class="body"><p>{BLOCKS[1]}<h2>Part</h3><ul><li>one<li>two <a href=x>2</a></ul>
        <blockquote><p>Quote</blockquote><div class="code"><pre>x  =\n1</pre></div>
        <table><tr><td>cell<td>3</table></div><section><p>{BLOCKS[3]}</section></article>"""
    short_blocks = ["Part", "one", "two 2", "Quote", "x = 1", "cell", "3"]
    assert extract_page_text(page).split("\n\n") == [
        "Title",
        BLOCKS[1],
        *short_blocks,
        BLOCKS[3],
    ]


def test_handles_entities_whitespace_and_hidden_text():
    page = """<p> caf&eacute; &amp;lt;\n\t&#x1F642;<b>bo</b>ld<br>line<!-- no --></i>
        <script>var no = "</p>";</script><style>p {}</style><span hidden>no</span> &lt;p&gt;
        <span style="display: none">no</span><br> <br>next"""
    assert extract_page_text(page) == "café &lt; 🙂bold line <p>\n\nnext"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ <! <![ ]]> <? -- & &# ; p td li a svg = ' x".split())
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_prose(n, 20) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("plain  text", "plain text"),
        ("plain  text", "plain text"),
    ]
    cases += [
        (f"<nav>{MENU}</nav><footer>{COOKIE_NOTICE}</footer>", ""),
        (f"&#{'9' * 5000};", "�"),
    ]
    cases += [
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>".join(["", *paragraphs]), "\n\n".join(paragraphs)),
    ]
    rows = [(None, None, page) for page, _ in cases]
    pages = spark.createDataFrame(
        rows, "page_id long, text string, html string"
    ).coalesce(1)
    result = extract_main_text(with_conflicting_columns(pages))
    assert result.select("text", "n_chars").collect() == [
        (text, len(text)) for _, text in cases
    ]
    assert changed_columns(result) == set()
    assert extract_main_text(pages.limit(0)).collect() == []
