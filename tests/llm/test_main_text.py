"""Test main text extraction on pages with known article content. The pages and malformed markup are synthetic."""

import html
import random
import re

import pytest

from orderlake.llm.main_text import extract_main_text
from orderlake.llm.queries import page_main_texts
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_prose, read_rows

ARTICLE_BLOCKS = [
    "A headline",
    generate_prose(1, 70),
    "Short.",
    "A subheading",
    "one",
    "two",
    generate_prose(2, 50),
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote>".format(
    *ARTICLE_BLOCKS
)
MENU_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{seed}'>{generate_prose(seed, 4)}</a>" for seed in range(12)
    )
    + "</ul>"
)
SIDEBAR_TEXT = generate_prose(3, 25)
COMMENTS_HTML = "".join(
    f"<div><b>Reader</b><p>{generate_prose(seed, 60)}</p></div>"
    for seed in range(10, 14)
)

LAYOUTS = {
    "landmarks": (
        f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}<aside>{SIDEBAR_TEXT}</aside></article>"
        f"<section id=comments><article>{COMMENTS_HTML * 9}</article></section></main><form><p>{SIDEBAR_TEXT}</form><footer>{SIDEBAR_TEXT}"
    ),
    "named boxes": (
        f"<div class='page has-sidebar'><div class=topNav>{MENU_HTML}</div><div class=entry>{ARTICLE_HTML}<div class=ad-slot>{SIDEBAR_TEXT}"
        f"</div></div></div><div role=dialog class=cookie_bar><p>{SIDEBAR_TEXT}<button>OK</button></div>"
    ),
    "meaningless names": (
        f"<div class=x1>{MENU_HTML}</div><div class=x2>{SIDEBAR_TEXT}</div><div class=x3>{ARTICLE_HTML}</div><div class=x4>{COMMENTS_HTML}</div>"
    ),
    "no names": f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div></div><div><p>{SIDEBAR_TEXT}</div>",
    "tagged article": f"<article class='tag-social has-comments'>{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{SIDEBAR_TEXT}<tr><td>{SIDEBAR_TEXT}</table>",
    "one form around everything": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
}


def test_extracts_articles_from_sample_and_edge_case_pages(spark, corpus):
    expected = []
    for page in read_rows(corpus, "pages"):
        article = (
            (page["html"] or "").partition("</article>")[0].rpartition("<article>")[2]
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, corpus), expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert page_main_texts(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<html><head><title>Title</title><script>s = '<p>{SIDEBAR_TEXT}'</script></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&nbsp;&amp;\n<i>b</i>c &#x1F600;&lt;p&gt; <!-- d --><span hidden>e</span>",
            "a & bc 😀<p>",
        ),
        (
            "<div>First line.<br>Second <a href=x>linked</a> line.</div>",
            "First line.\nSecond linked line.",
        ),
        ("<b><p>One</b> block.</p></div></p>", "One block."),
        (
            "<article><header><h1>Own headline</h1></header><p>Text.</article>",
            "Own headline\nText.",
        ),
        (
            "<div class=a>Equal, text.</div><div class=b>Equal, text.</div>",
            "Equal, text.\nEqual, text.",
        ),
        (f"<nav>{MENU_HTML}</nav><footer>{SIDEBAR_TEXT}</footer>", ""),
        ("<![odd]><p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "Deep.", "Deep."),
    ],
    ids=range(8),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_main_text(page) == text


def test_long_article_is_not_truncated():
    blocks = [generate_prose(seed, 20) for seed in range(5000)]
    assert (
        extract_main_text(f"{MENU_HTML}<div><p>" + "<p>".join(blocks)).split("\n")
        == blocks
    )


def test_malformed_html_does_not_raise():
    rng = random.Random(4)
    tags = "p div li ul td tr table a b h1 article script svg button br".split()
    fragments = [
        *(f"<{prefix}{tag}>" for tag in tags for prefix in ("", "/")),
        "text.",
        "<",
        "&",
        "<!--",
        "<a href",
        "<p/>",
    ]
    for _ in range(2000):
        assert "\n\n" not in extract_main_text("".join(rng.choices(fragments, k=25)))
