"""Tests for main-text extraction on synthetic sites with known article text."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from grantmill.llm import queries
from grantmill.llm.page_tree import parse_page
from grantmill.llm.style_tree import main_texts, page_outlines, site_style_trees
from tests.llm.support import (
    prose,
    create_df_from_tuples,
    select,
    add_conflicting_columns,
)
from tests.support import assert_rows

LINKS_TEMPLATE = '<a href="/1">{x}</a> <a href="/2">{y}</a> <a href="/3">more</a>'
BOILERPLATE_TEXT = prose("the same on every page", 90)
# In each layout, {h}, {a} and {b} are article text; {x}, {y} and {z} are non-article text that varies by page.
MARKED_LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS_TEMPLATE}</nav><main><article><header><h1>{{h}}</h1></header><p>{{a}}"
    "<div class='ad-slot'>{x}</div><p>{b}</article><section id=comments><article>{z}</article></section></main>"
    "<aside>{y}</aside><form><label>{x}</label></form><footer>{y}</footer>",
    "<div id=cookieNotice>{x}</div><div class='page has-sidebar'><div class=post><h1>{h}</h1><div class=text>"
    "<p>{a}</p><p>{b}</p></div></div><div class=sidebar>{y}</div><div class=comment-list>{z}</div></div>",
    f"<form id=all><table><tr><td>{LINKS_TEMPLATE}<td><h1>{{h}}</h1>{{a}}<br>{{b}}<td>{{x}}</table></form>",
    f"<div class=k>{LINKS_TEMPLATE}</div><div class=q><h1>{{h}}</h1><p>{{a}}</p><ul><li>{{b}}</ul></div><div class=r>{{z}}",
    "<h1>{h}</h1><div class=k>{x}</div><article><p>{a}<p>{b}</article>",
    "<div><h1>{h}</h1><p>{a}<p>{b}</div><section><article>{z}</article><article>{y}</article></section>",
    "<h1>{h}</h1><p>{a}<span hidden>{x}</span></p><p>{b}</p><footer>{y}",
    "<div class=post><div class=post-header><h1>{h}</h1></div><section>{a}</section><section>{b}</section></div>",
    "<nav>{x}</nav><article><header><h2>{h}</h2></header><div>{a}</div><div>{b}</div></article><div>{y}</div>",
    "<main><h1>{h}</h1><article><p>{a}<p>{b}</article></main><div class=q>{x}</div>",
]
UNMARKED_LAYOUTS = [
    f"<div>{BOILERPLATE_TEXT}</div><div><h2>{{h}}</h2><p>{{a}}</p><div class=k>Print this page</div><p>{{b}}</p></div>"
    f"<div>{{x}}</div><div>{BOILERPLATE_TEXT}!</div>",
    f"<div class=a><h1>Site</h1>{BOILERPLATE_TEXT}</div><div class=b><h1>{{h}}</h1>{{a}}<p>{{b}}<p class=c>Opinions are ours</div>",
]


def site(host, layout, page_count):
    """Generate (URL, HTML, article text) tuples for a synthetic site."""
    pages = []
    for index in range(page_count):
        parts = {
            key: prose(f"{layout} {index} {key}", size)
            for key, size in zip("habxyz", (5, 60, 20, 6, 9, 99))
        }
        pages.append(
            (
                f"https://{host}/{index}",
                layout.format(**parts),
                "{h} {a} {b}".format(**parts),
            )
        )
    return pages


def assert_extracts(spark, pages):
    pages_df = create_df_from_tuples(
        spark, [(len(text) or None, url, page) for url, page, text in pages], "pages"
    )
    extracted_df = main_texts(
        add_conflicting_columns(pages_df, "text layout blocks kept site")
    )
    assert_rows(
        extracted_df,
        [(len(text) or None, url, text, len(text)) for url, _, text in pages],
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c&amp;d&#233;&nbsp;&lt;i&gt;<p>e<br>f",
            ["ab c&dé <i>", "e f"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>y -->z<!-- open",
            ["z"],
        ),
        (
            '<p title=\'a>b\'>1 < 2 <3</p><img alt="x"><P>cut <a href="/',
            ["1 < 2 <3", "cut"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></div></p>e", ["a", "b", "c", "d", "e"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["inline", "no text", "stray marks", "missing ends", "deep"],
)
def test_parses_text_blocks(page, blocks):
    assert [block.text for block in parse_page(page)[1]] == blocks


@pytest.mark.parametrize("depth", [3, 126, 200, 5_000])
def test_handles_boilerplate_markup_and_end_tags_at_any_depth(depth):
    inner_html = "a<nav>x</nav><div class=ad>x</div><form>x</form><div id=comments><p>x</div><footer>x</footer>b"
    nodes, blocks = parse_page(
        f"<div class=post>first{'<div>' * depth}{inner_html}{'</div>' * depth}last</div>outside"
    )
    assert [block.text for block in blocks] == ["first", "a", "b", "last", "outside"]
    assert [nodes[blocks[index].node].path for index in (0, 3, 4)] == [
        "/div.post",
        "/div.post",
        "",
    ]


# Synthetic markup, intentionally malformed.
@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        pytest.param(
            f"a &#{'9' * 5_000}; &#{'0' * 5_000}233; &#000000000;",
            ["a \ufffd é \ufffd"],
            id="long references",
        ),
        pytest.param(
            "<div><button>Go</div><p>a<button>x<button>y</button>b",
            ["ab"],
            id="open button",
        ),
        pytest.param(
            "<select><option>x<article><p>a", ["a"], id="open list before the article"
        ),
        pytest.param(
            "<p>a<svg><svg></svg><style/><text>x</text></svg>b<svg/>c",
            ["abc"],
            id="nested pictures",
        ),
        pytest.param(
            "<div>a<template><template></template><div><h1>x</h1></div></template>b",
            ["ab"],
            id="templates",
        ),
        pytest.param(
            "<script src=/js/>x</script>a<script src='y'/>b",
            ["ab"],
            id="slash in an address",
        ),
        pytest.param(
            "<script>'</script-x>'; '</ſcript>'; x</SCRIPT >a",
            ["a"],
            id="false ends of a script",
        ),
        pytest.param("a<!-->b<!--->c<!-- x --!>d", ["abcd"], id="short comments"),
        pytest.param("<div>a</p>b</div>", ["a", "b"], id="stray end of a paragraph"),
        pytest.param(
            "<p>a<span hidden><span>x</span>y</span>b",
            ["ab"],
            id="hidden within a word",
        ),
        pytest.param(
            "<p>a <ins class=ad>x</ins><a href='/' class=sponsored>y</a>b",
            ["a b"],
            id="inline adverts",
        ),
        pytest.param(
            "<pre>a <span class=comment># b</span></pre>",
            ["a # b"],
            id="comment in a listing",
        ),
        pytest.param(
            "<cookie-bar>x</cookie-bar><p>a <my-term>b</my-term> c",
            ["a b c"],
            id="custom elements",
        ),
        pytest.param(
            "<p id=p-3ad41f9>a <b id=90e1c2f3-1ad2-4ad7>b</b><p id=ad300>x",
            ["a b"],
            id="generated ids",
        ),
    ],
)
def test_edge_case_markup_preserves_article_and_excludes_boilerplate(page, blocks):
    assert [block.text for block in parse_page(page)[1]] == blocks


@given(
    st.lists(
        st.sampled_from(
            '< > / p div li td a nav h1 script !-- = " & x'.split()
            + [" ", "<p>", "<div>"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    nodes, blocks = parse_page("".join(fragments))
    assert all(block.text and 0 <= block.node < len(nodes) for block in blocks)


def test_style_tree_computes_entropy_over_distinct_pages(spark):
    bodies = ["<p>same<p>only", "<p>same<h2>just", "<p>same<p>sole"]
    pages_df = create_df_from_tuples(
        spark,
        [
            (page_id, "http://a.example/", body)
            for page_id, body in enumerate(bodies * 2)
        ],
        "pages",
    )
    [body] = site_style_trees(page_outlines(pages_df)).collect()
    assert body.style_entropy == pytest.approx(
        -(2 / 3 * math.log(2 / 3) + 1 / 3 * math.log(1 / 3))
    )
    assert (body.pages, body.chars, body.text_entropy) == pytest.approx(
        (3, 8, 4 * math.log(3))
    )


@pytest.mark.parametrize("count", [1, 12])
def test_marked_layouts_on_small_and_large_sites(spark, count):
    sites = [
        site(f"s{index}.example", layout, count)
        for index, layout in enumerate(MARKED_LAYOUTS)
    ]
    assert_extracts(spark, [page for pages in sites for page in pages])


def test_removing_unmarked_boilerplate_requires_style_tree(spark, as_if_large):
    assert_extracts(
        spark,
        [row for layout in UNMARKED_LAYOUTS for row in site("one.example", layout, 30)],
    )
    [(url, page, _)] = site("one.example", UNMARKED_LAYOUTS[0], 1)
    assert (
        BOILERPLATE_TEXT
        in main_texts(create_df_from_tuples(spark, [(1, url, page)], "pages"))
        .first()
        .text
    )


def test_template_only_page_yields_empty_text(spark):
    layout = f"<div class=a>{BOILERPLATE_TEXT}</div><div class=b><h2>{{h}}</h2><p>{{a}}<p>{{b}}</div>"
    blank_page = ("https://one.example/blank", layout.format(h="", a="", b=""), "")
    assert_extracts(
        spark,
        [
            blank_page,
            *site("one.example", layout, 20),
            *site("one.example", MARKED_LAYOUTS[0], 300),
        ],
    )


def test_preserves_duplicate_articles_and_repeated_article_lines(spark):
    article = prose(0, 40)
    page = "<div>{}</div><article><h1>Title</h1><p>{}<p>All rights<table><td>reserved.</article>"
    pages = [
        (f"http://a.example/{n}", page.format(n, article), article) for n in range(200)
    ]
    pages += [
        (f"http://b.example/{n}", page.format(n, prose(n, 9)), prose(n, 9))
        for n in range(20)
    ]
    assert_extracts(
        spark,
        [
            (url, page, f"Title {text} All rights reserved.")
            for url, page, text in pages
        ],
    )


def test_edge_case_and_duplicate_rows(spark):
    long_text = prose(0, 100_000)
    assert_extracts(
        spark,
        [
            ("http://a.example/1", None, ""),
            ("http://a.example/2", "", ""),
            (
                "http://a.example/3",
                "<nav>only a menu</nav><footer>and this</footer>",
                "",
            ),
            ("http://a.example/4", f"<div>{LINKS_TEMPLATE}</div>", ""),
            (None, "no markup 🙂", "no markup 🙂"),
            ("not an address", f"<p>{long_text}", long_text),
            *[("HTTP://user@B.example:80/", "<p>twice", "twice")] * 2,
        ],
    )


def test_empty_table(spark):
    assert main_texts(create_df_from_tuples(spark, [], "pages")).collect() == []


def test_sample_text_matches_article_elements(spark, sample_dir):
    expected = []
    for page_id, page in select(sample_dir, "SELECT page_id, html FROM pages"):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected.append((page_id, " ".join(html.unescape(article).split())))
    assert_rows(
        queries.page_texts(spark, sample_dir).select("page_id", "text"), expected
    )
