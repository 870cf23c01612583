"""Tests for main text extraction with site style trees on synthetic, malformed and sample pages."""

from __future__ import annotations

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bookwatch.llm.corpus import SCHEMAS, read_table
from bookwatch.llm.dom import parse_page
from bookwatch.llm.extraction import (
    ExtractionConfig,
    extract_main_text,
    outline_pages,
    build_site_style_trees,
)
from bookwatch.llm.queries import page_texts
from tests.llm.samples import collect_by_id, generate_prose, with_conflicting_columns
from tests.market import create_df, collect_sorted_tuples


def pages(spark, rows):
    return create_df(spark, SCHEMAS["pages"], [(n, *row) for n, row in enumerate(rows)])


def run_extraction(spark, rows, config=ExtractionConfig()):
    texts = collect_by_id(
        extract_main_text(pages(spark, rows), config), "text", "page_id"
    )
    return [texts[n] for n in range(len(rows))]


def generate_articles(count):
    rng = Random(1)
    return [
        [" ".join(generate_prose(rng, 30).split()) for _ in range(rng.randint(2, 6))]
        for _ in range(count)
    ]


def make_non_semantic_page(lines):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    body = "".join(f"<p>{line}" for line in lines)
    return f"""<div><div>The Daily Example</div>
        <div>{body}<div class="k7">Get our letter. It is free.</div></div>
        <div><div>Opening hours: nine to five</div><div>All rights reserved</div></div></div>"""


def test_style_tree_detects_boilerplate_per_host_without_markup_hints(cramped):
    articles = generate_articles(12)
    rows = [
        (f"https://a.example/{n}", make_non_semantic_page(lines))
        for n, lines in enumerate(articles)
    ]
    rows.append(("https://b.example/", make_non_semantic_page(articles[0])))
    *same_host_texts, other_host_text = run_extraction(
        cramped, rows, ExtractionConfig(trust_markup=False)
    )
    assert same_host_texts == ["\n".join(lines) for lines in articles]
    assert other_host_text.startswith("The Daily Example")


def test_keeps_duplicate_articles_and_shared_lines(spark):
    articles = [[*lines, "The same last line."] for lines in generate_articles(6)]
    articles += articles[:1] * 6
    rows = [("http://a.example/", make_non_semantic_page(lines)) for lines in articles]
    assert run_extraction(spark, rows) == ["\n".join(lines) for lines in articles]


def test_classifies_whole_subtrees_and_returns_no_text_for_template_only_page(spark):
    def make_page(n, lines):
        body = "".join(f"<p>{line}" for line in lines[:-1])
        nested_text = "".join(lines[-1:])
        sidebar = (
            f"<div class=y>One. Two. Three. Four.</div><div class=z>Visitor {n}</div>"
        )
        return f"<div class=x>{sidebar}</div><div class=a>{body}</div>{'<div class=b>' * 12}{nested_text}"

    articles = [*generate_articles(8), []]
    rows = [
        ("https://a.example", make_page(n, lines)) for n, lines in enumerate(articles)
    ]
    assert run_extraction(spark, rows) == ["\n".join(lines) for lines in articles]


def test_entropies_match_hand_computed_values(spark):
    def make_div(class_name, variant):
        return f"<div class={class_name}>text {variant}{'<p>' * variant}</div>"

    rows = [
        ("//a.example", make_div("a", 0) + make_div("b", n % 2) + make_div("c", n))
        for n in range(4)
    ]
    trees = build_site_style_trees(outline_pages(pages(spark, rows))).filter(
        "weight > 0"
    )
    actual = collect_sorted_tuples(
        trees.selectExpr(
            "styles", "pages", "round(presentation, 9)", "round(content, 9)"
        )
    )
    assert actual == [(1, 4, 0, 0), (2, 4, 0.5, 0.5), (4, 4, 1, 1)]


def test_markup_hints_remove_boilerplate_from_single_page(spark):
    page = """<html><head><title>Tab</title><script>t = "</p><p>code"</script></head>
        <body class="ads"><form><header>Site</header><div id="cookie-notice">Accept</div>
        <div class="wrap has-sidebar"><nav><a href="/">Home</a></nav><main><article>
        <header><h1>Fish &amp;\n chips</h1></header><!-- note -->
        <p>One <b>bo</b>ld<br>line<span class="ad">Buy</span>.<p hidden>Unseen</p>
        <div class="adSlot">Sale</div><ul><li><a href="/a">First</a><li>Second&#33;</ul>
        <table><tr><td>1<td>2</table>
        <section class="comments"><article><p>A reader writes</article></section></article></main>
        <aside>More</aside><div>Teaser</div></div><footer>Imprint</footer></form>"""
    assert run_extraction(spark, [("https://a.example", page)]) == [
        "Fish & chips\nOne bold line.\nFirst\nSecond!\n1\n2"
    ]


def test_infers_article_from_container_of_title_and_main_text(spark):
    articles = generate_articles(8)
    template = """<div class=c1><h1>The Site</h1></div><div class=c2><h1 id=share>{0}</h1>
        <p>{1}<pre><span class=comment>{2}</span></pre></div>
        <div class=c3>Reader {0} agrees</div>"""
    page_blocks = [
        (f"Title {n}", lines[0], lines[1]) for n, lines in enumerate(articles)
    ]
    rows = [("https://a.example", template.format(*blocks)) for blocks in page_blocks]
    assert run_extraction(spark, rows) == ["\n".join(blocks) for blocks in page_blocks]


LAYOUTS = {
    "wrapped-title": "<div class=a><div class=t>{title}</div><div class=b>{body}</div></div>{talk}",
    "talk-in-main": "<main><article>{title}{body}</article>{talk}</main>",
    "no-article-tag": "<main><div class=a>{title}{body}</div>{talk}</main>",
    "talk-as-article": "<article>{title}{body}</article><div><article>{talk}</article></div>",
    "titled-teaser": "<article>{title}{body}</article><aside><article><h1>Next</h1>{talk}",
    "own-header": "<div class=post><header>{title}</header>{body}</div>{talk}",
    "named-header": "<div class=a><div class=entry-header>{title}</div>{body}</div>{talk}",
    "named-wrapper": "<div class=content-sidebar-wrap><div class=a>{title}{body}</div>{talk}</div>",
    "named-state": "<article class='comments-open'>{title}{body}</article>{talk}",
    "title-above": "<div class=t>{title}</div><div class=w><div class=s><h1>More</h1></div>{body}",
}


def test_keeps_titles_and_drops_unmarked_comments_across_layouts(spark):
    rows, expected = [], []
    for name, layout in LAYOUTS.items():
        for n, lines in enumerate(generate_articles(6)):
            # The reader comment is synthetic test data.
            comment = f"<div class=k><p>Reader {n} agrees</div>"
            body = "".join(f"<p>{line}</p>" for line in lines)
            page = layout.format(title=f"<h1>Title {n}</h1>", body=body, talk=comment)
            rows.append(
                (f"https://{name}.example", f"<header><h1>The Site</h1></header>{page}")
            )
            expected.append("\n".join([f"Title {n}", *lines]))
    results = zip(rows, run_extraction(spark, rows), expected)
    assert sorted({url for (url, _), text, article in results if text != article}) == []


def test_keeps_entire_article_element_regardless_of_title_position(spark):
    page = "<article><div class=a><h1>Title</h1><p>One. Two.</div><div class=b>End</div></article>"
    assert run_extraction(spark, [("https://a.example", page)]) == [
        "Title\nOne. Two.\nEnd"
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("plain &lt;text&gt; < 3 &amp", ["plain <text> < 3 &"]),
        ("<p><b>a<p>b</b>c</i></div>d", ["a", "bc", "d"]),
        ("<p>cut <a href='x", ["cut"]),
        ("a<![unknown[b]]>c<!-- open", ["ac"]),
        ("<p>a<noscript><div>b</div></noscript>c<script>d", ["ac"]),
        (f"a&#{'9' * 5000};b", ["a\N{REPLACEMENT CHARACTER}b"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_parses_malformed_html(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


TAGS = st.sampled_from(
    "p div li ul td tr table b a h1 main article nav br pre header".split()
)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<{}>", "</{}>", "<{}/>", "<{} class=x>"]), TAGS)
    )
)
def test_preserves_text_and_order_for_any_tag_nesting(tags):
    markup = "".join(
        f"{template.format(tag)} {n} " for n, (template, tag) in enumerate(tags)
    )
    words = " ".join(block.text for block in parse_page(markup).blocks).split()
    assert words == [str(n) for n in range(len(tags))]


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None),
        ("?", ""),
        (None, "<nav>Menu</nav>"),
        ("x", f"<p>{long_text}"),
        ("x", "\x00é"),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, rows), "text", "host", "layout", "kept", "row", "page"
    )
    actual = collect_sorted_tuples(
        extract_main_text(pages_df.union(pages_df)).select("page_id", "host", "text")
    )
    texts = ["", "", "", long_text.strip(), "\x00é"]
    assert (
        actual[::2]
        == actual[1::2]
        == [(n, "theirs", text) for n, text in enumerate(texts)]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, corpus):
    def extract_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n".join(filter(None, blocks))

    source_rows = read_table(spark, corpus, "pages").collect()
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in source_rows
    ]
    assert collect_sorted_tuples(page_texts(spark, corpus)) == sorted(expected)
