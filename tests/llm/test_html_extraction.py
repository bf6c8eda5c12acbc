"""Tests for main text extraction, using synthetic pages unlike the tree's training data."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from meterline.llm import jobs
from meterline.llm.decision_tree import Split, fit_tree, predict
from meterline.llm.html_blocks import extract_text_blocks
from meterline.llm.html_extraction import (
    FEATURES,
    build_block_table,
    build_example_blocks,
    extract_main_text,
    train_block_tree,
)
from tests.llm.corpus import (
    generate_prose,
    table,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan

PAGE_SCHEMA = "page_id long, url string, html string"
PARAGRAPHS = [
    generate_prose(70, 1),
    "Yes.",
    generate_prose(12, 2),
    generate_prose(400, 3),
    generate_prose(25, 4),
]
ARTICLE_HTML = "<h1>The headline</h1>" + "".join(
    f"<p>{text}</p>" for text in PARAGRAPHS
)
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href=/b>Shop</a></ul>"
SHORT = generate_prose(14, 5)
LONG = generate_prose(700, 6)

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article>
        <section class="comments"><article><p>{LONG}</p></article></section></main>
        <aside><article><h1>Teaser</h1><p>{SHORT}</p></article></aside><footer>{LONG}</footer>""",
    "named parts": f"""<div id="cookieBanner"><p>{SHORT}</p></div><div class="site-header">
        <h1>Site</h1></div><div class="post-body">{ARTICLE_HTML}</div><div class="side_bar">{LONG}</div>
        <ol class="comment-list"><li><p>{LONG}</li></ol><div role=contentinfo>{SHORT}</div>""",
    "furniture inside the article": f"""<article><div class="share">{NAV_LINKS_HTML}</div>{ARTICLE_HTML}
        <div class="ad-slot">{LONG}</div><form><label>{SHORT}</label><button>Send</button></form>
        <div id="comments"><h2>Replies</h2><p>{LONG}</p></div></article>""",
    "meaningless names": f"""<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{SHORT}</div>
        <div class="x3">{ARTICLE_HTML}</div><div class="x4">{NAV_LINKS_HTML}</div><div class="x5">{SHORT}</div>""",
    "unnamed comments": f"""<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>Readers say</h3>
        <div><p>{generate_prose(45, 7)}</p></div><div><p>{generate_prose(60, 8)}</p></div></div><div>{SHORT}</div>""",
    "marked teaser and byline": f"""<nav>{NAV_LINKS_HTML}</nav><div class="post-meta">By someone</div>
        <div class="text">{ARTICLE_HTML}</div><div><article><p>{SHORT}</p></article></div>""",
    "tables": f"""<TABLE><TR><TD COLSPAN=2>Site<TR><TD>{NAV_LINKS_HTML}<TD>{ARTICLE_HTML}<TR><TD>{SHORT}</TABLE>""",
    "page in a form": f"""<body class="has-sidebar"><form><nav>{NAV_LINKS_HTML}</nav>
        <div class="wrap with-sidebar"><div>{ARTICLE_HTML}</div><aside>{SHORT}</aside></div></form>""",
}

HTML_FRAGMENTS = [
    *"<>/='\"& x",
    "<p>",
    "</p>",
    "<a href=x>",
    "</a>",
    "<li>",
    "<tr>",
    "<h1>",
    "<nav>",
]

TEXT_BLOCK_CASES = {
    "a<b>b</b> c<br>d<p>e</p>f": ["ab c d", "e", "f"],
    "<p> x \n\t y&nbsp;z </p>": ["x y z"],
    "&amp;lt; &lt;p&gt; &#233;&#xE9; &copy &nope; 1 < 2": [
        "&lt; <p> éé © &nope; 1 < 2"
    ],
    f"a&#{'9' * 5000};b&#00000000065;": ["a\ufffdbA"],
    '<script>if (a<b) w("</p>")</SCRIPT >x<style>p{}</style>y<!-- <p>z -->': ["xy"],
    "<?xml?><!DOCTYPE html><title>t</title><img alt='a>b' src=\"c>d\">kept": ["kept"],
    "<p>a<span hidden>b</span><span style='display: none'>c</span><svg/>d<svg>e</svg>": [
        "ad"
    ],
    "<b><div>a</b>b</div></div></i>c<!-- open": ["ab", "c"],
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(build_example_blocks(spark))


@pytest.mark.parametrize("markup", TEXT_BLOCK_CASES, ids=lambda markup: markup[:20])
def test_splits_markup_into_text_blocks(markup):
    assert [block.text for block in extract_text_blocks(markup)] == TEXT_BLOCK_CASES[
        markup
    ]


def test_modifier_classes_do_not_mark_element_as_boilerplate():
    page = (
        '<div class="page has-sidebar tag-social">a<div class="sideBar">b</div></div>'
    )
    assert [block.in_furniture for block in extract_text_blocks(page)] == [False, True]


def test_block_features_include_adjacent_blocks(spark):
    page = "<p><a href=x>go</a></p><p>abc <a href=x>de</a> fgh</p><p>one two</p>"
    blocks_df = build_block_table(table(spark, [(1, "u", page)], PAGE_SCHEMA))
    text_features = [
        name for name in FEATURES if name.endswith(("words", "link_density"))
    ]
    assert to_sorted_tuples(blocks_df.select("position", *text_features)) == [
        (0, 1, 1.0, 0, 0.0, 3, 0.25),
        (1, 3, 0.25, 1, 1.0, 2, 0.0),
        (2, 2, 0.0, 3, 0.25, 0, 0.0),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_main_content(spark, tree, layout):
    [page] = extract_main_text(
        table(spark, [(1, "u", LAYOUTS[layout])], PAGE_SCHEMA), tree
    ).collect()
    assert page.text == " ".join(["The headline", *PARAGRAPHS])


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) and 0 <= block.link_density <= 1
        )


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<a x='", "<!--", "<", "</i>", "<script "]
)
def test_parses_repeated_unclosed_markup_in_linear_time(unit):
    assert extract_text_blocks(f"<p>start</p>{unit * 100_000}")[0].text == "start"


def test_tree_splits_at_class_boundaries():
    features = np.array([[x, y] for x in range(10) for y in range(10)], float)
    tree = fit_tree(features, (features[:, 0] > 6) & (features[:, 1] <= 4))
    assert tree == Split(0, 6.5, False, Split(1, 4.5, True, False))


def test_tree_is_accurate_on_held_out_blocks(spark, tree):
    is_correct = predict(tree, list(map(col, FEATURES))) == col("is_main")
    assert (
        build_example_blocks(spark, seed=7).agg(avg(is_correct.cast("int"))).first()[0]
        >= 0.99
    )


def test_tree_can_be_trained_on_custom_labels(spark):
    pages_df = table(
        spark, [(1, "u", "<p><a href=x>link</a><p>caption<p>other" * 10)], PAGE_SCHEMA
    )
    training_df = build_block_table(pages_df).withColumn(
        "is_main", col("text") == "caption"
    )
    [page] = extract_main_text(pages_df, train_block_tree(training_df)).collect()
    assert page.text == " ".join(["caption"] * 10)


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(100_000, 9)
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (
            3,
            "u",
            f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{LONG}</footer>",
            "",
        ),
        *[(None, "u", "<article>Hi 🙂</article>", "Hi 🙂")] * 2,
        (
            5,
            "u",
            f"<article><p>{long_text}<table><td>end</table></article>",
            f"{long_text} end",
        ),
    ]
    pages_df = with_clashing_columns(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df.url))
    assert to_sorted_tuples(extracted_df) == to_sorted_tuples(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_handles_empty_table(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def test_job_extracts_articles_without_shuffle(spark, medium):
    expected = []
    for page in spark.read.parquet(f"{medium}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    extracted_df = jobs.html_extraction(spark, medium)
    assert to_sorted_tuples(extracted_df) == to_sorted_tuples(expected)
    assert "Exchange" not in get_physical_plan(extracted_df)
