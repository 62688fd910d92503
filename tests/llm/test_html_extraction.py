"""Tests for the HTML parser on hand-written cases and the model on unseen pages and layouts. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from bordereau.llm import presets
from bordereau.llm.html_extraction import (
    extract_main_text,
    page_texts,
    sample_pages,
    train_page_model,
)
from bordereau.llm.html_tree import parse, render_text
from bordereau.llm.starter_pages import generate_starter_pages
from tests.support.compare import create_df, collect_sorted_rows
from tests.support.extracts import supplied

FIRST_PARAGRAPH = "Beekeepers in the valley lost a third of their hives last winter, and few of them can say why."
SECOND_PARAGRAPH = "A survey of forty farms points to a wet autumn, which kept the bees from gathering enough food."
COMMENT_TEXT = "I have kept bees for thirty years and I have never seen anything like it, so thank you for writing this."
ARTICLE_HTML = f"<h1>Empty hives</h1><p>{FIRST_PARAGRAPH}</p><h2>The cause</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Rain</li><li>Mites</li></ul>"
ARTICLE_TEXT = (
    f"Empty hives\n{FIRST_PARAGRAPH}\nThe cause\n{SECOND_PARAGRAPH}\nRain\nMites"
)
NAV_LINKS = (
    '<a href="/">Front page</a> <a href="/farm">Farming</a> <a href="/town">Town</a>'
)
LAYOUTS = [
    ARTICLE_HTML,
    f"<header><h1>Valley Post</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE_HTML}</article></main><footer>{COMMENT_TEXT}",
    f"<article>{ARTICLE_HTML}<aside><p>{COMMENT_TEXT}</p></aside><form><label>Your name</label><input></form></article>",
    f'<article>{ARTICLE_HTML}</article><section class="comments">{f"<article><p>{COMMENT_TEXT}</p></article>" * 300}</section>',
    f'<div id="cookieBar">{COMMENT_TEXT}</div><div class="entry-content">{ARTICLE_HTML}<div class="ad-slot">{COMMENT_TEXT}</div></div>',
    f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<tr><td>{NAV_LINKS}</table>",
    f'<form><div class="with-sidebar"><div>{NAV_LINKS}</div><div>{ARTICLE_HTML}</div><div class="sidebar">{COMMENT_TEXT}</div></form>',
    f"<main><article>{ARTICLE_HTML}</article><section><h2>Your views</h2><p>{COMMENT_TEXT}</p></section></main><div>{COMMENT_TEXT}</div>",
    f'<main>{ARTICLE_HTML}<div style="display: none">{COMMENT_TEXT}</div></main><div role="contentinfo">{COMMENT_TEXT}</div>',
]
LAYOUTS += [
    f'<article class="post category-legal">{ARTICLE_HTML}</article>',
    f'<article class="post has-comments">{ARTICLE_HTML.replace("h1", "h2")}</article>',
    f'<nav>{NAV_LINKS}</nav><article class="post legal">{ARTICLE_HTML.replace("h1", "h2")}</article><footer>{COMMENT_TEXT}</footer>',
    f'<body class="sidebar-left"><site-frame><div id="content-sidebar-wrap"><main>{ARTICLE_HTML}</main></div></site-frame>',
    f'<main><article>{ARTICLE_HTML}</article><div id="discussion"><p>{COMMENT_TEXT}</p></div></main>',
    f"<article>{ARTICLE_HTML.replace('<h2>', '<section id=discussion><h2>').replace('<ul>', '</section><ul>')}</article>",
    f"<article>{ARTICLE_HTML.replace('<h2>', '<h2 id=social-effects>')}</article>",
    f"<article>{ARTICLE_HTML.replace('<p>', '<p><span class=lead>').replace('</p>', '</span></p>')}</article>",
    f'<form id="page"><article>{ARTICLE_HTML.replace("h1", "h2")}</article></form><div class="ad">{COMMENT_TEXT}</div>',
    f'<div class="menu">{NAV_LINKS}<article>{ARTICLE_HTML}</article>',
    f'<article class="comment-piece">{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>',
    f'<article><div class="builder-widget-container">{ARTICLE_HTML}</div></article>',
    f'<article>{ARTICLE_HTML}<div class="ad">{f"<p>{COMMENT_TEXT}</p>" * 40}</div></article>',
    f'<div class="sidebar">{f"<p>{COMMENT_TEXT}</p>" * 40}</div><div>{ARTICLE_HTML}</div>',
    f'<main><div>{ARTICLE_HTML}</div><div>{f"<article><h3><a href=/>More</a></h3><p>{COMMENT_TEXT}</p></article>" * 3}</div></main>',
    f"<article>{ARTICLE_HTML.replace('autumn', '<a class=related href=/rain>aut</a><x-tip>umn</x-tip>')}</article>",
]
# Boilerplate that can appear inside an article, even mid-sentence, but is not part of its content.
BOILERPLATE_SNIPPETS = [
    f'<span class="advertisement">{COMMENT_TEXT}</span>',
    '<ins class="adsbygoogle">Buy <b>honey</b> now</ins>',
    f'<reader-comments class="comments"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></reader-comments>',
    f"<x-modal hidden><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</x-modal>",
    f"<template><p>{COMMENT_TEXT}</p><template><p>{COMMENT_TEXT}</p></template><p>{COMMENT_TEXT}</p></template>",
    f'<span class="ad"><div>{COMMENT_TEXT}</div></span>',
    f"<amp-ad>{COMMENT_TEXT}</amp-ad>",
    "<video>Your browser cannot play this.</video><label>Your name <input></label>",
    "<span hidden>no <span>no</span> no</span>",
    '<share-icon/><span class="ad"/>',
]
COMMENTS = [
    ('<section id="comments"><h2>Comments</h2>{}</section>', f"<p>{COMMENT_TEXT}</p>"),
    (
        "{}",
        f'<div class="comment"><a href="/ann">Ann</a><div class="content"><p>{COMMENT_TEXT}</p></div></div>',
    ),
    (
        '<div><ol class="comment-list">{}</ol></div>',
        f"<li><article><p>{COMMENT_TEXT}</p></article></li>",
    ),
    ("<reader-comments>{}</reader-comments>", f"<p>{COMMENT_TEXT}</p>"),
]


@pytest.fixture(scope="module")
def model():
    return train_page_model(generate_starter_pages())


def create_pages_df(spark, rows):
    pages_df = create_df(spark, "page_id long, html string", rows)
    return pages_df.withColumns(
        {"url": lit(None).cast("string"), "text": lit("other"), "n_chars": lit("other")}
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&#x41;&nbsp;",
            ["ab c d", "<e> &amp; éA"],
        ),
        (
            '<script>x = "</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no --><title>no</title>yes',
            ["yes"],
        ),
        (
            '<p title="a > b">1 < 2 <3</p></div></p>tail<hr>end',
            ["1 < 2 <3", "tail", "end"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", ["a", "b", "c", "d"]),
        (
            "<p>a <span hidden>no <span>no</span> no</span>b<svg><text>no</text></svg>",
            ["a b", "no no no"],
        ),
        ("text<script>never closed", ["text"]),
        ("a<svg><svg></svg>no</svg>b<svg/>c<template>never closed", ["abc"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(8),
)
def test_parses_text_blocks(markup, blocks):
    assert [node.text for node in parse(markup) if node.text] == blocks


TAG_SOUP = "<p> </p> <li> <td> </tr> <div </div> <!-- --> <a href=' ' > x & <x-y> </x-y> <b id=1 </b> <svg> </svg>"


@given(st.lists(st.sampled_from(TAG_SOUP.split())))
def test_malformed_html_parses_to_valid_tree(fragments):
    nodes = parse(" ".join(fragments))
    assert all(
        node.parent < i and node.depth == nodes[node.parent].depth + 1
        for i, node in enumerate(nodes)
        if i
    )


def test_unseen_layouts(spark, model):
    extracted_df = extract_main_text(
        create_pages_df(spark, list(enumerate(LAYOUTS))), model
    )
    assert collect_sorted_rows(extracted_df) == [
        (page_id, None, ARTICLE_TEXT, len(ARTICLE_TEXT))
        for page_id in range(len(LAYOUTS))
    ]


def test_inline_and_custom_elements_become_nodes_without_splitting_their_block():
    nodes = parse(
        '<p>a<b>b</b> <i class="c">c <x-d>d</x-d></i>e<x-f><div>f</div></x-f>g<i id="open">h<p>i'
    )
    assert [(node.tag, node.parent, node.text) for node in nodes[1:]] == [
        ("p", 0, ""),
        ("#text", 1, "ab eg"),
        ("i", 2, "c"),
        ("x-d", 3, "d"),
        ("x-f", 1, ""),
        ("div", 5, ""),
        ("#text", 6, "f"),
        ("i", 2, "h"),
        ("p", 0, ""),
        ("#text", 9, "i"),
    ]
    assert (
        render_text(nodes) == "ab c de\nf\ngh\ni"
        and render_text(nodes[:3] + nodes[8:]) == "ab egh\ni"
    )


@pytest.mark.parametrize(
    "insert", BOILERPLATE_SNIPPETS, ids=range(len(BOILERPLATE_SNIPPETS))
)
@pytest.mark.parametrize("before", ["<h2>", "</article>", "of their hives"])
def test_removes_ads_comments_and_hidden_text_from_article(model, insert, before):
    assert list(
        page_texts(
            [f"<article>{ARTICLE_HTML}</article>".replace(before, insert + before)],
            model,
        )
    ) == [ARTICLE_TEXT]


@pytest.mark.parametrize(("thread", "comment"), COMMENTS, ids=range(len(COMMENTS)))
def test_adding_comments_does_not_change_extracted_text(model, thread, comment):
    for count in (1, 4, 200):
        thread_html = thread.format(comment * count)
        pages = [
            page
            for layout in LAYOUTS
            for page in (
                layout + thread_html,
                layout.replace("</ul>", f"</ul>{thread_html}"),
            )
        ]
        assert list(page_texts(pages, model)) == [ARTICLE_TEXT] * len(pages)


def test_heading_ids_and_syntax_highlighting_classes_are_not_boilerplate(model):
    section = f'<div id="cookie-recipes"><h2>Cookie recipes</h2><pre>x = 1 <i class="comment"># {FIRST_PARAGRAPH}</i></pre></div>'
    assert list(page_texts([f"<article>{ARTICLE_HTML}{section}</article>"], model)) == [
        f"{ARTICLE_TEXT}\nCookie recipes\nx = 1 # {FIRST_PARAGRAPH}"
    ]


@pytest.mark.parametrize(
    "body",
    [
        "Hi",
        "<h1>Just a title</h1>",
        "<div>soft on the roof</div>" * 30,
        f"<table>{'<tr><td>a</td><td>1</td></tr>' * 50}</table>",
        f"<h1><a href=/>Hives</a></h1><p>{FIRST_PARAGRAPH}</p><ul>{'<li><a href=/>A survey of farms</a></li>' * 6}</ul>",
        f"<header><h2>Hives</h2></header><p>{FIRST_PARAGRAPH}</p><figure><figcaption>A hive</figcaption></figure>",
    ],
    ids=range(6),
)
def test_preserves_plain_article_content(model, body):
    page = f'<nav>{NAV_LINKS}</nav><div class="cookie-notice">{COMMENT_TEXT}</div><article>{body}</article><footer>{COMMENT_TEXT}</footer>'
    assert list(page_texts([page, page.replace(body, "")], model)) == [
        render_text(parse(body)),
        "",
    ]


def test_precision_and_recall_on_held_out_starter_pages(model):
    pages = generate_starter_pages(300, seed=1)
    expected = []
    for nodes in map(parse, pages):
        labels = ["0"]
        for node in nodes[1:]:
            labels.append(node.attributes.get("data-content", labels[node.parent]))
        expected.append(
            Counter(
                render_text(
                    node for node, label in zip(nodes, labels) if label == "1"
                ).split()
            )
        )
    actual = [Counter(text.split()) for text in page_texts(pages, model)]
    true_positives = sum(
        (actual_words & expected_words).total()
        for actual_words, expected_words in zip(actual, expected)
    )
    assert true_positives >= 0.99 * max(
        sum(map(Counter.total, actual)), sum(map(Counter.total, expected))
    )


def test_edge_case_rows(spark, model):
    long_page = f"<article>{ARTICLE_HTML * 3000}</article>"
    deep_page = f"{'<div>' * 3000}<article><p>😀 {FIRST_PARAGRAPH}"
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>{NAV_LINKS}</nav>"),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (4, long_page),
        (5, deep_page),
    ]
    expected_texts = [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join([ARTICLE_TEXT] * 3000),
        f"😀 {FIRST_PARAGRAPH}",
    ]
    assert collect_sorted_rows(
        extract_main_text(create_pages_df(spark, rows), model),
        "page_id",
        "n_chars",
        "text",
    ) == [
        (page_id, len(text), text) for (page_id, _), text in zip(rows, expected_texts)
    ]
    assert (
        sample_pages(create_pages_df(spark, rows)) == [deep_page]
        and sample_pages(create_pages_df(spark, [])) == []
    )
    assert extract_main_text(create_pages_df(spark, []), model).isEmpty()


def test_preset_extracts_article_from_every_supplied_page(spark):
    expected = []
    for page_id, url, markup in collect_sorted_rows(
        presets.read_table(spark, supplied("sf0.1"), "pages")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(presets.page_texts(spark, supplied("sf0.1"))) == expected
