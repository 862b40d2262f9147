"""Tests for main-text extraction, using synthetic well-formed and malformed HTML."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import read_rows, table
from tillbook.llm import queries
from tillbook.llm.decision_tree import fit_tree
from tillbook.llm.html_blocks import extract_text_blocks
from tillbook.llm.html_extraction import (
    default_tree,
    extract_main_text,
    main_text,
    train_tree,
)
from tillbook.llm.labelled_pages import generate_labelled_pages

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "html": pa.string(), "text": pa.string()}
)
LONG_PARAGRAPH = " ".join(
    ["The harbour was rebuilt over many winters by the people who fished from it."] * 4
)
COMMENT_TEXT = " ".join(
    ["I for one never believed a word of it and I told them so."] * 3
)
ARTICLE_HTML = f"<h1>A new harbour</h1><p>{LONG_PARAGRAPH}</p><h2>Costs</h2><p>It was dear.</p><p>{LONG_PARAGRAPH}</p>"
ARTICLE_TEXT = f"A new harbour {LONG_PARAGRAPH} Costs It was dear. {LONG_PARAGRAPH}"
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "Sport")
)
LAYOUTS = {
    "elements": f"""<header><h1>The Daily Tide</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}<aside>Buy boats now</aside></article>
        <section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>
        <form><p>Sign up for our letter</p><input></form><footer>{COMMENT_TEXT}</footer>""",
    "classes": f"""<div class="cookieBanner"><p>{COMMENT_TEXT}</p></div><ul class="menu">{LINKS}</ul>
        <div class="page with-sidebar"><div class="post-body">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div><div id="footer">All rights kept</div>""",
    "bare": f"""<div><ul>{LINKS}</ul></div><div>Half price on all nets this week</div>
        <div>{ARTICLE_HTML}</div><div><div><a href="/u">Ann</a> said</div><div><p>{COMMENT_TEXT}</p></div></div>
        <div>Printed in the harbour town</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul></td><td>{ARTICLE_HTML}</td></tr>
        <tr><td>Printed in the harbour town</td></tr></table>""",
    "comments within": f"""<nav>{LINKS}</nav><article>{ARTICLE_HTML}<section id="comments"><h2>Replies</h2>
        <article><p>{COMMENT_TEXT}</p></article></section></article>""",
    "form around all": f"""<form><ul id="nav">{LINKS}</ul>
        <div id="content">{ARTICLE_HTML.replace("h1", "h2")}</div><div id="footer">Ours</div></form>""",
    "flat": f"<ul>{LINKS}</ul>{ARTICLE_HTML}<footer>Printed in the harbour town</footer>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    page = (
        f"<html><head><title>Tide</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert main_text(page, default_tree()) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "inset",
    [
        "<table><tr><th>Year</th><th>Boats</th></tr><tr><td>1901</td><td>40</td></tr></table>",
        '<div class="highlight"><pre>Year Boats\n1901 40</pre></div>',
    ],
)
def test_preserves_tables_and_code_blocks_in_article(inset):
    page = f"<nav>{LINKS}</nav><article>{ARTICLE_HTML}{inset}<p>{LONG_PARAGRAPH}</p></article><footer>Ours</footer>"
    assert (
        main_text(page, default_tree())
        == f"{ARTICLE_TEXT} Year Boats 1901 40 {LONG_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a &amp;\n b&#233;&lt;p&gt;</p><P>c<br>d", ["a & bé<p>", "c d"]),
        ("<p>un<b>bro</b>ken</p>", ["unbroken"]),
        (
            '<script>x = "</p><p>no";</script><style>p {}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        ('<p title="a > b">1 < 2</p></div></p>', ["1 < 2"]),
        ('<p hidden>no</p><div style="display: none"><p>no</div><svg/>yes', ["yes"]),
        ("<![odd]>yes<script>never closed", ["yes"]),
    ],
)
def test_extracts_visible_text_blocks(markup, texts):
    assert [text for text, _ in extract_text_blocks(markup)] == texts


def test_block_features_include_adjacent_blocks():
    _, (_, features), _ = extract_text_blocks(
        '<p>a b c</p><p>d <a href="/">e</a></p><a href="/">f</a>'
    )
    assert features[:6] == (2, 0.5, 3, 0, 1, 1)


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>x", "<b>x<p>", "</i>", "<a b='", "9"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert isinstance(main_text("&#" + piece * 30_000, default_tree()), str)


def test_accuracy_on_held_out_layouts():
    is_correct = [
        default_tree().predict(features) == (text in article)
        for page, article in generate_labelled_pages(150, seed=1)
        for text, features in extract_text_blocks(page)
    ]
    assert np.mean(is_correct) > 0.98


def test_tree_learns_feature_interaction():
    features = np.array([(x, y) for x in range(6) for y in range(6)])
    labels = (features[:, 0] > 1) & (features[:, 1] < 3)
    assert list(map(fit_tree(features, labels, 2, 1).predict, features)) == list(labels)


def test_trains_on_custom_labelled_data(spark):
    page = '<p>kept</p><p><a href="/">also kept</a></p><p>one two three four five</p>'
    labelled_df = spark.createDataFrame(
        [(page, "kept also kept")] * 6, ["html", "main_text"]
    )
    assert main_text(page, train_tree(labelled_df)) == "kept also kept"


def test_handles_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{LONG_PARAGRAPH}</p>' * 5_000}</article>"
    rows = [
        (1, None, "old"),
        (2, ""),
        (None, f"<nav>{LINKS}</nav>"),
        (4, long_page),
        (2, ""),
    ]
    actual = extract_main_text(table(spark, PAGES_SCHEMA, rows)).collect()
    assert len(actual) == 5
    texts = {row.page_id: row.text for row in actual}
    assert texts == {1: "", 2: "", None: "", 4: " ".join([LONG_PARAGRAPH] * 5_000)}
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_articles_from_generated_pages(spark, corpus_dir):
    actual = {
        row.page_id: row for row in queries.page_texts(spark, corpus_dir).collect()
    }
    for page in read_rows(corpus_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual.pop(page["page_id"]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
    assert not actual
