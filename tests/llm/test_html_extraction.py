"""Tests for main-text extraction from HTML. All pages and reader comments here are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm import queries
from quoteloom.llm.decision_tree import predict_row, fit_tree
from quoteloom.llm.html_blocks import FEATURES, extract_blocks
from quoteloom.llm.html_examples import generate_example_pages
from quoteloom.llm.html_extraction import (
    get_built_in_tree,
    extract_main_text,
    fit_block_tree,
    extract_page_text,
)
from tests.builders import collect_rows
from tests.llm.helpers import make_df, prose, read_table_rows, with_conflicting_columns

FIRST = prose(1, 60)
SECOND = prose(2, 45)
ASIDE = prose(3, 30)
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
BODY_HTML = f"<h1>The title</h1><p>{FIRST}<p>Short.</p><h2>More</h2><p>{SECOND}</p>"
EXPECTED_TEXT = f"The title\n{FIRST}\nShort.\nMore\n{SECOND}"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav><ul>{MENU_HTML}</ul></nav></header><main><article>{BODY_HTML}
        <footer>Filed under things</footer></article></main><aside>{ASIDE}</aside><footer>{ASIDE}</footer>""",
    "class names": f"""<div id=topMenu><ul>{MENU_HTML}</ul></div><div class='cookie-bar'>{ASIDE}</div>
        <div class="entry-content">{BODY_HTML}<p class="ad">{ASIDE}</p></div><div class="right sidebar">{ASIDE}</div>""",
    "bare": f"<div><ul>{MENU_HTML}</ul></div><div>{BODY_HTML}</div><div>All rights reserved.</div>",
    "flat": f"<p>My site<ul>{MENU_HTML}</ul>{BODY_HTML}<ul>{MENU_HTML}</ul><p>All rights reserved.",
    "divs as paragraphs": f"<div><ul>{MENU_HTML}</ul></div><div><div>{EXPECTED_TEXT.replace(chr(10), '</div><div>')}</div></div>",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{BODY_HTML}<tr><td>All rights reserved.</table>",
    "more comments than article": f"""<article>{BODY_HTML}<section id="comments"><h2>Comments</h2>
        {f'<article><div class="content">{ASIDE}</div></article>' * 9}</section></article>""",
    "page inside a form": f'<form><div class="has-sidebar"><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article></div></form>',
    "unseen parts": f"""<title>Tab</title><STYLE>p > a {{}}</STYLE><article>{BODY_HTML}<script>var end = "</p>";</script>
        <!-- <p>old</p> --><p hidden>{ASIDE}</p><div style="display: none">{ASIDE}</div><svg><text>x</text></svg>
        <form><p>{ASIDE}</p><button>Send</button></form></article>""",
}


@pytest.fixture(scope="module")
def tree():
    return get_built_in_tree()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(tree, layout):
    assert extract_page_text(LAYOUTS[layout], tree) == EXPECTED_TEXT


def test_keeps_unlinked_text_in_marked_article_regardless_of_adjacent_blocks(tree):
    word_counts = (1, 3, 8, 15, 40, 500)
    link_densities = (0, 0.5, 1)
    for word_count, *adjacent_features, is_heading in product(
        word_counts,
        (0, *word_counts),
        link_densities,
        (0, *word_counts),
        link_densities,
        (False, True),
    ):
        assert predict_row(
            tree, (word_count, 0, *adjacent_features, is_heading, 1, 0.01, True)
        )
        assert not predict_row(
            tree, (word_count, 0, *adjacent_features, is_heading, -1, 0.9, True)
        )


def test_decodes_entities_normalizes_whitespace_and_strips_inline_markup(tree):
    html = '<article><p title="a > b"> caf&eacute;\n &amp;amp;&nbsp;<b>t</b>ea &#x1F642; 1 < 2 <br>next</p></article>'
    assert extract_page_text(html, tree) == "café &amp; tea 🙂 1 < 2\nnext"


def test_block_features_include_adjacent_blocks():
    texts, features = extract_blocks(
        '<p><a href="/">ab</a></p><p>one two <a href="/">six</a> four</p><p>a b c</p>'
    )
    assert texts == ["ab", "one two six four", "a b c"]
    assert dict(zip(FEATURES[:6], features[1])) == {
        "words": 4,
        "link_density": 3 / 16,
        "previous_words": 1,
        "previous_link_density": 1,
        "next_words": 3,
        "next_link_density": 0,
    }


def test_accuracy_on_held_out_pages(tree):
    is_correct = [
        predict_row(tree, features) == (block in text.split("\n"))
        for html, text in generate_example_pages(seed=1)
        for block, features in zip(*extract_blocks(html))
    ]
    assert np.mean(is_correct) > 0.97


def test_decision_tree_learns_two_feature_rule():
    features = np.random.default_rng(0).integers(10, size=(400, 3))
    labels = (features[:, 0] > 3) & (features[:, 2] < 6)
    fitted_tree = fit_tree(features, labels)
    assert [predict_row(fitted_tree, row) for row in features] == labels.tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<|>|</|<!|<![|<!--|-->|p|a|li|td|script|svg|hidden|=|'|\"|/|&#|9|;|x| ".split(
                "|"
            )
        )
    )
)
def test_extract_blocks_handles_malformed_html(fragments):
    texts, _ = extract_blocks("".join(fragments))
    assert all(text == " ".join(text.split()) != "" for text in texts)


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<div>", '<p x="', "</b>", "&#99999"], ids=repr
)
def test_parses_large_malformed_html_in_one_pass(tree, piece):
    assert extract_page_text(
        f"<article><p>{FIRST}</p></article>" + piece * 50_000 + "9" * 5_000, tree
    ).startswith(FIRST)


def test_extract_main_text_handles_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{FIRST}</p>' * 3_000}<div>End.</div></article>"
    pages = [
        (0, None),
        (1, ""),
        (2, "<nav>only a menu</nav>"),
        (3, BODY_HTML),
        (3, BODY_HTML),
        (None, long_page),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, pages, page_id=pa.int64(), html=pa.string())
    )
    pages_df = pages_df.withColumnRenamed("key", "text")
    actual = collect_rows(extract_main_text(pages_df), "page_id")
    assert [row["text"] for row in actual] == [
        f"{FIRST}\n" * 3_000 + "End.",
        "",
        "",
        "",
        EXPECTED_TEXT,
        EXPECTED_TEXT,
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_fit_block_tree_learns_from_custom_labels(spark):
    menu_examples = [
        (f"<ul>{MENU_HTML}</ul><p>{prose(seed, 20)}</p>", "Home\nNews\nAbout us")
        for seed in range(5)
    ]
    labelled_df = make_df(
        spark, [*menu_examples, (None, None)], html=pa.string(), text=pa.string()
    )
    assert (
        extract_page_text(menu_examples[0][0], fit_block_tree(labelled_df))
        == "Home\nNews\nAbout us"
    )
    assert (
        extract_page_text(
            f"<nav>Menu</nav>{BODY_HTML}", fit_block_tree(labelled_df.limit(0))
        )
        == f"Menu\n{EXPECTED_TEXT}"
    )


def test_page_texts_query_returns_article_for_every_page(spark, data_dir):
    def extract_article_text(html):
        parts = re.split(
            "<[^>]*>", html[html.index("<article>") : html.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )

    actual = collect_rows(queries.page_texts(spark, data_dir))
    assert {row["page_id"]: row["text"] for row in actual} == {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table_rows(data_dir, "pages")
    }
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
