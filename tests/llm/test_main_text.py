"""Tests for main-text extraction. All pages here are synthetic test data."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bourselake.llm import queries
from bourselake.llm.main_text.dom import Page
from bourselake.llm.main_text.extraction import (
    default_extractor,
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from bourselake.llm.main_text.forest import DomForest
from bourselake.llm.main_text.layouts import made_up_page
from tests.llm.corpora import (
    make_df,
    keeps_clashes,
    connect_sample_database,
    with_clashing_columns,
)
from tests.llm.hand_written_pages import (
    ARTICLE,
    USER_COMMENT,
    FIRST_PARAGRAPH,
    LINKS,
    PAGES,
    SECOND_PARAGRAPH,
    STORY,
)

HAND_WRITTEN_LAYOUTS = [
    f"""<header><h1>Coast Times</h1><nav>{LINKS}</nav></header><main><article><header><h1>Harbour opens</h1></header>
        {STORY}<footer>Filed under ports</footer></article><section id=comments><h2>Comments</h2>
        <article><p>{USER_COMMENT}</p></article></section></main><aside><p>{USER_COMMENT}</aside><footer>&copy; Coast</footer>""",
    f"""<div id="cookieBanner"><p>{USER_COMMENT}</p><button>Accept</button></div><div class="site-menu">{LINKS}</div>
        <div class="wrap has-sidebar"><div class="post"><h1>Harbour opens</h1><div class="ad-slot">Buy boats</div>
        <div class="entry-content">{STORY}</div><div class="share-bar"><a href=#>Share</a></div>
        <div class="comment-list"><div class="comment"><p>{USER_COMMENT}</p></div></div></div>
        <div class="sidebar"><h3>About</h3><p>{USER_COMMENT}</p></div></div><div id="footer">Imprint</div>""",
    f"""<table><tr><td>{LINKS}<td><h1>Harbour opens</h1>{STORY}<td>{LINKS}</table><div>Coast Times 2024</div>""",
    f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3"><h1>Harbour opens</h1>{STORY}</div>
        <div class="x4">{LINKS}</div></div><form><p>Get our letter</p><input><button>Send</button></form>""",
    f"""<article><h1>Harbour opens</h1><aside>{USER_COMMENT}</aside><div style="display: none">{USER_COMMENT}</div>{STORY}
        <form><label>Your name</label><textarea>{USER_COMMENT}</textarea></form></article>""",
]


@pytest.mark.parametrize(
    "page", HAND_WRITTEN_LAYOUTS, ids=["elements", "names", "table", "bare", "insets"]
)
def test_extracts_article_from_hand_written_layouts(page):
    assert predict_main_texts([page], default_extractor()) == [ARTICLE]


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_common_site_layouts(name):
    page, main_text = PAGES[name]
    assert predict_main_texts([page], default_extractor()) == [main_text]


def test_exact_match_rate_on_held_out_layouts():
    pages, expected = zip(*map(made_up_page, range(10_000, 10_400)))
    assert (
        np.mean(
            np.array(predict_main_texts(pages, default_extractor()), object)
            == np.array(expected, object)
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            ["a bc d", "<e> &amp; é f"],
        ),
        ("<p><b>a<br>b<br> <br>c<br><p>d</p></b>", ["a b", "c", "d"]),
        (
            "<title>t</title><script>x = '</p>'</script><STYLE>p {}</STYLE><!-- <p>c -->a < b",
            ["a < b"],
        ),
        (
            "<div>a<div title='x > y'>b</div>c</span></div></div><ul><li>d<li>e<ul><li>f</ul></ul>",
            list("abcdef"),
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d<a href='cut", list("abcd")),
        ("<p>a</p><script>never closed <p>b", ["a"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    page = Page(markup)
    assert list(page.blocks([True] * len(page.tags))) == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div </div> <li> <td> <a> <br> <b\tid=x> </b> <!-- > < = ' a &".split(
                " "
            )
        )
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(
        predict_main_texts(["".join(fragments)], default_extractor())[0], str
    )


def test_decoding_drops_descendants_of_dropped_nodes():
    forest = DomForest([Page("<div><p>a</p><p>b</p></div><div><p>c</p></div>")])
    assert forest.decode(np.array([0.0, -1, 3, -2, -5, 1])) == [
        [True, True, True, False, False, False]
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["<div>", "<div>", "</div>", "<p>"]), max_size=9),
    st.integers(0, 10**6),
)
def test_decoding_finds_highest_scoring_valid_mask(tags, seed):
    page = Page("".join(tags))
    log_odds = np.random.default_rng(seed).normal(size=len(page.tags))
    masks = product([False, True], repeat=len(page.tags))
    valid_masks = (
        mask
        for mask in masks
        if all(mask[parent] for parent, keep in zip(page.parents, mask) if keep)
    )
    assert DomForest([page]).decode(log_odds) == [
        list(max(valid_masks, key=lambda mask: log_odds @ mask))
    ]


def test_extracts_expected_text_from_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "Just text.": "Just text.",
        f"<nav>{LINKS}</nav>": "",
        "<article>"
        + STORY
        * 4000: "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH, "More soon."] * 4000),
        "<div>" * 3000 + f"<article><h1>Harbour opens</h1>{STORY}": ARTICLE,
    }
    pages_df = with_clashing_columns(
        make_df(
            spark,
            [(None, page, "old") for page in cases] * 2,
            ("page_id", "html", "text"),
        )
    )
    rows = extract_main_text(pages_df).collect()
    assert len(rows) == 2 * len(cases) and all(map(keeps_clashes, rows))
    assert [(row.html or "")[:20] for row in rows if row.text != cases[row.html]] == []
    assert extract_main_text(pages_df.where("false")).collect() == []


def test_extractor_can_be_trained_on_custom_labels(spark):
    pages = [
        (
            n,
            f"<article><p>story {n}</p></article><aside><p>note {n}</p></aside>",
            f"note {n}",
        )
        for n in range(60)
    ]
    model = train_extractor(make_df(spark, pages, ("page_id", "html", "main_text")))
    assert predict_main_texts(
        ["<article><p>story x</p></article><aside><p>note x</p></aside>"], model
    ) == ["note x"]


def test_sample_main_texts_match_article_elements(spark, sample_dir):
    expected = {}
    for page_id, page in (
        connect_sample_database(sample_dir)
        .sql("SELECT page_id, html FROM pages")
        .fetchall()
    ):
        blocks = re.search("<article>(.*)</article>", page, re.S)[1].split("<p>")
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        expected[page_id] = "\n".join(filter(None, lines))
    rows = queries.page_main_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected and all(
        row.n_chars == len(row.text) for row in rows
    )
