"""Test the minimum cut against brute force, and main text extraction on synthetic pages in many layouts."""

import html
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearshelf.llm import queries
from nearshelf.llm.html_text import (
    PRIOR_WEIGHTS,
    extract_text,
    fit_classifier,
    extract_main_text,
)
from nearshelf.llm.min_cut import min_cut_labels
from tests.llm.samples import (
    sort_nulls_last,
    random_text,
    read_columns,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_sorted

FIRST, SECOND, OTHER = (
    f"{random_text(num_words, seed)}." for seed, num_words in enumerate([60, 45, 25])
)
NESTED_HTML = "<ul><li>one<li>two<li>three</ul><blockquote><p>Said so.</p></blockquote><table><tr><td>1<td>2</table>"
BODY_HTML = (
    f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><p>Yes</p>{NESTED_HTML}<p>{SECOND}</p>"
)
EXPECTED_TEXT = f"Title\n{FIRST}\nPart\nYes\none\ntwo\nthree\nSaid so.\n1\n2\n{SECOND}"
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in random_text(6, 9).split())
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS_HTML}</nav></header><main><article>{BODY_HTML}</article>
        <section id="comments"><h3>2 replies</h3><article><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
    "named": f"""<div class="cookie-notice"><p>{OTHER}</p></div><div id="page" class="has-sidebar">
        <div class="post-content">{BODY_HTML}<div class="shareBar">Share this</div></div>
        <div class="sidebar"><p>{OTHER}</p></div><div class="comment"><p>{OTHER}</p></div></div><div>{OTHER}</div>""",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{BODY_HTML}</div></div><div><div>Buy now</div></div><div>&copy; Site</div>",
    "announced": f"<article>{BODY_HTML}{LINKS_HTML}<div><h3>3 Comments</h3><p>{OTHER}</p><p>{OTHER}</p></div></article>",
    "unnamed with comments": f"""<div>{LINKS_HTML}</div><div>{BODY_HTML}</div>
        <div>{f'<div><div><a href="/u">kim</a> wrote:</div><p>{OTHER}</p></div>' * 3}</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<tr><td colspan=2>All rights reserved</table>",
    "inside a form": f'<form><div>{LINKS_HTML}</div><div id="content">{BODY_HTML}</div><label>Your name</label></form>',
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{FIRST}<span class="ad">Buy</span></p>
        <div class="advert"><p>{OTHER}</p></div><h2>Part</h2><p>Yes<p hidden>No{NESTED_HTML}<p>{SECOND}</p>
        <form><p>{OTHER}</p><textarea><p>x</p></textarea><button>Send</button></form></article>""",
    "wrapper named like furniture": f"""<div class="content-sidebar-wrap"><div class="content">{BODY_HTML}</div>
        <div class="sidebar"><p>{OTHER}</p></div></div>""",
    "inside widgets": f'<div class="widget"><div class="widget-container">{BODY_HTML}</div></div><footer>{OTHER}</footer>',
    "headline in furniture": f'<div class="popup"><h1>Join</h1><p>{OTHER}</p></div><article>{BODY_HTML}</article>',
    "states": f'<div class="menu-open"><nav>{LINKS_HTML}</nav><article class="comments-open">{BODY_HTML}</article></div>',
    "joined names": f'<main>{BODY_HTML}<ol class="commentlist"><li>{OTHER}</ol><div class="adslot">{OTHER}</div></main>',
    "section ids": f'<article><section id="legal-background">{BODY_HTML}</section></article><p id="legal">{OTHER}</p>',
    "comments as articles": f"<article>{BODY_HTML}<div>{f'<article><b>kim</b><p>{OTHER}</p></article>' * 2}</div></article>",
    "doubled article": f"<article><article>{BODY_HTML}</article></article>",
    "comments without an element": f"<article>{BODY_HTML}<h2>Comments</h2><h3>kim</h3><p>{OTHER}</p></article>",
    "teasers and a notice": f"""<main><div><p>{OTHER}</p></div><article>{BODY_HTML}</article>
        <article><h3><a href="/next">Next story</a></h3><p>{OTHER}</p></article></main>""",
}


@given(st.lists(st.integers(-5, 5), min_size=1, max_size=7), st.data())
def test_min_cut_matches_brute_force(gains, data):
    nodes = st.integers(0, len(gains) - 1)
    edges = data.draw(st.lists(st.tuples(nodes, nodes, st.integers(0, 4)), max_size=12))

    def objective(labels) -> tuple[int, int]:
        return np.dot(gains, labels) - sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), -sum(labels)

    assert tuple(min_cut_labels(gains, edges)) == max(
        product([False, True], repeat=len(gains)), key=objective
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><head><title>Site</title><script>a = '</p><p>x'</script><style>p {}</style></head>"
    assert (
        extract_main_text(
            f"{head}<body class='sidebar'><!-- <p>x</p> -->{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


def test_extracts_individually_wrapped_paragraphs():
    texts = [
        f"{random_text(num_words, num_words)}." for num_words in (80, 12, 60, 9, 70)
    ]
    assert extract_main_text(
        f"{LINKS_HTML}<div>{''.join(f'<div><p>{text}</p></div>' for text in texts)}</div>"
    ) == "\n".join(texts)


def test_comments_end_at_section_or_parent_boundary():
    start = f"<article><p>{FIRST}</p>"
    comments = f"<h2>Comments</h2><p>{OTHER}</p>"
    assert (
        extract_main_text(f"{start}{comments}<h2>More</h2><p>{SECOND}</p>")
        == f"{FIRST}\nMore\n{SECOND}"
    )
    assert (
        extract_main_text(f"{start}<div><p>Yes</p>{comments}</div><p>{SECOND}</p>")
        == f"{FIRST}\nYes\n{SECOND}"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_main_text(
            f'<div class="navbar"><h1>Site</h1>{LINKS_HTML}</div><div class="notice"><p>{OTHER}</p></div>'
        )
        == ""
    )


def test_ambiguous_block_takes_label_of_neighbors():
    ambiguous_block = '<div>see <a href="/a">the full list</a></div>'
    assert (
        extract_main_text(f"<div><p>{FIRST}</p>{ambiguous_block}<p>{SECOND}</p></div>")
        == f"{FIRST}\nsee the full list\n{SECOND}"
    )
    assert (
        extract_main_text(f"<div>{ambiguous_block}</div><div><p>{FIRST}</p></div>")
        == FIRST
    )


def test_handles_entities_whitespace_and_malformed_markup():
    page = '<ARTICLE><p title="a>b"> a&amp;b\n&lt;i&gt; <b>x</b>y&#233; 1 < 2<br>z'
    page += '<br> <br>next</i></div><p>end<a href="'
    assert extract_main_text(page) == "a&b <i> xyé 1 < 2 z\nnext\nend"


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>",
        "</b>",
        "<",
        '<a b="',
        "<!--",
        "<p>a",
        "<script>",
        "&#1",
        "1",
        "<h1 id=ad>x",
    ],
)
def test_pathological_pages_parse_in_linear_time(unit):
    start_time = time.process_time()
    extract_main_text("&#" + unit * 20_000)
    assert time.process_time() - start_time < 5


def test_extraction_handles_edge_case_rows(choppy):
    long_page = "".join(f"<p>{random_text(30, seed)}.</p>" for seed in range(3000))
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, BODY_HTML, EXPECTED_TEXT),
        (3, BODY_HTML, EXPECTED_TEXT),
        (3, BODY_HTML, EXPECTED_TEXT),
        (4, LINKS_HTML, ""),
    ]
    rows.append((5, long_page, long_page[3:-4].replace("</p><p>", "\n")))
    pages = with_conflicting_columns(
        make_df(
            choppy,
            [(*row[:2], "stale") for row in rows],
            "page_id long, html string, text string",
        )
    )
    weights = fit_classifier(pages)
    assert np.allclose(weights, list(PRIOR_WEIGHTS.values()))
    assert collect_sorted(
        extract_text(pages, weights), "page_id", "text"
    ) == sort_nulls_last((page_id, text) for page_id, _, text in rows)


def test_classifier_learns_from_semantic_markup(spark):
    page = f"<article>{LINKS_HTML}</article><aside><p>{OTHER}</p></aside>"
    fitted_weights = dict(
        zip(PRIOR_WEIGHTS, fit_classifier(make_df(spark, [(page,)], "html string")))
    )
    assert fitted_weights["linked"] > PRIOR_WEIGHTS["linked"] + 0.5


def test_query_returns_article_text(spark, medium_dir):
    expected = []
    for page_id, url, page in read_columns(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.page_texts(spark, medium_dir)) == sorted(expected)
