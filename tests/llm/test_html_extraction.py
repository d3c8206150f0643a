"""Tests for main-text extraction on synthetic pages with different layouts."""

import html
import re
import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotgrid.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
)
from slotgrid.llm.html_tokens import Page
from slotgrid.llm.queries import main_texts
from tests.llm.corpus import sort_rows, prose, make_df
from tests.support import read_rows, rows_of

PAGES_SCHEMA = "page_id long, url string, html string, content string"
LAYOUTS = [
    "<header><h1>Site</h1>{menu}</header><div class='cookie-bar'>{long}</div><main><article>"
    "<header>{title}</header>{first}<aside>{long}{menu}</aside>{rest}<footer>{short}</footer>"
    "</article><section id=comments><article><p>{long}</p></article></section></main>",
    "<form id=all><div class='page has-sidebar'>{menu}<div class=post>{title}{first}"
    "<div class='adSlot'>{short}</div>{rest}</div><div class=sidebar><p>{long}</div></div></form>",
    "<div class=x1>{menu}</div><div class=x2><p>{short}</p></div><div class=x3>{title}{first}{rest}"
    "</div><div class=x4><div><b>ann</b><p>{short}</p></div><div><p>{short}</p></div></div>",
    "<table><tr><td>{menu}<td>{title}{first}{rest}<td>{menu}</tr><tr><td>{short}</table>",
]


def make_labelled_pages(seed):
    rng, rows = Random(seed), []
    for page_id, layout in enumerate(LAYOUTS * 5):
        title, first, *rest = [
            prose(rng, num_words) for num_words in (5, 40, 3, 60, 25, 2)
        ]
        page = layout.format(
            title=f"<h1 id=related-work>{title}</h1>",
            first=f"<p>{first}</p>",
            rest="\n".join(f"<p>{block}</p>" for block in rest),
            menu="<ul>" + "<li><a href='/?a>b'>Some link</a>" * 6 + "</ul>",
            short=prose(rng, 12),
            long=prose(rng, 90),
        )
        rows.append((page_id, "url", page, "\n".join([title, first, *rest])))
    return rows


def extract_texts(pages_df, weights):
    return [
        text
        for _, text in rows_of(
            extract_main_text(pages_df, weights).select("page_id", "text")
        )
    ]


@settings(max_examples=200)
@given(st.lists(st.integers(-4, 4), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    regions = [
        range(start, end)
        for end in range(len(scores) + 1)
        for start in range(end, -1, -1)
    ]
    assert find_max_subarray(scores) == max(
        regions, key=lambda region: sum(scores[i] for i in region)
    )


@pytest.mark.parametrize(
    "labels", ["content", None], ids=["given labels", "declared articles"]
)
def test_extracts_exact_articles_from_held_out_pages(spark, labels):
    weights = TokenWeights.fit(
        make_df(spark, PAGES_SCHEMA, make_labelled_pages(0)), labels
    )
    held_out = make_labelled_pages(1)
    assert extract_texts(make_df(spark, PAGES_SCHEMA, held_out), weights) == [
        row[3] for row in held_out
    ]
    assert all(
        (weights.weight(*feature) > 0) == ("words" in feature[1])
        for feature in weights.counts
    )


def test_fitting_on_labels_changes_extracted_region(spark):
    article = prose(Random(0), 200)
    comments = prose(Random(1), 150)
    page = f"<div><p>{article}</p></div><div><p>{comments}</p></div>"
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "url", page, article)] * 10)
    assert extract_texts(pages_df, TokenWeights())[0] == f"{article}\n{comments}"
    assert extract_texts(pages_df, TokenWeights.fit(pages_df, "content"))[0] == article


def test_extracts_full_articles_from_sample_and_edge_case_pages(
    spark, store, sample_dir
):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    rows = [(*row, extract_article(row[2])) for row in read_rows(sample_dir, "pages")]
    edge_case_html = "<P> a&amp;lt;b &#x1F600;\n un<i>bro</i>ken <!-- <p>no --> 1 < 2<script>'<p>'</script><br>x"
    rows += [
        (None, None, None, ""),
        (-1, "", "", ""),
        (-2, "u", "<nav>only a menu</nav>", ""),
    ]
    rows += [
        (-3, "u", edge_case_html, "a&lt;b \U0001f600 unbroken 1 < 2\nx"),
        (-4, "u", "bare", "bare"),
    ] * 2
    rows += [
        (
            -5,
            "u",
            "<article>" + "<p>same line" * 30_000,
            "\n".join(["same line"] * 30_000),
        )
    ]
    actual = rows_of(main_texts(spark, store(pages=make_df(spark, PAGES_SCHEMA, rows))))
    assert actual == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )


@pytest.mark.parametrize(
    "part", ["<a ", "<!--", "<div>", "</b>", "<script>", '<a b="', "&#1", "9"]
)
def test_parses_malformed_html_in_linear_time(part):
    start_time = time.process_time()
    page = Page("&#" + part * 50_000)
    page.blocks([True] * len(page.zones()))
    assert time.process_time() - start_time < 5
