import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from partpulse.llm.extraction import (
    TokenWeights,
    find_best_region,
    extract_text,
    fit_weights,
    extract_main_texts,
)
from partpulse.llm.queries import page_texts, read_table
from partpulse.llm.zones import UNMARKED
from tests.llm import layouts
from tests.llm.texts import prose
from tests.support import to_multiset, frame

# All pages in this module are synthetic test data.
FIRST, SECOND, ASIDE = (prose(random.Random(seed), 40) for seed in range(3))
LINKS_HTML = "<ul>" + '<li><a href="/">Some link</a></li>' * 6 + "</ul>"
STORY_HTML = f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY_TEXT = f"The title {FIRST} {SECOND}"


def extract_page_text(page, weights=TokenWeights()):
    return next(extract_main_texts([page], weights))


@given(st.lists(st.integers(-5, 5)))
def test_find_best_region_returns_maximum_subarray(scores):
    start, end = find_best_region(scores)
    sums = (sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1))
    assert sum(scores[start:end]) == max(sums)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{STORY_HTML}</article>{ASIDE}",
        f"<div>{LINKS_HTML}</div><div>{STORY_HTML}</div><div>{LINKS_HTML}</div><div>All rights reserved</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{STORY_HTML}<td>{LINKS_HTML}</table>",
        f'<main>{STORY_HTML}<section id="userComments"><article><p>{ASIDE * 9}</article></section>',
        f'<body class="sidebar"><form><div class="has-ads">{STORY_HTML}</div><aside>{ASIDE}</aside>',
        f'<article><header><h1>The title</h1></header><p>{FIRST}<p class="ad">{ASIDE}<p>{SECOND}'
        f"<form><label>{ASIDE}</label></form><footer>{ASIDE}</footer></article>",
        f'<div role="dialog">{ASIDE}</div><p hidden>{ASIDE}</p><div>{STORY_HTML}</div>{LINKS_HTML}'
        "<article>A teaser</article>",
        f'<script>"</p>{ASIDE}"</script><!-- <p>{ASIDE} --><STYLE>p{{}}</STYLE>{STORY_HTML}<script>x',
    ],
    ids=range(8),
)
def test_extracts_article_without_boilerplate(page):
    assert extract_page_text(page) == STORY_TEXT


def test_only_block_tags_insert_a_space():
    page = '<article><p> un<b title="a>b">bro</b>ken\n\t&amp;lt; 1 < 2<br>&#x1F600;&eacute;<p>Ok.'
    assert extract_page_text(page) == "unbroken &lt; 1 < 2 😀é Ok."


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<div>", "</i>", "<script ", "9"]
)
def test_handles_long_malformed_markup(unit):
    assert extract_page_text(f"<article>{STORY_HTML}&#{unit * 100_000}").startswith(
        STORY_TEXT
    )


def test_weights_from_labelled_pages_generalize_to_unmarked_pages(spark):
    lines = "".join(f"<div>line {number}</div>" for number in range(30))
    labelled = [
        (i, f"{LINKS_HTML}<article>{lines}</article>{LINKS_HTML}") for i in range(50)
    ]
    weights = fit_weights(frame(spark, labelled, page_id="bigint", html="string"))
    assert weights.score(UNMARKED, "li") < weights.score(UNMARKED, "div") < 0
    assert (
        0
        < weights.score(UNMARKED, "link words")
        < weights.score(UNMARKED, "few loose words")
    )
    unmarked = f"{LINKS_HTML}{lines}{LINKS_HTML}"
    text = " ".join(f"line {number}" for number in range(30))
    assert extract_page_text(unmarked, weights) == text != extract_page_text(unmarked)


def test_learned_container_penalty_excludes_unmarked_comments(spark):
    comments = f"<div><p>{ASIDE}</p></div>" * 5
    body = f"<p>{FIRST}</p><p>{SECOND}</p>"
    labelled = [
        (i, f'<article>{body}</article><div id="comments">{comments}')
        for i in range(50)
    ]
    weights = fit_weights(frame(spark, labelled, page_id="bigint", html="string"))
    assert (
        extract_page_text(f"<div>{STORY_HTML}</div><div>{comments}</div>", weights)
        == STORY_TEXT
    )
    # Without a headline, only the container penalty separates the comments from the main text.
    unmarked = f"<div>{body}</div><div>{comments}</div>"
    assert (
        extract_page_text(unmarked, weights)
        == f"{FIRST} {SECOND}"
        != extract_page_text(unmarked)
    )


@pytest.mark.parametrize("text_column", [None, "truth"])
def test_held_out_accuracy_for_every_layout(spark, text_column):
    training_pages = (
        layouts.page(layout, seed) for layout in layouts.LAYOUTS for seed in range(30)
    )
    rows = [(page_id, *page) for page_id, page in enumerate(training_pages)]
    pages = frame(spark, rows, page_id="bigint", html="string", truth="string")
    weights = fit_weights(pages, text_column=text_column)
    for layout in layouts.LAYOUTS:
        held_out = [layouts.page(layout, seed) for seed in range(100, 200)]
        assert (
            sum(extract_page_text(page, weights) == text for page, text in held_out)
            >= 90
        ), layout


def test_ground_truth_text_labels_unmarked_pages(spark):
    rows = [(seed, *layouts.page("anonymous", seed)) for seed in range(10)]
    pages = frame(spark, rows, page_id="bigint", html="string", truth="string")
    assert (
        fit_weights(pages, text_column="truth").counts and not fit_weights(pages).counts
    )


def test_extracts_cjk_text_without_spaces():
    paragraphs = ["これは本文です" * 20, "次の段落も本文です" * 20]
    body = "".join(f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs)
    page = f"<div>{body}</div>{LINKS_HTML}<div><p>All rights are reserved</p></div>"
    assert extract_page_text(page) == " ".join(paragraphs)


def test_handles_edge_case_rows(spark):
    long_text = " ".join([FIRST] * 5_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p></p>", ""),
        (4, "Plain", "Plain"),
    ] * 2
    cases.append((5, f"<article>{f'<p>{FIRST}' * 5_000}", long_text))
    pages = frame(spark, cases, page_id="bigint", html="string").withColumn(
        "text", lit(0)
    )
    result_df = extract_text(pages, fit_weights(pages)).select(
        "page_id", "text", "n_chars"
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (i, text, len(text)) for i, _, text in cases
    )
    assert extract_text(pages.limit(0), fit_weights(pages.limit(0))).collect() == []


def test_query_returns_the_article_of_every_sample_page(spark, corpus_dir):
    expected = []
    for page_id, url, page_html in read_table(spark, corpus_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, corpus_dir).collect()) == to_multiset(expected)
