"""Tests for article extraction from synthetic HTML pages."""

from __future__ import annotations

import html
import math
import re

import pytest

from churnhouse.llm import queries
from churnhouse.llm.html_extraction import (
    composite_density,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import (
    random_text,
    read_table_rows,
    to_sorted_tuples,
    with_conflicting_columns,
)

FIRST = random_text(1, 80)
SECOND = random_text(2, 60)
NOISE = random_text(3, 15)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>No.</p><p>{SECOND}</p>"
STORY_TEXT = f"Title {FIRST} No. {SECOND}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 3)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS = (
    '<section id="comments">'
    + f"<article><p>{random_text(4, 300)}</p></article>" * 5
    + "</section>"
)
BOILERPLATE = (
    f'<header><h1>Site</h1></header><nav>{LINKS}</nav><div class="cookieNotice">{NOISE}</div><aside>{NOISE}</aside>'
    f'<div class="top-ad">{NOISE}</div><form><label>{NOISE}</label><input><button>Go</button></form>{COMMENTS}'
    f'<div role="contentinfo">{NOISE}</div><p hidden>{NOISE}</p><p style="display: none">{NOISE}</p>'
    f'<script>write("<p>{NOISE}</p>")</script><style>p {{}}</style><!-- <p>{NOISE}</p> --><footer>{NOISE}</footer>'
)

LAYOUTS = {
    "article": f"<html><head><title>Tab</title></head><body>{BOILERPLATE}<article>{STORY}</article>{BOILERPLATE}</body>",
    "furniture in the article": f"<article>{STORY}{BOILERPLATE}<div>{LINKS}</div></article>",
    "long unmarked comments": f"<article>{STORY}</article><div>{f'<p>{random_text(6, 400)}</p>' * 9}</div>",
    "main beside a teaser": f"<main><div>{STORY}</div></main><article><h2>More</h2><p>{NOISE}</p></article>",
    "plain containers": f"{BOILERPLATE}<div><div>{STORY}</div></div>{BOILERPLATE}",
    "no hints at all": f'<div>{LINKS}</div><div>{STORY}</div><div>2020 <a href="/">Home</a> <a href="/a">Us</a></div>',
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>Page 1 <a href='/2'>next page</a></table>",
    "no container": f"<title>Tab</title>{LINKS}{STORY}",
    "two parts": f"<div><h1>Title</h1><p>{FIRST}<p>No.</div><div>{LINKS}</div><div><p>{SECOND}</div>",
    "title apart": f"{LINKS}<div><h1>Title</h1><div><p>{FIRST}</p><p>No.</p><p>{SECOND}</p></div></div>",
    "line breaks": f"<div>{LINKS}</div><div>Title<br>{FIRST}<br/>No.</br>{SECOND}</div>",
    "misleading wrappers": f'<form><div class="with-sidebar"><div>{STORY}</div><aside>{NOISE}</aside></div></form>',
    "misleading names": f'<article class="tag-ads">{STORY.replace("<h1>", "<h1 id=cookies>")}</article>{COMMENTS}',
    "sections": f"<main><h1>Title</h1><section><p>{FIRST}<p>No.</section><section><p>{SECOND}</section></main>",
    "unclosed": f"<nav>{LINKS}</nav><article><h1>Title</h1><p><b>{FIRST}<br><p><i>No.</span><p>{SECOND}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == STORY_TEXT


def test_normalizes_entities_whitespace_and_inline_markup():
    page = '<p title="a > b"> Fi<b>sh</b>\n\t&amp;&nbsp; <a href="/">chips</a>&#x21; &lt;p&gt; 1 < 2</p>caf&eacute;'
    assert main_text(page) == "Fish & chips! <p> 1 < 2 café"


def test_keeps_short_title_before_very_long_paragraph():
    assert (
        main_text(f"{LINKS}<div><h1>Hi</h1><p><b>{random_text(5, 50_000)}</div>")
        == f"Hi {random_text(5, 50_000)}"
    )


def test_keeps_lead_paragraph_next_to_densest_container():
    page = f"{LINKS}<div><p>{SECOND}</p><div>{f'<p>{FIRST}</p>' * 6}</div><p>Print</p></div>"
    assert main_text(page) == " ".join([SECOND, *[FIRST] * 6])


def test_keeps_both_blocks_with_equal_density():
    assert (
        main_text(f"<div>{FIRST}</div>{LINKS}<div>{FIRST}</div>") == f"{FIRST} {FIRST}"
    )


def test_composite_density_matches_published_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 2, base)
    )
    assert composite_density(100, 4, 0, 0, 0.25) > composite_density(
        100, 4, 20, 2, 0.25
    )
    assert composite_density(100, 4, 100, 4, 0.25) == 0


@pytest.mark.parametrize("markup", ["<div>", "</p>", "<![bogus]><?x?><!x>", "<b><p>"])
def test_handles_pathological_markup(markup):
    assert main_text(markup * 20_000 + "text<script>unfinished") == "text"


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, BOILERPLATE),
        (None, "bare text"),
        (4, STORY),
        (4, STORY),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text computed"
    )
    expected_texts = ["", "", "", "bare text", STORY_TEXT, STORY_TEXT]
    assert to_sorted_tuples(extract_main_text(pages)) == to_sorted_tuples(
        (*row, text, "computed") for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def article(page):
    markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())


def test_density_finds_sample_articles_without_article_or_nav_tags(sample_dir):
    for row in read_table_rows(sample_dir, "pages"):
        assert main_text(
            re.sub("<(/?)(article|nav)>", r"<\1div>", row["html"])
        ) == article(row["html"])


def test_query_returns_article_text_for_each_sample_page(spark, sample_dir):
    expected_rows = [
        (row["page_id"], row["url"], article(row["html"]))
        for row in read_table_rows(sample_dir, "pages")
    ]
    assert to_sorted_tuples(
        queries.html_extraction(spark, sample_dir)
    ) == to_sorted_tuples((*row, len(row[2])) for row in expected_rows)
