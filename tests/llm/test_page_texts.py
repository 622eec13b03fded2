"""Tests for the self-training text extractor. All pages not read from the pages table are synthetic."""

import html
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tillbook.llm.corpus import read_table
from tillbook.llm.html_blocks import parse_leaf_blocks
from tillbook.llm.jobs import page_texts

SCHEMA = "page_id long, url string, html string"
ARTICLE_HTML = "<h1>The head</h1><p>First paragraph of the story, which goes on for a while.<h2>More</h2><p>Last one.</p>"
ARTICLE_TEXT = "The head\nFirst paragraph of the story, which goes on for a while.\nMore\nLast one."
MISLEADING_MARKUP_CASES = {
    f'<article class="post category-social">{ARTICLE_HTML}</article>': ARTICLE_TEXT,
    '<article class="post category-social"><p>Only this one sentence.</p></article>': "Only this one sentence.",
    f'<nav><a href=/>Home</a></nav><main><article class="post tag-cookies">{ARTICLE_HTML}</article></main>': ARTICLE_TEXT,
    f'<div class="layout sidebar-right"><article>{ARTICLE_HTML}</article><aside><p>About us.</aside></div>': ARTICLE_TEXT,
    f'<article>{ARTICLE_HTML}<section id="related-work"><h2>Related work</h2><p>Others tried it.</section></article>': (
        f"{ARTICLE_TEXT}\nRelated work\nOthers tried it."
    ),
}
OTHER_MARKUP_CASES = {
    f"<div role=banner>Site</div><main><div><article>{ARTICLE_HTML}</article></div><section id=comments><article>"
    "<p>A reader writes a long and thoughtful reply here.</article></section></main><footer>Legal.</footer>": ARTICLE_TEXT,
    f"<div id=topMenu><a href=/>Home</a></div><div class='col text'>{ARTICLE_HTML}</div>"
    "<div class=sidebar><p>Something else that you may like.</div><div class=cookies>We use cookies.</div>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<div class=related-stories><h3>Read on</h3><a href=/>Another story</a></div>"
    "<div class=ad-leaderboard>Buy this now.</div><div class=user-comments><p>I disagree.</div></article>": ARTICLE_TEXT,
    '<article><h1>Head</h1><p>One <span class="ad">Buy!</span>two<ins class="ad">Sale</ins> three.</p></article>': (
        "Head\nOne two three."
    ),
    '<article><h1>Head</h1><p>Se<span hidden>cret</span>en.<div hidden class="x">Draft.</div></article>': "Head\nSeen.",
    "<article><h1>Head</h1><p>The <acronym>UN</acronym> met in <x-place>Bern</x-place> today.</p></article>": (
        "Head\nThe UN met in Bern today."
    ),
    None: "",
}


def extract_article_text(page: str) -> str:
    blocks = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_extracts_exact_article_text_with_or_without_semantic_markup(
    spark, sample_dir, tmp_path, tag
):
    pages_df = read_table(spark, sample_dir, "pages")
    cases = MISLEADING_MARKUP_CASES | OTHER_MARKUP_CASES
    expected = {
        row.page_id: extract_article_text(row.html) for row in pages_df.collect()
    }
    expected |= {-1 - index: text for index, text in enumerate(cases.values())}
    cases_df = table(
        spark, [(-1 - index, None, page) for index, page in enumerate(cases)], SCHEMA
    )
    retagged_df = pages_df.withColumn(
        "html", F.replace("html", F.lit("article>"), F.lit(f"{tag}>"))
    )
    retagged_df.unionByName(cases_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    extracted_rows = page_texts(spark, str(tmp_path)).collect()
    assert {row.page_id: row.text for row in extracted_rows} == expected
    assert all(row.n_chars == len(row.text) for row in extracted_rows)


@pytest.mark.parametrize("page", MISLEADING_MARKUP_CASES)
def test_class_and_id_heuristics_alone_misclassify_content_as_boilerplate(page):
    assert any(
        block.element.zone == "chrome" and block.text in MISLEADING_MARKUP_CASES[page]
        for block in parse_leaf_blocks(page)
    )


def test_empty_table(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert page_texts(spark, str(tmp_path)).count() == 0
