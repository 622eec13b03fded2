"""Test HTML main-text extraction. All pages are synthetic."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, table
from tests.support import values
from tillbook.llm.html_blocks import parse_leaf_blocks, blocks_to_lines
from tillbook.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extraction_model,
)
from tillbook.llm.html_features import extract_block_features
from tillbook.llm.page_layouts import generate_synthetic_page, generate_synthetic_pages

SCHEMA = "page_id long, html string, main_text string"


def page(seed: int, paragraphs: int = 4) -> tuple:
    """Build a page with no semantic tags or known class names, so only a trained model can find its article."""
    lines = [
        generate_text(seed * 10_000 + n, 1 + (seed + 7 * n) % 30, "ös")
        for n in range(paragraphs)
    ]
    menu = "".join(f"<li><a href='/'>{generate_text(n, 1)}</a>" for n in range(3))
    article = "".join(f"<p>{line}" for line in lines)
    html = f"<ul>{menu}</ul><div class=inhalt>{article}</div><div class=leser><p>{generate_text(seed, 60)}</p></div>"
    return seed, html, "\n".join(lines)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>f &amp; &#233;&nbsp;&lt;p&gt;",
            ["a bc d e", "f & é <p>"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>c --><P>kept',
            ["kept"],
        ),
        (
            '<div title="a > b">one<div>two</div>three</div></span></div>',
            ["one", "two", "three"],
        ),
        ("<p>1 < 2<hr>next<p class='cut", ["1 < 2", "next"]),
        ("<svg/><p>seen<script>never closed", ["seen"]),
        ("<p>a<div>b</div>c</p>d", ["a", "b", "c", "d"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
    ],
    ids=[
        "inline",
        "unseen",
        "nested",
        "cut off",
        "unclosed",
        "stray end",
        "deep",
        "huge reference",
    ],
)
def test_parses_leaf_blocks(html, blocks):
    assert [block.text for block in parse_leaf_blocks(html)] == blocks


@pytest.mark.parametrize(
    ("html", "main"),
    [
        (
            "<form><p>sign in<article><p>story<form><p>vote</form></article></form>",
            ["story"],
        ),
        (
            "<div class='content-sidebar-wrap'><main><p>story</main><aside>links</aside></div>",
            ["story"],
        ),
        (
            "<main><p>story<div class='comments'><article><p>remark</article></div></main>",
            ["story"],
        ),
        ("<div hidden><main><p>draft</main></div>", []),
    ],
    ids=["page in a form", "page in a layout box", "article among comments", "hidden"],
)
def test_detects_main_content_inside_page_wrapper(html, main):
    assert [
        block.text for block in parse_leaf_blocks(html) if block.element.zone == "main"
    ] == main


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;x",
                "<p",
                "</p>",
                "<li>",
                "<a>",
                "<!--",
                "<script>",
                "</div>",
                "<div>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    blocks = parse_leaf_blocks("".join(fragments))
    assert all(block.text and block.text == block.text.strip() for block in blocks)
    assert len(extract_block_features(blocks)) == len(blocks)


def test_extracts_held_out_and_edge_case_pages(spark):
    training_rows = [page(n) for n in range(40)] + [
        (1, None, "text"),
        (2, "<p>text", None),
    ]
    model = train_extraction_model(table(spark, training_rows, SCHEMA))
    rows = [page(n) for n in (100, 101, 101, 120)] + [page(102, paragraphs=3_000)]
    rows += [(None, None, ""), (1, "", ""), (2, "<html></html>", "")]
    extracted_df = extract_main_text(
        table(spark, rows, SCHEMA).selectExpr("*", "1 AS text"), model
    )
    assert [
        text == expected for text, expected in values(extracted_df, "text", "main_text")
    ] == [True] * len(rows)
    assert extract_main_text(table(spark, [], SCHEMA), model).count() == 0


def test_markup_labels_exclude_boilerplate(spark):
    semantic_html = "<header>site</header><article><header><h1>head</h1></header><p>body<div class='ad'>buy</div></article>"
    pages_df = table(
        spark, [(1, semantic_html, None), (2, "<p>unmarked", None)], SCHEMA
    )
    assert values(label_by_markup(pages_df), "main_text") == [("head\nbody",)]


def test_training_on_empty_table_raises(spark):
    with pytest.raises(ValueError, match="no labelled page"):
        train_extraction_model(table(spark, [], SCHEMA))


def test_trains_on_long_pages_despite_heavily_duplicated_page(spark):
    long_pages = [
        (n, html * 125, "\n".join([text] * 125))
        for n, html, text in map(page, range(4))
    ]
    training_df = table(spark, long_pages, SCHEMA)
    model = train_extraction_model(
        training_df.union(table(spark, [(9, "<p>x", "x")] * 20_000, SCHEMA)),
        max_pages=5,
    )
    assert values(
        extract_main_text(table(spark, [page(7, 20)], SCHEMA), model), "text"
    ) == [page(7, 20)[2:]]


def test_decoding_matches_brute_force_and_meets_accuracy_threshold(spark):
    model = train_extraction_model(generate_synthetic_pages(spark, 600))
    held_out = [
        (seed, *generate_synthetic_page(seed).values()) for seed in range(5_000, 5_400)
    ]
    extracted_rows = extract_main_text(table(spark, held_out, SCHEMA), model).collect()
    actual, expected = (
        {line for row in extracted_rows for line in row[name].split("\n")}
        for name in ("text", "main_text")
    )
    assert len(actual & expected) > 0.95 * len(actual | expected)

    short_pages = [row for row in extracted_rows if row.n_blocks <= 12]
    for row in short_pages:
        blocks = parse_leaf_blocks(row.html)
        block_scores = [
            sum(model.weights.get(name, 0) for name in features)
            for features in extract_block_features(blocks)
        ]

        def score_labels(labels: tuple) -> float:
            transition_score = sum(
                model.transitions[pair] for pair in itertools.pairwise(labels)
            )
            return transition_score + sum(itertools.compress(block_scores, labels))

        best_labels = max(
            itertools.product((0, 1), repeat=len(blocks)), key=score_labels
        )
        assert row.text == "\n".join(
            blocks_to_lines(itertools.compress(blocks, best_labels))
        )
    assert len(short_pages) > 5
