"""Tests for main-text extraction from HTML. All pages are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import prose
from tests.support import create_df, collect_column
from tillroll.llm.dom import Forest
from tillroll.llm.extraction import (
    decode,
    extract_texts,
    fit_extractor,
    layout_extractor,
    main_text,
)

MENU = "<ul>" + '<li><a href="/">More</a>' * 5 + "</ul>"
LAYOUTS = {
    "tags": (
        '<header><h1><a href="/">Site</a></h1><p>{other}</header><nav>{menu}</nav><main><article>'
        '{article}<div class="ad">{other}</div></article><section id="comments"><h2>Comments</h2>'
        "<p>{other}<p>{other}</section></main><aside>{other}</aside><form>{other}</form>"
        "<footer>{other}</footer>"
    ),
    "classes": (
        '<div class="cookieNotice">{other}</div><div class="menu">{menu}</div><div class="post">'
        '{article}</div><div id="sidebar"><p>{other}</p></div><div id="footer">{other}</div>'
    ),
    "odd names": '<div id="a"><p>{other}</div><article>{article}</article><div><p>{other}</div>',
    "no names": "<div>{menu}</div><div>{article}</div><div>{menu}</div><div>&copy; Site</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_unseen_layouts(layout):
    rng, pages, expected = Random(7), [], []
    for _ in range(100):
        blocks = [
            prose(rng, rng.randint(2, 90)) + "." for _ in range(rng.randint(2, 12))
        ]
        article = "<h1>A title</h1>" + "".join(f"<p>{block}</p>" for block in blocks)
        boilerplate = prose(rng, 25) + "."
        pages.append(
            LAYOUTS[layout].format(article=article, menu=MENU, other=boilerplate)
        )
        expected.append("\n".join(["A title", *blocks]))
    assert (
        np.mean(np.array(extract_texts(pages, layout_extractor())) == expected) >= 0.95
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;\n b&#233;&nbsp; <b>bo</b>ld<p>next", ["a & bé bold", "next"]),
        (
            '<script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><p title=">">z',
            ["z"],
        ),
        ("<p><b>one<br><p>two</b> on</p>tail", ["one", "two on", "tail"]),
        ("<div>a<br>b<br> <br>c<hr>d</div>", ["a b", "c", "d"]),
        (
            '<p hidden>no<p>yes <span style="display: none">no</span><button>no</button>',
            ["yes"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p><ul><li>d<li>e",
            list("abcde"),
        ),
        ("<svg/><p>after<noscript><p>no</p></noscript> all <![bogus", ["after all"]),
    ],
)
def test_parser_handles_malformed_and_hidden_markup(page, blocks):
    assert list(filter(None, Forest.parse([page]).texts)) == blocks


def test_decode_finds_highest_scoring_consistent_labeling():
    rng = np.random.default_rng(8)
    for _ in range(60):
        parents = np.array([rng.integers(max(node, 1)) for node in range(8)])
        is_text = ~np.isin(np.arange(8), parents) & (rng.random(8) < 0.8)
        log_odds = rng.normal(size=8)

        def is_consistent(keep_mask):
            has_kept_child = np.isin(np.arange(8), parents[1:][keep_mask[1:]])
            return (keep_mask <= keep_mask[parents] & (is_text | has_kept_child)).all()

        labelings = filter(
            is_consistent, map(np.array, product([False, True], repeat=8))
        )
        assert (
            decode(parents, is_text, log_odds) == max(labelings, key=log_odds.dot)
        ).all()


def test_handles_null_empty_long_and_deeply_nested_pages(spark):
    lines = [f"Line {i} of a very long article." for i in range(20_000)]
    long_page = "<article><p>" + "<p>".join(lines)
    nested_page = (
        "<div>" * 5000 + "<article><h1>Deep</h1><p>Still found, all the way down."
    )
    pages_df = create_df(
        spark,
        "html string",
        [(page,) for page in (None, "", long_page, nested_page, nested_page, MENU)],
    )
    text_col = main_text(pages_df.html, layout_extractor())
    nested_text = "Deep\nStill found, all the way down."
    assert collect_column(pages_df, text_col) == [
        "",
        "",
        "\n".join(lines),
        nested_text,
        nested_text,
        "",
    ]
    assert collect_column(pages_df.limit(0), text_col) == []


def test_extractor_learns_custom_main_text_from_annotated_pages(spark):
    page = '<article><p>skip</p></article><footer data-main="1">take</footer>'
    extractor = fit_extractor(
        create_df(spark, "html string", [(page,)] * 50 + [(None,)])
    )
    assert extract_texts([page], extractor) == ["take"]
    with pytest.raises(ValueError, match="no main text"):
        fit_extractor(create_df(spark, "html string", []))
