import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    collect_and_check_passthrough,
)
from tillhouse.llm.html_extraction import (
    find_max_score_region,
    extract_main_text,
    label_declared_articles,
    fit_weights,
)

# All test pages are synthetic.
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
CHATTER = generate_text(3, 40)
MENU = "<ul>" + "<li><a href='/x'>Another page here</a>" * 6 + "</ul>"
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\n{SECOND}"
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"

PAGES = {
    "declared article": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><aside>{CHATTER}</aside>"
        f"<form><p>{CHATTER}</form><footer>{CHATTER}",
        ARTICLE_TEXT,
    ),
    "unnamed comments after the article": (
        f"<main><article>{BODY}</article><div>{CHATTER * 9}</div></main>",
        ARTICLE_TEXT,
    ),
    "named comments inside the article": (
        f"<article>{BODY}<section id=userComments><article><p>{CHATTER}</article></section></article>",
        ARTICLE_TEXT,
    ),
    "a long comment with a headline": (
        f"<article>{BODY}<video>No player</video></article><div class=comments><article><h1>Me</h1>{CHATTER * 9}",
        ARTICLE_TEXT,
    ),
    "unnamed menus inside the main element": (
        f"<main>{MENU}{BODY.replace('Title', '<a href=/>Title</a>')}<ul><li>One<li>Two</ul>{MENU}</main>",
        f"{ARTICLE_TEXT}\n\nOne\n\nTwo",
    ),
    "teasers": (
        f"<article><h2>Teaser</h2>Read on</article><article>{BODY}</article><article>More</article>",
        ARTICLE_TEXT,
    ),
    "nothing but boxes": (
        f"<div><div>Site name</div></div><div>{MENU}</div><div>{BODY}</div><div>{MENU}</div><div>Imprint here</div>",
        ARTICLE_TEXT,
    ),
    "advert between paragraphs": (
        f"<div><h1>Title</h1><p>{FIRST}<div class='ad wide'><p>{CHATTER}</div><p>{SECOND}</div>",
        ARTICLE_TEXT,
    ),
    "misleading wrappers": (
        f"<body class=ads><form><div class='sidebar-layout'><article><header><h1>Title</h1></header>"
        f"<p>{FIRST}<p class=notice>Cookies!<p>{SECOND}<p hidden>No</article></div></form>",
        ARTICLE_TEXT,
    ),
    "scripts, styles and comments": (
        "<title>No</title><style>p{}</style><SCRIPT>s='</p>no'</SCRIPT><p title='a > b'>Yes<!-- <p>no --> it is",
        "Yes it is",
    ),
    "references, white space and inline tags": (
        "<article><p> a &amp;lt; &#x1F600;&nbsp;\n b<b>ol</b>d<br>1 < 2 <a href=x>link</a></p><p> </p><li>z</article>",
        "a &lt; 😀 bold 1 < 2 link\n\nz",
    ),
    "furniture only": (f"<nav>{MENU}</nav><footer>{CHATTER}</footer>", ""),
    "very long": (
        f"<article>{f'<p>{FIRST}' * 5000}<p>End",
        "\n\n".join([FIRST] * 5000 + ["End"]),
    ),
    "deeply nested": ("<div><b>" * 20_000 + FIRST + "</i>" * 20_000, FIRST),
    "tags that never close": (FIRST + '<a b="' * 50_000 + "<!--" * 50_000, FIRST),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module", params=["own pages", "no pages"])
def extracted(request, spark):
    pages_df = spark.createDataFrame(
        [(name, html) for name, (html, _) in PAGES.items()], "name string, html string"
    )
    weights = fit_weights(
        label_declared_articles(
            pages_df.limit(4 if request.param == "own pages" else 0)
        )
    )
    return dict(extract_main_text(pages_df, weights).select("name", "text").collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_score_region_matches_brute_force(scores):
    regions = (
        scores[start:stop]
        for start in range(len(scores) + 1)
        for stop in range(start, len(scores) + 1)
    )
    assert sum(scores[find_max_score_region(scores)]) == max(map(sum, regions))


def test_max_score_region_returns_first_on_tie():
    assert find_max_score_region([2, -9, 2]) == slice(0, 1)


def test_training_labels_determine_whether_trailing_list_is_extracted(spark):
    page = f"<div><p>{FIRST}</p><ul>{'<li>two words</li>' * 10}</ul></div>{'<div><div>x</div></div>' * 10}"
    for main_text in (FIRST, "\n\n".join([FIRST] + ["two words"] * 10)):
        labelled_rows = [(page, main_text)] * 500 + [(None, "x"), ("x", None)]
        pages_df = spark.createDataFrame(labelled_rows, "html string, main_text string")
        weights = fit_weights(pages_df)
        assert all(
            (weight > 0) == kind.endswith("word")
            for (kind, _), weight in weights.items()
        )
        assert extract_main_text(pages_df, weights).first()["text"] == main_text


def test_edge_case_rows_are_extracted_as_plain_text(odd_documents):
    pages_df = odd_documents.withColumn("html", odd_documents["text"])
    rows = collect_and_check_passthrough(
        extract_main_text(pages_df, fit_weights(label_declared_articles(pages_df)))
    )
    assert [row["text"] for row in rows] == [
        " ".join((text or "").split()) for _, text in EDGE_CASE_ROWS
    ]
