"""Test the minimum cut against brute force, and main-text extraction on synthetic pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm.main_text import (
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from foresift.llm.min_cut import min_cut_labels
from foresift.llm.reports import page_main_text
from tests.llm.corpus import generate_text, make_dataframe, add_conflicting_columns
from tests.support import assert_rows_equal, read_table_rows

FIRST, SECOND, OTHER = (f"{generate_text(seed, 45)}." for seed in range(3))
BODY_HTML = (
    f"<h1>Title</h1><p>{FIRST}</p><p>Yes</p><ul><li>One<li>Two</ul><p>{SECOND}</p>"
)
ARTICLE_TEXT = f"Title {FIRST} Yes One Two {SECOND}"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News and more</a></ul>"
COMMENT_HTML = f"<div><div><b>ann</b> wrote</div><p>{OTHER}</p></div>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}</article>
        <section id=comments><article><p>{OTHER * 9}</p></article></section></main>
        <aside><article><p>{OTHER}</p></article></aside><footer><p>{OTHER}</p></footer>""",
    "classes": f"""<body class=sidebar><div class=cookieNotice><p>{OTHER}</p></div>
        <div class="page has-sidebar"><div class=post-body>{BODY_HTML}</div>
        <div id=sidebar><p>{OTHER}</p></div></div><div class=comment-body><p>{OTHER}</p></div>""",
    "bare": f"<div><div>{MENU_HTML}</div></div><div>{BODY_HTML}</div><div><div>© 2020 Site</div></div>",
    "meaningless names": f"""<div class=x1><h1>Site</h1>{MENU_HTML}</div><div class=x2>{OTHER}</div>
        <div class=x3><div class=x4>{BODY_HTML}</div><div class=x5>{COMMENT_HTML * 9}</div></div>""",
    "comments under the title": f"""<div><h1>Title</h1><div>{BODY_HTML[14:]}</div>
        <div><h3>Opinions</h3>{COMMENT_HTML * 9}</div></div>""",
    "a wrapper named like furniture": f"""<div class=sidebar-left><div>{BODY_HTML}</div>
        <div class=sidebar><p>{OTHER}</p></div></div>""",
    "a container per paragraph": f"""{MENU_HTML}<div><h1>Title</h1><div>{FIRST}</div><div>Yes</div>
        <table><tr><td>One<td>Two</table><div><p>{SECOND}</div></div><div>{OTHER[:90]}</div>""",
    "sections": f"""<main><h1>Title</h1><section><p>{FIRST}<p>Yes</section>
        <section><h2>One</h2><p>Two<p>{SECOND}</section></main><div><p>{OTHER}</div>""",
    "teasers": f"<article>{BODY_HTML}<div>{MENU_HTML * 2}</div></article><article><p>{OTHER}</article>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td><a href=/>Imprint</a></table>",
    "one form": f"<form><div id=menu>{MENU_HTML}</div><article>{BODY_HTML}</article></form>",
    "inside the article": f"""<article><header><h1>Title</h1></header><p>{FIRST}</p>
        <div class=ad>{OTHER}</div><p>Yes<span class=sponsored>Buy now</span></p>
        <form><p>{OTHER}</p></form><p hidden>{OTHER}<ul><li>One<li>Two</ul>
        <script>let end = "</p>";</script><p>{SECOND}<button>Like</button></article>""",
}
SITE_HEADER_HTML = f"<header><h1>Site</h1>{MENU_HTML}</header>"
INTERVIEW_HTML = (
    f"<div><p><b>Yes</b><p>{FIRST}</div><div><p><b>One Two</b><p>{SECOND}</div>"
)
INTERVIEW_TEXT = f"Yes {FIRST} One Two {SECOND}"
# Articles whose class names or structure resemble boilerplate, plus one case of the reverse.
MISLEADING_LAYOUTS = {
    f"{SITE_HEADER_HTML}<div class=content-sidebar-wrap><article>{BODY_HTML}</article><aside>{OTHER}": ARTICLE_TEXT,
    f"{SITE_HEADER_HTML}<div class=sidebar-wrap><article>{BODY_HTML.replace('h1', 'h2')}</article>": ARTICLE_TEXT,
    f"{SITE_HEADER_HTML}<article>{BODY_HTML[:14]}<div class='article-body social-share-on'>{BODY_HTML[14:]}": ARTICLE_TEXT,
    f"{SITE_HEADER_HTML}<div>{BODY_HTML[:14]}<div class='article-body social-share-enabled'>{BODY_HTML[14:]}": ARTICLE_TEXT,
    f"{SITE_HEADER_HTML}<article><h1>Title</h1><div>{INTERVIEW_HTML}</div></article>": f"Title {INTERVIEW_TEXT}",
    f"{SITE_HEADER_HTML}<article><h1>Title</h1><p>{OTHER}</p>{INTERVIEW_HTML}": f"Title {OTHER} {INTERVIEW_TEXT}",
    f"<article>{BODY_HTML}<p>up <span class=share-price>42</span> today": f"{ARTICLE_TEXT} up 42 today",
    f"<article>{BODY_HTML}<table><tr class=head><td>A<td>B<tr><td>1<td>2</table>": f"{ARTICLE_TEXT} A B 1 2",
    f"<article>{BODY_HTML}<div id=responses><p>{OTHER}<p>{OTHER}<p>{OTHER}</div></article>": ARTICLE_TEXT,
}
HTML_FRAGMENTS = """
    <p> </p> <a href=x> </a> <li> <td> <tr> <h1> </h1> <div> </div> <article> <nav> <span class=ad>
    <![x <!-- <script> <svg> </svg> <br/> </b> &#x; & < a b.""".split()


@given(st.lists(st.integers(-9, 9), min_size=1, max_size=7), st.data())
def test_min_cut_minimises_labelling_cost(node_scores, data):
    node_strategy = st.integers(0, len(node_scores) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 9)), max_size=14
        )
    )

    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        )

    min_cost = min(map(compute_cost, product([False, True], repeat=len(node_scores))))
    assert compute_cost(min_cut_labels(node_scores, edges)) == min_cost


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("page", MISLEADING_LAYOUTS, ids=range(len(MISLEADING_LAYOUTS)))
def test_extracts_article_from_misleading_layouts(page):
    assert extract_page_text(page) == MISLEADING_LAYOUTS[page]


def test_ties_are_classified_as_boilerplate():
    assert (
        extract_page_text(BODY_HTML, weights={}) == ""
        and extract_page_text(BODY_HTML, {"bias": 0.01}) == ARTICLE_TEXT
    )


def test_smoothing_keeps_low_scoring_block_between_content_blocks():
    page = f"<div><p>{FIRST}</p><p><a href=/more>Figure 2</a></p><p>{SECOND}</p></div>"
    assert extract_page_text(page, smoothness=0) == f"{FIRST} {SECOND}"
    assert extract_page_text(page) == f"{FIRST} Figure 2 {SECOND}"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<title>No</title><article><p> a&amp;b\n &lt;p&gt; &#233;<b>t</b>é<br>c<!-- no -->d"
    assert extract_page_text(page) == "a&b <p> été cd"


@pytest.mark.parametrize(
    ("heading", "is_content"),
    [
        ("Side effects", True),
        ("How search engines work", True),
        ("Comments", False),
        ("Reader comments", False),
        ("Related posts", False),
    ],
)
def test_classifies_section_whose_id_is_its_heading_slug(heading, is_content):
    section = (
        f"<section id={heading.lower().replace(' ', '-')}><h2>{heading}</h2><p>{OTHER}"
    )
    expected = f"{ARTICLE_TEXT} {heading} {OTHER}" if is_content else ARTICLE_TEXT
    assert (
        extract_page_text(f"<article>{BODY_HTML}{section}</section></article>")
        == expected
    )


def test_drops_hidden_inline_text_but_keeps_page_with_hidden_root():
    paragraph = "<p>a <b hidden>no</b>b <i style='display: none'>no</i><em>c</em>"
    assert (
        extract_page_text(f"<html style='display:none'><article>{paragraph}") == "a b c"
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map(" ".join))
def test_handles_malformed_html(page):
    assert extract_page_text(page) == extract_page_text(page).strip()


def test_fitted_weights_generalise_to_held_out_layouts(spark):
    held_out = ["bare", "one form", "table"]
    training_rows = [
        (page, ARTICLE_TEXT) for name, page in LAYOUTS.items() if name not in held_out
    ]
    training_rows += MISLEADING_LAYOUTS.items()
    pages_df = make_dataframe(
        spark,
        [*training_rows, (None, "x"), (MENU_HTML, None)],
        "html string, article string",
    )
    weights = fit_block_weights(pages_df)
    assert [extract_page_text(LAYOUTS[name], weights) for name in held_out] == [
        ARTICLE_TEXT
    ] * 3
    assert [
        (page, extract_page_text(page, weights)) for page, _ in training_rows
    ] == training_rows


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU_HTML}</nav>", ""),
        (3, f"<header><h1>Site</h1><p>{OTHER}</header><article></article>", ""),
        (None, FIRST, FIRST),
        (
            6,
            f"<p>{FIRST} &#{'9' * 5_000};<a href='/cut",
            f"{FIRST} \N{REPLACEMENT CHARACTER}",
        ),
        (4, BODY_HTML, ARTICLE_TEXT),
        (4, BODY_HTML, ARTICLE_TEXT),
        (5, "<article>" + f"<div><p>{FIRST}" * 5_000, " ".join([FIRST] * 5_000)),
    ]
    pages_df = make_dataframe(spark, pages, "page_id bigint, html string, text string")
    result_df = extract_main_text(
        add_conflicting_columns(pages_df).withColumn("text", pages_df.page_id)
    )
    assert_rows_equal(result_df.select(pages_df.columns), pages)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_main_text_report_on_sample_data(spark, sample_dir):
    def build_expected_row(row):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return row["page_id"], row["url"], text, len(text)

    assert_rows_equal(
        page_main_text(spark, sample_dir),
        map(build_expected_row, read_table_rows(sample_dir, "pages")),
    )
