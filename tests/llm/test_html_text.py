import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from premium_ledger.llm import queries
from premium_ledger.llm.html_blocks import parse_blocks
from premium_ledger.llm.html_text import (
    BlockRules,
    BlockLabel,
    extract_main_text,
    classify_block,
    html_to_main_text,
)
from tests.llm.corpus import sorted_rows, generate_prose, table, with_clashing_columns

FIRST, SECOND, OTHER = (generate_prose(60, seed) for seed in range(3))
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 3 + "</ul>"
KEYWORDS = " ".join(word for word in generate_prose(60, 7).split() if len(word) > 4)


def test_classifies_blocks_by_link_density_length_and_stop_words():
    page = f"<p>{FIRST}<p>{FIRST[:120]}<p>Too short<div>{KEYWORDS}</div><p><a href=x>{FIRST}</a>"
    labels = [classify_block(block, BlockRules()) for block in parse_blocks(page)]
    assert labels == [
        BlockLabel.GOOD,
        BlockLabel.LIKELY,
        BlockLabel.SHORT,
        BlockLabel.BAD,
        BlockLabel.BAD,
    ]


def test_classifies_short_blocks_by_neighbours_without_semantic_markup():
    page = f"""
        <div>Site name</div>{LINKS}<div>Log in</div>{LINKS}
        <div><h2>Title</h2><p>{FIRST}</p><div>Quite so.</div><p>{SECOND}</p><p>The end.</p></div>
        <div><h2>More stories</h2>{LINKS}</div><div>{KEYWORDS}</div><p>&copy; {OTHER[:250]}</p>
    """
    assert html_to_main_text(page).split("\n") == [
        "Title",
        FIRST,
        "Quite so.",
        SECOND,
        "The end.",
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<footer><p>{}</footer>",
        "<aside><article>{}</article></aside>",
        "<div class='cookieNotice'>{}</div>",
        "<div id='ad-slot'>{}</div>",
        "<div role=complementary>{}</div>",
        "<section class=comments><article><p>{}</p></article></section>",
        "<script>var a = '</p>{}';</script>",
        "<style>{}</style>",
        "<!-- {} -->",
        "<p hidden>{}</p>",
        "<div style='display: none'><p>{}</div>",
        "<form><p>{}</p></form>",
    ],
)
def test_removes_boilerplate_at_any_position(furniture):
    boilerplate = furniture.format(OTHER)
    body = f"<h1>Title</h1><p>{FIRST}</p>{boilerplate}<p>Yes.</p>{boilerplate}<p>{SECOND}</p>"
    expected = f"Title\n{FIRST}\nYes.\n{SECOND}"
    assert (
        html_to_main_text(
            f"<header><h1>Site</h1></header>{boilerplate}<article>{body}</article>{boilerplate}"
        )
        == expected
    )
    assert (
        html_to_main_text(
            f"{boilerplate}<div class='post-body'>{body}</div>{boilerplate}"
        )
        == expected
    )
    assert html_to_main_text(f"{boilerplate}<div>{body}</div>{boilerplate}") == expected


def test_article_element_keeps_non_prose_paragraphs_and_drops_link_lists():
    page = f"<div>{OTHER}</div><article><header><h1>T</h1></header><p>{KEYWORDS}<p>Hm.<h3>Related</h3>{LINKS}"
    assert html_to_main_text(page) == f"T\n{KEYWORDS}\nHm."


@pytest.mark.parametrize(
    "heading",
    [
        "Comments",
        "12 comments",
        "Reader comments (2)",
        "3 Responses to “Title”",
        "Leave a Reply",
        "Kommentare",
    ],
)
def test_detects_unmarked_comment_sections_by_heading(heading):
    thread = (
        f"<h2>{heading}</h2><div><h4>A reader</h4><p>{OTHER}</p></div><p>{OTHER}</p>"
    )
    intro = f"<h1>Title</h1><p>{FIRST}</p>"
    expected = f"Title\n{FIRST}"
    assert (
        html_to_main_text(intro + thread)
        == html_to_main_text(f"<article>{intro}{thread}</article>")
        == expected
    )
    assert (
        html_to_main_text(f"{intro}<div>{thread}</div><p>{SECOND}</p>")
        == f"{expected}\n{SECOND}"
    )
    assert (
        html_to_main_text(f"{intro}{thread}<h2>Update</h2><p>{SECOND}</p>")
        == f"{expected}\nUpdate\n{SECOND}"
    )


def test_keeps_article_about_comments():
    page = f"<article class='post comments-open'><h1>Comments</h1><p>{FIRST}<h2>Comments in SQL</h2>{SECOND}"
    assert html_to_main_text(page).split("\n") == [
        "Comments",
        FIRST,
        "Comments in SQL",
        SECOND,
    ]


def test_extracts_article_despite_misleading_markup():
    assert (
        html_to_main_text(
            f"<form><div class=sidebar-layout><article>{FIRST}</article></div></form>"
        )
        == FIRST
    )
    assert (
        html_to_main_text(f"<body class=nav-open><div class=has-sidebar><p>{FIRST}")
        == FIRST
    )
    assert (
        html_to_main_text(
            f"<div><p>{FIRST}</p></div>{LINKS}<article>A teaser</article>"
        )
        == FIRST
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<article><p> a&amp;b &amp;lt; &#233;&#x1F600;\n\t<i>c</i>d<br>e<br> <br>f "
    page += "<p>1 < 2<li>x<li>y</article>"
    assert html_to_main_text(page) == "a&b &lt; é😀 cd e\nf\n1 < 2\nx\ny"


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>&"= x\x00',
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<a href=x>",
                "</a>",
                "<article>",
                "</article>",
                "<li>",
                "<td>",
                "<tr>",
                "<svg>",
                "<script>",
                "<!--",
                "-->",
                "<![x",
                "<?",
                "&#99999999999;",
                "<p hidden>",
                "<br/>",
            ]
        )
    ).map("".join)
)
def test_malformed_markup_produces_normalized_non_empty_lines(page):
    assert all(
        line == " ".join(line.split()) != ""
        for line in html_to_main_text(page).splitlines()
    )


@pytest.mark.parametrize("unclosed", ["<a ", "<a b='", "<!--x", "</", "<script>"])
def test_adversarial_markup_does_not_hang_or_raise(unclosed):
    page = (
        f"<article>a&#{'9' * 5000};&#{'0' * 5000}98;<svg/><i title='>'>c"
        + unclosed * 200_000
    )
    assert html_to_main_text(page) == "a\N{REPLACEMENT CHARACTER}bc"


def test_preserves_every_edge_case_row(spark):
    deeply_nested = "<article>" + "<div><b>" * 5000 + f"<p>{FIRST}" * 2000
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>x</nav>"),
        (None, FIRST),
        (None, FIRST),
        (4, deeply_nested),
    ]
    result_df = extract_main_text(
        with_clashing_columns(table(spark, rows, page_id="int64", html="string"))
    )
    assert sorted_rows(result_df.select("page_id", "text")) == sorted_rows(
        [
            (1, ""),
            (2, ""),
            (3, ""),
            (None, FIRST),
            (None, FIRST),
            (4, "\n".join([FIRST] * 2000)),
        ]
    )
    assert not extract_main_text(table(spark, [], html="string")).collect()


def test_query_returns_exact_article_text(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(queries.page_texts(spark, medium_dir)) == sorted_rows(expected)
