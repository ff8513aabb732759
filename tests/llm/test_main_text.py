"""Tests for main text extraction. All HTML pages defined in this file are synthetic."""

import html
import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartomill.llm import main_text
from cartomill.llm.main_text import extract_content_blocks

TITLE = "The river rose overnight"
PARAGRAPHS = [
    "By morning the water had reached the mill, and the miller, who had seen it all before, "
    "carried the sacks upstairs. Nobody in the lower town slept, for the bells rang every hour.",
    "It fell again.",
    "Engineers from the county came at noon, measured the dam, and left without a word. The "
    "council will meet on Friday, when the damage, still uncounted, is to be discussed.",
    "Until then the bridge stays closed; carts must go round by the ford, which adds two hours.",
]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{i}">Another story, number {i}, on this site</a>' for i in range(9)
)
ABOUT_TEXT = "We are a small paper, founded long ago. Write to us, any time."
COMMENT = (
    "I was there, and frankly, it was worse than they say. My cellar is full, again. "
    * 2
)


def make_comments_html(outer_attrs="", inner_attrs=""):
    comment_html = f"<div {inner_attrs}><div><a href='/u'>reader</a> wrote</div><p>{COMMENT}</p></div>"
    return f"<div {outer_attrs}><h3>Eight comments</h3>{comment_html * 8}</div>"


LAYOUTS = {
    "semantic": f"""<header><h1>Town Paper</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1><p>By a reporter</p></header>{BODY}<footer>Filed, under floods.
        </footer></article><section id=comments><article><p>{COMMENT * 9}</article></section></main>
        <aside><p>{ABOUT_TEXT * 20}</aside><form><p>Sign up, today.<button>Go</button></form>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieNotice"><p>{ABOUT_TEXT}</p></div>
        <div class=post><h1>{TITLE}</h1><div class=meta>May 3</div><div class=entry>{BODY}
        <div class="ad-slot">Buy boots, now!</div></div></div>{make_comments_html("class=comment-list")}
        <div class=sidebar><p>{ABOUT_TEXT}</p></div></div><div class=site-footer>{ABOUT_TEXT}</div>""",
    "meaningless names": f"""<div class=x1><ul>{LINKS}</ul></div><div class=q7><p>{ABOUT_TEXT}</p></div>
        <div class=k2><h1>{TITLE}</h1>{BODY}<h2>More</h2><ul>{LINKS}</ul></div>
        {make_comments_html("class=z9", "class=z3")}<div class=f4><p>{ABOUT_TEXT}</p></div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><h3>About</h3><p>{ABOUT_TEXT}</p></div>{make_comments_html()}<div><p>{ABOUT_TEXT}</p></div>""",
    "table": f"""<table><tr><td colspan=3>Town Paper<tr><td><ul>{LINKS}</ul>
        <td><h1>{TITLE}</h1>{"<br><br>".join(PARAGRAPHS)}<td><p>{ABOUT_TEXT}</table>""",
    "divs as paragraphs": f"""<div class=a><div>{ABOUT_TEXT}</div></div><div class=b><h2>{TITLE}</h2>
        {BODY.replace("p>", "div>")}</div>""",
    "one form": f"""<form><div class=menu>{LINKS}</div><div><h1>{TITLE}</h1>{BODY}</div></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(layout):
    assert extract_content_blocks(f"<html><body class=nav-open>{LAYOUTS[layout]}") == [
        TITLE,
        *PARAGRAPHS,
    ]


def test_smoothing_keeps_short_blocks_between_paragraphs():
    short_html = """<h2>Figures</h2><ul><li>one<li>two</ul><table><tr><th>day<td>3 m</table>
        <div class=code><pre>x  =\n1</pre></div><blockquote><p>No</p></blockquote>
        <p><a href=/report>The full report</a></p>"""
    page = f"<div class=u><p>Weather</p></div><div class=v>{BODY}{short_html}{BODY}<ol><li>last</ol>"
    short_blocks = [
        "Figures",
        "one",
        "two",
        "day",
        "3 m",
        "x = 1",
        "No",
        "The full report",
    ]
    assert extract_content_blocks(page) == [
        *PARAGRAPHS,
        *short_blocks,
        *PARAGRAPHS,
        "last",
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a&nbsp;&amp;lt;\t&#233;&#x41; <b>b</b>c\n&lt;p&gt; 1<2",
            ["a &lt; éA bc <p> 1<2"],
        ),
        (
            '<p title="a > b">x<!-- <p>y --><script>"</p>"</script><STYLE>p{}</STYLE>z',
            ["xz"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span><svg/>e<svg><text>f</text></svg>",
            ["ae"],
        ),
        ("<p>a</div></span> b<a href=", ["a", "b"]),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"]),
        ("<nav>Home</nav><footer>All rights, reserved.</footer><script>cut off", []),
        (
            "<div class=a>One, one.</div><div class=b>Two, two.",
            ["One, one.", "Two, two."],
        ),
        (
            "<header><h1>A long name of a site</h1></header><div><p>Short.</p></div>",
            ["Short."],
        ),
        (
            "<body hidden><p>Before <span class=ad>buy, now</span>after",
            ["Before after"],
        ),
        ("plain text", ["plain text"]),
    ],
)
def test_handles_entities_whitespace_malformed_html_and_ties(page, expected):
    assert extract_content_blocks(page) == expected


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_content_blocks("<article>" + BODY * 10_000) == PARAGRAPHS * 10_000
    assert (
        extract_content_blocks("<div><span>" * 50_000 + BODY + "</i></ul>" * 50_000)
        == PARAGRAPHS
    )


FRAGMENTS = ["<", *re.findall(r"<[^>]*>|[^<]{1,9}", "".join(LAYOUTS.values()))]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_nonempty_normalized_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in extract_content_blocks("".join(fragments))
    )


def test_report_matches_sample_articles(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.1")
    result = {
        row.page_id: row
        for row in main_text.main_text_report(spark, str(data_dir)).collect()
    }
    pages = pq.read_table(data_dir / "pages.parquet").to_pylist()
    assert len(result) == len(pages)
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert result[page["page_id"]][1:4] == (page["url"], text, len(text))


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(table):
    schema = "page_id long, url string, html string, text string, blocks string"
    pages = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>\U0001f600"),
        (2, "u", "<p>\U0001f600"),
    ]
    result = main_text.extract_main_text(
        table(schema, [(*page, "t", "b") for page in pages])
    )
    expected = [
        (1, None, "", 0, 0),
        (None, "u", "", 0, 0),
        *[(2, "u", "\U0001f600", 1, 1)] * 2,
    ]
    assert result.collect() == expected
    assert main_text.extract_main_text(table(schema, [])).collect() == []
