"""Tests for main text extraction. All pages defined here are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import queries
from marketlake.llm.main_text import extract_main_text, main_text
from marketlake.operators.frames import from_rows
from tests.llm.corpus import physical_plan, sample_rows, with_conflicting_columns
from tests.support import sample_dir, values

FIRST, SECOND, THIRD = (
    f"The {nth} paragraph tells, at some length, what happened. Then it goes on."
    for nth in "123"
)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
COMMENT_TEXT = "I have an opinion, and it is a long one. Really, it is."
MENU = "<ul>" + "<li><a href='/'>A section of this site</a></li>" * 30 + "</ul>"
COMMENT_THREAD = f"<div><div>Jo</div><p>{COMMENT_TEXT}</p></div>" * 9
HTML_FRAGMENTS = '< > </ <!-- x = " <p> </p> <li> <td> <h1> <b> </b> <div> </div> <nav> <header> <pre>'.split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1><p>By Jo</p>
        </header>{BODY}<footer>Filed under news.</footer></article><section id=comments>
        {f"<article><p>{COMMENT_TEXT * 9}</p></article>" * 9}</section></main><aside><p>{COMMENT_TEXT * 20}</p></aside>""",
    "named": f"""<body class="has-sidebar"><div class="site-header"><h1>Site</h1></div>
        <div id="cookieNotice"><p>{COMMENT_TEXT}</p></div><div class="post"><h1>Title</h1><div class="entry-content">
        <p>{FIRST}<div class="ad-slot"><p>{COMMENT_TEXT}</div><p>{SECOND}<form><p>{COMMENT_TEXT}<input></form><p>{THIRD}""",
    "meaningless names": f"""<div class=a>{MENU}</div><div class=b><div class=c><h1>Title</h1>{BODY}
        <div class=x>Buy now</div>{MENU}</div><div class=d>{f"<div class=e><p>{COMMENT_TEXT}</p></div>" * 40}</div></div>
        <div class=f>{COMMENT_TEXT}</div>""",
    "no names": f"""<div><p>{COMMENT_TEXT}</div><div><h1>Title</h1>{BODY}<div><p>Buy it now!</div></div><div>{COMMENT_THREAD}</div>
        <div><p>{COMMENT_TEXT}</div>""",
    "table": f"<table><tr><td class=l>{MENU}<td class=r><h1>Title</h1>{FIRST}<br><br>{SECOND}<br>{THIRD}</table>",
    "wrapped in a form": f"<form><div class=menu>{MENU}</div><div><h1><a href=/>Title</a></h1>{BODY}</div></form>",
    "sections": f"<article><h1>Title</h1><section><p>{FIRST}<p>{SECOND}</section><section><p>{THIRD}</article>",
    "nested comments": f"<article><h1>Title</h1>{BODY}{f'<article><p>{COMMENT_TEXT * 9}</p></article>' * 2}</article>",
    "form without a headline": f"<form><div>{MENU}</div><div class=content><h2>Title</h2>{BODY}</div></form>",
    "wrapper named after its sidebar": f"""<div class=content-sidebar-wrap><main><h2>Title</h2>{BODY}</main>
        <aside>{COMMENT_TEXT}</aside></div><footer>{COMMENT_TEXT * 20}</footer>""",
    "boxed headline": f"<article><header><div><h1>Title</h1></div><nav><h2>Go to</h2></nav></header>{BODY}</article>",
    "invisible parts": f"""<article><h1>Title</h1><script src=//example.org/>var no;</script>{BODY}
        <p aria-hidden="true">No.<p style="DISPLAY: none">No.<p style="visibility:hidden">No.</article>""",
    "bare": f"<title>Site</title><h1>Title</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ["Title", FIRST, SECOND, THIRD]


def test_short_blocks_inherit_article_score():
    blocks = "<h2>Sub</h2><ul><li>One<li>Two</ul><table><tr><td>3<td>4</table><blockquote><p>No</blockquote>"
    blocks += "<div class=highlight><pre>x\n y</pre></div>"
    assert main_text(f"<div>{BODY}{blocks}</div>").split("\n")[3:] == [
        "Sub",
        "One",
        "Two",
        "3",
        "4",
        "No",
        "x y",
    ]


@pytest.mark.parametrize(
    "part",
    [
        "<div class=lead><p>Kept here</p></div>",
        "<h2><a href='#kept-here'>Kept here</a></h2>",
        "<h2 id=social-life>Kept here</h2>",
        "<h2 class=section-header>Kept here</h2>",
        "<section><header><h2>Kept here</h2><p>By Jo</header></section>",
        "<pre><code>Kept <span class='token comment'>here</span></code><button>Copy</button></pre>",
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part):
    assert main_text(f"<article>{part}{BODY}</article>").split("\n") == [
        "Kept here",
        FIRST,
        SECOND,
        THIRD,
    ]


def test_parses_html_like_a_browser():
    page = """<P title="a > b">Fish &amp;\n chi<b>ps</b> &lt;b&gt; &#233;&#x1F600; 1 < 2<!-- <p>no</p> -->
        <span hidden>no</span><SCRIPT>document.write("</p><p>no")</script><button>no</button></i></div>
        <p>Open <a href=x>link</a> to the end<b"""
    assert main_text(page) == "Fish & chips <b> é😀 1 < 2\nOpen link to the end"


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page in sample_rows("pages", "sf0.1"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.page_texts(spark, sample_dir("sf0.1"))
    assert physical_plan(result_df).count(
        "extract("
    ) == 1 and "Exchange" not in physical_plan(result_df)
    assert values(result_df) == sorted(expected)


def test_handles_edge_case_and_long_pages(spark):
    pages = [None, "", f"<nav>{MENU}</nav>", "just text", "<div>" * 20_000 + "deep"]
    pages += ["<p>Line." * 50_000, "<a " * 50_000]
    pages_df = with_conflicting_columns(
        from_rows(
            spark,
            [*enumerate(pages), (None, "x"), (None, "x")],
            "page_id int, html string",
        )
    )
    expected = [
        "x",
        "x",
        "",
        "",
        "",
        "just text",
        "deep",
        "\n".join(["Line."] * 50_000),
        "",
    ]
    assert [
        text
        for _, text in values(
            extract_main_text(pages_df, output="words"), "page_id", "words"
        )
    ] == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()
