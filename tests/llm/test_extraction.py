"""Test main-text extraction on hand-written HTML. All pages are synthetic."""

import html
import re
from random import Random

import pytest

from chartroom.llm.extraction import extract_text, extract_main_text
from chartroom.llm.queries import page_texts
from tests.llm.support import (
    clashing_columns_preserved,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import make_df, collect_records

FIRST_PARAGRAPH = "The ferry left at dawn, late as ever, with forty passengers, two goats and a piano aboard."
SECOND = "By noon the wind had turned, and the captain, who disliked music, made for the harbour."
THIRD_PARAGRAPH = "Nobody asked the goats, which had eaten the tickets, what they thought of the journey."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>"
LINKS = "".join(
    f"<p><a href='/{n}'>Another story, long, and loud</a></p>" for n in range(9)
)

CASES = {
    "unnamed containers are told apart by their points and links": (
        f"<div>{LINKS}</div><div>{STORY}</div><div><p>All rights reserved</p></div>",
        [FIRST_PARAGRAPH, SECOND],
    ),
    "a sibling that continues the article is kept, with the headline": (
        f"<h1>Ferry</h1><div>{STORY}</div><div>{LINKS}</div><div><p>{THIRD_PARAGRAPH}</p></div>",
        ["Ferry", FIRST_PARAGRAPH, SECOND, THIRD_PARAGRAPH],
    ),
    "wrappers do not hide siblings": (
        f"<div><div><div>{STORY}</div></div></div><div><p>{THIRD_PARAGRAPH}</p></div>",
        [FIRST_PARAGRAPH, SECOND, THIRD_PARAGRAPH],
    ),
    "all sections of a declared article are kept": (
        f"<article><header><h1>Ferry</h1></header><section>{STORY * 3}</section>"
        "<section><p>End.</p></section></article><p>Back to top</p>",
        ["Ferry", *[FIRST_PARAGRAPH, SECOND] * 3, "End."],
    ),
    "comments lose even if they are longer": (
        f"<div class='post'><p>Short.</p></div><div id='readerComments'>{STORY * 9}</div>",
        ["Short."],
    ),
    "clutter inside the article goes": (
        f"<header><h1>Site</h1></header><article><p>{FIRST_PARAGRAPH}</p><div class='ad-slot'>{THIRD_PARAGRAPH}</div>"
        f"<aside>{THIRD_PARAGRAPH}</aside><form><p>{THIRD_PARAGRAPH}</p></form><p hidden>{THIRD_PARAGRAPH}</p><!-- {THIRD_PARAGRAPH} -->"
        f"<script>say('</p>{THIRD_PARAGRAPH}')</script><style>p {{ margin: 0 }}</style>"
        f"<p>{SECOND}<span style='display: none'>unseen</span></p><footer>{THIRD_PARAGRAPH}</footer>",
        [FIRST_PARAGRAPH, SECOND],
    ),
    "a page wrapped in a form or named after its layout is not clutter": (
        f"<body class='sidebar'><form><div class='has-sidebar'><h1>Ferry</h1>{STORY}</div></form>",
        ["Ferry", FIRST_PARAGRAPH, SECOND],
    ),
    "references are decoded once and white space is collapsed": (
        "<p> A&amp;B &amp;lt;\n\t&#233;&#x1F600; <b>bo</b><i>ld</i>&nbsp; 1 < 2 </p>",
        ["A&B &lt; é😀 bold 1 < 2"],
    ),
    "lists, tables, quotes and breaks are blocks, with or without end tags": (
        f"<ARTICLE><P><b>{FIRST_PARAGRAPH}<br><p>a<br>b<ul><li>c<li>d</ul><table><tr><td>e<td>f</table>"
        "<blockquote>g</blockquote>h <a href='x'>link</a></ARTICLE>",
        [FIRST_PARAGRAPH, *"abcdefg", "h link"],
    ),
    "equal paragraphs all stay": (
        "<div><p>Again.</p><p>Again.</p></div>",
        ["Again.", "Again."],
    ),
    "a cut-off page is read as far as it goes": (
        f"<div>{STORY}</i></td><p>Then <a hre",
        [FIRST_PARAGRAPH, SECOND, "Then"],
    ),
    "plain text is its own article": ("no markup at AT&T", ["no markup at AT&T"]),
    "a page of clutter has no text": (
        f"<title>Hi</title><nav>{STORY}</nav><article>",
        [],
    ),
    "a page of links has no text": (f"<div>{LINKS}</div>", []),
}


@pytest.mark.parametrize("case", CASES)
def test_extracts_expected_blocks(case):
    page, expected_blocks = CASES[case]
    assert extract_main_text(page) == "\n".join(expected_blocks)


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div>" * 50_000 + STORY) == f"{FIRST_PARAGRAPH}\n{SECOND}"
    assert (
        extract_main_text(f"<article>{f'<p><b>{FIRST_PARAGRAPH}' * 30_000}").split("\n")
        == [FIRST_PARAGRAPH] * 30_000
    )


def test_fuzzed_markup_does_not_raise():
    rng = Random(1)
    fragments = """< > </ <! <![ <![if ]]> <!-- --> <? & &# &#x110000; &#xD800; " ' = <p <a href <div
        class <article> </article> <li> <td> <h1> </p> <script> <svg/> <br/> text, \x00""".split()
    fragments += [" ", "&#" + "9" * 5_000]
    for _ in range(3_000):
        extract_main_text("".join(rng.choices(fragments, k=25))).encode()


def test_preserves_all_rows_and_passthrough_columns(spark):
    rows = [(None, None, "old"), (1, "", "old"), (2, STORY, "old"), (2, STORY, None)]
    pages_df = with_clashing_columns(
        make_df(spark, "page_id bigint, html string, text string", rows)
    )
    extracted = collect_records(extract_text(pages_df))
    assert sorted(row["text"] for row in extracted) == [
        "",
        "",
        *[f"{FIRST_PARAGRAPH}\n{SECOND}"] * 2,
    ]
    assert clashing_columns_preserved(extracted) and "html" not in extracted[0]
    assert collect_records(extract_text(pages_df.filter("false"))) == []


def test_query_extracts_article_from_every_sample_page(spark, corpus_dir):
    expected = {}
    for page in run_corpus_sql("FROM pages", corpus_dir):
        (article,) = re.findall("<article>(.*)</article>", page["html"], re.DOTALL)
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    rows = collect_records(page_texts(spark, corpus_dir))
    assert {row["page_id"]: row["text"] for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
