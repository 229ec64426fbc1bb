"""Tests for main text extraction across HTML page layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import plans
from tallyhouse.llm.html import extract_main_text
from tallyhouse.llm.html.extraction import main_text
from tests.llm.support import read_rows
from tests.support import assert_rows

A = "The river rose overnight, and by morning, the lower town, with its mill, stood in water."
B = "Nobody was hurt, the mayor said, although the bridge, built in spring, will stay closed."
BOILERPLATE = "Well, well, well, this is long, and it has commas, but it is no part of the story at all."
LINKS = "".join(
    f'<a href="/{n}">Another story, number {n}, that you may like</a> ' for n in "123"
)

LAYOUTS = {
    "semantic": (
        f"<header><p>{BOILERPLATE}</header><nav>{LINKS}</nav><main><article><p>{A}</p>"
        f"<aside>{BOILERPLATE}</aside><p>{B}</p><form><p>{BOILERPLATE}</form></article></main>"
        f"<footer>{BOILERPLATE}</footer>"
    ),
    "nameless": f"<div>{LINKS}</div><div><p>{A}<p>{B}</div><div>{LINKS}</div><div>© Us</div>",
    "two siblings": f"<div><div><p>{A}</div><div class=ad>{BOILERPLATE}</div><div><p>{B}</div></div>",
    "wrapped paragraphs": f"<div><div><div><p>{A}</div></div><div><div><p>{B}</div></div></div>",
    "long comments": (
        f"<div class=post><p>{A}<p>{B}</div><div id=readerComments>{f'<p>{BOILERPLATE}' * 30}</div>"
    ),
    "nameless notice and comments": (
        f"<div>We use cookies, as all sites do.</div><div><p>{A}<p>{B}</div>"
        f"<div>{f'<div><b>Jo</b><p>{BOILERPLATE}</div>' * 3}</div>"
    ),
    "parts of one class": f"<div class=x1><p>{A}</div><div>{LINKS}</div><div class=x1>{B}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{A}<br> <br>{B}<tr><td>Imprint</table>",
    "link box inside": f"<article><p>{A}</p><ul><li>{LINKS}</ul><p>{B}</article>",
    "hidden": f"<p>{A}<p hidden>{BOILERPLATE}<p style='display: none'>{BOILERPLATE}<p>{B}<!-- {BOILERPLATE} -->",
    "form around all": f"<form><div class=has-sidebar><main><p>{A}<p>{B}</main></div></form>",
    "scripts": f"<title>T</title><p>{A}<script>x='</p>{BOILERPLATE}'</script><style>p{{}}</style><p>{B}",
    "cut off": f"<article><p><b>{A}<br><p>{B}</b></i></p><a href=",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == f"{A}\n{B}"


def test_preserves_all_article_blocks_in_order():
    page = (
        f"<article><header><h1>Flood</h1></header><section><p>{A}</p><p>No.</p></section>"
        "<h2>Caf&eacute; &amp;\n\t&#x1F600;&nbsp;&lt;b&gt;</h2><ul><li>one<li>t<i>w</i>o</ul>"
        "loose <a href=x>text</a><blockquote>Said.</blockquote><p>No.</article>"
    )
    blocks = [
        "Flood",
        A,
        "No.",
        "Café & 😀 <b>",
        "one",
        "two",
        "loose text",
        "Said.",
        "No.",
    ]
    assert main_text(page).split("\n") == blocks


def test_prefers_short_article_with_headline_over_longer_blocks():
    page = f"<div class=x1>{BOILERPLATE} {BOILERPLATE}</div><div class=x2><h1>Flood</h1><p>{A}<p>Ok.</div>"
    assert main_text(page) == f"Flood\n{A}\nOk."


def test_article_wrappers_are_not_treated_as_boilerplate():
    article = f"<article class='post comments-open'><h1>Flood</h1><p>{A}</article>"
    page = f"<div class=sidebar-left>{article}</div><div id=comments>{f'<p>{BOILERPLATE}' * 9}</div>"
    assert main_text(page) == f"Flood\n{A}"


def test_boilerplate_detection_ignores_heading_code_and_anchor_attributes():
    page = f"<a name=top><p>{A}<h2 id=related-work>Related</h2><pre><i class=comment># x</i></pre>"
    assert main_text(page) == f"{A}\nRelated\n# x"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- & &# ; = ' p a li td div script x 9".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows(frame):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{A}</nav><div>{LINKS}</div>", ""),
        ("just  text", "just text"),
        ("just  text", "just text"),
        ("<div>" * 20_000 + A, A),
        (f"<p>{A}" * 50_000, "\n".join([A] * 50_000)),
    ]
    pages = frame([(page, "old") for page, _ in cases], "html STRING, text STRING")
    assert_rows(extract_main_text(pages), cases)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_page_texts_returns_sample_articles(spark, sample):
    expected = []
    for page_id, url, page in read_rows(sample, "pages", "page_id", "url", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(plans.page_texts(spark, sample), expected)
