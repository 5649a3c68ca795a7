"""Test main text extraction. All pages in this file, including the malformed ones, are synthetic."""

import html
import random
import re

import numpy as np
import pytest

from lotledger.llm.main_text import cluster_threshold, main_text, gaussian_smooth
from lotledger.llm.queries import page_texts
from tests.llm.corpus import generate_prose
from tests.support import assert_same_rows, read_rows

RNG = random.Random(1)
FIRST = generate_prose(RNG, 60)
SECOND = generate_prose(RNG, 40)
OTHER = generate_prose(RNG, 30)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p><p>End.</p>"
MENU_HTML = "<ul>" + "<li><a href='/'>Section</a></li>" * 8 + "</ul>"
COMMENT_HTML = f"<div><span>reader</span><p>{OTHER}</p></div>"
LAYOUTS = {
    "semantic elements": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<aside>{OTHER}</aside></article>"
    f"<section id='comments'>{f'<article>{COMMENT_HTML}</article>' * 9}</section></main><footer>{OTHER}</footer>",
    "telling classes": f"<div class='cookieNotice'>{OTHER}</div><div class='page has-sidebar'><div class='post'>{ARTICLE_HTML}"
    f"<div class='ad-slot'>{OTHER}</div></div><div class='sidebar'><p>{OTHER}</p></div></div>",
    "no hints at all": f"<div>{MENU_HTML}</div><div>Buy now.</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 5}</div><div>Ltd.</div>",
    "no containers": f"{MENU_HTML}<div>Buy now.</div>{ARTICLE_HTML}{MENU_HTML}<div>Ltd.</div>",
    "a table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}Buy now.</table>",
    "all in a form": f"<form>{MENU_HTML}<div>{ARTICLE_HTML}<form>Your name<button>Send</button></form></div></form>",
    "split by an advert": f"<h1>Title</h1><div class='t'><p>{FIRST}<p>Short.</div><div class='promo'>{OTHER}</div>"
    f"<div class='t'><p>{SECOND}<p>End.</div>{MENU_HTML}",
    "wrapped paragraphs": f"{MENU_HTML}<div><h1>Title</h1><div>{FIRST}</div><div>Short.</div><div>{SECOND}</div>End.</div>",
    "many teasers": f"<a name='top'><article>{ARTICLE_HTML}</article>"
    + f"<article class='t'>{OTHER}</article>" * 9,
    "describing classes": f"{MENU_HTML}<div class='layout-with-sidebar'><article class='post category-social has-comments'>"
    f"{ARTICLE_HTML.replace('h1', 'h2')}</article><div class='no-print sidebar'><p>{OTHER}</p></div></div>",
    "headings with anchors": f"<article><h1>Title</h1><p>{FIRST}<h2 id='related-work'>Short.</h2><p>{SECOND}<p>End."
    f"<h2 id='comments'>Comments</h2><ol class='comment-list'><li>{OTHER}</ol></article>",
    "hidden parts": f"<title>{OTHER}</title><article><script>a='</p>'</script><style>p{{}}</style><!-- {OTHER} -->"
    f"{ARTICLE_HTML}<p hidden>{OTHER}</p>{MENU_HTML}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        main_text(f"<html><body>{LAYOUTS[layout]}")
        == f"Title {FIRST} Short. {SECOND} End."
    )


def test_handles_html_entities_whitespace_and_malformed_markup():
    cases = {
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>": "",
        "<pre>x = 1 <span class='comment'># one</span></pre>": "x = 1 # one",
        "just  text": "just text",
        "<p>a&amp;b&nbsp;&#233;&#x1F600; un<b>bro</b>ken<br>line\n\t1 < 2": "a&b é\U0001f600 unbroken line 1 < 2",
        "</div></p><![broken[ x ]]><p><b><i>text</p></b>": "text",
        f"<p>a &#{'9' * 5_000}; b": "a � b",
        "<div>" * 50_000 + "deep": "deep",
        "<article>" + "<p>One more." * 50_000: " ".join(["One more."] * 50_000),
        f"<div><p>{FIRST}<p>a.</div>{MENU_HTML}<div><p>{FIRST}<p>b.</div>": f"{FIRST} a.",
    }
    assert [main_text(page) for page in cases] == list(cases.values())


def test_smoothing_keeps_short_line_but_excludes_menu():
    smoothed = gaussian_smooth(
        np.array([1.0, 1, 1, 1, 20, 1, 20, 1, 1, 1, 1]), sigma=1.0
    )
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


def test_query_on_sample_data(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search(r"(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)
