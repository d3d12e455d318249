"""Tests for HTML main-text extraction. All pages below, including the malformed markup, are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskengine.llm import jobs
from riskengine.llm.html_extraction import (
    cluster_threshold,
    extract_page_texts,
    extract_main_text,
    gaussian_smooth,
)
from riskengine.sources.scratch import create_small_df
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support.compare import values

FIRST = prose(60, 1)
SECOND = prose(45, 2)
NOISE = prose(12, 3)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
EXPECTED = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Topic {n}</a>' for n in range(6)) + "</ul>"
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{prose(40, f'comment {n}')}</p></div>" for n in range(5)
)
BODY = STORY.removeprefix("<h1>Title</h1>")
NOTICE = f"<p>{prose(50, 'notice')}</p>"
POSTS = [
    f"<a href='/{n}'>reader{n}</a> <time>today</time><p>{prose(70, f'post {n}')}</p>"
    for n in range(12)
]


def make_thread_html(tag: str) -> str:
    return "".join(f"<{tag}>{post}</{tag}>" for post in POSTS)


LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{STORY}</article>"
    f"<aside>{NOISE}</aside><section>{COMMENTS}</section></main><footer>{NOISE}</footer>",
    "named areas": f'<div id="cookieNotice">{prose(200, 4)}</div><div class="post has-sidebar">{STORY}'
    f'<div class="share-bar">{NOISE}</div><div id="comments">{COMMENTS}</div></div>',
    "nameless areas": f'<div class="a">{MENU}</div><div class="b">{NOISE}</div><div class="c">{STORY}</div>'
    f'<div class="d">{COMMENTS}</div><div class="e">{MENU}{NOISE}</div>',
    "bare divisions": f"<div>{MENU}</div><div>{NOISE}</div><div>{STORY}</div>"
    f"<div>{NOISE}</div><div>{MENU}</div>",
    "long comment": f"<div>{MENU}</div><div class='a'>{STORY}</div><div class='b'><p>{prose(300, 5)}",
    "header of the post": f"<div class='header'>{NOISE}</div><div class='post-header'><h1>Title</h1></div>"
    f"<div class='text'>{BODY}</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td>{NOISE}</table>",
    "form around all": f"<form><div>{MENU}</div><div class='x'>{STORY}</div><button>Send</button></form>",
    "furniture inside": f"<article><header><h1>Title</h1></header><p>{FIRST}</p><div class='ad'>{NOISE}</div>"
    f"<p>Short.<span class='sponsored'>Buy</span></p><p hidden>{NOISE}</p><p>{SECOND}</p>{MENU}"
    f"<form><label>{NOISE}</label></form><p>End.</p><footer>{NOISE}</footer></article>",
    "split in two": f"<div>{MENU}</div><div class='story'><h1>Title</h1><div class='part'><p>{FIRST}<p>Short."
    f"</div><div class='advert'>{NOISE}</div><div class='part'><p>{SECOND}<p>End.</div></div>",
    "line breaks": f"<div>{MENU}</div><div class='x'>{EXPECTED.replace(chr(10), '<br>')}</div>",
    "divisions as paragraphs": f"<div>{MENU}</div><div class='x'>{STORY.replace('p>', 'div>')}</div>"
    f"<div class='y'>{MENU}{NOISE}</div>",
    "bare notices": f"<div>{NOTICE}</div><div>{MENU}</div><div>{STORY}</div><div>{MENU}</div><div>{NOTICE}",
    "bare sidebar": f"<div><div>{STORY}</div><div><h3>About</h3>{NOTICE}{NOTICE}{MENU}</div></div>",
    "columns": f"<table><tr><td>{MENU}{NOTICE}<td>{STORY}<td><h3>More</h3>{NOTICE}<tr><td>{NOTICE}</table>",
    "no wrapper": f"<div>{MENU}</div><div>{NOISE}</div>{STORY}<div>{NOISE}</div><div>{MENU}</div>",
    "articles as comments": f"<article>{STORY}<section><h2>Talk</h2>{make_thread_html('article')}</section></article>",
    "nameless comments inside": f"<main>{STORY}<div class='x'><h3>Talk</h3>{make_thread_html('div')}</div></main>",
    "long list of comments": f"<div class='a'>{STORY}</div><div class='b'><ol>{make_thread_html('li')}</ol></div>",
    "name of the site": f"<div class='a'><h1><a href='/'>Site</a></h1><p>{NOISE}</div><div class='b'>{STORY}",
    "header in a division": f"<div>{MENU}</div><div class='x'><header><h1>Title</h1></header>{BODY}</div>",
    "links inside": f"<article><div><a href='/'>Home</a> &gt; <a href='/n'>News</a></div>{STORY}"
    f"<div><a href='/buy'>{NOISE}</a></div></article>",
    "unlike parts": f"<div class='a'><h1>Title</h1><div class='b'><p>{FIRST}<p>Short.</div>"
    f"<div class='c'><p>{SECOND}<p>End.</div></div><div class='d'>{NOISE}</div>",
    "teaser": f"<main><article>{STORY}</article><article><h2><a href='/next'>Next</a></h2>{NOTICE * 3}",
    "misnamed wrapper": f"<div class='layout-sidebar'>{STORY}</div><div class='comments'>{COMMENTS}</div>",
    "nameless prompt": f"<div class='a'>{STORY}<div class='b'>{NOTICE}<button>Agree</button></div></div>",
    "menu left open": f"<nav>{MENU}<article>{STORY}</article><footer>{NOISE}",
}

# Article endings that resemble boilerplate (comments, prompts or menus), as (markup, expected lines).
LOOKALIKES = {
    "list": (
        f"<ul><li><b>A</b><br>{NOISE}<li><b>B</b><br>{NOISE}</ul>",
        ["A", NOISE, "B", NOISE],
    ),
    "boxes": (
        f"<div><b>A</b><p>{NOISE}</div>" * 2 + "<p>So.",
        ["A", NOISE, "A", NOISE, "So."],
    ),
    "sections": (f"<section><p><b>A</b><p>{NOISE}</section>" * 2, ["A", NOISE] * 2),
    "code": ("<div><pre>x = 1</pre><button>Copy</button></div>", ["x = 1"]),
    "source": ("<p><a href='/paper'>The paper</a>.</p>", ["The paper."]),
}


@pytest.mark.parametrize("title", ["<h1>Title</h1>", "<h2>Title</h2>"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout, title):
    head = '<!DOCTYPE html><head><title>T</title><style>p{}</style><script>let p="</p>x"</script></head>'
    body = LAYOUTS[layout].replace("<h1>Title</h1>", title)
    assert (
        extract_main_text(f"{head}<body>{body}<!-- <p>note</p> --></body>") == EXPECTED
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize("ending", LOOKALIKES)
def test_preserves_article_content_resembling_boilerplate(ending, wrapper):
    markup, expected_lines = LOOKALIKES[ending]
    page = f"<div>{MENU}</div><{wrapper}>{STORY}{markup}</{wrapper}>"
    assert extract_main_text(page) == "\n".join([EXPECTED, *expected_lines])


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> Fish &amp;\n\t chips&#33; <i>in</i>line <a href=x>link</a> &lt;b&gt; </p><p> </p><p>&eacute;"
    assert extract_main_text(page) == "Fish & chips! inline link <b>\né"


def test_smoothing_preserves_constant_signal_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(4, 3.0), 2.0) == pytest.approx(3.0)
    assert gaussian_smooth(np.array([9.0, 0, 9, 0, 0, 0, 0]), 1.0)[1] > 4
    assert cluster_threshold(np.array([0.1, 5.0, 0.3, 4.0, 0.0, 6.0])) == 4.0


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*re.findall("<[^<]*", "".join(LAYOUTS.values())), "<![x", "&#", "<", "</"]
        )
    )
)
def test_malformed_markup_produces_normalized_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 20_000 + FIRST
    long_page = "".join(f"<p>{FIRST} {i}" for i in range(3000))
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "plain",
        nested_page,
        long_page,
        f"x&#{'9' * 5000};",
    ]
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)] + [
        (None, "u", "twice")
    ] * 2
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )
    expected = [
        "",
        "",
        "",
        "plain",
        FIRST,
        long_page[3:].replace("<p>", "\n"),
        "x\ufffd",
        "twice",
        "twice",
    ]
    assert values(extract_page_texts(pages_df)) == [
        (*row[:2], text) for row, text in zip(rows, expected)
    ]
    assert extract_page_texts(pages_df.limit(0)).isEmpty()


def test_job_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert values(jobs.page_texts(spark, sample_dir)) == expected
