import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paystrata.llm.html_extraction import extract_main_text, main_text
from paystrata.llm.jobs import page_texts
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    sorted_rows,
    random_text,
    read_table_rows,
    with_clashing_columns,
)

# All pages, notices and reader comments are synthetic.
FIRST = random_text(1, 70)
SECOND = random_text(2, 90)
ASIDE = random_text(3, 60)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(9))
    + "</ul>"
)
ARTICLE_HTML = (
    f"<h1>Headline</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>The end.</p>"
)
HTML_FRAGMENTS = [
    f"<{end}{tag}>"
    for tag in "p li br h1 nav div main form".split()
    for end in ("", "/")
]
HTML_FRAGMENTS += [
    "<a href=x>",
    "<script>",
    "<!--",
    "-->",
    *"<>=&'\" \n",
    "&#x",
    "&nbsp;",
    "word",
]
HTML_FRAGMENTS += ["<article>", "</article>", "<div class=ad>", "<pre>"]
ARTICLE_TEXT = f"Headline\n\n{FIRST}\n\nShort.\n\n{SECOND}\n\nThe end."


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        "<div>" + ARTICLE_HTML.replace("><p>", "></div><div><p>", 3),
        f"<div>{MENU_HTML}</div><div>Buy one now</div><div>{ARTICLE_HTML}</div><div><p>All rights.</p></div>",
        f"<table><tr><td>Our site{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}Imprint</table>",
        f"<header>{ASIDE}</header><main>{ARTICLE_HTML}</main><aside>{ASIDE}</aside><footer>{ASIDE}",
        f"<div>{ASIDE}</div><article>{ARTICLE_HTML}<section id=comments><article>{ASIDE}</article>",
        f'<div class="page has-sidebar">{ARTICLE_HTML}<div class="rightSidebar">{ASIDE}</div></div>',
        f'<p class="cookie-notice">{ASIDE}{ARTICLE_HTML}<form>{ASIDE}<input value="a>b"></form>',
        f"<FORM><NAV>{MENU_HTML}</NAV><ARTICLE>{ARTICLE_HTML}</ARTICLE></FORM>",
        f"<div><article>A teaser</article></div><div>{ARTICLE_HTML}</div>",
        f'<title>{ASIDE}</title><script>s = "<p>{ASIDE}</p>"</script><!-- <p>{ASIDE} -->{ARTICLE_HTML}',
        f'{ARTICLE_HTML}<div hidden>{ASIDE}</div><div style="display: none">{ASIDE}</div><style>p {{',
        ARTICLE_HTML.replace(
            "<p>The end", f'<div class="ad"><div>{ASIDE}</div></div><p>The end'
        ),
        "<article>"
        + ARTICLE_HTML.replace(
            "<h1>Headline</h1>", "<header><h1>Headline</h1>By me</header>"
        ),
    ],
    ids=range(14),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content-sidebar-wrap">{ARTICLE_HTML}<div class="sidebar">{ASIDE}</div></div>',
        f'<article class="post comments-open">{ARTICLE_HTML}<div id="comments">{ASIDE}</div></article>',
        f'<form id="page"><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><footer>{ASIDE}</footer></form>',
        f'<div class="masthead"><h1>Our site</h1></div><div class="ad-margins">{ARTICLE_HTML}</div>',
        f'<div class="modal"><h1>Cookies</h1>{ASIDE * 9}</div><div>{ARTICLE_HTML}</div>',
    ],
    ids=range(5),
)
def test_extracts_article_despite_wrapper_named_like_boilerplate(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        "<form><h1>Log in</h1><p>Enter your name to go on.</p></form>",
        f'<div class="cookie-notice">{ASIDE * 9}</div>',
        f"<aside>{ARTICLE_HTML}</aside>",
    ],
    ids=range(3),
)
def test_boilerplate_only_page_yields_empty_text(page):
    assert main_text(page) == ""


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{ARTICLE_HTML}<article><b>A reader</b><p>{ASIDE}</p></article></article>",
        f"<article><h2>Before</h2>{ASIDE}</article><article>{ARTICLE_HTML}</article><article>{ASIDE}",
        "<article>" + ARTICLE_HTML.replace("</h1>", "</h1><article>"),
    ],
    ids=range(3),
)
def test_removes_other_articles_only_if_one_has_headline_and_prose(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("story", "text"),
    [(ARTICLE_HTML, ARTICLE_TEXT), (f"<p>{FIRST}</p>", FIRST)],
    ids=range(2),
)
def test_trims_short_boilerplate_at_edges_of_main_element(story, text):
    page = f"<main><div>Buy one now</div><div>{story}</div><div><p>All rights.</p></div></main>"
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("zone", "blocks"),
    [
        ("main", ["By me", "Today", FIRST]),
        ("main", [random_text(5, 2000), FIRST]),
        ("main", ["Closed today.", "Sorry."]),
        ("article", [FIRST, "The end."]),
    ],
    ids=range(4),
)
def test_keeps_main_and_article_content_across_layout_changes(zone, blocks):
    body = "".join(f"<div><p>{block}</p></div>" for block in blocks)
    page = f"<{zone}><div><h1>Headline</h1></div>{body}</{zone}>"
    assert main_text(page) == "\n\n".join(["Headline", *blocks])


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize("n_links", [1, 3])
def test_keeps_link_only_blocks_between_paragraphs(wrapper, n_links):
    titles = [f"Part {n}" for n in range(n_links)]
    links = "".join(f'<h2><a href="/part">{title}</a></h2>' for title in titles)
    page = f"<{wrapper}>{MENU_HTML}<h1>Headline</h1><p>{FIRST}{links}<p>{SECOND}{MENU_HTML}</{wrapper}>"
    assert main_text(page) == "\n\n".join(["Headline", FIRST, *titles, SECOND])


def test_removes_menu_between_headline_and_first_paragraph():
    assert main_text(ARTICLE_HTML.replace("</h1>", f"</h1>{MENU_HTML}")) == ARTICLE_TEXT


def test_heading_anchors_and_syntax_highlighting_are_not_boilerplate():
    code = '<pre>x = 1 <span class="token comment"># one</span></pre>'
    page = f'<article>{ARTICLE_HTML}<h2 id="related-work">Related work</h2>{code}</article>'
    assert main_text(page) == f"{ARTICLE_TEXT}\n\nRelated work\n\nx = 1 # one"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; &lt;b&gt; &#233;&#xE9;&eacute;</p>", "a &lt; <b> ééé"),
        ("<p> one\n\t two&nbsp;<b>th</b>ree </p>", "one two three"),
        ("<p>1 < 2 <a href=x>and a link</a></p>", "1 < 2 and a link"),
        ("<p>one<br>two<br> <br/>three<p>four", "one two\n\nthree\n\nfour"),
        ("<ul><li>one<li>two</ul></div></b>", "one\n\ntwo"),
        ("<p>cut <a href='x", "cut"),
        ("<p>&#" + "1" * 5000 + ";</p>", "�"),
        (f"<nav>{ASIDE}</nav>{MENU_HTML}", ""),
    ],
    ids=range(8),
)
def test_decodes_and_normalizes_blocks(page, text):
    assert main_text(page) == text


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_normalized_blocks(page):
    blocks = main_text(page).split("\n\n")
    assert blocks == [""] or all(
        block and block == " ".join(block.split()) for block in blocks
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(4, 300_000)
    pages = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
    ]
    pages += [(4, "<div>" * 50_000 + long_text)]
    df = with_clashing_columns(
        spark.createDataFrame(pages, "page_id int, html string"), "text"
    )
    rows = extract_main_text(df).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        long_text,
    ]
    assert_clashing_columns_survive(rows)
    assert not extract_main_text(df.limit(0)).collect()


def test_page_texts_job_on_sample_data(spark, sample_data):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = read_table_rows(sample_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted_rows(page_texts(spark, sample_data).collect()) == sorted_rows(
        expected
    )
