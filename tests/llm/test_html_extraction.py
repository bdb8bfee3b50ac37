import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import LONG_TEXT, to_multiset, prose, read_table_rows
from triloom.llm.__main__ import main
from triloom.llm.html_extraction import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)

FIRST, SECOND = prose(1, 60), prose(2, 80)
ARTICLE_HTML = (
    f"<h1>A title</h1><p>{FIRST}</p><p>Yes.<ul><li>one<li>two</ul><p>{SECOND}</p>"
)
ARTICLE_TEXT = f"A title\n{FIRST}\nYes.\none\ntwo\n{SECOND}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
FRAGMENTS = "<p> </p> <div </div> <article> <nav> <![x <!-- &#99999999; <td> <li> a < > <br/>".split()
FILLER_HTML = f"<p>{prose(3, 300)}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{FILLER_HTML}</aside>",
        f"<div>{NAV_LINKS_HTML}</div><div><b>Buy</b> now</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<p>Imprint</p></div>",
        f'<div id="cookieNotice">{FILLER_HTML}</div><div>{ARTICLE_HTML}</div><div class="user-comments">{FILLER_HTML}</div>',
        f'<main>{ARTICLE_HTML}<form>Mail</form><section id="comments"><article>{FILLER_HTML}</article></section></main>',
        f'<body class="sidebar"><form><div class="has-sidebar">{ARTICLE_HTML}</div><footer>Fine print</footer></form></body>',
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><i>2001</i></table>",
        f'<title>T</title><script>"</p>{FIRST}"</script>{NAV_LINKS_HTML}{ARTICLE_HTML}<p hidden>unseen</p><!-- {FIRST} -->{NAV_LINKS_HTML}',
        f'<article>{ARTICLE_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</h1><p>By me</p></header>")}</article>',
        f'<article>{ARTICLE_HTML.replace("<ul>", "<div class=ad-slot>Buy now</div><ul>")}</article><div>{FILLER_HTML}</div>',
        f"<main><article>{ARTICLE_HTML}{NAV_LINKS_HTML}<article>{FILLER_HTML}</article></article><article>{FILLER_HTML}</article></main>",
        f'<div class="a">{ARTICLE_HTML}</div><div class="b"><h3>Said</h3><div class="c"><p>{SECOND}</p></div></div>',
        f'<div>{ARTICLE_HTML.replace("</h1>", "</h1><div class=text>")}</div></div><div class="x"><p>Fine print</p></div>',
        f'<main><section>{ARTICLE_HTML.replace("<p>", "</section><section><p>")}</section></main><div>{FILLER_HTML}</div>',
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("wrapper", ["body", "div", "main"])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class=intro>{title}{0}</div><div class=body>{1}{2}</div>",
        "<section class=lead>{title}{0}</section><section class=text>{1}</section><div class=end>{2}</div>",
        "{title}<div><div class=text>{0}</div></div><div><div class=text>{1}</div></div><div><div>{2}</div></div>",
        "<div>{title}{0}</div><aside>{chatter}</aside><div>{1}</div>{links}<div>{2}</div>",
    ],
)
def test_extracts_full_article_split_across_containers(wrapper, layout):
    texts = [prose(seed, 80) for seed in range(23)]
    parts = [
        "".join(f"<p>{text}</p>" for text in part)
        for part in (texts[:1], texts[1:21], texts[21:])
    ]
    article_html = layout.format(
        *parts, title="<h1>A title</h1>", chatter=FILLER_HTML, links=NAV_LINKS_HTML
    )
    page = f"<{wrapper}>{NAV_LINKS_HTML}{article_html}</{wrapper}><div><p>Fine print</p></div>"
    assert extract_page_text(page).split("\n") == ["A title", *texts]


def test_keeps_short_leading_and_trailing_blocks_in_separate_containers():
    texts = [FIRST, "Yes.", SECOND, FIRST, "So it was.", "The end."]
    blocks = "".join(
        f"<div class=row><div class=text><p>{text}</p></div></div>" for text in texts
    )
    page = f"<div class=intro><h1>A title</h1><p>In short</p></div>{blocks}<div><p>Fine print</p></div>"
    assert extract_page_text(page).split("\n") == ["A title", "In short", *texts]


def test_keeps_trailing_block_unless_copyright_notice():
    assert (
        extract_page_text(f"<div>{ARTICLE_HTML}</div><div>{FIRST}</div>")
        == f"{ARTICLE_TEXT}\n{FIRST}"
    )
    assert (
        extract_page_text(f"<div>{ARTICLE_HTML}</div><div>&copy; {FIRST}</div>")
        == ARTICLE_TEXT
    )


def test_keeps_all_equally_ranked_articles():
    assert (
        extract_page_text(
            f"<article><p>{FIRST}</article><article><p>{SECOND}</article>"
        )
        == f"{FIRST}\n{SECOND}"
    )
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}</article>" * 2)
        == f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "extra",
    [
        '<ins class="adslot">Buy now</ins>',
        '<small class="copyright">All rights <b>reserved</b></small>',
        '<div aria-label="Advertisement">Buy now</div>',
        '<div aria-hidden="true">Loading</div>',
        f'<ol class="commentlist"><li>{FILLER_HTML}</ol>',
        f'<div itemprop="comment">{FILLER_HTML}</div>',
        f"<div><h3>3 Comments</h3><div><h4>A reader</h4>{FILLER_HTML}</div></div>",
        f"<h2>Leave a reply</h2>{FILLER_HTML}",
    ],
)
def test_removes_boilerplate_inside_main_content(wrapper, extra):
    assert (
        extract_page_text(f"<{wrapper}>{ARTICLE_HTML}{extra}</{wrapper}>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "opening, closing",
    [("<header>", "</header>"), ('<div class="post-header">', "</div>")],
)
def test_keeps_title_in_post_header(opening, closing):
    post = ARTICLE_HTML.replace("<h1>", f"{opening}<h1>").replace(
        "</h1>", f"</h1><p>By me</p>{closing}"
    )
    page = f'<body class="single-post"><header><h1>Site</h1></header><div class="post">{post}</div>'
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "part, text",
    [
        ('<p>Tea <span class="ad">Buy now</span> is hot', "Tea is hot"),
        ('<p>Tea <span class="share">is hot</span>', "Tea is hot"),
        ('<pre><span class="comment"># boil it</span></pre>', "# boil it"),
        ('<section id="social-history-of-tea"><p>Tea is old</section>', "Tea is old"),
        ("<h2>Comments on tea</h2><p>It is hot", "Comments on tea\nIt is hot"),
        (
            "<h2>Related posts</h2><p>Coffee<h2>Brewing</h2><p>Boil it",
            "Brewing\nBoil it",
        ),
        ("<div><h2>Related posts</h2><p>Coffee</div><p>Boil it", "Boil it"),
    ],
)
def test_keeps_content_adjacent_to_or_named_like_boilerplate(part, text):
    assert (
        extract_page_text(f"<article>{ARTICLE_HTML}{part}</article>")
        == f"{ARTICLE_TEXT}\n{text}"
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p>\n Fish &amp;amp; ch<b>ip</b>s&nbsp;&#x1F600;\t&lt;b&gt; <a href=x>here</a> </p><p> </p><p>a<br>b"
    assert extract_page_text(page) == "Fish &amp; chips \U0001f600 <b> here\na\nb"


def test_smoothing_and_clustering_keep_short_line_between_content_lines():
    ratios = np.array([0, 1, 0, 0, 0, 90, 2, 80, 0, 0, 0, 1.0])
    smoothed = gaussian_smooth(ratios, 1.0)
    assert np.flatnonzero(
        (smoothed >= cluster_threshold(smoothed)) & (ratios > 0)
    ).tolist() == [5, 6, 7]
    assert gaussian_smooth(np.full(2, 5.0), 1.0) == pytest.approx(5)


@given(st.lists(st.sampled_from(FRAGMENTS)))
@settings(deadline=None)
def test_parser_handles_malformed_html(fragments):
    assert "" not in (extract_page_text("".join(fragments)) or "none").split("\n")


def test_returns_text_for_every_edge_case_page(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        "bare": "bare",
        "<div>" * 20_000 + LONG_TEXT: LONG_TEXT,
    }
    rows = [(None, page, "extra", "extra") for page in expected] * 2
    pages = spark.createDataFrame(
        rows, "page_id long, html string, text string, n_chars string"
    )
    assert to_multiset(extract_main_text(pages)) == to_multiset(
        [(None, text, len(text)) for text in expected.values()] * 2
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def article(page):
    blocks = re.split("<(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_tag_ratios_find_article_without_semantic_markup(sample_dir):
    def strip_semantic_markup(page):
        return re.sub(
            "<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page
        ).replace("h1>", "p>")

    pages = [page for (page,) in read_table_rows(sample_dir, "pages", "html")]
    assert (
        np.mean(
            [
                extract_page_text(strip_semantic_markup(page)) == article(page)
                for page in pages
            ]
        )
        > 0.9
    )


def test_job_output_matches_article_element_text(spark, sample_dir, tmp_path):
    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := article(page), len(text)) for page_id, url, page in pages
    ]
    main(["page_main_texts", sample_dir, str(tmp_path / "texts")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "texts"))) == to_multiset(
        expected
    )
