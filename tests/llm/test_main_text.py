"""Test main text extraction across page layouts. All pages are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.html_blocks import Page
from fleetlake.llm.main_text import extract_main_text, main_text
from tests.comparing import query_duckdb, assert_same_rows, plan_of, collect_rows
from tests.llm.building import documents, generate_text

LINES = [
    "A headline",
    generate_text(1, 60),
    "A subheading",
    generate_text(2, 90),
    "Short.",
    "first item",
    "second item",
    generate_text(3, 40),
]
HEADLINE = f"<h1>{LINES[0]}</h1>"
BODY = "<p>{}</p><h2>{}</h2><p>{}<p><b>{}<br><ul><li>{}<li>{}</ul><blockquote><p>{}</p></blockquote>".format(
    *LINES[1:]
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a></li>' for n in range(12))
    + "</ul>"
)
HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <h1> </h2> <div> </div> <b> </b> <svg> </svg> < > & a. <!--".split()
HTML_FRAGMENTS += [
    "<a href=x>",
    "<section id=a-b>",
    "<article>",
    "<pre>",
    "<form>",
    "<h3>",
    "Comments",
    "Advertisement",
]
BOILERPLATE = f"<p>{generate_text('note', 35)}</p>"


def comments(attribute: str) -> str:
    return "".join(
        f"<div {attribute}><b>reader {n}</b><p>{generate_text(n, 70)}</p></div>"
        for n in range(10, 20)
    )


LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{BOILERPLATE}</header><nav>{MENU}</nav><main><article><header>{HEADLINE}"
    f"<p>By someone</p></header>{BODY}<footer>{BOILERPLATE}</footer></article><section id=comments>{comments('')}</section>"
    f"</main><aside>{BOILERPLATE * 20}</aside><form>{BOILERPLATE}<button>Go</button></form><footer>{BOILERPLATE}</footer>",
    "telling names": f'<div class="cookieNotice">{BOILERPLATE}</div><div class="page has-sidebar"><div class="post">{HEADLINE}'
    f'<div class="entry">{BODY}<div class="ad-slot">{BOILERPLATE}</div></div></div><div id="sidebar">{BOILERPLATE * 20}</div>'
    f"{comments('class=comment')}</div>",
    "meaningless names": f"<div class=a1>{MENU}</div><div class=b2>{BOILERPLATE}</div><div class=c3>{HEADLINE}{BODY}</div>"
    f"<div class=d4>{comments('class=e5')}</div><div class=f6>{BOILERPLATE}</div>",
    "no names": f"<div>{MENU}</div><div>{BOILERPLATE}</div><div>{HEADLINE}{BODY}</div>"
    f"<div>{comments('')}</div><div>{BOILERPLATE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{HEADLINE}{BODY}<td>{BOILERPLATE}<tr><td>{generate_text('foot', 12)}</table>",
    "all in a form": f"<form><div>{MENU}</div><div>{HEADLINE}{BODY}</div><div class=footer>{BOILERPLATE}</div></form>",
    "comments in a list": f"<div>{HEADLINE}{BODY}<ol>{f'<li><div>reader</div>{BOILERPLATE}' * 9}</ol></div>",
    "bare": HEADLINE + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>write("</p>")</script></head>'
    assert (
        main_text(f"{head}<body>{LAYOUTS[layout]}</body></html>").split("\n") == LINES
    )


@pytest.mark.parametrize(
    "layout", ["meaningless names", "no names", "table", "all in a form"]
)
def test_ratio_heuristics_extract_article_without_headline(layout):
    assert main_text(LAYOUTS[layout].replace(HEADLINE, "")).split("\n") == LINES[1:]


def test_ratio_heuristics_extract_sample_articles_without_semantic_markup(sample_dir):
    pages = [page for (page,) in query_duckdb("SELECT html FROM pages", sample_dir)]
    stripped_pages = (
        re.sub("<(/?)(?:article|div|footer|nav)[^>]*>", r"<\1div>", page)
        for page in pages
    )
    assert sum(
        main_text(page) == main_text(stripped)
        for page, stripped in zip(pages, stripped_pages)
    ) > 0.97 * len(pages)


def test_short_article_keeps_headline_and_is_preferred_over_longer_comments():
    for page in (
        f"<article>{HEADLINE}<p>{generate_text(4, 15)}</p></article><div class=a>{comments('class=b')}</div>",
        f"<div class=post><div class=post-header>{HEADLINE}By someone</div><p>{generate_text(4, 15)}</p></div>",
    ):
        assert main_text(page).split("\n") == [LINES[0], generate_text(4, 15)]


def test_keeps_container_inside_article_unless_link_heavy():
    page = f"<div class=a>{BODY}<div class=b><pre>x = 1</pre></div><div class=c>{MENU}</div>{BODY}</div>"
    assert main_text(page).split("\n") == [*LINES[1:], "x = 1", *LINES[1:]]


TEXTS = [
    generate_text(seed, words) for seed, words in enumerate([25, 70, 90, 12, 60, 45])
]
PARAGRAPHS = [f"<p>{text}</p>" for text in TEXTS]
OPENING = "".join(PARAGRAPHS[:3])
BRIEF = PARAGRAPHS[3]
CLOSING = "".join(PARAGRAPHS[4:])
TEASER = f"<div class=t><h3><a href=/x>{generate_text('title', 5)}</a></h3>{BOILERPLATE}</div>"

SPLIT_CONTENT_LAYOUTS = {
    "boxes of several names": f"<div class=a>{OPENING}</div><div class=b>{BRIEF}</div><div class=c>{CLOSING}</div>",
    "a lead before the body": f"<div class=a>{PARAGRAPHS[0]}</div><div class=b>{''.join(PARAGRAPHS[1:])}</div>",
    "a box for each paragraph": "".join(
        f"<div>{paragraph}</div>" for paragraph in PARAGRAPHS
    ),
    "numbered paragraphs": "".join(
        f"<div id=p{number}>{text}</div>" for number, text in enumerate(TEXTS)
    ),
    "numbered sections": "".join(
        f"<section id=s{n}>{paragraph}</section>"
        for n, paragraph in enumerate(PARAGRAPHS)
    ),
    "framed code at the end": "".join(PARAGRAPHS[:-1])
    + f"<div class=k><pre>{TEXTS[-1]}</pre></div>",
}
INLINE_BOILERPLATE = {
    "words around a link": f"<div class=k>{generate_text('offer', 9)} <a href=/buy>Buy</a></div>",
    "a paragraph around a link": f"<div class=k><p>{generate_text('offer', 9)} <a href=/buy>Buy</a></p></div>",
    "a labelled advert": f"<div class=k><span>Advertisement</span>{BOILERPLATE}</div>",
    "titled links": f"<div class=k><h3>Also worth a look</h3>{MENU}</div>",
}
TRAILING_BOILERPLATE = {
    "comments": f"<div class=k><h3>What others think</h3>{comments('class=e')}</div>",
    "comments as articles": comments("").replace("div", "article"),
    "announced comments": f"<h3>Comments (2)</h3>{BOILERPLATE * 2}",
    "one long comment": f"<div class=k><h3>1 Kommentar</h3><div class=e>{BOILERPLATE * 30}</div></div>",
    "teasers": TEASER * 4,
}


def extract_lines_per_container(content: str) -> list[list[str]]:
    """Return the lines extracted from a headline and content wrapped in an ``article``, then in a generic ``div``."""
    pages = (
        f"<div>{MENU}</div><{tag} class=m>{HEADLINE}{content}</{tag}>{BOILERPLATE}"
        for tag in ("article", "div")
    )
    return [main_text(page).split("\n") for page in pages]


@pytest.mark.parametrize("division", SPLIT_CONTENT_LAYOUTS)
def test_extracts_full_article_split_across_containers(division):
    assert (
        extract_lines_per_container(SPLIT_CONTENT_LAYOUTS[division])
        == [[LINES[0], *TEXTS]] * 2
    )


@pytest.mark.parametrize("insert", INLINE_BOILERPLATE)
def test_removes_promotions_between_paragraphs(insert):
    assert (
        extract_lines_per_container(
            OPENING + INLINE_BOILERPLATE[insert] + BRIEF + CLOSING
        )
        == [[LINES[0], *TEXTS]] * 2
    )


@pytest.mark.parametrize("afterword", TRAILING_BOILERPLATE)
def test_removes_comments_and_teasers_inside_article_container(afterword):
    assert (
        extract_lines_per_container(
            "".join(PARAGRAPHS) + TRAILING_BOILERPLATE[afterword]
        )
        == [[LINES[0], *TEXTS]] * 2
    )


def test_removes_link_lists_and_keeps_text_lists():
    assert extract_lines_per_container(BODY + MENU) == [LINES] * 2


def test_id_matching_heading_text_is_not_treated_as_boilerplate():
    content = f"{OPENING}<h2 id=search>Search</h2>{BRIEF}<section id=related-work><h2>Related work</h2>{CLOSING}"
    assert (
        extract_lines_per_container(content)
        == [[LINES[0], *TEXTS[:3], "Search", TEXTS[3], "Related work", *TEXTS[4:]]] * 2
    )


def test_keeps_article_in_sidebar_named_wrapper_despite_many_comments():
    page = f"<div class=content-sidebar-wrap>{HEADLINE}{BODY}</div><div id=comments>{comments('')}</div>"
    assert main_text(page).split("\n") == LINES


def test_site_name_is_not_treated_as_headline():
    page = f"<div class=a><h1>Site</h1></div><div class=b>{MENU}</div><div class=c><h2>{LINES[0]}</h2>{BODY}</div>"
    assert main_text(page).split("\n") == LINES


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp; b &lt;i&gt; &#233;&#x1F600; &amp;lt;</p>", ["a & b <i> é😀 &lt;"]),
        (
            "<P>  one\n\ttwo&nbsp;<I>th</I>ree<br>four</P>five<br> <br>six",
            ["one two three four", "five", "six"],
        ),
        ('<p title="a > b">1 < 2<!-- <p>no</p> --></p></div></b>end', ["1 < 2", "end"]),
        (
            "<p>a<span hidden>b</span><svg/>c<svg><text>d</text></svg></p><p style='display: none'>e<p>f",
            ["ac", "f"],
        ),
        ("<h2>a</h3>b<select><option>c</select><script>never closed", ["a", "b"]),
        (f"<p>&#{'9' * 5_000};</p>", ["�"]),
    ],
    ids=range(6),
)
def test_parsed_text_matches_browser_rendering(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(tokens):
    assert "<div>" not in main_text("".join(tokens))


def test_preserves_rows_and_columns_for_edge_case_pages(spark):
    long_text = generate_text("long", 50_000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{BOILERPLATE}</nav>", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        (long_text, long_text),
    ]
    cases += [("plain text", "plain text")] * 2
    schema = "page_id LONG, html STRING, text INT"
    pages = documents(spark, [(None, html, 1) for html, _ in cases], schema)
    result = extract_main_text(pages)
    assert result.columns == pages.columns and "Exchange" not in plan_of(result)
    assert_same_rows(result.select("html", "text"), cases)
    assert collect_rows(extract_main_text(documents(spark, [], schema))) == []
