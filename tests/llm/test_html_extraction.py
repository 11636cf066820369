"""Tests for main text extraction using wrapper induction. All pages are synthetic."""

import html
import re

from chargelake.llm import queries
from chargelake.llm.dom import parse, align_slot_paths
from chargelake.llm.html_extraction import extract_main_text
from tests.llm.support import (
    collect_checked_records,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, read_table_rows
from tests.support.rows import make_dataframe

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page in which no tag or class distinguishes boilerplate from content."""
    optional_banner = '<div class="k">Today only: free delivery on all orders</div>' * (
        page_id % 2
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'{optional_banner}<div class="a">The Daily Example, since 1900</div><div class="b">{body}<p>Thanks!</p></div>'
        f'<div class="c">Tip number {page_id % 3} of the day</div><div>{generate_text(999, 80)}</div>'
    )


def test_tree_matching_aligns_around_inserted_and_repeated_nodes():
    exemplar, _ = parse("<div><ul><li>a</ul></div><div><h2>b</h2><p>c</div>")
    tree, blocks = parse("<section>new</section><div><h2>b</h2><p>c<p>d</div>")
    paths = align_slot_paths(tree, exemplar)
    assert [paths[block.element.place] for block in blocks] == [
        "/section",
        "/1/0",
        "/1/1",
        "/1/1",
    ]


def test_removes_constant_and_rotating_boilerplate_but_keeps_duplicate_page_content(
    any_session,
):
    articles = [
        [generate_text(10 * page_id + i, 12) for i in range(1 + page_id % 4)]
        for page_id in range(12)
    ]
    pages = [
        (page_id, "http://a.example/", make_non_semantic_page(page_id, paragraphs))
        for page_id, paragraphs in enumerate(articles)
    ]
    near_duplicate_template = (
        f"<article><h1>Same</h1><p>{generate_text(1, 30)}</p><p>{{}}</p></article>"
    )
    pages += [
        *[pages[0]] * 200,
        *(
            (100 + i, "http://b.example/", near_duplicate_template.format(i))
            for i in range(8)
        ),
    ]
    expected = [
        (page_id, "\n\n".join(articles[page_id]))
        for page_id, _, _ in pages
        if page_id < 100
    ]
    expected += [(100 + i, f"Same\n\n{generate_text(1, 30)}\n\n{i}") for i in range(8)]
    assert_rows_equal(
        extract_main_text(make_dataframe(any_session, PAGE_SCHEMA, pages)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_removes_boilerplate_from_rare_layout_on_large_host(any_session):
    articles = [
        [generate_text(10 * page_id + i, 12) for i in range(1 + page_id % 4)]
        for page_id in range(12)
    ]
    cases = [
        (make_non_semantic_page(page_id, paragraphs), "\n\n".join(paragraphs))
        for page_id, paragraphs in enumerate(articles)
    ]
    cases.append(
        (f"<nav>A menu that only this copy has</nav>{cases[0][0]}", cases[0][1])
    )
    common_layout = (
        '<div class="top">The Example Shop</div><section><p>{}</p></section>'
    )
    cases += [
        (common_layout.format(generate_text(seed, 20)), generate_text(seed, 20))
        for seed in range(1000, 1300)
    ]
    pages = make_dataframe(
        any_session,
        PAGE_SCHEMA,
        [
            (page_id, "http://a.example/", page)
            for page_id, (page, _) in enumerate(cases)
        ],
    )
    assert_rows_equal(
        extract_main_text(pages).select("page_id", "text"),
        [(page_id, text) for page_id, (_, text) in enumerate(cases)],
    )


def test_handles_single_pages_with_semantic_boilerplate_and_malformed_html(spark):
    page_with_boilerplate = f"""<html><head><title>T</title><script>"</p>"</script><style>p{{}}</style></head>
        <body class="has-sidebar">
        <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookie-notice">Accept</div>
        <main><article><header><h1>Fish &amp; chips</h1></header><p title="a>b">One\n  <b>tw</b>o<br>three&#33;
        <div class="ad">Buy</div><!-- <p>no</p> --><ul><li>First<li><a href=x>Second</a></ul><p hidden>No</p>
        <form>Name <button>Go</button></form><article>A comment</article></article>
        <section id="comments"><p>{generate_text(0, 99)}</p></section></main><aside>More</aside><footer>Legal</footer>"""
    cases = [
        (page_with_boilerplate, "Fish & chips\n\nOne two three!\n\nFirst\n\nSecond"),
        (
            f'<div class="with-sidebar"><h1>H</h1><p>{generate_text(1, 9)}</div><p><a href=/>Up</a>',
            f"H\n\n{generate_text(1, 9)}",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>{generate_text(2, 40_000)}", generate_text(2, 40_000)),
        *[("1 < 2 &lt;b&gt;</div><p>cut <a href=", "1 < 2 <b>\n\ncut")] * 2,
        *((None, ""), ("", ""), ("<nav>Only a menu</nav>", "")),
    ]
    pages = add_conflicting_columns(
        make_dataframe(spark, PAGE_SCHEMA, [(None, None, page) for page, _ in cases]),
        "text",
    )
    actual = [
        (row["text"], row["n_chars"])
        for row in collect_checked_records(extract_main_text(pages))
    ]
    assert_rows_equal(actual, [(text, len(text)) for _, text in cases])


def test_extracts_same_article_from_common_layouts(spark):
    body = f"<p>{generate_text(1, 20)}</p><p>{generate_text(2, 20)}</p>"
    h1_article = f"<h1>Head</h1>{body}"
    h2_article = f"<h2>Head</h2>{body}"
    logo = '<div><h1><a href="/">Site</a></h1></div>'
    comments = f"<p>{generate_text(3, 99)}</p>"
    layouts = [
        f'<div class="mainContent">{h1_article}<div class="userComments">{comments}</div><div id="adSlot">Buy</div></div>',
        f'<article>{h1_article}<ins class="ad">Buy</ins><a class="sponsored" href=x>Buy</a></article>',
        f'<article class="category-social has-comments">{h1_article}</article><div class="comments">{comments}</div>',
        f'<div class="no-sidebar"><article>{h2_article}</article></div>',
        f"{logo}<article>{h2_article}</article>",
        f'{logo}<div class="a">{h1_article}</div><div>Legal</div>',
        f'<div><h1><a href="/here">Head</a></h1>{body}</div>',
        f'<div class="post"><header><h1>Head</h1></header>{body}</div>',
        f'<div class="single-post"><header>Site</header>{h1_article}</div>',
        f'<div>Welcome</div><div role="main">{h2_article}</div><div>Legal</div>',
        f"<table><tr><td><a href=/>Home</a><td>{h1_article}<td>Side text</table>",
        f'<article>{h1_article}<div role="alert">Offline</div><div role="search">Find</div></article>',
    ]
    pages = make_dataframe(
        spark,
        PAGE_SCHEMA,
        [(page_id, None, layout) for page_id, layout in enumerate(layouts)],
    )
    expected = [
        (page_id, f"Head\n\n{generate_text(1, 20)}\n\n{generate_text(2, 20)}")
        for page_id in range(len(layouts))
    ]
    assert_rows_equal(extract_main_text(pages).select("page_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_dataframe(spark, PAGE_SCHEMA, [])).count() == 0


def test_query_returns_article_text_for_each_sample_page(spark, sample_dir):
    def build_expected_row(page: dict) -> tuple:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return page["page_id"], page["url"], text, len(text)

    assert_rows_equal(
        queries.page_texts(spark, sample_dir),
        map(build_expected_row, read_table_rows(sample_dir, "pages")),
    )
