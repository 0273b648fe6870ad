import html
import re

import pytest

from loanlake.llm import queries
from loanlake.llm.dom import match_trees, parse, slots
from loanlake.llm.html_extraction import extract_main_text, induce_wrappers
from tests.llm.corpus import (
    make_df,
    generate_text,
    collect_sorted_rows,
    read_stored_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def run_extraction(pages_df):
    return collect_sorted_rows(
        extract_main_text(pages_df, induce_wrappers(pages_df)), "page_id", "text"
    )


def make_non_semantic_page(page_id, paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from article content."""
    banner = "<table><tr><td></td></tr></table>" * (page_id % 4 == 0)
    return (
        f"<body>{banner}<div>Welcome to the Daily Example</div><div>Buy item {page_id % 3} today</div>"
        f"<div><h1>{paragraphs[0]}</h1>{''.join(f'<p>{text}' for text in paragraphs[1:])}"
        "<p>Sign up for more stories.</p></div><div>Printed on recycled pixels</div></body>"
    )


def test_query_extracts_article_text(spark, data_dir):
    expected = []
    for page in read_stored_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part))
            for part in re.split("<p>", article)
        )
        text = "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, data_dir)) == sorted(expected)


def test_learns_static_and_rotating_boilerplate_despite_duplicate_articles(spark):
    articles = [
        [generate_text(10 * i + j, 12) for j in range(2 + i % 5)] for i in range(40)
    ]
    articles += [articles[4]] * 20
    rows = [
        (
            page_id,
            f"https://News.example/{page_id}",
            make_non_semantic_page(page_id, paragraphs),
        )
        for page_id, paragraphs in enumerate(articles)
    ]
    assert run_extraction(make_df(spark, rows, PAGES_SCHEMA)) == list(
        enumerate(map("\n\n".join, articles))
    )


def test_preserves_article_lists_and_tables_with_repeated_text(spark):
    rows, expected = [], []

    def add_page(
        host, article_id, cells=(), opening_tags="<ul>", tag="li", boilerplate=""
    ):
        page_id = len(rows)
        paragraphs = [generate_text(10 * article_id + j, 40) for j in range(3)]
        body = "".join(f"<p>{text}</p>" for text in paragraphs)
        body += opening_tags + "".join(f"<{tag}>{cell}" for cell in cells) + boilerplate
        page = f"<div>Buy item {page_id % 3} today</div><div>{body}</div>"
        rows.append(
            (page_id, f"http://{host}.example/{page_id}", f"<article>{page}</article>")
        )
        expected.append((page_id, "\n\n".join([*paragraphs, *cells])))

    steps = [f"Step {i}" for i in range(20)]
    for i in range(100):
        article_id, cells = (0, steps) if i < 3 else (i, [])
        add_page("list", article_id, cells)
        add_page("table", article_id, cells, "<table><tr>", "td")
        add_page("shared-slot", article_id, cells, boilerplate="<li>Print this page")
        add_page("quoted", i, cells[:4], boilerplate="<li>Print this page")
        add_page("mostly-copies", *((0, steps) if i < 92 else (i, [])))
        add_page("pairs", i, [f"Part {i // 2}-{j}" for j in range(4)])
        add_page(
            "figures", i, [str((i + j) % 40) for j in range(8)], "<table><tr>", "td"
        )
    assert run_extraction(make_df(spark, rows, PAGES_SCHEMA)) == expected


def test_templates_are_per_host_and_require_distinct_pages(spark):
    render_page = "<div>Shared line</div><div>{}</div>".format
    rows = [
        (i, f"http://one.example/{i}", render_page(generate_text(i, 9)))
        for i in range(2)
    ]
    rows += [
        (2, "http://two.example/", render_page("Alone")),
        *[(3, "http://three.example/", render_page("Copy"))] * 12,
    ]
    rows += [
        (4, None, render_page("No address")),
        (5, "http://one.example/x", None),
        (None, "?", ""),
    ]
    assert run_extraction(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    ) == [
        (0, generate_text(0, 9)),
        (1, generate_text(1, 9)),
        (2, "Shared line\n\nAlone"),
        *[(3, "Shared line\n\nCopy")] * 12,
        (4, "Shared line\n\nNo address"),
        (5, ""),
        (None, ""),
    ]


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("a &lt;b&gt;  &amp;amp;\n&#233;<b>x</b><br>y < z", ["a <b> &amp; éx y < z"]),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>c --><P title='>'>one<p><i>two",
            ["one", "two"],
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f", list("abcdef")),
        (
            "<header>h</header><nav>n</nav><p>a<span class='ad'>x</span>b<footer>f",
            ["ab"],
        ),
        (
            "<div>x</div><article><header><h1 id='ads'>T</h1></header>a<form>f</form></article>",
            ["T", "a"],
        ),
        (
            "<main>a<div id='comments'><article>c</article></div><aside>s</aside>b</main>",
            ["a", "b"],
        ),
        (
            "<div class='has-sidebar'>a</div><div class='cookie-bar'>c</div><p hidden>h",
            ["a"],
        ),
        ("<div class='download shadow'>a</div><div class='sideBar'>s</div>", ["a"]),
        ("<form><main>a<svg/>b</main></form>", ["ab"]),
        (
            "<div><a href=/>Home</a> | <a href=/x>More</a></div><p>See <a href=/y>this</a>",
            ["See this"],
        ),
        ("<div>" * 5000 + "deep</p></span><![foo]> end<a", ["deep end"]),
        ("<p>word " * 50_000, ["word"] * 50_000),
    ],
    ids=range(12),
)
def test_parse_extracts_content_blocks(markup, expected):
    assert [
        block.text for block in parse(markup)[1] if not block.is_ruled_out
    ] == expected


@pytest.mark.parametrize("depth", [3, 200, 50_000])
def test_matches_end_tags_at_any_depth(depth):
    def get_content_blocks(markup):
        blocks = parse(markup)[1]
        return [
            (block.text, block.is_article_title)
            for block in blocks
            if not block.is_ruled_out
        ]

    wrap_in_divs = ("<div>" * depth + "{}" + "</span></div>" * depth).format
    inner = "<h2>T</h2><nav><div>n</div>n</nav>deep"
    expected = [("A", False), ("T", True), ("deep", False), ("B", False)]
    assert (
        get_content_blocks(
            f"<div><article><p>A</p>{wrap_in_divs(inner)}<p>B</p></article>x</div>"
        )
        == expected
    )
    assert (
        get_content_blocks(wrap_in_divs(f"<article><p>A</p>{inner}<p>B</p></article>x"))
        == expected
    )


def test_match_trees_finds_maximum_ordered_matching():
    template = ["", ["div", ["ul"]], ["div", ["h1"], ["p"]], ["div"]]
    page = ["", ["div", ["h1"], ["table"], ["p"]], ["div"]]
    assert match_trees(page, template)[0] == 5
    assert slots(page, template) == [
        "",
        "/div:2",
        "/div:2/h1:1",
        "/div:2/table:",
        "/div:2/p:",
        "/div:3",
    ]


def test_handles_empty_input(spark):
    assert run_extraction(make_df(spark, [], PAGES_SCHEMA)) == []
