import html
import re

import pytest
from pyspark.sql.functions import lit

from farelake.llm.html_extraction import extract_main_text, page_text
from farelake.llm.queries import page_texts
from tests.llm.support import collect_by_id, prose
from tests.support.compare import assert_same_rows

# All pages, including their reader comments, are synthetic test data.
BOILERPLATE_HTML = """<!DOCTYPE html><HTML><head><title>Site</title><style>p{}</style><script>var end="</p>";</script>
<body class="has-sidebar"><header><h1>Site name</h1></header>
<nav><ul><li><a href=/>Home<li><a href="/x>y">News</ul></nav>
<div id="cookieNotice">We use cookies.</div><div class="layout"><aside>Popular posts</aside>
<article class="post-17 tag-social"><header><h1>Fish &amp; chips</h1></header>
<div class="body"><p>One <b>bo</b>ld\n  claim&#33; 1 < 2 &lt;p&gt;<p>A <a href="/more">link</a>.<!-- <p>hidden</p> -->
<div class="ad"><div>Buy</div> now</div><ul><li>first<li>second</ul><span style="display: none">unseen</span>
<table><tr><td>left<td>right</table><form><label>Email</label><input></form></div>
<section class="comments"><article><p>Nice post, and a much longer comment than the whole article itself.</p></article>
</section></article></div><footer>&copy; Site"""


@pytest.fixture(scope="module")
def pages(table):
    conflicting_cols = dict.fromkeys(["host", "paths", "path", "text", "count"], lit(0))
    return (
        lambda rows: table("page_id bigint, url string, html string", rows)
        .coalesce(2)
        .withColumns(conflicting_cols)
    )


def make_non_semantic_page(index, body, sidebar):
    return f'<div class="col{index} c-main"><p>{body}</p></div><div class="c-rail"><p>{sidebar}</p></div>'


@pytest.mark.parametrize(
    "page, text",
    [
        (
            BOILERPLATE_HTML,
            "Fish & chips\nOne bold claim! 1 < 2 <p>\nA link.\nfirst\nsecond\nleft\nright",
        ),
        ("no markup &eacute; at all", "no markup é at all"),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="endless references"
        ),
        ("<nav>Menu</nav><footer>Only boilerplate</footer>", ""),
        (
            '<ul><li><a href="/">Home</a></ul><h1>Title</h1><p>Text<br>goes on',
            "Title\nText\ngoes on",
        ),
        (
            "<form><div><article><p>Wrapped in a form</p></article>Search</div></form>",
            "Wrapped in a form",
        ),
        (
            "<article><p><b>open<p>still</b> here</i></span><p>end<script>never closed <p>",
            "open\nstill here\nend",
        ),
        (
            "<div><h1>Head</h1><div><p>A body of text, far longer.</p></div></div>",
            "Head\nA body of text, far longer.",
        ),
        (
            "<main><section>Part one</section><section>Part two</section></main>",
            "Part one\nPart two",
        ),
    ],
)
def test_extracts_only_article_text(page, text):
    assert page_text(page)[0] == text


@pytest.mark.parametrize(
    "head", ["<h1>Head</h1>", '<div class="t"><h1>Head</h1></div>', "<h2>Head</h2>"]
)
def test_extracts_article_without_semantic_tags_or_class_names(head):
    menu = "".join(
        f'<li><a href="/{number}">Section {number}</a>' for number in range(4)
    )
    paragraphs = [prose(seed, 30) for seed in range(3)]
    comments = "".join(
        f'<div class="k"><p>{prose(seed, 30)}</p></div>' for seed in range(10, 16)
    )
    page = (
        f'<div class="w"><div class="m"><ul>{menu}</ul></div>'
        f'<div class="a">{head}<p>{"<p>".join(paragraphs)}<ul>{menu}</ul></div>'
        f'<div class="s"><p>{prose(20, 35)}</p></div><div class="c">{comments}</div><div class="f">Imprint</div></div>'
    )
    assert page_text(page)[0] == "\n".join(["Head", *paragraphs])


@pytest.mark.parametrize(
    "layout",
    [
        '<main><div class="post">{head}{body}</div><div id="comments"><article>{other}</article></div></main>',
        '<div class="post"><div class="post-header">{head}</div><div class="post-body">{body}</div></div><p>End',
        "<table><tr><td><a href=a>A</a></td><td>{head}{body}</td><td>{other}</td></tr></table>",
        "<div><a href=a>A</a></div><div>{head}{body}</div><div>{other}</div>",
        '<div id="top">Welcome</div><div id="content">{head}{body}</div><div id="right">{other}</div>',
        '<div class="content-sidebar-wrap"><article>{head}{body}</article><aside>{other}</aside></div>',
        '<article>{head}{body}</article><div class="more"><article class="teaser">{other}</article></div>',
    ],
)
def test_extracts_article_from_common_layouts_despite_longer_adjacent_text(layout):
    paragraphs = [prose(seed, 20) for seed in range(2)]
    page = layout.format(
        head="<h1>Head</h1>",
        body=f"<p>{paragraphs[0]}</p><p>{paragraphs[1]}</p>",
        other=prose(2, 70),
    )
    assert page_text(page)[0] == "\n".join(["Head", *paragraphs])


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="page sidebar-right"><div class="text">{article}</div><div class="sidebar">{other}</div></div>',
        '<form><div class="layout-sidebar"><article>{article}</article><aside>{other}</aside></div></form>',
        '<form><div class="nav">Menu</div><div id="content">{article}</div></form><div>Imprint</div>',
        '<div class="widget Blog"><div>{article}</div></div><div class="widget">{other}</div>',
        '<article><div class="elementor-widget-container">{article}</div></article>',
        "<nav><a href=a>A</a><article>{article}</article><footer>{other}</footer>",
        '<header><a href=a>A</a><div class="text">{article}</div><div class="comments">{other}',
        '<div class="overflow-hidden"><article class="comments-enabled hidden-print">{article}</article></div>',
        '<article><svg><title/></svg><iframe src="/player"/>{article}</article>',
    ],
)
def test_extracts_article_from_wrapper_that_resembles_boilerplate(layout):
    body = prose(0, 30)
    page = layout.format(article=f"<h1>Head</h1><p>{body}</p>", other=prose(1, 70))
    assert page_text(page)[0] == f"Head\n{body}"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            '<div class="header"><h1>Site</h1><p>All the news</p></div><article></article>',
            "",
        ),
        (
            '<div class="cookie-notice"><h1>Cookies</h1><p>We use very many.</p></div><p>Brief</p>',
            "Brief",
        ),
        (
            '<article><h1>Head</h1></article><div class="sidebar"><h1>About</h1><p>Who we are</p></div>',
            "Head",
        ),
        ("<aside><form><h1>Sign up</h1><p>Get our letter</p></form></aside>", ""),
    ],
)
def test_boilerplate_with_heading_is_not_treated_as_article_wrapper(page, text):
    assert page_text(page)[0] == text


@pytest.mark.parametrize(
    "markup",
    [
        "<!-->",
        "<!--->",
        "<!-- note --!>",
        "<script>run()</script async>",
        "<style>p{}</style/>",
        "</>",
        "</ p>",
    ],
)
def test_markup_termination_matches_browser_parsing(markup):
    assert (
        page_text(
            f"<article><p>One{markup} two</p><!-- note --><p>Three</p></article>"
        )[0]
        == "One two\nThree"
    )


@pytest.mark.parametrize(
    "unread",
    [
        *(
            f"<{tag}>Not supported</{tag}>"
            for tag in ("audio", "canvas", "noembed", "noframes", "search", "video")
        ),
        *(
            f'<div role="{role}">Sign in</div>'
            for role in ("alert", "Dialog", "menubar", "search", "toolbar")
        ),
        *(
            f'<p style="{style}">Unseen</p>'
            for style in ("DISPLAY:\tNONE", "color: red; visibility: hidden")
        ),
    ],
)
def test_excludes_fallback_content_controls_and_hidden_text(unread):
    page = f'<article><p>One</p>{unread}<p class="alert" style="backface-visibility: hidden">Two</p></article>'
    assert page_text(page)[0] == "One\nTwo"


def test_strips_byte_order_mark():
    assert page_text("\ufeff<p>Text</p>")[0] == "Text"


def test_preserves_comments_in_code_blocks():
    assert (
        page_text('<pre>x = 1 <span class="token comment"># one</span></pre>')[0]
        == "x = 1 # one"
    )


@pytest.mark.parametrize(
    "markup",
    [
        "<div>",
        "<b>",
        "</p>",
        "<!-- -->",
        "<a x='y' ",
        "<li><span>",
        "<div></div>",
        "<nav>",
        "<title ",
    ],
)
def test_parses_repeated_malformed_markup_in_linear_time(markup):
    assert page_text("<p>start</p>" + markup * 100_000)[0] == "start"


@pytest.mark.parametrize("shuffled", [False, True])
def test_host_consensus_corrects_misleading_page(pages, request, shuffled):
    if shuffled:
        request.getfixturevalue("fixed_partitions")
    misleading = make_non_semantic_page(9, "A short story.", prose(9, 30))
    rows = [
        (
            n,
            f"https://news.example.org/{n}",
            make_non_semantic_page(n, prose(n, 30), "More to read"),
        )
        for n in range(5)
    ]
    rows += [
        (5, "http://user@NEWS.example.org:80?x", misleading),
        (6, "https://other.example.org/6", misleading),
        (7, "https://news.example.org/7", "<article>Another template</article>"),
    ]
    extracted = collect_by_id(extract_main_text(pages(rows)), "page_id")
    assert [extracted[n].text for n in range(5)] == [prose(n, 30) for n in range(5)]
    assert [(extracted[n].text, extracted[n].by_consensus) for n in (5, 6, 7)] == [
        ("A short story.", True),
        (prose(9, 30), False),
        ("Another template", False),
    ]


def test_returns_one_row_per_input_for_null_duplicate_and_long_pages(pages):
    lines = prose(0, 200_000).split("\n")
    rows = [
        (None, None, None),
        (1, "not a url", ""),
        *[(2, None, "<p>😀</p>")] * 2,
        (3, "//a.b", "<p>".join(lines)),
    ]
    expected = [
        (*row[:2], text, len(text))
        for row, text in zip(rows, ["", "", "😀", "😀", "\n".join(lines)])
    ]
    assert_same_rows(
        extract_main_text(pages(rows)).select("page_id", "url", "text", "n_chars"),
        expected,
    )


def test_empty_input_returns_no_rows(pages):
    assert extract_main_text(pages([])).collect() == []


def test_query_extracts_article_element_of_every_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, page in spark.read.parquet(
        f"{sample_dir}/pages.parquet"
    ).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        page_texts(spark, sample_dir).select("page_id", "url", "text", "n_chars"),
        expected,
    )
