import pytest

from tests.llm.support import random_text, table, with_conflicting_columns
from viewledger.llm.html_text.examples import example_pages
from viewledger.llm.html_text.extraction import extract_main_text, train_block_tree

PAGE_SCHEMA = "page_id long, html string"
LONG = random_text(1, 45)
LONGER = random_text(2, 80)
ASIDE = random_text(3, 50)
MENU = (
    "<a href='/'>Home</a> | <a href='/news'>All news</a> | <a href='/us'>About us</a>"
)
ARTICLE = (
    f"<h1>The headline</h1><p>{LONG}<p>Short one.</p><h2>Part two</h2><p>{LONGER}</p>"
)
TEXT = f"The headline\n{LONG}\nShort one.\nPart two\n{LONGER}"
LAYOUTS = {
    "elements": f"<title>T</title><header><h1>Site</h1></header><nav>{MENU}</nav><p>{ASIDE}</p>"
    f"<article>{ARTICLE}<form><p>{ASIDE}</p></form><section class='user-comments'><article>"
    f"<p>{ASIDE}</article></section></article><aside><p>{ASIDE}</p></aside><footer>&copy; Someone",
    "names": f"<body class='has-sidebar'><div class='cookieBanner'><p>{ASIDE}</p></div>"
    f"<div id=main>{ARTICLE}<div class='ad-slot'>{ASIDE}</div></div>"
    f"<div id='sidebar'><p>{ASIDE}</p></div>",
    "one form": f"<form><div>{MENU}</div><main>{ARTICLE}</main><p>{ASIDE}</p></form>",
    "form without main": f"<form><div class=menu>{MENU}</div><div id=content>{ARTICLE}</div>"
    f"<div class=comments><p>{ASIDE}</p></div>",
    "wrapper named after its sidebar": f"<nav>{MENU}</nav><div class='content-sidebar-wrap'>"
    f"<article class='post comments-open'>{ARTICLE}</article><aside><p>{ASIDE}</p></aside></div>",
    "nested headline": "<header class=main-header><h1>Site</h1></header><article><header>"
    "<div class=post-header><div><h1>The headline</h1></div><p>By someone</p></div></header>"
    f"{ARTICLE.partition('</h1>')[2]}</article>",
    "long comments under a headline": f"<article>{ARTICLE}</article><div id=comments>"
    f"<h1>Comments</h1>{f'<p>{ASIDE}</p>' * 20}</div>",
    "bare": f"<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU}</div><div>All rights kept.</div>",
}


@pytest.fixture(scope="module")
def extract(spark):
    tree = train_block_tree(example_pages(spark))

    def extract_texts(*pages):
        df = with_conflicting_columns(
            table(spark, [(None, html) for html in pages], PAGE_SCHEMA), "text"
        )
        return [row.text for row in extract_main_text(df, tree).collect()]

    return extract_texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(extract, layout):
    assert extract(LAYOUTS[layout]) == [TEXT]


def test_strips_markup_decodes_entities_and_collapses_whitespace(extract):
    html = (
        "<article><header><h1>A &amp; B</h1><p>By someone</p></header><![odd]>"
        "<p> one\n\t<b>t</b>wo<br>three<script>a('</p>')</script>&#x1F600; 1 < 2<!-- <p>no -->"
        "<p hidden>secret</p><style>p{}</style><ul><li>first<li>second</ul></p></div><p>&lt;end&gt;"
    )
    assert extract(html) == ["A & B\none two three😀 1 < 2\nfirst\nsecond\n<end>"]


def test_handles_edge_cases_and_very_long_pages(extract):
    long_page = "<div>" * 20_000 + "<article>" + f"<p>{LONG}</p>" * 3000
    texts = extract(None, "", f"<nav>{MENU}</nav>", long_page, long_page)
    assert texts == ["", "", "", *["\n".join([LONG] * 3000)] * 2]
    assert extract() == []


def test_decision_tree_learns_from_training_labels(spark):
    training_rows = [(f"<p>{LONG}</p><p>Short one.</p>", "Short one.")] * 3
    training_rows += [(None, "x"), ("<p>x", None)]
    tree = train_block_tree(table(spark, training_rows, "html string, text string"))
    pages = table(spark, [(1, f"<p>{LONGER}</p><p>Brief.</p>")], PAGE_SCHEMA)
    assert extract_main_text(pages, tree).first().text == "Brief."
    assert train_block_tree(table(spark, [], "html string, text string")) is True
