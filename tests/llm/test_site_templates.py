"""Tests for HTML text extraction and site template removal. All pages and hosts are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import random_text, stored, table
from tests.support import bag, rows
from touchline.llm import queries
from touchline.llm.html_tree import Page
from touchline.llm.site_templates import extract_text, extract_host


def pages(spark, records):
    types = dict(
        page_id="int64", url="string", html="string", host="string", text="string"
    )
    return table(spark, [(*record, "clash", "clash") for record in records], **types)


def extract_page_texts(spark, urls_and_pages):
    result = extract_text(
        pages(spark, [(i, *page) for i, page in enumerate(urls_and_pages)])
    )
    return [text for (text,) in rows(result.orderBy("page_id"), "text")]


def make_page_without_hints(body, class_suffix=0):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    return f'<div class="k{class_suffix}"><div>Our site</div></div><div>{body}</div><p>Small print</p>'


def test_extracts_article_text_from_generated_pages(spark, folders):
    expected = []
    for page in stored(folders["sf0.1"], "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert bag(rows(queries.page_texts(spark, folders["sf0.1"]))) == bag(expected)


def test_template_is_removed_only_on_the_host_where_it_repeats(spark):
    bodies = [random_text(i, 10) for i in range(6)]
    urls = [f"https://A.example:80/{i}" for i in range(4)] + ["http://b.example/", None]
    actual = extract_page_texts(
        spark,
        [(urls[i], make_page_without_hints(body, i)) for i, body in enumerate(bodies)],
    )
    assert actual == bodies[:4] + [
        f"Our site {body} Small print" for body in bodies[4:]
    ]


def test_duplicate_pages_are_not_treated_as_a_template(spark):
    bodies = ["much copied"] * 50 + ["one", "two", "three"]
    assert (
        extract_page_texts(
            spark,
            [("http://a.example/", make_page_without_hints(body)) for body in bodies],
        )
        == bodies
    )


def test_article_text_is_removed_only_if_on_nearly_every_page(spark):
    bodies = [f"<p>story {i}" + "<p>Often quoted" * (i % 2) for i in range(10)]
    records = [
        ("//a.example", f"<article>{body}<p>Follow us</article>") for body in bodies
    ]
    assert extract_page_texts(spark, records) == [
        body.replace("<p>", " ").strip() for body in bodies
    ]


def test_preserves_null_empty_and_duplicate_rows(spark):
    records = [
        (None, None, None),
        (1, "", ""),
        (2, "not a url", "plain"),
        (2, "not a url", "plain"),
    ]
    expected = [(page_id, url, page or "") for page_id, url, page in records]
    assert bag(rows(extract_text(pages(spark, records)))) == bag(expected)
    assert rows(extract_text(pages(spark, []))) == []


def test_extracts_host_from_url(spark):
    hosts_by_url = {
        "HTTP://me:pw@X.example:8/a@b": "x.example",
        "http://[::1]/": "[::1]",
        "/a//b": None,
    }
    result = table(spark, [(url,) for url in hosts_by_url], url="string").select(
        "url", extract_host("url")
    )
    assert dict(rows(result)) == hosts_by_url


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a&amp;b&nbsp;&#233;\n\t<i>in</i>line<br>next<p>1 < 2",
            "a&b é inline next 1 < 2",
        ),
        (
            "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p>x -->y",
            "y",
        ),
        (
            '<p title="a > b">kept</p><p hidden>no</p><p style="display: none">no',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>body text</p><aside>a</aside><footer>f",
            "body text",
        ),
        (
            '<p>body</p><form>Search</form><div id="comments"><p>a very long remark</div>',
            "body",
        ),
        (
            '<article><header><h1>T</h1></header>a<div class="ad">x</div>b</article>z',
            "T a b",
        ),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>in a form</div></form>',
            "T in a form",
        ),
        (
            '<article class="comments-open"><h1>T</h1></article><footer>a long footer',
            "T",
        ),
        (
            "<article>a teaser that is longer</article><article><h1>T</h1>story</article>",
            "T story",
        ),
        (
            "<div><h1>T</h1><p>the story itself</div><div>extra</div>",
            "T the story itself",
        ),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul><p>see <a>this</a> too",
            "see this too",
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></b><ul><li>d<li>e", "a b c d e"),
        ("<svg/><p>after</p><p>cut off <a href='x", "after cut off"),
    ],
)
def test_extracts_main_text_from_markup(markup, text):
    assert Page(markup).main_text() == text


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<li><ul>", "<a x='", "<script ", "<!--"]
)
def test_long_and_deeply_nested_pages_parse_in_linear_time(opening):
    page = Page("<p>word</p>" * 20_000 + opening * 100_000)
    assert page.main_text() == " ".join(["word"] * 20_000)


@given(
    st.lists(
        st.sampled_from([*"<>/='\"&#;! x1", "<p", "<article>", "</", "<h1>", "<!--"])
    )
)
def test_parser_does_not_raise_on_arbitrary_markup(fragments):
    Page("".join(fragments)).main_text().encode()


def test_out_of_range_character_reference_becomes_replacement_character():
    assert Page(f"a&#{'9' * 5000};b").main_text() == "a\N{REPLACEMENT CHARACTER}b"
