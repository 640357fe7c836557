"""Tests for main-text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelshift.llm.article import Page
from reelshift.llm.jobs import extract_articles
from reelshift.llm.templates import extract_main_text
from tests.llm.support import pages, generate_prose, read_sample_rows
from tests.support import assert_rows, sample_data_dir

MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About</a><li><a href=/b>Shop</a></ul>"
BODY = "A body that is long enough to outweigh what stands around it."

CASES = {
    "plain text": "plain text",
    "<p> a \n\t b&nbsp;&amp;lt;&#x41;&#66;&copy </p><p>&nbsp;</p>c<br>d": "a b &lt;AB©\n\nc d",
    "<p>un<b>bro</b>ken 1 < 2<P>next<div>in</div>tail": "unbroken 1 < 2\n\nnext\n\nin\n\ntail",
    '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->x<!-- open': "x",
    '<p title="a>b">kept</p><script>never closed': "kept",
    "<table><tr><td>a<td>b<tr><td>c</table><ol><li>d<li>e</ol>": "a\n\nb\n\nc\n\nd\n\ne",
    f"<header><h1>Site</h1></header>{MENU}<p>a</p><aside>b</aside><footer>c</footer>": "a",
    '<div id="cookieNotice">a</div><p class="read">b</p><div class="ad-slot">c</div>': "b",
    '<p hidden>a</p><p style="display: none">b</p><form><p>c</form><div role=search>d</div>e': "e",
    "<article><header><h1>T</h1>by me</header><p>a<footer>tags</footer></article>b": "T\n\na",
    f'<article><p>a</article><div id="comments"><article>{BODY}</article></div>': "a",
    f"<main><article><h1>T</h1>a</article><article><h3>More</h3>{BODY}</article></main>": "T\n\na",
    f'<form><div class="has-sidebar"><h1>T</h1><p>{BODY}<div class=sidebar>b': f"T\n\n{BODY}",
    f'<div id="main-and-sidebar"><h1>T</h1>a<div class="comments">{BODY}</div></div>': "T\n\na",
    f'<div class="masthead"><h1>Site</h1></div><p>{BODY}': BODY,
    '<div class="post-header"><h2>T</h2>by me</div><p>a': "T\n\na",
    f"<div>Brand</div><div><h1>T</h1><p>{BODY}</p></div><div>Legal</div>": f"T\n\n{BODY}",
    "<article><p><a href=a>a</a> <a href=b>b</a> <a href=c>c</a></article>": "a b c",
    '<pre>x <span class="comment"># why</span></pre><h2 id="share">Share</h2>': "x # why\n\nShare",
    "<nav>a</nav><article></article><footer>b</footer>": "",
    "&#" + "9" * 5000 + ";": "\ufffd",
}


def main_text(page):
    parsed = Page(page)
    parsed.delete_furniture()
    return parsed.main_text()


@pytest.mark.parametrize("page", CASES, ids=range(len(CASES)))
def test_removes_only_boilerplate_from_single_page(page):
    assert main_text(page) == CASES[page]


def test_deeply_nested_unclosed_markup_does_not_hit_recursion_limit():
    assert (
        main_text("<div><b>" * 20_000 + "x" + "</i>" * 20_000 + "<a b='" * 20_000)
        == "x"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*re.findall(r"<[^<>]*>", "".join(CASES)), *"<>&'\" x\n"]))
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_removes_unmarked_templates_per_host_but_keeps_quotes_and_duplicates(
    spark, no_broadcasts
):
    slogan = "<div>All the news</div>"
    share_prompt = "<p>Tell your friends</p>"
    rows, expected_texts = [], []

    def add_page(url, page, *blocks):
        rows.append((len(rows), url, page))
        expected_texts.append("\n\n".join(blocks))

    for n in range(30):
        blocks = [generate_prose(n, 30), *["A much quoted passage."][: n % 3 == 0]]
        offer = f"<div><p>Offer {n % 4}</p></div>"
        body = "".join(f"<p>{b}</p>" for b in blocks)
        add_page(
            f"https://News.example/{n}",
            f"{slogan}{offer}<div>{body}{share_prompt}</div>",
            *blocks,
        )
        add_page(
            f"https://mirror.example/{n}",
            f"<p>Same</p><p>text</p><nav>{n}</nav>",
            "Same",
            "text",
        )
    add_page("https://news.example/only", share_prompt, "Tell your friends")
    for url in "https://other.example/", None, None, "no host", "":
        add_page(url, f"{slogan}<p>{len(rows)}", "All the news", str(len(rows)))
    add_page("https://news.example/null", None)
    add_page(
        "https://news.example/long",
        f"{slogan}<p>😀 {generate_prose(0, 200_000)}",
        f"😀 {generate_prose(0, 200_000)}",
    )
    rows += [rows[0], (None, *rows[0][1:])]
    expected_texts += expected_texts[:1] * 2
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)]
    assert_rows(extract_main_text(pages(spark, rows)), expected)


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = []
    for row in read_sample_rows("pages", "sf0.1"):
        article = re.search(r"(?s)<article>(.*)</article>", row["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split(r"<[^>]*>", article)
        )
        expected.append((row["page_id"], "\n\n".join(filter(None, blocks))))
    assert_rows(
        extract_articles(spark, sample_data_dir("sf0.1")).select("page_id", "text"),
        expected,
    )


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
