"""Tests for rendering HTML as text. All pages, including the malformed ones, are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laytime.llm import jobs
from laytime.llm.html_text import extract_text, render
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import collect_by_key, records, read_stored_rows

EXPECTED_TEXT_BY_HTML = {
    "<h1>Head</h1><p>one\n  two<p>th<b>re</b>e <i> four</i>": "Head\n\none two\n\nthree four",
    "<div>a<div>b</div></div>c<br>d<br><br>e": "a\nb\nc\nd\n\ne",
    "<head><title>T</title><style>p{}</style><script>x='</p><p>'</script>shown<!-- <p>no -->": "shown",
    "a &lt;b&gt; &amp; 1 < 2&nbsp;&nbsp;&#x41; &copy": "a <b> & 1 < 2  A ©",
    "<a title='x>y' href=z>link</a><p class=\"cut": "link",
    "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span>d": "bd",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<details><summary>s</summary>no</details><details open>yes</details><dialog>no</dialog>": "s\nyes",
    "<template><td>no</template><noscript>no</noscript><input type=hidden value=no><input value=yes>": "yes",
    "<svg><defs/><text>drawn</text></svg>": "drawn",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
    "x<pre>\n a  b\n\n  c\n</pre>y": "x\n\n a  b\n\n  c\n\ny",
    "<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>f": "- a\n  - b\n  - c\n- d\n  e\n\nf",
    "<ol start=9><li>a<li hidden>no<li>b<br>c<li value=3>d</ol>": "9. a\n10. b\n    c\n3. d",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<table><tr><th>Port<th>Days<tr><td>Northpier<td>3</table>": "Port       Days\nNorthpier  3",
    "<table><caption>c</caption>stray<td>a<br>bb<td>海<td>z<tr><td><td>y<td>z</table>": (
        "c\nstray\na   海  z\nbb\n    y   z"
    ),
    "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>e<tr><td>b<td>c<td>d</table>": (
        "a  wide cell  e\n   b  c       d"
    ),
    "<table><tr hidden><td>no<tr><td>a<td><table><td>b<td>c<tr><td>dd</table><td>e</table>": "a  b   c  e\n   dd",
    "</div></b>a</p>b<![if x]>c<?php ?></body></html>d": "a\n\nbcd",
    "<b><p>one</b> two</p>three": "one two\n\nthree",
    "<h1>a</h2>b": "a\n\nb",
    "<p class='x off'>a<p id=Ad>b<p id=ad>c<style>@import 'x'; /* p{} */ .off, #Ad { DISPLAY: none }</style>": "c",
    "<style>.on.tab{display:block} .tab{display:none}</style><i class=tab>a</i><i class='tab on'>b</i>c": "b\nc",
    "<style>P{display:none} b{display:none!important}</style><p style=display:block>a<b style=display:block>b": "a",
    "<style>@media print{p{display:none}} nav p, p:hover{display:none} b{visibility:hidden</style><p>a<b>b": "a",
    "<style>.m,.w{display:none} .open>.m{display:flex} @media(x){.w{display:block}}</style><i class='m w'>a</i>b": "ab",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a": "a",
}


@pytest.mark.parametrize("html", EXPECTED_TEXT_BY_HTML)
def test_renders_expected_layout(html):
    assert render(html)[1] == EXPECTED_TEXT_BY_HTML[html]


TAGS = "p div b a ul ol li dl dd table tbody tr td th caption pre h1 br form select option body".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<{}>", "</{}>"]), st.sampled_from(TAGS)),
        max_size=30,
    )
)
def test_arbitrary_nesting_renders_each_word_exactly_once(tags):
    html = "".join(
        f"{template.format(tag)} w{i} " for i, (template, tag) in enumerate(tags)
    )
    rendered_words = [word for word in render(html)[1].split() if word.startswith("w")]
    assert sorted(rendered_words) == sorted(f"w{i}" for i in range(len(tags)))


@settings(deadline=None, max_examples=300)
@given(st.text("<>/=!-&#;'\" \nabpx1"))
def test_arbitrary_input_renders_without_error(html):
    assert isinstance(render(html)[1], str)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"{};,.#>:! b", "@media", "/*", "*/", "display:none"]),
        max_size=20,
    )
)
def test_stylesheet_does_not_hide_unmatched_elements(css_tokens):
    assert render(f"<style>{''.join(css_tokens)}</style><p>shown")[1] == "shown"


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<table><td>x", "<ul><li>x", "<a b='", "<!--", "<", "&#1", "9", "<td>x"],
)
def test_pathological_pages_render_in_linear_time(piece):
    start_time = time.process_time()
    assert render("&#" + piece * 10_000)[1].count("x") == 10_000 * piece.count("x")
    assert time.process_time() - start_time < 10


def test_extract_text_handles_edge_case_rows(spark):
    long_page = "<title> A\n title </title>" + "<p>word" * 100_000
    rows = [
        (1, None, None),
        (None, None, ""),
        (2, None, "<p>a"),
        (2, None, "<p>a"),
        (3, None, long_page),
    ]
    result_df = extract_text(
        with_conflicting_columns(table(spark, "pages", rows)).selectExpr(
            "*", "1 AS text"
        )
    )
    expected = [
        (None, None),
        (None, ""),
        (None, "a"),
        (None, "a"),
        ("A title", "\n\n".join(["word"] * 100_000)),
    ]
    assert [(row["title"], row["text"]) for row in records(result_df)] == expected
    assert_conflicting_columns_preserved(result_df)
    assert not records(extract_text(table(spark, "pages", [])))


def test_page_texts_job_keeps_menus_and_footers_and_strips_code(spark, small_dir):
    texts = collect_by_key(jobs.page_texts(spark, small_dir), "page_id")
    assert len(texts) == len(read_stored_rows(small_dir, "pages"))
    for row in texts.values():
        assert row["text"].startswith("- ") and "©" in row["text"]
        assert not any(code in row["text"] for code in ("track(", "margin:", "<p>"))
