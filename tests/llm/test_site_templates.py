"""Test main-text extraction on synthetic sites and on the sample pages."""

import html
import re

import pytest

from qxbook.llm import queries
from qxbook.llm.page_layout import Page
from qxbook.llm.site_templates import extract_text, learn_templates
from tests.llm.support import generate_text, read_sample_rows, with_conflicting_columns
from tests.support import collect_dicts, collect_sorted_tuples


def run_text_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return extract_text(pages_df, learn_templates(pages_df))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n b<b>c</b>&nbsp;&amp;lt; &#x263A;<p>d<br>e", "a bc &lt; ☺\nd\ne"),
        (
            "<title>t</title><SCRIPT>x='<p>no</p>'</script ><style>p{}</style><!-- <p>no -->a < b",
            "a < b",
        ),
        (
            "<a title='1>2' href=x/>link</a></div></p><ul><li>a<li>b</ul><table><tr><td>c<td>d",
            "link\na\nb\nc\nd",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>f",
            "a",
        ),
        (
            "<p class='cookie-bar'>c<div id=userComments>c</div><p hidden>h<p class=shadow>a",
            "a",
        ),
        (
            "<p>out<article><header><h1>t</h1></header>a<div class=ad>x</div>b</article>out",
            "t\na\nb",
        ),
        (
            "<main><p>a</p><section class=comments><article>reader</article></section></main>out",
            "a",
        ),
        (
            "<form><div class=sidebar-layout><h1>title</h1>story<p class=sidebar>s</div></form>",
            "title\nstory",
        ),
        (
            "<p>a<svg><title>icon</title><text>x</text></svg><svg/>b<script>never closed",
            "ab",
        ),
        ('<p>cut <a href="x', "cut"),
        (
            "out<article class=tag-social><pre><i class=comment>a</i></pre></article>",
            "a",
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd", id="endless references"
        ),
        pytest.param(
            "<div><b>" * 50_000 + "deep" + "<a b='" * 50_000,
            "deep",
            id="deep and broken",
        ),
    ],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert Page(markup).main_text()[0] == text


def test_removes_only_boilerplate_repeated_on_same_host(spark, as_if_large):
    def make_div_page(n):
        return f"<div data-n={n}><p>Welcome<p>to us</div><div>story {n}</div><div>Small print"

    def make_article_page(n):
        quote = "<p>Much quoted</p>" * (n % 2)
        return f"<div>Tip {n % 5}</div><article><p>story {n}</p>{quote}<p>Mail this</p></article>"

    rows = [
        (n, f"https://{'A' if n % 2 else 'me@a'}.example:8/{n}", make_div_page(n))
        for n in range(4)
    ]
    rows += [
        (4, "http://b.example/", make_div_page(4)),
        *((n, None, make_div_page(n)) for n in range(5, 9)),
    ]
    rows += [(n, f"http://copies.example/{n}", make_div_page(0)) for n in range(9, 30)]
    rows += [
        (n, f"http://large.example/{n}", make_article_page(min(n, 300)))
        for n in range(30, 1500)
    ]
    assert [
        text
        for _, text in collect_sorted_tuples(
            run_text_extraction(spark, rows), "page_id", "text"
        )
    ] == [
        *(f"story {n}" for n in range(4)),
        *(f"Welcome\nto us\nstory {n}\nSmall print" for n in [*range(4, 9), *[0] * 21]),
        *(
            f"story {n}" + "\nMuch quoted" * (n % 2)
            for n in [*range(30, 300), *[300] * 1200]
        ),
    ]


def test_removes_teasers_inside_repeated_container(spark):
    markup = "<article>story {}</article><div><article>Most read</article></div>"
    rows = [(n, "http://a.example/", markup.format(n)) for n in range(2)]
    assert collect_sorted_tuples(run_text_extraction(spark, rows), "text") == [
        ("story 0",),
        ("story 1",),
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, None, "a"),
        (1, "no url", None),
        (2, "http://a/", ""),
        *[(3, "http://a/", f"<p>{long_text}")] * 2,
    ]
    assert collect_sorted_tuples(
        run_text_extraction(spark, rows), "page_id", "text"
    ) == [(None, "a"), (1, ""), (2, ""), *[(3, long_text)] * 2]
    assert collect_dicts(run_text_extraction(spark, [])) == []


def test_extracts_article_text_from_sample_pages(spark, samples):
    expected = []
    for page in read_sample_rows(samples, "pages", "sf0.1"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = collect_sorted_tuples(queries.page_texts(spark, str(samples / "sf0.1")))
    assert [row[:4] for row in actual] == sorted(expected)
    assert sum(row[4] > 0 for row in actual) > len(actual) / 2
