import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.html_outline import parse_outline
from shelfcast.llm.site_templates import extract_main_text
from tests.llm.corpora import (
    generate_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)

HTML_FRAGMENTS = (
    "<p> </p> <li> <td> <tr> </html> <html> <svg> <h1> <article> <br> <div <![x]> <!-- --> &#x; < >"
).split()


def extract_page_texts(spark, rows, **kwargs):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    pages_df = with_conflicting_columns(
        table(spark, rows_with_ids, "page_id long, url string, html string")
    )
    extracted_df = extract_main_text(pages_df, **kwargs)
    return [
        text for _, text in sorted(collect_sorted_rows(extracted_df, "page_id", "text"))
    ]


def make_non_semantic_page(paragraphs, advert="Buy now"):
    """Build an HTML page with no semantic markup to distinguish content from boilerplate."""
    article_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<body><div><div>Home</div><div>News</div></div><div>{advert}</div>"
        f"<div>{article_html}<div>Tell a friend</div></div>All rights reserved</body>"
    )


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_repeated_boilerplate_per_host(spark, use_markup, without_broadcasts):
    rng = random.Random(8)
    articles = [[generate_text(rng, 20), generate_text(rng, 30)] for _ in range(12)]
    rows = [
        (f"http://Big.test/{n}", make_non_semantic_page(article, f"Offer {n % 3}"))
        for n, article in enumerate(articles)
    ]
    rows += [
        (url, make_non_semantic_page(articles[0]))
        for url in ("http://lone.test/", None)
    ]

    *texts, other_host_text, null_url_text = extract_page_texts(
        spark, rows, use_markup=use_markup
    )

    assert texts == ["\n".join(article) for article in articles]
    assert other_host_text == null_url_text and other_host_text.startswith(
        "Home\nNews\nBuy now\n"
    )


def test_removes_boilerplate_longer_than_articles(spark):
    rng = random.Random(11)
    boilerplate = generate_text(rng, 300)
    articles = [generate_text(rng, 10) for _ in range(6)]
    rows = [
        ("http://site.test/", make_non_semantic_page([article], advert=boilerplate))
        for article in articles
    ]
    assert extract_page_texts(spark, rows) == articles


def test_duplicates_revisions_and_quotes_are_not_treated_as_boilerplate(spark):
    rng = random.Random(9)
    duplicate_text, revision_base, quote = (generate_text(rng, 30) for _ in range(3))
    articles = [[duplicate_text]] * 60 + [
        [revision_base, generate_text(rng, 5)] for _ in range(6)
    ]
    articles += [[generate_text(rng, 30), *[quote] * (n % 2)] for n in range(12)]
    rows = [
        (f"http://site.test/{n}", make_non_semantic_page(article))
        for n, article in enumerate(articles)
    ]
    assert extract_page_texts(spark, rows) == [
        "\n".join(article) for article in articles
    ]


def test_uses_markup_heuristics_when_host_has_no_template(spark):
    long_page_blocks = [f"block {n}" for n in range(20_000)]
    cases = {
        None: "",
        "": "",
        "just  text": "just text",
        "<title>T</title><style>p{}</style><script>x='</p>'</script><nav>Menu</nav>": "",
        "<p>a &amp;lt; b&#33;\n\t c&nbsp;d<b>e<br>f<p>g": "a &lt; b! c de\nf\ng",
        "<header>H</header><div>stray</div><article><header><h1>Title</h1><p>by N</p></header>"
        "<p>Body <span class='ad'>buy</span><a href=x>link</a></p><aside>A</aside>"
        "<div class='ad-slot'>B</div><form>F</form><p hidden>I<p>End</article>"
        "<section id='comments'><article><p>First!</article></section>": "Title\nBody link\nEnd",
        "<form><div class='with-sidebar'><main><ul><li>a<li>b</ul></main></div></form>": "a\nb",
        "<div><a href=x>Home</a> | <a href=y>More</a></div><div><p>Story</p></div>": "Story",
        "<table><tr><td>a<td>b<tr><td class=address>c</table><![odd]><p>d<a b='cut": "a\nb\nc\nd",
        "<div>Offer</div><div class=a><h1>T</h1><p>The story</div><div class=a><p>goes on</div>"
        "<div class=b><p>Nice!</div>": "T\nThe story\ngoes on",
        "<div><p>Story</p><div><h3>2 Comments</h3><p>A far longer opinion</p></div></div>": "Story",
        "<article><p>A long teaser</article><article><h1>T</h1><p>Short</article>": "T\nShort",
        "<main><h1>T</h1><div>stray</div><article><p><a>Linked</a></article></main>": "T\nLinked",
        "<div class=sidebar-layout><h1>T</h1><p>Kept<div class=sidebar>Gone</div></div>": "T\nKept",
        "<div><div><h2>Related</h2><p>Other</div><div><p>The story</div></div>": "The story",
        "<article><h2 id=social-life>Social life</h2><p>a<h2 id=comments>Talk": "Social life\na",
        "<article><pre>x = 1 <span class=comment># why</span></pre></article>": "x = 1 # why",
        "<article><p>a</p><div class=commentList>b</div><div id=adSlot>c</div>"
        "<div class=leftSideBar>d</div><div class=addressBook>e</div></article>": "a\ne",
        "<p>Shown<p style='DISPLAY: None'>Hidden": "Shown",
        "<div>" * 5000 + "deep": "deep",
        "".join(f"<p>{text}" for text in long_page_blocks): "\n".join(long_page_blocks),
    }
    rows = [(f"http://host{n}.test/", html) for n, html in enumerate(cases)]
    assert extract_page_texts(spark, rows + rows) == [*cases.values()] * 2


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_parse_outline_returns_valid_ranges_for_arbitrary_html(html):
    outline = parse_outline(html)
    assert all(
        0 <= first <= last < len(outline["texts"])
        for _, first, last, _ in outline["subtrees"]
    )
