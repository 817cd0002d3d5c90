import pytest

from shelfcast.llm import url_filters
from tests.llm.corpora import (
    sort_rows,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)


def pages(spark, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return with_conflicting_columns(
        table(spark, rows_with_ids, "page_id long, url string, html string")
    )


def canonical(target_url):
    return f'<head><link rel="canonical" href="{target_url}"></head>'


@pytest.fixture
def rules(spark):
    allowlist = ["example.net/en/", "org/fr/", "tie.test/a"]
    return url_filters.build_rule_table(
        spark, allowlist, ["net/", "Example.com/de/", "tie.test/a"]
    )


def test_longest_matching_rule_takes_precedence(spark, rules):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.net?to=ftp://b/": ("example.net", "", None, "allow"),
        "https://example.com/de/x": (
            "example.com",
            "/de/x",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "https://tie.test/a": ("tie.test", "/a", "tie.test/a", "allow"),
        f"https://{'a.' * 20_000}net/": (f"{'a.' * 20_000}net", "/", "net/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(spark, [(url, None) for url in cases])

    verdicts_df = url_filters.apply_url_rules(pages_df.union(pages_df), rules)

    expected = [(n, *result, None) for n, result in enumerate(cases.values())]
    assert collect_sorted_rows(verdicts_df) == sort_rows(expected * 2)


def test_blocks_propagate_to_aliases_unless_allowlisted(
    spark, rules, without_broadcasts
):
    page_rows = [
        ("http://mirror.com/a", canonical("https://BAD.net/x#top")),
        (
            "https://hop.com/b",
            '<META content="0; URL=//mirror.com/a" http-equiv=Refresh>',
        ),
        ("http://good.org/fr/c", canonical("http://hop.com/b")),
        ("http://far.com/", None),
        ("http://mirror.com/a?other", ""),
        ("http://clean.com/d", canonical("../e")),
        ("http://clean.com/e", canonical("d")),
        (None, canonical("http://bad.net/x")),
        *[(f"http://fan{n}.com/", canonical("http://bad.net/x")) for n in range(50)],
    ]
    redirect_chain = [
        "http://hop.com/b",
        *(f"http://short.com/{n}" for n in range(9)),
        "https://far.com",
    ]
    redirect_rows = [
        *zip(redirect_chain, redirect_chain[1:]),
        (None, redirect_chain[0]),
    ]
    redirects_df = table(spark, redirect_rows, "source string, target string")

    verdicts_df = url_filters.apply_url_rules(
        pages(spark, page_rows), rules, redirects_df
    )

    blocked = ("block", "bad.net/x")
    allowed = ("allow", None)
    verdicts = [
        row[1:]
        for row in sorted(
            collect_sorted_rows(verdicts_df, "page_id", "verdict", "blocked_alias")
        )
    ]
    assert verdicts == [
        blocked,
        blocked,
        allowed,
        blocked,
        *[allowed] * 4,
        *[blocked] * 50,
    ]


def test_extracts_aliases_only_from_valid_tags(spark):
    markup = (
        f"<!-- {canonical('/commented')} --><script>var s = '{canonical('/scripted')}'</script>"
        '<link rel="stylesheet" href="/canonical.css"><meta http-equiv="refresh" content="30">'
        f"{canonical('http://[broken')}<link title='a > b' href='/p?a=1&amp;b=2' rel='Canonical'>"
    )
    aliases_df = url_filters.declared_aliases(
        pages(spark, [("http://site.com/x/y", markup)])
    )
    assert collect_sorted_rows(aliases_df.dropna(), "target") == [
        ("http://site.com/p?a=1&b=2",)
    ]


def test_empty_rule_table_allows_all_urls(spark):
    rules_df = url_filters.build_rule_table(spark, [], [])
    verdicts_df = url_filters.apply_url_rules(
        pages(spark, [("http://a.net/", "")]), rules_df
    )
    assert collect_sorted_rows(verdicts_df, "verdict") == [("allow",)]
