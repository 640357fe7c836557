"""Tests for URL rules and aliases. All URLs are fictional."""

from reelshift.llm.jobs import filter_urls
from reelshift.llm.url_filter import evaluate_urls, build_rule_table
from tests.llm.support import make_df, pages
from tests.support import assert_rows


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    expected_by_url = {
        "http://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://b.net?u=/": ("b.net", "", None, "allow"),
        "http://c.net:8080/": ("c.net:8080", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://É.org/fr/a://b.net/\n": ("É.org", "/fr/a://b.net/\n", "org/fr/", "allow"),
        "://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://" + "a." * 5000 + "net/": ("a." * 5000 + "net", "/", "net/", "block"),
        **dict.fromkeys([None, "", "example.net/"], ("", "", None, "allow")),
    }
    rows = [(n, url, None) for n, url in enumerate(expected_by_url)]
    rows += [rows[1], (None, *rows[0][1:])]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result = filter_urls(spark, tmp_path)
    assert result.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert_rows(
        result.select(result.columns[:5]),
        [(n, *expected_by_url[url]) for n, url, _ in rows],
    )


def test_blocks_propagate_to_aliases_without_overriding_allow_rules(
    spark, no_broadcasts
):
    canonical = '<LINK href="{}" REL="Canonical">'.format
    refresh = "<meta http-equiv=Refresh content=\"0; URL='{}'\">".format
    blocked = {
        "https://mirror.example/a": canonical("https://bad.example/never-crawled"),
        "http://MIRROR.example:80/a?utm_source=x#top": "",
        "https://mirror.example/dir/b": refresh("../a"),
        "https://based.example/": '<base href="//mirror.example/">' + canonical("a"),
        "https://query.example/": canonical("//ring.example/0?b=2&amp;a=1"),
        "https://short.example/150": None,
        **{
            f"https://farm.example/{n}": canonical("//mirror.example/a")
            for n in range(100)
        },
    }
    allowed = {
        "https://bad.example/fine/": canonical("/elsewhere"),
        "https://both.example/": "",
        "https://mirror.example/a?page=2": canonical("") + canonical("http://[broken"),
        "https://linking.example/": '<a href="https://bad.example/">canonical</a>',
        "https://quoting.example/": f"<!-- {canonical('https://bad.example/')} -->",
        "https://clean.example/1": canonical("/2"),
        None: canonical("https://bad.example/"),
    }
    hops = [
        (f"https://short.example/{n + 1}", f"https://short.example/{n}")
        for n in range(150)
    ]
    hops += [("https://bad.example/moved", hops[0][1]), (None, hops[0][1]), ("x", "x")]
    hops += [("https://ring.example/0?a=1&b=2", hops[7][0]), (hops[7][0], hops[90][0])]
    rules = build_rule_table(
        spark,
        block=["bad.example/", "both.example"],
        allow=["bad.example/fine/", "both.example"],
    )
    rows = [(n, *page) for n, page in enumerate((blocked | allowed).items())]
    redirects = make_df(spark, "source string, target string", hops)
    result = evaluate_urls(pages(spark, rows), rules, redirects)
    verdicts = [("block", "bad.example/")] * len(blocked) + [("allow", None)] * len(
        allowed
    )
    expected = [(n, *verdict) for n, verdict in enumerate(verdicts)]
    assert_rows(result.select("page_id", "verdict", "inherited_rule"), expected)


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_urls(pages(spark, []), build_rule_table(spark)).collect() == []
