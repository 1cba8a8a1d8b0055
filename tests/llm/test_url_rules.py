"""URL rules: the trie's longest match equals a scan over all rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm.url_rules import RuleTrie, judge_urls

HOSTS = st.lists(st.sampled_from(["a", "b", "org", "x"]), min_size=1, max_size=4).map(".".join)
PATHS = st.one_of(st.just(""), st.text("/ab", max_size=6).map("/".__add__))


def scan(rules, host, path):
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return max(fits, key=lambda r: (len(r[0]), len(r[1]), r[2] == "block"), default=None)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(HOSTS, PATHS, st.sampled_from(["allow", "block"])), max_size=8), HOSTS, PATHS)
def test_longest_match(rules, host, path):
    assert RuleTrie(rules).longest(host, path) == scan(rules, host, path)


def test_urls(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    cases = [
        ("http://x.example.org/es/5?q#f", "x.example.org", "/es/5", "example.org/es/", "block"),
        ("https://EXAMPLE.org/en/123", "example.org", "/en/123", "example.org/en/1", "block"),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://a.com/de/x", "a.com", "/de/x", "com/de/", "block"),
        ("http://a.com/de", "a.com", "/de", None, "allow"),
        ("http://a.com?u=http://b.org/", "a.com", "", None, "allow"),
        ("http://a.com\n/fr/\n", "a.com\n", "/fr/\n", None, "allow"),
        ("no url", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("http://" + "a." * 20_000 + "org/" + "p/" * 20_000, "a." * 20_000 + "org", "/" + "p/" * 20_000, "org/", "allow"),
    ]
    urls = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(cases)], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for given_rules, block in ((rules, 100), (rules, 2), (table, 2)):
        got = {r.page_id: r for r in judge_urls(urls, given_rules, block_rules=block).collect()}
        for i, (_, host, path, rule, verdict) in enumerate(cases):
            assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), cases[i][0]
    assert judge_urls(urls.limit(0), []).count() == 0
