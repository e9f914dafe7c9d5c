"""URL filters: rules against a plain search, and the learned verdict on unseen URLs."""

import re

from martwright.llm.url_examples import labelled_urls
from martwright.llm.urls import Rule, filter_urls

RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
         Rule("net", "/es/", "block")]
URLS = [None, "", "no-scheme.com/en/", "http://Example.COM/en/1", "https://a.example.com/en/?x=://b", "http://www.example.com/en/",
        "http://x.www.example.com/en/2#a", "http://notexample.com/en/1", "http://com/", "http://a.net/es/1", "http://a.net?/es/",
        "http://anet/es/", "http://a.com", "ftp://É.com/é b/", "http://", "://x.com/y", "a://b://c.com/en/"]


def _expected(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, rule and rule.host + rule.path, rule and rule.verdict


def test_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id bigint, url string")
    for r in filter_urls(pages, RULES).collect():
        host, path, rule, verdict = _expected(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule), r.url
        assert r.verdict == verdict or rule is None and r.verdict in ("allow", "block")


def test_learned_verdict(spark):
    labelled = [(f"http://site{i}.org/{'casino' if i % 2 else 'garden'}/{i}", "block" if i % 2 else "allow") for i in range(200)]
    pages = spark.createDataFrame([(i, f"https://new{i}.org/a/{'casinos' if i % 3 else 'gardens'}") for i in range(60)],
                                  "page_id bigint, url string")
    rows = filter_urls(pages, [], spark.createDataFrame(labelled, "url string, verdict string")).collect()
    assert all((r.verdict == "block") == ("casino" in r.url) for r in rows)
    assert {r.verdict for r in filter_urls(pages, []).collect()} == {"allow"}


def test_labelled_names_decide_under_every_ending(spark):
    """Names that the table doesn't hold, made up for the test, under all endings and below rules."""
    blocked = ["mega-casino", "poker-bonus", "free-bets", "hot-porn", "cheap-viagra", "torrent-keygen", "casino-win", "adult-dating"]
    allowed = ["village-library", "science-news", "garden-museum", "history-lessons", "weather-data", "cooking-guide", "tionble", "ththe"]
    urls = [f"http://{prefix}{name}.{ending}/de/{k}.html" for k, name in enumerate(blocked + allowed)
            for ending in ("net", "org", "example.org", "example.net") for prefix in ("", "www.")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = filter_urls(pages, RULES, labelled_urls(spark)).collect()
    right = [(r.verdict == "block") == any(name in r.url for name in blocked) for r in rows]
    assert sum(right) / len(right) > 0.95
    assert all(r.block_score is not None for r in rows)
