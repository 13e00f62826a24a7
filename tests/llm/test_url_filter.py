"""URL rules against a plain version, and the language models on addresses set aside."""

from __future__ import annotations

import random
import re

from billwise.llm import queries, url_filter


def plain(url: str | None):
    """host, path and rule."""
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [r for r in url_filter.RULES if f".{host}".endswith("." + r.split("/")[0])
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


ODD = [None, "", "no scheme", "a.net/x", "http://", "http://a.net", "http://a.net/", "://b.net/c",
       "http://A.Example.NET/en/1?x=/de/#top", "http://example.net/en", "http://notexample.com/de/",
       "http://example.com/de/?q", "http://x.example.com#/de/", "https://é.org/fr/ü\n/x", "x://y://z",
       "http://net/", "http://a.net:80/", "http://a.org/fr/" + "long" * 5000, "http://org/fr/"]


def test_rules_equal_a_plain_version(spark, scratch):
    rows = [(i, url, "") for i, url in enumerate(ODD * 2)]
    (spark.createDataFrame(rows, "page_id long, url string, html string")
     .write.parquet(f"{scratch}/pages.parquet"))
    got = {r.page_id: r for r in queries.url_verdicts(spark, scratch).collect()}
    assert sorted(got) == [i for i, _, _ in rows]
    for i, url, _ in rows:
        host, path, rule = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == url_filter.RULES.get(rule, got[i].verdict)
        assert got[i].verdict in ("allow", "block")
    assert got[0].verdict == got[1].verdict == "allow"


def test_models_tell_addresses_apart_that_no_rule_covers(spark):
    # Made-up hosts: shops that sell pills, and libraries.
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("aeioulnrst", k=5))
    bad = [f"http://{draw.choice(['cheap', 'best'])}-pills{i}.{word()}.test/buy/{word()}"
           for i in range(300)]
    good = [f"http://library.{word()}.test/books/{word()}{i}" for i in range(300)]
    rules = {f"{u.split('/')[2]}/": v for v, urls in (("block", bad), ("allow", good))
             for u in urls[:100]}
    pages = spark.createDataFrame([(u, "old") for u in bad + good], "url string, score string")
    rows = url_filter.judge_urls(pages, rules).collect()
    unruled = [r for r in rows if r.rule is None]
    right = sum(r.verdict == ("block" if "pills" in r.url else "allow") for r in unruled)
    assert len(rows) == 600 and len(unruled) >= 350 and right >= 0.98 * len(unruled)


def test_without_examples_of_both_kinds_all_is_allowed(spark):
    pages = spark.createDataFrame([("http://a.com/",), ("http://b.net/",)], "url string")
    for rules in ({}, {"net/": "block"}):
        verdicts = {r.url: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
        assert verdicts == {"http://a.com/": "allow",
                            "http://b.net/": "block" if rules else "allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
