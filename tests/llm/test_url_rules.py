"""URL verdicts against a direct reading of the rules."""

from __future__ import annotations

import re

from tablecraft.llm.url_rules import PAGE_RULES, RULE_SCHEMA, judge_urls

URLS = [None, "", "no-scheme.org/es/", "http://example.org/es/x", "http://EXAMPLE.org/en/12?x",
        "http://www.example.org/en/2", "http://badexample.org/es/", "https://a.com/de/x#y",
        "https://a.com/fr", "https://a.com/fr/", "ftp://org/", "http://org", "http://net?x=/de/",
        "http://.com/de/", "a://b://c.com/de/", "http://x.com/DE/", "://com/de/",
        "http://com/de/é", "http://a.b.c.d.e.org/es/", "#http://x.com/de/?"]


def judged(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in PAGE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts(spark):
    urls = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)],
                                 "url_id INT, url STRING, host STRING")
    got = judge_urls(urls, spark.createDataFrame(PAGE_RULES, RULE_SCHEMA)).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == [judged(u) for u in URLS * 2]


def test_no_rules_and_doubled_rules(spark):
    urls = spark.createDataFrame([(1, "http://a.b/c")], "url_id INT, url STRING")
    none = spark.createDataFrame([], RULE_SCHEMA)
    assert judge_urls(urls, none).first()[3:] == (None, "allow")
    both = spark.createDataFrame([("b", None, "allow"), ("B", "", "block"), (None, "/", "block")],
                                 RULE_SCHEMA)
    assert judge_urls(urls, both).first()[3:] == ("b", "block")
