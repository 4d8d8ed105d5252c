"""URL rules against a plain search through all rules, on made-up URLs."""

from __future__ import annotations

from random import Random

import pytest

from graphfold.llm.url_rules import ALLOW, BLOCK, PAGE_RULES, build_trie, judge_urls, longest_rule

URLS = [
    None, "", "example.org/es/1", "://", "http://", "http://org", "http://org/", "HTTP://WWW.Example.ORG/es/1?a=/b", "http://example.org/en/12",
    "http://example.org/en/2", "http://myexample.org/es/", "https://a.b.com/fr/x#://y", "https://com/fr", "https://com/de/", "http://x.org:80/", "http://net/es/",
    "http://example.org?x=/es/", "a\nb://example.org/es/\nc", "http://example.org/ES/", "http://É.org/é",
]


def plain(url, rules, otherwise=ALLOW):
    """Host and path cut by hand, and every rule tried."""
    rest = (url or "").partition("://")[2]
    host_end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:host_end])
    path = rest[host_end:].split("?")[0].split("#")[0]
    fitting = []
    for verdict, rule in rules:
        at = rule.find("/") if "/" in rule else len(rule)
        if ("." + host).endswith("." + rule[:at]) and path.startswith(rule[at:]):
            fitting.append((rule[:at].count("."), len(rule) - at, verdict == BLOCK, rule, verdict))
    return (host, path, *(max(fitting)[3:] if fitting else (None, otherwise)))


def test_judge_urls(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, PAGE_RULES).collect()}
    assert got == {i: plain(u, PAGE_RULES) for i, u in enumerate(URLS * 2)}
    assert judge_urls(pages.where("false"), PAGE_RULES).count() == 0


def test_longest_rule_among_many():
    random = Random(3)
    label, segment = lambda: random.choice("ab"), lambda: random.choice(["a", "ab", "b", ""])
    rules = {(random.choice([ALLOW, BLOCK]), ".".join(label() for _ in range(random.randint(1, 3))) + "/" + "/".join(segment() for _ in range(random.randint(0, 3)))) for _ in range(60)}
    trie = build_trie([*rules, (BLOCK, "a.b")])
    for _ in range(2000):
        host, path = ".".join(label() for _ in range(random.randint(1, 4))), "/" + "/".join(segment() for _ in range(random.randint(0, 4)))
        found = longest_rule(trie, host, path) or (None, ALLOW)
        assert found == plain(f"http://{host}{path}", [*rules, (BLOCK, "a.b")])[2:], (host, path)


def test_bad_rules():
    for rule in [("maybe", "org/"), (ALLOW, "/path")]:
        with pytest.raises(ValueError):
            build_trie([rule])
