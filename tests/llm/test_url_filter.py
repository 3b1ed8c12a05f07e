"""URL verdicts against a plain reading of the rules."""

import random
import re

import pytest

from nimbusline.llm.common import prepare
from nimbusline.llm.url_filter import SITE_RULES, GlobAutomaton, Rule, url_verdicts

URLS = [
    "https://www.Example.com/en/12",
    "http://blog.example.com/en/12?x=/es/",
    "http://example.com/en",
    "http://notexample.com/en/1",
    "https://a.b.net/es/1#top",
    "https://net/fr/",
    "https://a.com/x.net/es/1",
    "http://b.org/es/1",
    "http://b.com",
    "http://b.com?q=/en/",
    "ftp://u://v.net/fr/3",
    "http://www.example.com:80/en/1",
    "http://ÉCOLE.net/fr/é",
    "no scheme",
    "",
    None,
    "http://x.com/" + "en/" * 30_000,
    "http://a.com/\nline.net/es/",
    "http://best-pills.org/buy",
    "http://shop.org/a/cart",
    "http://shop.org/carts",
]


def by_hand(url):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.name), default=None)


def test_site_rules_match_a_plain_reading(spark):
    prepare(spark)
    rows = url_verdicts(spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")).collect()
    assert len(rows) == len(URLS)
    for row in rows:
        host, path, rule = by_hand(URLS[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        if rule:
            assert row.verdict == rule.verdict


def test_pages_without_a_site_rule_go_by_the_blocked_globs(spark):
    prepare(spark)
    rows = url_verdicts(spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")).collect()
    verdict = {URLS[r.page_id]: r.verdict for r in rows}
    assert verdict["http://best-pills.org/buy"] == verdict["http://shop.org/a/cart"] == "block"
    assert verdict["http://shop.org/carts"] == verdict["http://b.org/es/1"] == verdict[None] == "allow"


def test_automaton_agrees_with_regular_expressions_over_many_words():
    rng = random.Random(5)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**", "é"]) for _ in range(rng.randint(0, 9))) for _ in range(150)]
    texts = ["".join(rng.choice("ab/éc") for _ in range(rng.randint(0, 12))) for _ in range(500)]
    automaton = GlobAutomaton(globs)
    assert automaton.words > 5
    found = automaton.matches(texts)
    for j, glob in enumerate(globs):
        pattern = re.compile("".join(".*" if "**" in t else "[^/]*" if "*" in t else re.escape(t) for t in re.findall(r"\*+|[^*]", glob)), re.S)
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, j].tolist(), glob


@pytest.mark.parametrize("rules,blocked", [((), ()), ((Rule("block", "org", "/"),), ())])
def test_other_rules_extra_columns_and_empty_tables(spark, rules, blocked):
    prepare(spark)
    pages = spark.createDataFrame([(1, "http://a.org/", "x", 3), (1, "http://a.org/", "x", 3)], "page_id long, url string, host string, glob int")
    rows = url_verdicts(pages, rules, blocked).collect()
    assert [r.verdict for r in rows] == ["block" if rules else "allow"] * 2
    assert url_verdicts(pages.limit(0), rules, blocked).count() == 0
