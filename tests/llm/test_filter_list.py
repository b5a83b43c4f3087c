"""Filter lists: each kind of line, and a long list against running every rule on every address. All rules and addresses are made up."""

from __future__ import annotations

import random
import re

import pytest

from stackwatch.llm import url_filter


def judge(spark, lines, urls):
    rules = url_filter.filter_list(spark.createDataFrame([(x,) for x in lines], "value string"))
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    return {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}, rules.collect()


def test_each_kind_of_line(spark):
    lines = [
        "[Filter list 1.0]", "! a comment", "", None, "site.test##.banner", "||opt.test^$third-party", "/ad[0-9]+/",
        "||Bad.test^", "@@||bad.test/good/", "/pop-up/*/img^", "|http://first.test/a|", "||plus.test/c++(1).html", " ||Bad.test^ ",
    ]
    want = {
        "http://bad.test": "||Bad.test^", "http://www.bad.test/x": "||Bad.test^", "http://bad.test.org/": None, "http://notbad.test/": None,
        "http://bad.test/good/x": "@@||bad.test/good/", "http://a.test/pop-up/1/2/img": "/pop-up/*/img^", "http://a.test/POP-UP/1/img/x": "/pop-up/*/img^",
        "http://a.test/pop-up/1/imgs": None, "https://first.test/a": "|http://first.test/a|", "http://first.test/ab": None, "http://x.first.test/a": None,
        "http://plus.test/c++(1).html": "||plus.test/c++(1).html", "http://opt.test/": None, None: None, "": None,
    }
    found, rules = judge(spark, lines, want)
    assert {url: rule for url, (rule, _) in found.items()} == want
    assert found["http://bad.test/good/x"][1] == "allow" and found["http://bad.test"][1] == "block"
    assert len(rules) == 5


def test_a_long_list_equals_running_every_rule(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["ad", "ads", "img"]
    word = lambda: rng.choice(words)
    shapes = [
        lambda: f"||{word()}.{word()}^", lambda: f"||{word()}.{word()}/{word()}/*{word()}", lambda: f"/{word()}/{word()}.", lambda: f".{word()}/*/{word()}|",
        lambda: f"@@||{word()}.{word()}^{word()}^", lambda: f"|https://{word()}.{word()}/{word()}",
    ]
    lines = sorted({rng.choice(shapes)() for _ in range(4000)})
    urls = sorted({f"http://{word()}.{word()}.{word()}/{word()}/{word()}.{word()}/{word()}" for _ in range(300)} | {f"https://{word()}.{word()}/{word()}" for _ in range(300)})
    found, rules = judge(spark, lines, urls)
    compiled = [(r.priority, r.verdict, re.compile(r.pattern)) for r in rules]
    for url in urls:
        fits = [(priority, verdict) for priority, verdict, pattern in compiled if pattern.search(url.split("://")[1])]
        assert found[url][1] == (max(fits)[1] if fits else "allow")
    assert len(lines) > 3000 and {v for _, v in found.values()} == {"allow", "block"}


def test_a_rule_without_a_whole_word_is_refused(spark):
    with pytest.raises(ValueError):
        judge(spark, ["banner*"], ["http://a.test/banner"])
