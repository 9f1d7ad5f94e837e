"""URL rules, the character models and their verdicts on made-up URLs."""

from __future__ import annotations

import math
from collections import Counter

from claimspark.llm.url_filter import CLASSES, END, ORDER, START, Rule, character_model, judge_urls

SCHEMA = "page_id long, url string, verdict string, gram string"


def test_rules_match_hosts_subdomains_and_paths(spark):
    cases = {
        "http://a.example.org/fr/1": ("a.example.org", "/fr/1", "org/", "allow"),
        "http://EXAMPLE.org/es/1?x=://b.com/fr/": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://x.org": ("x.org", "", None, None),
        "http://x.org?/a": ("x.org", "", None, None),
        "x.org/a": ("", "", None, None),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
        "a\nb://c.org/d": ("c.org", "/d", "org/", "allow"),
    }
    rows = [(i, url, "other", "x") for i, url in enumerate(cases)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert verdict is None or found[i].verdict == verdict


def test_probabilities_equal_a_plain_calculation(spark):
    texts = {"allow": ["abab", "abc"], "block": ["bbb", "ba"], "": ["zab"]}
    framed = [(c, START * (ORDER - 1) + t + END) for c, ts in texts.items() for t in ts]
    grams = [(c, t[i : i + ORDER]) for c, t in framed for i in range(len(t) - ORDER + 1)]
    counts = {g: {n: sum(1 for c, x in grams if c == n and x == g) for n in CLASSES} for _, g in grams}

    def probability(gram: str, name: str) -> float:
        if not gram:
            return 1 / len({g[-1] for g in counts})
        seen = Counter()
        for g, n in counts.items():
            if g[ORDER - len(gram) : ORDER - 1] == gram[:-1]:
                seen[g[-1]] += n[name]
        kinds = max(1, sum(1 for n in seen.values() if n))
        return (seen[gram[-1]] + kinds * probability(gram[1:], name)) / (sum(seen.values()) + kinds)

    rows = [(g, n["allow"], n["block"]) for g, n in counts.items()]
    model = {r.gram: r.ratio for r in character_model(spark.createDataFrame(rows, "gram string, allow long, block long")).collect()}
    assert model.keys() == counts.keys()
    for gram, ratio in model.items():
        assert math.isclose(ratio, math.log(probability(gram, "allow") / probability(gram, "block")), abs_tol=1e-9)


def test_models_tell_unseen_urls_apart(spark):
    good = [f"http://library{i}.good/books/{i}" for i in range(60)]
    bad = [f"http://casino{i}.bad/win/{i}" for i in range(60)]
    new = ["http://library900.net/books/77", "http://casino900.net/win/77"]
    urls = [(i, u, "", "") for i, u in enumerate(good + bad + new)]
    rules = [Rule("allow", "good/"), Rule("block", "bad/")]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(urls, SCHEMA), rules).collect()}
    assert (found[120], found[121]) == ("allow", "block")


def test_models_read_the_whole_url(spark):
    good = [f"http://library{i}.good/books/{i}" for i in range(60)]
    bad = [f"http://casino{i}.bad/win/{i}" for i in range(60)]
    new = {
        "www.library900.net/books/77": "allow", "www.casino900.net/win/77": "block", "": "block", None: "block",
        "http://a.net/?to=library9/books/7": "allow", "http://a.net/?to=casino9/win/7": "block",
        "http://a.net/#library9/books/7": "allow", "http://a.net/#casino9/win/7": "block",
    }
    urls = [(i, u, "", "") for i, u in enumerate([*new, *good, *bad])]
    rules = [Rule("allow", "good/"), Rule("block", "bad/")]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(urls, SCHEMA), rules).collect()}
    assert [found[i] for i in range(len(new))] == list(new.values())


def test_empty_table_and_one_sided_rules(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "http://a.net/x", "", ""), (1, "http://a.net/x", "", ""), (None, "http://b.org/x", "", "")]
    assert [r.verdict for r in judge_urls(spark.createDataFrame(rows, SCHEMA)).collect()] == ["allow"] * 3
