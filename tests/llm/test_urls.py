"""Test listed URL rules against hand-written cases, and mined rules against brute force. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_query_plan, rows
from wordtide.llm.queries import LISTED_URL_RULES, url_verdicts
from wordtide.llm.urls import MinedRule, RuleMiner, UrlFilter, generate_weak_labels

LABELLED_URLS_SCHEMA = "url string, blocked boolean"

CASES = [
    (
        "https://WWW.Example.com/en/a?b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/en/x", "example.com", "/en/x", "example.com/en/", "block"),
    ("http://myexample.com/en/x", "myexample.com", "/en/x", "com/", "allow"),
    ("http://example.com/EN/x", "example.com", "/EN/x", "com/", "allow"),
    ("http://example.com?to=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("a?b://É.NET/fr/\nx://y", "É.net", "/fr/\nx://y", "net/fr/", "block"),
    ("http://a.net/es", "a.net", "/es", None, "allow"),
    ("http://a.org/" + "x/" * 100_000, "a.org", "/" + "x/" * 100_000, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, urls, ids=None):
    conflicting_columns = {
        name: F.lit(name) for name in ("host", "path", "rule", "verdict", "listed")
    }
    records = zip(ids or range(len(urls)), urls, strict=True)
    return create_df(spark, "page_id long, url string", records).withColumns(
        conflicting_columns
    )


def test_parses_host_and_path_and_applies_longest_listed_rule(spark):
    verdicts_df = UrlFilter(LISTED_URL_RULES).judge(
        pages(spark, [url for url, *_ in CASES])
    )
    assert [row[1:5] for row in rows(verdicts_df)] == [case[1:] for case in CASES]
    assert "Exchange" not in get_query_plan(verdicts_df)


def test_mined_rules_apply_only_when_no_listed_rule_matches(spark):
    mined_rules = [MinedRule(frozenset({"host:free", "path:win"}), 10, 1.0)]
    urls = [
        *["http://free.org/WIN-2"] * 2,
        "http://free.com/win",
        "http://win.org/free",
        "http://free.org/",
    ]
    verdicts_df = UrlFilter(LISTED_URL_RULES, mined_rules).judge(
        pages(spark, urls, [None, None, 1, 2, 3])
    )
    assert [row[4:] for row in rows(verdicts_df)] == [
        *[("block", "host:free path:win")] * 2,
        *[("allow", None)] * 3,
    ]


def test_mined_rules_equal_brute_force(spark):
    rng = random.Random(0)
    labelled_urls = []
    total_counts = Counter()
    blocked_counts = Counter()
    for i in range(600):
        hosts, path = rng.sample("abcdef", 2), rng.choice("xyz")
        is_blocked = (
            ("a" in hosts and path == "x")
            or ("b" in hosts and rng.random() < 0.93)
            or rng.random() < 0.05
        )
        labelled_urls.append((f"http://{'-'.join(hosts)}/{path}/{i}", is_blocked))
        tokens = [*(f"host:{host}" for host in hosts), f"path:{path}"]
        subsets = [
            frozenset(subset)
            for size in (1, 2, 3)
            for subset in combinations(tokens, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    strong_rules = {
        tokens: count / total_counts[tokens]
        for tokens, count in blocked_counts.items()
        if count >= max(12, 0.9 * total_counts[tokens])
    }
    expected = {
        MinedRule(tokens, blocked_counts[tokens], confidence)
        for tokens, confidence in strong_rules.items()
        if not any(
            other < tokens and strong_rules[other] >= confidence
            for other in strong_rules
        )
    }
    edge_cases = [labelled_urls[0]] * 300 + [(None, True), ("http://a/x", None)]
    assert frozenset({"host:a", "path:x"}) in {rule.tokens for rule in expected}
    assert (
        set(
            RuleMiner(min_support=0.02).mine(
                create_df(spark, LABELLED_URLS_SCHEMA, labelled_urls + edge_cases)
            )
        )
        == expected
    )


def test_rules_mined_from_long_urls_equal_brute_force(spark):
    rng, slug = random.Random(0), set("abcdefghijkl")
    baskets = [(slug | {"x", "y"}, True)] * 20 + [
        (slug | {"x"}, False),
        (slug | {"y"}, False),
    ] * 5
    baskets += [({"x"}, False), ({"y"}, False)] * 60 + [({"x", "y", "a"}, False)]
    baskets += [
        (set(rng.sample(sorted(slug), 10)) | {"x", "z", "w"}, rng.random() < 0.7)
        for _ in range(25)
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for basket, is_blocked in baskets:
        subsets = [
            subset
            for size in range(len(basket))
            for subset in combinations(sorted(basket), size + 1)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    expected = set()
    for subset in sorted(blocked_counts, key=len):
        rule = MinedRule(
            frozenset(f"path:{word}" for word in subset),
            blocked_counts[subset],
            blocked_counts[subset] / total_counts[subset],
        )
        redundancy_checks = (
            other.tokens < rule.tokens and other.confidence >= rule.confidence
            for other in expected
        )
        if rule.support >= 3 and rule.confidence >= 0.9 and not any(redundancy_checks):
            expected.add(rule)
    labelled_urls = [
        (f"http://{n}/{'-'.join(sorted(basket))}", is_blocked)
        for n, (basket, is_blocked) in enumerate(baskets)
    ]
    mined_rules = RuleMiner().mine(
        create_df(spark, LABELLED_URLS_SCHEMA, labelled_urls)
    )
    assert MinedRule(frozenset({"path:x", "path:y"}), 20, 20 / 21) in expected
    assert len(expected & set(mined_rules)) == len(expected) == len(mined_rules)


def test_urls_with_many_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join("x" * length for length in range(1, 200))
    assert (
        len(
            RuleMiner().mine(
                create_df(
                    spark,
                    LABELLED_URLS_SCHEMA,
                    [(f"http://a/{path}/{n}", True) for n in range(5)],
                )
            )
        )
        == 200
    )


def test_max_rules_ignores_redundant_rules_and_raises_when_exceeded(spark):
    paths = [("a/b/c/d", True)] * 9 + [("x/y", True), ("x", False), ("y", False)] * 4
    labelled_df = create_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [
            (f"http://{n}/{path}", is_blocked)
            for n, (path, is_blocked) in enumerate(paths)
        ],
    )
    mined_rules = RuleMiner(max_rules=5).mine(labelled_df)
    assert len(mined_rules) == 5 and mined_rules[-1] == MinedRule(
        frozenset({"path:x", "path:y"}), 4, 1.0
    )
    with pytest.raises(ValueError, match="5 rules"):
        RuleMiner(max_rules=4).mine(labelled_df)


def test_weak_labels(spark):
    crawled_pages = [
        ("http://a-casino/", None),
        ("http://b/casino", "<p>Fine</p>"),
        ("http://c/", "<p>Stupid idiot</p>"),
    ]
    labels_df = generate_weak_labels(
        create_df(spark, "url string, html string", crawled_pages)
    )
    assert [is_blocked for _, is_blocked in rows(labels_df)] == [True, False, True]


def test_empty_table_and_unknown_verdict(spark):
    assert RuleMiner().mine(create_df(spark, LABELLED_URLS_SCHEMA, [])) == []
    assert UrlFilter({}).judge(pages(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        UrlFilter({"com/": "maybe"})


def test_sample_pages(spark, large_sample_dir):
    unlisted_df = url_verdicts(spark, large_sample_dir).filter(F.isnull("rule"))
    is_spam = F.col("host").rlike("casino|bets|pills|spam|adult|ads-")
    assert rows(unlisted_df.select(is_spam, "verdict").distinct()) == [
        (False, "allow"),
        (True, "block"),
    ]
