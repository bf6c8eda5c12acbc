"""Tests for URL rules, word segmentation and the URL classifier. All URLs are synthetic."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterline.errors import InputError
from meterline.llm import jobs, url_filters
from meterline.llm.url_examples import LABELLED_URLS
from meterline.llm.url_filters import (
    UrlModel,
    count_corpus_words,
    classify_urls,
    segment,
    train_url_model,
)
from meterline.llm.url_rules import UrlRule
from meterline.session import configured
from tests.llm.corpus import (
    MULTI_PARTITION_SETTINGS,
    table,
    to_sorted_tuples,
    with_clashing_columns,
)

RULE_SCHEMA = "verdict string, host string, path string"
PAGE_SCHEMA = "page_id long, url string"
WORD_COSTS = {"a": 3.0, "ab": 4.0, "bab": 5.5, "cc": 2.0, "abca": 20.0}

EXPECTED_RULE_MATCHES = {
    "http://shop.com/": ("shop.com", "/", "com/", "allow"),
    "https://Online-CASINO.com/slots?x=/en/": (
        "online-casino.com",
        "/slots",
        "com/",
        "allow",
    ),
    "http://example.com/en/a#b": ("example.com", "/en/a", "example.com/en/", "block"),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "x://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://net/fr/://x": ("net", "/fr/://x", "net/fr/", "block"),
    "http://a.net/es": ("a.net", "/es", None, "allow"),
    "http://shop.com?next=/": ("shop.com", "", None, "allow"),
    "http://Me@ÉCOLE.net:80/fr/\n": ("me@École.net:80", "/fr/\n", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

UNSEEN_URL_VERDICTS = {
    "http://bestonlinecasino.test/": "block",
    "http://www.freepornvideos.test/": "block",
    "http://buycheapviagra24.test/index": "block",
    "http://qzxcasino.test/": "block",
    "http://example.test/en/instantpaydayloans": "block",
    "http://example.test/live%20poker/%62onus": "block",
    "http://dailysciencenews.test/": "allow",
    "http://cheapflights.test/travel": "allow",
    "http://freesoftware.test/docs": "allow",
    "http://middlesex.test/": "allow",
    "http://tibet.test/": "allow",
    "http://essexcouncil.test/": "allow",
}


def cost_of(word):
    unknown_cost = (
        url_filters._UNKNOWN_RUN_COST + url_filters._UNKNOWN_LETTER_COST * len(word)
    )
    return min(WORD_COSTS.get(word, math.inf), unknown_cost)


def min_segmentation_cost(text):
    split_costs = (
        cost_of(text[:i]) + min_segmentation_cost(text[i:])
        for i in range(1, len(text) + 1)
    )
    return min(split_costs, default=0.0)


@given(st.text("abcd", max_size=10))
def test_viterbi_finds_minimum_cost_segmentation(text):
    words = segment(text, WORD_COSTS)
    assert "".join(words) == text
    assert sum(map(cost_of, words)) == pytest.approx(min_segmentation_cost(text))


def test_naive_bayes_matches_manual_calculation():
    examples = [("bad.test/bad-shop", True), ("good.test/shop", False)]
    model = UrlModel.fit(examples, {}, smoothing=1.0, prior=0.5)
    odds = ((3 / 6) / (1 / 5)) ** 2 * (2 / 6) / (2 / 5)
    assert model.block_chance(["bad", "bad", "shop", "new"]) == pytest.approx(
        odds / (1 + odds)
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_parses_host_and_path_and_applies_longest_matching_rule(spark, as_table):
    rules = table(spark, jobs.URL_RULES, RULE_SCHEMA) if as_table else jobs.URL_RULES
    rows = [*enumerate(EXPECTED_RULE_MATCHES), (0, "http://shop.com/"), (None, None)]
    classified_df = classify_urls(
        with_clashing_columns(table(spark, rows, PAGE_SCHEMA)), rules
    )
    expected = [(page_id, *EXPECTED_RULE_MATCHES[url]) for page_id, url in rows]
    assert to_sorted_tuples(
        classified_df.select("page_id", "host", "path", "rule", "verdict")
    ) == to_sorted_tuples(expected)


def test_equal_length_rules_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("block", "test", "/ab"),
        UrlRule("allow", "x.test", "/"),
        UrlRule("allow", "y.test", "/"),
        UrlRule("block", "y.test", "/"),
    ]
    pages_df = table(
        spark, [(1, "http://x.test/ab"), (2, "http://y.test/")], PAGE_SCHEMA
    )
    verdicts_df = classify_urls(pages_df, rules).select("page_id", "verdict")
    assert to_sorted_tuples(verdicts_df) == [(1, "allow"), (2, "block")]


def test_rule_table_matches_brute_force_reference(spark):
    rng = random.Random(1)

    def generate_host_and_path(min_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(min_labels, 4))
        )
        path = "/" + "".join(rng.choices("xy/🙂", k=rng.randint(0, 4)))
        return "hot.a" if rng.random() < 1 / 3 else host, path

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(600)
    ]
    url_parts = [generate_host_and_path(1) for _ in range(900)]

    def find_longest_match(host, path):
        matches = [
            (
                len(domain + prefix),
                len(domain),
                verdict == "block",
                domain + prefix,
                verdict,
            )
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[-2:] if matches else (None, "allow")

    pages_df = table(
        spark,
        enumerate(f"http://{host}{path}" for host, path in url_parts),
        PAGE_SCHEMA,
    )
    with configured(spark, MULTI_PARTITION_SETTINGS):
        classified_df = classify_urls(
            pages_df, table(spark, rules, RULE_SCHEMA), UrlModel.fit([], {})
        )
        verdicts = to_sorted_tuples(classified_df.select("page_id", "rule", "verdict"))
    assert verdicts == to_sorted_tuples(
        (page_id, *find_longest_match(*parts))
        for page_id, parts in enumerate(url_parts)
    )
    assert 100 < sum(rule is None for _, rule, _ in verdicts) < 800


def test_handles_empty_duplicate_and_invalid_rules(spark):
    pages_df = table(spark, [(1, "http://www.x.test")], PAGE_SCHEMA)
    empty_model = UrlModel.fit([], {})

    def get_matched_rules(rules):
        return [
            row.rule
            for row in classify_urls(
                pages_df, table(spark, rules, RULE_SCHEMA), empty_model
            ).collect()
        ]

    assert get_matched_rules([]) == [None]
    assert get_matched_rules([("block", "X.test", None)] * 2) == ["x.test"]
    with pytest.raises(InputError, match="3 rules"):
        get_matched_rules(
            [("deny", "a.test", "/"), (None, "b.test", "/"), ("block", None, "/")]
        )


def test_training_learns_new_words_from_a_bounded_sample(spark):
    rows = [(f"http://zorp-deals.test/{i}", True) for i in range(50)]
    rows += [(f"http://wool-deals.test/{i}", False) for i in range(50)]
    rows += [
        (None, True),
        ("http://wool.test/", None),
        *[("http://wool.test/x", True)] * 200,
    ]
    labelled_df = with_clashing_columns(
        table(spark, rows, "url string, blocked boolean")
    )
    pages_df = table(
        spark,
        [(1, "http://zorpdeals.test/"), (2, "http://wooldeals.test/")],
        PAGE_SCHEMA,
    )
    full_model, sampled_model = (
        train_url_model(labelled_df, pages_df, limit) for limit in (1000, 20)
    )
    verdicts_df = classify_urls(pages_df, model=full_model).select("page_id", "verdict")
    assert to_sorted_tuples(verdicts_df) == [(1, "block"), (2, "allow")]
    assert 0 < sampled_model.log_odds["zorp"] < full_model.log_odds["zorp"]


def test_classifies_unseen_urls_with_concatenated_words(spark):
    results = (
        classify_urls(table(spark, enumerate(UNSEEN_URL_VERDICTS), PAGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert (
        dict(zip(UNSEEN_URL_VERDICTS, (row.verdict for row in results)))
        == UNSEEN_URL_VERDICTS
    )
    assert results[0].words == ["best", "online", "casino"]


def test_long_url_is_not_truncated(spark):
    pages_df = table(
        spark, [(1, f"http://example.test/{'q' * 50_000}casino")], PAGE_SCHEMA
    )
    assert classify_urls(pages_df).first().verdict == "block"


def test_corpus_words_count_once_per_host_and_guide_segmentation(spark):
    urls = [f"http://{host}.test/wool-yarn" for host in "abc"] + [
        "http://d.test/one-host"
    ] * 50
    word_counts = count_corpus_words(table(spark, enumerate(urls), PAGE_SCHEMA))
    assert word_counts == {"wool": 3, "yarn": 3}
    assert segment("woolyarn", UrlModel.fit(LABELLED_URLS, word_counts).costs) == [
        "wool",
        "yarn",
    ]


def test_empty_table(spark):
    assert classify_urls(table(spark, [], PAGE_SCHEMA), jobs.URL_RULES).isEmpty()


def test_job_classifies_every_page(spark, medium):
    results = jobs.url_verdicts(spark, medium).collect()
    verdicts_by_rule = {rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES}
    assert len(results) == spark.read.parquet(f"{medium}/pages.parquet").count()
    for row in results:
        assert row.verdict == verdicts_by_rule.get(
            row.rule, "block" if row.block_chance > 0.5 else "allow"
        )
    assert {row.verdict for row in results if row.rule is None} == {"allow", "block"}
