"""Tests for URL parsing, filter rules and the n-gram model. All URLs are synthetic."""

import math
import random
import re

import pytest

from spokeline.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    with_url_verdicts,
)
from spokeline.runtime import create_small_df
from tests.llm.support import (
    assert_extra_columns_preserved,
    sort_rows,
    random_words,
    to_sorted_tuples,
    with_colliding_columns,
)
from tests.support import get_query_plan

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "a.test", "/x"),
    UrlRule(BLOCK, "test", "/xyz"),
]


def make_synthetic_urls(seed, count):
    """Yield (url, blocked) pairs, half with the topic keyword in the host and half in the path."""
    rng = random.Random(seed)
    for n, (site, page) in enumerate(
        zip(random_words(seed, count), random_words(-seed - 1, count))
    ):
        topic = rng.choice(
            ["casino", "pills", "jackpot"] if n % 2 else ["news", "garden", "docs"]
        )
        site, page = (
            (f"{site}-{topic}", page) if n % 4 < 2 else (site, f"{topic}/{page}")
        )
        yield f"https://{site}.example/{page}", bool(n % 2)


def test_longest_matching_rule_wins_with_model_as_fallback(spark):
    long_path = "/" + "p" * 50_000
    cases = [
        (
            "HTTP://M.Example.ORG/en/12?q=/#x",
            "m.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", ALLOW),
        ("x://org/", "org", "/", "org/", ALLOW),
        ("http://a.test/xyz", "a.test", "/xyz", "test/xyz", BLOCK),
        ("http://example.org", "example.org", "", None, BLOCK),
        ("http://example.org?/en/1", "example.org", "", None, BLOCK),
        ("http://Me@É.org:80/a\nb://c", "me@É.org:80", "/a\nb://c", None, BLOCK),
        ("http://borg" + long_path, "borg", long_path, None, BLOCK),
        *[
            (url, "", "", None, BLOCK)
            for url in (None, None, "", "example.org/en/1", "://")
        ],
    ]
    block_all_model = fit_url_model(
        create_small_df(spark, [("http://a/", True), (None, False)], LABELLED_SCHEMA)
    )
    pages_df = with_colliding_columns(
        create_small_df(spark, [case[:1] for case in cases], "url string")
    )
    actual = with_url_verdicts(pages_df, block_all_model, RULES).toArrow()
    assert to_sorted_tuples(
        actual, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    assert_extra_columns_preserved(actual, "host", "verdict")


def test_model_classifies_unseen_sites_without_python_udfs_or_shuffle(spark):
    training_rows = [
        *make_synthetic_urls(1, 900),
        ("http://no.label/", None),
        ("no scheme", True),
    ]
    model = fit_url_model(
        with_colliding_columns(create_small_df(spark, training_rows, LABELLED_SCHEMA)),
        max_rows=600,
    )
    verdicts_df = with_url_verdicts(
        create_small_df(spark, make_synthetic_urls(2, 400), LABELLED_SCHEMA), model
    )
    assert verdicts_df.where("blocked = (verdict = 'block')").count() >= 0.97 * 400
    assert not re.search("Python|Pandas|Arrow|Exchange", get_query_plan(verdicts_df))


def test_probabilities_match_reference_ngram_scoring(spark):
    model = fit_url_model(
        create_small_df(spark, make_synthetic_urls(4, 80), LABELLED_SCHEMA)
    )
    url_parts = [
        ("casino.test", "/aaaaaa"),
        ("news.test", "/pills/é🚲\n1"),
        ("ab", ""),
        ("", "/docs"),
    ]

    def extract_ngrams(host, path):
        return [
            (part, text[i : i + size])
            for part, text in (("host", host), ("path", path))
            for size in (3, 4, 5)
            for i in range(len(text) - size + 1)
        ]

    ngrams_df = create_small_df(
        spark,
        {ngram for pair in url_parts for ngram in extract_ngrams(*pair)},
        "a string, b string",
    )
    hashed_ngrams = ngrams_df.selectExpr("a", "b", "hash(a, b)").collect()
    # Weights are rounded to five significant digits when embedded in the query plan.
    rounded_weights = [float(f"{value:.5g}") for value in model.weights]
    weight_by_ngram = {
        (part, ngram): rounded_weights[hash_value % len(rounded_weights)]
        for part, ngram, hash_value in hashed_ngrams
    }

    def compute_probability(host, path):
        score = sum(map(weight_by_ngram.get, extract_ngrams(host, path))) / math.sqrt(
            3 * (len(host + path) + 1)
        )
        return 1 / (1 + math.exp(-score - model.intercept))

    expected = {
        f"http://{host}{path}": compute_probability(host, path)
        for host, path in url_parts
    }
    verdicts_df = with_url_verdicts(
        create_small_df(spark, zip(expected), "url string"), model
    )
    assert dict(
        verdicts_df.select("url", "block_probability").collect()
    ) == pytest.approx(expected)


def test_model_trains_on_long_urls(spark):
    padded_rows = [
        (f"{url}/{'p' * 600}", blocked) for url, blocked in make_synthetic_urls(3, 400)
    ]
    model = fit_url_model(create_small_df(spark, padded_rows[:300], LABELLED_SCHEMA))
    verdicts_df = with_url_verdicts(
        create_small_df(spark, padded_rows[300:], LABELLED_SCHEMA), model
    )
    assert verdicts_df.where("blocked = (verdict = 'block')").count() >= 95


@pytest.mark.parametrize("urls", [[], [("http://casino.example/",)]])
def test_model_without_training_data_allows_all_urls(spark, urls):
    model = fit_url_model(create_small_df(spark, [], LABELLED_SCHEMA))
    verdicts_df = with_url_verdicts(create_small_df(spark, urls, "url string"), model)
    assert [row.verdict for row in verdicts_df.collect()] == [ALLOW] * len(urls)
