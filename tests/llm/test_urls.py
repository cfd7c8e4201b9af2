"""Tests for URL rules and the URL classifier, using synthetic URLs."""

import numpy as np
import pytest

from laytime.llm.urls import ALLOW, BLOCK, UrlRule, UrlClassifier
from laytime.sources.tables import create_small_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records

RULES = [
    UrlRule(ALLOW, "test"),
    UrlRule(BLOCK, "shop.test", "/cart"),
    UrlRule(ALLOW, "a.shop.test", "/ca"),
]
EXPECTED_BY_URL = {
    "https://Shop.TEST/cart/1?x=/y#z": (
        "shop.test",
        "/cart/1",
        "shop.test/cart",
        BLOCK,
    ),
    "http://m.shop.test/Cart": ("m.shop.test", "/Cart", "test/", ALLOW),
    "http://a.shop.test/cart": ("a.shop.test", "/cart", "shop.test/cart", BLOCK),
    "http://myshop.test/cart": ("myshop.test", "/cart", "test/", ALLOW),
    "http://jackpot.test/": ("jackpot.test", "/", "test/", ALLOW),
    "http://jackpot-kati.example/news/1": (
        "jackpot-kati.example",
        "/news/1",
        None,
        BLOCK,
    ),
    "http://shop.test?next=http://b/cart": ("shop.test", "", None, None),
    "x://ÄB.test:80/a\nb#c": ("Äb.test:80", "/a\nb", None, None),
    "http://long.test/"
    + "é" * 100_000: ("long.test", "/" + "é" * 100_000, "test/", ALLOW),
    "shop.test/cart": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_labelled_urls(spark, url_ids):
    """Build URLs labelled as blocked for 'jackpot' in the host or 'banner' in the path, but not the reverse."""
    templates = [
        "jackpot-{}.example/news/{}",
        "{}.example/banner/{}",
        "{}.example/jackpot-{}",
        "banner.{}.example/news/{}",
    ]
    rows = [
        (f"http://{templates[n % 4].format(generate_text(n, 1), n)}", int(n % 4 < 2))
        for n in url_ids
    ]
    return create_small_table(spark, rows, "url string, blocked int")


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = create_small_table(
        spark,
        [(None, 0), ("http://a.example/", None), ("http://a.example/", 7)],
        "url string, b int",
    )
    return UrlClassifier().fit(make_labelled_urls(spark, range(200)).union(invalid_df))


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    predictions = records(model.judge(make_labelled_urls(spark, range(1_000, 1_200))))
    assert (
        np.mean([(row["verdict"] == BLOCK) == row["blocked"] for row in predictions])
        > 0.98
    )


def test_longest_matching_rule_overrides_model(spark, model):
    pages_df = with_conflicting_columns(
        create_small_table(
            spark, [(url, 1) for url in EXPECTED_BY_URL] * 2, "url string, verdict int"
        )
    )
    result_df = model.judge(pages_df, RULES)
    assert len(records(result_df)) == 2 * len(EXPECTED_BY_URL)
    for row in records(result_df):
        host, path, rule, verdict = EXPECTED_BY_URL[row["url"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == (
            verdict or (BLOCK if row["block_score"] >= 0.5 else ALLOW)
        )
    assert_conflicting_columns_preserved(result_df)
    assert not records(model.judge(pages_df.limit(0), RULES))


@pytest.mark.parametrize(
    ("numbers", "verdict"), [([], ALLOW), ([2, 3], ALLOW), ([0, 1], BLOCK)]
)
def test_empty_or_single_class_training_set_gives_constant_prediction(
    spark, numbers, verdict
):
    predictions_df = (
        UrlClassifier()
        .fit(make_labelled_urls(spark, numbers))
        .judge(make_labelled_urls(spark, range(4)))
    )
    assert {row["verdict"] for row in records(predictions_df)} == {verdict}
