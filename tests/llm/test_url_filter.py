"""Tests for URL parsing, longest-match rule precedence and tree model generalisation. All URLs are synthetic."""

from __future__ import annotations

import string
from random import Random

import pytest

from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpus import table, with_conflicting_columns
from tillbook.llm.url_filter import (
    Rule,
    classify_urls,
    lexical_features,
    parse_urls,
    train_url_model,
)

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"
RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
)


def constant_model(spark, blocked: bool):
    return train_url_model(
        table(
            spark,
            LABELLED,
            [("http://a.test/", blocked), (None, not blocked), ("x", None)],
        )
    )


def test_parses_host_and_path_and_applies_rules(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://com/fr/\nx": ("com", "/fr/\nx", "com/fr/", "allow"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://example.org?/es/": ("example.org", "", None, "block"),
        "http://u@É.org:80/a://b": ("u@É.org:80", "/a://b", None, "block"),
        "go?to=ftp://a.com/fr/#": ("a.com", "/fr/", "com/fr/", "allow"),
        "http://a.net/" + "a" * 100_000: ("a.net", "/" + "a" * 100_000, None, "block"),
        "example.org/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = with_conflicting_columns(table(spark, PAGES, enumerate(cases)))
    classified_df = classify_urls(pages_df, RULES, constant_model(spark, blocked=True))
    assert collect_by_key(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == dict(enumerate(cases.values()))


def test_first_rule_wins_length_ties_and_all_rows_are_classified(spark):
    rules = [Rule("block", "a.net", "/"), Rule("allow", "net", "/ab")]
    pages_df = table(spark, PAGES, [(None, "http://a.net/ab")] * 2)
    assert (
        collect_rows(
            classify_urls(pages_df, rules, constant_model(spark, False)),
            "page_id",
            "rule",
        )
        == [(None, "a.net/")] * 2
    )


def test_lexical_features(spark):
    parsed_df = parse_urls(
        table(spark, PAGES, [(1, "x://aa-1.bcd/p/q.html?a=1&b#c&d"), (2, None)])
    ).orderBy("page_id")
    url_row, null_row = parsed_df.select(
        *(column.alias(name) for name, column in lexical_features().items())
    ).collect()
    assert (
        url_row.length,
        url_row.host_depth,
        url_row.path_depth,
        url_row.parameters,
    ) == (31, 2, 2, 2)
    assert (url_row.suffix_length, url_row.extension_length, url_row.host_hyphens) == (
        3,
        4,
        1,
    )
    assert (url_row.digit_ratio, url_row.host_entropy) == pytest.approx((2 / 31, 2.75))
    assert not any(null_row)


@pytest.mark.usefixtures("any_size")
def test_model_blocks_unseen_generated_hosts_tracking_links_and_bad_suffixes(spark):
    rng = Random(3)

    def make_example(page_id: int) -> tuple[int, str, bool]:
        host = "".join(rng.choices("aeinrst", k=8))
        suffix = rng.choice(["org", "net"])
        query = "?page=2"
        kind = rng.randrange(6)
        if kind == 0:
            host = "".join(rng.choices(string.ascii_lowercase + string.digits, k=18))
        elif kind == 1:
            query += "&id=1" * rng.randint(3, 6)
        elif kind == 2:
            suffix = "bad"
        return (
            page_id,
            f"https://{host}.{suffix}/{rng.randrange(9999)}{query}",
            kind <= 2,
        )

    edge_cases = [(1200, None, None), (1203, "://" + "é%" * 50_000, None)]
    pages_df = table(
        spark,
        f"{PAGES}, blocked boolean",
        [*map(make_example, range(1200)), *edge_cases],
    )
    test_df = pages_df.filter("page_id % 3 = 0")
    classified_df = classify_urls(
        test_df,
        [],
        train_url_model(pages_df.filter("page_id % 3 != 0"), max_labelled=500),
    )
    predictions = collect_by_key(classified_df, "page_id", "verdict = 'block'")
    labels = collect_by_key(test_df, "page_id", "blocked")
    assert predictions.keys() == labels.keys() and None not in predictions.values()
    assert sum(
        predictions[page_id] == labels[page_id] for page_id in labels
    ) >= 0.98 * len(labels)


def test_untrained_model_allows_all_urls_and_empty_input_returns_no_rows(spark):
    untrained_model = train_url_model(table(spark, LABELLED, []))
    pages_df = table(spark, PAGES, [(1, "http://a.net/")])
    assert collect_rows(classify_urls(pages_df, RULES, untrained_model), "verdict") == [
        "allow"
    ]
    assert (
        classify_urls(table(spark, PAGES, []), RULES, untrained_model).collect() == []
    )
