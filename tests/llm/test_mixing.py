"""Tests for domain classification of unlabelled documents and fitting sampling rates to mixture targets."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.helpers import collect_by_key, collect_rows
from tests.llm.corpus import (
    edge_case_documents,
    random_text,
    split_words,
    table,
    with_conflicting_columns,
)
from tillbook.llm.domains import train_domain_classifier
from tillbook.llm.mixing import Mixture, apply_sampling_rates, compute_sampling_rates

DOCUMENTS = "doc_id bigint, text string, source string"
LABELS = "doc_id bigint, domain string"
DOMAINS = ["news", "code", "chat"]


def expected_domain(doc_id: int) -> str:
    return DOMAINS[max(doc_id % 7 - 4, 0)]


def accuracy(posteriors: dict[int, list[float]]) -> float:
    return np.mean(
        [
            DOMAINS[np.argmax(probs)] == expected_domain(doc_id)
            for doc_id, probs in posteriors.items()
        ]
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(4)

    def make_document(doc_id: int) -> tuple:
        length = rng.randint(5, 120)
        markers = [
            f"{expected_domain(doc_id)}{rng.randrange(3)}"
            for _ in range(length)
            if rng.random() < 0.05
        ]
        return (
            doc_id,
            " ".join([random_text(rng, length, 200), *markers]),
            rng.choice(["hot", "hot", "a", "b", None]),
        )

    return with_conflicting_columns(
        table(spark, DOCUMENTS, map(make_document, range(1500)))
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    unusable_labels = [
        (1, None),
        (None, "news"),
        (3, "other"),
        (9999, "code"),
        (0, "news"),
    ]
    labels_df = table(
        spark,
        LABELS,
        [
            *((doc_id, expected_domain(doc_id)) for doc_id in range(0, 1500, 2)),
            *unusable_labels,
        ],
    )
    return train_domain_classifier(docs, labels_df, DOMAINS, max_labelled=600)


def test_posteriors_are_soft_and_accurate_on_unlabelled_documents(docs, classifier):
    posteriors = collect_by_key(
        classifier.posteriors(docs.where("doc_id % 2 = 1")), "doc_id", "posteriors"
    )
    assert np.sum(list(posteriors.values()), axis=1) == pytest.approx(1)
    assert accuracy(posteriors) > 0.92
    assert np.mean([max(probs) < 0.9 for probs in posteriors.values()]) > 0.05


def test_heavily_duplicated_text_does_not_degrade_accuracy(spark, docs, classifier):
    duplicate_text = " ".join(f"rare{i}" for i in range(200))
    duplicates_df = table(
        spark, DOCUMENTS, [(7 * i, duplicate_text, "hot") for i in range(1000, 1600)]
    )
    corpus_df = docs.select(*duplicates_df.columns).union(duplicates_df)
    labels_df = table(
        spark,
        LABELS,
        [
            (doc_id, expected_domain(doc_id))
            for doc_id in collect_rows(corpus_df, "doc_id")
        ],
    )
    models = train_domain_classifier(corpus_df, labels_df, DOMAINS), classifier
    with_duplicates, baseline = (
        accuracy(collect_by_key(model.posteriors(docs), "doc_id", "posteriors"))
        for model in models
    )
    assert with_duplicates > baseline - 0.02


@pytest.mark.parametrize(("budget", "max_rate"), [(1.5, np.inf), (0.3, 1.0)])
def test_expected_tokens_match_domain_and_source_targets(
    docs, classifier, budget, max_rate
):
    source_weights = {"hot": 1, "a": 2, None: 2, "absent": 5}
    mixture = Mixture(
        {"news": 5, "code": 3, "chat": 2}, source_weights, budget, max_rate
    )
    rates = compute_sampling_rates(docs, classifier, mixture).toPandas()
    expected_tokens = rates.tokens * rates.rate
    token_budget = budget * rates.tokens.sum()
    assert len(rates) == 1500 and rates.rate.between(0, max_rate).all()
    assert expected_tokens @ np.stack(rates.posteriors) / token_budget == pytest.approx(
        [0.5, 0.3, 0.2], abs=0.004
    )
    shares = expected_tokens.groupby(rates.source).sum() / token_budget
    assert (shares["hot"], shares["a"]) == pytest.approx((0.2, 0.4), abs=0.004)
    assert (abs(rates.copies - rates.rate) < 1).all()
    assert rates.tokens @ rates.copies == pytest.approx(token_budget, rel=0.1)


def test_infeasible_targets_yield_least_squares_rates(docs, classifier):
    rates = compute_sampling_rates(
        docs, classifier, Mixture({"code": 1}, {None: 1}, budget=0.5, max_rate=1)
    ).toPandas()
    tokens = rates.tokens.to_numpy()
    shares = np.column_stack([np.stack(rates.posteriors), np.ones(len(rates))])
    available = tokens @ shares
    targets = np.array([0, 0.5, 0, 0.5]) * tokens.sum()

    def residuals(rate: np.ndarray) -> np.ndarray:
        return (tokens * rate @ shares - targets) / available

    optimal_rates = np.zeros(len(rates))
    for _ in range(20_000):
        optimal_rates = np.clip(
            optimal_rates - 0.5 * shares @ residuals(optimal_rates), 0, 1
        )
    assert residuals(rates.rate.to_numpy()) ** 2 @ available <= 1.005 * (
        residuals(optimal_rates) ** 2 @ available
    )


def test_unlisted_sources_share_null_source_target(docs, classifier):
    mixture = Mixture(dict.fromkeys(DOMAINS, 1), {"hot": 1, None: 1})
    grouped_rates = compute_sampling_rates(docs, classifier, mixture).groupBy(
        F.expr("source <=> 'hot'")
    )
    (_, first_total), (_, second_total) = grouped_rates.agg(
        F.expr("sum(tokens * rate)")
    ).collect()
    assert first_total == pytest.approx(second_total, rel=0.01)


def test_zero_exponent_weights_sources_equally(docs, classifier):
    rates_df = compute_sampling_rates(
        docs, classifier, Mixture(dict.fromkeys(DOMAINS, 1), source_exponent=0)
    )
    source_tokens = dict(
        rates_df.groupBy("source").agg(F.expr("sum(tokens * rate)")).collect()
    )
    assert source_tokens == pytest.approx(
        dict.fromkeys(["hot", "a", "b", None], source_tokens["hot"]), rel=0.01
    )


@pytest.mark.usefixtures("any_size")
def test_high_cardinality_sources_meet_individual_targets(spark):
    sizes = {None: 25, "blank": 0} | {f"site{i}": (2 + i % 3) ** 2 for i in range(2000)}
    docs = table(
        spark,
        DOCUMENTS,
        [
            (doc_id, "word " * sizes[source], source)
            for doc_id, source in enumerate(sizes)
        ],
    )
    untrained_model = train_domain_classifier(docs, table(spark, LABELS, []), DOMAINS)
    mixture = Mixture(
        dict.fromkeys(DOMAINS, 1), budget=0.6, max_rate=1, source_exponent=0.5
    )
    source_tokens = collect_by_key(
        compute_sampling_rates(docs, untrained_model, mixture),
        "source",
        "tokens * rate",
    )
    scale = 0.6 * sum(sizes.values()) / sum(size**0.5 for size in sizes.values())
    assert source_tokens == pytest.approx(
        {source: scale * size**0.5 for source, size in sizes.items()}, rel=0.004
    )


@pytest.mark.usefixtures("any_size")
def test_sampling_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(*row, None) for row in edge_case_documents()] + [(1007, "one text", "a")]
    docs = with_conflicting_columns(table(spark, DOCUMENTS, rows))
    untrained_model = train_domain_classifier(docs, table(spark, LABELS, []), DOMAINS)
    rates_df = compute_sampling_rates(
        docs, untrained_model, Mixture(dict.fromkeys(DOMAINS, 1), budget=2)
    )
    assert collect_rows(rates_df, "sum(tokens * rows)") == [
        sum(len(split_words(text)) for _, text, _ in rows)
    ]
    assert_same_rows(apply_sampling_rates(docs, rates_df).collect(), docs.collect() * 2)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"news": -1})
