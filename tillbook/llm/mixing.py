"""Resample a corpus to target mixture weights under soft membership, using only Spark SQL functions.

A document belongs to each domain in proportion to a classifier's posterior, and to exactly one source.
Its sampling rate is its expected number of copies in the output. Rates are fitted by projected gradient
descent on

    sum over domains and sources of (expected tokens - target tokens)^2 / available tokens

with Barzilai-Borwein step sizes. One DataFrame holds the rates, and another holds per-source token
counts, targets and gradient updates. Each step joins and aggregates them, and collects only a few
values per domain to the driver, regardless of the number of sources.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import DOC_KEY, select_keyed_rows
from tillbook.llm.domains import DomainClassifier
from tillbook.llm.execution import typed_literal, store
from tillbook.operators.lookup import lookup

logger = logging.getLogger(__name__)

# A document's membership weights sum to 2, so this step size never increases the loss.
_SAFE_STEP_SIZE = 0.5
# Measure progress over several steps, because large and small step sizes alternate.
_EARLY_STOPPING_PATIENCE = 5
_CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class Mixture:
    """Target composition of a data mixture. Weights are relative token shares and need not sum to 1.

    `budget` is the output size as a multiple of the corpus token count, and `max_rate` caps each
    document's sampling rate. In `sources`, the key None groups null and unlisted sources together.

    If `sources` is empty, each source is weighted by its token count raised to `source_exponent`: 1
    preserves proportions and 0 is uniform. Every source, including null, then has its own target.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] = field(default_factory=dict)
    budget: float = 1.0
    max_rate: float = math.inf
    source_exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(
                *self.domains.values(),
                *self.sources.values(),
                self.budget,
                self.max_rate,
            )
            < 0
        ):
            raise ValueError("weights, budget and max_rate must not be negative")


class _MixtureMetrics(NamedTuple):
    """Metrics for a set of rates. `sources` holds the `available`, `target` and `expected` tokens per `origin`.

    `domains` holds the expected tokens per domain. Across sources, `loss` is the weighted squared distance
    from the targets, `shift` is the same distance from the previous expected tokens, and `worst` is the
    largest error relative to available tokens. `moved` is the token-weighted squared norm of the last update.
    """

    sources: DataFrame
    domains: list[float]
    loss: float
    shift: float
    worst: float
    moved: float


def compute_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Add `rate` and `copies` to the documents' posteriors (see `DomainClassifier.posteriors`).

    `copies` is the rate stochastically rounded using a hash of the document, so its expected value is
    the rate. Fitting stops when every target is met within `tolerance`, relative to its available tokens,
    or when the targets are infeasible and the relative loss improvement per step falls below `tolerance`.
    Weights of domains and sources with no tokens are redistributed among the rest.

    Null text has no tokens but still gets a rate. Duplicate rows are weighted by their count. Columns
    other than `doc_id`, `text` and `source` are ignored, and empty input produces empty output.
    """
    posteriors = store(classifier.posteriors(docs))
    weights = [mixture.domains.get(domain, 0.0) for domain in classifier.domains]
    rates = _fit_rates(
        posteriors.withColumn("origin", _source_join_key(mixture)),
        weights,
        mixture,
        tolerance,
        max_steps,
    )
    uniform_draw = F.pmod(F.xxhash64(*DOC_KEY, F.lit(seed)), F.lit(2**40)) / 2**40
    return rates.select(
        *posteriors.columns,
        "rate",
        F.floor(F.col("rate") + uniform_draw).alias("copies"),
    )


def apply_sampling_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each row of `docs` `copies` times, keeping all columns. `rates` comes from `compute_sampling_rates`."""
    copy_counts = rates.filter("copies > 0").select(
        *DOC_KEY, F.struct("source").alias("origin"), "copies"
    )
    sampled = (
        select_keyed_rows(docs)
        .withColumn("origin", F.struct("row.source"))
        .join(copy_counts, [*DOC_KEY, "origin"])
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _source_join_key(mixture: Mixture) -> Column:
    """Return the source whose target a document counts towards, wrapped in a struct for null-safe joins."""
    source = F.col("source")
    if mixture.sources:
        source = F.when(_lookup_source_weight(source, mixture).isNotNull(), source)
    return F.struct(source.alias("source"))


def _lookup_source_weight(source: Column, mixture: Mixture) -> Column:
    source_weights = {
        name: float(weight)
        for name, weight in mixture.sources.items()
        if name is not None
    }
    return F.try_element_at(
        typed_literal(source_weights, "map<string, double>"), source
    )


def _compute_source_targets(
    posteriors: DataFrame, mixture: Mixture, token_budget: float
) -> DataFrame:
    """Compute `available` and `target` tokens per `origin`, using the same allocation rule as `_allocate_budget`."""
    sources = store(
        posteriors.groupBy("origin").agg(
            _total(_row_weighted_tokens()).alias("available")
        )
    )
    available = F.col("available")
    if mixture.sources:
        weight = F.coalesce(
            _lookup_source_weight(F.col("origin.source"), mixture),
            F.lit(mixture.sources.get(None, 0.0)),
        )
    else:
        weight = available**mixture.source_exponent
    effective_weight = F.when(available > 0, weight).otherwise(0.0)
    total_weight, total_tokens = sources.agg(
        _total(effective_weight), _total(available)
    ).first()
    return sources.withColumn(
        "target",
        token_budget
        * (
            effective_weight / total_weight
            if total_weight
            else available / (total_tokens or 1)
        ),
    )


def _fit_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    mixture: Mixture,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Add a `rate` column fitted by projected gradient descent. `weights` holds the domain weights."""
    n_domains = len(weights)
    available = posteriors.agg(
        _sum_tokens_by_domain(_row_weighted_tokens(), n_domains)
    ).first()[0]
    token_budget = mixture.budget * sum(available)
    targets = _allocate_budget(token_budget, weights, available)

    def squared_distance(left: Sequence[float], right: Sequence[float]) -> float:
        return sum(
            (a - b) ** 2 / tokens
            for a, b, tokens in zip(left, right, available)
            if tokens
        )

    initial_rate = F.lit(float(min(mixture.budget, mixture.max_rate)))
    empty_updates = F.array().cast("array<double>")
    rates = checkpoint = posteriors.withColumns(
        {"rate": initial_rate, "move": F.lit(0.0)}
    )
    sources = _compute_source_targets(posteriors, mixture, token_budget).withColumns(
        {"expected": F.lit(0.0), "pulls": empty_updates}
    )
    metrics, accepted_updates = _evaluate_rates(rates, sources, n_domains), []
    step_size, losses = _SAFE_STEP_SIZE, [math.inf] * _EARLY_STOPPING_PATIENCE + [
        metrics.loss + squared_distance(metrics.domains, targets)
    ]
    for _ in range(max_steps):
        excess_ratios = [
            (total - target) / (tokens or 1)
            for total, target, tokens in zip(metrics.domains, targets, available)
        ]
        has_stalled = losses[-1] > losses[-1 - _EARLY_STOPPING_PATIENCE] * (
            1 - _EARLY_STOPPING_PATIENCE * tolerance
        )
        if max(metrics.worst, *map(abs, excess_ratios)) <= tolerance or has_stalled:
            return rates
        if len(accepted_updates) == _CHECKPOINT_INTERVAL:
            rates = checkpoint = store(rates)
            metrics, accepted_updates = (
                metrics._replace(
                    sources=metrics.sources.withColumn("pulls", empty_updates)
                ),
                [],
            )
        domain_updates = [
            *accepted_updates,
            [step_size * ratio for ratio in excess_ratios],
        ]
        sources = metrics.sources.withColumn(
            "pulls", F.array_append("pulls", step_size * _excess_token_ratio("target"))
        )
        trial_rates = _apply_gradient_steps(
            checkpoint, sources, domain_updates, mixture.max_rate
        )
        trial_metrics = _evaluate_rates(trial_rates, sources, n_domains)
        token_shift = trial_metrics.shift + squared_distance(
            trial_metrics.domains, metrics.domains
        )
        if (
            loss := trial_metrics.loss
            + squared_distance(trial_metrics.domains, targets)
        ) < losses[-1] and token_shift:
            rates, metrics, accepted_updates, step_size = (
                trial_rates,
                trial_metrics,
                domain_updates,
                trial_metrics.moved / token_shift,
            )
            losses.append(loss)
        elif step_size > _SAFE_STEP_SIZE:
            step_size = max(step_size / 4, _SAFE_STEP_SIZE)
        else:
            return rates
    logger.warning("the mixing rates were still improving after %d steps", max_steps)
    return rates


def _allocate_budget(
    token_budget: float, weights: Sequence[float], available: Sequence[float]
) -> list[float]:
    """Split `token_budget` by weight. If every group with tokens has zero weight, keep the existing proportions."""
    effective_weights = [
        weight if tokens else 0.0 for weight, tokens in zip(weights, available)
    ]
    shares = effective_weights if any(effective_weights) else available
    return [token_budget * share / (sum(shares) or 1) for share in shares]


def _apply_gradient_steps(
    checkpoint: DataFrame,
    sources: DataFrame,
    domain_updates: Sequence[Sequence[float]],
    max_rate: float,
) -> DataFrame:
    """Apply each gradient update, clip the rates to [0, `max_rate`], and record the last change in `move`.

    `domain_updates` holds the per-domain updates for each step since the checkpoint, and the `pulls`
    column holds the per-source updates, so all steps are applied with a single join.
    """
    rates = lookup(checkpoint, sources.select("origin", "pulls"), "origin")
    for step, updates in enumerate(domain_updates):
        gradient = F.col("pulls")[step] + sum(
            update * F.col("posteriors")[i] for i, update in enumerate(updates)
        )
        rate = F.least(
            F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(float(max_rate))
        )
        rates = rates.withColumns({"rate": rate, "move": rate - F.col("rate")})
    return rates.drop("pulls")


def _evaluate_rates(
    rates: DataFrame, sources: DataFrame, n_domains: int
) -> _MixtureMetrics:
    """Materialise the expected tokens per source and aggregate their error against the targets."""
    by_source = rates.groupBy("origin").agg(
        _total(_row_weighted_tokens() * F.col("rate")).alias("expected"),
        _sum_tokens_by_domain(_row_weighted_tokens() * F.col("rate"), n_domains).alias(
            "by_domain"
        ),
        _total(_row_weighted_tokens() * F.col("move") ** 2).alias("moved"),
    )
    source_stats = store(
        by_source.join(sources.withColumnRenamed("expected", "before"), "origin")
    )
    metrics = source_stats.agg(
        F.array(*(_total(F.col("by_domain")[i]) for i in range(n_domains))),
        _total(F.col("available") * _excess_token_ratio("target") ** 2),
        _total(F.col("available") * _excess_token_ratio("before") ** 2),
        F.coalesce(F.max(F.abs(_excess_token_ratio("target"))), F.lit(0.0)),
        _total(F.col("moved")),
    )
    return _MixtureMetrics(source_stats.select(*sources.columns), *metrics.first())


def _excess_token_ratio(baseline_col: str) -> Column:
    """Return a source's expected tokens minus `baseline_col`, as a fraction of its available tokens."""
    return (F.col("expected") - F.col(baseline_col)) / F.greatest(
        "available", F.lit(1.0)
    )


def _sum_tokens_by_domain(tokens: Column, n_domains: int) -> Column:
    return F.array(*(_total(tokens * F.col("posteriors")[i]) for i in range(n_domains)))


def _total(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0.0))


def _row_weighted_tokens() -> Column:
    return F.col("tokens") * F.col("rows")
