"""A naive Bayes classifier that computes each document's posterior over domains using only Spark SQL functions.

The features are marker words, which are far more frequent in one domain than in the others. All other
words are treated as a single out-of-vocabulary token. This stops noise from hundreds of ordinary words
from outweighing the few informative ones, and avoids overconfident posteriors for short or generic documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import DOC_KEY, select_keyed_text, split_on_whitespace
from tillbook.llm.execution import repartition_if_small, store

# A marker's minimum document frequency within its domain, and its minimum lift over the other domains.
_MARKER_DOCUMENTS, _MARKER_LIFT = 5, 4
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain log priors, non-marker log probabilities (`ordinary`) and marker log-likelihood offsets (`markers`)."""

    domains: Sequence[str]
    priors: Sequence[float]
    ordinary: Sequence[float]
    markers: DataFrame

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return each document's key, `doc_id`, `source`, `tokens` (word count) and `posteriors` array.

        Rows with the same id, text and source are deduplicated, and `rows` holds their count. A null or
        empty text gets the priors.
        """
        domain_indices = range(len(self.domains))
        tokenized_df = select_keyed_text(docs, "source").withColumn(
            "words", split_on_whitespace(F.col("text"))
        )
        # Always keep the first word so that documents without markers aren't filtered out.
        is_first = F.coalesce("pos", F.lit(0)) == 0
        word_evidence_df = (
            tokenized_df.select(
                *DOC_KEY, "doc_id", "source", F.size("words").alias("tokens"), "words"
            )
            .select(
                *DOC_KEY,
                "doc_id",
                "source",
                "tokens",
                F.posexplode_outer("words").alias("pos", "word"),
            )
            .join(F.broadcast(self.markers), "word", "left")
            .filter(is_first | F.col("evidence").isNotNull())
        )
        doc_evidence_df = word_evidence_df.groupBy(
            *DOC_KEY, "doc_id", "source", "tokens"
        ).agg(
            F.count_if(is_first).alias("rows"),
            F.array(
                *(
                    F.coalesce(F.sum(F.col("evidence")[i]), F.lit(0.0))
                    for i in domain_indices
                )
            ).alias("evidence"),
        )
        scores = [
            self.priors[i]
            + self.ordinary[i] * F.col("tokens")
            + F.col("evidence")[i] / F.col("rows")
            for i in domain_indices
        ]
        return doc_evidence_df.withColumn(
            "posteriors", _softmax(F.array(*scores))
        ).drop("evidence")


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 5000,
    max_markers: int = 10_000,
) -> DomainClassifier:
    """Train a classifier for `domains` on up to `max_labelled` rows of `labels` (`doc_id`, `domain`), sampled by hash.

    Labels are deduplicated, and those that are null, not in `domains` or without a matching document are ignored.
    With no valid labels, all domains are equally likely. `max_markers` limits the size of the broadcast model.
    """
    domain_indices = range(len(domains))
    encoded_labels_df = labels.select(
        "doc_id",
        (F.array_position(F.lit(list(domains)), F.col("domain")) - 1).alias("domain"),
    )
    valid_labels_df = (
        encoded_labels_df.filter("domain >= 0")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = store(
        valid_labels_df.orderBy(F.xxhash64("doc_id"), "domain").limit(max_labelled)
    )
    train_df = repartition_if_small(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels_df), "doc_id")
    )

    def sum_by_domain(value: Column) -> Column:
        return F.array(
            *(
                F.coalesce(F.sum(F.when(F.col("domain") == i, value)), F.lit(0))
                for i in domain_indices
            )
        )

    words_df = train_df.select(
        "doc_id", "domain", F.explode(split_on_whitespace(F.col("text"))).alias("word")
    )
    word_counts_df = store(words_df.groupBy("word", "doc_id", "domain").count())
    token_totals = word_counts_df.agg(sum_by_domain(F.col("count"))).first()[0]
    vocabulary_df = word_counts_df.groupBy("word").agg(
        sum_by_domain(F.col("count")).alias("uses"),
        sum_by_domain(F.lit(1)).alias("documents"),
    )
    ranked_markers_df = vocabulary_df.filter(_is_marker(token_totals)).orderBy(
        F.desc(F.array_max("documents")), "word"
    )
    markers_df = store(ranked_markers_df.limit(max_markers))

    median_shares = _median_non_marker_shares(word_counts_df, markers_df)
    non_marker_log_probs = [math.log(median_shares.get(i, 1.0)) for i in domain_indices]
    # Smooth by the overall token count, so a word unseen in a domain is very rare there even if the domain has little text.
    word_probs = [
        F.col("uses")[i] / max(token_totals[i], 1) + 1 / (sum(token_totals) + 1)
        for i in domain_indices
    ]
    evidence = F.array(
        *(F.log(word_probs[i]) - non_marker_log_probs[i] for i in domain_indices)
    ).alias("evidence")
    log_priors = [
        math.log(count + _SMOOTHING)
        for count in sampled_labels_df.agg(sum_by_domain(F.lit(1))).first()[0]
    ]
    return DomainClassifier(
        tuple(domains),
        log_priors,
        non_marker_log_probs,
        markers_df.select("word", evidence),
    )


def _median_non_marker_shares(
    word_counts_df: DataFrame, markers_df: DataFrame
) -> dict[int, float]:
    """Return the median per-document share of non-marker words for each domain.

    Every word of a heavily duplicated text is a marker, which would skew a mean and make other texts look out-of-domain.
    """
    joined_df = word_counts_df.join(F.broadcast(markers_df), "word", "left")
    non_marker_count = F.sum(F.when(F.isnull("uses"), F.col("count")).otherwise(0))
    shares_df = joined_df.groupBy("doc_id", "domain").agg(
        ((non_marker_count + 1) / (F.sum("count") + 1)).alias("share")
    )
    return dict(shares_df.groupBy("domain").agg(F.median("share")).collect())


def _is_marker(token_totals: Sequence[int]) -> Column:
    total_occurrences = sum(F.col("uses")[i] for i in range(len(token_totals)))

    def is_domain_marker(i: int) -> Column:
        in_domain_rate = F.col("uses")[i] / max(token_totals[i], 1)
        out_of_domain_rate = (total_occurrences - F.col("uses")[i] + 1) / (
            sum(token_totals) - token_totals[i] + 1
        )
        return (F.col("documents")[i] >= _MARKER_DOCUMENTS) & (
            in_domain_rate >= _MARKER_LIFT * out_of_domain_rate
        )

    return F.array_max(F.array(*map(is_domain_marker, range(len(token_totals)))))


def _softmax(scores: Column) -> Column:
    exp_scores = F.transform(scores, lambda score: F.exp(score - F.array_max(scores)))
    total = F.aggregate(exp_scores, F.lit(0.0), lambda acc, value: acc + value)
    return F.transform(exp_scores, lambda value: value / total)
