"""Rule-based URL filtering that falls back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.execution import store
from tillbook.operators.lookup import lookup

# Pseudo-count for smoothing each suffix's block rate toward the global rate.
_SUFFIX_PRIOR = 20
_ROWS_PER_TRAINING_TASK = 25_000


@dataclass(frozen=True)
class Rule:
    """An allow or block `verdict` for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier and its host suffix statistics. `trees` is None unless training saw both classes."""

    suffixes: DataFrame
    blocked_share: float
    trees: GBTClassificationModel | None

    def score(self, parsed: DataFrame) -> DataFrame:
        """Add a `block_score` between 0 and 1 to the output of `parse_urls`."""
        if self.trees is None:
            return parsed.withColumn("block_score", F.lit(self.blocked_share))
        predictions = self.trees.transform(
            _with_features(parsed, self.suffixes, self.blocked_share)
        )
        return predictions.select(
            *parsed.columns, vector_to_array("probability")[1].alias("block_score")
        )


def train_url_model(
    labelled: DataFrame,
    max_labelled: int = 100_000,
    num_trees: int = 10,
    max_depth: int = 4,
) -> UrlModel:
    """Train a classifier on `url` and the boolean label `blocked`, ignoring rows where either is null.

    Suffix statistics use all rows. The trees are fitted on a hash-based sample of at most
    `max_labelled` rows. With empty input, the model allows every URL.
    """
    parsed = parse_urls(
        labelled.select("url", F.col("blocked").cast("double").alias("label")).dropna()
    )
    suffix_stats = store(
        parsed.groupBy("suffix").agg(
            F.count("*").alias("seen"), F.sum("label").alias("seen_blocked")
        )
    )
    url_count, blocked_count = suffix_stats.agg(
        F.sum("seen"), F.sum("seen_blocked")
    ).first()
    block_rate = blocked_count / url_count if url_count else 0.0
    if block_rate in (0.0, 1.0):
        return UrlModel(suffix_stats, block_rate, None)

    sample = parsed.orderBy(F.xxhash64("url"), "label").limit(max_labelled)
    train_df = _with_features(store(sample), suffix_stats, block_rate).select(
        "label", "features"
    )
    num_partitions = 1 + min(url_count, max_labelled) // _ROWS_PER_TRAINING_TASK
    estimator = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    return UrlModel(
        suffix_stats,
        block_rate,
        estimator.fit(store(train_df.repartition(num_partitions))),
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the model's `block_score` for each row of `pages`.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, `rule`
    is null and the URL is blocked when its score exceeds `threshold`. Null URLs are treated as empty.
    Ids pass through unchanged, other columns are ignored, and empty input produces empty output.
    """
    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    null_rule = F.lit(None).cast("string")
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return model.score(parse_urls(pages.select("page_id", "url"))).select(
        "page_id",
        "host",
        "path",
        F.coalesce(
            *(F.when(rule.fits(), str(rule)) for rule in longest_first), null_rule
        ).alias("rule"),
        F.coalesce(
            *(F.when(rule.fits(), rule.verdict) for rule in longest_first),
            model_verdict,
        ).alias("verdict"),
        "block_score",
    )


def parse_urls(df: DataFrame) -> DataFrame:
    """Parse `url` and add `host` (ASCII-lowercased), `path` and `suffix` (the host's last label).

    The host starts after the first `://`. If the URL has none, all three are empty.
    """
    url, pattern = F.coalesce("url", F.lit("")), r"://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(url, pattern, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = df.withColumns(
        {"url": url, "host": host, "path": F.regexp_extract(url, pattern, 2)}
    )
    return parsed.withColumn("suffix", F.substring_index("host", ".", -1))


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions for the output of `parse_urls`, excluding suffix statistics."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "query_length": F.length(query),
        "suffix_length": F.length("suffix"),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*+)$", 1)),
    }


def _with_features(
    parsed: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    url_count = F.coalesce("seen", F.lit(0))
    blocked_count = F.coalesce("seen_blocked", F.lit(0))
    suffix_features = [
        F.log1p(url_count),
        (blocked_count + _SUFFIX_PRIOR * block_rate) / (url_count + _SUFFIX_PRIOR),
    ]
    features = F.array(
        *(
            feature.cast("double")
            for feature in [*lexical_features().values(), *suffix_features]
        )
    )
    return lookup(parsed, suffix_stats, "suffix", "left").withColumn(
        "features", array_to_vector(features)
    )


def _digit_ratio(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.when(text == "", 0.0).otherwise(
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term)
    )
