"""URL filtering with allow and block rules, falling back to logistic regression if none match.

Parsing, rule matching, hashing and scoring are all column expressions, so executors run no Python.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.arrays import sizes_to_segment_ids
from spokeline.llm.expressions import sum_feature_weights
from spokeline.llm.training import SparseRows, fit_cumulative_link

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
MAX_TRAINING_URLS = 5_000

_NUM_FEATURES = 1 << 16
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model over hashed character n-grams."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weight_sum = sum_feature_weights(_hashed_ngrams(host, path), self.weights)
        return 1 / (
            1 + F.exp(-(weight_sum * _length_norm_factor(host, path) + self.intercept))
        )


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing A-Z; else empty."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if there is no `://`."""
    return _extract_url_part(url, 2)


def fit_url_model(
    labelled_urls: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_URLS,
    penalty: float = 0.05,
) -> UrlModel:
    """Train a classifier on a small DataFrame of `url`s with a boolean `blocked` label.

    Up to `max_rows` distinct URLs of any length are sampled by hash. Rows with a null are dropped,
    and a URL with conflicting labels is treated as blocked. If only one class is present, the model
    always predicts it. With empty input, the model blocks nothing.
    """
    host, path = F.col("host"), F.col("path")
    url_ngrams = (
        labelled_urls.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .groupBy(
            extract_host(F.col("url")).alias("host"),
            extract_path(F.col("url")).alias("path"),
        )
        .agg(F.max("blocked").alias("blocked"))
        .orderBy(F.xxhash64(host, path), host, path)
        .limit(max_rows)
        .select(
            F.xxhash64(host, path).alias("url"),
            "blocked",
            _length_norm_factor(host, path).alias("scale"),
            F.explode_outer(_hashed_ngrams(host, path)).alias("gram"),
        )
    )
    # Aggregate by feature so each row collected to the driver is bounded regardless of URL length.
    feature_entry = F.when(
        F.isnotnull("gram"),
        F.struct("gram", (F.col("scale") * F.col("count")).alias("value")),
    )
    grouped_by_url = (
        url_ngrams.groupBy(*url_ngrams.columns).count().groupBy("url", "blocked")
    )
    url_features = grouped_by_url.agg(
        F.sort_array(F.collect_list(feature_entry)).alias("cells")
    )
    rows = sorted(
        url_features.select("url", "blocked", "cells.gram", "cells.value").collect()
    )
    classes = {row.blocked for row in rows}
    if len(classes) < 2:
        return UrlModel([0.0] * _NUM_FEATURES, 20.0 if True in classes else -20.0)
    _, labels, ngrams, values = zip(*rows, strict=True)
    row_indices = sizes_to_segment_ids(
        np.array([len(row_ngrams) for row_ngrams in ngrams])
    )
    col_indices = np.array(
        [ngram for row_ngrams in ngrams for ngram in row_ngrams], np.int64
    )
    features = SparseRows(len(rows), row_indices, col_indices, np.concatenate(values))
    weights, (threshold,) = fit_cumulative_link(
        features, np.int64(labels), _NUM_FEATURES, penalty
    )
    return UrlModel(weights.tolist(), -float(threshold))


def with_url_verdicts(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` columns for each `url`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, `rule`
    is null and the URL is blocked when its probability exceeds `threshold`. A null URL, or one
    without `://`, has an empty host and path and is scored by the model's intercept alone. Each row
    is evaluated independently, including duplicates. Rules are inlined in the query plan, so use
    hundreds rather than millions. Empty input produces empty output, and existing columns with the
    same names as the output columns are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    parsed = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted_rules
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    scored = parsed.withColumn("block_probability", model.block_probability(host, path))
    return scored.withColumns(
        {"rule": best_match[0], "verdict": F.coalesce(best_match[1], model_verdict)}
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, group)


def _hashed_ngrams(host: Column, path: Column) -> Column:
    """Return the feature index of each n-gram, hashing host and path in separate namespaces."""

    def hash_ngrams(name: str, text: Column, size: int) -> Column:
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."))
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(name), ngram), F.lit(_NUM_FEATURES)),
        )

    url_parts = {"host": host, "path": path}.items()
    return F.concat(
        *[
            hash_ngrams(name, text, size)
            for name, text in url_parts
            for size in NGRAM_SIZES
        ]
    )


def _length_norm_factor(host: Column, path: Column) -> Column:
    """Return a scale factor that gives feature vectors a similar norm regardless of URL length."""
    return 1 / F.sqrt(len(NGRAM_SIZES) * (F.length(host) + F.length(path) + 1.0))
