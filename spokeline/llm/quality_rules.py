"""Quality filtering with two fixed rules and boosted trees trained on document statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.llm.boosting import Forest, fit_forest
from spokeline.llm.statistics import text_counts
from spokeline.llm.tasks import computed_columns
from spokeline.llm.training import MAX_TRAINING_ROWS, sample_labelled_docs, sigmoid

# Each feature is (numerator, denominator, monotonic constraint). Regardless of the labels, more
# symbols, repetition or capitals can never raise a document's score.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_digits", "word_chars", 0),
    ("n_symbols", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
)

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    quality_score double"""


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = MAX_TRAINING_ROWS
) -> Forest:
    """Fit boosted trees to the binary `quality` label of the documents in `labels`.

    Training uses at most `max_rows` full texts, selected by `sample_labelled_docs`, and only their
    statistics are collected to the driver. With no training rows, every document scores 0.5.
    """

    def extract_features(texts: pa.Array) -> dict:
        return {"features": list(_build_feature_matrix(text_counts(texts)))}

    sample = sample_labelled_docs(docs, labels, "quality", max_rows)
    featurized = sample.withColumns(
        computed_columns("text", "features array<double>", extract_features)
    )
    rows = featurized.drop("text").toArrow().sort_by("digest")
    feature_matrix = np.array(rows["features"].to_pylist()).reshape(-1, len(FEATURES))
    quality = rows["label"].to_numpy()
    return fit_forest(
        feature_matrix, quality > 0, [constraint for *_, constraint in FEATURES]
    )


def with_quality_verdicts(
    docs: DataFrame,
    forest: Forest,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Add five of the `text_counts`, the model's `quality_score`, `base_failed` and `kept`.

    `base_failed` flags documents with fewer than `min_words` words, including null and empty texts,
    or with more than `max_repeat_percent` of their words in repeats. Other documents are kept if
    they score at least `min_score`. Every row, including duplicates, is scored independently on its
    full text without a shuffle. Empty input gives empty output, and existing columns with the same
    names as the outputs are overwritten.
    """

    def score_texts(texts: pa.Array) -> dict:
        counts = text_counts(texts)
        return {
            **counts,
            "quality_score": sigmoid(forest.log_odds(_build_feature_matrix(counts))),
        }

    metrics = computed_columns("text", _RESULT_SCHEMA, score_texts)
    is_repetitive = (
        100 * metrics["n_repeat_words"] > max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < min_words) | is_repetitive
    is_kept = ~base_failed & (metrics["quality_score"] >= min_score)
    return docs.withColumns({**metrics, "base_failed": base_failed, "kept": is_kept})


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )
