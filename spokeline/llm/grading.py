"""A quality classifier for graded ratings, using ordinal regression on hashed text features.

All grades share one weight vector, which maps a text to a score. Ordered thresholds on that score
give the probability of reaching each grade. These probabilities determine the expected grade and
the tail probability used to filter documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.arrays import distinct, sizes_to_segment_ids
from spokeline.llm.statistics import repeated_word_mask
from spokeline.llm.tasks import BroadcastModel, computed_columns
from spokeline.llm.text import Spans, TextBatch, terms
from spokeline.llm.training import (
    MAX_TRAINING_ROWS,
    SparseRows,
    fit_cumulative_link,
    sample_labelled_docs,
    sigmoid,
)
from spokeline.runtime import materialize

_FEATURE_BITS = 22
_NUM_FEATURES = 1 << _FEATURE_BITS
# The first indices are reserved for word shapes (two bytes and a flag). Terms hash into the rest.
_NUM_SHAPE_FEATURES = 1 << 17
_STEM_BYTES = 5
_PHRASE_WORDS = 4
# A few shape features compete with hundreds of term features, so scale them up to be penalised less.
_SHAPE_WEIGHT = 4

# Word shapes map letters, digits and non-ASCII bytes to a character class and keep all other bytes.
_BYTE_TO_SHAPE = np.arange(256)
_BYTE_TO_SHAPE[ord("a") : ord("z") + 1] = _BYTE_TO_SHAPE[0x80:] = ord("a")
_BYTE_TO_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_TO_SHAPE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class GradeModel:
    """Hashed feature weights, ascending `grades`, and the thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of at least each grade, with one row per text."""
        scores = extract_text_features(texts).times(self.weights)
        return sigmoid(scores[:, None] - np.array([-np.inf, *self.thresholds]))


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Map binary `quality` and `toxic` flags to grades: 0 toxic, 1 low quality, 2 high quality."""
    grade = F.when(F.col("toxic") == 1, 0).when(
        F.col("toxic") == 0, F.col("quality") + 1
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    min_z_score: float = 4.0,
    min_term_weight: float = 1.0,
    penalty: float = 0.3,
) -> GradeModel:
    """Fit an ordinal regression model to the integer `grade` labels in `ratings`.

    Training uses at most `max_rows` untruncated texts, selected by `sample_labelled_docs`. A term
    is used as a feature only if its correlation with reaching some grade is at least `min_z_score`
    standard errors; otherwise noise from thousands of rare words would outweigh the few informative
    ones. Feature selection runs on the executors, so only selected terms are collected to the driver.

    Terms with an absolute weight below `min_term_weight`, in log-odds, are then pruned and the
    model is refitted. Long texts contain nearly every common word, so many small weights would
    otherwise accumulate and make the grade depend on text length.
    """
    sample = materialize(sample_labelled_docs(docs, ratings, "grade", max_rows))
    labels = (
        sample.select("digest", "label").toArrow().sort_by("digest")["label"].to_numpy()
    )
    grades, levels = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return GradeModel(np.zeros(_NUM_FEATURES, np.float32), np.zeros(0), grades)
    feature_mask = np.arange(_NUM_FEATURES) < _NUM_SHAPE_FEATURES
    feature_mask[_select_features(sample, labels, min_z_score)] = True
    features_df = sample.select(
        "digest", _sparse_features_column(np.packbits(feature_mask)).alias("cells")
    )
    vectors = features_df.toArrow().sort_by("digest")["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
    features = SparseRows(
        len(vectors),
        sizes_to_segment_ids(vectors.value_lengths().to_numpy()),
        columns,
        values,
    )
    while True:
        weights, thresholds = fit_cumulative_link(
            features, levels, _NUM_FEATURES, penalty
        )
        keep_mask = (features.columns < _NUM_SHAPE_FEATURES) | (
            abs(weights[features.columns]) >= min_term_weight
        )
        if keep_mask.all():
            return GradeModel(weights.astype(np.float32), thresholds, grades)
        features = features.only(keep_mask)


def with_grades(
    docs: DataFrame, model: GradeModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of at least `min_grade`) and a `kept` flag.

    A document is kept if its tail probability is at least `min_probability`. Texts are scored in
    full, and predictions for null or empty texts depend only on the thresholds. If the model was
    fitted without ratings, both numeric columns are null and every document is kept. No shuffle is
    needed. Empty input gives empty output, and existing columns with the output names are
    overwritten.
    """
    if not len(model.grades):
        null_double = F.lit(None).cast("double")
        return docs.withColumns(
            {
                "expected_grade": null_double,
                "tail_probability": null_double,
                "kept": F.lit(True),
            }
        )
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    grades = model.grades

    def predict(texts: pa.Array) -> dict:
        tail_probs = broadcast_model.value.chances(texts)
        return {
            "expected_grade": tail_probs @ np.diff(grades, prepend=0),
            "tail_probability": tail_probs[:, grades >= min_grade].max(
                axis=1, initial=0
            ),
        }

    predictions = computed_columns(
        "text", "expected_grade double, tail_probability double", predict
    )
    return docs.withColumns(
        {**predictions, "kept": predictions["tail_probability"] >= min_probability}
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract binary term and stem features, and square-rooted word shape frequencies.

    Term features are binary so that one abusive word has the same weight in long and short texts.
    Shape features use relative frequency, because low quality depends on the proportion of junk.
    """
    term_spans = terms(texts)
    words = TextBatch(texts).words()
    long_terms = np.flatnonzero(term_spans.stops - term_spans.starts > _STEM_BYTES)
    stems = term_spans.texts.hashes(
        term_spans.starts[long_terms],
        term_spans.starts[long_terms] + _STEM_BYTES,
        seed=1,
    )
    feature_ids = _NUM_SHAPE_FEATURES + np.concatenate([term_spans.hashes(), stems]) % (
        _NUM_FEATURES - _NUM_SHAPE_FEATURES
    )
    term_coords, _ = _distinct_coordinates(
        np.concatenate([term_spans.owners, term_spans.owners[long_terms]]),
        feature_ids.view(np.int64),
    )
    shape_coords, counts = _distinct_coordinates(
        words.owners, _word_shape_features(words)
    )
    shape_freqs = counts / words.counts[shape_coords >> _FEATURE_BITS]
    coords = np.concatenate([term_coords, shape_coords])
    values = np.concatenate(
        [np.ones(len(term_coords)), _SHAPE_WEIGHT * np.sqrt(shape_freqs)]
    )
    return SparseRows(
        len(texts), coords >> _FEATURE_BITS, coords & (_NUM_FEATURES - 1), values
    )


def _distinct_coordinates(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return distinct(rows << _FEATURE_BITS | columns)


def _word_shape_features(words: Spans) -> np.ndarray:
    """Encode each word's first and last byte shapes and repeated-phrase flag as a feature index."""
    first, last = (
        _BYTE_TO_SHAPE[words.texts.data[positions]]
        for positions in (words.starts, words.stops - 1)
    )
    return (
        first << 9
        | last << 1
        | repeated_word_mask(words, words.hashes(), _PHRASE_WORDS)
    )


def _sparse_features_column(feature_bitmap: np.ndarray | None = None) -> Column:
    """Return the features of `text` as `(column, value)` structs, optionally filtered by a bitmap."""

    def featurize(texts: pa.Array) -> dict:
        features = extract_text_features(texts)
        if feature_bitmap is not None:
            features = features.only(
                np.unpackbits(feature_bitmap)[features.columns] == 1
            )
        features = features.only(np.argsort(features.rows, kind="stable"))
        pairs = pa.StructArray.from_arrays(
            [features.columns, features.values], ["column", "value"]
        )
        offsets = features.rows.searchsorted(np.arange(features.count + 1))
        return {"cells": pa.ListArray.from_arrays(offsets, pairs)}

    schema = "cells array<struct<column:int,value:double>>"
    return computed_columns("text", schema, featurize)["cells"]


def _select_features(
    sample: DataFrame, labels: np.ndarray, min_z_score: float
) -> np.ndarray:
    """Return the features that pass a score test against the null model at any grade threshold."""
    value, squared_scores = F.col("value"), []
    for grade in np.unique(labels)[1:].tolist():
        mean, std = (float(stat_fn(labels >= grade)) for stat_fn in (np.mean, np.std))
        std_residual = ((F.col("label") >= grade).cast("int") - mean) / std
        squared_scores.append(F.sum(value * std_residual) ** 2)
    is_significant = F.array_max(F.array(*squared_scores)) > min_z_score**2 * F.sum(
        value * value
    )
    by_feature = sample.select("label", F.inline(_sparse_features_column())).groupBy(
        "column"
    )
    return (
        by_feature.agg(is_significant.alias("tells"))
        .filter("tells")
        .toArrow()["column"]
        .to_numpy()
    )
