"""Tests for document statistics against plain Python, and for boosted tree invariants and accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spokeline.llm import queries
from spokeline.llm.boosting import fit_forest
from spokeline.llm.quality_rules import fit_quality_rules, with_quality_verdicts
from spokeline.llm.statistics import text_counts
from spokeline.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    get_test_data_dir,
    read_test_table,
    sort_rows,
    random_sentence,
    to_sorted_tuples,
    reference_split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_base_metrics(doc_id, text):
    counts = plain_counts(text)
    return doc_id, *counts, counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]


def test_text_counts_match_reference_implementation():
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "é# ", "\n", "\r\n", " ", "<🚲>"]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)] * 2
    )
    counts = text_counts(pa.array(texts))
    assert list(zip(*map(counts.get, COUNT_COLUMNS))) == list(map(plain_counts, texts))


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(2)
    features = rng.uniform(-1, 1, (3000, 3))
    signal = (
        np.sin(5 * features[:, 0])
        + features[:, 0]
        - np.sin(4 * features[:, 1])
        + 3 * features[:, 2] ** 2
    )
    labels = signal + rng.normal(0, 0.3, len(features)) > 1

    def score_deltas(forest, feature_index):
        grid = np.repeat(rng.uniform(-1, 1, (50, 1, 3)), 80, axis=1)
        grid[:, :, feature_index] = np.linspace(-1.2, 1.2, 80)
        return np.diff(forest.log_odds(grid.reshape(-1, 3)).reshape(50, 80))

    constrained, unconstrained = (
        fit_forest(features, labels, constraints, depth=4)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        score_deltas(constrained, 0).min() >= 0 > score_deltas(unconstrained, 0).min()
        and score_deltas(constrained, 0).max() > 0
    )
    assert (
        score_deltas(constrained, 1).max() <= 0 < score_deltas(unconstrained, 1).max()
    )
    assert score_deltas(constrained, 2).min() < 0 < score_deltas(constrained, 2).max()
    assert ((unconstrained.log_odds(features) > 0) == labels).mean() > 0.9


def test_vectorized_scoring_matches_tree_traversal():
    features = np.random.default_rng(3).integers(5, size=(200, 2)).astype(float)
    forest = fit_forest(features, features[:, 0] > features[:, 1], [0, 0], trees=8)

    def traverse_tree(row, node):
        while forest.left[node] != node:
            goes_left = row[forest.feature[node]] <= forest.threshold[node]
            node = forest.left[node] if goes_left else forest.right[node]
        return forest.value[node]

    expected = [
        forest.bias + sum(traverse_tree(row, root) for root in forest.roots)
        for row in features
    ]
    assert forest.log_odds(features) == pytest.approx(expected)


def test_without_labels_only_base_rules_apply_at_exact_thresholds(spark):
    phrase = random_sentence(4, 9)
    boundary_texts = [random_sentence(5, n) for n in (19, 20)]
    boundary_texts += [f"{phrase} {random_sentence(6, n)} {phrase}" for n in (41, 42)]
    rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts, start=100)]
    docs = make_documents(spark, rows)
    forest = fit_quality_rules(
        docs, create_small_df(spark, [(4, None)], "doc_id long, quality int")
    )
    result = with_quality_verdicts(docs, forest).toArrow()
    expected = [reference_base_metrics(*row) for row in rows]
    assert [row[-1] for row in expected[-4:]] == [True, False, True, False]
    actual = to_sorted_tuples(result, "doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    assert actual == sort_rows((*row, not row[-1]) for row in expected)
    assert_extra_columns_preserved(result, "kept", "n_words")
    assert with_quality_verdicts(make_documents(spark, []), forest).collect() == []


def test_filters_low_quality_held_out_documents(spark):
    docs, labels = (
        queries.read_corpus_table(spark, get_test_data_dir(), name)
        for name in ("documents", "labels")
    )
    forest = fit_quality_rules(docs, labels.where("doc_id % 3 != 0"))
    predictions = with_quality_verdicts(
        docs.join(labels.where("doc_id % 3 = 0"), "doc_id"), forest
    )
    result = (
        predictions.where("NOT base_failed")
        .select("quality", "kept")
        .toArrow()
        .to_pandas()
    )
    keep_rate = result.groupby("quality").kept.mean()
    assert keep_rate[1] >= 0.98 and keep_rate[0] <= 0.1


def test_quality_rules_query_matches_reference_metrics(spark):
    result = queries.quality_rules(spark, get_test_data_dir()).toArrow()
    expected = [
        reference_base_metrics(*row)
        for row in to_sorted_tuples(read_test_table("documents"), "doc_id", "text")
    ]
    assert to_sorted_tuples(
        result, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == sort_rows(expected)
    assert (True, True) not in to_sorted_tuples(result, "base_failed", "kept")
