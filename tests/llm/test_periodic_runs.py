import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokeline.llm.arrays import mix64
from spokeline.llm.periodic_runs import longest_run, with_periodic_runs
from spokeline.llm.squares import TandemRepeatDetector
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    read_test_table,
    random_sentence,
    reference_split_words,
)
from tests.support import get_query_plan

# Repeat sequences recursively so that runs nest, overlap and resume after a break.
nested_repeats_strategy = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=3),
    lambda inner: st.lists(
        st.tuples(inner, st.integers(1, 7)), min_size=1, max_size=3
    ).map(
        lambda parts: [symbol for part, repeats in parts for symbol in part * repeats][
            :600
        ]
    ),
    max_leaves=6,
)


def detect_runs_in_chunks(symbols, chunk_size=None):
    detector = TandemRepeatDetector()
    stream = mix64(np.array(symbols, np.int64))
    for start in range(0, len(stream), chunk_size or len(stream)):
        detector.append(stream[start : start + (chunk_size or len(stream))])
    return [
        (start, stop - start, period)
        for start, stop, period in detector.runs().tolist()
    ]


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(max_examples=150, deadline=None)
@given(nested_repeats_strategy, st.sampled_from([None, 5, 16, 61]))
def test_detects_all_runs_regardless_of_chunk_size(symbols, chunk_size):
    assert detect_runs_in_chunks(
        symbols, chunk_size
    ) == brute_force.reference_periodic_runs(symbols, 0, 2)


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(3000),
        [i.bit_count() % 2 for i in range(8192)],
        ([0] * 300 + [1]) * 9,
        [symbol for repeats in range(70) for symbol in [0, 1] * repeats + [0]],
    ],
    ids=["fibonacci", "thue_morse", "broken_stutter", "growing_stutter"],
)
def test_adversarial_sequences_match_brute_force(symbols):
    assert (
        detect_runs_in_chunks(symbols)
        == detect_runs_in_chunks(symbols, 257)
        == brute_force.reference_periodic_runs(symbols, 0, 2)
    )


def test_tandem_repeat_is_reported_as_soon_as_it_completes():
    symbols = (
        fibonacci_word(60) + [2] * 20 + random.Random(1).choices(range(3), k=30) * 2
    )
    detector = TandemRepeatDetector()
    runs = brute_force.reference_periodic_runs(symbols, 0, 2)
    for length, symbol in enumerate(symbols, start=1):
        expected = [
            [start, length, period]
            for start, _, period in runs
            if start + 2 * period == length
        ]
        assert detector.append(mix64(np.array([symbol]))).tolist() == expected


def test_long_single_symbol_runs_do_not_take_quadratic_time():
    single_symbol_runs = [(start, 99_999, 1) for start in range(0, 1_000_000, 100_000)]
    actual = detect_runs_in_chunks(([7] * 99_999 + [8]) * 10)
    assert actual == [
        single_symbol_runs[0],
        (0, 1_000_000, 100_000),
        *single_symbol_runs[1:],
    ]


def test_collapses_runs_and_preserves_surrounding_whitespace(spark):
    text = "Intro:\n" + "no no no no no no stop\t" * 4 + "\nThe  end. "
    result = with_periodic_runs(make_documents(spark, [(1, text)]))
    row = result.withColumn("longest", longest_run(F.col("runs"))).first()
    assert row.collapsed == "Intro:\nno stop\t\nThe  end. "
    assert [tuple(run) for run in row.runs[:3]] == [(1, 6, 1), (1, 28, 7), (8, 6, 1)]
    assert (tuple(row.longest), row.n_dropped) == ((1, 28, 7), 26)


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (5, 2.5)])
def test_corpus_and_edge_case_texts_match_brute_force(spark, limits):
    repetitive_texts = [
        "a a a",
        "a a a",
        "a a a a a a",
        "é b " * 4 + "c " * 8,
        (random_sentence(3, 900) + " ") * 5,
    ]
    texts = [
        *repetitive_texts,
        *read_test_table("documents", "sf0.001")["text"].to_pylist(),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    docs = make_documents(spark, rows).withColumn("runs", F.lit(0))
    result = with_periodic_runs(docs, *limits).toArrow()
    assert result.num_rows == len(rows)
    assert_extra_columns_preserved(result)
    for row in result.to_pylist():
        words = reference_split_words(row["text"])
        runs = brute_force.reference_periodic_runs(words, *limits)
        expected_words = brute_force.collapsed(words, runs)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (reference_split_words(row["collapsed"]), row["n_dropped"]) == (
            expected_words,
            len(words) - len(expected_words),
        )
        assert runs or row["collapsed"] == row["text"]


def test_longest_run_breaks_ties_by_earliest_start(spark):
    result = with_periodic_runs(
        make_documents(spark, [(1, "x " * 6 + "y " * 6), (2, None)])
    )
    longest_starts = result.select(longest_run(F.col("runs"))["start"])
    assert [row[0] for row in longest_starts.collect()] == [0, None]


def test_handles_empty_input_avoids_shuffle_and_validates_min_exponent(spark):
    assert with_periodic_runs(make_documents(spark, [])).count() == 0
    assert "Exchange" not in get_query_plan(
        with_periodic_runs(make_documents(spark, EDGE_CASE_ROWS))
    )
    with pytest.raises(ValueError, match="twice"):
        with_periodic_runs(make_documents(spark, []), min_exponent=1.5)
