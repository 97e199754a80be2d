"""Tests for token counts against the SentencePiece library."""

import random

import pytest
import sentencepiece

from spokeline.llm import queries
from spokeline.llm.token_counts import count_merges, with_token_counts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PIECES,
    assert_extra_columns_preserved,
    make_documents,
    get_test_data_dir,
    read_test_table,
    sort_rows,
    to_sorted_tuples,
)

REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=PIECES)


@pytest.mark.parametrize(
    ("unit", "ranks", "merges"),
    [
        ("", {}, 0),
        ("abcd", {"bc": 1, "ab": 2, "cd": 3}, 1),
        ("abcd", {"bc": 3, "ab": 2, "cd": 1, "abcd": 4}, 3),
        ("aaab", {"aa": 1, "ab": 2}, 2),
    ],
)
def test_merges_lowest_rank_first_and_breaks_ties_leftmost(unit, ranks, merges):
    assert count_merges(unit, ranks) == merges


def test_counts_match_sentencepiece_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(i).replace("▁", " ")
        for i in range(259, len(REFERENCE_TOKENIZER))
    ]
    fragments = pieces + [" ", "  ", "\n", "\r", "▁", "🚲"] * 2000
    rows = EDGE_CASE_ROWS + [
        (100 + i, "".join(rng.choices(fragments, k=60))) for i in range(400)
    ]
    actual = with_token_counts(make_documents(spark, rows), PIECES).toArrow()
    expected = [
        (doc_id, len(REFERENCE_TOKENIZER.encode(text or ""))) for doc_id, text in rows
    ]
    assert to_sorted_tuples(actual, "doc_id", "n_tokens") == sort_rows(expected)
    assert_extra_columns_preserved(actual, "n_tokens")


def test_empty_input_returns_no_rows(spark):
    assert with_token_counts(make_documents(spark, []), PIECES).collect() == []


def test_query_reports_byte_and_token_counts_for_every_document(spark):
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(REFERENCE_TOKENIZER.encode(text)),
            n_tokens > 4096,
        )
        for doc_id, text in to_sorted_tuples(
            read_test_table("documents"), "doc_id", "text"
        )
    ]
    actual = queries.token_counts(spark, get_test_data_dir()).toArrow()
    assert to_sorted_tuples(actual, *actual.column_names) == sort_rows(expected)
