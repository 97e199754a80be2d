"""Tests for n-best segmentation against exhaustive enumeration, and for round-trip decoding."""

import math
from itertools import islice

import pytest
import sentencepiece
from pyspark.sql import functions as F

from spokeline.llm import queries
from spokeline.llm.segmentation import (
    Lattice,
    alternative_ids,
    decode_pieces,
    encode_pieces,
    log_probabilities,
)
from spokeline.llm.vocabulary import Vocabulary
from spokeline.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PIECES,
    assert_extra_columns_preserved,
    make_documents,
    get_test_data_dir,
    to_sorted_tuples,
)

VOCABULARY = Vocabulary.load(PIECES)
SCORES = log_probabilities(VOCABULARY)


def enumerate_segmentations(text):
    """Return (score, piece ids) for every possible segmentation of the text."""
    if not text:
        return [(0.0, ())]
    prefixes = [(text[:n], n) for n in range(1, len(text) + 1) if text[:n] in SCORES]
    edges = [
        (SCORES[piece], (VOCABULARY.ids[piece],), size) for piece, size in prefixes
    ]
    if not edges:
        fallback_ids = tuple(VOCABULARY.byte_ids[byte] for byte in text[0].encode())
        edges = [(min(SCORES.values()) * len(fallback_ids), fallback_ids, 1)]
    return [
        (score + tail_score, ids + tail_ids)
        for score, ids, size in edges
        for tail_score, tail_ids in enumerate_segmentations(text[size:])
    ]


def test_log_probabilities_are_normalized_and_follow_rank():
    assert sum(map(math.exp, SCORES.values())) == pytest.approx(1)
    assert SCORES[" the"] > SCORES[" Harbor"]


@pytest.mark.parametrize("unit", [" another", "aaaaaaa", "      ", "é🚲t", "x"])
def test_lattice_yields_each_path_once_in_descending_score_order(unit):
    lattice = Lattice(VOCABULARY)
    expected = sorted(enumerate_segmentations(unit), reverse=True)
    best_score, margin, _ = lattice.viterbi(unit)
    paths = list(lattice.paths(unit))
    assert [best_score - loss for loss, _ in paths] == pytest.approx(
        [score for score, _ in expected]
    )
    assert sorted(tuple(ids) for _, ids in paths) == sorted(ids for _, ids in expected)
    assert margin == (pytest.approx(paths[1][0]) if len(paths) > 1 else math.inf)


def test_path_search_does_not_stall_on_many_ties():
    assert (
        len(list(islice(Lattice(VOCABULARY).paths("ab" * 5000 + "a" * 5001), 4))) == 4
    )


def test_n_best_segmentations_of_full_texts_match_brute_force(spark):
    texts = ["the cat sat", "in in in in in", "a\nbe, 🚲 on", "I", "to  be"]
    encoded = encode_pieces(make_documents(spark, enumerate(texts)), PIECES, n_best=5)
    alt_ids = F.transform(
        "alternatives", lambda alt: alternative_ids(F.col("piece_ids"), alt)
    )
    for row in encoded.withColumn("spelt", alt_ids).collect():
        score_by_path = {
            ids: score for score, ids in enumerate_segmentations(" " + row.text)
        }
        actual_paths = [tuple(ids) for ids in (row.piece_ids, *row.spelt)]
        scores = [row.score, *[alt.score for alt in row.alternatives]]
        assert scores == pytest.approx(sorted(score_by_path.values(), reverse=True)[:5])
        assert scores == pytest.approx([score_by_path[ids] for ids in actual_paths])
        assert len(set(actual_paths)) == len(actual_paths)


def test_edge_case_texts_round_trip_and_match_sentencepiece_decoding(spark):
    encoded = encode_pieces(make_documents(spark, EDGE_CASE_ROWS), PIECES, verify=True)
    decoded = decode_pieces(
        encoded.withColumn("original", F.col("text")), PIECES
    ).toArrow()
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert len(decoded) == len(EDGE_CASE_ROWS)
    for row in decoded.to_pylist():
        assert (
            row["text"]
            == (row["original"] or "")
            == reference_tokenizer.decode(row["piece_ids"])
        )
        assert row["round_trip"]
        if not row["original"]:
            assert (row["piece_ids"], row["score"], row["alternatives"]) == ([], 0, [])
    assert_extra_columns_preserved(decoded, "score")


def test_decode_skips_null_control_and_out_of_range_ids(spark):
    the_id = VOCABULARY.ids[" the"]
    invalid_byte_id = VOCABULARY.byte_ids[0xFF]
    id_lists = [None, [], [1, the_id, None, -4, 10**6, the_id, 2], [invalid_byte_id]]
    df = create_small_df(spark, enumerate(id_lists), "n int, piece_ids array<int>")
    decoded = to_sorted_tuples(decode_pieces(df, PIECES).toArrow(), "n", "text")
    assert decoded == [(0, ""), (1, ""), (2, "the the"), (3, "\ufffd")]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []), PIECES), PIECES
        ).collect()
        == []
    )


def test_piece_segmentations_query_round_trips_every_document(spark):
    encoded = queries.piece_segmentations(spark, get_test_data_dir()).toArrow()
    assert encoded["round_trip"].to_pylist() == [True] * 1000
