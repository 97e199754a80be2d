import random
from itertools import permutations

import numpy as np
import pytest

from spokeline.llm.kd_tree import KdTree
from spokeline.llm.near_words import find_similar_word_pairs
from spokeline.llm.spelling import group_spelling_variants, extract_words, respell
from spokeline.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    sort_rows,
    to_sorted_tuples,
    with_colliding_columns,
)

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def run_variant_grouping(spark, occurrences, **options):
    words = with_colliding_columns(
        create_small_df(spark, zip(occurrences), "word string")
    )
    return to_sorted_tuples(
        group_spelling_variants(words, **options).toArrow(), *COLUMNS
    )


def search_pairs(tree, queries, max_excess):
    return {
        pair for batch in tree.search(queries, 1, max_excess) for pair in zip(*batch)
    }


@pytest.mark.parametrize("more", [0, 1])
def test_kd_tree_range_search_matches_brute_force(more):
    points, queries = np.random.default_rng(0).poisson(0.7, (2, 600, 7)).astype(np.int8)
    diffs = queries[:, None] - points
    in_range = (diffs.clip(min=0).sum(axis=2) <= 1) & (
        -diffs.clip(max=0).sum(axis=2) <= more
    )
    query_indices, point_indices = np.nonzero(in_range)
    tree = KdTree.build(points)
    coarse_tree = KdTree.build(points[:40], 3).covering_all_space()
    assert search_pairs(tree, queries, more) == set(
        zip(query_indices, tree.leaves_of(points)[point_indices])
    )
    assert search_pairs(coarse_tree, queries, more) >= set(
        zip(query_indices, coarse_tree.leaves_of(points)[point_indices])
    )
    assert len(search_pairs(coarse_tree, queries, more)) < 0.6 * len(queries) * len(
        set(coarse_tree.leaves_of(points))
    )


def test_canonical_forms_require_10x_frequency_and_resolve_to_root(spark):
    # The misspellings are synthetic.
    counts = {"necessary": 2000, "neccessary": 200, "neccesary": 20, "neccesery": 2}
    counts |= {
        "necessarx": 201,
        "bandana": 20,
        "bandane": 20,
        "bandanè": 2,
        "bandanx": 1,
    }
    rows = run_variant_grouping(
        spark, [word for word, n in counts.items() for _ in range(n)]
    )
    assert rows == sort_rows(
        [
            ("necessary", None, "necessary", 2000, 2, None),
            ("necessarx", None, "necessarx", 201, 1, None),
            ("neccessary", "necessary", "necessary", 200, 2, 2000),
            ("neccesary", "neccessary", "necessary", 20, 2, 200),
            ("neccesery", "neccesary", "necessary", 2, 1, 20),
            ("bandana", None, "bandana", 20, 2, None),
            ("bandane", None, "bandane", 20, 2, None),
            ("bandanè", "bandana", "bandana", 2, 2, 20),
        ]
    )


def test_small_cells_and_unrepresentative_sample_match_brute_force(spark, any_size):
    rng = random.Random(5)
    words = ["".join(rng.choices("aabcé🚲", k=rng.randint(1, 6))) for _ in range(1200)]
    words += [
        "x" * 30_000,
        "x" * 29_999,
        "x" * 29_999 + "y",
        "aaab\x00",
        "abcq",
        "abcz",
        None,
        "",
    ]
    occurrences = [word for word in words for _ in range(rng.choice([1, 1, 2, 5]))]
    thresholds = {"min_letters": 1, "min_occurrences": 1, "min_ratio": 2}
    actual = run_variant_grouping(
        spark, occurrences, **thresholds, cell_letters=200, sample_letters=20_000
    )
    assert actual == sort_rows(
        brute_force.reference_spelling_variants(occurrences, **thresholds)
    )


def test_large_anagram_group_is_split_across_partitions(spark):
    anagrams = ["".join(letters) for letters in permutations("abcdefg")]
    longer_words = [word + "z" for word in anagrams[::50]]
    words = create_small_df(
        spark, [(word, 2) for word in anagrams + longer_words], "word string, n long"
    )
    pairs = find_similar_word_pairs(words, cell_letters=3000)
    result = pairs.selectExpr("word", "near", "spark_partition_id() AS task").toArrow()
    expected = [
        pair for word in longer_words for pair in permutations([word, word[:-1]])
    ]
    assert to_sorted_tuples(result, "word", "near") == sort_rows(expected)
    assert len(set(result["task"].to_pylist())) > 2


def test_extract_words_splits_on_non_letters_and_lowercases_only_ascii(spark):
    text = "ÉLÉPHANTS, Éléphants; short twelve2letters under_scored œuvrerons"
    result = extract_words(
        make_documents(spark, [(1, text), (None, "Repeated"), (None, "Repeated")])
    )
    expected = ["ÉlÉphants", "Éléphants", "letters", "uvrerons", "repeated", "repeated"]
    assert sorted(row.word for row in result.collect()) == sorted(expected)


def test_handles_edge_case_texts_and_empty_input_and_validates_min_ratio(spark):
    words = extract_words(make_documents(spark, [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[9]]))
    expected = brute_force.reference_spelling_variants(
        words.toArrow()["word"].to_pylist()
    )
    assert to_sorted_tuples(
        group_spelling_variants(words).toArrow(), *COLUMNS
    ) == sort_rows(expected)
    assert run_variant_grouping(spark, []) == []
    with pytest.raises(ValueError, match="circles"):
        run_variant_grouping(spark, [], min_ratio=1)


def test_respell_normalizes_variants_and_preserves_other_text(spark, any_size):
    # The misspellings are synthetic.
    misspelled = "Bicylce?  BICYCLS,\tbicycls: Bicycls 🚲 bicyclsx café_bicycls\n"
    corrected = "Bicylce?  BICYCLES,\tbicycles: Bicycles 🚲 bicyclsx café_bicycles\n"
    rows = [*EDGE_CASE_ROWS, (20, "bicycles " * 130)]
    docs = make_documents(
        spark, [*rows, (21, misspelled), (21, misspelled), (None, misspelled)]
    )
    groups = group_spelling_variants(extract_words(docs))
    result = respell(docs, groups).toArrow()
    expected = [
        *[(*row, False) for row in rows],
        *[(doc_id, corrected, True) for doc_id in (21, 21, None)],
    ]
    assert to_sorted_tuples(result, "doc_id", "text", "is_respelled") == sort_rows(
        expected
    )
    assert_extra_columns_preserved(result)
    assert respell(docs.limit(0), groups).collect() == []
