"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeline.llm import near_duplicates, queries
from spokeline.llm.minhash import MinHash
from spokeline.llm.near_duplicates import drop_near_duplicates, with_duplicate_groups
from spokeline.runtime import create_small_df
from tests.brute_force import reference_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    get_test_data_dir,
    sort_rows,
    random_words,
    random_sentence,
    run_reference_sql,
    to_sorted_tuples,
    reference_split_words,
)
from tests.support import assert_same_rows


def make_numbered_text(start, stop, prefix="w"):
    """Return a text of distinct numbered words; n words give n - 4 shingles."""
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def brute_force_near_duplicates(rows):
    def get_shingles(text):
        words = [word.encode().lower() for word in reference_split_words(text)]
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    components = {i: i for i in range(len(rows))} | reference_components(edges)
    for i, (doc_id, _) in enumerate(rows):
        member_ids = [
            other_id
            for j, (other_id, _) in enumerate(rows)
            if components[j] == components[i]
        ]
        min_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        yield doc_id, len(shingle_sets[i]), min_id, doc_id == min_id


def make_edited_copies(seed, count, edits):
    rng = random.Random(seed)
    original = random_words(seed, 150)
    for _ in range(count):
        words = list(original)
        for _ in range(rng.choice(edits)):
            words[rng.randrange(len(words))] = f"typo{rng.random()}"
        yield " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_b_bit_minhash_estimates_are_unbiased(spark, bits):
    minhash = MinHash(bits=bits)
    similarity_by_shift = {0: 1, 20: 80 / 120, 60: 40 / 160, 200: 0}
    rows = [
        (
            similarity,
            make_numbered_text(0, 104, prefix),
            make_numbered_text(shift, shift + 104, prefix),
        )
        for shift, similarity in similarity_by_shift.items()
        for prefix in set(random_words(bits, 60))
    ]
    signatures = (minhash.sketch_columns(side)["signature"] for side in "ab")
    pairs = create_small_df(spark, rows, "exact double, a string, b string")
    estimates = pairs.select("exact", minhash.similarity(*signatures).alias("estimate"))
    exact, estimated = np.array(
        estimates.groupBy("exact").agg(F.avg("estimate")).collect()
    ).T
    np.testing.assert_allclose(estimated, exact, atol=0.025)


def test_duplicate_groups_match_brute_force(spark, any_size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 8000)
    texts = [
        *make_edited_copies(4, 120, edits=[1, 2, 3, 5, 7]),
        *make_edited_copies(5, 40, edits=[3]),
        *[make_numbered_text(n, n + 104, "chain") for n in range(0, 150, 10)],
        *[make_numbered_text(0, 104, "on"), make_numbered_text(0, 79, "on")],
        *[make_numbered_text(0, 104, "below"), make_numbered_text(0, 78, "below")],
        *["Short ONE", "short\tone", "short one too", "É", "é", "", None],
        *[random_sentence(6, 40)] * 70,
    ]
    ids = random.Random(7).sample(range(-500, -10), len(texts))
    rows = [*zip(ids, texts), *EDGE_CASE_ROWS, (None, "short one")]
    grouped = with_duplicate_groups(
        make_documents(spark, rows).repartition(3)
    ).toArrow()
    actual = to_sorted_tuples(grouped, "doc_id", "n_shingles", "component_id", "kept")
    assert actual == sort_rows(brute_force_near_duplicates(rows))
    assert_extra_columns_preserved(grouped, "component_id", "kept")


def test_keeps_one_row_per_group_even_with_identical_rows(spark):
    text = random_sentence(8, 60)
    rows = [
        (3, text),
        (3, text),
        (9, text + " more"),
        (1, None),
        (2, None),
        (None, "lone"),
    ]
    docs = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(docs).toArrow()
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == sort_rows(
        set(rows) - {rows[2]}
    )
    assert deduplicated.column_names == docs.columns


def test_empty_input_has_no_groups(spark):
    assert with_duplicate_groups(make_documents(spark, [])).collect() == []


def test_duplicate_groups_query_matches_reference_sql(spark):
    actual = queries.duplicate_groups(spark, get_test_data_dir()).toArrow()
    assert_same_rows(actual, run_reference_sql("duplicate_groups"))
