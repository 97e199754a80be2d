"""Tests for recompression and substring deduplication against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spokeline.llm import queries
from spokeline.llm.arrays import mix64
from spokeline.llm.claims import (
    ALONE,
    FIRST,
    LATER,
    Claims,
    Hop,
    build_claim_messages,
    decode_responses,
    resolve_claims,
)
from spokeline.llm.recompression import max_rank_per_window, recompress
from spokeline.llm.substrings import assign_blocks, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    get_test_data_dir,
    sort_rows,
    random_words,
    run_reference_sql,
    to_sorted_tuples,
    reference_split_words,
)
from tests.support import assert_same_rows, get_query_plan


def brute_force_substring_dedup(rows, width):
    def get_windows(text):
        words = reference_split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_id.update(dict.fromkeys(get_windows(text), doc_id))
    for doc_id, text in rows:
        doc_windows = [] if doc_id is None else get_windows(text)
        starts = [
            i for i, window in enumerate(doc_windows) if min_doc_id[window] < doc_id
        ]
        removed = {pos for start in starts for pos in range(start, start + width)}
        remaining = [
            word
            for pos, word in enumerate(reference_split_words(text))
            if pos not in removed
        ]
        yield doc_id, len(remaining) + len(removed), len(removed), remaining


def make_overlapping_texts(seed, count):
    """Yield texts built from slices of random, constant, periodic and binary word sequences."""
    rng = random.Random(seed)
    sources = [
        random_words(seed, 900),
        ["la"] * 300,
        ["a", "b", "c"] * 100,
        rng.choices("01", k=900),
    ]
    for i in range(count):
        words = []
        for source in rng.choices(sources, k=rng.randint(1, 4)):
            start = rng.randrange(len(source))
            words += source[
                start : start + rng.choice([5, 12, 13, 14, 49, 50, 60, 250])
            ]
            words += random_words(1000 + i, rng.choice([0, 1, 20]))
        yield " ".join(words)


def test_interior_symbols_are_independent_of_context():
    rng = np.random.default_rng(1)
    passage = np.repeat(rng.integers(30, size=300), rng.choice([1, 1, 1, 4], 300))

    def get_interior_symbols(prefix, suffix):
        words = mix64(np.concatenate([prefix, passage, suffix]))
        return {
            (fingerprint, start - len(prefix), stop - len(prefix))
            for symbols in recompress(words, np.array([0, len(words)]))
            for fingerprint, start, stop, low, high in zip(*vars(symbols).values())
            if len(prefix) <= low and high <= len(prefix) + len(passage)
        }

    baseline = get_interior_symbols(passage[:0], passage[:0])
    assert max(stop - start for _, start, stop in baseline) > 20
    assert (
        baseline
        == get_interior_symbols(passage[:1], passage[-1:])
        == get_interior_symbols(passage[::-1], passage[5:90])
    )


@pytest.mark.parametrize("width", [1, 5, 13, 64])
def test_max_rank_per_window_matches_brute_force(width):
    rng = np.random.default_rng(width)
    starts = rng.integers(200, size=60)
    ranks = rng.integers(1, 1000, size=60)
    stops = starts + rng.integers(1, width + 1, size=60)
    expected = [
        ranks[(w <= starts) & (stops <= w + width)].max(initial=0) for w in range(200)
    ]
    assert max_rank_per_window(starts, stops, ranks, width, 200).tolist() == expected


def test_check_hash_resolves_64_bit_fingerprint_collisions(spark):
    check_hashes = np.uint64([1, 2, 1, 3, 3])
    doc_ids = np.array([7, 5, 6, 4, 4])
    positions = np.arange(5)
    hop = Hop.first(4)
    messages = build_claim_messages(
        0,
        hop,
        Claims(np.ones(5, np.uint64), check_hashes, doc_ids, positions, positions + 1),
    )
    *_, statuses = decode_responses(
        resolve_claims(spark.createDataFrame(messages), hop, 2).toArrow()
    )
    assert statuses.tolist() == [LATER, ALONE, FIRST, ALONE, ALONE]


@pytest.mark.parametrize("blocks", [1, 8, 9, 300])
def test_routing_colocates_equal_fingerprints_with_bounded_fan_in_and_fan_out(blocks):
    fingerprints = np.sort(mix64(np.arange(2000)))
    hop = Hop.first(blocks, fan_out=8)
    keys_by_block = dict.fromkeys(range(blocks), fingerprints)
    while hop.stride:
        keys_by_target, fan_in = {}, Counter()
        for sender, keys in keys_by_block.items():
            targets = hop.targets(sender, keys)
            assert (np.diff(targets) >= 0).all() and len(set(targets)) <= 8
            for target in set(targets.tolist()):
                keys_by_target[target] = np.union1d(
                    keys_by_target.get(target, keys[:0]), keys[targets == target]
                )
                fan_in[target] += 1
        assert max(fan_in.values()) <= 8
        keys_by_block, hop = keys_by_target, hop.onward()
    assert sorted(np.concatenate(list(keys_by_block.values()))) == fingerprints.tolist()


def test_doc_id_in_two_blocks_does_not_mask_later_duplicate(spark):
    def make_messages(block, doc_ids):
        fingerprints = np.ones(len(doc_ids), np.uint64)
        positions = np.arange(len(doc_ids))
        return build_claim_messages(
            block,
            hop,
            Claims(
                fingerprints, fingerprints, np.array(doc_ids), positions, positions + 1
            ),
        )

    hop = Hop.first(4, fan_out=2)
    messages_df = spark.createDataFrame(
        pa.concat_tables([make_messages(0, [5, 7]), make_messages(1, [5])])
    )
    *_, statuses = decode_responses(
        resolve_claims(messages_df, hop, 2).filter("block = 1").toArrow()
    )
    assert statuses.tolist() == [FIRST]


@pytest.mark.parametrize(
    ("width", "fan_out"),
    [(1, 1024), (4, 1024), (13, 1024), (50, 1024), (13, 3), (50, 5)],
)
def test_substring_dedup_matches_brute_force(spark, width, fan_out):
    texts = list(make_overlapping_texts(width, 150))
    texts += [texts[0]] * 75
    rows = [
        *zip(random.Random(2).sample(range(-900, -9), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (None, texts[1]),
        (99, EDGE_CASE_ROWS[-1][1]),
        (100, "moved " + EDGE_CASE_ROWS[10][1]),
    ]
    docs_df = make_documents(spark, rows)
    deduped = remove_repeated_passages(
        docs_df, width, block_bytes=40_000, fan_out=fan_out
    ).toArrow()
    results = to_sorted_tuples(deduped, "doc_id", "n_words", "n_removed", "text")
    actual = [(*counts, reference_split_words(text)) for *counts, text in results]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, width))
    assert_extra_columns_preserved(deduped, "n_words")


def test_reports_removed_spans_and_preserves_remaining_text(spark):
    rows = [
        (1, "a b c d"),
        (2, " Keep\tthis a b\nc  and\n\nthis b c d\n"),
        (3, "a b c"),
        (4, None),
    ]
    deduped_df = remove_repeated_passages(make_documents(spark, rows), 3)
    assert [
        (r.text, list(map(tuple, r.removed_spans)))
        for r in sorted(deduped_df.collect())
    ] == [
        ("a b c d", []),
        (" Keep\tthis and\n\nthis ", [(2, 3), (7, 3)]),
        ("", [(0, 3)]),
        (None, []),
    ]
    assert get_query_plan(deduped_df).count(") ReusedExchange") == 2


def test_skewed_doc_id_is_spread_across_blocks(spark):
    texts = [" ".join(random_words(n, 40)) for n in range(1200)]
    rows = [*enumerate(texts), *[(5000, f"{texts[0]} and a tail")] * 600]
    assigned_df, _ = assign_blocks(
        make_documents(spark, rows).select("doc_id", "text"), 20_000
    )
    assert (
        max(row["count"] for row in assigned_df.groupBy("block").count().collect())
        < 120
    )

    deduped = remove_repeated_passages(
        make_documents(spark, rows), block_bytes=20_000
    ).toArrow()
    results = to_sorted_tuples(deduped, "doc_id", "n_words", "n_removed", "text")
    actual = [(*counts, reference_split_words(text)) for *counts, text in results]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, 13))
    assert_extra_columns_preserved(deduped, "n_words")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    actual = queries.repeated_passages(spark, get_test_data_dir()).toArrow()
    assert_same_rows(actual, run_reference_sql("repeated_passages"))


def test_query_hashes_null_text_as_empty_string(spark, tmp_path):
    make_documents(spark, [(1, None), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = (
        queries.repeated_passages(spark, str(tmp_path))
        .drop("doc_id")
        .distinct()
        .collect()
    )
    assert actual == [
        (0, 0, "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855")
    ]
