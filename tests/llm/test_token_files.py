"""Tests for Huffman codes against brute force and token files against the tokenizers library."""

import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spokeline.llm import queries
from spokeline.llm.huffman import HuffmanCode, code_lengths
from spokeline.llm.text import TextBatch
from spokeline.llm.token_files import read_shard, read_token_files, write_token_files
from spokeline.llm.tokenizing import PackedCache, TokenEncoder
from spokeline.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    BYTE_PAIRS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    get_test_data_dir,
    read_test_table,
    sort_rows,
)


def reference_token_ids(texts, path=BYTE_PAIRS):
    texts = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 1, 0, 3, 8, 21, 200])
    lengths = code_lengths(counts, max_bits)
    nonzero_counts = counts[counts > 0]
    candidates = product(range(1, max_bits + 1), repeat=len(nonzero_counts))
    min_cost = min(
        nonzero_counts @ candidate
        for candidate in candidates
        if sum(2.0**-n for n in candidate) <= 1
    )
    assert (counts @ lengths, lengths[2]) == (min_cost, 0)
    assert lengths.max() <= max_bits and sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_code_lengths_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block=2)
    data, _, checkpoints = code.encode(np.array([0, 1, 2, 3]), np.array([4]))
    assert (data.tolist(), checkpoints.tolist()) == (
        [0b10_0_110_11, 0b1_0000000],
        [0, 3],
    )


def test_blocks_can_be_decoded_independently():
    ids = np.random.default_rng(2).zipf(1.3, 5000) % 3000
    code = HuffmanCode(code_lengths(np.bincount(ids), 12), block=64)
    sizes = np.array([1, 64, 0, 65, 4870])
    data, bounds, checkpoints = code.encode(ids, sizes)
    assert (code.decode(data.tobytes(), bounds, checkpoints, sizes) == ids).all()
    tenth_block = code.decode(
        data.tobytes(), bounds[4:], checkpoints[13:14], np.array([64])
    )
    assert (tenth_block == ids[130 + 9 * 64 :][:64]).all()


@pytest.mark.parametrize("name", [queries.BYTE_MODEL, "word_bpe_49k.json"])
def test_pre_tokenization_preserves_token_ids(name):
    rng = random.Random(3)
    path = resolve_tokenizer_path(name)
    fragments = [*" \n\t\r.,'!?<|>1\u00a0\u2003\u0085\x1c", "  ", "'s", "'ll"]
    fragments += ["word", " Été", " да", "東"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=25)) for _ in range(3000)
    ]
    encoder = TokenEncoder(path)
    for batch in ([None], texts[-50:], texts, texts[-50:], [""]):
        ids, bounds = encoder.encode(pa.array(batch, pa.string()))
        assert [
            ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])
        ] == reference_token_ids(batch, path)


def test_cache_computes_short_units_once_and_does_not_store_long_units():
    cache = PackedCache()
    calls = []
    long_unit = b"x" * 100

    def compute(units):
        calls.append(units.to_pylist())
        return units

    for units in ([b"a", long_unit, b"a", b"b"], [b"b", b"c", long_unit, b"a"]):
        assert (
            cache.look_up(pa.array(units, pa.large_binary()), compute).to_pylist()
            == units
        )
    assert calls == [[b"a", long_unit, b"b"], [b"c", long_unit]]


@pytest.mark.parametrize("capacity", [0, 7, 1000])
def test_hash_collisions_and_full_cache_do_not_change_results(monkeypatch, capacity):
    monkeypatch.setattr(
        TextBatch, "hashes", lambda _, starts, stops: np.uint64(stops - starts)
    )
    cache = PackedCache(capacity)
    rng = random.Random(5)
    for _ in range(5):
        units = pa.array(
            [b"%d" % rng.randrange(300) for _ in range(200)], pa.large_binary()
        )
        assert cache.look_up(units, pc.binary_reverse).equals(pc.binary_reverse(units))


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (-(2**63), "lowest"), (2**63 - 1, "highest")]
    write_token_files(
        make_documents(spark, rows[::-1]), str(tmp_path), BYTE_PAIRS, shard_tokens=50
    )
    (tmp_path / "shard-000000-failed.ids").write_bytes(b"left by a task that was lost")
    actual = (
        read_token_files(spark, str(tmp_path)).toArrow().sort_by("start").to_pydict()
    )

    ids = [np.frombuffer(packed, "<u4").tolist() for packed in actual["ids"]]
    expected = [
        [*token_ids, 0] for token_ids in reference_token_ids(text for _, text in rows)
    ]
    assert sort_rows(zip(actual["doc_id"], ids)) == sort_rows(
        zip((i for i, _ in rows), expected)
    )
    assert actual["doc_id"] == [None, *sorted(actual["doc_id"][1:])]
    assert actual["start"] == list(accumulate(map(len, ids), initial=0))[:-1]
    assert len(list(tmp_path.glob("*.ids"))) > 3
    with pytest.raises(ValueError, match="not a complete"):
        next(read_shard(str(tmp_path / "shard-000000-failed.ids")))


def test_empty_input_writes_empty_output_that_is_not_overwritten(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), BYTE_PAIRS)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents(spark, []), str(tmp_path), BYTE_PAIRS)


def test_query_reports_offset_and_checksum_for_every_document(spark):
    texts = read_test_table("documents").sort_by("doc_id")["text"].to_pylist()
    ids = [np.array([*token_ids, 0], "<u4") for token_ids in reference_token_ids(texts)]
    actual = (
        queries.token_files(spark, get_test_data_dir())
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert actual["ids_crc32"] == list(map(zlib.crc32, ids))
    assert actual["n_tokens"] == list(map(len, ids))
    assert actual["start"] == list(accumulate(map(len, ids), initial=0))[:-1]
