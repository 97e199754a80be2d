"""Tests for byte-level word splitting, term extraction and hashing against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeline.llm.arrays import RollingHash, mix64
from spokeline.llm.tasks import UnitCache
from spokeline.llm.text import TextBatch, slices, terms
from tests.llm.support import reference_split_words

TEXT_BATCH_STRATEGY = st.lists(
    st.none() | st.text("ab é\n\t\x0b\x00\u00a0", max_size=40), max_size=8
)


def spelt(spans):
    tokens = [
        spans.texts.data[a:b].tobytes().decode()
        for a, b in zip(spans.starts, spans.stops)
    ]
    return [tokens[a:b] for a, b in zip(spans.bounds, spans.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXT_BATCH_STRATEGY)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    words = TextBatch(pa.array(["skipped", *texts], pa.string())[1:]).words()
    assert spelt(words) == [reference_split_words(text) for text in texts]
    all_words = [word for text in texts for word in reference_split_words(text)]
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_terms_ignore_case_and_punctuation_in_any_script():
    texts = pa.array(["“Don’t—STOP!” «Été», 3.5%", None, "東京。Ça\u00a0va"])
    assert spelt(terms(texts)) == [
        ["don", "t", "stop", "été", "3", "5"],
        [],
        ["東京", "ça", "va"],
    ]


def test_rolling_hash_is_position_independent_and_order_sensitive():
    rolling_hash = RollingHash(mix64(np.array([1, 2, 3, 9, 1, 2, 3, 2, 1, 3])))
    first, repeated, swapped = rolling_hash(np.array([0, 4, 7]), np.array([3, 7, 10]))
    assert first == repeated != swapped


def test_slices_do_not_split_values():
    texts = ["a" * 3, None, "b" * 50, "c" * 6, "d" * 6, ""]
    chunks = [chunk.to_pylist() for chunk in slices(pa.array(texts), 10)]
    assert chunks == [texts[:3], texts[3:5], texts[5:]]
    assert not list(slices(pa.array([], pa.string())))


def test_full_cache_still_returns_all_results():
    cache, calls = UnitCache(capacity=2), []

    def compute_lengths(units):
        calls.append(units)
        return list(map(len, units))

    for _ in range(2):
        results, indices = cache.look_up(
            pa.array([b"a", b"bb", b"a", b"ccc"]), compute_lengths
        )
        assert [results[i] for i in indices] == [1, 2, 1, 3]
    assert calls == [["a", "bb", "ccc"], ["ccc"]]
