"""Tokenization with the `tokenizers` library, cached so each distinct word is encoded once."""

import json
import re
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeline.llm.arrays import sizes_to_offsets, lookup_sorted
from spokeline.llm.tasks import MAX_CACHED_UNITS, MAX_CACHED_UNIT_LENGTH
from spokeline.llm.text import TextBatch, binary_array, is_any_of, is_letter, is_space

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A space followed by Latin, Greek or Cyrillic letters, which the ByteLevel pre-tokenizer keeps whole.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
_CROSS_WORD_PATTERN = re.compile(r"\S ")
# Byte-level vocabularies represent a space with this character.
_SPACE_MARKER = "Ġ"
_UNITS_PER_CALL = 200


class PackedCache:
    """A cache of packed token ids for short units, using flat arrays instead of Python objects.

    Units are looked up by hash and then compared in full to guard against collisions. Once full,
    the cache accepts no new entries.
    """

    def __init__(self, capacity: int = MAX_CACHED_UNITS):
        self._capacity = capacity
        self._units = self._results = pa.array([], pa.large_binary())
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)

    def look_up(
        self, units: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the result for each unit, passing only the distinct cache misses to `compute`."""
        dict_encoded = units.dictionary_encode()
        keys = dict_encoded.dictionary
        texts = TextBatch(dict_encoded.dictionary)
        hashes = texts.hashes(texts.offsets[:-1], texts.offsets[1:])
        order = np.argsort(hashes)
        entries = np.full(len(keys), -1)
        positions = lookup_sorted(self._hashes, hashes[order])
        entries[order[positions >= 0]] = self._entries[positions[positions >= 0]]
        entries = pa.array(entries, mask=entries < 0)
        is_miss = pc.not_equal(self._units.take(entries), keys).fill_null(True)
        computed = compute(keys.filter(is_miss))
        results = pc.replace_with_mask(self._results.take(entries), is_miss, computed)
        is_short = np.diff(texts.offsets) <= MAX_CACHED_UNIT_LENGTH
        to_cache = order[(positions < 0) & is_short[order]][
            : self._capacity - len(self._units)
        ]
        if len(to_cache):
            self._learn(hashes[to_cache], keys.take(to_cache), results.take(to_cache))
        return results.take(dict_encoded.indices)

    def _learn(
        self, sorted_hashes: np.ndarray, units: pa.Array, results: pa.Array
    ) -> None:
        positions = self._hashes.searchsorted(sorted_hashes)
        self._hashes = np.insert(self._hashes, positions, sorted_hashes)
        self._entries = np.insert(
            self._entries, positions, len(self._units) + np.arange(len(units))
        )
        self._units = pa.concat_arrays([self._units, units])
        self._results = pa.concat_arrays([self._results, results])


class TokenEncoder:
    """Encodes like `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        tokenizer = self._load()
        pre_tokenizer = config["pre_tokenizer"] or {}
        vocabulary = tokenizer.get_vocab()
        tokens_with_spaces = [
            tokenizer.decode([i])
            for t, i in vocabulary.items()
            if _SPACE_MARKER in t[1:]
        ]
        self._splits_at_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["model"].get("ignore_merges")
            and not any(map(_CROSS_WORD_PATTERN.search, tokens_with_spaces))
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        self._cache = PackedCache()
        self.size = max(vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._opens_word = np.zeros(self.size, bool)
        self._opens_word[
            [i for token, i in vocabulary.items() if token.startswith(_SPACE_MARKER)]
        ] = True

    def encode(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's bounds within them."""
        texts = TextBatch(values)
        units, bounds = texts.cut(self._safe_cuts(values, texts))
        ids = TextBatch(self._cache.look_up(units, self._encode_units))
        return ids.data.view(self.dtype), ids.offsets[bounds] // self.dtype.itemsize

    def _safe_cuts(self, values: pa.Array, texts: TextBatch) -> np.ndarray:
        """Return a mask of positions where the ByteLevel pre-tokenizer splits in any context.

        These are before the last whitespace character preceding a word, after that character
        unless it is a space, and between a letter and punctuation. Texts containing a special
        token are not split.
        """
        data = texts.data
        split_mask = np.zeros(len(data), bool)
        if not self._splits_at_words:
            return split_mask
        is_whitespace = is_space(data)
        is_word_byte = np.append(
            ~(is_whitespace | is_any_of(data, _UNICODE_SPACE_LEAD_BYTES)), False
        )
        is_word_byte[texts.offsets] = False
        precedes_word = is_whitespace[:-1] & is_word_byte[1:-1]
        split_mask[:-1] = precedes_word
        split_mask[1:] |= precedes_word & (data[:-1] != ord(" "))
        split_mask[1:] |= is_letter(data[:-1]) & is_any_of(data[1:], b".,;:!?")
        for token in self._added:
            has_token = pc.match_substring(values, token).fill_null(False)
            for row in np.flatnonzero(has_token.to_numpy(zero_copy_only=False)):
                split_mask[texts.offsets[row] : texts.offsets[row + 1]] = False
        return split_mask

    def _encode_units(self, units: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(
            units.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._splits_at_words
        words = units.filter(is_word)
        others = units.filter(~is_word)
        packed_ids = pa.concat_arrays(
            [self._encode_words(words), self._encode_others(others)]
        )
        positions = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return packed_ids.take(positions)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words per call. They need no pre-tokenization, and no token spans two words."""
        texts = TextBatch(words)
        chunk_offsets = np.append(texts.offsets[:-1:_UNITS_PER_CALL], len(texts.data))
        chunks = (
            binary_array(texts.data, chunk_offsets).cast(pa.large_string()).to_pylist()
        )
        encodings = self._merger.encode_batch_fast(chunks, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encodings), self.dtype)
        bounds = np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        return binary_array(ids, ids.itemsize * bounds)

    def _encode_others(self, units: pa.Array) -> pa.Array:
        id_lists = []
        for batch in batched(units.to_numpy(zero_copy_only=False), _UNITS_PER_CALL):
            strings = [unit.decode(errors="replace") for unit in batch]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), self.dtype)
        return binary_array(
            ids,
            ids.itemsize * sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64)),
        )

    @cached_property
    def _tokenizer(self) -> "Tokenizer":
        return self._load()

    @cached_property
    def _merger(self) -> "Tokenizer":
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = self._load()
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def _load(self) -> "Tokenizer":
        # Import lazily so that operators that do not tokenize work without this dependency.
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
