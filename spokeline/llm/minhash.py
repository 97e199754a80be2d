"""b-bit MinHash sketches of word shingles, and Jaccard similarity estimation from them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeline.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    change_mask,
    distinct,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from spokeline.llm.tasks import computed_columns
from spokeline.llm.text import TextBatch, binary_array

# The shingles of a slice are hashed hundreds of times, so they should fit in the CPU cache.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class MinHash:
    """MinHash sketch parameters and the Jaccard similarity threshold for near-duplicates.

    With the defaults, the false negative rate for a pair exactly at the threshold is about two in
    a million: the pair shares no band, or is underestimated by more than `margin` standard errors.
    At a similarity of 0.8, the rate is about two in a billion.
    """

    shingle_words: int = 5
    min_percent: int = 75
    permutations: int = 256
    bits: int = 2
    band_rows: int = 5
    margin: float = 5.0

    def __post_init__(self) -> None:
        if self.permutations % 64 or not 1 <= self.bits <= 8:
            raise ValueError(
                "permutations must be a multiple of 64, and bits from 1 to 8"
            )

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set, dictionary-encoded, not hashed. Texts must have words."""
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        word_ids = np.append(words.flatten().dictionary_encode().indices, np.int32(-1))
        starts, stops, sizes = self._shingles(
            sizes_to_offsets(words.value_lengths().to_numpy())
        )
        positions = (starts + n for n in range(self.shingle_words))
        ngrams = np.column_stack(
            [word_ids[np.where(pos < stops, pos, -1)] for pos in positions]
        )
        shingles = binary_array(ngrams, np.arange(len(ngrams) + 1) * ngrams.strides[0])
        shingle_ids = shingles.dictionary_encode().indices.to_numpy()
        return [
            distinct(shingle_ids[start:stop])[0]
            for start, stop in pairwise(sizes_to_offsets(sizes))
        ]

    def are_copies(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two `exact_sets` from the same batch meet the similarity threshold."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return self.reach_threshold(intersection_size, len(left) + len(right))

    def copies_among(
        self, queries: list[np.ndarray], candidates: list[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield, for each query, a mask of the `candidates` that meet the similarity threshold.

        All sets must come from the same call to `exact_sets`.
        """
        sizes = np.array(list(map(len, candidates)))
        flattened = np.concatenate(candidates).astype(np.intp)
        offsets = sizes_to_offsets(sizes)
        in_query = np.zeros(max(s[-1] for s in queries + candidates) + 1, bool)
        for query in queries:
            in_query[query] = True
            yield self.reach_threshold(
                segment_sums(in_query.take(flattened), offsets), len(query) + sizes
            )
            in_query[query] = False

    def reach_threshold[N: (int, np.ndarray, Column)](
        self, intersection_size: N, total_size: N
    ) -> N:
        """Check whether two sets whose sizes sum to `total_size` meet the Jaccard threshold."""
        return 100 * intersection_size >= self.min_percent * (
            total_size - intersection_size
        )

    def sketch_columns(self, text: Column | str) -> dict[str, Column]:
        """Return columns for `n_shingles`, the packed `signature` and the LSH keys (`bands`)."""
        schema = "n_shingles long, signature array<long>, bands array<long>"
        return computed_columns(text, schema, self.sketch, _SLICE_BYTES)

    def sketch(self, texts: pa.Array) -> dict:
        """Sketch a batch of texts. Bands use the full minima, the signature only their low bits."""
        hashes, sizes = self._shingle_hashes(texts)
        offsets = sizes_to_offsets(sizes)
        minima = np.zeros((len(texts), self.permutations), np.uint32)
        minima[sizes > 0] = self._minima(
            hashes.astype(np.uint32), offsets[:-1][sizes > 0]
        )
        bit_planes = np.hstack([minima >> bit & 1 for bit in range(self.bits)])
        num_bands = self.permutations // self.band_rows
        band_keys = np.tile(
            np.arange(num_bands, dtype=np.uint64) << np.uint64(32), (len(texts), 1)
        )
        for row in range(self.band_rows):
            band_keys = mix64(
                band_keys + minima[:, row * num_bands : (row + 1) * num_bands]
            )
        return {
            "n_shingles": segment_sums(
                change_mask(hashes, sizes_to_segment_ids(sizes)), offsets
            ),
            "signature": _matrix_to_list_array(
                np.packbits(bit_planes, axis=1).view(np.int64)
            ),
            "bands": _matrix_to_list_array(band_keys.view(np.int64)),
        }

    def shingles_column(self, text: Column | str) -> Column:
        """Return a column with the distinct shingle hashes of each text."""

        def compute_distinct_hashes(texts: pa.Array) -> dict:
            hashes, sizes = self._shingle_hashes(texts)
            is_first = change_mask(hashes, sizes_to_segment_ids(sizes))
            offsets = sizes_to_offsets(segment_sums(is_first, sizes_to_offsets(sizes)))
            return {
                "shingles": pa.ListArray.from_arrays(
                    offsets, hashes[is_first].view(np.int64)
                )
            }

        return computed_columns(
            text, "shingles array<long>", compute_distinct_hashes, _SLICE_BYTES
        )["shingles"]

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for chance collisions.

        A signature stores one bit plane of longs per bit, so a minimum differs if any plane does.
        """
        words_per_plane = self.permutations // 64

        def count_mismatches(word_idx: int) -> Column:
            indices = range(word_idx, self.bits * words_per_plane, words_per_plane)
            plane_diffs = [left[i].bitwiseXOR(right[i]) for i in indices]
            return F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), plane_diffs))

        match_rate = (
            1 - sum(map(count_mismatches, range(words_per_plane))) / self.permutations
        )
        return (match_rate - self._chance) / (1 - self._chance)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact comparison."""
        threshold = self.min_percent / 100
        match_rate = self._chance + (1 - self._chance) * threshold
        std_error = math.sqrt(match_rate * (1 - match_rate) / self.permutations) / (
            1 - self._chance
        )
        return threshold - self.margin * std_error

    @property
    def _chance(self) -> float:
        return 2.0**-self.bits

    def _shingles(
        self, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's start and stop word index, and the shingle count per text.

        A non-empty text shorter than `shingle_words` gets a single shingle with all its words.
        """
        word_counts = np.diff(offsets)
        sizes = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        starts = concat_ranges(offsets[:-1], sizes)
        return (
            starts,
            np.minimum(starts + self.shingle_words, np.repeat(offsets[1:], sizes)),
            sizes,
        )

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes, sorted within each text, and the shingle count per text."""
        words = TextBatch(pc.ascii_lower(texts)).words()
        starts, stops, sizes = self._shingles(words.bounds)
        hashes = RollingHash(words.hashes())(starts, stops)
        for start, stop in pairwise(sizes_to_offsets(sizes)):
            hashes[start:stop].sort()
        return hashes, sizes

    def _minima(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        seeds = mix64(np.arange(self.permutations)).view(np.uint32).reshape(-1, 2)
        minima = np.empty((self.permutations, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for row, (multiplier, increment) in zip(minima, seeds, strict=True):
            np.multiply(hashes, multiplier | 1, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)
        return minima.T


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
