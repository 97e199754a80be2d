"""Vectorized, byte-level splitting of text batches into words, lines and terms."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeline.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
)

SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Slice texts or lists into about `target_size` bytes or elements, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    for start, stop in batch_ranges(
        length_fn(values).fill_null(0).to_numpy(), target_size
    ):
        yield values[start:stop]


def batch_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges, each exceeding `target_size` by less than its last row."""
    starts = np.flatnonzero(change_mask(sizes_to_offsets(sizes)[:-1] // target_size))
    return pairwise([*starts.tolist(), len(sizes)])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a mask of the bytes that occur in `byte_values`, which should be short."""
    mask = np.zeros(len(data), bool)
    for byte in byte_values:
        mask |= data == byte
    return mask


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and its byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TextBatch:
    """A batch of texts in one UTF-8 buffer, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> "Spans":
        """Return the spans delimited by ASCII whitespace."""
        return self.stretches(~is_space(self.data))

    def stretches(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes selected by `mask`. Runs never cross text boundaries."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        non_empty = self.offsets[1:] > self.offsets[:-1]
        first = self.offsets[:-1][non_empty]
        last = self.offsets[1:][non_empty] - 1
        is_start[first], is_end[last] = mask[first], mask[last]
        starts = np.flatnonzero(is_start)
        return Spans(
            self, starts, np.flatnonzero(is_end) + 1, starts.searchsorted(self.offsets)
        )

    def cut(self, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split before each byte in `split_mask`, returning the parts and their per-text bounds."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        part_offsets = np.flatnonzero(is_boundary)
        return binary_array(self.data, part_offsets), part_offsets.searchsorted(
            self.offsets
        )

    def hashes(
        self, starts: np.ndarray, stops: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Different seeds give independent hashes."""
        sizes = stops - starts
        long_spans = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_spans] - 1) // 8
        keys = mix64(np.arange(extra_chunks.max(initial=0) + 1) + (seed << 32))
        hashes = mix64(self._eight_bytes(starts, sizes) ^ keys[0]) + sizes.astype(
            np.uint64
        )
        if len(long_spans):
            span_idx = np.repeat(long_spans, extra_chunks)
            chunk_idx = concat_ranges(1, extra_chunks)
            chunks = self._eight_bytes(
                starts[span_idx] + 8 * chunk_idx, sizes[span_idx] - 8 * chunk_idx
            )
            hashes[long_spans] += np.add.reduceat(
                mix64(chunks ^ keys[chunk_idx]), sizes_to_offsets(extra_chunks)[:-1]
            )
        return mix64(hashes)

    def _eight_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._overlapping_longs[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    @cached_property
    def _overlapping_longs(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Spans:
    """Byte ranges, such as words. The spans of text i have indices `bounds[i]:bounds[i + 1]`."""

    texts: TextBatch
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return sizes_to_segment_ids(self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each span."""
        return self.texts.hashes(self.starts, self.stops, seed)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` spans within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


def terms(values: pa.Array) -> Spans:
    """Extract lowercased alphanumeric terms for case- and punctuation-insensitive matching.

    Outside ASCII, only Latin-1 symbols and the general and CJK punctuation blocks are delimiters.
    """
    texts = TextBatch(pc.utf8_lower(values))
    data = texts.data
    in_term = is_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    symbol_starts = np.flatnonzero(data == 0xC2)
    in_term[symbol_starts] = in_term[symbol_starts + 1] = False
    lead_positions = np.flatnonzero((data == 0xE2) | (data == 0xE3))
    punct_starts = lead_positions[data[lead_positions + 1] == 0x80]
    in_term[punct_starts] = in_term[punct_starts + 1] = in_term[punct_starts + 2] = (
        False
    )
    return texts.stretches(in_term)
