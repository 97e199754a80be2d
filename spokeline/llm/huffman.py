"""Canonical length-limited Huffman codes over token ids."""

from functools import cached_property

import numpy as np

from spokeline.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    concat_ranges,
    segment_sums,
)

# A code plus a bit offset of up to seven must fit in the decoder's 32-bit read window.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to `max_bits` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of at most {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) <= 1:
        lengths[used_ids] = 1
        return lengths
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count].astype(np.int64)
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    num_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codes assigned in order of length, then id.

    Each sequence is encoded separately, most significant bit first, starting on a byte boundary.
    The bit offset of every `block`-th id is stored as a checkpoint, so that each block can be
    decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block: int):
        self.lengths, self.block = lengths, block
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ordered = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - lengths[self._ordered].astype(np.int64))

    def blocks_of(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of blocks, and therefore checkpoints, for each sequence size."""
        return -(-sizes // self.block)

    def encode(
        self, ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode concatenated sequences of token ids.

        Returns the encoded bytes, the byte offsets of the sequences, and the checkpoints, which
        are bit offsets relative to the start of their sequence.
        """
        offsets = sizes_to_offsets(sizes)
        lengths = self.lengths[ids]
        byte_offsets = sizes_to_offsets((segment_sums(lengths, offsets) + 7) // 8)
        bit_offsets = sizes_to_offsets(lengths)
        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], sizes
        )

        # Each code is placed in a 64-bit value that spans its 32-bit word and the next one.
        word_idx = bit_offsets >> 5
        word_starts = np.flatnonzero(change_mask(word_idx))
        packed = np.add.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_idx[word_starts]] = packed >> np.uint64(32)
        words[word_idx[word_starts] + 1] |= packed.astype(np.uint32)

        block_counts = self.blocks_of(sizes)
        block_starts = (
            np.repeat(offsets[:-1], block_counts)
            + concat_ranges(0, block_counts) * self.block
        )
        checkpoints = bit_offsets[block_starts] - np.repeat(
            8 * byte_offsets[:-1], block_counts
        )
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self,
        data: bytes,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of `encode`. Blocks advance in lockstep, one table lookup per step."""
        block_counts = self.blocks_of(sizes)
        block_sizes = np.minimum(
            np.repeat(sizes, block_counts)
            - concat_ranges(0, block_counts) * self.block,
            self.block,
        )
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_offsets = (checkpoints + np.repeat(8 * byte_offsets[:-1], block_counts))[
            longest_first
        ]
        output_offsets = sizes_to_offsets(block_sizes)[longest_first]
        windows = np.ndarray(len(data), ">u4", data + bytes(4), strides=(1,)).astype(
            np.uint32
        )
        ids = np.empty(block_sizes.sum(), "<u4")
        active_counts = len(block_sizes) - np.cumsum(np.bincount(block_sizes))[:-1]
        for step, num_active in enumerate(active_counts):
            cursors = bit_offsets[:num_active]
            lookahead = windows[cursors >> 3] << (cursors & 7).astype(np.uint32)
            entries = self._table[lookahead >> (32 - self._width)]
            ids[output_offsets[:num_active] + step] = entries >> 5
            cursors += entries & 31
        return ids

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in 64 bits."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ordered] = sizes_to_offsets(self._spans)[:-1]
        return codes << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from lookahead bits to the next id, with its length in the low five bits."""
        entries = (self._ordered << 5 | self.lengths[self._ordered]).astype(np.uint32)
        return np.repeat(entries, self._spans)
