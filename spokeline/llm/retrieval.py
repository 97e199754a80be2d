"""BM25 inverted index with batched query evaluation using block-max WAND."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeline.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    distinct,
    sizes_to_segment_ids,
    concat_ranges,
)
from spokeline.llm.text import batch_ranges

K1, B = 1.2, 0.75

# Scores are fixed-point integers, so upper bounds and totals agree exactly in any summation order.
_SCORE_SCALE = 1 << 20
_CELLS_PER_BATCH = 1 << 18


class CollectionStats(NamedTuple):
    """Collection-wide BM25 statistics.

    `entries` is the entry count and `mean_size` the average entry length. `terms` holds term hashes
    in ascending order, and `holders` the document frequency of each.
    """

    entries: int
    mean_size: float
    terms: np.ndarray
    holders: np.ndarray


class Bm25Index:
    """Inverted index over entries, each a non-empty sequence of term hashes.

    A query is a set of terms. Its BM25 score for an entry is normalized by the entry's score
    against its own terms, so one threshold works for both short and long entries. All posting lists
    are split at the same multiples of `block_size` entries and store each block's maximum impact.

    When indexing part of a larger collection, pass its statistics as `collection` to get the same
    scores as a single index over the whole collection.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        sizes: np.ndarray,
        block_size: int = 4,
        collection: CollectionStats | None = None,
    ):
        self.size = len(sizes)
        self._vocabulary, terms = np.unique(hashes, return_inverse=True)
        postings, term_freq = distinct(terms * self.size + sizes_to_segment_ids(sizes))
        terms, self._entries = np.divmod(postings, self.size)
        if collection is None:
            collection = CollectionStats(
                self.size, sizes.mean(), self._vocabulary, np.bincount(terms)
            )
        doc_freq = collection.holders[collection.terms.searchsorted(self._vocabulary)][
            terms
        ]
        idf = np.log1p((collection.entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * sizes[self._entries] / collection.mean_size)
        weights = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
        normalized_weights = (
            weights / np.bincount(self._entries, weights)[self._entries]
        )
        self._impacts = np.ceil(_SCORE_SCALE * normalized_weights)

        self._n_blocks = -(-self.size // block_size)
        block_starts = np.flatnonzero(change_mask(terms, self._entries // block_size))
        self._block_postings = np.append(block_starts, len(terms))
        self._block_number = self._entries[block_starts] // block_size
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._term_blocks = sizes_to_offsets(np.bincount(terms[block_starts]))
        self._term_max = np.maximum.reduceat(self._block_max, self._term_blocks[:-1])

    def term_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each term hash, or -1 if it is not in the index."""
        return pc.index_in(hashes, pa.array(self._vocabulary)).fill_null(-1).to_numpy()

    def search(
        self, queries: np.ndarray, terms: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every (query, entry, score) that reaches `min_score`, with no top-k limit.

        `min_score` must be positive. `queries` and `terms` are parallel arrays of query ids and
        term ids; they may be unsorted and contain duplicate pairs.
        """
        threshold = min_score * _SCORE_SCALE
        matches = [np.zeros((3, 0))]
        pairs, _ = distinct(queries << 32 | terms)
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        is_candidate = (np.bincount(queries, self._term_max[terms]) >= threshold)[
            queries
        ]
        queries = queries[is_candidate]
        terms = terms[is_candidate]
        block_counts = self._term_blocks[terms + 1] - self._term_blocks[terms]
        cell_counts = (
            np.bincount(queries, block_counts).astype(np.int64) + self._n_blocks
        )
        for start, stop in batch_ranges(cell_counts, _CELLS_PER_BATCH):
            batch = slice(*queries.searchsorted([start, stop]))
            block = concat_ranges(self._term_blocks[terms[batch]], block_counts[batch])
            cell = np.repeat(
                (queries[batch] - start) * self._n_blocks, block_counts[batch]
            )
            cell += self._block_number[block]
            active = np.flatnonzero(
                (np.bincount(cell, self._block_max[block]) >= threshold)[cell]
            )
            matches += self._pivot(
                cell[active] + start * self._n_blocks, block[active], threshold
            )
        cell, entries, scores = np.concatenate(matches, axis=1)
        return (
            np.int64(cell) // self._n_blocks,
            np.int64(entries),
            scores / _SCORE_SCALE,
        )

    def _pivot(
        self, cell: np.ndarray, block: np.ndarray, threshold: float
    ) -> list[np.ndarray]:
        """Run vectorized WAND over the (query, block) cells that survived block-max pruning.

        With a cell's cursors sorted by entry, the pivot is the first cursor at which the cumulative
        block maxima reach the threshold. No earlier entry can reach it, so cursors skip those
        without scoring them. The pivot entry is scored once all preceding cursors point to it.
        """
        cursors, matches = self._block_postings[block], []
        while len(cursors):
            order = np.argsort(cell * self.size + self._entries[cursors])
            cell = cell[order]
            block = block[order]
            cursors = cursors[order]
            entry = self._entries[cursors]
            is_cell_start = change_mask(cell)
            cell_starts = np.flatnonzero(is_cell_start)
            cell_idx = np.cumsum(is_cell_start) - 1
            upper_bound = np.cumsum(self._block_max[block])
            upper_bound -= (
                upper_bound[cell_starts] - self._block_max[block[cell_starts]]
            )[cell_idx]
            pivot = np.minimum.reduceat(
                np.where(upper_bound >= threshold, entry, self.size), cell_starts
            )
            should_score = (entry[cell_starts] == pivot)[cell_idx] & (
                entry == pivot[cell_idx]
            )
            scores = np.bincount(
                cell_idx[should_score],
                self._impacts[cursors[should_score]],
                len(cell_starts),
            )
            matches.append(
                np.stack([cell[cell_starts], pivot, scores])[:, scores >= threshold]
            )
            cursors = cursors + (should_score | (entry < pivot[cell_idx]))
            in_block = cursors < self._block_postings[block + 1]
            active = np.flatnonzero(in_block & (pivot[cell_idx] < self.size))
            cell = cell[active]
            block = block[active]
            cursors = cursors[active]
        return matches
