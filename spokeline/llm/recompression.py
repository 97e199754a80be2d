"""Recompression: a locally consistent parse that gives equal passages equal interior symbols.

The initial symbols are words. Two steps then alternate until each text is a single symbol: block
compression replaces every run of one symbol, and pair compression replaces every "left" symbol
followed by a "right" symbol. A new symbol's id is a hash of the symbols it replaces, and a hash of
the id classifies it as left or right. All tasks therefore assign the same ids, without a shared
dictionary that would have to be shuffled at every level.

Whether a symbol is created depends only on a range of surrounding words, called its context. Any
passage that contains the whole context produces that symbol, wherever the passage occurs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from spokeline.llm.arrays import mix64


@dataclass(frozen=True)
class Symbols:
    """Symbol ids (`names`), with the word ranges of each symbol and of its context."""

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    context_starts: np.ndarray
    context_stops: np.ndarray

    def __len__(self) -> int:
        return len(self.names)

    def __getitem__(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in vars(self).values()))


def recompress(word_hashes: np.ndarray, bounds: np.ndarray) -> Iterator[Symbols]:
    """Yield the symbols created at each level, for texts given as `word_hashes` split at `bounds`.

    A context that includes a text boundary extends beyond that text, so no passage contains it.
    """
    is_text_start = np.zeros(len(word_hashes) + 1, bool)
    is_text_start[bounds] = True
    n_texts = np.count_nonzero(is_text_start[:-1])
    positions = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(
        word_hashes, positions[:-1], positions[1:], positions[:-1], positions[1:]
    )
    for level in count():
        if len(symbols) == n_texts:
            return
        merge_mask = ~is_text_start[symbols.starts]
        if level % 2:
            is_right = mix64(symbols.names + np.uint64(level)).view(np.int64) < 0
            merge_mask[1:] &= ~is_right[:-1] & is_right[1:]
            depends_on_prev = is_right
            depends_on_next = ~is_right
        else:
            merge_mask[1:] &= symbols.names[1:] == symbols.names[:-1]
            depends_on_prev = depends_on_next = np.ones(len(symbols), bool)
        symbols, new_indices = _merge(
            symbols, merge_mask, depends_on_prev, depends_on_next
        )
        yield symbols[new_indices]


def _merge(
    symbols: Symbols,
    merge_mask: np.ndarray,
    depends_on_prev: np.ndarray,
    depends_on_next: np.ndarray,
) -> tuple[Symbols, np.ndarray]:
    """Merge each symbol flagged in `merge_mask` into its predecessor.

    Returns the resulting symbols and the indices of the new ones. A neighbour that could have
    extended a resulting symbol becomes part of its context.
    """
    first = np.flatnonzero(~merge_mask)
    last = np.append(first[1:], len(symbols)) - 1
    new_indices = np.flatnonzero(last > first)
    symbol_ids = symbols.names[first]
    n_merges = (last[new_indices] - first[new_indices]).view(np.uint64)
    symbol_ids[new_indices] = mix64(
        mix64(symbol_ids[new_indices] + n_merges) + symbols.names[last[new_indices]]
    )
    context_starts = np.insert(symbols.context_starts, 0, -1)[
        first + ~depends_on_prev[first]
    ]
    context_stops = np.append(symbols.context_stops, symbols.stops[-1] + 1)[
        last + depends_on_next[last]
    ]
    return (
        Symbols(
            symbol_ids,
            symbols.starts[first],
            symbols.stops[last],
            context_starts,
            context_stops,
        ),
        new_indices,
    )


def max_rank_per_window(
    starts: np.ndarray, stops: np.ndarray, ranks: np.ndarray, width: int, n_words: int
) -> np.ndarray:
    """Return the maximum rank of the ranges inside the window starting at each word, or 0 if none.

    The windows that contain a range are consecutive. As in a reverse sparse table, the rank is
    recorded on two overlapping power-of-two blocks of windows, then pushed down from each block to
    its halves.
    """
    first_window = np.maximum(stops - width, 0)
    levels = np.frexp(starts - first_window + 1)[1] - 1
    max_ranks = np.zeros(n_words, ranks.dtype)
    for level in reversed(range(width.bit_length())):
        block_size = 1 << level
        indices = np.flatnonzero(levels == level)
        max_ranks[block_size:] = np.maximum(
            max_ranks[block_size:], max_ranks[:-block_size]
        )
        np.maximum.at(max_ranks, first_window[indices], ranks[indices])
        np.maximum.at(max_ranks, starts[indices] + 1 - block_size, ranks[indices])
    return max_ranks
