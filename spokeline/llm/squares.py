"""Online detection of squares (tandem repeats) and runs (maximal repetitions) in a symbol stream.

A square is a substring immediately followed by a copy of itself. The first half of a square of
period p contains a full aligned block of size B, the largest power of two with 2B - 1 <= p, and
that block recurs p symbols later. Every completed block therefore acts as a detector: while it is
2B - 1 to 4B - 2 symbols back, it is compared with the last B symbols of the stream. Two detectors
per block size are active at any time.

A match starts a candidate repeat, which compares the stream with itself p symbols earlier. Each new
symbol either extends or ends the candidate. A square is reported once it has matched for p symbols,
and subsequent squares merge into it, so the final result is a run. The detectors are based on the
"catchers" in Kosolobov, "Online Detection of Repetitions with Backtracking" (2015).
"""

import numpy as np

from spokeline.llm.arrays import sizes_to_offsets, change_mask, mix64, concat_ranges

# Column indices of a repeats array. Each row is a range [START, STOP) with period PERIOD.
START, STOP, PERIOD = range(3)

_NO_REPEATS = np.zeros((0, 3), np.int64)
# A detector is active while this many full blocks lie between it and the next symbol.
_DETECTOR_AGES = (2, 3)
_RETAINED_BLOCKS = 5
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class TandemRepeatDetector:
    """Detects repeats in a stream of 64-bit symbols, such as word hashes, without lookahead.

    Symbols can be appended one at a time or in batches; batching only vectorizes the same steps.
    Each symbol costs a few comparisons per block size, and memory is linear in the stream length.
    """

    def __init__(self):
        self._symbols = np.zeros(0, np.uint64)
        self._length = 0
        self._levels: list[_DetectorLevel] = []
        self._ended = [_NO_REPEATS]
        self._growing = _NO_REPEATS

    def append(self, symbols: np.ndarray) -> np.ndarray:
        """Append symbols to the stream and return the first square of each newly detected run."""
        offset, self._length = self._length, self._length + len(symbols)
        if self._length > len(self._symbols):
            self._symbols = np.pad(self._symbols, (0, max(offset, len(symbols))))
        self._symbols[offset : self._length] = symbols
        while 1 << len(self._levels) <= self._length:
            self._levels.append(_DetectorLevel(1 << len(self._levels)))

        stream = self._symbols[: self._length]
        runs = _NO_REPEATS
        suffixes = stream[offset:]
        for level in self._levels:
            suffixes, level_runs = level.advance(stream, suffixes, runs)
            runs = np.concatenate([runs, level_runs])
        runs = _deduplicate_repeats(runs)
        is_open = runs[:, STOP] == self._length
        self._growing = runs[is_open]
        if not is_open.all():
            self._ended.append(runs[~is_open])
        squares = runs.copy()
        squares[:, STOP] = runs[:, START] + 2 * runs[:, PERIOD]
        return squares[squares[:, STOP] > offset]

    def runs(self) -> np.ndarray:
        """Return all runs found so far, sorted by start and period.

        A run is a maximal substring that is at least twice as long as its smallest period.
        """
        runs = np.concatenate([*self._ended, self._growing])
        return runs[np.lexsort((runs[:, PERIOD], runs[:, START]))]


class _DetectorLevel:
    """The detectors for one block size and their open candidate repeats.

    Each suffix of that size is identified by a 64-bit hash computed from the hashes of its halves.
    """

    def __init__(self, size: int):
        self._size = size
        self._last_suffixes = np.zeros(size, np.uint64)
        self._last_blocks = np.zeros(_RETAINED_BLOCKS, np.uint64)
        self._open = self._ended_dense_runs = _NO_REPEATS

    def advance(
        self, stream: np.ndarray, suffixes: np.ndarray, lower_level_runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process the suffix hash ending at each new symbol, given the runs from smaller blocks.

        Returns the suffix hashes for twice the block size, and the runs that were started, extended
        or ended.
        """
        offset = len(stream) - len(suffixes)
        preceding = self._delay(suffixes, offset)
        matches = self._catch(suffixes, preceding, offset)
        matches = self._leap(
            matches, self._dense_runs(lower_level_runs, offset, len(stream))
        )
        starts = matches[:, START]
        periods = matches[:, PERIOD]
        matches[:, START] -= _common_extension_length(
            stream, starts - 1, starts + periods - 1, -1, starts
        )

        candidates = np.concatenate([self._open, matches])
        stops = candidates[:, STOP]
        periods = candidates[:, PERIOD]
        candidates[:, STOP] += _common_extension_length(
            stream, stops - periods, stops, 1, len(stream) - stops
        )
        self._open = candidates[stops == len(stream)]
        is_square = stops - candidates[:, START] >= 2 * periods
        return mix64(preceding * _HASH_MULTIPLIER + suffixes), candidates[is_square]

    def _delay(self, suffixes: np.ndarray, offset: int) -> np.ndarray:
        """Return, for each new symbol, the hash of the suffix that ended one block earlier."""
        slots = np.arange(min(len(suffixes), self._size))
        n_overflow = len(suffixes) - len(slots)
        buffered = self._last_suffixes[(offset + slots) % self._size]
        self._last_suffixes[(offset + n_overflow + slots) % self._size] = suffixes[
            n_overflow:
        ]
        return np.concatenate([buffered, suffixes[:n_overflow]])

    def _catch(
        self, suffixes: np.ndarray, preceding: np.ndarray, offset: int
    ) -> np.ndarray:
        """Return a candidate repeat for each match between an active detector and a new suffix.

        A match is skipped if the preceding blocks also match, since that candidate already exists.
        """
        size = self._size
        stops = np.arange(offset + 1, offset + len(suffixes) + 1)
        blocks = np.concatenate(
            [self._last_blocks, suffixes[(-offset - 1) % size :: size]]
        )
        self._last_blocks = blocks[-_RETAINED_BLOCKS:].copy()
        block_offset = offset // size - _RETAINED_BLOCKS
        latest_slots = (stops + 1) // size - 1 - block_offset
        matches = []
        for age in _DETECTOR_AGES:
            hits = np.flatnonzero(suffixes == blocks[latest_slots - age])
            slots = latest_slots[hits] - age
            starts = (slots + block_offset) * size
            is_new = (starts == 0) | (
                (starts > 0) & (preceding[hits] != blocks[slots - 1])
            )
            repeats = np.column_stack(
                [starts, stops[hits], stops[hits] - size - starts]
            )
            matches.append(repeats[is_new])
        return np.concatenate(matches)

    def _dense_runs(
        self, lower_level_runs: np.ndarray, offset: int, length: int
    ) -> np.ndarray:
        """Return the recent runs that are at least a block long, with a period of at most half one."""
        starts, stops, periods = lower_level_runs.T
        updated_runs = lower_level_runs[
            (stops - starts >= self._size) & (2 * periods <= self._size)
        ]
        runs = np.concatenate([self._ended_dense_runs, updated_runs])
        runs = _deduplicate_repeats(
            runs[runs[:, STOP] > offset - _RETAINED_BLOCKS * self._size]
        )
        self._ended_dense_runs = runs[runs[:, STOP] < length]
        return runs

    def _leap(self, matches: np.ndarray, dense_runs: np.ndarray) -> np.ndarray:
        """Skip comparisons whose outcome is implied by known runs.

        A block inside a dense run recurs at every period, which would cost quadratic time. Matches
        within one run are dropped as redundant, and those across two extend until either run ends.
        """
        if not len(dense_runs):
            return matches
        positions = np.stack(
            [matches[:, START], matches[:, START] + matches[:, PERIOD]]
        )
        run_idx = dense_runs[:, START].searchsorted(positions, "right") - 1
        left_extent = positions - dense_runs[run_idx, START]
        right_extent = dense_runs[run_idx, STOP] - positions - self._size
        is_dense = ((run_idx >= 0) & (right_extent >= 0)).all(axis=0)
        matches[:, START] -= left_extent.min(axis=0) * is_dense
        matches[:, STOP] += right_extent.min(axis=0) * is_dense
        return matches[~(is_dense & (run_idx[0] == run_idx[1]))]


def _common_extension_length(
    stream: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    direction: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the longest common extension of each position pair in `direction`, up to `limits`."""
    lengths = np.zeros(len(first), np.int64)
    active = np.flatnonzero(limits > 0)
    stride = 1
    while len(active):
        chunk_sizes = np.minimum(stride, limits[active] - lengths[active])
        pairs = np.repeat(active, chunk_sizes)
        steps = concat_ranges(lengths[active], chunk_sizes)
        is_mismatch = (
            stream[first[pairs] + direction * steps]
            != stream[second[pairs] + direction * steps]
        )
        chunk_ends = lengths[active] + chunk_sizes
        length_bounds = np.where(is_mismatch, steps, np.repeat(chunk_ends, chunk_sizes))
        lengths[active] = np.minimum.reduceat(
            length_bounds, sizes_to_offsets(chunk_sizes)[:-1]
        )
        active = active[(lengths[active] == chunk_ends) & (chunk_ends < limits[active])]
        stride = 2 * stride
    return lengths


def _deduplicate_repeats(repeats: np.ndarray) -> np.ndarray:
    """Deduplicate repeats by range, keeping the smallest period, and sort them by start."""
    sorted_repeats = repeats[np.lexsort(repeats.T[::-1])]
    return sorted_repeats[
        change_mask(sorted_repeats[:, START], sorted_repeats[:, STOP])
    ]
