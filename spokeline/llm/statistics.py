"""Per-document counts used as text quality signals."""

import numpy as np
import pyarrow as pa

from spokeline.llm.arrays import (
    RollingHash,
    coverage_mask,
    mix64,
    duplicate_mask,
    segment_sums,
)
from spokeline.llm.text import Spans, TextBatch, is_any_of, is_space

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def text_counts(values: pa.Array) -> dict[str, np.ndarray]:
    """Compute quality counts over each full text. All are 0 for a null or empty text.

    - `n_words`: tokens delimited by ASCII whitespace. `word_chars`: code points in those tokens.
    - `n_symbols`: characters in `SYMBOLS`. `n_capitals`, `n_digits`: ASCII capitals and digits.
    - `n_lines`: non-blank lines. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words in a window of `REPEAT_WINDOW` words that occurs more than once.
    """
    texts = TextBatch(values)
    data, words = texts.data, texts.words()
    is_repeated = repeated_word_mask(words, words.hashes(), REPEAT_WINDOW)
    n_lines, n_distinct_lines = _count_lines(words)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(byte_mask).searchsorted(texts.offsets))

    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.offsets)
        - count_per_text(is_space(data) | (data >> 6 == 2)),
        "n_symbols": count_per_text(is_any_of(data, SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
        "n_lines": n_lines,
        "n_capitals": count_per_text(data - np.uint8(ord("A")) < 26),
        "n_digits": count_per_text(data - np.uint8(ord("0")) < 10),
    }


def repeated_word_mask(words: Spans, hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words in any `width`-word window that repeats within the same text."""
    starts = words.windows(width)
    window_hashes = RollingHash(hashes)(starts, starts + width) + words.owners[
        starts
    ].view(np.uint64)
    duplicate_starts = starts[duplicate_mask(window_hashes)]
    return coverage_mask(duplicate_starts, duplicate_starts + width, len(words))


def _count_lines(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    texts = words.texts
    lines = texts.stretches(texts.data != ord("\n"))
    has_words = words.starts.searchsorted(lines.stops) > words.starts.searchsorted(
        lines.starts
    )
    text_idx = lines.owners[has_words]
    _, unique_idx = np.unique(
        lines.hashes()[has_words] ^ mix64(text_idx), return_index=True
    )
    return tuple(
        np.bincount(rows, minlength=len(texts))
        for rows in (text_idx, text_idx[unique_idx])
    )
