"""Detect and collapse periodic runs: consecutive repetitions of the same word sequence."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.arrays import coverage_mask, mix64, segment_sums
from spokeline.llm.squares import TandemRepeatDetector
from spokeline.llm.tasks import computed_columns
from spokeline.llm.text import Spans, TextBatch, binary_array

MIN_RUN_WORDS = 6
MIN_EXPONENT = 4

_RESULT_SCHEMA = """
    runs array<struct<start:long,length:long,period:long>>, n_dropped long, collapsed string"""


def with_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, min_exponent: float = MIN_EXPONENT
) -> DataFrame:
    """Add each text's `runs`, its `collapsed` text, and the number of removed words `n_dropped`.

    Words are split on ASCII whitespace and indexed from 0. A run has a `start`, a `length` and a
    minimal `period`, all in words. It spans at least `min_words` words and `min_exponent` periods,
    and cannot be extended by an adjacent word. Runs are sorted by start, then period, and may
    overlap or nest. A word is dropped, along with its leading whitespace, if it falls after the
    first period of any run.

    Texts of any length are searched in full for every period, in linear memory. Null and empty
    texts have no runs and are left unchanged. Rows are processed independently without a shuffle,
    so ids may be null or duplicated, and empty input gives empty output. Existing columns with the
    same names as the three outputs are overwritten.
    """
    if min_exponent < 2:
        raise ValueError("a run holds its period at least twice")

    def collapse_runs(texts: pa.Array) -> dict:
        words = TextBatch(texts).words()
        starts, stops, periods = _find_periodic_runs(words, min_words, min_exponent)
        drop_mask = coverage_mask(starts + periods, stops, len(words))
        runs = pa.StructArray.from_arrays(
            [starts - words.bounds[words.owners[starts]], stops - starts, periods],
            ["start", "length", "period"],
        )
        return {
            "runs": pa.ListArray.from_arrays(starts.searchsorted(words.bounds), runs),
            "n_dropped": segment_sums(drop_mask, words.bounds),
            "collapsed": pc.if_else(
                texts.is_valid(), _remove_words(words, drop_mask), None
            ),
        }

    return docs.withColumns(computed_columns("text", _RESULT_SCHEMA, collapse_runs))


def longest_run(runs: Column) -> Column:
    """Return the longest of a text's `runs` (the first on ties), or null if there are none."""
    position = F.array_position(runs["length"], F.array_max(runs["length"]))
    return F.get(runs, position.cast("int") - 1)


def _find_periodic_runs(
    words: Spans, min_words: int, min_exponent: float
) -> tuple[np.ndarray, ...]:
    """Return the start, stop and period of each long enough run, using batch-wide word indices."""
    # Concatenate the texts into one stream. Each ends with a unique sentinel that no run can cross.
    word_positions = np.arange(len(words)) + words.owners
    sentinel_positions = words.bounds[1:] + np.arange(len(words.texts))
    stream = np.empty(len(word_positions) + len(sentinel_positions), np.uint64)
    stream[word_positions], stream[sentinel_positions] = words.hashes(), mix64(
        sentinel_positions
    )
    detector = TandemRepeatDetector()
    detector.append(stream)
    starts, stops, periods = detector.runs().T
    is_long = stops - starts >= np.maximum(min_words, min_exponent * periods)
    sentinels_before = sentinel_positions.searchsorted(starts)
    return (
        (starts - sentinels_before)[is_long],
        (stops - sentinels_before)[is_long],
        periods[is_long],
    )


def _remove_words(words: Spans, drop_mask: np.ndarray) -> pa.Array:
    """Remove the words flagged in `drop_mask`, which must not include any text's first word."""
    texts = words.texts
    # Kept and removed segments alternate, and each ends at the end of its last word.
    transitions = np.flatnonzero(np.diff(drop_mask, append=False))
    segment_sizes = np.diff(words.stops[transitions], prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    cumulative_removed = np.append(0, segment_sizes[1::2].cumsum())
    offsets = (
        texts.offsets - cumulative_removed[transitions[1::2].searchsorted(words.bounds)]
    )
    return binary_array(texts.data[keep_mask], offsets).cast(pa.string())
