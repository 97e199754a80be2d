"""BPE token counts, computed by counting merges without materializing token ids."""

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokeline.llm.arrays import segment_sums
from spokeline.llm.tasks import BroadcastModel, UnitCache, computed_columns
from spokeline.llm.vocabulary import SPACE_MARKER, TOKENIZER_SLICE_BYTES, Vocabulary


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of each full text under a SentencePiece BPE model.

    BOS and EOS tokens are not counted, and strings such as `<s>` are treated as plain text. Null
    or empty texts count as 0. Each row is processed independently, including duplicates, and no
    shuffle is needed.
    """
    counter = BroadcastModel(
        docs.sparkSession, _TokenCounter(Vocabulary.load(model_path))
    )
    return docs.withColumns(
        computed_columns(
            "text",
            "n_tokens long",
            lambda texts: {"n_tokens": counter.value.count(texts)},
            TOKENIZER_SLICE_BYTES,
        )
    )


def count_merges(unit: str, ranks: dict[str, int]) -> int:
    """Count the BPE merges in `unit`, always merging the lowest-ranked pair, leftmost on ties.

    Symbols are identified by start position, and `next_pos` and `prev_pos` form a doubly linked
    list of the remaining ones. A heap entry is stale once its span no longer covers exactly two
    symbols.
    """
    end, get_rank = len(unit), ranks.get
    heap = [
        (rank, i, i + 2) for i in range(end - 1) if (rank := get_rank(unit[i : i + 2]))
    ]
    heapify(heap)
    next_pos = [*range(1, end + 1), -1]
    prev_pos = list(range(-1, end))
    n_merges = 0
    while heap:
        _, left, stop = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != stop:
            continue
        next_pos[left], next_pos[right], prev_pos[stop] = stop, end, left
        n_merges += 1
        if left and (rank := get_rank(unit[prev_pos[left] : stop])):
            heappush(heap, (rank, prev_pos[left], stop))
        if stop < end and (rank := get_rank(unit[left : next_pos[stop]])):
            heappush(heap, (rank, left, next_pos[stop]))
    return n_merges


class _TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        sorted_scores = sorted(set(vocabulary.scores.values()), reverse=True)
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted_scores, start=1)
        }
        self._ranks = {
            piece: rank_by_score[score] for piece, score in vocabulary.scores.items()
        }
        self._alphabet = frozenset(piece for piece in self._ranks if len(piece) == 1)
        self._vocabulary = vocabulary
        self._cache = UnitCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        units, bounds = self._vocabulary.units(
            pc.replace_substring(texts, SPACE_MARKER, " ")
        )
        counts, indices = self._cache.look_up(units, self._count_units)
        return segment_sums(np.array(counts, np.int64)[indices], bounds)

    def _count_units(self, units: list[str]) -> list[int]:
        return [
            self._initial_symbols(unit) - count_merges(unit, self._ranks)
            for unit in units
        ]

    def _initial_symbols(self, unit: str) -> int:
        """Count symbols before merging: one per character, or one per byte if out of vocabulary."""
        if self._alphabet.issuperset(unit):
            return len(unit)
        return sum(1 if char in self._alphabet else len(char.encode()) for char in unit)
