"""N-best SentencePiece segmentation, and decoding of piece ids back to text.

Segmentations are paths through a lattice whose edges are pieces. A forward Viterbi pass computes
the best score up to each position. A backward A* search uses those scores as an exact heuristic,
so it yields paths in score order.

No piece spans two pre-tokenized units, so a text's lattice is a chain of per-unit lattices. Its n
best paths differ from the best path only in the n - 1 units with the smallest margin between their
top two scores, so only those units are searched.
"""

import math
from collections.abc import Iterator
from heapq import heappop, heappush, nsmallest
from itertools import islice, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from spokeline.llm.tasks import BroadcastModel, UnitCache, computed_columns
from spokeline.llm.text import TextBatch, binary_array
from spokeline.llm.vocabulary import Vocabulary

_ENCODED_SCHEMA = """
    piece_ids array<int>, score double,
    alternatives array<struct<
        score double, edits array<struct<position int, replaces int, piece_ids array<int>>>>>"""


def encode_pieces(
    docs: DataFrame, model_path: str, n_best: int = 4, *, verify: bool = False
) -> DataFrame:
    """Add up to `n_best` top-scoring segmentations of each full text.

    `piece_ids` is the best segmentation and `score` its log-probability. `alternatives` holds the
    rest, best first, each stored as edits to `piece_ids`; use `alternative_ids` to expand one. With
    `verify`, `round_trip` indicates whether `piece_ids` decodes to the original text.

    A null or empty text has no pieces, a score of 0 and no alternatives. Ties are broken
    deterministically. Rows are encoded independently, with no deduplication or shuffle.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    codec = BroadcastModel(docs.sparkSession, _Codec(Vocabulary.load(model_path)))

    def encode_batch(texts: pa.Array) -> dict:
        columns = codec.value.encode(texts, n_best)
        if verify:
            columns["round_trip"] = pc.equal(
                codec.value.decode(columns["piece_ids"]), texts.fill_null("")
            )
        return columns

    schema = _ENCODED_SCHEMA + (", round_trip boolean" if verify else "")
    return docs.withColumns(computed_columns("text", schema, encode_batch))


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode `piece_ids` into a `text` column.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and byte
    pieces that are not valid UTF-8 become U+FFFD.
    """
    codec = BroadcastModel(encoded_df.sparkSession, _Codec(Vocabulary.load(model_path)))
    return encoded_df.withColumns(
        computed_columns(
            "piece_ids", "text string", lambda ids: {"text": codec.value.decode(ids)}
        )
    )


def alternative_ids(piece_ids: Column, alternative: Column) -> Column:
    """Expand one element of `alternatives` into its full list of piece ids."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["position"] + edit["replaces"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["position"]), edit["piece_ids"], suffix)

    return F.aggregate(F.reverse(alternative["edits"]), piece_ids, apply_edit)


def log_probabilities(vocabulary: Vocabulary) -> dict[str, float]:
    """Return the log-probability of each piece, used as its edge weight in the lattice.

    A unigram model stores log-probabilities directly. A BPE model stores integer merge ranks
    instead; its pieces are ordered by frequency, so the weights are estimated with Zipf's law.
    """
    if not all(score.is_integer() for score in vocabulary.scores.values()):
        return vocabulary.scores
    normalizer = sum(1 / (i + 1) for i in vocabulary.ids.values())
    return {
        piece: -math.log((i + 1) * normalizer) for piece, i in vocabulary.ids.items()
    }


class Lattice:
    """Searches the segmentations of one unit, with byte fallback for unknown characters."""

    def __init__(self, vocabulary: Vocabulary):
        self._ids = vocabulary.ids
        self._byte_ids = vocabulary.byte_ids
        scores = log_probabilities(vocabulary)
        self._byte_score = min(scores.values())
        self._longest = max(map(len, scores))
        # Include the prefixes of all pieces, so a scan can stop at the first failed lookup.
        prefixes = {
            piece[:size]: -math.inf for piece in scores for size in range(1, len(piece))
        }
        self._scores = prefixes | scores

    def forward(self, unit: str) -> tuple[list[float], list[float], list[int]]:
        """Return the best score, second-best score and Viterbi backpointer at each position."""
        end, get_score = len(unit), self._scores.get
        best = [0.0] + [-math.inf] * end
        second_best = [-math.inf] * (end + 1)
        backpointers = [0] * (end + 1)
        for start in range(end):
            prefix_score, stop = best[start], start + 1
            score = get_score(unit[start]) or self._edge(unit[start])
            while score is not None:
                total = prefix_score + score
                if total > best[stop]:
                    second_total = second_best[start] + score
                    second_best[stop] = (
                        second_total if second_total > best[stop] else best[stop]
                    )
                    best[stop], backpointers[stop] = total, start
                elif total > second_best[stop]:
                    second_best[stop] = total
                stop += 1
                score = get_score(unit[start:stop]) if stop <= end else None
        return best, second_best, backpointers

    def viterbi(self, unit: str) -> tuple[float, float, list[int]]:
        """Return the best score, its margin over the second best, and the best path's piece ids."""
        best, second_best, backpointers = self.forward(unit)
        pieces, stop = [], len(unit)
        while stop:
            pieces.append(unit[backpointers[stop] : stop])
            stop = backpointers[stop]
        return best[-1], best[-1] - second_best[-1], self._spell(pieces[::-1])

    def paths(self, unit: str) -> Iterator[tuple[float, list[int]]]:
        """Yield (loss, piece ids) for every path, best first. Loss is the gap to the best score.

        A partial path runs from some position to the end of the unit, and its loss equals that of
        its best completion. On ties, the path closest to the start of the unit is extended first.
        """
        best, _, _ = self.forward(unit)
        heap, push_count = [(0.0, len(unit), 0, None)], 0
        while heap:
            loss, stop, _, tail = heappop(heap)
            for start in range(max(0, stop - self._longest), stop):
                piece = unit[start:stop]
                if (score := self._edge(piece)) > -math.inf:
                    push_count += 1
                    edge_loss = best[stop] - (best[start] + score)
                    heappush(heap, (loss + edge_loss, start, push_count, (piece, tail)))
            if not stop:
                pieces = []
                while tail:
                    piece, tail = tail
                    pieces.append(piece)
                yield loss, self._spell(pieces)

    def _edge(self, piece: str) -> float:
        if len(piece) == 1 and piece not in self._ids:
            return self._byte_score * len(piece.encode())
        return self._scores.get(piece, -math.inf)

    def _spell(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids


class _Codec:
    # Each unit is cached as 32-bit fields: two for its score, two for its margin, then its ids.
    _HEAD = 4
    _CACHED_UNITS = 300_000

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lattice = Lattice(vocabulary)
        self._cache = UnitCache(self._CACHED_UNITS)
        id_to_bytes = {i: piece.encode() for piece, i in vocabulary.ids.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(vocabulary.byte_ids)}
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(vocabulary.size + 1)]
        )

    def encode(self, texts: pa.Array, n_best: int) -> dict:
        units, bounds = self._vocabulary.units(texts)
        records, record_idx = self._cache.look_up(units, self._records)
        buffer = np.frombuffer(b"".join(records), "<i4")
        offsets = sizes_to_offsets(
            np.fromiter(map(len, records), np.int64, len(records)) // 4
        )
        scores, margins = (
            buffer[offsets[:-1, None] + np.arange(self._HEAD)].view("<f8")[record_idx].T
        )
        sizes = (np.diff(offsets) - self._HEAD)[record_idx]
        ids = buffer[concat_ranges(offsets[record_idx] + self._HEAD, sizes)]
        positions = sizes_to_offsets(sizes)
        totals = segment_sums(scores, bounds, np.float64)
        path_cache: dict[int, list] = {}

        def get_unit_edits(unit: int) -> list[tuple[float, tuple]]:
            position = int(positions[unit])
            size = int(sizes[unit])
            if record_idx[unit] not in path_cache:
                best_ids = ids[position : position + size].tolist()
                paths = self._lattice.paths(
                    units[unit].as_py().decode(errors="replace")
                )
                alt_paths = (path for path in paths if path[1] != best_ids)
                path_cache[record_idx[unit]] = list(islice(alt_paths, n_best - 1))
            return [
                (loss, (position, size, alt_ids))
                for loss, alt_ids in path_cache[record_idx[unit]]
            ]

        alternatives = []
        for total, (start, stop) in zip(totals.tolist(), pairwise(bounds), strict=True):
            edits_by_unit = [
                get_unit_edits(start + unit)
                for unit in _k_smallest_indices(margins[start:stop], n_best - 1)
            ]
            combinations = _k_best_edit_combinations(edits_by_unit, n_best)[1:]
            alternatives.append([(total - loss, edits) for loss, edits in combinations])
        piece_ids = pa.ListArray.from_arrays(positions[bounds], ids)
        return {"piece_ids": piece_ids, "score": totals, "alternatives": alternatives}

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        empty_id = self._vocabulary.size
        ids = piece_ids.flatten().fill_null(empty_id).to_numpy()
        pieces = TextBatch(
            self._spellings.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        bounds = sizes_to_offsets(
            pc.list_value_length(piece_ids).fill_null(0).to_numpy()
        )
        raw_texts = binary_array(pieces.data, pieces.offsets[bounds]).to_pylist()
        return pa.array(
            [raw.removeprefix(b" ").decode(errors="replace") for raw in raw_texts]
        )

    def _records(self, units: list[str]) -> list[bytes]:
        best_paths = map(self._lattice.viterbi, units)
        return [
            pack(f"<2d{len(ids)}i", score, margin, *ids)
            for score, margin, ids in best_paths
        ]


def _k_smallest_indices(values: np.ndarray, k: int) -> list[int]:
    """Return the sorted indices of the `k` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return list(range(len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return sorted(
        candidates[np.argsort(values[candidates], kind="stable")[:k]].tolist()
    )


def _k_best_edit_combinations(
    edits_by_unit: list[list], k: int
) -> list[tuple[float, list]]:
    """Return the `k` lowest-loss combinations of at most one edit per unit; the first is empty."""
    beam = [(0.0, [])]
    for edits in edits_by_unit:
        extended = [
            (total + loss, [*applied, edit])
            for total, applied in beam
            for loss, edit in edits
        ]
        beam = nsmallest(k, beam + extended)
    return beam
