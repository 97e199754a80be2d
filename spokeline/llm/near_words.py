"""Find all word pairs at edit distance one, using k-d trees over letter-count vectors.

A substitution decrements one entry of a word's count vector and increments another; a deletion only
decrements one. Similar words therefore lie within L1 distance two and differ in length by at most
one, so a range search finds their candidate vectors. Letter order is then verified on the words
themselves.

There is one tree per word length. Its upper levels are fitted on a sample and broadcast, and they
partition the words into cells. A word is indexed in its home cell and probes every cell whose
bounding box is in range. Each cell's task builds the rest of the tree from all of the cell's words,
so the sample affects only load balancing, never the result.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.arrays import change_mask, mix64, lookup_sorted, concat_ranges
from spokeline.llm.kd_tree import KdTree
from spokeline.llm.tasks import BroadcastModel, release_freed_memory
from spokeline.llm.text import batch_ranges
from spokeline.operators.joins import join_slots, aggregate_by_slot
from spokeline.runtime import get_parallelism, repartition_across_cores

# Approximate limit on the letters indexed per task. Probe words are batched to the same size.
MAX_CELL_LETTERS = 600_000
# Approximate number of letters sampled to fit the partition trees.
SAMPLE_LETTERS = 500_000

# Smaller cells would increase parallelism, but each word would have to probe more of them.
_MIN_CELL_LETTERS = 30_000
_LETTERS_PER_BATCH = 1 << 21
_CELL_KEY_COLUMNS = ("length", "cell")
_ROUTED_SCHEMA = "word string, n long, length int, cell long, is_home boolean"


def find_similar_word_pairs(
    words: DataFrame,
    cell_letters: int = MAX_CELL_LETTERS,
    sample_letters: int = SAMPLE_LETTERS,
) -> DataFrame:
    """Pair each `word` with every `near` word and its count `near_n`, in both directions.

    `words` must have one row per non-empty `word` with its count `n`, and is scanned several times.
    Paired words differ by exactly one inserted, deleted or substituted code point, so the number of
    matches per word is bounded. A skewed cell that the tree cannot split, such as a large group of
    anagrams, is salted across several tasks. Vectors have one dimension per distinct letter, which
    suits alphabetic scripts better than ideographic ones.
    """
    spark = words.sparkSession
    words = words.select("word", "n", F.length("word").alias("length"))
    total_letters = words.agg(F.sum("length")).first()[0] or 1
    capacity = min(
        cell_letters, max(total_letters / get_parallelism(spark), _MIN_CELL_LETTERS)
    )
    trees = BroadcastModel(
        spark,
        _fit_partition_trees(words, min(sample_letters / total_letters, 1), capacity),
    )

    def route_words(include_probes: bool) -> DataFrame:
        return repartition_across_cores(words, "word").mapInArrow(
            lambda batches: _route_to_cells(batches, trees.value, include_probes),
            _ROUTED_SCHEMA,
        )

    required_parts = F.least(
        F.ceil(F.sum("length") / (1.5 * capacity)), F.count("*")
    ).alias("parts")
    skewed_cells = (
        route_words(False)
        .groupBy(*_CELL_KEY_COLUMNS)
        .agg(required_parts)
        .filter(F.col("parts") > 1)
    )
    routed = route_words(True).withColumn("part", F.lit(0))
    if (
        slots := aggregate_by_slot(
            skewed_cells, _CELL_KEY_COLUMNS, F.max("parts").alias("parts")
        )
    ) is not None:
        n_parts = F.coalesce("parts", F.lit(1))
        routed = join_slots(routed, slots, _CELL_KEY_COLUMNS)
        routed = routed.withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        is_home_part = F.col("part") == F.pmod(F.xxhash64("word"), n_parts)
        routed = routed.withColumn("is_home", F.col("is_home") & is_home_part).drop(
            "parts"
        )
    n_partitions = max(get_parallelism(spark), int(total_letters / capacity))
    partitioned = routed.repartition(n_partitions, *_CELL_KEY_COLUMNS, "part")
    return partitioned.sortWithinPartitions(
        *_CELL_KEY_COLUMNS, "part", F.desc("is_home")
    ).mapInArrow(
        lambda batches: _search_cells(batches, cell_letters),
        "word string, near string, near_n long",
    )


@dataclass(frozen=True)
class _Words:
    """Equal-length words with their counts and a matrix of code points, one row per word."""

    texts: pa.Array
    counts: pa.Array
    letters: np.ndarray

    @classmethod
    def by_length(cls, batch: pa.RecordBatch) -> Iterator["_Words"]:
        texts = batch["word"].to_numpy(zero_copy_only=False)
        lengths = np.fromiter(map(len, texts), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            letters = np.frombuffer("".join(texts[rows]).encode("utf-32-le"), "<u4")
            yield cls(
                batch["word"].take(rows),
                batch["n"].take(rows),
                letters.reshape(-1, length),
            )

    @property
    def length(self) -> int:
        return self.letters.shape[1]

    def axes(self, alphabet: np.ndarray) -> np.ndarray:
        """Return each letter's 1-based index in the sorted alphabet, or 0 if it is absent."""
        return lookup_sorted(alphabet, self.letters) + 1

    def vectors(self, alphabet: np.ndarray) -> np.ndarray:
        """Return each word's letter counts, in the smallest dtype that holds twice their sum."""
        counts = np.zeros(
            (len(self.texts), len(alphabet) + 1), np.min_scalar_type(-2 * self.length)
        )
        np.add.at(counts, (np.arange(len(counts))[:, None], self.axes(alphabet)), 1)
        return counts


def _fit_partition_trees(
    words: DataFrame, fraction: float, capacity: float
) -> dict[int, tuple]:
    """Sample a `fraction` of the words and return an alphabet and partition tree per length."""
    is_sampled = F.pmod(F.xxhash64("word", F.lit(1)), F.lit(1 << 40)) < fraction * (
        1 << 40
    )
    sample = (
        words.filter(is_sampled & (F.col("length") < capacity))
        .toArrow()
        .combine_chunks()
    )
    trees = {}
    for group in (
        group for batch in sample.to_batches() for group in _Words.by_length(batch)
    ):
        alphabet = np.unique(group.letters)
        tree = KdTree.build(
            group.vectors(alphabet), max(fraction * capacity / group.length, 1)
        )
        trees[group.length] = alphabet, tree.covering_all_space()
    return trees


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], trees: Mapping[int, tuple], include_probes: bool
) -> Iterator[pa.RecordBatch]:
    """Route each word to its home cell and, if `include_probes`, to every other cell in range."""
    for words in (words for batch in batches for words in _Words.by_length(batch)):
        all_rows = np.arange(len(words.texts))
        for length in range(max(words.length - include_probes, 1), words.length + 1):
            is_same_length = length == words.length
            home_cells = np.zeros_like(all_rows)
            routes = [(all_rows, home_cells)]
            if length in trees:
                alphabet, tree = trees[length]
                vectors = words.vectors(alphabet)
                home_cells = tree.leaves_of(vectors)
                routes = (
                    tree.search(vectors, 1, is_same_length)
                    if include_probes
                    else [(all_rows, home_cells)]
                )
            for rows, cells in routes:
                yield pa.record_batch(
                    {
                        "word": words.texts.take(rows),
                        "n": words.counts.take(rows),
                        "length": np.full(len(rows), length, np.int32),
                        "cell": cells,
                        "is_home": (cells == home_cells[rows]) & is_same_length,
                    }
                )


def _search_cells(
    batches: Iterator[pa.RecordBatch], batch_letters: int
) -> Iterator[pa.RecordBatch]:
    """Index each cell's home words, which sort first, then query with them and the probe words."""
    indexed_key = index = None
    for (*cell_key, is_home), group in groupby(
        _split_batches_by_key(batches), itemgetter(0)
    ):
        cell_batches = map(itemgetter(1), group)
        if is_home:
            release_freed_memory()
            (home_words,) = _Words.by_length(pa.concat_batches(list(cell_batches)))
            indexed_key = cell_key
            index = _CellIndex(home_words)
            yield from index.pairs(home_words)
        elif cell_key == indexed_key:
            for batch in _coalesce_batches(
                cell_batches, max(batch_letters // cell_key[0], 1)
            ):
                for probes in _Words.by_length(batch):
                    yield from index.pairs(probes)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in (*_CELL_KEY_COLUMNS, "part", "is_home")
        ]
        for start, stop in pairwise([*np.flatnonzero(change_mask(*keys)), len(batch)]):
            yield tuple(key[start] for key in keys), batch[start:stop]


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _group_anagrams(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a row order that groups equal vectors, and the boundaries of those groups."""
    keys = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    order = np.argsort(keys)
    return order, np.append(np.flatnonzero(change_mask(keys[order])), len(order))


class _CellIndex:
    """Index of a cell's words: a k-d tree with one leaf per distinct vector, and a hash lookup."""

    def __init__(self, words: _Words):
        self._words = words
        self._alphabet = np.unique(words.letters)
        vectors = words.vectors(self._alphabet)
        order, bounds = _group_anagrams(vectors)
        self._tree = KdTree.build(vectors[order[bounds[:-1]]])
        # A word's hash is a weighted sum of its letters, so an edit changes it by a known delta.
        self._weights = np.arange(words.length)
        while True:
            self._weights = mix64(self._weights)
            hashes = words.letters @ self._weights
            self._hashes, self._rows, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            if (words.letters[self._rows[inverse]] == words.letters).all():
                break

    def pairs(self, probes: _Words) -> Iterator[pa.RecordBatch]:
        """Yield matches between indexed words and probes of equal length or one letter longer."""
        for probe_rows, match_rows in self._verified(probes):
            directions = [(probes, probe_rows, self._words, match_rows)]
            # Shorter words never probe longer ones, so the reverse pair must be emitted here too.
            if probes.length > self._words.length:
                directions.append((self._words, match_rows, probes, probe_rows))
            for left, left_rows, right, right_rows in directions:
                columns = [
                    left.texts.take(left_rows),
                    right.texts.take(right_rows),
                    right.counts.take(right_rows),
                ]
                yield pa.record_batch(columns, names=["word", "near", "near_n"])

    def _candidates(self, probes: _Words) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the probe row and the removed and added letters' axes for each vector in range.

        Anagrams share a single search. They are never one edit apart from each other.
        """
        vectors = probes.vectors(self._alphabet)
        order, bounds = _group_anagrams(vectors)
        queries = vectors[order[bounds[:-1]]]
        group_sizes = np.diff(bounds)
        for groups, leaves in self._tree.search(
            queries, 1, probes.length == self._words.length
        ):
            deltas = queries[groups] - self._tree.lows[leaves]
            removed = deltas.argmax(axis=1)
            added = deltas.argmin(axis=1)
            n_probes = group_sizes[groups] * (removed != added)
            for start, stop in batch_ranges(
                n_probes * probes.length, _LETTERS_PER_BATCH
            ):
                chunk = slice(start, stop)
                probe_rows = order[
                    concat_ranges(bounds[groups[chunk]], n_probes[chunk])
                ]
                yield probe_rows, removed[chunk].repeat(n_probes[chunk]), added[
                    chunk
                ].repeat(n_probes[chunk])

    def _verified(self, probes: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply each candidate edit at every position of the removed letter and look up the result.

        Comparing against all words with the matching vector would be quadratic in the number of
        anagrams.
        """
        letters = probes.letters
        axes = probes.axes(self._alphabet).astype(np.int32)
        is_deletion = probes.length > self._words.length
        if is_deletion:
            # Deleting either of two identical adjacent letters gives the same word.
            axes[:, 1:][letters[:, 1:] == letters[:, :-1]] = -1
            partial_hashes = np.zeros(letters.shape, np.uint64)
            partial_hashes[:, 1:] += np.cumsum(letters[:, :-1] * self._weights, axis=1)
            partial_hashes[:, :-1] += np.cumsum(
                (letters[:, 1:] * self._weights)[:, ::-1], axis=1
            )[:, ::-1]
        else:
            partial_hashes = (letters @ self._weights)[
                :, None
            ] - letters * self._weights
        for probe_rows, removed, added in self._candidates(probes):
            candidates, positions = np.nonzero(
                axes.take(probe_rows, axis=0) == removed[:, None]
            )
            hashes = partial_hashes[probe_rows[candidates], positions]
            if not is_deletion:
                hashes += (
                    self._alphabet[added[candidates] - 1] * self._weights[positions]
                )
            slots = lookup_sorted(self._hashes, hashes)
            hits = np.flatnonzero(slots >= 0)
            probe_rows = probe_rows[candidates[hits]]
            match_rows = self._rows[slots[hits]]
            positions = positions[hits]
            probe_letters = letters[probe_rows]
            match_letters = self._words.letters[match_rows]
            if is_deletion:
                probe_letters = probe_letters[
                    np.arange(probes.length) != positions[:, None]
                ].reshape(match_letters.shape)
            if (
                is_match := (probe_letters != match_letters).sum(axis=1)
                == 1 - is_deletion
            ).any():
                yield probe_rows[is_match], match_rows[is_match]
