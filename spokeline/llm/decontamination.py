"""Detect benchmark contamination in training documents.

Benchmark items are indexed with BM25, and every passage of every document is run as a query. Items
that score high enough are then verified by the n-gram overlap of their question and answer with the
passage. Matching ignores case and punctuation.

A partial quote of a long item gets a low BM25 score, so a second index holds the items split into
excerpts of half the minimum quote length. Any such quote contains at least one complete excerpt,
regardless of where it starts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    coverage_mask,
    sizes_to_segment_ids,
    lookup_sorted,
    concat_ranges,
)
from spokeline.llm.retrieval import Bm25Index, CollectionStats
from spokeline.llm.tasks import BroadcastModel, computed_columns
from spokeline.llm.text import Spans, terms
from spokeline.operators.ordering import with_running_totals
from spokeline.runtime import materialize

MAX_INDEX_BYTES = 8 << 20

# Maximum terms per index entry, and the step between passages. Passages are sliding windows of
# twice this length, so any quoted entry is fully contained in at least one passage.
_STRIDE = 64
_ITEM_OVERHEAD_BYTES = 64
_LEAKS_TYPE = """array<struct<
    item_id long, score double, question_overlap double, answer_overlap double>>"""


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for reporting a benchmark item as leaked.

    An item is a candidate if a passage reaches `min_score` times the item's BM25 score against
    itself. A term is matched if it is part of an n-gram of `gram_terms` terms that also occurs in
    the passage. An item has leaked if at least `min_share` of its question or answer is matched,
    and the matches total at least `min_terms` terms or cover the whole item. An item shorter than
    `gram_terms` must match as a single phrase, with the answer directly following the question.

    Regardless of score and overlap ratios, an item has also leaked if `run_terms` consecutive terms
    match. This run may span the question and the answer.
    """

    min_score: float = 0.5
    gram_terms: int = 5
    min_share: float = 0.7
    min_terms: int = 10
    run_terms: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.run_terms <= _STRIDE:
            raise ValueError(f"run_terms must be from 1 to {_STRIDE}")

    def sections(self, parts: tuple[np.ndarray, ...]) -> list[np.ndarray]:
        """Split an item into main index entries, merging question and answer if either is short."""
        if min(map(len, parts)) < self.min_terms:
            parts = (np.concatenate(parts),)
        non_empty = (part for part in parts if len(part))
        return [
            entry
            for p in non_empty
            for entry in np.array_split(p, math.ceil(len(p) / _STRIDE))
        ]

    def excerpts(self, parts: tuple[np.ndarray, ...]) -> list[np.ndarray]:
        """Split an item into short entries so any `run_terms` consecutive terms contain one."""
        item_terms = np.concatenate(parts)
        size = (self.run_terms + 1) // 2
        if len(item_terms) < self.run_terms:
            return []
        return [
            item_terms[start : start + size]
            for start in range(0, len(item_terms) - size + 1, size)
        ]


def to_completion_items(passages: DataFrame) -> DataFrame:
    """Convert plain `text` items to completion tasks, using the last third as the answer."""
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size(words) * 2 / 3).cast("int")
    return passages.filter(F.col("text").isNotNull()).select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, question_length), " ").alias(
            "answer"
        ),
    )


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Scan each full text and add `leaks`, sorted by `item_id`, and a `contaminated` flag.

    `items` must have `item_id`, `question` and `answer`. A null question or answer is treated as
    empty and gets a null overlap. Identical items are deduplicated; distinct items with the same id
    or a null id are reported separately. Null and empty texts are never contaminated, and neither
    is any text if `items` is empty. Empty input gives empty output, and existing columns with the
    output names are overwritten. A leak's `score` is that of the item's best-scoring entry, so it
    is 1 whenever one of its excerpts is quoted in full.

    Documents are not shuffled. Each index holds about `index_bytes` of item text, which bounds the
    data collected and broadcast. Larger benchmarks are sharded and take one pass over the documents
    per shard. Sharding does not affect scores, because BM25 statistics are computed over all items.
    """
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_TYPE).alias("leaks")
    )
    for shard_id, detector in enumerate(_build_detectors(items, config, index_bytes)):
        df = materialize(df) if shard_id else df
        shard_leaks = _leaks_column(BroadcastModel(docs.sparkSession, detector))
        df = df.withColumn("leaks", F.concat("leaks", shard_leaks))
    passthrough = F.col("row").dropFields("leaks", "contaminated").alias("row")
    return df.select(passthrough, "leaks").select(
        "row.*",
        F.sort_array("leaks").alias("leaks"),
        (F.size("leaks") > 0).alias("contaminated"),
    )


def _leaks_column(detector: BroadcastModel) -> Column:
    return computed_columns(
        "row.text",
        f"leaks {_LEAKS_TYPE}",
        lambda texts: {"leaks": detector.value.leaks(texts)},
    )["leaks"]


def _build_detectors(
    items: DataFrame, config: OverlapConfig, index_bytes: int
) -> Iterator["_Detector"]:
    """Yield one detector per item shard, using benchmark-wide document frequencies."""
    text_columns = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("question", "answer")
    ]
    items = items.select(F.col("item_id").cast("long"), *text_columns).distinct()
    shards = _shard_items(items, index_bytes)
    if len(shards) <= 1:
        yield from (_Detector(shard.toArrow(), config) for shard in shards)
        return
    entry_stats = materialize(_main_entry_stats(items, config))
    term = F.explode("terms").alias("term")
    num_entries, mean_size = entry_stats.agg(F.count("*"), F.avg("size")).first()
    doc_freqs = materialize(entry_stats.select(term).groupBy("term").count())
    for shard in shards:
        shard_freqs = doc_freqs.join(
            _main_entry_stats(shard, config).select(term), "term", "semi"
        ).toArrow()
        hashes, order = np.unique(
            shard_freqs["term"].to_numpy().view(np.uint64), return_index=True
        )
        collection = CollectionStats(
            num_entries, mean_size, hashes, shard_freqs["count"].to_numpy()[order]
        )
        yield _Detector(shard.toArrow(), config, collection)


def _main_entry_stats(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the `size` and distinct `terms` of each main index entry."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if sections := [
                s for parts in _parts(pa.table(batch)) for s in config.sections(parts)
            ]:
                distinct_terms = [
                    np.unique(section).view(np.int64) for section in sections
                ]
                yield pa.record_batch(
                    {"size": list(map(len, sections)), "terms": distinct_terms}
                )

    return items.mapInArrow(compute_stats, "size long, terms array<long>")


def _shard_items(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    item_bytes = (
        F.octet_length("question") + F.octet_length("answer") + _ITEM_OVERHEAD_BYTES
    )
    num_shards = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / index_bytes)
    if num_shards <= 1:
        return [items] * num_shards
    cumulative = materialize(
        with_running_totals(items, items.columns, {"reached": item_bytes})
    )
    shard_id = F.floor((F.col("reached") - item_bytes) / index_bytes)
    return [
        cumulative.filter(shard_id == shard).drop("reached")
        for shard in range(num_shards)
    ]


class _Retriever:
    """A BM25 index over item entries, queried with document passages."""

    def __init__(
        self,
        entries: list[list[np.ndarray]],
        min_score: float,
        window_overlap: int,
        collection: CollectionStats | None = None,
    ):
        """Build the index. Passages span `_STRIDE + window_overlap` terms.

        Requires at least one entry.
        """
        # Sort by length: similar lengths have similar impact scores, keeping block-max bounds tight.
        pairs = [
            (item, entry)
            for item, item_entries in enumerate(entries)
            for entry in item_entries
        ]
        items, sorted_entries = zip(*sorted(pairs, key=lambda pair: len(pair[1])))
        sizes = np.array(list(map(len, sorted_entries)))
        self._index = Bm25Index(
            np.concatenate(sorted_entries), sizes, collection=collection
        )
        self._item_of = np.array(items)
        self._min_score = min_score
        self._reach = window_overlap

    def hits(self, words: Spans, hashes: np.ndarray) -> Iterator[tuple]:
        """Return `((text, item), score, start, stop)` for each matching passage and entry.

        `start` and `stop` delimit the passage and its surrounding context, in terms.
        """
        passage_counts = -(-words.counts // _STRIDE)
        term_ids = self._index.term_ids(hashes)
        in_vocab = np.flatnonzero(term_ids >= 0)
        text_ids = words.owners[in_vocab]
        window, offset = np.divmod(in_vocab - words.bounds[text_ids], _STRIDE)
        passage_ids = sizes_to_offsets(passage_counts)[text_ids] + window
        in_overlap = (window > 0) & (offset < self._reach)
        passages, entries, scores = self._index.search(
            np.append(passage_ids, passage_ids[in_overlap] - 1),
            np.append(term_ids[in_vocab], term_ids[in_vocab][in_overlap]),
            self._min_score,
        )
        texts = sizes_to_segment_ids(passage_counts)[passages]
        passage_starts = (
            words.bounds[texts] + concat_ranges(0, passage_counts)[passages] * _STRIDE
        )
        starts = np.maximum(passage_starts - _STRIDE, words.bounds[texts])
        stops = np.minimum(passage_starts + 3 * _STRIDE, words.bounds[texts + 1])
        return zip(zip(texts, self._item_of[entries]), scores, starts, stops)


class _Detector:
    def __init__(
        self,
        items: pa.Table,
        config: OverlapConfig,
        collection: CollectionStats | None = None,
    ):
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        self._overlap = config
        self._ids = items["item_id"].to_pylist()
        self._parts = _parts(items)
        self._retrievers = []
        if any(sections := list(map(config.sections, self._parts))):
            self._retrievers.append(
                _Retriever(sections, config.min_score, _STRIDE, collection)
            )
        if any(excerpts := list(map(config.excerpts, self._parts))):
            # A score of 1.0 requires every term of an entry, so collection statistics are not needed.
            self._retrievers.append(_Retriever(excerpts, 1.0, config.run_terms // 2))

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's leaks as `(item_id, score, question_overlap, answer_overlap)`."""
        leaks = [[] for _ in range(len(texts))]
        words = terms(texts)
        hashes = words.hashes()
        for (text, item), (score, start, stop) in self._retrieve(words, hashes).items():
            if overlaps := self._verify(self._parts[item], hashes[start:stop]):
                leaks[text].append((self._ids[item], min(score, 1.0), *overlaps))
        return leaks

    def _retrieve(self, words: Spans, hashes: np.ndarray) -> dict[tuple, tuple]:
        """Map each `(text, item)` candidate to its best score and the range spanning its hits."""
        hits = {}
        for retriever in self._retrievers:
            for key, *hit in retriever.hits(words, hashes):
                score, start, stop = hits.get(key, hit)
                hits[key] = max(score, hit[0]), min(start, hit[1]), max(stop, hit[2])
        return hits

    def _verify(
        self, parts: tuple[np.ndarray, ...], passage: np.ndarray
    ) -> list[float | None]:
        """Return the question and answer overlap ratios for a leak, or an empty list otherwise."""
        passage_ngrams = cache(lambda size: np.sort(_ngram_hashes(passage, size)))

        def count_matched_terms(
            part: np.ndarray, size: int = self._overlap.gram_terms
        ) -> int:
            size = min(size, len(part))
            match_starts = np.flatnonzero(
                lookup_sorted(passage_ngrams(size), _ngram_hashes(part, size)) >= 0
            )
            return int(
                coverage_mask(match_starts, match_starts + size, len(part)).sum()
            )

        item_terms = np.concatenate(parts)
        if len(item_terms) < self._overlap.gram_terms and not count_matched_terms(
            item_terms
        ):
            return []
        match_counts = [count_matched_terms(part) for part in parts]
        overlaps = [
            count / len(part) if len(part) else None
            for count, part in zip(match_counts, parts)
        ]
        has_min_terms = sum(match_counts) >= min(
            self._overlap.min_terms, sum(map(len, parts))
        )
        max_overlap = max(overlap or 0 for overlap in overlaps)
        if has_min_terms and max_overlap >= self._overlap.min_share:
            return overlaps
        return (
            overlaps if count_matched_terms(item_terms, self._overlap.run_terms) else []
        )


def _parts(items: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return list(zip(_term_hashes(items["question"]), _term_hashes(items["answer"])))


def _term_hashes(texts: pa.ChunkedArray) -> list[np.ndarray]:
    words = terms(texts.combine_chunks())
    hashes = words.hashes()
    return [hashes[start:stop] for start, stop in pairwise(words.bounds)]


def _ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    starts = np.arange(len(hashes) - size + 1)
    return RollingHash(hashes)(starts, starts + size)
