"""Cross-document substring deduplication using recompression.

Documents are partitioned into blocks once, and three Spark passes run over the blocks. Between
passes, blocks emit hashes as *claims*, which are resolved across the corpus to find the documents
that share each hash:

1. Parse the texts and emit claims for two kinds of symbol. If a *long* symbol occurs in an earlier
   document, every window inside it is a duplicate. A window's *core* is the symbol with the widest
   context inside it; equal windows have equal cores, so a window with a unique core is unique too.
2. Emit claims for the few windows that the first pass left undecided.
3. Remove the duplicates.

Duplicates are always confirmed by comparing 128 hash bits.
"""

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokeline.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    change_mask,
    coverage_mask,
    mix64,
    segment_sums,
)
from spokeline.llm.claims import (
    ALONE,
    FAN_OUT,
    LATER,
    MESSAGE_SCHEMA,
    Claims,
    Hop,
    build_claim_messages,
    decode_responses,
    resolve_claims,
)
from spokeline.llm.recompression import max_rank_per_window, recompress
from spokeline.llm.tasks import release_freed_memory
from spokeline.llm.text import Spans, TextBatch, binary_array
from spokeline.runtime import materialize, get_parallelism

BLOCK_BYTES = 3 << 20

_BLOCKS_PER_TASK = 16
_ROW_BYTES = 64
_LONG_SYMBOL_WINDOWS = 4
_RESULT_SCHEMA = """
    text string, n_words long, n_removed long,
    removed_spans array<struct<first_word long, n_words long>>"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    *,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs under a lower `doc_id`.

    Words are delimited by ASCII whitespace and compared without normalization, and matching uses
    the original input. Whitespace following a removed span is removed with it; everything else is
    unchanged. Adds `n_words`, `n_removed` and `removed_spans`, whose word indices are zero-based.

    A null text stays null and has no words. Duplicates within a document, or between rows with the
    same `doc_id`, are kept. Rows with a null `doc_id` are left unchanged and never cause removals.
    A text larger than `block_bytes` is parsed whole, in a correspondingly larger block. Empty input
    gives empty output, and input columns with the same names as result columns are overwritten.

    Each block or bucket exchanges hashes with at most `fan_out` others. This does not affect the
    results.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = F.struct("*").dropFields(*result_schema.names).alias("row")
    corpus = docs.select(F.col("doc_id").cast("long"), "text", passthrough)
    blocked_docs, n_blocks = assign_blocks(corpus, block_bytes)
    n_partitions = max(get_parallelism(spark), math.ceil(n_blocks / _BLOCKS_PER_TASK))
    hop = Hop.first(n_blocks, fan_out)
    # All passes read the same columns, so Spark shuffles the texts once and reuses that exchange.
    blocks = blocked_docs.repartition(n_partitions, "block").groupBy("block")

    def run_pass(
        messages: DataFrame, step: Callable, schema: StructType | str
    ) -> DataFrame:
        responses = (
            resolve_claims(messages, hop, n_partitions)
            .repartition(n_partitions, "block")
            .groupBy("block")
        )
        return blocks.cogroup(responses).applyInArrow(
            lambda rows, block_responses: step(
                _Block(rows, window, hop), *decode_responses(block_responses)
            ),
            schema,
        )

    symbol_claims = blocks.applyInArrow(
        lambda rows: _Block(rows, window, hop).claim_symbols(), MESSAGE_SCHEMA
    )
    window_claims = run_pass(symbol_claims, _Block.claim_windows, MESSAGE_SCHEMA)
    deduplicated = run_pass(
        window_claims,
        _Block.cut_repeats,
        StructType([blocked_docs.schema["row"], *result_schema]),
    )
    return deduplicated.select("row.*", *result_schema.names)


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each row to a `block` of about `block_bytes` that is stable across recomputation.

    Rows are hash-partitioned on id and text, unless the duplicates of one row would overflow a
    block. In that case they are distributed by position and materialized, since a task retry might
    number them differently. Returns the DataFrame and the number of blocks.
    """
    row_hash = F.xxhash64("doc_id", "text")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    by_hash = docs.select(row_hash.alias("lot"), row_bytes.alias("size")).groupBy("lot")
    group_sizes = by_hash.agg(
        F.sum("size").alias("all"), (F.sum("size") - F.max("size")).alias("repeats")
    )
    total_bytes, max_duplicate_bytes = group_sizes.agg(
        F.sum("all"), F.max("repeats")
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil((total_bytes or 0) / block_bytes), parallelism)
    if (max_duplicate_bytes or 0) <= block_bytes:
        return (
            docs.select(F.pmod(row_hash, F.lit(n_blocks)).alias("block"), "*"),
            n_blocks,
        )
    block_by_position = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)
    )
    return materialize(docs.select(block_by_position.alias("block"), "*")), n_blocks


class _Block:
    """A block of documents, sorted identically in every pass. Windows are indexed by first word."""

    def __init__(self, rows: pa.Table, window: int, hop: Hop):
        release_freed_memory()
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = rows["block"][0].as_py()
        self._window = window
        self._hop = hop

    def claim_symbols(self) -> pa.Table:
        """Pass 1: build claim messages for long symbols and window cores."""
        empty = np.zeros(0, np.int64)
        long_spans = [(empty.view(np.uint64), empty, empty)]
        contexts = [(empty, empty)]
        for symbols in recompress(self._hashes, self._words.bounds):
            long_symbols = symbols[
                symbols.stops - symbols.starts >= _LONG_SYMBOL_WINDOWS * self._window
            ]
            long_spans.append(
                (long_symbols.names, long_symbols.starts, long_symbols.stops)
            )
            # Wider contexts are more selective, but fit in so few windows that there would be too
            # many distinct cores.
            ctx_starts = symbols.context_starts
            ctx_stops = symbols.context_stops
            narrow_idx = np.flatnonzero(
                (3 * (ctx_stops - ctx_starts) <= 2 * self._window) & (ctx_starts >= 0)
            )
            contexts.append((ctx_starts[narrow_idx], ctx_stops[narrow_idx]))
        hashes, starts, stops = map(np.concatenate, zip(*long_spans, strict=True))
        long_claims = self._claims(
            hashes, self._check(starts, stops), starts, stops - self._window + 1
        )
        core_claims = self._cores(*map(np.concatenate, zip(*contexts, strict=True)))
        return build_claim_messages(self._number, self._hop, long_claims + core_claims)

    def claim_windows(
        self, starts: np.ndarray, stops: np.ndarray, status: np.ndarray
    ) -> pa.Table:
        """Pass 2: build claim messages for the windows that are still undecided."""
        # A core claim covers at most `window` windows, while a long symbol always covers more.
        is_long = stops - starts > self._window
        is_duplicate = is_long & (status == LATER)
        is_candidate = ~is_long & (status != ALONE)
        n_words = len(self._words)
        window_starts = np.flatnonzero(
            coverage_mask(starts[is_candidate], stops[is_candidate], n_words)
            & ~coverage_mask(starts[is_duplicate], stops[is_duplicate], n_words)
        )
        word_ranges = window_starts, window_starts + self._window
        claims = self._claims(
            self._name(*word_ranges),
            self._check(*word_ranges),
            window_starts,
            window_starts + 1,
        )
        return build_claim_messages(
            self._number, self._hop, claims, (starts[is_duplicate], stops[is_duplicate])
        )

    def cut_repeats(
        self, starts: np.ndarray, stops: np.ndarray, status: np.ndarray
    ) -> pa.Table:
        """Pass 3: remove the duplicate windows and return the result rows."""
        texts = self._rows["text"].combine_chunks()
        is_duplicate = status == LATER
        words = TextBatch(texts).words()
        is_removed = coverage_mask(
            starts[is_duplicate], stops[is_duplicate] + self._window - 1, len(words)
        )
        boundaries = np.append(
            np.flatnonzero(change_mask(is_removed, words.owners)), len(words)
        )
        removed_idx = np.flatnonzero(is_removed[boundaries[:-1]])
        span_starts = boundaries[removed_idx]
        span_stops = boundaries[removed_idx + 1]
        spans = pa.StructArray.from_arrays(
            [
                span_starts - words.bounds[words.owners[span_starts]],
                span_stops - span_starts,
            ],
            ["first_word", "n_words"],
        )
        return pa.table(
            {
                "row": self._rows["row"],
                "text": pc.if_else(
                    texts.is_valid(),
                    _remove_word_ranges(words, span_starts, span_stops),
                    None,
                ),
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.bounds),
                "removed_spans": pa.ListArray.from_arrays(
                    span_starts.searchsorted(words.bounds), spans
                ),
            }
        )

    def _cores(self, ctx_starts: np.ndarray, ctx_stops: np.ndarray) -> Claims:
        """Build one claim per run of up to `window` consecutive windows with the same core.

        A window without a core uses its own hash instead.
        """
        widths = np.minimum(ctx_stops - ctx_starts, 255).astype(np.uint64)
        ranks = (
            widths << np.uint64(56)
            | self._name(ctx_starts, ctx_stops.clip(max=len(self._words))) >> 8
        )
        windows = self._words.windows(self._window)
        cores = max_rank_per_window(
            ctx_starts, ctx_stops, ranks, self._window, len(self._words)
        )[windows]
        coreless_windows = windows[cores == 0]
        cores[cores == 0] = self._name(
            coreless_windows, coreless_windows + self._window
        )
        is_run_start = change_mask(cores, self._words.owners[windows])
        offset_in_run = windows - np.maximum.accumulate(
            np.where(is_run_start, windows, 0)
        )
        claim_idx = np.flatnonzero(offset_in_run % self._window == 0)
        starts = windows[claim_idx]
        sizes = np.diff(claim_idx, append=len(windows))
        hashes = mix64(cores[claim_idx])
        return self._claims(hashes, np.zeros_like(hashes), starts, starts + sizes)

    def _claims(
        self,
        hashes: np.ndarray,
        check_hashes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Claims:
        doc_ids = self._rows["doc_id"].drop_null().to_numpy()
        return Claims(
            hashes, check_hashes, doc_ids[self._words.owners[starts]], starts, stops
        )

    @cached_property
    def _words(self) -> Spans:
        """The words of the documents with a non-null `doc_id`. Null ids sort last."""
        n_non_null = len(self._rows) - self._rows["doc_id"].null_count
        return TextBatch(self._rows["text"][:n_non_null].combine_chunks()).words()

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self._words.hashes()

    @cached_property
    def _name(self) -> RollingHash:
        return RollingHash(self._hashes)

    @cached_property
    def _check(self) -> RollingHash:
        return RollingHash(self._words.hashes(seed=1))


def _remove_word_ranges(
    words: Spans, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return the texts with the given word ranges and their trailing whitespace removed."""
    texts = words.texts
    text_ends = texts.offsets[words.owners[starts] + 1]
    byte_starts = words.starts[starts]
    byte_stops = np.minimum(np.append(words.starts, len(texts.data))[stops], text_ends)
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_stops]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    offset_shifts = sizes_to_offsets(byte_stops - byte_starts)[
        starts.searchsorted(words.bounds)
    ]
    return binary_array(texts.data[keep_mask], texts.offsets - offset_shifts).cast(
        pa.string()
    )
