"""Detect keys shared between documents, scaling to trillions of keys in a few shuffles.

Each block of documents emits claims, which record that a document contains a key (`name`) at a
range of positions. Claims are deduplicated within the block first, so each key is sent once per
block regardless of its frequency. All keys for a bucket are packed into one row, and the response
is one status byte per key. The metadata needed to decode the responses is carried in a message
that the block addresses to itself.

An all-to-all exchange between blocks and buckets would make the row count quadratic in the corpus
size, and a hot key would reach a single bucket from every block. Keys are therefore routed in
multiple hops, as in a butterfly network: each bucket receives from a bounded number of senders,
deduplicates their keys, and forwards them to the next hop.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.llm.arrays import change_mask
from spokeline.llm.text import TextBatch, binary_array

MESSAGE_SCHEMA = "block long, bucket long, content binary"

# Claim status: the key is unique to this document (ALONE), is shared and this document has the
# lowest id (FIRST), or also occurs in a document with a lower id (LATER).
ALONE, FIRST, LATER = 0, 1, 2

# Above this fan-out, each row would hold so few keys that an extra hop is cheaper.
FAN_OUT = 1 << 14

_ENTRY_DTYPE = np.dtype([("name", "<u8"), ("doc_id", "<i8"), ("check", "<u8")])


@dataclass(frozen=True)
class Claims:
    """Parallel arrays of 128-bit keys (`names` and `checks`), document ids and position ranges."""

    names: np.ndarray
    checks: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def __add__(self, other: "Claims") -> "Claims":
        return Claims(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )


@dataclass(frozen=True)
class Hop:
    """One stage of routing each key to its final bucket, out of `buckets` in total.

    After this hop, a given key can be in at most `stride` buckets.
    """

    buckets: int
    fan_out: int
    stride: int

    @classmethod
    def first(cls, buckets: int, fan_out: int = FAN_OUT) -> "Hop":
        """Return the first hop for `buckets` blocks. No hop exceeds `fan_out` peers per node."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        num_hops = next(n for n in count(1) if fan_out**n >= buckets)
        balanced_fan_out = next(n for n in count(2) if n**num_hops >= buckets)
        return cls(buckets, balanced_fan_out, balanced_fan_out ** (num_hops - 1))

    def onward(self) -> "Hop":
        """Return the next hop."""
        return Hop(self.buckets, self.fan_out, self.stride // self.fan_out)

    def targets(self, sender: int, keys: np.ndarray) -> np.ndarray:
        """Return the bucket that `sender` routes each key to, non-decreasing in the key."""
        final_buckets = ((keys >> 32) * self.buckets >> 32).astype(np.int64)
        return final_buckets - final_buckets % self.stride + sender % self.stride


def build_claim_messages(
    block: int,
    hop: Hop,
    claims: Claims,
    known_duplicates: tuple[np.ndarray, np.ndarray] = ([], []),
) -> pa.Table:
    """Build a block's outgoing messages. Ranges in `known_duplicates` always resolve to `LATER`."""
    statuses, key_ranks, unique_idx, min_doc_ids = _resolve_first_occurrences(
        claims.names, claims.checks, claims.doc_ids
    )
    known_starts, known_stops = (
        np.array(positions, np.int64) for positions in known_duplicates
    )
    starts = np.append(claims.starts, known_starts)
    stops = np.append(claims.stops, known_stops)
    metadata = _compress_columns(
        np.diff(starts, prepend=0),
        stops - starts,
        np.append(statuses, np.full(len(known_starts), LATER)),
        np.append(key_ranks, np.full(len(known_starts), len(unique_idx))),
    )
    metadata_message = pa.table(
        {"block": [block], "bucket": [-1 - block], "content": [metadata]}
    )
    bucket_messages = _build_bucket_messages(
        block, hop, claims.names[unique_idx], claims.checks[unique_idx], min_doc_ids
    )
    return pa.concat_tables([metadata_message, bucket_messages])


def resolve_claims(messages: DataFrame, hop: Hop, num_partitions: int) -> DataFrame:
    """Return the responses to all messages sent on `hop`.

    Each metadata message has its own negative bucket and passes through unchanged.
    """
    by_bucket = messages.repartition(num_partitions, "bucket").groupBy("bucket")
    if hop.stride == 1:
        return by_bucket.applyInArrow(
            lambda inbox: _build_responses(inbox, None), MESSAGE_SCHEMA
        )
    next_hop = hop.onward()
    forwarded = by_bucket.applyInArrow(
        lambda inbox: _forward_distinct_claims(inbox, next_hop), MESSAGE_SCHEMA
    )
    replies = (
        resolve_claims(forwarded, next_hop, num_partitions)
        .repartition(num_partitions, "block")
        .groupBy("block")
    )
    return by_bucket.cogroup(replies).applyInArrow(_build_responses, MESSAGE_SCHEMA)


def decode_responses(responses: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, stops and corpus-wide statuses of one block's claims."""
    contents = responses.sort_by("bucket")["content"].combine_chunks()
    start_deltas, sizes, local_statuses, key_ranks = _decompress_columns(
        contents[0].as_py(), columns=4
    )
    global_statuses = np.append(TextBatch(contents[1:]).data, ALONE)[key_ranks]
    starts = np.cumsum(start_deltas)
    return starts, starts + sizes, np.maximum(local_statuses, global_statuses)


def _build_bucket_messages(
    sender: int, hop: Hop, keys: np.ndarray, checksums: np.ndarray, doc_ids: np.ndarray
) -> pa.Table:
    """Pack sorted, distinct keys into one row per target bucket."""
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["name"], entries["check"], entries["doc_id"] = keys, checksums, doc_ids
    targets = hop.targets(sender, keys)
    bucket_starts = np.flatnonzero(change_mask(targets))
    contents = binary_array(
        entries.view("u1"),
        np.append(bucket_starts, len(entries)) * _ENTRY_DTYPE.itemsize,
    )
    columns = [
        np.full(len(bucket_starts), sender),
        targets[bucket_starts],
        contents.cast(pa.binary()),
    ]
    return pa.table(columns, ["block", "bucket", "content"])


def _forward_distinct_claims(inbox: pa.Table, hop: Hop) -> pa.Table:
    """Deduplicate a bucket's keys and forward each with its lowest document id."""
    bucket = inbox["bucket"][0].as_py()
    if bucket < 0:
        return inbox[:0]
    entries = TextBatch(inbox["content"].combine_chunks()).data.view(_ENTRY_DTYPE)
    *_, unique_idx, min_doc_ids = _resolve_first_occurrences(
        entries["name"], entries["check"], entries["doc_id"]
    )
    return _build_bucket_messages(
        bucket,
        hop,
        entries["name"][unique_idx],
        entries["check"][unique_idx],
        min_doc_ids,
    )


def _build_responses(inbox: pa.Table, replies: pa.Table | None) -> pa.Table:
    """Replace each key in a bucket's messages with its status, merging the next hop's `replies`."""
    if inbox["bucket"][0].as_py() < 0:
        return inbox
    contents = TextBatch(inbox["content"].combine_chunks())
    entries = contents.data.view(_ENTRY_DTYPE)
    statuses, key_ranks, *_ = _resolve_first_occurrences(
        entries["name"], entries["check"], entries["doc_id"]
    )
    # Treat a key from multiple senders as shared even if they report the same lowest id, because
    # each entry may represent other documents too.
    statuses = np.maximum(statuses, np.bincount(key_ranks)[key_ranks] > 1)
    if replies is not None:
        downstream_statuses = TextBatch(
            replies.sort_by("bucket")["content"].combine_chunks()
        ).data
        statuses = np.maximum(statuses, downstream_statuses[key_ranks])
    responses = binary_array(statuses, contents.offsets // _ENTRY_DTYPE.itemsize)
    return inbox.drop_columns("content").append_column(
        "content", responses.cast(pa.binary())
    )


def _resolve_first_occurrences(
    keys: np.ndarray, checksums: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group claims by key and find the lowest document id in each group.

    Returns the status and dense key rank of each claim, followed by a representative claim index
    and the lowest document id for each distinct key.
    """
    order = np.argsort(keys)
    is_group_start = change_mask(keys[order])
    if (change_mask(checksums[order]) & ~is_group_start).any():
        order = np.lexsort((checksums, keys))
        is_group_start = change_mask(keys[order], checksums[order])
    group_starts = np.flatnonzero(is_group_start)
    ordered_ids = doc_ids[order]
    min_doc_ids = np.minimum.reduceat(ordered_ids, group_starts)
    is_shared = np.maximum.reduceat(ordered_ids, group_starts) > min_doc_ids
    key_ranks = np.empty(len(keys), np.int64)
    key_ranks[order] = np.cumsum(is_group_start) - 1
    return (
        is_shared[key_ranks].view("u1") + (doc_ids > min_doc_ids[key_ranks]),
        key_ranks,
        order[group_starts],
        min_doc_ids,
    )


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit columns, so small values yield long runs of zero bytes."""
    byte_planes = np.stack(columns, axis=1).astype("<i4").view("u1").T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_columns(compressed: bytes, columns: int) -> np.ndarray:
    size = int.from_bytes(compressed[:8])
    byte_planes = np.frombuffer(pa.decompress(compressed[8:], size, "zstd"), "u1")
    return (
        byte_planes.reshape(4 * columns, -1)
        .T.ravel()
        .view("<i4")
        .reshape(-1, columns)
        .T
    )
