"""Read and write a corpus as shard files of Huffman-coded token ids, ordered by document.

Each shard is self-contained and stores all numbers in little-endian order:

    encoded ids   each document starts on a byte boundary
    documents     per document: doc_id, non-null flag, token count, byte count
    checkpoints   per token block: bit offset within its document (uint32)
    code lengths  per token id: one byte, used to rebuild the canonical code
    footer        magic, global token offset, tokens per block, lengths of the four sections

The `manifest` in the output folder is a Parquet table listing the shards. Spark commits it, so it
never references files from failed or duplicate task attempts.
"""

import math
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.arrays import sizes_to_offsets, change_mask
from spokeline.llm.huffman import HuffmanCode, code_lengths
from spokeline.llm.tasks import BroadcastModel, computed_columns, resolve_file_system
from spokeline.llm.text import TextBatch, binary_array, batch_ranges, slices
from spokeline.llm.tokenizing import TokenEncoder
from spokeline.llm.vocabulary import TOKENIZER_SLICE_BYTES
from spokeline.operators.ordering import with_running_totals
from spokeline.runtime import new_workspace_path, get_parallelism

_MAGIC = b"HUFFIDS1"
_FOOTER_FORMAT = "<8s6Q"
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("known", "?"), ("n_tokens", "<u4"), ("n_bytes", "<u4")]
)
_MIN_DOC_ID = -(2**63)
_IDS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    max_code_bits: int = 20,
    block_tokens: int = 256,
    shard_tokens: int = 1 << 27,
) -> None:
    """Write the token ids of each full text, followed by `end_id`, in ascending `doc_id` order.

    All shards share one Huffman code built from corpus-wide token frequencies. A null or empty
    text is written as just `end_id`. Null `doc_id`s sort first, and rows with duplicate `doc_id`s
    are all written, ordered by their encoded bytes. Other columns are ignored. Empty input
    produces an empty manifest. The write fails if `folder` already contains a manifest.
    """
    spark = docs.sparkSession
    encoder = TokenEncoder(tokenizer_path)
    if not 0 <= end_id < encoder.size:
        raise ValueError(f"{end_id} is not an id of {tokenizer_path}")
    staging_path = new_workspace_path(spark, "token-ids")
    _tokenize(docs, encoder, end_id).write.parquet(staging_path, compression="zstd")
    try:
        tokens = spark.read.parquet(staging_path)
        counts = _count_ids(tokens, encoder.dtype, encoder.size)
        code = HuffmanCode(code_lengths(counts, max_code_bits), block_tokens)
        first_doc_ids, shard_starts = _plan_shards(
            tokens, int(counts.sum()), shard_tokens
        )
        plan = BroadcastModel(spark, (code, first_doc_ids, shard_starts))
        dtype = encoder.dtype
        encoded = tokens.mapInArrow(
            lambda batches: _encode_documents(batches, dtype, *plan.value[:2]),
            "shard int, doc_id long, n_tokens long, coded binary, checkpoints binary",
        )
        partitioned = encoded.repartitionById(max(len(shard_starts), 1), "shard")
        manifest = partitioned.sortWithinPartitions("doc_id", "coded").mapInArrow(
            lambda batches: _write_shards(
                batches, folder, plan.value[0], plan.value[2]
            ),
            "shard int, file string, start long, n_documents long, n_tokens long, n_bytes long",
        )
        manifest.write.parquet(f"{folder}/manifest")
    finally:
        file_system, path = resolve_file_system(staging_path)
        file_system.delete_dir(path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token shards as one row per document with `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the total token count of all preceding documents. `ids` holds little-endian uint32
    values, compatible with `numpy.frombuffer` and most data loaders.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["file"].to_pylist():
                yield from read_shard(f"{folder}/{file_name}")

    shards = manifest.select("shard", "file").repartitionById(
        max(manifest.count(), 1), "shard"
    )
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_shard(location: str) -> Iterator[pa.RecordBatch]:
    """Yield the documents of one shard file in batches of about a million tokens."""
    file_system, path = resolve_file_system(location)
    with file_system.open_input_file(path) as file:
        file.seek(max(file.size() - struct.calcsize(_FOOTER_FORMAT), 0))
        footer = file.read()
        if not footer.startswith(_MAGIC):
            raise ValueError(f"{location} is not a complete token shard")
        _, shard_start, block_tokens, encoded_size, *section_sizes = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        file.seek(encoded_size)
        documents, checkpoints, lengths = (
            np.frombuffer(file.read(size), dtype)
            for size, dtype in zip(
                section_sizes, (_DOCUMENT_DTYPE, "<u4", "u1"), strict=True
            )
        )
        code = HuffmanCode(lengths, block_tokens)
        sizes = documents["n_tokens"].astype(np.int64)
        token_offsets = sizes_to_offsets(sizes)
        byte_offsets = sizes_to_offsets(documents["n_bytes"])
        block_offsets = sizes_to_offsets(code.blocks_of(sizes))
        for start, stop in batch_ranges(sizes, _IDS_PER_READ):
            doc_slice = slice(start, stop)
            ids = code.decode(
                file.read_at(
                    int(byte_offsets[stop] - byte_offsets[start]),
                    int(byte_offsets[start]),
                ),
                byte_offsets[start : stop + 1] - byte_offsets[start],
                checkpoints[block_offsets[start] : block_offsets[stop]],
                sizes[doc_slice],
            )
            doc_ids = pa.array(
                documents["doc_id"][doc_slice].copy(),
                mask=~documents["known"][doc_slice],
            )
            packed_ids = binary_array(ids, 4 * sizes_to_offsets(sizes[doc_slice])).cast(
                pa.binary()
            )
            yield pa.record_batch(
                [
                    doc_ids,
                    shard_start + token_offsets[doc_slice],
                    sizes[doc_slice],
                    packed_ids,
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def _tokenize(docs: DataFrame, encoder: TokenEncoder, end_id: int) -> DataFrame:
    broadcast_encoder = BroadcastModel(docs.sparkSession, encoder)

    def tokenize(texts: pa.Array) -> dict:
        # Disable tokenizer threading because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, bounds = broadcast_encoder.value.encode(texts)
        ids = np.insert(ids, bounds[1:], end_id)
        sizes = np.diff(bounds) + 1
        return {
            "n_tokens": sizes,
            "ids": binary_array(ids, ids.itemsize * sizes_to_offsets(sizes)),
        }

    token_cols = computed_columns(
        "text", "n_tokens long, ids binary", tokenize, TOKENIZER_SLICE_BYTES
    )
    return docs.withColumns(token_cols).select(
        F.col("doc_id").cast("long"), *token_cols
    )


def _count_ids(tokens: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id, using memory bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in slices(batch["ids"]):
                id_counts += np.bincount(
                    TextBatch(chunk).data.view(dtype), minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(id_counts), "seen": id_counts[id_counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, seen long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _plan_shards(
    tokens: DataFrame, total_tokens: int, shard_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `doc_id` and the global token offset of each shard."""
    shard_tokens = min(
        shard_tokens,
        math.ceil(max(total_tokens, 1) / get_parallelism(tokens.sparkSession)),
    )
    doc_sizes = tokens.groupBy(
        F.coalesce("doc_id", F.lit(_MIN_DOC_ID)).alias("doc_id")
    ).agg(F.sum("n_tokens").alias("n_tokens"))
    start = F.col("reached") - F.col("n_tokens")
    running_totals = with_running_totals(doc_sizes, ["doc_id"], {"reached": "n_tokens"})
    shards = running_totals.groupBy(start - start % shard_tokens).agg(
        F.min("doc_id").alias("first_id"), F.min(start).alias("start")
    )
    plan = shards.toArrow().sort_by("start")
    return plan["first_id"].to_numpy(), plan["start"].to_numpy()


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    dtype: np.dtype,
    code: HuffmanCode,
    first_doc_ids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in batch_ranges(
            batch["n_tokens"].to_numpy(), _IDS_PER_READ // 4
        ):
            doc_ids, sizes, ids = (
                batch[start:stop].select(["doc_id", "n_tokens", "ids"]).columns
            )
            block_offsets = sizes_to_offsets(code.blocks_of(sizes.to_numpy()))
            data, byte_offsets, checkpoints = code.encode(
                TextBatch(ids).data.view(dtype), sizes.to_numpy()
            )
            shard_ids = (
                first_doc_ids.searchsorted(
                    doc_ids.fill_null(_MIN_DOC_ID).to_numpy(), "right"
                )
                - 1
            )
            encoded = binary_array(data, byte_offsets).cast(pa.binary())
            packed_checkpoints = binary_array(
                checkpoints.astype("<u4"), 4 * block_offsets
            ).cast(pa.binary())
            yield pa.record_batch(
                [
                    shard_ids.astype(np.int32),
                    doc_ids,
                    sizes,
                    encoded,
                    packed_checkpoints,
                ],
                ["shard", "doc_id", "n_tokens", "coded", "checkpoints"],
            )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    code: HuffmanCode,
    shard_starts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for shard_id, group in groupby(_split_by_shard(batches), itemgetter(0)):
        file_name = f"shard-{shard_id:06}-{uuid.uuid4().hex}.ids"
        shard_start = int(shard_starts[shard_id])
        stats = _write_shard(
            map(itemgetter(1), group), folder, file_name, code, shard_start
        )
        manifest_row = {
            "shard": np.int32(shard_id),
            "file": file_name,
            "start": shard_start,
            **stats,
        }
        yield pa.RecordBatch.from_pylist([manifest_row])


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(change_mask(shard_ids)), len(shard_ids)]
        ):
            yield int(shard_ids[start]), batch[start:stop]


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    file_name: str,
    code: HuffmanCode,
    shard_start: int,
) -> dict[str, int]:
    file_system, path = resolve_file_system(folder)
    file_system.create_dir(path)
    index_chunks, checkpoints = [], []
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        for batch in batches:
            encoded, doc_index = TextBatch(batch["coded"]), np.empty(
                len(batch), _DOCUMENT_DTYPE
            )
            file.write(encoded.data)
            doc_index["doc_id"] = batch["doc_id"].fill_null(0)
            doc_index["known"] = batch["doc_id"].is_valid()
            doc_index["n_tokens"], doc_index["n_bytes"] = batch["n_tokens"], np.diff(
                encoded.offsets
            )
            index_chunks.append(doc_index)
            checkpoints.append(TextBatch(batch["checkpoints"]).data.tobytes())
        documents = np.concatenate(index_chunks)
        sections = [documents.tobytes(), b"".join(checkpoints), code.lengths.tobytes()]
        footer = struct.pack(
            _FOOTER_FORMAT,
            _MAGIC,
            shard_start,
            code.block,
            file.tell(),
            *map(len, sections),
        )
        file.write(b"".join([*sections, footer]))
        n_tokens = int(documents["n_tokens"].sum())
        return {
            "n_documents": len(documents),
            "n_tokens": n_tokens,
            "n_bytes": file.tell(),
        }
