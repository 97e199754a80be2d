"""Following a growing folder of saved responses, so that every file is read once.

Responses lie at any depth under `information` and `status`, named as `sources.feeds.read_responses`
says. A file must appear there whole, for instance by being renamed into place.

Spark's file stream would list, log and remember every name on the driver, and give a task only a
few dozen small files. Here tasks list and read them, and the names seen so far are a table.
"""

from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.operators.incremental import conform_to_schema
from spokeline.operators.ordering import with_row_number
from spokeline.runtime import (
    materialize_with_metrics,
    get_parallelism,
    create_small_df,
    repartition_across_cores,
)
from spokeline.sources.feeds import FEEDS, Feed, response_columns
from spokeline.sources.files import resolve_file_system, qualify_path
from spokeline.sources.warehouse import LOADS_PER_COMPACTION, Table, Warehouse

# At most this many files have to be read again after an interruption.
FILES_PER_BATCH = 250_000

_FEED_PATH_PATTERN = f"(?s).*/({'|'.join(feed.name for feed in FEEDS)})/"
_INBOX_SCHEMA = (
    "feed string, doc_id long, extracted_at timestamp, payload string, file_path string"
)
_LISTING_SCHEMA = "name string, file_path string, size long, saved_at long"
_SEEN_LABEL = "seen"
_URI_SAFE_CHARACTERS = "/:@!$&'()*+,;="
_ENTRIES_AT_ONCE, _BODIES_AT_ONCE = 10_000, 64
_BYTES_PER_TASK = 128 * 1024 * 1024


def collect_responses(
    folder: str,
    warehouse: Warehouse,
    job: str,
    run_id: int,
    files_per_batch: int = FILES_PER_BATCH,
) -> dict[Feed, DataFrame]:
    """Return, per feed, the documents from all files not delivered to an earlier run of `job`.

    Documents are staged in the job's inbox table in batches and returned together, so file
    timestamps cannot affect the load order. Retrying the same `run_id` after an interruption returns
    them again without rereading their files, along with any that have arrived since. If several new
    files hold the same document, only one is read. Downstream loads drop any later duplicates.
    """
    spark = warehouse.spark
    label = f"run{run_id}"
    schema = StructType.fromDDL(_INBOX_SCHEMA)
    inbox = warehouse.table(f"state.{job}_inbox").pinned()
    folder = qualify_path(spark, folder)
    seen_paths = inbox.scan(inbox.folders(), schema).select("file_path")
    unseen = _files_to_documents(_list_response_files(spark, folder)).join(
        seen_paths.hint("merge"), "file_path", "anti"
    )
    new_files, metrics = materialize_with_metrics(
        _flag_duplicates(unseen), n=F.count("*"), size=F.sum("size")
    )
    batches = [new_files] if metrics["n"] else []
    if metrics["n"] > files_per_batch:
        numbered = with_row_number(
            new_files, ["feed", "doc_id", "is_first", "file_path"], "number"
        )
        batches = [
            numbered.where(
                F.col("number").between(offset + 1, offset + files_per_batch)
            )
            for offset in range(0, metrics["n"], files_per_batch)
        ]
    for batch in batches:
        num_partitions = max(
            get_parallelism(spark), metrics["size"] // len(batches) // _BYTES_PER_TASK
        )
        documents = _load_payloads(
            batch.repartition(num_partitions, "file_path"), folder
        )
        new_folders = inbox.write(conform_to_schema(documents, schema), label=label)
        inbox.publish(_get_retained_folders(inbox, label, schema) + new_folders, schema)
    inbox.compact(LOADS_PER_COMPACTION)
    documents = inbox.scan(inbox.folders(label=label), schema)
    return {
        feed: documents.where(F.col("feed") == feed.name).drop("feed") for feed in FEEDS
    }


def _get_retained_folders(inbox: Table, label: str, schema: StructType) -> list[str]:
    """Return this run's folders plus those of earlier runs, rewritten to hold only file paths."""
    retained = inbox.folders(label=label) + inbox.folders(label=_SEEN_LABEL)
    if earlier_folders := sorted(set(inbox.folders()) - set(retained)):
        paths = inbox.scan(earlier_folders, schema).select("file_path")
        retained += inbox.write(conform_to_schema(paths, schema), label=_SEEN_LABEL)
    return retained


def _list_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """List non-hidden JSON files, scanning subfolders in parallel. `name` is relative to `folder`."""
    file_system, root = resolve_file_system(folder)
    root = root.rstrip("/")

    def list_entries(parent: str, recursive: bool) -> Iterator[tuple]:
        for entry in file_system.get_file_info(fs.FileSelector(root + parent)):
            base_name = entry.base_name
            name = f"{parent}/{entry.base_name}"
            if base_name.startswith(".") or (
                base_name.startswith("_") and "=" not in base_name
            ):
                continue
            if entry.type == fs.FileType.Directory:
                yield from (
                    list_entries(name, recursive)
                    if recursive
                    else [(name, None, None, None)]
                )
            elif entry.is_file and base_name.endswith(".json"):
                uri = quote(folder + name, _URI_SAFE_CHARACTERS)
                yield name, uri, entry.size, (entry.mtime_ns or 0) // 10**6

    def expand_folders(listing: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            entries = (
                e
                for r in rows
                for e in (list_entries(r[0], recursive) if r[1] is None else [r])
            )
            for chunk in batched(entries, _ENTRIES_AT_ONCE):
                yield pa.record_batch(
                    [list(column) for column in zip(*chunk)], schema=schema
                )

        schema = to_arrow_schema(listing.schema)
        return listing.mapInArrow(expand_batches, listing.schema)

    feed_folders = expand_folders(
        create_small_df(spark, [("", None, None, None)], _LISTING_SCHEMA),
        recursive=False,
    )
    return expand_folders(
        repartition_across_cores(expand_folders(feed_folders, recursive=False), "name"),
        recursive=True,
    )


def _files_to_documents(files: DataFrame) -> DataFrame:
    feed = F.regexp_extract("file_path", _FEED_PATH_PATTERN, 1)
    stub_columns = {
        "file_modification_time": F.timestamp_millis("saved_at"),
        "value": F.lit(""),
    }
    responses = files.where(feed != "").withColumns(stub_columns)
    return responses.select(feed.alias("feed"), *response_columns(), "name", "size")


def _flag_duplicates(documents: DataFrame) -> DataFrame:
    """Add `is_first`. Empty responses are rejected individually and never count as duplicates."""
    is_empty = F.col("size") == 0
    window = Window.partitionBy("feed", "doc_id", is_empty).orderBy("file_path")
    return documents.withColumn(
        "is_first", is_empty | (F.row_number().over(window) == 1)
    )


def _load_payloads(documents: DataFrame, folder: str) -> DataFrame:
    """Read the listed files. Duplicates are only recorded as seen, with a null `feed`."""
    file_system, root = resolve_file_system(folder)

    def read_payload(name: str | None) -> bytes:
        if name is None:
            return b""
        with file_system.open_input_stream(
            root.rstrip("/") + name, compression=None
        ) as file:
            return file.read()

    def append_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BODIES_AT_ONCE):
                chunk = batch.slice(start, _BODIES_AT_ONCE)
                payloads = pa.array(
                    map(read_payload, chunk["name"].to_pylist()), pa.binary()
                )
                yield chunk.append_column("payload", payloads)

    masked_columns = [
        F.when(F.col("is_first"), F.col(name)).alias(name) for name in ("feed", "name")
    ]
    selected = documents.select(*masked_columns, "doc_id", "extracted_at", "file_path")
    return selected.mapInArrow(
        append_payloads, f"{selected.schema.toNullable().toDDL()}, payload binary"
    )
