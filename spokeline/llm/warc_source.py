"""The `warc` Spark data source for web archives, with predicate pushdown on header columns."""

import heapq
import io
import math
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.llm.tasks import resolve_file_system
from spokeline.llm.warc_format import WarcRecord, read_records, serialize_record

# WARC fields with a dedicated column. All others go in the `headers` map, with lowercase keys.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = f"""
    {", ".join(f"{column} string" for column in FIELDS)}, content_length long,
    http_status int, http_content_type string, headers map<string, string>,
    payload binary, file string"""

_FILE_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1024

# Extractors for the columns that support predicate pushdown, cheapest first.
_HEADER_COLUMNS: dict[str, Callable[[WarcRecord], Any]] = {
    **{
        column: lambda record, name=field.lower(): record.fields.get(name)
        for column, field in FIELDS.items()
    },
    "content_length": lambda record: record.length,
    "http_status": lambda record: record.http[0],
    "http_content_type": lambda record: record.http[1].get("content-type"),
}
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    payloads: bool = True,
) -> DataFrame:
    """Read one archive, or all `.warc` and `.warc.gz` files under a directory, using `SCHEMA`.

    Predicates on header columns in `where` are evaluated before the payload is read. If `payloads`
    is false, no payload is read and the column is null. Missing fields are null and an empty
    directory yields no rows. A corrupt archive raises an error naming the file, rather than
    silently dropping records.
    """
    register(spark)
    options = {
        "payloads": payloads,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    records = (
        spark.read.format(WarcSource.name()).options(**options).load(path).where(where)
    )
    # Spark caches one reader per load, along with the last predicates pushed into it. This filter
    # acts as a pushdown barrier, so one query's predicates cannot leak into another.
    return records.where(F.spark_partition_id() >= 0)


def write_warc(
    records: DataFrame, output_dir: str, *, file_bytes: int = _FILE_BYTES
) -> None:
    """Append gzipped archives of about `file_bytes` each to a directory.

    Missing `SCHEMA` columns default to null. A row with an `http_status` is written as an HTTP
    response with `payload` as its body. Line breaks in a field are percent-encoded. Files become
    visible only when all tasks have succeeded.
    """
    register(records.sparkSession)
    columns = [
        (F.col(f.name) if f.name in records.columns else F.lit(None))
        .cast(f.dataType)
        .alias(f.name)
        for f in StructType.fromDDL(SCHEMA)
    ]
    writer = records.select(*columns).write.format(WarcSource.name()).mode("append")
    writer.option("fileBytes", file_bytes).save(output_dir)


def register(spark: SparkSession) -> None:
    """Register `format("warc")` with the session and enable predicate pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves formats through the calling thread's active session, which a new thread lacks.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    """Data source for WARC archives.

    Read options: `payloads`, `partitionBytes`, `minPartitions`. Write options: `fileBytes`, `level`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives can only be appended")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    """Reads whole files, bin-packed into partitions of similar size."""

    def __init__(self, options: Mapping[str, str], schema: pa.Schema):
        self._location = options["path"]
        self._schema = schema
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._partition_bytes = int(options.get("partitionBytes", _FILE_BYTES))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._predicates: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._predicates = [
            f
            for name in _HEADER_COLUMNS
            for f in filters
            if _predicate_column(f) == name
        ]
        return [f for f in filters if _predicate_column(f) not in _HEADER_COLUMNS]

    def partitions(self) -> list[ds.InputPartition]:
        archives = sorted(self._archives(), key=lambda file: (-file.size, file.path))
        partitions_by_size = math.ceil(
            sum(file.size for file in archives) / self._partition_bytes
        )
        num_partitions = (
            min(max(partitions_by_size, self._min_partitions), len(archives)) or 1
        )
        bins = [(0, index, []) for index in range(num_partitions)]
        for file in archives:
            size, index, files = bins[0]
            files.append((file.path, file.size))
            heapq.heapreplace(bins, (size + file.size, index, files))
        return [ds.InputPartition(files) for _, _, files in bins]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(self._rows(*file) for file in partition.value):
            rows.append(row)
            buffered_bytes += len(row["payload"] or b"") + _ROW_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, path = resolve_file_system(self._location)
        if (file_info := filesystem.get_file_info(path)).is_file:
            return [file_info]
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            f
            for f in entries
            if f.is_file and f.path.lower().endswith((".warc", ".warc.gz"))
        ]

    def _rows(self, path: str, size: int) -> Iterator[dict]:
        mapped_fields = {field.lower() for field in FIELDS.values()} | {
            "content-length"
        }
        with resolve_file_system(self._location)[0].open_input_file(path) as raw_file:
            try:
                for record in read_records(io.BufferedReader(raw_file, 1 << 20), size):
                    if all(
                        _evaluate_predicate(predicate, record)
                        for predicate in self._predicates
                    ):
                        row = {
                            name: extract(record)
                            for name, extract in _HEADER_COLUMNS.items()
                        }
                        extra_headers = [
                            item
                            for item in record.fields.items()
                            if item[0] not in mapped_fields
                        ]
                        payload = record.payload() if self._payloads else None
                        yield row | {
                            "headers": extra_headers,
                            "payload": payload,
                            "file": path,
                        }
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def _predicate_column(predicate: ds.Filter) -> str:
    return (
        _predicate_column(predicate.child)
        if isinstance(predicate, ds.Not)
        else predicate.attribute[0]
    )


def _evaluate_predicate(predicate: ds.Filter, record: WarcRecord) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where comparing with null yields None."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, record)
        return None if child_result is None else not child_result
    value = _HEADER_COLUMNS[predicate.attribute[0]](record)
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    return _COMPARISONS[type(predicate)](value, predicate.value)


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes files with a temporary suffix that readers ignore, then renames them on commit."""

    _UNFINISHED = ".open"

    def __init__(self, options: Mapping[str, str]):
        self._location = options["path"]
        self._file_bytes = int(options.get("fileBytes", _FILE_BYTES))
        self._level = int(options.get("level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = resolve_file_system(self._location)
        filesystem.create_dir(output_dir)
        chunks = (
            batch[start : start + 256]
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        paths = []
        for first_member in members:
            paths.append(f"{output_dir}/{uuid.uuid4().hex}.warc.gz{self._UNFINISHED}")
            with filesystem.open_output_stream(paths[-1], buffer_size=1 << 20) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = resolve_file_system(self._location)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(self._UNFINISHED))

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _ = resolve_file_system(self._location)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)

    def _member(self, row: dict) -> bytes:
        block = row["payload"] or b""
        if row["http_status"] is not None:
            row["content_type"] = "application/http; msgtype=response"
            content_type = " ".join((row["http_content_type"] or "").split())
            content_type_header = (
                f"Content-Type: {content_type}\r\n" if content_type else ""
            )
            block = (
                f"HTTP/1.1 {row['http_status']} \r\n{content_type_header}\r\n".encode()
                + block
            )
        fields = [(field, row[column]) for column, field in FIELDS.items()]
        return serialize_record(fields + (row["headers"] or []), block, self._level)
