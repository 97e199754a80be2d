"""Parquet tables with atomic commits.

Overwriting a Parquet folder exposes partial data and loses the old rows if the job fails. Jobs
therefore use write-audit-publish: Spark writes to a new folder, key uniqueness is checked on those
files, and a small versioned manifest lists the folders that now make up the table. A job that fails
before committing its manifest leaves the table unchanged, and a commit fails if its version already
exists (optimistic concurrency control).
"""

import json
import math
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from copy import copy
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from spokeline.runtime import run_concurrently, use_job_settings, new_workspace_path
from spokeline.sources.layout import parquet_writer, station_time_sort_keys

DAY_COLUMN = "day_date"
FILE_BYTES = 128 * 1024 * 1024

# Jobs that load frequently compact a day partition once it has this many small folders.
LOADS_PER_COMPACTION = 12

_FOLDER_PATTERN = rf"load=[^/]+(?:/{DAY_COLUMN}=[^/]+)?"

# A local rename can overwrite its target, so the manifest existence check and rename need a lock.
_PUBLISH_LOCK = threading.Lock()


class ConcurrentWriteError(OSError):
    """Raised when a commit is rejected because another job changed the table after it was read."""


class DuplicateKeyError(ValueError):
    """Raised when a write is rejected because its rows contain duplicate keys."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` with an example key if `df` is not unique on `keys`."""
    duplicates = df.groupBy(*keys).count().filter(F.col("count") > 1)
    example = duplicates.agg(F.first(F.to_json(F.struct("*")))).first()[0]
    if example is not None:
        raise DuplicateKeyError(f"({', '.join(keys)}) is not unique: {example}")


class Table:
    """A versioned Parquet table at `path`. `by_day` partitions a new table by `day_date`."""

    def __init__(self, spark: SparkSession, path: str, by_day: bool = False):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._last_seen = self._ignored_versions = 0
        self._is_pinned, self._own_folders = False, set()
        self.by_day = self._note().get("by_day", by_day)

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been published."""
        return self.version() > self._ignored_versions

    def afresh(self) -> "Table":
        """Return a handle that ignores existing versions, for a full refresh.

        Other readers see the old rows until this handle publishes.
        """
        table = Table(self.spark, self.path, self.by_day)
        table._ignored_versions = self.version()
        return table

    def pinned(self) -> "Table":
        """Return a handle that reads the current snapshot and can only commit on top of it."""
        if self._is_pinned:
            return self
        self.version()
        table = copy(self)
        table._is_pinned = True
        return table

    def folders(
        self, days: Collection[date] | None = None, label: str | None = None
    ) -> list[str]:
        """Return the table's data folders, optionally filtered by `days` and `label`."""
        folders = [f"{self.path}/{name}" for name in self._note()["folders"]]
        folders = [
            folder for folder in folders if label in (None, _parse_load_label(folder))
        ]
        return (
            folders
            if days is None
            else [folder for folder in folders if _parse_partition_day(folder) in days]
        )

    def count_files(self, folders: Iterable[str]) -> int:
        """Count the data files in `folders`."""
        patterns = (self._hadoop_path(f"{folder}/*.parquet") for folder in folders)
        return sum(len(self._files.globStatus(pattern)) for pattern in patterns)

    def days(self) -> set[date]:
        """Return the partition days that contain rows."""
        return get_partition_days(self.folders())

    def progress(self, writer: str) -> int:
        """Return the progress committed by `writer`, such as its last batch id, or -1 if none."""
        return self._note()["progress"].get(writer, -1)

    def schema(self) -> StructType:
        """Return the published schema."""
        schema = self._note()["schema"]
        if schema is None:
            raise FileNotFoundError(f"no table is published at {self.path}")
        return StructType.fromJson(schema)

    def has_written(self, column: str) -> bool:
        """Return whether any data file may contain `column`, even if it has since been dropped."""
        return column.lower() in self._note()["written_columns"]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.scan(self.folders(days), self.schema())

    def read_since(self, version: int) -> DataFrame:
        """Read only the folders published after `version`.

        The result includes all rows added since, plus older rows that were rewritten or compacted.
        """
        old_folders = {f"{self.path}/{name}" for name in self._note(version)["folders"]}
        return self.scan(
            [folder for folder in self.folders() if folder not in old_folders],
            self.schema(),
        )

    def replace(
        self,
        df: DataFrame,
        unique: Sequence[str] = (),
        progress: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and read it back. Fails on duplicate `unique` keys."""
        table = self.pinned()
        table.publish(table.write(df, unique), df.schema, progress)
        return table.read()

    def append(self, df: DataFrame, progress: Mapping[str, int] | None = None) -> None:
        """Append `df`, which must have the same columns as the table."""
        table = self.pinned()
        table.publish(table.folders() + table.write(df), df.schema, progress)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date],
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the partitions for `days` with `df`, leaving other partitions untouched."""
        table = self.pinned()
        retained = [
            folder
            for folder in table.folders()
            if _parse_partition_day(folder) not in days
        ]
        table.publish(retained + table.write(df), df.schema, progress)

    def compact(self, min_folders: int = 1, file_bytes: int = FILE_BYTES) -> None:
        """Compact the small files left by frequent loads, within each day and label.

        A day is rewritten only if at least `min_folders` of its folders have small files and the
        file count would decrease. Compacted rows are verified by checksum before being published.
        """
        table, groups = self.pinned(), defaultdict(list)
        for folder in table.folders():
            groups[
                _parse_load_label(folder), self.by_day and _parse_partition_day(folder)
            ].append(folder)
        merge_tasks, stale_folders = [], set()
        for folders in (
            group for group in groups.values() if len(group) >= min_folders
        ):
            sizes = {folder: self._size(folder) for folder in folders}
            small_folders = [
                f for f in folders if 4 * sizes[f] < file_bytes * self.count_files([f])
            ]
            target_files = math.ceil(sum(map(sizes.get, small_folders)) / file_bytes)
            if (
                len(small_folders) >= min_folders
                and self.count_files(small_folders) > target_files
            ):
                merge_tasks.append(partial(table._merge, small_folders, target_files))
                stale_folders.update(small_folders)
        if merge_tasks:
            merged_folders = chain.from_iterable(
                run_concurrently(self.spark, merge_tasks)
            )
            table.publish(
                sorted({*table.folders(), *merged_folders} - stale_folders),
                table.schema(),
            )

    def _merge(self, folders: list[str], num_files: int) -> list[str]:
        df = self.scan(folders, self.schema())
        merged_folders = self.write(
            df.coalesce(num_files), label=_parse_load_label(folders[0])
        )
        if compute_checksum(self.scan(merged_folders, df.schema)) != compute_checksum(
            df
        ):
            raise OSError(f"merging {folders} changed their rows")
        return merged_folders

    def discard_own_superseded(self) -> None:
        """Delete the folders written by this handle that the table no longer references."""
        for folder in self._own_folders - set(self.folders()):
            self._files.delete(self._hadoop_path(folder), True)
            self._own_folders.remove(folder)

    def superseded(self) -> list[str]:
        """Return the folders the table no longer references, for a retention policy to remove."""
        pattern = f"{self.path}/load=*" + (f"/{DAY_COLUMN}=*" if self.by_day else "")
        active_folders = {self._qualified(folder) for folder in self.folders()}
        statuses = self._files.globStatus(self._hadoop_path(pattern)) or []
        return sorted(
            {status.getPath().toString() for status in statuses} - active_folders
        )

    def write(
        self, df: DataFrame, unique: Sequence[str] = (), label: str = "rows"
    ) -> list[str]:
        """Write and audit `df` without publishing it, and return the staged folders."""
        load_path = f"{self.path}/load={label}-{uuid.uuid4().hex[:16]}"
        if self.by_day and (sort_keys := station_time_sort_keys(df.columns)):
            df = df.sortWithinPartitions(*sort_keys)
        with use_job_settings(df.sparkSession):
            parquet_writer(df).save(
                load_path, partitionBy=DAY_COLUMN if self.by_day else None
            )
        folders = [load_path]
        if self.by_day:
            partitions = self._files.globStatus(
                self._hadoop_path(f"{load_path}/{DAY_COLUMN}=*")
            )
            folders = [
                f"{load_path}/{status.getPath().getName()}" for status in partitions
            ]
        self._own_folders.update(folders)
        if unique:
            require_unique(self.scan(folders, df.schema), unique)
        return folders

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given folders of the table, whether or not they are published."""
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema)
        if self.by_day:
            return (
                reader.option("basePath", self.path)
                .parquet(*folders)
                .select(*schema.names)
            )
        return reader.parquet(*folders)

    def publish(
        self,
        folders: Sequence[str],
        schema: StructType,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically commit `folders` as the next version, together with writers' `progress`."""
        table = self.pinned()
        previous = table._note()
        relative_paths = [folder.removeprefix(f"{self.path}/") for folder in folders]
        inherited_columns = (
            previous["written_columns"]
            if set(relative_paths) & set(previous["folders"])
            else []
        )
        manifest = {
            "folders": relative_paths,
            "by_day": self.by_day,
            "schema": schema.jsonValue(),
            "written_columns": sorted(
                {*inherited_columns, *map(str.lower, schema.names)}
            ),
            "progress": {**previous["progress"], **(progress or {})},
        }
        temp_path = self._hadoop_path(
            f"{self.path}/_published/draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        manifest_path = self._note_path(table._last_seen + 1)
        with _PUBLISH_LOCK:
            if self._files.exists(manifest_path) or not self._files.rename(
                temp_path, manifest_path
            ):
                raise ConcurrentWriteError(
                    f"another job has changed {self.path}; run this again"
                )
        table._last_seen += 1

    def _size(self, folder: str) -> int:
        return self._files.getContentSummary(self._hadoop_path(folder)).getLength()

    def _qualified(self, folder: str) -> str:
        path = self._hadoop_path(folder)
        return path.getFileSystem(self._files.getConf()).makeQualified(path).toString()

    def _note_path(self, version: int):
        return self._hadoop_path(f"{self.path}/_published/{version:010d}.json")

    def version(self) -> int:
        """Return the latest manifest version, or the snapshot's version if pinned.

        Versions are consecutive from 1, so an exponential search finds the latest in a few probes.
        """
        step = 0 if self._is_pinned else 1
        while step:
            if self._files.exists(self._note_path(self._last_seen + step)):
                self._last_seen, step = self._last_seen + step, step * 2
            else:
                step //= 2
        return self._last_seen

    def _note(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if version <= self._ignored_versions:
            return {
                "folders": [],
                "schema": None,
                "written_columns": [],
                "progress": {},
            }
        stream = self._files.open(self._note_path(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def compute_checksum(df: DataFrame) -> Row:
    """Return the row count and the sum of the row hashes."""
    columns = [
        F.map_entries(df[i]) if isinstance(field.dataType, MapType) else df[i]
        for i, field in enumerate(df.schema)
    ]
    return df.agg(
        F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    ).first()


def source_folder_column() -> Column:
    """Return each scanned row's source folder, relative to the table's `path`."""
    return F.regexp_extract("_metadata.file_path", f"/({_FOLDER_PATTERN})/[^/]+$", 1)


def _parse_load_label(folder: str) -> str:
    return folder.rpartition("/load=")[2].partition("/")[0].rpartition("-")[0]


def _parse_partition_day(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def get_partition_days(folders: Iterable[str]) -> set[date]:
    """Return the partition days of the given folders of a day-partitioned table."""
    return set(map(_parse_partition_day, folders))


class Warehouse:
    """A directory of tables, each named `layer.model` and stored at `layer/model`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def empty(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared workspace."""
        return cls(spark, new_workspace_path(spark, purpose))

    def path(self, name: str) -> str:
        """Return the storage path of the table `layer.model`."""
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str, by_day: bool = False) -> Table:
        """Return a handle to the table `layer.model`, which need not exist yet."""
        return Table(self.spark, self.path(name), by_day)

    def expose(self, name: str, df: DataFrame) -> DataFrame:
        """Register `df` as the temporary view `layer_model` in this session."""
        df.createOrReplaceTempView(name.replace(".", "_"))
        return df

    def rebuild(
        self, name: str, df: DataFrame, unique: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, register it as a temporary view and return its new contents."""
        return self.expose(name, self.table(name).replace(df, unique))
