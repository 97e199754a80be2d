"""Shared storage helpers: list and rename files with Hadoop, and open them in tasks with Arrow."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from spokeline.runtime import get_parallelism, session_defaults, create_small_df

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or Hadoop URI to an Arrow file system and a path within it."""
    if not location.startswith("/"):
        location = re.sub("^s3[an]:", "s3:", location).replace(" ", "%20")
    return fs.FileSystem.from_uri(location)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access, so byte ranges can be read without fetching all of it."""
    filesystem, path = resolve_file_system(location)
    return filesystem.open_input_file(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each `file_path` at or under `path`, including empty files, without opening any."""
    # By default, Spark launches one listing task per subfolder, up to 10,000 at a time.
    with session_defaults(
        spark, {_LISTING_PARALLELISM_KEY: str(get_parallelism(spark))}
    ):
        files_df = (
            spark.read.format("binaryFile").options(recursiveFileLookup=True).load(path)
        )
    return create_small_df(spark, zip(files_df.inputFiles()), "file_path string")


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, which resolves the same in every process."""
    return _resolve_hadoop_path(spark, location)[1].toString()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())


@contextmanager
def replacing_folder(spark: SparkSession, folder: str, marker: str) -> Iterator[str]:
    """Yield a staging folder that replaces `folder` if the block succeeds.

    The previous folder is kept alongside it as `_superseded-*` for a retention policy to clean up.
    The `marker` file identifies folders created by this function. An existing folder without it
    raises `FileExistsError`.
    """
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    staging_dir, backup_dir = (
        f"{parent}/{prefix}-{name}-{uuid.uuid4().hex[:16]}"
        for prefix in ("_draft", "_superseded")
    )
    (filesystem, target), hadoop_path = (
        _resolve_hadoop_path(spark, folder),
        spark._jvm.org.apache.hadoop.fs.Path,
    )
    if filesystem.exists(target) and not filesystem.exists(hadoop_path(target, marker)):
        raise FileExistsError(f"{folder} exists and is not an earlier export")
    filesystem.mkdirs(hadoop_path(staging_dir))
    yield staging_dir
    filesystem.createNewFile(hadoop_path(staging_dir, marker))
    is_target_available = not filesystem.exists(target) or filesystem.rename(
        target, hadoop_path(backup_dir)
    )
    if not (
        is_target_available and filesystem.rename(hadoop_path(staging_dir), target)
    ):
        raise OSError(f"could not put the new folder in place at {folder}")
