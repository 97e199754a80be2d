"""Delivered CSV and GeoPackage files, read in parallel.

Files come as rows of a `file_path`, either with their `file_bytes` or, at any size, without. Each
has a header or catalogue of its own, so tasks only split them into rows of named text values and
raw vertices. Typing, column matching and reprojection are left to Spark.
"""

import io
import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.functions.numbers import parse_integer, parse_number
from spokeline.functions.projection import (
    WGS84_SRID,
    LAMBERT93_SRID,
    bbox_to_degrees,
    reproject,
)
from spokeline.operators.joins import lookup_join
from spokeline.runtime import materialize, repartition_across_cores
from spokeline.sources import decoded
from spokeline.sources.csv_files import read_csv_batches, decode_csv_ranges
from spokeline.sources.decoded import to_record_batches, capture_decode_errors
from spokeline.sources.geopackage import Layer, open_in_memory_db
from spokeline.sources.geopackage_source import ROWS_PER_TASK, GeoPackageSource

CSV, GEOPACKAGE = ".csv", ".gpkg"

# Text that stands for a missing value in a column that otherwise holds numbers.
NULL_MARKERS = ("", "n/a", "na", "nan", "null", "none")


def read_drop_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every file under a folder as `file_path` and `file_bytes`."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        F.col("path").alias("file_path"), F.col("content").alias("file_bytes")
    )


def has_extension(*extensions: str) -> Column:
    """Whether `file_path` ends in one of the extensions, in exactly that case."""
    return F.regexp_extract("file_path", r"\.[^./]*\z", 0).isin(*extensions)


def table_name() -> Column:
    """The lower-cased name of `file_path`, without folder and extension."""
    return F.lower(F.regexp_extract("file_path", r"([^/]*)\.[^./]*\z", 1))


def decode_files(
    files: DataFrame, layer: str | None = None, window: Sequence[float] | None = None
) -> DataFrame:
    """The heading row and the data rows of each file; for a GeoPackage, of `layer` or its first.

    Files without `file_bytes` are read where they lie, large ones by many tasks, and features
    outside a `window` in metres may then be left out. Every file is decoded once. One that cannot
    be read to its end gives only a heading row with the `error`.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                yield from capture_decode_errors(
                    path, _decode_file_batches(path, content.as_py(), layer)
                )

    if "file_bytes" in files.columns:
        contents = repartition_across_cores(
            files.select("file_path", "file_bytes"), "file_path"
        )
        rows = materialize(contents.mapInArrow(decode, decoded.SCHEMA))
    else:
        features = _scan_layers(files.filter(~has_extension(CSV)), layer, window)
        rows = materialize(
            decode_csv_ranges(files.filter(has_extension(CSV))).union(features)
        )
    failed = (
        rows.dropna(subset="error")
        .groupBy("file_path")
        .agg(F.min("error").alias("error"))
    )
    sound = lookup_join(rows, failed.select("file_path"), ["file_path"], how="anti")
    return sound.unionByName(failed, allowMissingColumns=True)


def _decode_file_batches(
    path: str, data: bytes, name: str | None
) -> Iterator[pa.RecordBatch]:
    if path.endswith(CSV):
        yield from read_csv_batches(path, io.BytesIO(data))
        return
    with closing(open_in_memory_db(data)) as database:
        layer = Layer.find(database, name)
        yield from to_record_batches(
            path, chain([layer.heading()], layer.features(database))
        )


def _scan_layers(
    paths: DataFrame,
    layer: str | None,
    window: Sequence[float] | None,
    rows: int = ROWS_PER_TASK,
) -> DataFrame:
    spark = paths.sparkSession
    # Spark looks a data source up in the thread's active session, whichever session is reading.
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(GeoPackageSource)
    options = {"rowsPerTask": rows} | ({"layer": layer} if layer else {})
    if window:
        options["window"] = json.dumps(
            {LAMBERT93_SRID: window, WGS84_SRID: bbox_to_degrees(spark, window)}
        )
    # As for every file source, the names of the files are planned with on the driver.
    names = paths.select("file_path").toArrow()[0].to_pylist()
    return spark.read.format(GeoPackageSource.name()).options(**options).load(names)


def is_data_row() -> Column:
    """Tells a decoded file's data rows from its heading row."""
    return F.col("row_index").isNotNull()


def infer_value_type(text: Column) -> Column:
    """The narrowest Spark type that holds a text value; null if it stands for a missing one."""
    plain = F.lower(F.trim(text))
    return (
        F.when(text.isNull() | plain.isin(*NULL_MARKERS), None)
        .when(parse_integer(plain).isNotNull(), "bigint")
        .when(parse_number(plain).isNotNull(), "double")
        .when(plain.isin("true", "false"), "boolean")
        .otherwise("string")
    )


def cast_attributes(types: Mapping[str, str]) -> list[Column]:
    """Decoded attributes as columns of the given types, null where absent or not of that type."""

    def typed(name: str) -> Column:
        text = F.col("attributes")[name]
        return (
            parse_number(text)
            if types[name] == "double"
            else text.try_cast(types[name])
        )

    return [typed(name).alias(name) for name in types]


def reproject_geometry(target: int) -> Column:
    """A decoded row's geometry, converted from its layer's own system."""
    other = WGS84_SRID if target == LAMBERT93_SRID else LAMBERT93_SRID
    converted = F.when(F.col("srid") == other, reproject("geometry", other, target))
    return converted.otherwise(F.col("geometry")).alias("geometry")


def read_csv_files(files: DataFrame, name: str, types: Mapping[str, str]) -> DataFrame:
    """The rows of all CSV files called `name`, their columns matched by each file's own header."""
    rows = decode_files(
        files.filter(has_extension(CSV) & (table_name() == name.lower()))
    )
    return rows.filter(is_data_row()).select(
        "file_path", "row_index", *cast_attributes(types)
    )


def _select_features(rows: DataFrame, types: Mapping[str, str], srid: int) -> DataFrame:
    fid = F.col("row_index").alias("fid")
    return rows.select(
        "file_path", fid, *cast_attributes(types), reproject_geometry(srid)
    )


def read_layer_files(
    files: DataFrame, layer: str, types: Mapping[str, str], srid: int = WGS84_SRID
) -> DataFrame:
    """The features of `layer` in all GeoPackages that have it, stacked and converted to `srid`."""
    rows = decode_files(files.filter(has_extension(GEOPACKAGE)), layer)
    return _select_features(rows.filter(is_data_row()), types, srid)


def read_large_csv(
    spark: SparkSession, path: str, line_breaks: bool = False, infer_types: bool = True
) -> DataFrame:
    """CSV too large for one task, with one header and lower-cased names.

    This is Spark's own reader and the fastest, but it cannot split files if quoted fields may hold
    `line_breaks`, as `read_csv_files` can. Files whose headers differ fail the job.
    """
    rows = spark.read.csv(
        path,
        header=True,
        inferSchema=infer_types,
        enforceSchema=False,
        escape='"',
        multiLine=line_breaks,
    )
    return rows.toDF(*[name.lower() for name in rows.columns])


def read_large_layers(
    paths: DataFrame,
    layer: str | None,
    types: Mapping[str, str],
    srid: int = WGS84_SRID,
    rows_per_task: int = ROWS_PER_TASK,
    window: Sequence[float] | None = None,
) -> DataFrame:
    """Like `read_layer_files` in a single pass, for files of which an unreadable one fails the job.

    With a `window` in metres, only features whose box touches it are read. For a layer in degrees
    that is the box in degrees around the window.
    """
    rows = _scan_layers(paths, layer, window, rows_per_task)
    failure = F.raise_error(F.concat_ws(": ", "file_path", "error"))
    is_feature = F.when(F.isnull("error"), is_data_row()).otherwise(failure)
    return _select_features(rows.filter(is_feature), types, srid)
