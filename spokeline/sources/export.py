"""Write and read geographic layers as folders of GeoParquet 1.1 files for GIS tools.

The specification requires metadata in each file's footer, which Spark's writer cannot add. Tasks
therefore write their own files with Arrow, and Spark reads them back as regular Parquet.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.functions.geometry import Box, bounds
from spokeline.functions.projection import WGS84_SRID
from spokeline.functions.wkb import point_wkb, shape_from_wkb, shape_wkb
from spokeline.operators.joins import lookup_join
from spokeline.runtime import (
    ROW_GROUP_ROWS,
    use_job_settings,
    limit,
    materialize,
    repartition_across_cores,
)
from spokeline.sources.coordinate_systems import PROJJSON
from spokeline.sources.files import (
    resolve_file_system,
    list_files,
    open_file,
    replacing_folder,
)

_MARKER_FILE = "_LAYER"
_ROW_GROUP_BYTES = 64 * 1024 * 1024
_FILE_METADATA_SCHEMA = (
    "_file string, _column string, srid int, file_bounds array<double>"
)


def export_layer(features_df: DataFrame, folder: str, srid: int) -> DataFrame:
    """Overwrite `folder` with `features_df` as GeoParquet and return the exported layer.

    `geometry` must be a point or a multipolygon. Each file's metadata records the geometry column,
    type, CRS and bounds. A `bbox` column lets readers prune row groups with spatial filters. The
    layer is written to a staging folder and swapped in by `replacing_folder`, so a failed export
    preserves the previous one.
    """
    spark = features_df.sparkSession
    is_point = isinstance(features_df.schema["geometry"].dataType, StructType)
    bbox = Box.at("geometry.x", "geometry.y") if is_point else bounds("geometry")
    is_finite = F.greatest(*map(F.abs, bbox)) < float("inf")
    layer_df = features_df.withColumns(
        {
            "geometry": (point_wkb if is_point else shape_wkb)("geometry"),
            "srid": F.lit(srid),
            "bbox": F.when(
                is_finite, F.struct(*[v.alias(k) for k, v in bbox.columns("").items()])
            ),
        }
    ).withMetadata("geometry", {"encoding": "WKB", "crs": f"EPSG:{srid}"})
    schema = to_arrow_schema(layer_df.schema)
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": ["Point" if is_point else "MultiPolygon"],
        "crs": PROJJSON[srid],
        "covering": {"bbox": {bound: ["bbox", bound] for bound in Box._fields}},
    }
    with replacing_folder(spark, folder, _MARKER_FILE) as staging_dir, use_job_settings(
        spark
    ):

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            row_groups = _iter_row_groups(batches, rows_per_group)
            if (first_group := next(row_groups, None)) is not None:
                _write_file(
                    staging_dir,
                    TaskContext.get().partitionId(),
                    first_group,
                    row_groups,
                    column_metadata,
                )
                yield pa.record_batch({"files": [1]})

        rows_per_group = limit(spark, ROW_GROUP_ROWS)
        if not layer_df.mapInArrow(write_partition, "files long").count():
            _write_file(staging_dir, 0, schema.empty_table(), iter(()), column_metadata)
    return spark.read.schema(layer_df.schema).parquet(folder).drop("bbox")


def read_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Read a GeoParquet folder, lowercasing column names and decoding the WKB into `geometry`.

    Each row includes the `srid` (EPSG code) and `file_bounds` from its file's metadata. The job
    fails if any file is not WKB-encoded GeoParquet.
    """
    schema = to_arrow_schema(StructType.fromDDL(_FILE_METADATA_SCHEMA))

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(_read_geo_metadata, batch[0].to_pylist())), schema
            )

    files_df = repartition_across_cores(list_files(spark, folder), "file_path")
    metadata_df = materialize(files_df.mapInArrow(read_footers, _FILE_METADATA_SCHEMA))
    geometry_columns = metadata_df.agg(F.collect_set("_column")).first()[0]
    if len(geometry_columns) != 1:
        raise ValueError(
            f"{folder} is not one layer: its geometry columns are {geometry_columns}"
        )
    raw_df = spark.read.parquet(folder)
    attribute_columns = raw_df.drop(*geometry_columns, "srid", "bbox").columns
    features_df = raw_df.select(
        *[F.col(f"`{name}`").alias(name.lower()) for name in attribute_columns],
        shape_from_wkb(geometry_columns[0]).alias("geometry"),
        F.regexp_replace("_metadata.file_path", "^[^/]*/+", "").alias("_file"),
    )
    return lookup_join(features_df, metadata_df, ["_file"]).drop("_file", "_column")


def _iter_row_groups(
    batches: Iterator[pa.RecordBatch], rows_per_group: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= rows_per_group
            or sum(b.nbytes for b in buffer) >= _ROW_GROUP_BYTES
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_file(
    folder: str,
    partition_id: int,
    row_group: pa.Table,
    remaining_groups: Iterator,
    column_metadata: dict,
) -> None:
    """Write to a hidden temporary file and rename it, so that task retries are idempotent."""
    filesystem, path = resolve_file_system(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    group_bboxes = []
    with pq.ParquetWriter(
        temp_path, row_group.schema, filesystem=filesystem, store_schema=False
    ) as writer:
        while row_group is not None:
            writer.write_table(row_group)
            if len(row_bboxes := row_group["bbox"].drop_null()):
                bound_values = zip(row_bboxes.type.names, row_bboxes.flatten())
                group_bboxes.append(
                    [
                        pc.min_max(values)[name[1:]].as_py()
                        for name, values in bound_values
                    ]
                )
            row_group = next(remaining_groups, None)
        if group_bboxes:
            bound_values = zip((min, min, max, max), zip(*group_bboxes))
            column_metadata = {
                **column_metadata,
                "bbox": [agg(values) for agg, values in bound_values],
            }
        geo_metadata = {
            "version": "1.1.0",
            "primary_column": "geometry",
            "columns": {"geometry": column_metadata},
        }
        writer.add_key_value_metadata({"geo": json.dumps(geo_metadata)})
    filesystem.move(temp_path, f"{path}/part-{partition_id:05d}.parquet")


def _read_geo_metadata(path: str) -> dict:
    with open_file(path) as file:
        footer = pq.read_metadata(file).metadata or {}
    if b"geo" not in footer:
        raise ValueError(f"{path} is not GeoParquet")
    geo_metadata = json.loads(footer[b"geo"])
    column_metadata = geo_metadata["columns"][geo_metadata["primary_column"]]
    # GeoParquet defaults to OGC:CRS84, which is longitude and latitude on WGS 84.
    crs_code = (
        (column_metadata.get("crs", PROJJSON[WGS84_SRID]) or {})
        .get("id", {})
        .get("code")
    )
    srid = {
        "CRS84": WGS84_SRID,
        **{str(known_srid): known_srid for known_srid in PROJJSON},
    }.get(str(crs_code))
    if column_metadata["encoding"] != "WKB" or srid is None:
        raise ValueError(f"{path} has an unsupported encoding or coordinate system")
    return {
        "_file": path.partition("/")[2].lstrip("/"),
        "_column": geo_metadata["primary_column"],
        "srid": srid,
        "file_bounds": column_metadata.get("bbox"),
    }
