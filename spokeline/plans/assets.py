"""Ingest geographic files from a drop folder into tables and expose them to the marts."""

import re
from collections.abc import Collection, Iterator
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from spokeline.functions.geometry import SHAPE_TYPE, bounds
from spokeline.functions.numbers import parse_number
from spokeline.functions.projection import WGS84_SRID
from spokeline.models import VERSION_KEY, staging
from spokeline.models.dimension import station_dimension
from spokeline.models.geography import version_population
from spokeline.operators.ordering import with_row_number
from spokeline.plans import refresh
from spokeline.runtime import run_concurrently, new_workspace_path, create_small_df
from spokeline.sources.assets import (
    CSV,
    GEOPACKAGE,
    decode_files,
    reproject_geometry,
    has_extension,
    infer_value_type,
    is_data_row,
    table_name,
    cast_attributes,
)
from spokeline.sources.stored import SCHEMAS
from spokeline.sources.warehouse import Table, Warehouse

FILE_REPORT_TABLE = "audit.asset_files"
ROW_INDEX_COLUMN = "row_index"

_GEOMETRY_COLUMN = "geometry"
_TABLES_PER_BATCH = 64


def asset_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table for files named `name`, escaping characters that are unsafe in a path."""
    escaped = re.sub(r"\A_|[^a-z0-9_]", lambda match: f"-{ord(match[0]):x}-", name)
    return warehouse.table(f"assets.{escaped or '-'}")


def load_assets(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load CSV and GeoPackage files, overwriting one table per file name.

    Columns are matched by lower-cased name and geometries are reprojected to WGS84. `row_index`
    numbers each table's rows from 0, ordered by file path and then position in the file, and
    replaces any source column of that name. Returns a per-file load report. Unreadable files are
    skipped without failing the load, so a name with no readable files gets an empty table.
    """
    spark = warehouse.spark
    decoded = decode_files(files.filter(has_extension(CSV, GEOPACKAGE))).withColumns(
        {
            "table_name": table_name(),
            _GEOMETRY_COLUMN: reproject_geometry(WGS84_SRID),
            "part": F.hash(table_name()),
        }
    )
    # Decode once and partition by table, so that loading each table avoids a full scan.
    staging_path = new_workspace_path(spark, "decoded-assets")
    decoded.write.partitionBy("part").parquet(staging_path)
    staged = spark.read.schema(decoded.schema).parquet(staging_path)

    def replace_table(partition: int, name: str, schema: dict[str, str]) -> None:
        spatial_cols = (
            [_GEOMETRY_COLUMN, "geometry_type"]
            if schema.get(_GEOMETRY_COLUMN) == _GEOMETRY_COLUMN
            else []
        )
        attribute_types = {
            column: dtype
            for column, dtype in schema.items()
            if column not in (*spatial_cols, ROW_INDEX_COLUMN)
        }
        table_rows = staged.filter(
            is_data_row() & (F.col("part") == partition) & (F.col("table_name") == name)
        )
        numbered = with_row_number(
            table_rows, ["file_path", ROW_INDEX_COLUMN], "number"
        )
        row_index = (F.col("number") - 1).alias(ROW_INDEX_COLUMN)
        table_df = numbered.select(
            row_index, *cast_attributes(attribute_types), *spatial_cols
        )
        asset_table(warehouse, name).replace(table_df)

    for batch in batched(_infer_table_schemas(staged), _TABLES_PER_BATCH):
        run_concurrently(
            spark, [partial(replace_table, *table_spec) for table_spec in batch]
        )
    return warehouse.rebuild(FILE_REPORT_TABLE, _build_file_report(staged))


def read_asset(warehouse: Warehouse, name: str, schema: str) -> DataFrame:
    """Read an asset table and conform it to the DDL `schema`.

    Missing columns and values that cannot be cast become null. A missing table yields no rows.
    """
    table = asset_table(warehouse, name)
    if not table.exists():
        return create_small_df(warehouse.spark, [], schema)
    df = table.read()
    source_types = dict(df.dtypes)

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name) if field.name in source_types else F.lit(None)
        if source_types.get(field.name) == "string" and field.dataType == DoubleType():
            value = parse_number(value)
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, StructType.fromDDL(schema)))


def read_delivered_sources(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the marts' geographic sources that have an asset table of the same name."""
    return {
        name: read_asset(warehouse, name, SCHEMAS[name])
        for name in ("communes", "commune_population", "population_points")
        if asset_table(warehouse, name).exists()
    }


def publish_dimension_from_files(
    files: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    population_table: str = "pop_survey",
    districts_table: str = "quartiers",
) -> DataFrame:
    """Load `files` and rebuild the station dimension from the population and districts tables.

    Districts, which have `nom` and `numdep` columns, are used in place of communes. Their IDs are
    assigned in name order, so the first by name takes precedence where they overlap. Nearby
    population is rounded to six decimal places.
    """
    load_assets(files, warehouse)
    districts = read_asset(
        warehouse, districts_table, f"nom string, numdep int, geometry {SHAPE_TYPE}"
    )
    order_by = [
        F.asc_nulls_last("nom"),
        F.asc_nulls_last("numdep"),
        F.xxhash64(_GEOMETRY_COLUMN),
    ]
    numbered = with_row_number(districts, order_by, "insee").withColumnRenamed(
        "nom", "nomcom"
    )
    zones = warehouse.rebuild(refresh.COMMUNES, staging.stage_communes(numbered))
    raw_points = read_asset(warehouse, population_table, SCHEMAS["population_points"])
    points = warehouse.rebuild(refresh.POINTS, refresh.arranged_points(raw_points))
    nearby_population = version_population(history, points)
    nearby_population = nearby_population.withColumn(
        "population_500m", F.round("population_500m", 6)
    )
    empty_commune_population = create_small_df(
        warehouse.spark, [], "nomcom string, population double"
    )
    stations = station_dimension(
        history, zones, empty_commune_population, nearby_population
    )
    return warehouse.rebuild(refresh.DIMENSION, stations, VERSION_KEY)


def _common_type(dtypes: Collection[str]) -> str:
    if _GEOMETRY_COLUMN in dtypes:
        return _GEOMETRY_COLUMN
    if set(dtypes) == {"bigint", "double"}:
        return "double"
    return next(iter(dtypes)) if len(dtypes) == 1 else "string"


def _infer_table_schemas(df: DataFrame) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Yield (partition, name, schema) per table, from declared layer types and all CSV values."""
    headers = df.filter(~is_data_row())
    declared_types = headers.select("table_name", F.explode_outer("columns"))
    spatial_types = headers.dropna(subset="srid").select(
        "table_name", *[F.lit(_GEOMETRY_COLUMN)] * 2
    )
    csv_values = df.filter(has_extension(CSV)).select(
        "table_name", F.explode("attributes")
    )
    inferred_types = csv_values.withColumn("value", infer_value_type(F.col("value")))
    all_types = declared_types.union(spatial_types).union(inferred_types)
    column_types = all_types.groupBy("table_name", "key").agg(
        F.collect_set("value").alias("kinds")
    )
    by_table = column_types.groupBy(F.hash("table_name"), "table_name")
    field = F.when(F.isnotnull("key"), F.struct("key", "kinds"))
    for partition, name, fields in by_table.agg(
        F.collect_list(field)
    ).toLocalIterator():
        yield partition, name, {
            column: _common_type(dtypes) for column, dtypes in sorted(fields)
        }


def _build_file_report(df: DataFrame) -> DataFrame:
    spatial_col = F.when(F.isnotnull("srid"), _GEOMETRY_COLUMN)
    column_names = F.array_join(
        F.sort_array(F.array_append(F.map_keys("columns"), spatial_col)), ","
    )
    is_loaded = F.count("error") == 0
    box = bounds(_GEOMETRY_COLUMN)
    return df.groupBy("file_path", "table_name").agg(
        is_loaded.alias("loaded"),
        F.when(is_loaded, F.count("row_index")).alias("row_count"),
        F.max(column_names).alias("column_names"),
        F.min(box.xmin).alias("min_lon"),
        F.min(box.ymin).alias("min_lat"),
        F.max(box.xmax).alias("max_lon"),
        F.max(box.ymax).alias("max_lat"),
        F.max("error").alias("error"),
    )
