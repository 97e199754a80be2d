"""Tests that stored tables are copied with bounded rows per task, regardless of file size."""

from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spokeline.plans import ingestion
from spokeline.runtime import BATCH_TARGET_ROWS, session_defaults
from spokeline.sources.layout import parquet_writer
from spokeline.sources.stored import table_path
from tests.support import make_reading, collect_sorted_rows, write_data_folder


def test_initial_load_limits_rows_per_task_for_highly_compressed_file(
    spark, warehouse, tmp_path
):
    data_dir = write_data_folder(
        tmp_path, station_status=[make_reading(n, 1, 0) for n in range(20_000)]
    )
    path = table_path(data_dir, "station_status")
    partition_sizes = []
    pq.write_table(pq.read_table(path), path, row_group_size=1000)

    def parquet_writer_spy(df):
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return parquet_writer(df)

    low_parallelism_conf = {
        "spark.sql.files.minPartitionNum": "1",
        BATCH_TARGET_ROWS: "1000",
    }
    with session_defaults(spark, low_parallelism_conf):
        conf_before = spark.conf.getAll
        with patch("spokeline.sources.warehouse.parquet_writer", parquet_writer_spy):
            ingestion.start_from_stored(warehouse, data_dir, ingestion.READINGS_TABLE)
        assert spark.conf.getAll == conf_before
    assert max(partition_sizes) <= 6000
    copied_df = warehouse.table(ingestion.READINGS_TABLE).read()
    assert collect_sorted_rows(copied_df, "id") == [(n,) for n in range(20_000)]
