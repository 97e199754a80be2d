"""Spark session setup and runtime utilities shared by all jobs."""

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
BROADCAST_BYTES = "spark.spokeline.broadcastBytes"
HOT_KEY_ROWS = "spark.spokeline.hotKeyRows"
ROW_GROUP_ROWS = "spark.spokeline.rowGroupRows"
BATCH_TARGET_ROWS = "spark.spokeline.lotRows"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 * 1024 * 1024,
    HOT_KEY_ROWS: 500_000,
    ROW_GROUP_ROWS: 100_000,
    BATCH_TARGET_ROWS: 250_000,
}
_MAX_CONCURRENT_JOBS = 8

_JOB_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents file skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load spans a few day partitions. One open writer per partition avoids sorting by day.
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    # Readings expand about 20x when decompressed, and each task sorts its split before writing.
    SPLIT_BYTES: "32m",
    # On wider rows, whole-stage codegen emits a method too large for the JVM to JIT or compile.
    "spark.sql.codegen.maxFields": "32",
}

# Performance tuning only. Results do not depend on these settings, so any session can be used.
_SESSION_SETTINGS = {
    **_JOB_SETTINGS,
    "spark.app.name": "spokeline",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.config(map={**_SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's value for one of the limits in `_DEFAULT_LIMITS`, or its default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    If no checkpoint directory is set, a local session falls back to a temporary directory that is
    deleted on exit. Any other session raises a `RuntimeError`.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="spokeline-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory for the tables of a single run."""
    return f"{get_shared_dir(spark)}/spokeline/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    with use_job_settings(df.sparkSession):
        return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and collect numeric aggregates as observed metrics, with no extra scan."""
    observed_df = df.observe(
        "stored", *[metric.alias(name) for name, metric in metrics.items()]
    )
    materialized_df = materialize(observed_df)
    # Avoid `Observation`: it blocks on a listener event, which a busy driver may drop.
    metrics_row = observed_df._jdf.queryExecution().observedMetrics().apply("stored")
    return materialized_df, json.loads(metrics_row.json())


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured shuffle partition count."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 0)
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition `df` across all cores before work that is expensive relative to input size."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` plus `settings`, isolated from other jobs."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def use_job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the library's write defaults, including in externally created sessions."""
    return session_defaults(spark, _JOB_SETTINGS)


def run_concurrently[R](
    spark: SparkSession, jobs: Iterable[Callable[[], R]]
) -> list[R]:
    """Run independent Spark jobs concurrently, wait for all of them, and return their results."""
    # Apply the defaults once here so that the first job to finish does not unset them for the rest.
    with use_job_settings(spark), ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
