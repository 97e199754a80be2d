import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path

import pytest

from spokeline.queries.catalogue import QUERIES
from spokeline.runtime import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    build_session,
    session_defaults,
)
from spokeline.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_copy

# Tests run many tiny jobs, for which the optimising JIT compiler never pays off.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in an unusual time zone, whose workers start outside the project directory.

    This keeps workers from importing the library from their working directory.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
    }
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    gateway = session.sparkContext._gateway
    yield session
    session.stop()
    # The Py4J callback threads of streaming jobs would otherwise outlive the interpreter.
    gateway.shutdown()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request, spark):
    """Run a test twice: with defaults, then on the large-data paths (no broadcast, hot keys)."""
    overrides = (
        {**NO_BROADCAST_SETTINGS, HOT_KEY_ROWS: "3"}
        if request.param == "as_if_huge"
        else {}
    )
    with session_defaults(spark, overrides):
        yield


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Map dataset names to directories: the original tables and a skewed, corrupted copy."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(source_dir, edge_case_dir)
    return {"given": str(source_dir), "awkward": str(edge_case_dir)}


@pytest.fixture(params=["given", "awkward"])
def dataset(request):
    return request.param


@pytest.fixture
def data_dir(folders, dataset):
    return folders[dataset]


@pytest.fixture(scope="session")
def running_queries(request, spark):
    """Submit every query that the selected tests need to a background thread pool.

    On the `awkward` dataset, queries are forced onto the code paths for large tables.
    """

    def run_query(name, dataset):
        session = spark.newSession()
        if dataset == "awkward":
            for setting, value in {
                **NO_BROADCAST_SETTINGS,
                HOT_KEY_ROWS: "1000",
            }.items():
                session.conf.set(setting, value)
        return QUERIES[name](session, folders[dataset]).toArrow()

    query_tests = [
        item for item in request.session.items if "result" in item.fixturenames
    ]
    query_keys = dict.fromkeys(
        (i.callspec.params["query"], i.callspec.params["dataset"]) for i in query_tests
    )
    folders = request.getfixturevalue("folders") if query_keys else {}
    pool = ThreadPoolExecutor(4)
    yield {key: pool.submit(run_query, *key) for key in query_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def queries_run_alongside_other_tests(running_queries):
    return running_queries


@pytest.fixture
def result(running_queries, query, dataset):
    """Return the result of the test's `query` on its dataset as an Arrow table."""
    return running_queries[query, dataset].result()
