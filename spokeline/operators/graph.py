"""Connected components for high-diameter graphs, such as spatial adjacency graphs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.operators.joins import lookup_join
from spokeline.runtime import materialize

LINKS_PER_CHUNK = 1_000_000

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def connected_components(
    edges: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's lowest node id.

    `edges` must have two integer columns. Label propagation would need as many passes as the
    graph's diameter. Instead, each task contracts bounded chunks of edges to one root per local
    component. A node assigned to several roots creates edges between them, and that much smaller
    graph is contracted in turn until no edges remain.
    """
    edges, levels = edges.toDF("a", "b"), []
    cores = edges.sparkSession.sparkContext.defaultParallelism
    # A node has one row per chunk it appears in, regardless of its degree.
    window = Window.partitionBy("node").orderBy("root")
    window_cols = {
        "chosen": F.first("root").over(window),
        "rank": F.row_number().over(window),
    }
    while True:
        contracted = edges.mapInArrow(
            lambda batches, salt=len(levels): _contract_components(
                batches, chunk_size, salt
            ),
            "node long, root long",
        )
        assignments = materialize(contracted.withColumns(window_cols)).coalesce(cores)
        levels.append(assignments.filter(F.col("rank") == 1).select("node", "chosen"))
        root_edges = assignments.filter(F.col("root") != F.col("chosen")).select(
            "root", "chosen"
        )
        if root_edges.isEmpty():
            break
        root_edges = materialize(root_edges.distinct().toDF("a", "b")).coalesce(cores)
        num_edges = root_edges.count()
        # Co-locate each node's edges so that it merges with its neighbours in the next pass.
        bidirectional = root_edges.union(root_edges.select("b", "a"))
        num_partitions = math.ceil(2 * num_edges / chunk_size)
        edges = bidirectional.repartitionByRange(
            num_partitions, "a", "b"
        ).sortWithinPartitions("a", "b")

    roots = levels.pop()
    for level in reversed(levels):
        root_mapping = roots.toDF("chosen", "final")
        final_root = F.coalesce("final", "chosen").alias("chosen")
        roots = materialize(
            lookup_join(level, root_mapping, ["chosen"]).select("node", final_root)
        )
    component_ids = materialize(
        roots.groupBy("chosen").agg(F.min("node").alias("component"))
    )
    return lookup_join(roots, component_ids.coalesce(cores), ["chosen"]).select(
        "node", "component"
    )


def _contract_components(
    batches: Iterator[pa.RecordBatch], chunk_size: int, salt: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        num_edges += batch.num_rows
        if num_edges >= chunk_size:
            yield _find_local_roots(np.concatenate(buffer), salt)
            buffer, num_edges = [], 0
    if num_edges:
        yield _find_local_roots(np.concatenate(buffer), salt)


def _find_local_roots(edges: np.ndarray, salt: int) -> pa.RecordBatch:
    """Find each node's root within one chunk by hooking and pointer jumping.

    Roots are chosen by a hash that is salted differently on each pass. Choosing the lowest id would
    shorten a path of increasing ids by only one node per pass.
    """
    endpoints = edges.ravel().astype(np.int64)
    hashes = (endpoints.view(np.uint64) + np.uint64(salt)) * _GOLDEN_RATIO
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _GOLDEN_RATIO
    _, first_index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    nodes, (a, b) = endpoints[first_index], inverse.reshape(-1, 2).T
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
