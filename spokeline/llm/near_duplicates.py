"""Group near-duplicate documents with b-bit MinHash, verifying every edge on exact shingle sets.

Identical texts are first collapsed into one node. Nodes that share an LSH band are candidates, and
are linked in two passes so that a group of n duplicates needs about n comparisons, not n squared:

1. Each node is compared with the most similar hub (bucket representative) among its buckets.
2. Buckets that still contain several groups are pooled by hub, since a large cluster of texts
   collides in many bands, and split into tiles of bounded size. A text is shuffled to a tile only
   if its signature has a candidate match there, and each tile returns just enough edges to connect
   its groups. No candidate is lost and no pair list is materialized, however large the bucket.

Pages generated from the same template have similar signatures without being duplicates. Before such
a pool is compared tile by tile, most of them are pruned by counting each text's unique shingles.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.llm.minhash import MinHash
from spokeline.operators.graph import LINKS_PER_CHUNK, connected_components
from spokeline.operators.joins import lookup_join
from spokeline.runtime import materialize, repartition_across_cores

TILE_SHINGLES = 500_000

_NODE_SHINGLES = 100
_TILES_PER_COPY = 1024
_NO_ID_SENTINEL = -(2**63)
_BYTES_PER_TASK = 64 << 20


def with_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add `n_shingles`, `component_id` (the lowest `doc_id` in the connected component) and `kept`.

    A null text, or one without words, has no shingles and is never linked. Each row is matched on
    its own text, so duplicate rows get the same result. A row with a null `doc_id` is grouped like
    any other, and is `kept` only if no member of its group has an id. Texts are never truncated.
    Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    output_cols = ("n_shingles", "component_id", "kept")
    grouped = _assign_duplicate_groups(docs, minhash).withColumn(
        "row", F.col("row").dropFields(*output_cols)
    )
    return grouped.select("row.*", *output_cols)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per `with_duplicate_groups` group, even if its lowest `doc_id` is repeated."""
    deduplicated = _assign_duplicate_groups(docs, minhash).filter("kept")
    if not docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        group_window = Window.partitionBy("group", "component_id").orderBy("digest")
        deduplicated = deduplicated.withColumn(
            "turn", F.row_number().over(group_window)
        ).filter(F.col("turn") == 1)
    return deduplicated.select("row.*")


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each input `row` with its text's `digest` and `group` and the three output columns."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256).substr(1, 32)).alias(
        "digest"
    )
    corpus = docs.select(F.col("doc_id").cast("long"), digest, "text")
    sketch_cols = minhash.sketch_columns("text")
    by_digest = corpus.withColumns(sketch_cols).groupBy("digest")
    nodes = by_digest.agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in sketch_cols]
    )
    nodes = _materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    candidates = _find_candidate_nodes(nodes)
    hubs = _explode_bands(candidates, "node", "reach").groupBy("band")
    hubs = _materialize(
        hubs.agg(F.max_by("node", F.struct("reach", "node")).alias("hub"))
    )
    hub_edges = _hub_links(candidates, hubs, corpus, minhash)
    remaining_edges = _find_remaining_edges(
        _with_group(candidates, hub_edges), hubs, corpus, minhash
    )

    grouped = _with_group(
        nodes.drop("signature", "bands"), hub_edges.union(remaining_edges)
    )
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("n")
    )
    digest_groups = lookup_join(
        grouped, _materialize(group_stats.filter("n > 1").drop("n")), ["group"]
    ).select(
        "digest", "group", "n_shingles", F.coalesce("lowest", "doc_id").alias("lowest")
    )
    rows = lookup_join(
        docs.select(F.struct("*").alias("row"), digest), digest_groups, ["digest"]
    )
    doc_id = F.col("row.doc_id").cast("long")
    component_id = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(doc_id)
    return rows.withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with only those `bands` and their total size as `reach`.

    The member with the highest `reach` is the most representative of a bucket and becomes its hub.
    """
    members = _explode_bands(nodes.filter(F.col("n_shingles") > 0), "node")
    bucket_sizes = _materialize(
        members.groupBy("band").count().filter(F.col("count") > 1)
    )
    by_node = lookup_join(members, bucket_sizes, ["band"], how="inner").groupBy("node")
    node_buckets = by_node.agg(
        F.collect_list("band").alias("bands"), F.sum("count").alias("reach")
    )
    return _materialize(
        repartition_across_cores(nodes.drop("bands"), "node").join(node_buckets, "node")
    )


def _explode_bands(nodes: DataFrame, *columns: Column | str) -> DataFrame:
    return nodes.select(F.explode("bands").alias("band"), *columns)


def _hub_links(
    nodes: DataFrame, hubs: DataFrame, corpus: DataFrame, minhash: MinHash
) -> DataFrame:
    """Link each node to at most one hub. Pairs are hashed evenly across tiles to avoid hub skew."""
    node_hubs = lookup_join(_explode_bands(nodes, "node"), hubs, ["band"]).filter(
        "node != hub"
    )
    pairs = (
        node_hubs.select("node", "hub")
        .distinct()
        .join(nodes.select("node", _pair_side_struct("a")), "node")
    )
    pairs = lookup_join(
        pairs, nodes.select(F.col("node").alias("hub"), _pair_side_struct("b")), ["hub"]
    )
    pair_cost = (F.col("a.n_shingles") + F.col("b.n_shingles") + _NODE_SHINGLES).alias(
        "shingles"
    )
    best_match = F.max(F.struct(_estimate_similarity(minhash), "hub", pair_cost)).alias(
        "best"
    )
    pairs = pairs.filter(_is_candidate_pair(minhash)).groupBy("node").agg(best_match)
    pairs = _materialize(pairs.select("node", "best.hub", "best.shingles"))

    def confirm(tile: pa.Table, sets_by_node: dict) -> list[tuple[int, int]]:
        candidate_pairs = zip(
            tile["node"].to_pylist(), tile["hub"].to_pylist(), strict=True
        )
        return [
            (a, b)
            for a, b in candidate_pairs
            if minhash.are_copies(sets_by_node[a], sets_by_node[b])
        ]

    num_tiles = math.ceil(
        (pairs.agg(F.sum("shingles")).first()[0] or 1) / TILE_SHINGLES
    )
    tile_id = F.pmod(F.xxhash64("node"), F.lit(num_tiles))
    tiles = pairs.withColumns(
        {"tile": tile_id, "serial": tile_id, "needs": F.array("node", "hub")}
    )
    return _confirm_on_full_sets(tiles, nodes, corpus, minhash, confirm)


def _find_remaining_edges(
    nodes: DataFrame, hubs: DataFrame, corpus: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges that connect all groups with a near-duplicate pair in a shared bucket."""
    rows, columns = _build_comparison_tiles(nodes, hubs)
    is_cross_group_candidate = (
        F.col("a.group") != F.col("b.group")
    ) & _is_candidate_pair(minhash)

    def filter_matched(left: DataFrame, right: DataFrame, side: str) -> DataFrame:
        right = right.withColumnRenamed("tile", "their_tile").hint("merge")
        matched = left.join(
            right,
            (F.col("tile") == F.col("their_tile")) & is_cross_group_candidate,
            "semi",
        )
        is_row = F.lit(left is rows).alias("is_row")
        fields = [
            f"{side}.{name}" for name in ("node", "group", "n_shingles", "is_crowded")
        ]
        return matched.select("tile", "serial", *fields, is_row)

    def confirm(tile: pa.Table, sets_by_node: dict) -> list[tuple[int, int]]:
        is_row = tile["is_row"].to_numpy()
        groups = tile["group"].to_numpy().copy()
        side_sets = (
            [sets_by_node[node] for node in tile["node"].to_numpy()[mask]]
            for mask in (is_row, ~is_row)
        )
        edges = []
        for row, is_duplicate in zip(
            np.flatnonzero(is_row), minhash.copies_among(*side_sets), strict=True
        ):
            groups_to_merge = np.setdiff1d(groups[~is_row][is_duplicate], groups[row])
            edges += [(groups[row], other) for other in groups_to_merge]
            groups[np.isin(groups, groups_to_merge)] = groups[row]
        return edges

    tiles = _materialize(
        filter_matched(rows, columns, "a").union(filter_matched(columns, rows, "b"))
    )
    tiles = _prune_unmatchable_nodes(tiles, nodes, corpus, minhash).withColumn(
        "needs", F.array("node")
    )
    return _confirm_on_full_sets(tiles, nodes, corpus, minhash, confirm)


def _prune_unmatchable_nodes(
    tiles: DataFrame, nodes: DataFrame, corpus: DataFrame, minhash: MinHash
) -> DataFrame:
    """Remove nodes with too many unique shingles to be near-duplicates from `is_crowded` pools.

    The intersection of two texts is bounded by the number of non-unique shingles in either. So the
    smaller endpoint of an edge shares enough to match a text of its own size, and both endpoints
    share enough to match the smallest such node in their tile. No edge is lost, because a hash
    collision can only increase the shared count.
    """
    crowded = tiles.filter("is_crowded")
    if crowded.isEmpty():
        return tiles
    texts = _join_node_text(crowded.select("node").distinct(), nodes, corpus, ["node"])
    shingles = texts.select(
        "node", F.explode(minhash.shingles_column("text")).alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = _materialize(
        shingle_counts.filter("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    )

    size = F.col("n_shingles")
    tile_window = Window.partitionBy("tile")
    shared_count = size - F.coalesce("own", F.lit(0))
    min_size = F.min(
        F.when(minhash.reach_threshold(shared_count, 2 * size), size)
    ).over(tile_window)
    candidates = lookup_join(crowded, unique_counts, ["node"]).withColumn(
        "smallest", min_size
    )
    candidates = candidates.filter(
        minhash.reach_threshold(shared_count, size + F.col("smallest"))
    )
    has_both_sides = F.min("is_row").over(tile_window) < F.max("is_row").over(
        tile_window
    )
    candidates = candidates.withColumn("has_both_sides", has_both_sides).filter(
        "has_both_sides"
    )
    return _materialize(candidates.select(*tiles.columns)).union(
        tiles.filter("NOT is_crowded")
    )


def _build_comparison_tiles(
    nodes: DataFrame, hubs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each hub's pool into tiles and return their rows (side `a`) and columns (side `b`).

    Only members outside a pool's main group need to be matched, so they form the rows. All members
    form the columns.
    """
    is_mixed = (F.min("group") < F.max("group")).alias("is_mixed")
    mixed_bands = (
        _explode_bands(nodes, "group").groupBy("band").agg(is_mixed).filter("is_mixed")
    )
    members = _explode_bands(nodes, "node", "group", "n_shingles", "signature")
    pooled = lookup_join(
        members,
        _materialize(hubs.join(mixed_bands, "band", "semi")),
        ["band"],
        how="inner",
    )
    pooled = _materialize(pooled.drop("band").distinct())

    weight = F.sum(F.col("n_shingles") + _NODE_SHINGLES).alias("weight")
    weights_by_hub = pooled.groupBy("hub", "group").agg(weight).groupBy("hub")
    grids = weights_by_hub.agg(
        F.max_by("group", F.struct("weight", "group")).alias("main"),
        F.ceil(2 * (F.sum("weight") - F.max("weight")) / TILE_SHINGLES).alias("height"),
        F.ceil(2 * F.sum("weight") / TILE_SHINGLES).alias("width"),
    )
    grids = grids.withColumn("is_crowded", F.col("height") > 1)
    pooled = lookup_join(pooled, _materialize(grids), ["hub"], how="inner")

    def assign_tiles(
        df: DataFrame, side: str, hashed_dim: str, replicated_dim: str
    ) -> DataFrame:
        assigned = df.select(
            "hub",
            F.pmod(F.xxhash64("node"), F.col(hashed_dim)).alias(hashed_dim),
            F.explode(F.sequence(F.lit(0), F.col(replicated_dim) - 1)).alias(
                replicated_dim
            ),
            _pair_side_struct(side, "group", "is_crowded"),
        )
        tile_id = F.xxhash64("hub", "height", "width").alias("tile")
        return assigned.select(tile_id, F.col(replicated_dim).alias("serial"), side)

    non_main_members = pooled.filter(F.col("group") != F.col("main"))
    return assign_tiles(non_main_members, "a", "height", "width"), assign_tiles(
        pooled, "b", "width", "height"
    )


def _pair_side_struct(name: str, *extra_cols: str) -> Column:
    return F.struct("node", "n_shingles", "signature", *extra_cols).alias(name)


def _estimate_similarity(minhash: MinHash) -> Column:
    return minhash.similarity(F.col("a.signature"), F.col("b.signature"))


def _is_candidate_pair(minhash: MinHash) -> Column:
    """Check whether sides `a` and `b` pass the size and estimated similarity filters."""
    sizes = F.col("a.n_shingles"), F.col("b.n_shingles")
    has_similar_size = 100 * F.least(*sizes) >= minhash.min_percent * F.greatest(*sizes)
    return has_similar_size & (_estimate_similarity(minhash) >= minhash.least_estimate)


def _confirm_on_full_sets(
    tiles: DataFrame,
    nodes: DataFrame,
    corpus: DataFrame,
    minhash: MinHash,
    confirm: Callable,
) -> DataFrame:
    """Return the edges `confirm` finds in each tile, given the shingle sets of its `needs` nodes.

    A text is shuffled once to each tile that needs it. A text needed by thousands of tiles is first
    replicated per range of their `serial` numbers, to spread the fan-out across several tasks.
    """
    if tiles.isEmpty():
        return tiles.select(F.col("node").alias("a"), F.col("node").alias("b"))
    replica_id = F.floor(F.col("serial") / _TILES_PER_COPY).alias("copy")
    by_replica = tiles.select(
        "tile", replica_id, F.explode("needs").alias("node")
    ).groupBy("node", "copy")
    node_tiles = by_replica.agg(F.collect_set("tile").alias("tiles"))
    node_texts = _join_node_text(node_tiles, nodes, corpus, ["node", "copy"])
    texts = node_texts.select(F.explode("tiles").alias("tile"), "node", "text")

    def find_tile_edges(tile: pa.Table, tile_texts: pa.Table) -> pa.Table:
        shingle_sets = minhash.exact_sets(tile_texts["text"].combine_chunks())
        edges = confirm(
            tile, dict(zip(tile_texts["node"].to_pylist(), shingle_sets, strict=True))
        )
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    cogrouped = (
        repartition_across_cores(tiles, "tile")
        .groupBy("tile")
        .cogroup(repartition_across_cores(texts, "tile").groupBy("tile"))
    )
    return _materialize(cogrouped.applyInArrow(find_tile_edges, "a long, b long"))


def _join_node_text(
    df: DataFrame, nodes: DataFrame, corpus: DataFrame, key: list[str]
) -> DataFrame:
    """Join each row of `df` to its node's `text`. The rows must be unique on `key`."""
    doc_key = F.coalesce("doc_id", F.lit(_NO_ID_SENTINEL)).alias("holder")
    df = _materialize(
        lookup_join(df, nodes.select("node", doc_key, "digest"), ["node"])
    )
    texts = corpus.select(doc_key, "digest", "text")
    return lookup_join(texts, df, ["holder", "digest"], how="inner").dropDuplicates(key)


def _with_group(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    # Coalesce first: spreading the edges over extra partitions only adds passes to merge them.
    components = connected_components(
        edges.coalesce(edges.count() // LINKS_PER_CHUNK + 1)
    )
    joined = lookup_join(nodes, _materialize(components), ["node"])
    return joined.withColumn("group", F.coalesce("component", "node")).drop("component")


def _materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` and coalesce it to one partition per core, or more if its size requires."""
    spark = df.sparkSession
    materialized = materialize(df)
    checkpoint_dir = materialized._jdf.logicalPlan().rdd().getCheckpointFile().get()
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    size_bytes = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getContentSummary(path)
        .getLength()
    )
    return materialized.coalesce(
        max(spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK)
    )
