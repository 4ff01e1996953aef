"""Connected components and shortest paths. Both iterate until convergence and checkpoint every pass."""

import heapq
import sys
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.operators.joins import skew_join
from prospectra.session import checkpoint, repartition_fixed

# Pickle this module by value so that executors can run the per-block search without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most pages are only a few clicks deep, so chain contraction starts only if the search exceeds this many passes.
_PASSES_BEFORE_CONTRACTION = 6

# Broadcast the frontier when its node names fit in this many bytes, to avoid shuffling the edges.
_BROADCAST_THRESHOLD_BYTES = 8 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to ``root``, the minimum node of its component.

    Roots have no row. Large-star and small-star steps alternate (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), so even a long chain needs only a logarithmic number of passes.
    """
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links = checkpoint(links.distinct())
    while not _is_star_forest(links):
        links = checkpoint(_small_star(_large_star(links)))
    return links


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    joined_df = skew_join(
        links, _get_min_neighbours(links).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    joined_df = skew_join(links, _get_min_neighbours(links), ["node"])
    return (
        joined_df.selectExpr("explode(array(node, root)) AS node", "least AS root")
        .filter("node <> root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_leaf)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter("is_leaf AND degree > 1").isEmpty()


def compute_shortest_depths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute ``depth``, the minimum number of edges from any source, for each reachable ``node``.

    ``sources`` has ``node`` and ``block``; ``edges`` also has ``target`` and ``target_block``. Nodes are strings. A
    block is a numbered graph partition whose edges fit in one task. It affects performance but never the result.

    The first pass follows all paths that stay inside their source's block. Each later pass joins the frontier (the
    nodes whose depth just improved) to its outgoing edges and writes only the nodes that improve in turn. A long
    search also contracts a fraction of the low in-degree nodes in each pass and backfills their depths afterwards,
    so the number of passes is logarithmic in the length of a chain.
    """
    starts = sources.selectExpr(
        "node AS start", "block AS start_block", "0 AS start_depth"
    )
    source_block_edges = repartition_fixed(
        edges.join(sources.select("block").distinct(), "block", "left_semi"), "block"
    )
    blocks = (
        repartition_fixed(starts, "start_block")
        .groupBy("start_block")
        .cogroup(source_block_edges.groupBy("block"))
    )
    visited = checkpoint(
        blocks.applyInArrow(
            _run_block_dijkstra, "node string, block long, depth int, pending boolean"
        )
    )

    known_depths = [visited.filter("NOT pending").select("node", "depth")]
    contracted_edges = []
    frontier = checkpoint(
        _filter_improved_depths(visited.filter("pending"), known_depths)
    )
    steps = edges.selectExpr("node", "target", "1 AS length")
    while n_bytes := frontier.agg(F.sum(F.octet_length("node") + 32)).first()[0]:
        known_depths.append(frontier)
        if len(known_depths) > _PASSES_BEFORE_CONTRACTION:
            steps, in_edges = _contract_graph(
                _prune_settled_edges(steps, frontier, known_depths),
                frontier,
                len(known_depths),
            )
            contracted_edges.append(in_edges)
        candidates = _follow(
            steps,
            (
                F.broadcast(frontier)
                if n_bytes <= _BROADCAST_THRESHOLD_BYTES
                else frontier
            ),
        )
        frontier = checkpoint(_filter_improved_depths(candidates, known_depths))
    for in_edges in reversed(contracted_edges):
        known_depths.append(
            checkpoint(
                _merge_min_depths([_follow(in_edges, _merge_min_depths(known_depths))])
            )
        )
    return _merge_min_depths(known_depths)


def _merge_min_depths(depths: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, depths)
        .groupBy("node")
        .agg(F.min("depth").alias("depth"))
    )


def _follow(steps: DataFrame, depths: DataFrame) -> DataFrame:
    return skew_join(steps, depths, ["node"], "inner").selectExpr(
        "target AS node", "depth + length AS depth"
    )


def _filter_improved_depths(
    candidates: DataFrame, known_depths: list[DataFrame]
) -> DataFrame:
    """Return each node's minimum candidate depth if the node is new or the depth improves on its known one."""
    known_df = reduce(DataFrame.union, known_depths).selectExpr(
        "node", "depth AS known"
    )
    combined_df = candidates.select("node", "depth").unionByName(
        known_df, allowMissingColumns=True
    )
    min_depths = combined_df.groupBy("node").agg(
        F.min("depth").alias("depth"), F.min("known").alias("known")
    )
    return min_depths.filter("depth < coalesce(known, depth + 1)").drop("known")


def _prune_settled_edges(
    steps: DataFrame, frontier: DataFrame, known_depths: list[DataFrame]
) -> DataFrame:
    """Drop edges into nodes no deeper than the frontier's minimum depth, such as every page's links to the menu."""
    settled = reduce(DataFrame.union, known_depths).filter(
        F.col("depth") <= frontier.agg(F.min("depth")).scalar()
    )
    return skew_join(
        steps, settled.selectExpr("node AS target"), ["target"], "left_anti"
    )


def _contract_graph(
    steps: DataFrame, frontier: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Contract an independent set of non-frontier nodes with in-degree at most two.

    Return the edges of the contracted graph and the incoming edges of the removed nodes.
    """
    steps = checkpoint(
        steps.groupBy("node", "target").agg(F.min("length").alias("length"))
    )
    low_in_degree_nodes = (
        steps.groupBy("target").count().filter("count <= 2").select("target")
    )
    candidates = low_in_degree_nodes.join(
        frontier.selectExpr("node AS target"), "target", "left_anti"
    )
    in_edges = skew_join(steps, candidates, ["target"], "left_semi")
    conflict_edges = skew_join(in_edges, candidates.toDF("node"), ["node"], "left_semi")
    excluded_node_expr = (
        f"IF(xxhash64({seed}, node) < xxhash64({seed}, target), target, node) AS target"
    )
    in_edges = checkpoint(
        in_edges.join(
            conflict_edges.selectExpr(excluded_node_expr).distinct(),
            "target",
            "left_anti",
        )
    )

    predecessors = in_edges.selectExpr(
        "target AS node", "node AS origin", "length AS lead"
    )
    remaining_edges = skew_join(
        skew_join(steps, in_edges.select("target"), ["target"], "left_anti"),
        predecessors,
        ["node"],
    )
    rewired_edges = remaining_edges.selectExpr(
        "coalesce(origin, node) AS node",
        "target",
        "zeroifnull(lead) + length AS length",
    )
    return rewired_edges.filter("node <> target"), in_edges


def _run_block_dijkstra(starts: pa.Table, edges: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm within one block. Nodes in other blocks are marked pending and not expanded."""
    adjacency = defaultdict(list)
    for node, target, block in zip(
        *(edges[name].to_pylist() for name in ("node", "target", "target_block"))
    ):
        adjacency[node].append((target, block))

    queue = sorted(
        zip(
            *(
                starts[name].to_pylist()
                for name in ("start_depth", "start", "start_block")
            )
        )
    )
    local_blocks = {block for _, _, block in queue}
    visited = {}
    while queue:
        depth, node, block = heapq.heappop(queue)
        if node not in visited:
            visited[node] = {
                "node": node,
                "block": block,
                "depth": depth,
                "pending": block not in local_blocks,
            }
            for target, target_block in adjacency.pop(node, ()):
                heapq.heappush(queue, (depth + 1, target, target_block))

    schema = pa.schema(
        {
            "node": pa.string(),
            "block": pa.int64(),
            "depth": pa.int32(),
            "pending": pa.bool_(),
        }
    )
    return pa.Table.from_pylist(list(visited.values()), schema)
