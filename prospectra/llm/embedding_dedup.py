"""Near-duplicate embedding detection using locality-sensitive hashing (LSH) with collision counting.

Two unit vectors *collide* on a random projection if one lies within a window centred on the other. Similar pairs
collide on most projections and dissimilar pairs on few, so cosine similarity is computed only for pairs that reach a
collision count calibrated to the target recall (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

A window on one projection contains a fixed fraction of all vectors, which would make collision counting quadratic. Each
sorted projection is therefore partitioned into *cells* (LSH buckets), keyed by the sign bits of a few extra
projections, and windows never cross cells. Larger datasets use more sign bits, plus enough additional sorted
projections to maintain recall. The same applies to anisotropic vectors such as real embeddings, for which each sign bit
is less selective.

Each vector is projected once, and only its id and its *ticks* (projections quantized to one byte each) are shuffled to
its cells. The full vector is joined in only if it reaches the collision count with another vector in the cell and the
squared distance between their ticks is small enough. When unrelated vectors are close together, that distance uses more
projections than collision counting does. Pairs are never shuffled: each task returns a link count and a component root
for each linked vector.

A *dense cluster* (the ``crowd`` column) consists of the vectors within half the threshold angle of a skewed cell's
mean. By the triangle inequality they all link to each other, so they are counted without pairwise comparison and are
compared only with vectors outside the cluster.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.llm.arrays import to_binary_array, flatten_to_bytes
from prospectra.llm.scratch import stored
from prospectra.llm.vectors import matrix_to_list_array, vectors_to_matrix
from prospectra.operators.graphs import connected_components
from prospectra.operators.joins import skew_join, add_group_totals
from prospectra.session import repartition_fixed

_COUNTED_PROJECTIONS = 64

# The tick distance filter adds projections, up to this limit, until it meets the false positive rate below for pairs
# whose similarity is midway between the threshold and that of unrelated vectors.
_MAX_PROJECTIONS = 512
_FALSE_CANDIDATE_RATE = 0.01

# Number of projections used to estimate the sign agreement rate between vectors.
_SURVEY_PROJECTIONS = 256
_MAX_CELL_BITS = 40

# Half-width of the collision window in ticks, the unit that projections are rounded down to.
_WINDOW_TICKS = 16

# Ticks are clipped so that window arithmetic cannot wrap around in a byte. Clipping may add collisions but never
# removes any.
_MAX_TICK = 119

# Vectors and directions are quantized to integers at this scale, so dot products are exact and identical across tasks.
_QUANTIZATION_SCALE = 1 << 16

# Number of query vectors per collision-counting batch.
_QUERY_ROWS = 96

# Maximum number of cell means to broadcast. Every remaining cell holds under 0.1% of the vectors.
_MAX_DENSE_CLUSTERS = 1000

_TILE_KEYS = ("sort", "cell", "tile")


class SearchPlan(NamedTuple):
    """LSH search parameters. ``window`` is a half-width, and the first ``n_sorted`` projections are sorted.

    A pair is a candidate if it has at least ``min_collisions`` on the counted projections and its squared tick distance
    over all ``n_projections`` is at most ``max_gap``.
    """

    threshold: float
    window: float
    n_projections: int
    min_collisions: int
    max_gap: float
    n_sorted: int
    cell_bits: int
    seed: int


def plan_search(
    n_vectors: int,
    threshold: float,
    recall: float,
    cell_rows: int,
    seed: int = 0,
    agreement: float = 0.5,
    collision_rate: float = 0.9,
) -> SearchPlan:
    """Calibrate the search so that a pair exactly at the threshold is found with probability ``recall``.

    Such a pair collides on each projection with probability ``collision_rate``. The false negative budget is split
    equally between never colliding in a sorted projection, the binomial tail below the required collision count, and the
    chi-squared tail of the tick distance. ``agreement`` is the probability that two arbitrary vectors share a sign bit,
    and ``cell_rows`` is the target cell size.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    miss_rate = (1 - recall) / 3
    window = math.sqrt(2 - 2 * threshold) * NormalDist().inv_cdf(
        (1 + collision_rate) / 2
    )
    match_agreement = 1 - math.acos(threshold) / math.pi
    # Sign bits do not help if they separate similar pairs as often as arbitrary pairs.
    n_bits = (
        math.log(max(n_vectors / cell_rows, 1)) / -math.log(agreement)
        if agreement < match_agreement
        else 0
    )
    cell_bits = min(math.ceil(n_bits), _MAX_CELL_BITS)
    cell_collision_rate = collision_rate * match_agreement**cell_bits
    n_sorted = math.ceil(math.log(miss_rate) / math.log1p(-cell_collision_rate))

    n = _COUNTED_PROJECTIONS
    cdf = np.cumsum(
        [
            math.comb(n, k) * collision_rate**k * (1 - collision_rate) ** (n - k)
            for k in range(n + 1)
        ]
    )
    min_collisions = int(cdf.searchsorted(miss_rate, "right"))

    midpoint = (threshold + math.cos(math.pi * (1 - agreement))) / 2
    for n_projections in range(n, _MAX_PROJECTIONS + 1, n):
        max_gap = _gap_quantile(threshold, window, n_projections, 1 - miss_rate)
        if midpoint >= threshold or max_gap <= _gap_quantile(
            midpoint, window, n_projections, _FALSE_CANDIDATE_RATE
        ):
            break
    return SearchPlan(
        threshold,
        window,
        n_projections,
        min_collisions,
        max_gap,
        n_sorted,
        cell_bits,
        seed,
    )


def _gap_quantile(cosine: float, window: float, n: int, share: float) -> float:
    """Return the ``share`` quantile of the squared tick distance over ``n`` projections for pairs at ``cosine``."""
    # Quantization adds 1/6 to the variance of each tick difference. The quantile uses the Wilson-Hilferty approximation.
    variance = (2 - 2 * cosine) * (_WINDOW_TICKS / window) ** 2 + 1 / 6
    return (
        n
        * variance
        * NormalDist(1 - 2 / (9 * n), math.sqrt(2 / (9 * n))).inv_cdf(share) ** 3
    )


def link_similar_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    seed: int = 0,
    cell_rows: int = 2048,
    tile_rows: int = 4096,
    sorts_per_pass: int = 8,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold`` and group them into connected components.

    Returns each row's ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (minimum id in its
    component) and ``kept`` (whether it has that id). Similarity is computed in double precision, and the threshold is
    inclusive. A vector that is null, empty or zero, or has a null or non-finite component, is never linked. Vectors may
    have any dimension but link only to vectors of the same dimension. Duplicate rows link to each other, null ids are
    ignored when choosing a component id, and other columns are ignored. Empty input returns no rows.

    Identical vectors are deduplicated before the search. Cells hold about ``cell_rows`` vectors. Skewed cells are salted
    into strips of about ``tile_rows``, and a task processes two strips at a time. Each pass shuffles the ticks for
    ``sorts_per_pass`` sorted projections and then frees the shuffle space.
    """
    is_valid = F.expr(
        "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x <> 0)"
    )
    cleaned_df = df.select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("embedding")
    )
    valid_df = cleaned_df.filter("embedding IS NOT NULL")
    distinct_df = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies")
    )
    distinct_df = stored(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )
    n_vectors, agreement = _profile_vectors(distinct_df, seed)
    plan = plan_search(n_vectors, threshold, recall, cell_rows, seed, agreement)

    nodes_df = stored(
        distinct_df.withColumn("projected", _project_embedding(plan)).select(
            *distinct_df.columns, "projected.*"
        )
    )
    nodes_df = _with_dense_clusters(nodes_df, threshold, tile_rows)
    exploded_df = nodes_df.selectExpr(
        "node",
        "crowd",
        "ticks",
        "posexplode(arrays_zip(cells, sorted_ticks)) AS (sort, place)",
    )
    entries_df = exploded_df.selectExpr(
        "*", "place.cells AS cell", "place.sorted_ticks AS tick"
    ).drop("place")
    skewed_cells_df = stored(_find_skewed_cells(entries_df, tile_rows))

    def run_pass(start: int) -> DataFrame:
        candidates_df = _shortlist(
            entries_df.filter(F.col("sort").between(start, start + sorts_per_pass - 1)),
            skewed_cells_df,
            plan,
        )
        return stored(_verify(candidates_df, nodes_df, plan))

    pass_dfs = map(run_pass, range(0, plan.n_sorted, sorts_per_pass))
    aggregates = F.sum("copies").alias("all_copies"), F.min("node").alias("root")
    dense_df = add_group_totals(
        nodes_df.filter("crowd IS NOT NULL"), ["crowd"], *aggregates
    )
    links_df = reduce(
        DataFrame.union,
        pass_dfs,
        dense_df.selectExpr("node", "all_copies - copies AS n_links", "root"),
    )
    components_df = connected_components(links_df.selectExpr("node AS a", "root AS b"))
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    labeled_df = nodes_df.join(
        degrees_df.join(components_df, "node", "left"), "node", "left"
    ).selectExpr(
        "embedding",
        "least_id",
        "coalesce(root, node) AS root",
        "zeroifnull(n_others) + copies - 1 AS n_links",
    )
    linked_df = add_group_totals(
        stored(labeled_df.filter("n_links > 0")),
        ["root"],
        F.min("least_id").alias("component_id"),
    )
    return (
        skew_join(valid_df, linked_df, ["embedding"])
        .unionByName(cleaned_df.filter("embedding IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _profile_vectors(df: DataFrame, seed: int) -> tuple[int, float]:
    """Return the vector count and the estimated probability that two vectors have the same sign on a projection."""

    def count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in _group_by_length(batch["embedding"]):
                n_positive = (
                    matrix
                    @ _random_directions(seed, matrix.shape[1], _SURVEY_PROJECTIONS)
                    > 0
                ).sum(axis=0)
                columns = (
                    np.arange(_SURVEY_PROJECTIONS),
                    n_positive,
                    np.full_like(n_positive, len(matrix)),
                )
                yield pa.record_batch(list(columns), ["projection", "n_positive", "n"])

    counts_df = df.select("embedding").mapInArrow(
        count_signs, "projection long, n_positive long, n long"
    )
    rates_df = counts_df.groupBy("projection").agg(
        F.sum("n").alias("n_all"), F.expr("sum(n_positive) / sum(n) AS share")
    )
    n_vectors, agreement = rates_df.selectExpr(
        "max(n_all)", "round(avg(pow(share, 2) + pow(1 - share, 2)), 3)"
    ).first()
    return n_vectors or 0, agreement or 0.5


def _project_embedding(plan: SearchPlan) -> Column:
    """Return a struct of ``ticks`` for all projections, and ``cells`` and ``sorted_ticks`` for the sorted ones."""

    @F.arrow_udf("ticks binary, cells array<long>, sorted_ticks array<byte>")
    def project(embeddings: pa.Array) -> pa.Array:
        ticks = np.empty(
            (len(embeddings), max(plan.n_projections, plan.n_sorted)), np.int8
        )
        cells = np.empty((len(embeddings), plan.n_sorted), np.int64)
        for mask, matrix in _group_by_length(embeddings):
            ticks[mask], cells[mask] = _project_matrix(matrix, plan)
        flat_ticks = ticks[:, : plan.n_projections].ravel()
        packed = to_binary_array(
            flat_ticks, np.arange(len(ticks) + 1) * plan.n_projections
        ).cast(pa.binary())
        columns = [
            packed,
            matrix_to_list_array(cells),
            matrix_to_list_array(ticks[:, : plan.n_sorted]),
        ]
        return pa.StructArray.from_arrays(columns, ["ticks", "cells", "sorted_ticks"])

    return project("embedding")


def _with_dense_clusters(
    nodes: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Add a ``crowd`` column with the first dense cluster that each vector belongs to, or null if there is none.

    Dense clusters are detected from the skewed cells of the first sorted projection.
    """
    members_df = nodes.selectExpr("cells[0] AS cell", "embedding")
    sizes_df = members_df.groupBy("cell").count().filter(F.col("count") > tile_rows)
    largest_cells = [
        row.cell
        for row in sizes_df.orderBy(F.desc("count"), "cell").take(_MAX_DENSE_CLUSTERS)
    ]
    if not largest_cells:
        return nodes.withColumn("crowd", F.lit(None).cast("long"))
    exploded_df = members_df.filter(F.col("cell").isin(largest_cells)).select(
        "cell", F.posexplode("embedding")
    )
    means_df = exploded_df.groupBy("cell", "pos").agg(
        F.struct("pos", F.avg("col").alias("mean")).alias("component")
    )
    centroid_by_cell = dict(
        means_df.groupBy("cell")
        .agg(F.sort_array(F.collect_list("component"))["mean"])
        .collect()
    )
    centroids_bc = nodes.sparkSession.sparkContext.broadcast(
        pa.array([centroid_by_cell[cell] for cell in largest_cells])
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @F.arrow_udf("long")
    def assign_dense_cluster(embeddings: pa.Array) -> pa.Array:
        is_member = np.zeros((len(embeddings), len(centroids_bc.value)), bool)
        for (row_mask, matrix), (cluster_mask, centroids) in product(
            _group_by_length(embeddings), _group_by_length(centroids_bc.value)
        ):
            if matrix.shape[1] == centroids.shape[1]:
                is_member[np.ix_(row_mask, cluster_mask)] = (
                    _cosine_similarities(matrix, centroids) > min_cosine
                )
        return pa.array(is_member.argmax(axis=1), mask=~is_member.any(axis=1))

    return stored(nodes.withColumn("crowd", assign_dense_cluster("embedding")))


def _find_skewed_cells(places: DataFrame, tile_rows: int) -> DataFrame:
    """Find cells with more than ``tile_rows`` vectors and compute how many strips to salt each into.

    Of a cell's ``n_strips``, the first ``n_loose`` hold the vectors outside its largest dense cluster (``main_crowd``),
    and the rest hold that cluster.
    """
    counts_df = places.groupBy("sort", "cell", "crowd").count()
    main_cluster = F.max(
        F.when(F.isnotnull("crowd"), F.struct("count", "crowd"))
    ).alias("main")
    skewed_df = (
        counts_df.groupBy("sort", "cell")
        .agg(F.sum("count").alias("n"), main_cluster)
        .filter(F.col("n") > tile_rows)
    )
    n_loose, n_main = (
        f"ceil({expr} / {tile_rows})"
        for expr in ("(n - zeroifnull(main.count))", "zeroifnull(main.count)")
    )
    return skewed_df.selectExpr(
        "sort",
        "cell",
        "main.crowd AS main_crowd",
        f"{n_loose} AS n_loose",
        f"{n_loose} + {n_main} AS n_strips",
    )


def _shortlist(places: DataFrame, overfull: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return the cell entries that belong to at least one candidate pair within their tile.

    A tile is a whole cell, or one or two strips of a skewed cell. Strips of the cell's largest dense cluster are never
    paired with each other.
    """
    strip_expr = "IF(crowd = main_crowd, n_loose + pmod(xxhash64(node), n_strips - n_loose), pmod(xxhash64(node), n_loose))"
    tiles_df = (
        skew_join(places, overfull, ["sort", "cell"])
        .fillna(1, ["n_loose", "n_strips"])
        .filter("n_loose > 0")
        .withColumn("strip", F.expr(strip_expr))
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, IF(strip < n_loose, n_strips, n_loose) - 1))"),
        )
        .withColumn(
            "tile",
            F.expr("least(strip, partner) * n_strips + greatest(strip, partner)"),
        )
        .drop("main_crowd", "n_loose", "n_strips")
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for queries, targets, _ in _generate_candidates(tile, plan):
            has_candidate[queries] = has_candidate[targets] = True
        return tile.filter(has_candidate)

    return (
        repartition_fixed(tiles_df, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(filter_candidates, tiles_df.schema)
    )


def _verify(shortlist: DataFrame, nodes: DataFrame, plan: SearchPlan) -> DataFrame:
    """Join candidates to their full vectors and link the pairs in each tile that meet the similarity threshold."""
    vectors_df = nodes.select(
        "node", "copies", "embedding", "cells", "sorted_ticks"
    ).hint("merge")
    tile_groups = repartition_fixed(
        shortlist.join(vectors_df, "node"), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    return tile_groups.applyInArrow(
        lambda tile: _link_tile(tile, plan), "node long, n_links long, root long"
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so its norm cannot overflow or underflow."""
    matrix = (
        pc.list_flatten(embeddings)
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _group_by_length(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a scaled matrix for each distinct vector length."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    for length in np.unique(lengths):
        yield lengths == length, _to_scaled_matrix(embeddings.filter(lengths == length))


def _cosine_similarities(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    return (
        rows
        @ other_rows.T
        / np.outer(np.linalg.norm(rows, axis=1), np.linalg.norm(other_rows, axis=1))
    )


def _random_directions(seed: int, length: int, n: int) -> np.ndarray:
    return np.rint(
        np.random.default_rng([seed, length]).standard_normal((length, n))
        * _QUANTIZATION_SCALE
    )


def _project_matrix(
    matrix: np.ndarray, plan: SearchPlan
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's tick per projection and cell id per sorted projection. Cell ids encode the vector length."""
    (n_vectors, length), n_ticks = matrix.shape, max(plan.n_projections, plan.n_sorted)
    directions = _random_directions(
        plan.seed, length, n_ticks + plan.n_sorted * plan.cell_bits
    )
    projected = (
        np.rint(
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True) * _QUANTIZATION_SCALE
        )
        @ directions
        / _QUANTIZATION_SCALE**2
    )
    ticks = np.floor(projected[:, :n_ticks] / plan.window * _WINDOW_TICKS).clip(
        -_MAX_TICK, _MAX_TICK
    )
    signs = (projected[:, n_ticks:] > 0).reshape(
        n_vectors, plan.n_sorted, plan.cell_bits
    )
    return ticks.astype(np.int8), (length << plan.cell_bits) + signs @ (
        1 << np.arange(plan.cell_bits)
    )


def _link_tile(tile: pa.Table, plan: SearchPlan) -> pa.Table:
    """Return each linked vector's link count and component root (minimum connected node) within a tile.

    A pair is attributed to the first sorted projection in which it collides, so it is counted once in the whole search.
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    matrix = _to_scaled_matrix(tile["embedding"])
    n_previous = tile["sort"][0].as_py()
    cells, ticks = (
        vectors_to_matrix(tile[name], plan.n_sorted).T[:n_previous]
        for name in ("cells", "sorted_ticks")
    )
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for queries, targets, is_candidate in _generate_candidates(tile, plan):
        links = is_candidate & (
            _cosine_similarities(matrix[queries], matrix[targets]) >= plan.threshold
        )
        for cell, tick in zip(cells, ticks):
            links &= (cell[queries, None] != cell[targets]) | ~_collision_mask(
                tick[queries], tick[targets]
            )
        n_links[queries] += links @ copies[targets]
        n_links[targets] += copies[queries] @ links
        query_idx, target_idx = np.nonzero(links)
        roots = _union_components(roots, queries[query_idx], targets[target_idx])
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _generate_candidates(
    tile: pa.Table, plan: SearchPlan
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slide a window over the tile's sorted projection, yielding query rows, target rows and a candidate pair mask."""
    ticks = flatten_to_bytes(tile["ticks"])[0].view(np.int8).reshape(len(tile), -1)
    tick = tile["tick"].to_numpy()
    cluster_ids = pc.coalesce(tile["crowd"], -1 - np.arange(len(tile))).to_numpy()
    order = np.argsort(tick, kind="stable")
    rank = np.argsort(order)
    side = np.sign(pc.subtract(tile["strip"], tile["partner"]).to_numpy())[order]
    all_queries = order[side <= 0]
    all_targets = order[side >= 0]
    sorted_target_ticks = tick[all_targets]
    counted_ticks = ticks[:, :_COUNTED_PROJECTIONS]

    for start in range(0, len(all_queries), _QUERY_ROWS):
        queries = all_queries[start : start + _QUERY_ROWS]
        low, high = np.searchsorted(
            sorted_target_ticks,
            tick[queries[[0, -1]]] + [-_WINDOW_TICKS, _WINDOW_TICKS + 1],
        )
        targets = all_targets[low if side.any() else start : high]
        collisions = np.zeros((len(queries), len(targets)), np.uint8)
        for query_ticks, target_ticks in zip(
            counted_ticks[queries].T, counted_ticks[targets].T.copy()
        ):
            collisions += _collision_mask(query_ticks, target_ticks).view(np.uint8)
        in_window = _collision_mask(tick[queries], tick[targets]) & (
            side.any() | (rank[queries, None] < rank[targets])
        )
        queries, targets, is_candidate = _trim_candidates(
            queries, targets, in_window & (collisions >= plan.min_collisions)
        )
        is_near = (
            _pairwise_squared_distances(
                ticks[queries].astype(float), ticks[targets].astype(float)
            )
            <= plan.max_gap
        )
        if (
            is_candidate := is_candidate
            & is_near
            & (cluster_ids[queries, None] != cluster_ids[targets])
        ).any():
            yield _trim_candidates(queries, targets, is_candidate)


def _trim_candidates(
    queries: np.ndarray, targets: np.ndarray, is_candidate: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_mask = is_candidate.any(axis=1)
    target_mask = is_candidate.any(axis=0)
    return (
        queries[query_mask],
        targets[target_mask],
        is_candidate[query_mask][:, target_mask],
    )


def _pairwise_squared_distances(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    return (
        np.square(rows).sum(axis=1)[:, None]
        - 2 * rows @ other_rows.T
        + np.square(other_rows).sum(axis=1)
    )


def _collision_mask(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a mask of the ``targets`` that lie within each query's window.

    Negative offsets wrap to large unsigned values, so one comparison checks both bounds.
    """
    return (targets - (queries - _WINDOW_TICKS)[:, None]).view(
        np.uint8
    ) <= 2 * _WINDOW_TICKS


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges ``a``-``b`` using union-find and return the minimum row index of each row's component."""
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
