"""Test k-means with a vector approximation file (VA-file) against a brute-force reference implementation."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from prospectra.llm import jobs
from prospectra.llm.clustering import (
    build_approximation_file,
    assign_clusters,
    cluster_vectors,
)
from prospectra.llm.vectors import quantize_embeddings
from tests.llm.corpus import make_embeddings_df, get_executed_plan, with_extra_columns
from tests.support.compare import collect_sorted_tuples


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, n_clusters, n_iterations, seed=0):
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    shuffled = sorted(
        quantized, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    matrix, centroids = (
        np.array([vector for _, vector in subset], object)
        for subset in (quantized, shuffled[:n_clusters])
    )
    for iteration in range(n_iterations + 1):
        distances = np.array(
            [((matrix - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        nearest = distances.argmin(axis=0)
        for cluster in set(nearest) if iteration < n_iterations else ():
            centroids[cluster] = matrix[nearest == cluster].sum(axis=0) // int(
                (nearest == cluster).sum()
            )
    assignments = zip(
        [vec_id for vec_id, _ in quantized], nearest.tolist(), distances.min(axis=0)
    )
    return sorted(assignments, key=repr), centroids.tolist()


def assert_matches_reference(vectors_df, rows, n_clusters, n_iterations, **settings):
    assignments_df, centroids = cluster_vectors(
        vectors_df, len(rows[0][1]), n_clusters, n_iterations, **settings
    )
    actual = sorted(
        collect_sorted_tuples(assignments_df, "vec_id", "cluster", "distance"), key=repr
    )
    assert (actual, centroids.tolist()) == reference_k_means(
        rows, n_clusters, n_iterations
    )


def test_job_matches_reference_with_few_distance_computations(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    assignments, centroids = reference_k_means(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()), 40, 5, seed=2
    )
    inertias = [
        sum(
            distance
            for _, assigned_cluster, distance in assignments
            if assigned_cluster == cluster
        )
        for cluster in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    actual = collect_sorted_tuples(jobs.cluster_embeddings(spark, sample_dir))
    assert [row[:6] for row in actual] == sorted(
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    )
    assert sum(row[6] == 1 for row in actual) > len(actual) / 2


@pytest.mark.parametrize("bits", [1, 3, 8])
def test_heavy_tailed_vectors_match_reference_at_any_bit_width(spark, bits):
    rows = list(
        enumerate(
            (
                np.random.default_rng(0).standard_cauchy((400, 5)) * [1, 1, 0.01, 0, 9]
                - 3
            ).tolist()
        )
    )
    assert_matches_reference(make_embeddings_df(spark, rows), rows, 7, 3, bits=bits)


def test_ties_go_to_lowest_cluster_id_and_empty_clusters_keep_centroids(spark):
    points = np.random.default_rng(1).integers(-2, 1, (90, 2)) / 256
    rows = list(enumerate(points.tolist()))
    assert len({cluster for _, cluster, _ in reference_k_means(rows, 8, 2)[0]}) < 8
    assert_matches_reference(make_embeddings_df(spark, rows), rows, 8, 2)


def test_drops_invalid_vectors_and_keeps_duplicates(spark):
    rows = [
        (1, [0.0, 1.0]),
        (None, [5.0, 5.0]),
        (2, [-4e6, 4e6]),
        (3, [4e6, -4e6]),
        (1, [9.0, 9.0]),
    ]
    rows += [(4, [2.0, 2.5])] * 5
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e300, 1.0],
    ]
    vectors_df = with_extra_columns(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "vector",
        "cluster",
        "x",
        "col",
    )
    assert_matches_reference(vectors_df, rows, 6, 2)
    assert_matches_reference(vectors_df, rows, 40, 0)


def test_empty_table_returns_no_clusters(spark, tmp_path):
    make_embeddings_df(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_tuples(jobs.cluster_embeddings(spark, tmp_path)) == []


def test_udf_receives_only_approximations_and_unambiguous_vectors_are_not_read(spark):
    centroids = np.array([[0, 0, 0], [900, 0, 0], [0, 900, 900]])
    matrix = np.random.default_rng(2).normal(centroids[np.arange(300) % 3], 20)
    va_file = build_approximation_file(
        quantize_embeddings(
            make_embeddings_df(spark, enumerate(matrix.tolist())), 1, 10**6
        ),
        width=3,
        bits=4,
    )
    assert collect_sorted_tuples(
        va_file.rows.selectExpr("length(approximation)").distinct()
    ) == [(2,)]

    zeroed_va_file = va_file._replace(
        rows=va_file.rows.selectExpr(
            "vec_id", "approximation", "array(0L, 0L, 0L) AS vector"
        )
    )
    assert collect_sorted_tuples(
        assign_clusters(zeroed_va_file, centroids), "vec_id", "cluster"
    ) == [(n, n % 3) for n in range(300)]
    plan = get_executed_plan(assign_clusters(va_file, centroids))
    assert (
        plan.count("ArrowEvalPython")
        == plan.count("ArrowEvalPython [candidates(approximation")
        == 1
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "settings", [{"n_clusters": 0}, {"n_clusters": 2, "bits": 9}, {"n_clusters": 10**6}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        cluster_vectors(make_embeddings_df(spark, []), width=64, n_rounds=1, **settings)
