import math

import numpy as np
import pytest

from prospectra.llm import embedding_dedup, jobs
from prospectra.llm.embedding_dedup import link_similar_vectors, plan_search
from tests.llm.corpus import components, with_extra_columns
from tests.support.compare import collect_sorted_tuples


def table(spark, rows, element_type="double"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, generate a random vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(matrix):
    adjacency = (
        unit(matrix.astype(float)) @ unit(matrix.astype(float)).T >= 0.9
    ) & ~np.eye(len(matrix), dtype=bool)
    component_ids = components(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [
        (n, adjacency[n].sum(), component_ids[n], n == component_ids[n])
        for n in range(len(matrix))
    ]


def test_dense_cluster_is_counted_exactly_without_pairwise_strip_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    random_vectors = unit(rng.standard_normal((60, 32)))
    dense_cluster = make_vectors_at_cosine(random_vectors[[0] * 900], 0.995, rng)
    borderline_vectors = make_vectors_at_cosine(random_vectors[[0] * 10], 0.905, rng)
    matrix = rng.permutation(
        np.vstack(
            [random_vectors, dense_cluster, dense_cluster[:50], borderline_vectors]
        )
    )
    captured_cells = []
    original_shortlist = embedding_dedup._shortlist
    monkeypatch.setattr(
        embedding_dedup,
        "_shortlist",
        lambda *args: captured_cells.append(args[1]) or original_shortlist(*args),
    )
    vectors_df = table(spark, enumerate(matrix.tolist()))
    result_df = link_similar_vectors(
        vectors_df, recall=1 - 1e-9, cell_rows=600, tile_rows=100, sorts_per_pass=20
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(matrix)
    assert captured_cells[0].selectExpr("max(n_loose)", "max(n_strips)").first() == (
        1,
        11,
    )


def test_dense_chained_and_diffuse_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    chain = [unit(rng.standard_normal((40, 32)))]
    for cosine in (0.93, 0.9001, 0.8999, 0.97, 0.92):
        chain.append(make_vectors_at_cosine(chain[-1], cosine, rng))
    diffuse_cluster = make_vectors_at_cosine(chain[0][[0] * 150], 0.948, rng)
    matrix = rng.permutation(
        np.vstack([*chain, 7 * diffuse_cluster, chain[1][[3] * 90]])
    ).astype(np.float32)

    vectors_df = table(spark, enumerate(matrix.tolist()), "float")
    result_df = link_similar_vectors(
        vectors_df, recall=1 - 1e-9, cell_rows=128, tile_rows=110, sorts_per_pass=12
    )
    assert collect_sorted_tuples(result_df) == brute_force_dedup(matrix)


def test_meets_target_recall_for_pairs_at_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.standard_normal((1500, 64)))
    vectors_df = table(
        spark,
        enumerate(
            np.vstack(
                [base_vectors, make_vectors_at_cosine(base_vectors, 0.900001, rng)]
            ).tolist()
        ),
    )
    actual = collect_sorted_tuples(
        link_similar_vectors(vectors_df, recall=0.95, cell_rows=100, sorts_per_pass=12)
    )
    assert all(
        component == (n % 1500 if n_links else n) and n_links <= 1
        for n, n_links, component, _ in actual
    )
    assert 0.95 <= sum(n_links for _, n_links, *_ in actual) / 3000 < 1


@pytest.mark.parametrize(
    ("background", "most_fetched"), [(0, 0.2), (0.5, 0.3), (0.7, 0.2)]
)
def test_job_maintains_recall_on_anisotropic_vectors(
    spark, tmp_path, monkeypatch, background, most_fetched
):
    rng = np.random.default_rng(4)
    anisotropic_vectors = make_vectors_at_cosine(
        unit(np.ones((4500, 64))), math.sqrt(background), rng
    )
    matrix = np.vstack(
        [
            anisotropic_vectors,
            make_vectors_at_cosine(anisotropic_vectors[:300], 0.9001, rng),
        ]
    ).astype(np.float32)
    table(spark, enumerate(matrix.tolist()), "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    verify_calls = []
    original_verify = embedding_dedup._verify
    monkeypatch.setattr(
        embedding_dedup,
        "_verify",
        lambda *args: verify_calls.append(args) or original_verify(*args),
    )

    actual = np.array(
        [
            row[1]
            for row in collect_sorted_tuples(
                jobs.group_similar_embeddings(spark, str(tmp_path))
            )
        ]
    )
    expected = (unit(matrix.astype(float)) @ unit(matrix.astype(float)).T >= 0.9).sum(
        axis=1
    ) - 1
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() >= 590
    candidates_df, _, plan = verify_calls[0]
    assert "embedding" not in candidates_df.columns and (plan.cell_bits > 2) == (
        background > 0
    )
    assert candidates_df.count() <= most_fetched * len(matrix) * min(8, plan.n_sorted)


def test_threshold_is_inclusive_and_high_dimensional_vectors_are_not_truncated(spark):
    long_vector = np.random.default_rng(5).standard_normal(50_000)
    negated_tail_vector = np.concatenate([long_vector[:40_000], -long_vector[40_000:]])
    rows = [[10.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0], [9.0 - 1e-9, -3.0, -3.0, -1.0]]
    rows += [
        vector.tolist()
        for vector in (long_vector, long_vector + 0.1, negated_tail_vector)
    ]
    result_df = link_similar_vectors(table(spark, enumerate(rows)))
    assert collect_sorted_tuples(result_df, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 5),
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    rows += [(24, [5.0]), (24, [5.0]), (None, [2.0]), (None, [-2.0])]
    result_df = link_similar_vectors(
        with_extra_columns(table(spark, rows), "node", "copies", "n_links", "cell")
    )
    assert collect_sorted_tuples(result_df) == [
        *[(None, 0, None, True), (None, 2, 24, False)],
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True), (23, 0, 23, True)],
        *[(24, 2, 24, True)] * 2,
    ]
    assert link_similar_vectors(table(spark, [])).isEmpty()


def test_plan_adds_projections_only_while_they_separate_unrelated_from_similar_vectors():
    agreements = (
        1 - math.acos(background) / math.pi for background in (0, 0.5, 0.7, 0.85, 0.95)
    )
    plans = [
        plan_search(10**6, 0.9, 0.999, 2048, agreement=agreement)
        for agreement in agreements
    ]
    assert [plan.n_projections for plan in plans] == [64, 64, 192, 512, 64]
    assert len({plan.min_collisions for plan in plans}) == 1


def test_sorted_projection_count_scales_sublinearly_with_vector_count():
    small_plan, large_plan = (plan_search(n, 0.9, 0.999, 2048) for n in (10**6, 10**9))
    assert (
        large_plan.cell_bits == small_plan.cell_bits + 10
        and large_plan.n_sorted < 6 * small_plan.n_sorted
    )
    assert plan_search(10, 0.9, 0.9, 2048).min_collisions > small_plan.min_collisions
    with pytest.raises(ValueError, match="between 0 and 1"):
        plan_search(10, 0.9, 1.0, 2048)
