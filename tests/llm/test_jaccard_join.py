import random
from itertools import combinations

import numpy as np
import pytest

from prospectra.llm import jaccard_join, jobs
from prospectra.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_groups,
    find_jaccard_links,
    required_matches,
)
from tests.llm.corpus import (
    components,
    make_corpus_df,
    replace_words,
    make_text,
    split,
    with_extra_columns,
    make_words,
)
from tests.support.compare import collect_sorted_tuples


def reference_shingles_and_edges(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = [word.lower() for word in split(text)]
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(a, b):
        if not a or 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)):
            return False
        return 100 * len(a & b) >= threshold_pct * len(a | b)

    return shingles, [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]


def brute_force_dedup(rows, shingle_size, threshold_pct):
    shingles, edges = reference_shingles_and_edges(rows, shingle_size, threshold_pct)
    component_ids = components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles
    )


def collect_dedup_results(df):
    return collect_sorted_tuples(df, "doc_id", "n_shingles", "component_id", "kept")


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_groups_of_edited_texts_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [make_text(rng.randint(30, 160), seed) for seed in range(12)]
    for seed in range(260):
        base_words = rng.choice(texts).split(" ")
        texts.append(
            replace_words(
                " ".join(base_words[rng.randint(0, 2) :]),
                rng.randint(0, 12 // width),
                seed,
            )
        )
    texts += [
        " ".join(rng.choices("abcdefghijklmnopQRSTuvwxyz", k=rng.randint(0, 12)))
        for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    groups = find_jaccard_groups(
        make_corpus_df(spark, rows),
        width,
        percent / 100,
        block_bytes=20_000,
        tile_rows=4,
    )
    expected = brute_force_dedup(rows, width, percent)
    assert 50 < sum(is_kept for *_, is_kept in expected) < len(rows) - 50
    assert collect_dedup_results(groups.documents) == expected
    assert groups.links.filter(f"similarity < {percent / 100}").isEmpty()


def test_similarity_join_finds_all_edges(spark):
    texts = [replace_words(make_text(80, n % 3), n % 4, n) for n in range(60)] + [
        None,
        None,
        "alone",
    ]
    rows = list(enumerate(texts))
    _, expected = reference_shingles_and_edges(rows, 3, 80)
    docs_df, edges_df = find_jaccard_links(
        make_corpus_df(spark, rows), 3, 0.8, tile_rows=4
    )
    node_by_doc_id = dict(collect_sorted_tuples(docs_df, "doc_id", "node"))
    expected_node_edges = {
        tuple(sorted((node_by_doc_id[a], node_by_doc_id[b])))
        for a, b in expected
        if texts[a] != texts[b]
    }
    assert collect_sorted_tuples(
        edges_df.selectExpr("least(a, b)", "greatest(a, b)")
    ) == sorted(expected_node_edges)
    assert collect_sorted_tuples(docs_df, "doc_id", "n_links") == [
        (doc_id, sum(doc_id in pair for pair in expected)) for doc_id, _ in rows
    ]


def test_threshold_is_inclusive_and_edge_case_texts_are_shingled_correctly(spark):
    short_words = make_words(23, 1)
    medium_words = make_words(103, 2)
    long_text = make_text(120_000, 3)
    texts = [
        " ".join(words)
        for words in (short_words, short_words[:20], medium_words, medium_words[:87])
    ]
    texts += [
        None,
        "",
        " \n",
        " \n",
        "Two  Words",
        "two\twords\n",
        "two words more",
        "É",
        "é",
        "la " * 40,
        "la " * 4,
    ]
    texts += [long_text, replace_words(long_text, 50, 1)]
    groups = find_jaccard_groups(make_corpus_df(spark, enumerate(texts)), 4, 0.85)
    _, shingle_counts, component_ids, _ = zip(*collect_dedup_results(groups.documents))
    assert shingle_counts[:-2] == (20, 17, 100, 84, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1)
    assert component_ids == (0, 0, 2, 3, 4, 5, 6, 7, 8, 8, 10, 11, 12, 13, 13, 15, 15)


def test_edge_count_is_linear_for_large_near_duplicate_group(spark):
    text = make_text(200, 1)
    rows = [(n, replace_words(text, 1, n)) for n in range(600)] + [
        (n, text) for n in range(600, 900)
    ]
    groups = find_jaccard_groups(make_corpus_df(spark, rows))
    assert set(collect_sorted_tuples(groups.documents, "component_id")) == {(0,)}
    assert groups.links.count() < 2 * 600


def test_templated_texts_shuffle_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    template = make_words(200, 1)
    texts = [
        " ".join(
            f"{word}{rng.randrange(6)}" if i % 10 == 5 else word
            for i, word in enumerate(template)
        )
        for _ in range(1000)
    ]
    rows = list(
        enumerate(
            texts
            + [replace_words(text, 3, seed) for seed, text in enumerate(texts[:20])]
        )
    )
    candidate_dfs = []
    original_filter = jaccard_join._with_enough_matches
    monkeypatch.setattr(
        jaccard_join,
        "_with_enough_matches",
        lambda *args: candidate_dfs.append(args[0]) or original_filter(*args),
    )
    assert collect_dedup_results(
        find_jaccard_groups(make_corpus_df(spark, rows), 4, 0.85).documents
    ) == brute_force_dedup(rows, 4, 85)
    assert candidate_dfs[0].count() < 100


def test_extends_prefix_only_while_estimated_cost_decreases():
    assert required_matches(np.full(100, 50), 100, 85) > 4
    assert required_matches(np.array([2] * 16 + [10**6] * 84), 100, 85) == 1
    assert required_matches(np.array([2] * 18 + [10**6] * 82), 100, 85) == 3
    assert required_matches(np.array([9]), 1, 1) == 1


def test_keeps_one_row_per_group_regardless_of_ids_and_extra_columns(spark):
    text_a, text_b, text_c = (make_text(150, seed) for seed in range(3))
    rows = [
        (None, text_a),
        (7, replace_words(text_a, 1, 1)),
        (7, replace_words(text_a, 1, 1)),
        (None, text_b),
        (None, replace_words(text_b, 1, 1)),
    ]
    rows += [
        (9, text_c),
        (9, replace_words(text_c, 1, 1)),
        (9, "something else"),
        (11, None),
        (12, None),
    ]
    docs_df = with_extra_columns(
        make_corpus_df(spark, rows),
        "key",
        "row",
        "node",
        "size",
        "block",
        "_rank",
        "a.b",
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_tuples(result_df, "doc_id", "row") == [
        (doc_id, "mine") for doc_id in (None, 7, 9, 9, 11, 12)
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_jaccard_groups(make_corpus_df(spark, [])).documents.isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_tuples(
        jobs.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    assert collect_dedup_results(
        jobs.group_near_duplicates(spark, sample_dir)
    ) == brute_force_dedup(rows, 4, 85)
