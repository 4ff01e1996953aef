import random
from collections import Counter

import pytest

from prospectra.llm import jobs, mixing
from prospectra.llm.mixing import materialize_mix, plan_mix, assign_cyclic_weights
from tests.llm.corpus import make_corpus_df, split, with_extra_columns
from tests.support.compare import rows_of, collect_sorted_tuples


def make_unique_word_docs(spark, sizes):
    """Build documents of globally unique words, with the given total word count per source."""
    rng, rows = random.Random(1), []
    for source, remaining in sizes.items():
        while remaining:
            size = min(remaining, rng.randint(1, 40))
            rows.append(
                (
                    len(rows),
                    " \n".join(f"{len(rows)}:{position}" for position in range(size)),
                    "en",
                    source,
                )
            )
            remaining -= size
    return make_corpus_df(spark, rows)


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def reference_word_allocation(targets, sizes, block_words, step=2):
    """Return words per source, allocating blocks by the highest averages method with a cap of two epochs."""
    block_counts = dict.fromkeys(
        sorted(targets, key=lambda source: (source is None, source)), 0
    )
    for _ in range(int(sum(targets.values()) / block_words + 0.500001)):
        eligible_sources = [
            source
            for source in block_counts
            if block_counts[source] * block_words < 2 * sizes[source]
        ]
        block_counts[
            max(
                eligible_sources,
                key=lambda source: targets[source] / (step * block_counts[source] + 1),
            )
        ] += 1
    return {
        source: min(n * block_words, 2 * sizes[source])
        for source, n in block_counts.items()
    }


def test_allocates_words_to_sources_by_highest_quotient(spark, monkeypatch):
    sizes = {"a": 1000, "b": 300, "c": 300, "capped": 45}
    weights = {"a": 820, "b": 166, "c": 163, "capped": 900}
    docs_df = make_unique_word_docs(spark, sizes)
    targets = {"a": 820, "b": 166, "c": 163, "capped": 90}

    def compute_allocation():
        mix = plan_mix(
            docs_df,
            make_weights_df(spark, weights),
            budget=1239 / 1645,
            max_epochs=2,
            block_words=100,
        )
        source_totals = collect_sorted_tuples(
            mix.documents.groupBy("source", "target").sum("taken")
        )
        assert {source: target for source, target, _ in source_totals} == pytest.approx(
            targets
        )
        return {source: n_words for source, _, n_words in source_totals}

    assert (
        compute_allocation()
        == reference_word_allocation(targets, sizes, 100)
        == {"a": 800, "b": 200, "c": 100, "capped": 90}
    )
    monkeypatch.setattr(mixing, "_divisor", lambda n_blocks: n_blocks + 1)
    assert (
        compute_allocation()
        == reference_word_allocation(targets, sizes, 100, step=1)
        == {"a": 900, "b": 100, "c": 100, "capped": 90}
    )


def test_shard_quotas_match_sequential_sainte_lague_allocation(spark):
    weights = {"a": 530, "b": 240, "c": 230}
    docs_df = make_unique_word_docs(spark, dict.fromkeys(weights, 1000))
    mix = plan_mix(
        docs_df,
        make_weights_df(spark, weights),
        budget=1 / 3,
        block_words=10,
        shard_blocks=7,
    )
    block_counts, expected = Counter(), Counter()
    for block in range(100):
        selected_source = max(
            weights, key=lambda source: weights[source] / (2 * block_counts[source] + 1)
        )
        block_counts[selected_source] += 1
        expected[block // 7, selected_source] += 1
    quotas = collect_sorted_tuples(mix.quotas)
    assert quotas == sorted((*key, n, 10 * n) for key, n in expected.items())
    # The D'Hondt method (divisors 1, 2, 3) would give 4, 2 and 1 here.
    assert [n for shard, _, n, _ in quotas if shard == 0] == [3, 2, 2]
    slot_totals_df = mix.spans.groupBy("shard", "slot").sum("n_words")
    assert collect_sorted_tuples(slot_totals_df) == [
        (*divmod(block, 7), 10) for block in range(100)
    ]


def test_redistributes_excess_over_epoch_cap_and_materializes_planned_words(spark):
    docs_df = make_unique_word_docs(
        spark, {"B": 100, "a": 160, "é": 440, None: 300}
    ).selectExpr("*", "length(text) AS n_chars")
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    assert collect_sorted_tuples(weights_df) == [
        (None, 5),
        ("B", 5),
        ("a", 2),
        ("é", 1),
    ]
    mix = plan_mix(docs_df, weights_df, budget=1.5, max_epochs=2, block_words=16)
    planned_rows = rows_of(mix.documents)
    allocated = Counter()
    for row in planned_rows:
        allocated[row["source"]] += row["taken"]
    targets = {"B": 200, "a": 320, "é": 380, None: 600}
    assert allocated == reference_word_allocation(
        targets, {"B": 100, "a": 160, "é": 440, None: 300}, 16
    )
    assert {row["source"]: row["target"] for row in planned_rows} == pytest.approx(
        targets
    )

    texts = dict(collect_sorted_tuples(docs_df, "doc_id", "text"))
    word_counts = Counter()
    emitted = Counter()
    for row in rows_of(materialize_mix(docs_df, mix)):
        assert row["text"] in texts[row["doc_id"]] and row["n_chars"] == len(
            row["text"]
        )
        word_counts.update((row["source"], word) for word in split(row["text"]))
        emitted[row["doc_id"]] += len(split(row["text"]))
    assert emitted == {
        row["doc_id"]: row["taken"] for row in planned_rows if row["taken"]
    }
    for source, size in {"B": 100, "a": 160, "é": 440, None: 300}.items():
        histogram = Counter(
            n for (word_source, _), n in word_counts.items() if word_source == source
        )
        assert histogram == Counter(
            {
                1: min(allocated[source], 2 * size - allocated[source]),
                2: max(allocated[source] - size, 0),
            }
        )


def test_block_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_unique_word_docs(spark, {"a": 900})
    weights_df = make_weights_df(spark, {"a": 1})

    def collect_plan(df, seed):
        return collect_sorted_tuples(
            plan_mix(df, weights_df, budget=0.5, block_words=8, seed=seed).documents
        )

    assert (
        collect_plan(docs_df.repartition(7), 1)
        == collect_plan(docs_df, 1)
        != collect_plan(docs_df, 2)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, " ", None, "empty"),
        (None, "x y", None, "a"),
        *[(3, "z\u00a0z", None, "a")] * 2,
    ]
    rows += [(4, "w " * 300_000, None, "a"), (5, "not weighted", None, "b")]
    docs_df = with_extra_columns(
        make_corpus_df(spark, rows),
        "size",
        "taken",
        "key",
        "row",
        "excerpt",
        "position",
    )
    mix = plan_mix(
        docs_df,
        make_weights_df(spark, {"a": 1, "empty": 9, "absent": 9}),
        budget=5,
        max_epochs=2,
    )
    sizes = {None: 2, 1: 0, 2: 0, 3: 1, 4: 300_000}
    expected = [
        (doc_id, sizes[doc_id], 2 * sizes[doc_id]) for doc_id in (None, 1, 2, 3, 3, 4)
    ] + [(5, 2, 0)]
    assert collect_sorted_tuples(mix.documents, "doc_id", "size", "taken") == expected
    epoch_df = docs_df.filter("source = 'a' AND text IS NOT NULL")
    assert collect_sorted_tuples(
        materialize_mix(docs_df, mix)
    ) == collect_sorted_tuples(epoch_df.union(epoch_df))
    assert jobs.plan_default_mix(make_corpus_df(spark, [])).documents.isEmpty()


def test_job_allocates_150_percent_of_corpus_size(spark, sample_dir):
    rows = collect_sorted_tuples(
        jobs.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    result_df = jobs.mix_sources(spark, sample_dir)
    assert collect_sorted_tuples(
        result_df.filter("taken BETWEEN 0 AND 2 * size"), "doc_id", "size"
    ) == [(doc_id, len(split(text))) for doc_id, text in rows]
    source_totals = collect_sorted_tuples(
        result_df.groupBy("source", "source_size", "target").sum("size", "taken")
    )
    sources, reported_sizes, targets, sizes, allocated = zip(*source_totals)
    assert reported_sizes == sizes and sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert dict(zip(sources, allocated)) == reference_word_allocation(
        dict(zip(sources, targets)), dict(zip(sources, sizes)), 256
    )
    assert allocated == pytest.approx(targets, abs=256)
    words_per_weight = max(
        target / (5, 2, 1)[i % 3] for i, target in enumerate(targets)
    )
    assert targets == pytest.approx(
        [
            min(2 * size, words_per_weight * (5, 2, 1)[i % 3])
            for i, size in enumerate(sizes)
        ]
    )


def test_merges_blocks_of_long_text_into_at_most_two_contiguous_spans(spark):
    docs_df = make_corpus_df(
        spark, [(1, " ".join(map(str, range(200_000))), "en", "books")]
    )
    mix = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [1]), budget=0.4, block_words=8
    )
    spans = [
        list(map(int, text.split()))
        for (text,) in collect_sorted_tuples(materialize_mix(docs_df, mix), "text")
    ]
    assert len(spans) <= 2
    assert all(words == list(range(words[0], words[-1] + 1)) for words in spans)
    assert (
        len({word for words in spans for word in words})
        == sum(map(len, spans))
        == 80_000
    )
