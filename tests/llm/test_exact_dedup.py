import hashlib
import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from prospectra.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from prospectra.session import get_shared_dir
from tests.llm.corpus import make_corpus_df, make_text, with_extra_columns
from tests.support.compare import rows_of, collect_sorted_tuples

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept", "text_sha256"


def make_rows_with_duplicates(n):
    """Build skewed rows where a third share one text and the other texts have a few duplicates each."""
    rng = random.Random(n)
    texts = [
        make_text(20, 0 if doc_id % 3 == 0 else rng.randrange(n // 3), "fr")
        for doc_id in range(n)
    ]
    return [
        (doc_id, rng.choice([str, str, str.upper, str.title])(text))
        for doc_id, text in enumerate(texts)
    ]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    digests = {key: hashlib.sha256(key).hexdigest() for key in groups}
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), digests[key])
        for key, ids in groups.items()
        for doc_id in ids
    )


def test_splits_only_oversized_buckets_and_matches_reference(spark, tmp_path):
    rows = make_rows_with_duplicates(900)
    result_df = find_exact_duplicates(
        make_corpus_df(spark, rows), str(tmp_path), bucket_bytes=8000
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == reference_exact_dedup(
        rows
    )

    index = HashIndex.open(spark, str(tmp_path))
    slots = sorted(rows_of(index.directory), key=lambda row: row["slot"])
    bucket_sizes = Counter()
    for hash_value, bucket, n_bytes in collect_sorted_tuples(
        index.entries, "hash", "bucket", "n_bytes"
    ):
        assert slots[hash_value >> 63 - index.depth]["bucket"] == bucket
        bucket_sizes[bucket] += n_bytes
    assert [slot["slot"] for slot in slots] == list(range(2**index.depth))
    assert (
        max(bucket_sizes.values()) <= 8000
        and len({slot["local_depth"] for slot in slots}) > 1
    )
    for slot in slots:
        parent_shift = index.depth - slot["local_depth"] + 1
        assert (
            sum(
                size
                for bucket, size in bucket_sizes.items()
                if bucket >> parent_shift == slot["slot"] >> parent_shift
            )
            > 8000
        )
    file_buckets = [
        pq.read_table(path)["bucket"].to_pylist()
        for path in sorted(tmp_path.glob("buckets/*.parquet"))
    ]
    assert (
        len(file_buckets) == 3
        and sum(file_buckets, []) == sorted(sum(file_buckets, []))
        and sum(map(len, map(set, file_buckets))) == len(bucket_sizes)
    )


def test_resolves_hash_collisions_by_chaining_and_byte_comparison(spark, tmp_path):
    rows = make_rows_with_duplicates(150)
    result_df = find_exact_duplicates(
        make_corpus_df(spark, rows), str(tmp_path), bucket_bytes=4000, hash_bits=6
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == reference_exact_dedup(
        rows
    )
    entries_df = HashIndex.open(spark, str(tmp_path)).entries
    assert {(0, 1), (0, 2), (1, 2)} <= set(
        collect_sorted_tuples(entries_df, "link", "chain_length")
    )


def test_index_supports_lookup_and_incremental_update(spark, tmp_path):
    rows = make_rows_with_duplicates(240)
    find_exact_duplicates(
        make_corpus_df(spark, rows[200:]), f"{tmp_path}/old", bucket_bytes=6000
    )
    old_index = HashIndex.open(spark, f"{tmp_path}/old")
    new_df = make_corpus_df(spark, rows[:200])
    indexed_groups = {
        digest: (keep_id, size)
        for _, keep_id, size, _, digest in reference_exact_dedup(rows[200:])
    }
    expected = [
        (doc_id, *indexed_groups.get(digest, (None, None)))
        for doc_id, *_, digest in reference_exact_dedup(rows[:200])
    ]
    assert (
        collect_sorted_tuples(
            old_index.look_up(new_df), "doc_id", "keep_id", "group_size"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            find_exact_duplicates(new_df, f"{tmp_path}/new", old_index, 6000),
            *RESULT_COLUMNS,
        )
        == reference_exact_dedup(rows)[:200]
    )
    assert HashIndex.open(spark, f"{tmp_path}/new").depth > old_index.depth


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = make_text(150_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "É"),
        (5, "é"),
        (6, "twice"),
        (6, "twice"),
        (6, "TWICE"),
        (None, "twice"),
    ]
    rows += [
        (None, "no id"),
        (7, long_text),
        (8, long_text.upper()),
        (9, long_text + "."),
        (10, "\u212a"),
        (11, "k"),
    ]
    docs_df = with_extra_columns(
        make_corpus_df(spark, rows), "key", "hash", "bucket", "kept", "row"
    )
    result_df = find_exact_duplicates(docs_df, f"{tmp_path}/odd", bucket_bytes=1 << 20)
    assert collect_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *[
            (None, None, 1, True),
            (None, 6, 4, False),
            (1, 2, 2, False),
            (2, 2, 2, True),
        ],
        *[(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5)],
        *[(6, 6, 4, True)] * 3,
        *[(7, 8, 2, False), (8, 8, 2, True)],
        *[(doc_id, doc_id, 1, True) for doc_id in (9, 10, 11)],
    ]
    assert find_exact_duplicates(
        make_corpus_df(spark, []), f"{tmp_path}/empty"
    ).isEmpty()

    index_dirs_before = set(Path(get_shared_dir(spark)).glob("*/buckets"))
    deduped_df = drop_exact_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and set(Path(get_shared_dir(spark)).glob("*/buckets")) == index_dirs_before
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "key") == [
        (doc_id, "mine") for doc_id in (None, 2, 3, 4, 5, 6, 8, 9, 10, 11)
    ]
