import hashlib
import random

import pytest

from prospectra.llm import jobs
from prospectra.llm.substring_dedup import remove_duplicate_passages, difference_cover
from tests.llm.corpus import make_corpus_df, make_text, split, with_extra_columns
from tests.support.compare import rows_of, collect_sorted_tuples


def reference_removed_positions(rows, window):
    seen, removed = set(), {}
    for doc_id, text in sorted(rows):
        words, removed[doc_id] = split(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


def get_remaining_words(text, removed_positions):
    return [
        word for pos, word in enumerate(split(text)) if pos not in removed_positions
    ]


@pytest.mark.parametrize(("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5)])
def test_difference_cover_has_common_shift_for_every_residue_pair(period, size):
    cover = difference_cover(period)
    residues = range(period)
    assert len(cover) == size
    for i in residues:
        for j in residues:
            assert any(
                (i + shift) % period in cover and (j + shift) % period in cover
                for shift in residues
            )


def test_removes_20_word_but_not_19_word_duplicates_at_every_offset_pair(spark):
    rows, expected = [], []
    for length in (19, 20):
        for offsets in ((i, j) for i in range(13) for j in range(13)):
            passage = make_text(length, (length, offsets))
            for offset, n_removed in zip(offsets, (0, 20 * (length == 20))):
                expected.append((len(rows), n_removed))
                rows.append(
                    (
                        len(rows),
                        " ".join(f"own{len(rows)}-{n}" for n in range(offset))
                        + " "
                        + passage,
                    )
                )
    assert (
        collect_sorted_tuples(
            remove_duplicate_passages(make_corpus_df(spark, rows), block_bytes=5000),
            "doc_id",
            "n_removed",
        )
        == expected
    )


@pytest.mark.parametrize(("window", "period"), [(9, 7), (6, 6), (8, 1)])
def test_dense_overlaps_match_brute_force_reference(spark, window, period):
    rng = random.Random(window)
    tokens = [
        word + separator
        for word in ("a", "A", "é\u00a0é")
        for separator in (" ", " ", "\n", " \t\r\x0b\x0c")
    ]
    doc_ids = rng.sample(range(-500, 500), 120)
    rows = [
        (
            doc_id,
            rng.choice(["", "\n"]) + "".join(rng.choices(tokens, k=rng.randint(0, 60))),
        )
        for doc_id in doc_ids
    ]
    removed_by_id = reference_removed_positions(rows, window)
    text_by_id = dict(rows)
    result = rows_of(
        remove_duplicate_passages(
            make_corpus_df(spark, rows), window, period, block_bytes=1500
        )
    )
    assert len(result) == len(rows) and 0 < sum(row["n_removed"] for row in result)
    for row in result:
        text = text_by_id[row["doc_id"]]
        removed = removed_by_id[row["doc_id"]]
        assert [
            pos for span in row["removed"] for pos in range(span["start"], span["stop"])
        ] == sorted(removed)
        assert (row["n_words"], row["n_removed"], split(row["text"])) == (
            len(split(text)),
            len(removed),
            get_remaining_words(text, removed),
        )


@pytest.mark.parametrize("n_words", [20, 21, 22, 39, 40, 41, 42, 97])
def test_removes_exact_span_of_duplicate_within_document(spark, n_words):
    passage = make_text(n_words, 1)
    result_df = remove_duplicate_passages(
        make_corpus_df(spark, [(1, f"{passage} and {passage} end")])
    )
    assert collect_sorted_tuples(result_df, "n_removed", "text") == [
        (n_words, f"{passage} and end")
    ]


def test_tie_break_for_duplicate_doc_ids_is_independent_of_block_size(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, f"own{n} {make_text(30, doc_id)}")
            for doc_id in (None, 1, 2)
            for n in range(40)
        ],
    )
    first, *others = (
        collect_sorted_tuples(
            remove_duplicate_passages(docs_df, block_bytes=size), "text"
        )
        for size in (400, 1500, 1 << 20)
    )
    assert sum(len(split(text)) > 1 for (text,) in first) == 3
    assert others == [first, first]


def test_handles_edge_case_rows(spark):
    passage = make_text(25, 1)
    repeated_text = make_text(30, 2)
    long_text = make_text(200_000, 3)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, passage),
        (4, passage),
        (None, f"Top\n\n{passage}\tend \n"),
    ]
    rows += [
        (5, "la " * 50),
        (6, repeated_text),
        (6, repeated_text + " "),
        (7, long_text),
        (8, f"{long_text} more"),
    ]
    docs_df = with_extra_columns(
        make_corpus_df(spark, rows),
        "block",
        "address",
        "n_words",
        "text_hash",
        "members",
    )
    *short_rows, first_long, second_long = collect_sorted_tuples(
        remove_duplicate_passages(docs_df), "doc_id", "n_removed", "text"
    )
    assert [
        (doc_id, n_removed, text.strip() if doc_id == 6 else text)
        for doc_id, n_removed, text in short_rows
    ] == [
        (None, 25, "Top\n\nend \n"),
        (1, 0, ""),
        (2, 0, ""),
        (3, 0, " \n"),
        (4, 0, passage),
        (4, 0, passage),
        (5, 49, "la "),
        (6, 0, repeated_text),
        (6, 30, ""),
    ]
    assert first_long == (7, 0, long_text) and second_long == (8, 200_000, "more")
    assert remove_duplicate_passages(make_corpus_df(spark, [])).isEmpty()


def test_job_matches_brute_force_reference(spark, sample_dir):
    rows = collect_sorted_tuples(
        jobs.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    removed_by_id = reference_removed_positions(rows, 20)
    result_df = jobs.remove_repeated_passages(spark, sample_dir)
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_removed", "kept_sha256"
    ) == [
        (
            doc_id,
            len(split(text)),
            len(removed_by_id[doc_id]),
            hashlib.sha256(
                b" ".join(get_remaining_words(text, removed_by_id[doc_id]))
            ).hexdigest(),
        )
        for doc_id, text in rows
    ]
