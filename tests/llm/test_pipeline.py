from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from prospectra.llm import __main__ as command
from prospectra.llm import jobs
from prospectra.registry import get_reference_sql
from prospectra.session import get_shared_dir
from tests.llm.corpus import (
    make_corpus_df,
    replace_words,
    make_text,
    split,
    with_extra_columns,
)
from tests.support.compare import assert_same_rows, rows_of, collect_sorted_tuples


def run_pipeline(spark, docs_df, data_dir):
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/stages")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    langs = ["en", "fr", "de"] * 12
    clean_rows = [
        (n, make_text(150, n, lang), lang, ("a", "b", "c", None)[n % 4])
        for n, lang in enumerate(langs)
    ]
    unknown_lang_rows = [
        (50, None, "en", "a"),
        (51, "", None, None),
        (52, "1 + 1 = 2", "en", "a"),
    ]
    unknown_lang_rows += [
        (53, "Сегодня в городе идёт снег.", None, "a"),
        (54, "9f86d081884c7d659a2feaa0c55ad015", None, "a"),
    ]
    exact_duplicates = [
        (60, clean_rows[0][1].upper(), "en", "a"),
        clean_rows[1],
        (None, clean_rows[2][1], None, "c"),
    ]
    near_duplicates = [
        (70, replace_words(clean_rows[3][1], 2, 1), "en", None),
        (71, replace_words(clean_rows[0][1], 1, 1), "en", "a"),
    ]
    docs_df = with_extra_columns(
        make_corpus_df(
            spark, clean_rows + unknown_lang_rows + exact_duplicates + near_duplicates
        ),
        "score",
        "kept",
        "row",
        "ids",
    )
    result_df = run_pipeline(spark, docs_df, tmp_path)

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == jobs.read_corpus_table(spark, str(tmp_path)).dtypes
        for df in stage_dfs
    )
    identified_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id"))
        for df in stage_dfs
    )
    assert identified_ids == Counter([*range(36), 60, 1, None, 70, 71])
    assert exact_dedup_ids == Counter([*range(1, 36), 60, 70, 71])
    assert near_dedup_ids == Counter([*range(1, 36), 60])

    words_by_source = Counter()
    for source, text in collect_sorted_tuples(stage_dfs[-1], "source", "text"):
        words_by_source[source] += len(split(text))
    assert words_by_source == {"a": 2700, "b": 7 * 256, "c": 4 * 256, None: 10 * 256}
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                result_df.filter("round_trips AND n_tokens > 2"), "doc_id"
            )
        )
        == mixed_ids
    )


def test_interrupted_run_resumes_and_cleans_up_temp_files(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    rows = [(n, make_text(256, n), "en", "a") for n in range(11)] + [
        (11, make_text(256 * 401, 11), "en", "a")
    ]
    temp_paths_before = set(Path(get_shared_dir(spark)).rglob("*"))
    calls = []

    def instrument_stage(name, stage):
        def wrapper(*args):
            calls.append(name)
            result = stage(*args)
            if len(calls) == 4:
                (tmp_path / "stages" / name / "_temporary").mkdir(parents=True)
                raise InterruptedError
            return result

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    with pytest.raises(InterruptedError):
        run_pipeline(spark, make_corpus_df(spark, rows), tmp_path)
    resumed_df, rerun_df = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
        for _ in range(2)
    )
    assert calls == [
        "language_id",
        "exact_dedup",
        "near_dedup",
        "source_mix",
        "source_mix",
        "tokenize",
    ]
    assert set(Path(get_shared_dir(spark)).rglob("*")) <= temp_paths_before

    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/stages/near_dedup").drop("n_chars")
        )
        == rows
    )
    mixed_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/stages/source_mix.1"), "text"
    )
    assert sum(len(split(text)) for (text,) in mixed_rows) == 1.5 * 256 * 412
    assert (
        collect_sorted_tuples(resumed_df, "round_trips")
        == collect_sorted_tuples(rerun_df, "round_trips")
        == [(True,)] * len(mixed_rows)
    )


def test_language_stage_without_labels_warns_and_keeps_texts_with_letters(spark):
    with pytest.warns(UserWarning, match="No document teaches"):
        filtered_df = corpus_pipeline.keep_identified_languages(
            spark, make_corpus_df(spark, [(1, "word"), (2, "1"), (3, None)]), ""
        )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,)]


@pytest.mark.filterwarnings("ignore:No document teaches")
def test_empty_input_returns_empty_result(spark, tmp_path, tokenizer_dir):
    result_df = run_pipeline(spark, make_corpus_df(spark, []), tmp_path)
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "ids",
        "n_tokens",
        "round_trips",
    ]


@pytest.mark.parametrize("job", [jobs.find_exact_copies, jobs.filter_urls])
def test_jobs_match_reference_sql(spark, sample_dir, job):
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
    expected = conn.sql(get_reference_sql(job.__name__)).to_arrow_table()
    assert_same_rows(rows_of(job(spark, sample_dir)), rows_of(expected))


def test_cli_writes_job_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(["filter_urls", "--data", sample_dir, "--out", f"{tmp_path}/out"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_tuples(jobs.filter_urls(spark, sample_dir))
