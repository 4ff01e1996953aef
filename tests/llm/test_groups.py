import pytest

from prospectra.llm.columns import text_hash
from prospectra.llm.groups import select_documents_by_key
from tests.llm.corpus import with_extra_columns
from tests.support.compare import collect_sorted_tuples

TEXTS = ["stays", "goes", None, "", "goes", "stays too"]


def run_keep_filter(spark, ids, id_type="long", **options):
    base_df = spark.createDataFrame(
        list(zip(TEXTS, ids)), f"text string, doc_id {id_type}"
    )
    docs_df = with_extra_columns(base_df, "lost_id", "key", "row", "count")
    result_df = select_documents_by_key(
        docs_df,
        docs_df.filter("text IS DISTINCT FROM 'goes'").select("doc_id", text_hash()),
        **options,
    )
    assert result_df.columns == docs_df.columns
    return result_df


def has_hash_shuffle(df):
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(("bound", "moves_texts"), [(2, False), (1, True)])
def test_shuffles_only_when_dropped_ids_exceed_broadcast_limit(
    spark, with_settings, bound, moves_texts
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = run_keep_filter(spark, range(6), max_broadcast_ids=bound)
    assert has_hash_shuffle(result_df) == moves_texts
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (0, "stays"),
        (2, None),
        (3, ""),
        (5, "stays too"),
    ]


@pytest.mark.parametrize(
    ("ids", "id_type"),
    [
        ([0, 0, 2, 3], "long"),
        ([0, None, 2, 3], "long"),
        ([None, 1, 2, 3], "int"),
        ("abcd", "string"),
    ],
)
def test_keeps_selected_rows_with_duplicate_null_or_string_ids(spark, ids, id_type):
    actual = [
        (row.text, row.doc_id) for row in run_keep_filter(spark, ids, id_type).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        (row for row in zip(TEXTS, ids) if row[0] != "goes"), key=str
    )


def test_empty_input_returns_empty_result(spark):
    assert run_keep_filter(spark, []).isEmpty()
