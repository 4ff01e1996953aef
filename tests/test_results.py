"""Compare each job with an exact result to its reference SQL or brute-force version on sample and edge-case data."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from prospectra.registry import JOBS, NETWORK_JOBS, get_reference_sql
from tests.support import plain
from tests.support.compare import assert_same_rows, rows_of
from tests.support.tables import run_sql

HAS_SAMPLE = "TEST_DATA_DIR" in os.environ
SAMPLE_PARAM = pytest.param(
    "sample",
    marks=pytest.mark.skipif(not HAS_SAMPLE, reason="TEST_DATA_DIR is not set."),
)


@pytest.fixture(scope="module")
def folders(request):
    datasets = ["sample"] * HAS_SAMPLE + ["awkward", "empty"]
    return {dataset: request.getfixturevalue(f"{dataset}_dir") for dataset in datasets}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the jobs for all selected tests concurrently, since one small job leaves most cores idle."""

    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def get_column_types(table):
    return [
        (field.name, "time" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize("tables", [SAMPLE_PARAM, "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(results, folders, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(folders[tables], get_reference_sql(name))
    assert expected.num_rows > 0
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(rows_of(actual), rows_of(expected))


@pytest.mark.parametrize("tables", [SAMPLE_PARAM, "awkward"])
@pytest.mark.parametrize("name", plain.VERSIONS)
def test_job_matches_brute_force_implementation(results, folders, name, tables):
    actual = results[name, tables].result()
    expected = plain.VERSIONS[name](folders[tables])
    assert expected
    assert_same_rows(rows_of(actual), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in NETWORK_JOBS])
def test_job_returns_no_spurious_rows_on_empty_input(results, name, tables):
    summary_row_counts = {
        "dataset_cardinalities": 1,
        "capacity_totals": 1,
        "column_profile": 20,
    }
    assert results[name, tables].result().num_rows == summary_row_counts.get(name, 0)
