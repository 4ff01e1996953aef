"""Helpers for comparing results regardless of row order."""

import math
from datetime import UTC, datetime


def rows_of(result):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps converted to naive UTC."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_tuples(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as sorted tuples, nulls first."""
    rows = rows_of(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual, expected):
    """Assert that both lists contain the same dicts in any order, comparing floats with a 1e-9 tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert (
            actual_row
            | {
                name: expected_row[name]
                for name in actual_row
                if _floats_close(actual_row[name], expected_row.get(name))
            }
            == expected_row
        )


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _row_sort_key(row):
    values = [row[name] for name in sorted(row)]
    return [repr(value) for value in values if not isinstance(value, float)], [
        value for value in values if isinstance(value, float)
    ]


def _floats_close(actual, expected):
    return (
        isinstance(actual, float)
        and isinstance(expected, float)
        and math.isclose(actual, expected, abs_tol=1e-9)
    )
