"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, so Catalyst does not recompute it in each downstream filter.

    Filters are not pushed through a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(value))


def first_matching_label(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first case whose condition is true, or ``default`` if none is."""
    (label, condition), *remaining_cases = cases
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def slice_by_index(values: ColumnOrName, offset: Column, length: Column) -> Column:
    """Return ``length`` elements starting at the zero-based ``offset``.

    Elements are fetched by index because ``slice`` would copy the whole array when used inside a lambda.
    """
    return F.transform(
        F.array_repeat(offset, length), lambda start, i: F.get(values, start + i)
    )


def size_or_zero(values: ColumnOrName) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return F.greatest(F.size(values), F.lit(0))
