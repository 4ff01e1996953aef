"""Find nearest neighbours by score without pairwise comparisons.

Rows are grouped by ``ladder`` and ordered by ``level``, with ``step`` breaking ties among the few that share a level.
Each row has an ``entries`` array, or null if it is a query-only row, and receives the entries of neighbouring rows.

Large groups are split into bands, which are scanned in parallel. A second pass over one summary per band propagates
entries across band boundaries, so no task has to process an entire large group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.operators.ranking import add_row_numbers
from prospectra.session import checkpoint, repartition_fixed

LEVELS_PER_BAND = 1000

_LEVEL_ORDER = "level, step"


class _DirectionFunctions(NamedTuple):
    """SQL function names for a search direction.

    ``toward`` and ``onward`` are the window offset functions for that direction and its opposite. ``outermost`` is the
    aggregate that selects the boundary row, from which all other rows lie in that direction.
    """

    toward: str
    onward: str
    outermost: str


_DIRECTIONS = {
    "below": _DirectionFunctions("lag", "lead", "max_by"),
    "above": _DirectionFunctions("lead", "lag", "min_by"),
}


@dataclass(frozen=True)
class NearestSelector:
    """Selects the ``count`` nearest entries. The methods take and return SQL expressions."""

    count: int

    @property
    def depth(self) -> int:
        """The number of neighbouring rows with candidate entries that each row must scan."""
        return self.count

    def offered(self, entries: str, offset_fn: str, window: str) -> str:
        """Return a row's candidate entries for the rows in the direction of the window function ``offset_fn``."""
        return entries

    def shortlist(self, entries: str) -> str:
        """Trim the entries, ordered nearest first, to those that any row may need."""
        return f"slice({entries}, 1, {self.count})"


class LeaveOneOutSelector(NearestSelector):
    """Selects enough entries to find the ``count`` nearest after excluding any one ``owner``."""

    @property
    def depth(self) -> int:
        """The scan depth, allowing for ``count`` candidate rows of the excluded owner before each required entry."""
        return self.count * (self.count + 1)

    def offered(self, entries: str, offset_fn: str, window: str) -> str:
        """Keep only the last ``count`` of consecutive rows with the same single owner; other owners never need more."""
        sole_owner = f"IF(array_min({entries}.owner) = array_max({entries}.owner), get({entries}, 0).owner, NULL)"
        same_owner_conditions = (
            f"{offset_fn}({sole_owner}, {n + 1}) OVER {window} = {sole_owner}"
            for n in range(self.count)
        )
        return f"IF({' AND '.join(same_owner_conditions)}, NULL, {entries})"

    def shortlist(self, entries: str) -> str:
        """Keep up to ``2 * count`` entries, with at most ``count`` per owner."""
        n_same_owner = "size(filter(kept, other -> other.owner = entry.owner))"
        within_limits = (
            f"size(kept) < {2 * self.count} AND {n_same_owner} < {self.count}"
        )
        merge_fn = (
            f"(kept, entry) -> IF({within_limits}, concat(kept, array(entry)), kept)"
        )
        return f"IF(size({entries}) <= {self.count}, {entries}, aggregate({entries}, slice({entries}, 1, 0), {merge_fn}))"


def hash_group_keys(**keys: Column) -> Column:
    """Hash the keys, including nulls, into a 128-bit surrogate key that is cheaper to shuffle and sort."""
    return F.unhex(
        F.md5(F.to_json(F.struct(*(key.alias(name) for name, key in keys.items()))))
    )


def add_nearest_neighbours(
    df: DataFrame,
    selector: NearestSelector,
    *directions: str,
    band_rungs: int = LEVELS_PER_BAND,
) -> DataFrame:
    """Add a column per direction, ``below`` or ``above``, with the selected neighbouring entries, nearest first."""
    df = checkpoint(df)
    source_columns = dict.fromkeys(directions, "entries")
    if df.groupBy("ladder").count().filter(F.col("count") > band_rungs).isEmpty():
        return _add_window_neighbours(
            repartition_fixed(df, "ladder"),
            ["ladder"],
            _LEVEL_ORDER,
            selector,
            source_columns,
        )

    # Split large groups into bands of equal row count, regardless of skew in the levels. Small groups get a null band.
    band_keys = ["ladder", "_band"]
    band_id = F.expr(
        f"IF(position_total > {band_rungs}, (position - 1) DIV {band_rungs}, NULL) AS _band"
    )
    banded = add_row_numbers(df, ["ladder"], _LEVEL_ORDER.split(", ")).select(
        *df.columns, band_id
    )
    band_neighbours = _add_window_neighbours(
        repartition_fixed(banded, *band_keys),
        band_keys,
        _LEVEL_ORDER,
        selector,
        source_columns,
    )
    return (
        band_neighbours.join(
            _compute_band_carryover(
                band_neighbours.filter("_band IS NOT NULL"), selector, directions
            ),
            band_keys,
            "left",
        )
        .withColumns(
            {
                direction: F.expr(
                    _concat_arrays_sql(direction, f"_carried.{direction}")
                )
                for direction in directions
            }
        )
        .withColumns(
            {
                direction: F.expr(selector.shortlist(direction))
                for direction in directions
            }
        )
        .drop("_band", "_carried")
    )


def _compute_band_carryover(
    band_neighbours: DataFrame, selector: NearestSelector, directions: Sequence[str]
) -> DataFrame:
    """Compute the entries ``_carried`` into each band by running the neighbour search over one summary row per band."""
    summary_columns = {direction: f"_{direction}_summary" for direction in directions}
    summary_exprs = (
        f"{_DIRECTIONS[direction].outermost}({_concat_arrays_sql('entries', direction)}, ({_LEVEL_ORDER})) AS {summary_columns[direction]}"
        for direction in directions
    )
    bands = band_neighbours.groupBy("ladder", "_band").agg(*map(F.expr, summary_exprs))
    candidates = bands.withColumns(
        {
            name: F.expr(f"IF(size({name}) > 0, {name}, NULL)")
            for name in summary_columns.values()
        }
    )
    carryover = _add_window_neighbours(
        candidates, ["ladder"], "_band", selector, summary_columns
    )
    return carryover.select("ladder", "_band", F.struct(*directions).alias("_carried"))


def _add_window_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    selector: NearestSelector,
    source_columns: dict[str, str],
) -> DataFrame:
    """Add neighbours within each partition of ``keys``. ``source_columns`` maps each direction to its entries column."""
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    candidates, neighbours = {}, {}
    for direction, entries in source_columns.items():
        offset_fn, reverse_offset_fn, _ = _DIRECTIONS[direction]
        candidates[direction] = F.expr(
            selector.offered(entries, reverse_offset_fn, window)
        )
        neighbour_exprs = (
            f"{offset_fn}({direction}, {n + 1}) IGNORE NULLS OVER {window}"
            for n in range(selector.depth)
        )
        neighbours[direction] = F.expr(_concat_arrays_sql(*neighbour_exprs))
    return (
        df.withColumns(candidates)
        .withColumns(neighbours)
        .withColumns(
            {name: F.expr(selector.shortlist(name)) for name in source_columns}
        )
    )


def _concat_arrays_sql(*arrays: str) -> str:
    """Return SQL that concatenates the arrays, skipping null ones."""
    return f"flatten(array_compact(array({', '.join(arrays)})))"
