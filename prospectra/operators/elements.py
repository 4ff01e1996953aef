"""Explode the elements of parsed pages into rows, using bounded memory regardless of nesting depth.

The operators take rows with a ``page`` from :func:`prospectra.functions.markup.select_elements`. A page's output rows
can be far larger than the page itself, so its entries are processed in chunks, and Spark emits each chunk's rows
before building the next. The chunk size does not affect the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.markup import span_length, with_span_texts

PART_BYTES = 4 << 20

# Estimated per-entry overhead in a row, excluding text.
_ENTRY_BYTES = 64

TextExtractor = Callable[[Column], Column]


def explode_entries(
    pages: DataFrame,
    size: Callable[[Column], Column],
    build_columns: Callable[[Column, TextExtractor], dict[str, Column]],
) -> DataFrame:
    """Replace ``page`` and its ``entries`` array with one row per entry, using the columns from ``build_columns``.

    ``size`` estimates the size of those columns for an entry, in bytes.
    """

    def build_rows(extract_text: TextExtractor) -> Column:
        def build_row(entry: Column) -> Column:
            return F.struct(
                *(
                    value.alias(name)
                    for name, value in build_columns(entry, extract_text).items()
                )
            )

        return F.transform("entries", build_row)

    passthrough_cols = [
        name for name in pages.columns if name not in ("page", "entries")
    ]
    return _chunk_entries(pages, size).select(
        *passthrough_cols, F.inline(with_span_texts("page", build_rows))
    )


def explode_text_entries(pages: DataFrame, *span_fields: str) -> DataFrame:
    """Apply :func:`explode_entries` with one column per entry field, extracting the text of ``span_fields``."""
    fields = pages.schema["entries"].dataType.elementType.names

    def build_columns(entry: Column, extract_text: TextExtractor) -> dict[str, Column]:
        return {
            name: extract_text(entry[name]) if name in span_fields else entry[name]
            for name in fields
        }

    return explode_entries(
        pages,
        lambda entry: sum(
            span_length(entry[name]).cast("long") for name in span_fields
        ),
        build_columns,
    )


def explode_nested_elements(
    pages: DataFrame,
    outer: str,
    inner: str,
    size: Callable[[Column, Column], Column],
    build_columns: Callable[[Column, Column, TextExtractor], dict[str, Column]],
) -> DataFrame:
    """Replace ``page`` with one row per pair of an ``outer`` element and an ``inner`` element nested in it.

    Each row has a 1-based ``outer_position`` and ``inner_position``, plus the columns that ``build_columns`` returns
    for the pair. ``size`` estimates their size in bytes. An empty outer element yields one row, with a null inner
    element at position 0.
    """

    def build_pairs(outer_index: Column) -> Column:
        n_inside = F.get(f"page.{outer}", outer_index)["n_inside"]
        positions = F.sequence(F.least(n_inside, F.lit(1)), n_inside)
        return F.transform(
            positions,
            lambda position: F.struct(
                outer_index.alias("at"), position.alias("position")
            ),
        )

    def get_elements(pair: Column) -> tuple[Column, Column]:
        outer_element = F.get(f"page.{outer}", pair["at"])
        return outer_element, F.when(
            pair["position"] > 0,
            F.get(f"page.{inner}", outer_element["n_before"] + pair["position"] - 1),
        )

    def build_pair_columns(
        pair: Column, extract_text: TextExtractor
    ) -> dict[str, Column]:
        positions = {
            "outer_position": pair["at"] + 1,
            "inner_position": pair["position"],
        }
        return positions | build_columns(*get_elements(pair), extract_text)

    indexed_df = pages.withColumn(
        "entries", F.transform(f"page.{outer}", lambda _, i: i)
    )
    chunks_df = _chunk_entries(
        indexed_df,
        lambda i: F.get(f"page.{outer}", i)["n_inside"].cast("long") * _ENTRY_BYTES,
    )
    pairs_df = chunks_df.withColumn(
        "entries", F.flatten(F.transform("entries", build_pairs))
    )
    return explode_entries(
        pairs_df, lambda pair: size(*get_elements(pair)), build_pair_columns
    )


def count_bytes(*texts: Column) -> Column:
    """Return the total byte length of ``texts``, counting nulls as 0."""
    return sum(F.zeroifnull(F.octet_length(text)).cast("long") for text in texts)


def _chunk_entries(pages: DataFrame, size: Callable[[Column], Column]) -> DataFrame:
    """Emit one row per chunk of ``entries``, starting a new chunk once the current one reaches ``PART_BYTES``."""
    is_full = f"state.load >= {PART_BYTES}"
    chunk_bounds_sql = f"""aggregate(
        _sizes,
        named_struct('starts', array(0), 'load', 0L, 'at', 0),
        (state, size) -> named_struct(
            'starts', IF({is_full}, concat(state.starts, array(state.at)), state.starts),
            'load', IF({is_full}, 0, state.load) + coalesce(size, 0) + {_ENTRY_BYTES},
            'at', state.at + 1),
        state -> transform(state.starts, (start, i) -> struct(start, coalesce(get(state.starts, i + 1), state.at) stop))
    )"""
    return (
        pages.withColumn("_sizes", F.transform("entries", size))
        .withColumn("_part", F.explode(F.expr(chunk_bounds_sql)))
        .withColumn(
            "entries",
            F.expr("slice(entries, _part.start + 1, _part.stop - _part.start)"),
        )
        .drop("_sizes", "_part")
    )
