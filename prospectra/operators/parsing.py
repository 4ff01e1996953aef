"""Parse detail pages into records. Parsing is row-wise, so it needs no shuffle and works on streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.expressions import (
    ColumnOrName,
    with_pushdown_barrier,
    first_matching_label,
    let,
)
from prospectra.functions.markup import (
    PhraseSearch,
    SpanSearch,
    ElementSelector,
    extract_script_texts,
    select_elements,
    span_length,
    span_text,
)
from prospectra.functions.scores import format_history
from prospectra.functions.text import WHITE_SPACE, name_key
from prospectra.functions.times import format_iso_timestamp
from prospectra.operators.elements import explode_text_entries
from prospectra.operators.ranking import deduplicate_by_id
from prospectra.schemas import CONTENT_FIELDS, RECORD_FIELDS, RUN_KEY

Labels = Mapping[str, str]

# An institution cell starts with the name, and each other field follows its marker. Each ends at a line break or marker.
_MARKER_PATTERNS = {
    field: f"{marker}(?:{'|'.join(WHITE_SPACE)})*+:"
    for field, marker in layout.CONTACT_MARKERS.items()
}
_DELIMITERS = ("\r", "\n", *_MARKER_PATTERNS.values())
_CONTACT_PIECES = {
    field: SpanSearch(_MARKER_PATTERNS.get(field), _DELIMITERS)
    for field in ("institution", *_MARKER_PATTERNS)
}


def reject_reason(html_bytes: Column, link: Column) -> Column:
    """Return the reason to reject a page given its size and source link, or null if it is valid."""
    is_link_incomplete = F.isnull(
        F.concat(link["ramz_code"], link["url"], link["bac_text"])
    )
    return first_matching_label(
        [("no_html", F.zeroifnull(html_bytes) == 0), ("bad_link", is_link_incomplete)]
    )


def parse_archive(
    pages: DataFrame, extracted_at: Column, labels: Labels = layout.FIELD_LABELS
) -> DataFrame:
    """Replace ``ramz_info`` and ``html_content`` with a ``reject_reason``, the 20 record fields and a ``kind``.

    ``kind`` is ``record`` or ``reject``. A rejected page keeps its link's code, URL and track, and its page fields are
    null. A page without the data table is not rejected; its fields are empty.
    """
    passthrough_cols = [
        name
        for name in pages.columns
        if name not in ("ramz_info", "html_content", "kind")
    ]
    validated = _add_reject_reason(pages).selectExpr(
        "*",
        "ramz_info.ramz_code",
        "ramz_info.url AS ramz_url",
        "ramz_info.bac_text AS bac_type",
        "IF(reject_reason IS NULL, html_content, NULL) AS usable_html",
    )
    parsed = extract_page_fields(validated, "usable_html", labels).withColumn(
        "extraction_timestamp", format_iso_timestamp(extracted_at)
    )
    return parsed.selectExpr(
        *passthrough_cols,
        "reject_reason",
        *RECORD_FIELDS,
        "nvl2(reject_reason, 'reject', 'record') AS kind",
    )


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the distinct pages that :func:`parse_archive` rejected."""
    rejects = parsed.filter("kind = 'reject'")
    return rejects.select(
        "raw_id", *RUN_KEY, "ramz_code", "ramz_url", "bac_type", "reject_reason"
    ).distinct()


def format_parse_results(parsed: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` and the content fields from :func:`parse_archive` output, with the score history as text."""
    return parsed.select(
        *leading_cols,
        *CONTENT_FIELDS,
        format_history("score_history").alias("score_history"),
    )


def extract_page_fields(
    pages: DataFrame, html: str, labels: Labels = layout.FIELD_LABELS
) -> DataFrame:
    """Replace ``html`` with the 15 page fields and ``score_history``, all of which are null if the HTML is null.

    Each data table row maps to the first field whose phrase occurs in its label, and each field keeps its last
    non-empty value. Rows are evaluated by their spans and only the selected values are extracted, so the cost is linear
    in page size even if cells are unclosed and each one contains all subsequent cells.
    """
    return _add_parsed_fields(
        _scan_pages(pages, html, [labels]),
        list(labels),
        lambda label: label["phrase_0"],
    )


def extract_fields_by_label_sets(
    pages: DataFrame, html: str, label_sets: Sequence[Labels]
) -> DataFrame:
    """Like :func:`extract_page_fields`, but return one row per label set from a single scan, indexed by ``rule_set``."""
    fields = list(layout.FIELD_LABELS)

    def get_field_index(label: Column) -> Column:
        index_maps = (
            F.lit([fields.index(field) for field in labels]) for labels in label_sets
        )
        return F.get(
            F.array(
                *(
                    F.get(index_map, label[f"phrase_{i}"])
                    for i, index_map in enumerate(index_maps)
                )
            ),
            "rule_set",
        )

    scanned = _scan_pages(pages, html, label_sets).withColumn(
        "rule_set", F.explode(F.lit(list(range(len(label_sets)))))
    )
    return _add_parsed_fields(scanned, fields, get_field_index)


def score_history(
    scripts: ColumnOrName, pattern: str = layout.YEAR_SCORE_PATTERN
) -> Column:
    """Extract a year-to-score map from a page's scripts, keeping each year's last score of more than two characters."""

    def extract_pairs(script: Column) -> Column:
        years, scores = (
            F.regexp_extract_all(script, F.lit(pattern), group) for group in (1, 2)
        )
        return F.arrays_zip(years, scores).cast(
            "array<struct<year: string, score: string>>"
        )

    def keep_first_per_year(pairs: Column) -> Column:
        years = pairs["year"]
        first_pairs = F.transform(
            F.array_distinct(years),
            lambda year: F.element_at(pairs, F.array_position(years, year).cast("int")),
        )
        return F.map_from_entries(F.sort_array(first_pairs))

    valid_pairs = F.filter(
        F.flatten(F.transform(scripts, extract_pairs)),
        lambda pair: F.length(pair["score"]) > 2,
    )
    return let(F.reverse(valid_pairs), keep_first_per_year)


def extract_label_rows(pages: DataFrame) -> DataFrame:
    """Extract the ``position``, ``label`` and ``value`` of every data table row in each distinct archived page.

    Pages are deduplicated before cell text is extracted, so the shuffle is never larger than the pages themselves.
    """

    def build_entry(row: Column) -> Column:
        return F.struct(
            _position(row),
            *(row[cell]["text"].alias(cell) for cell in ("label", "value")),
        )

    tables = _extract_table_entries(
        pages, ["raw_id"], {}, lambda _: F.lit(True), build_entry
    )
    return explode_text_entries(deduplicate_by_id(tables, "raw_id"), "label", "value")


def extract_contacts(
    pages: DataFrame, labels: Labels = layout.FIELD_LABELS
) -> DataFrame:
    """Extract the name, address and phone from every non-empty institution cell."""

    def is_contact(row: Column) -> Column:
        return (
            row["label"]["phrase"] == list(labels).index("institution")
        ) & _is_non_empty(row["value"])

    def build_entry(row: Column) -> Column:
        return F.struct(
            _position(row),
            *(row["value"][field].alias(field) for field in _CONTACT_PIECES),
        )

    searches = {"phrase": PhraseSearch(list(labels.values())), **_CONTACT_PIECES}
    return explode_text_entries(
        _extract_table_entries(pages, ["raw_id"], searches, is_contact, build_entry),
        *_CONTACT_PIECES,
    ).distinct()


def extract_yearly_scores(pages: DataFrame) -> DataFrame:
    """Return one row per year in each archived page's score history. Runs entirely in the JVM."""
    history = score_history(extract_script_texts("html_content"))
    return pages.select(
        "raw_id", F.explode(history).alias("score_year", "score")
    ).distinct()


def find_unknown_labels(
    pages: DataFrame, labels: Labels = layout.FIELD_LABELS
) -> DataFrame:
    """Find each site's unmapped labels that have a value, with the field each is likely a spelling variant of."""

    def is_unknown(row: Column) -> Column:
        return (
            F.isnull(row["label"]["phrase"])
            & _is_non_empty(row["label"])
            & _is_non_empty(row["value"])
        )

    def build_entry(row: Column) -> Column:
        return F.struct(_position(row), row["label"]["text"].alias("label"))

    tables = _extract_table_entries(
        pages,
        ["raw_id", *RUN_KEY],
        {"phrase": PhraseSearch(list(labels.values()))},
        is_unknown,
        build_entry,
    )
    unknown_labels = explode_text_entries(deduplicate_by_id(tables, "raw_id"), "label")
    label_key = name_key("label")
    likely_field = first_matching_label(
        (field, F.contains(label_key, name_key(F.lit(phrase))))
        for field, phrase in labels.items()
    )
    return unknown_labels.groupBy("site", "label").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("raw_id").alias("n_pages"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        likely_field.alias("likely_field"),
    )


def _add_reject_reason(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "reject_reason",
        reject_reason(F.octet_length("html_content"), F.col("ramz_info")),
    )


def _scan_tables(
    html: str,
    searches: Mapping[str, PhraseSearch | SpanSearch],
    **extra_selectors: ElementSelector,
) -> Column:
    table_selector = ElementSelector("table", "class", counting="tr")
    row_selector = ElementSelector("tr", counting="td")
    return select_elements(
        html,
        tables=table_selector,
        rows=row_selector,
        cells=ElementSelector("td", "text", searches=searches),
        **extra_selectors,
    )


def _get_data_rows(page_col: str) -> Column:
    """Return the ``position`` and first two cells of each row in the first data table, or null if there is no such table."""
    is_data_table = (
        rf"array_contains(split(it.class, r'\s'), '{layout.DATA_TABLE_CLASS}')"
    )
    table_rows = f"filter(slice({page_col}.rows, table.n_before + 1, table.n_inside), row -> row.n_inside >= 2)"
    row_struct = f"struct(at + 1 AS position, {page_col}.cells[row.n_before] AS label, {page_col}.cells[row.n_before + 1] AS value)"
    first_table = f"slice(filter({page_col}.tables, it -> {is_data_table}), 1, 1)"
    return F.expr(
        f"get(transform({first_table}, table -> transform({table_rows}, (row, at) -> {row_struct})), 0)"
    )


def _position(row: Column) -> Column:
    return row["position"].alias("position")


def _is_non_empty(cell: Column) -> Column:
    return span_length(cell["text"]) > 0


def _extract_table_entries(
    pages: DataFrame,
    passthrough_cols: Sequence[str],
    searches: Mapping[str, PhraseSearch | SpanSearch],
    predicate: Callable[[Column], Column],
    build_entry: Callable[[Column], Column],
) -> DataFrame:
    """Return the archived pages with data table rows matching ``predicate``, with the page text and one entry per match."""
    entries = with_pushdown_barrier(
        F.transform(F.filter(_get_data_rows("page"), predicate), build_entry)
    ).alias("entries")
    scanned = pages.withColumn("page", _scan_tables("html_content", searches))
    return scanned.select(
        *passthrough_cols, F.struct("page.text").alias("page"), entries
    ).filter("size(entries) > 0")


def _scan_pages(pages: DataFrame, html: str, label_sets: Sequence[Labels]) -> DataFrame:
    """Replace ``html`` with ``score_history`` and ``_page``, which records each cell's first matching phrase per label set."""
    phrase_searches = {
        f"phrase_{i}": PhraseSearch(list(labels.values()))
        for i, labels in enumerate(label_sets)
    }
    page = _scan_tables(
        html,
        phrase_searches | _CONTACT_PIECES,
        scripts=ElementSelector("script", "source"),
    )
    history = F.when(F.isnotnull(html), score_history("_page.scripts.source"))
    return (
        pages.withColumn("_page", page).withColumn("score_history", history).drop(html)
    )


def _add_parsed_fields(
    scanned: DataFrame, fields: list[str], get_field_index: Callable[[Column], Column]
) -> DataFrame:
    def map_row_to_field(row: Column) -> Column:
        field_index = F.when(_is_non_empty(row["value"]), get_field_index(row["label"]))
        return F.struct(field_index.alias("field"), row["value"].alias("value"))

    def build_last_value_sql(field_index: int) -> str:
        return f"get(_rows, int(array_position(_rows.field, {field_index})) - 1).value.text"

    def build_last_contact_sql(field: str) -> str:
        return f"get(filter(_contacts.{field}, span -> span.stop > span.start), 0)"

    span_exprs = {field: build_last_value_sql(i) for i, field in enumerate(fields)}
    span_exprs |= {field: build_last_contact_sql(field) for field in _CONTACT_PIECES}
    spans_struct = F.expr(
        f"struct({', '.join(f'{span} AS {field}' for field, span in span_exprs.items())})"
    )
    default_value = F.when(F.isnotnull("score_history"), "")
    return (
        # Reverse the rows so that the first match is a field's last value.
        scanned.withColumn(
            "_rows", F.reverse(F.transform(_get_data_rows("_page"), map_row_to_field))
        )
        .withColumn(
            "_contacts",
            F.expr(
                f"filter(_rows, row -> row.field = {fields.index('institution')}).value"
            ),
        )
        .withColumn("_spans", spans_struct)
        .withColumns(
            {
                field: F.coalesce(
                    span_text("_page", F.col("_spans")[field]), default_value
                )
                for field in span_exprs
            }
        )
        .drop("_page", "_rows", "_contacts", "_spans")
    )
