"""Extract programme links through the search form: parse its tracks, endpoints and search results."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.expressions import with_pushdown_barrier, let, slice_by_index
from prospectra.functions.markup import (
    PhraseSearch,
    ElementSelector,
    select_elements,
    span_length,
    with_span_texts,
)
from prospectra.functions.urls import (
    id_code,
    get_query_param,
    resolve_url,
    build_site_url,
    web_page_url,
)
from prospectra.operators.captures import (
    CAPTURE_ORDER,
    filter_served_pages,
    get_site_pages,
)
from prospectra.operators.elements import (
    TextExtractor,
    count_bytes,
    explode_entries,
    explode_nested_elements,
)
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import first_per_key

_QUOTED_TARGET_PATTERN = rf'"([^"]*{re.escape(layout.DETAIL_SCRIPT)}[^"]*)"'
_STANDALONE_CODE_PATTERN = r"(?<![\p{L}\p{N}_])\p{Nd}{5,6}(?![\p{L}\p{N}_])"
_LINK_MATCH_SCHEMA = (
    "struct<found_by: string, ramz_code: string, ramz_id: string, target: string>"
)


def extract_search_forms(responses: DataFrame) -> DataFrame:
    """Return one row per site with a home page, with the parsed ``page`` and the ``action`` of its first form."""
    page = select_elements(
        "body",
        forms=ElementSelector("form", "action"),
        selects=ElementSelector("select", "name", counting="option"),
        outer_selects=ElementSelector(
            "select", "name", counting="option", outermost=True
        ),
        options=ElementSelector(
            "option",
            "value text",
            searches={"prompt": PhraseSearch([layout.PLACEHOLDER_WORD])},
        ),
    )
    home_pages = filter_served_pages(
        get_site_pages(responses, [layout.HOME_PATH])
    ).withColumn("page", page)
    return home_pages.selectExpr("site", "get(page.forms, 0).action AS action", "page")


def extract_form_options(forms: DataFrame) -> DataFrame:
    """Return one row per option of every select in :func:`extract_search_forms`. Both positions are 1-based."""

    def estimate_size(select: Column, option: Column) -> Column:
        return count_bytes(select["name"], option["value"]) + span_length(
            option["text"]
        )

    def build_columns(
        select: Column, option: Column, extract_text: TextExtractor
    ) -> dict[str, Column]:
        return {
            "select_name": select["name"],
            "value": option["value"],
            "text": extract_text(option["text"]),
        }

    options = explode_nested_elements(
        forms, "selects", "options", estimate_size, build_columns
    ).filter("inner_position > 0")
    return options.withColumnsRenamed(
        {"outer_position": "select_position", "inner_position": "option_position"}
    )


def is_choice(option: Column) -> Column:
    """Check that an option from :func:`extract_search_forms` is not a placeholder such as "please choose"."""
    return (
        ~option["value"].isin("", "0")
        & (span_length(option["text"]) > 0)
        & F.isnull(option["prompt"])
    )


def extract_form_tracks(forms: DataFrame) -> DataFrame:
    """Return the first non-placeholder option per value on each site's home page, as ``bac_value`` and ``bac_text``.

    Options are filtered within their page's row using their spans, so text is only extracted for the tracks. An option
    inside nested selects is attributed to the outermost one.
    """

    def get_valid_options(select: Column, index: Column) -> Column:
        options = F.filter(
            slice_by_index("page.options", select["n_before"], select["n_inside"]),
            is_choice,
        )
        return F.transform(options, lambda option: option.withField("select", index))

    def add_position(option: Column, index: Column) -> Column:
        return option.withField("position", index + 1)

    def get_select_name(option: Column) -> Column:
        return F.get("page.outer_selects", option["select"])["name"]

    def build_columns(option: Column, extract_text: TextExtractor) -> dict[str, Column]:
        option_columns = {
            "bac_value": option["value"],
            "bac_text": extract_text(option["text"]),
            "position": option["position"],
        }
        return option_columns | {"select_name": get_select_name(option)}

    valid_options = F.flatten(F.transform("page.outer_selects", get_valid_options))
    tracks = forms.withColumn(
        "entries",
        F.transform(
            let(valid_options, lambda arr: _deduplicate_by_field(arr, "value")),
            add_position,
        ),
    )
    return explode_entries(
        tracks,
        lambda option: count_bytes(get_select_name(option))
        + span_length(option["text"]),
        build_columns,
    )


def extract_link_candidates(
    responses: DataFrame, matches_per_chunk: int = 250_000
) -> DataFrame:
    """Return one row per programme link in each captured search, with its 1-based ``position`` on the page.

    Popup anchors come first, then anchors in table cells that contain a code, then direct anchors. An anchor matches
    once per enclosing cell, so unclosed cells can produce millions of matches on one page. Cells are therefore
    processed in chunks of at most ``matches_per_chunk`` matches, or of one cell. Chunking does not affect the result.
    """
    cells_with_counts = F.transform(
        "cells", lambda cell: cell.withField("n_finds", F.size(_get_cell_targets(cell)))
    )
    cells_per_chunk = F.expr(
        f"int(greatest(1, {matches_per_chunk} DIV greatest(1, size(targets))))"
    )
    pages = _add_link_matches(responses).withColumns(
        {"cells": cells_with_counts, "per_part": cells_per_chunk}
    )
    chunks = pages.withColumn(
        "skipped", F.expr("explode(sequence(0, size(cells), per_part))")
    )

    matches = F.concat(
        F.expr("IF(skipped = 0, popups, array())"),
        _extract_cell_matches(F.expr("slice(cells, skipped + 1, per_part)")),
        F.expr("IF(skipped + per_part > size(cells), direct, array())"),
    )
    skipped_match_count_sql = (
        "aggregate(slice(cells.n_finds, 1, skipped), 0L, (total, n) -> total + n)"
    )
    position_offset = F.expr(
        f"IF(skipped = 0, 0, size(popups) + {skipped_match_count_sql}) AS n_earlier"
    )
    chunk_matches = chunks.select(
        "response_id",
        "site",
        position_offset,
        with_pushdown_barrier(matches).alias("finds"),
    )
    return (
        chunk_matches.select("response_id", "site", "n_earlier", F.posexplode("finds"))
        .select(
            "response_id",
            F.expr("n_earlier + pos + 1 AS position"),
            _resolve_link_match(F.col("col")).alias("link"),
        )
        .select("response_id", "position", "link.*")
    )


def parse_search_results(responses: DataFrame) -> DataFrame:
    """Replace each search capture's body with ``links``: its :func:`extract_link_candidates`, keeping the first per code.

    A capture that did not return a page has no links. Parsing happens in the scan stage, so bodies are never shuffled.
    All matches in a cell share its code, so only the first is evaluated, regardless of how deeply cells are nested.
    """
    matches = F.concat(
        "popups", _extract_cell_matches(F.col("cells"), first_only=True), "direct"
    )
    links = with_pushdown_barrier(
        F.transform(
            let(matches, lambda arr: _deduplicate_by_field(arr, "ramz_code")),
            _resolve_link_match,
        )
    ).alias("links")
    return _add_link_matches(responses).select(
        *(name for name in responses.columns if name != "body"), links
    )


def explode_links(pages: DataFrame) -> DataFrame:
    """Explode each page's ``links`` into one row per link, with its fields and 1-based ``position``."""
    exploded = pages.select("*", F.posexplode("links")).selectExpr(
        "*", "pos + 1L AS position", "col.*"
    )
    return exploded.drop("links", "pos", "col")


def select_form_links(
    tracks: DataFrame, results: DataFrame, paths: Sequence[str] = layout.SEARCH_PATHS
) -> DataFrame:
    """For each track from :func:`extract_form_tracks`, return the links of the first endpoint with any in ``results``."""
    responses_with_links = _select_search_responses(results).filter("size(links) > 0")
    matched = skew_join(
        _build_search_requests(tracks, paths),
        responses_with_links.hint("merge"),
        ["url", "params"],
        "inner",
    ).drop("url")
    first_responses = first_per_key(matched, ["site", "bac_value"], ["endpoint_rank"])
    track_columns = ["bac_text", "track_position", "endpoint_rank", "method"]
    return explode_links(first_responses).select(
        "site", "bac_value", "ramz_code", *track_columns, "position", "ramz_id", "url"
    )


def get_next_searches(tracks: DataFrame, results: DataFrame) -> DataFrame:
    """Return each track's first uncaptured search request, unless an earlier endpoint already returned links."""
    responses = _select_search_responses(results).selectExpr(
        "url", "params", "has_get", "lacks_post", "size(links) AS n_links"
    )
    next_method = F.expr(
        "CASE WHEN has_get IS NOT TRUE THEN 'GET' WHEN lacks_post THEN 'POST' END"
    )
    searches = _build_search_requests(tracks).filter(F.isnotnull(web_page_url("url")))
    candidates = skew_join(searches, responses, ["url", "params"]).withColumn(
        "method", next_method
    )
    first_candidates = first_per_key(
        candidates.filter("method IS NOT NULL OR n_links > 0"),
        ["site", "bac_value"],
        ["endpoint_rank"],
    )
    return first_candidates.filter("method IS NOT NULL").select(
        "site", "url", "method", "params"
    )


def _build_search_requests(
    tracks: DataFrame, paths: Sequence[str] = layout.SEARCH_PATHS
) -> DataFrame:
    """Build the search ``url`` and ``params`` for each track and endpoint, ranking the form's own action first."""
    form_endpoint = F.when(
        F.col("action") != "", resolve_url(build_site_url("site", F.lit("")), "action")
    )
    endpoints = F.array(
        form_endpoint, *(build_site_url("site", F.lit(path)) for path in paths)
    )
    return tracks.withColumnRenamed("position", "track_position").select(
        "*",
        F.format_string(layout.SEARCH_PARAMS, "bac_value").alias("params"),
        F.posexplode(endpoints).alias("endpoint_rank", "url"),
    )


def _select_search_responses(results: DataFrame) -> DataFrame:
    """Return the ``links`` of each search's latest GET response, falling back to POST if the GET status is not 200.

    A network error does not count as a response.
    """

    def get_latest_response(method: str) -> Column:
        sort_key = F.when(F.col("method") == method, F.struct(*CAPTURE_ORDER))
        return F.max_by(F.struct("method", "status", "links"), sort_key).alias(
            f"by_{method.lower()}"
        )

    return (
        results.groupBy("url", "params")
        .agg(get_latest_response("GET"), get_latest_response("POST"))
        .selectExpr(
            "*",
            "CASE by_get.status = 200 WHEN true THEN by_get WHEN false THEN by_post END AS answer",
        )
        .selectExpr(
            "url",
            "params",
            "answer.method",
            "answer.links",
            "by_get IS NOT NULL AS has_get",
            "by_get.status <> 200 AND by_post IS NULL AS lacks_post",
        )
    )


def _add_link_matches(responses: DataFrame) -> DataFrame:
    """Return search captures with their ``popups`` and ``direct`` matches, and the ``cells`` with a code and anchors.

    ``targets`` has one entry per anchor on the page: its popup target, or an empty string if it has none.
    """

    def extract_popup_target(href: Column) -> Column:
        return F.when(
            href.contains(layout.POPUP_FUNCTION),
            F.regexp_extract(href, _QUOTED_TARGET_PATTERN, 1),
        ).otherwise("")

    def is_popup(target: Column, index: Column) -> Column:
        return (target != "") & F.get("page.anchors", index)["href"].contains(
            f"javascript:{layout.POPUP_FUNCTION}"
        )

    def is_direct(href: Column) -> Column:
        return (
            href.contains(layout.DETAIL_SCRIPT)
            & href.contains("id=")
            & ~href.ilike("javascript:%")
        )

    def get_cells_with_code(extract_text: TextExtractor) -> Column:
        def add_code(cell: Column) -> Column:
            return cell.withField(
                "code",
                F.regexp_extract(
                    extract_text(cell["text"]), _STANDALONE_CODE_PATTERN, 0
                ),
            )

        cells_with_anchors = F.filter("page.cells", lambda cell: cell["n_inside"] > 0)
        return F.filter(
            F.transform(cells_with_anchors, add_code), lambda cell: cell["code"] != ""
        )

    def build_matches_with_id(found_by: str, targets: Column) -> Column:
        matches = F.transform(
            targets, lambda target: _build_link_match(found_by, target, F.lit(None))
        )
        return F.filter(matches, lambda find: F.isnotnull(find["ramz_id"]))

    selectors = {
        "anchors": ElementSelector("a", "href"),
        "cells": ElementSelector("td", "text", counting="a"),
    }
    page = select_elements(F.expr("IF(status = 200, body, NULL)"), **selectors)
    match_columns = {
        "popups": build_matches_with_id("popup", F.filter("targets", is_popup)),
        "cells": with_span_texts("page", get_cells_with_code),
        "direct": build_matches_with_id(
            "direct", F.filter("page.anchors.href", is_direct)
        ),
    }
    searches = responses.filter("params IS NOT NULL").withColumn("page", page)
    return searches.withColumn(
        "targets", F.transform("page.anchors.href", extract_popup_target)
    ).withColumns(match_columns)


def _get_cell_targets(cell: Column) -> Column:
    return F.array_remove(
        slice_by_index("targets", cell["n_before"], cell["n_inside"]), ""
    )


def _extract_cell_matches(cells: Column, first_only: bool = False) -> Column:
    def build_matches(cell: Column) -> Column:
        targets = (
            F.slice(_get_cell_targets(cell), 1, 1)
            if first_only
            else _get_cell_targets(cell)
        )
        return F.transform(
            targets, lambda target: _build_link_match("cell", target, cell["code"])
        )

    return F.flatten(F.transform(cells, build_matches))


def _build_link_match(found_by: str, target: Column, code: Column) -> Column:
    """Build an unresolved link struct, falling back to the cell's ``code`` if the target has no id."""

    def build_struct(ramz_id: Column) -> Column:
        return F.struct(
            F.lit(found_by), F.coalesce(code, id_code(ramz_id)), ramz_id, target
        )

    return let(F.coalesce(get_query_param(target, "id"), code), build_struct).cast(
        _LINK_MATCH_SCHEMA
    )


def _resolve_link_match(find: Column) -> Column:
    return find.withField(
        "url", resolve_url(build_site_url("site", F.lit("")), find["target"])
    ).dropFields("target")


def _deduplicate_by_field(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs by the field ``key``, keeping first occurrences in their original order."""

    def get_first_indices(sorted_keys: Column) -> Column:
        return F.filter(
            sorted_keys,
            lambda item, index: ~F.equal_null(
                item["key"], F.get(sorted_keys, index - 1)["key"]
            ),
        )["at"]

    indexed_keys = F.transform(
        entries,
        lambda entry, index: F.struct(entry[key].alias("key"), index.alias("at")),
    )
    return F.transform(
        F.sort_array(let(F.sort_array(indexed_keys), get_first_indices)),
        lambda index: F.get(entries, index),
    )
