"""Extract anchors, forms, scripts and element counts from captured pages.

Pages are parsed in the scan stage. Only the extracted values are shuffled, to deduplicate repeated captures.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.expressions import slice_by_index
from prospectra.functions.markup import (
    ElementSelector,
    extract_script_texts,
    select_elements,
    span_length,
    span_text,
    extract_tag_names,
)
from prospectra.functions.text import strip
from prospectra.functions.urls import get_query_param, resolve_url, web_page_url
from prospectra.operators.captures import SERVED_CONDITION
from prospectra.operators.elements import (
    TextExtractor,
    count_bytes,
    explode_nested_elements,
)
from prospectra.operators.ranking import deduplicate_by_id

AUDITED_PATHS = (layout.HOME_PATH, *layout.ARABIC_ENTRY_PATHS)
COUNTED_TAGS = ("form", "table", "select")

_CONTROL_TAGS = "input select button"
_MAX_OPTIONS_SHOWN = 3


def extract_hrefs(body: str = "body") -> Column:
    """Extract the href of every anchor on a page, in document order."""
    return F.array_compact(
        select_elements(body, anchors=ElementSelector("a", "href"))["anchors"]["href"]
    )


def resolve_link_target(page_url: str, href: str) -> Column:
    """Resolve an href to an absolute URL, or null if it does not point to a web page."""
    return web_page_url(resolve_url(page_url, strip(href)))


def resolve_anchors(pages: DataFrame, query_param: str = "id") -> DataFrame:
    """Return one row per anchor, with its absolute URL and the value of ``query_param``."""
    anchors = pages.select(
        "response_id", "url", F.posexplode(extract_hrefs()).alias("index", "href")
    )
    position = (F.col("index") + 1).cast("long").alias("position")
    resolved = anchors.select(
        "response_id", position, "href", resolve_link_target("url", "href").alias("url")
    )
    return resolved.withColumn(
        f"{query_param}_param", get_query_param("url", query_param)
    ).distinct()


def find_matching_anchors(
    pages: DataFrame,
    substring: str = layout.ARABIC_SECTION,
    n: int = 5,
    width: int = 50,
) -> DataFrame:
    """Return each page's first ``n`` anchors whose href contains ``substring``, with the page's total match count."""

    def format_anchor(anchor: Column) -> Column:
        text = F.left(span_text("page", anchor["text"]), F.lit(width))
        return F.struct(anchor["href"].alias("href"), text.alias("text"))

    return (
        pages.select(
            "response_id",
            select_elements("body", anchors=ElementSelector("a", "href text")).alias(
                "page"
            ),
        )
        .withColumn(
            "matches",
            F.filter("page.anchors", lambda anchor: anchor["href"].contains(substring)),
        )
        .withColumn("n_matching", F.size("matches").cast("long"))
        .select(
            "response_id",
            "n_matching",
            F.posexplode(F.transform(F.slice("matches", 1, n), format_anchor)),
        )
        .selectExpr(
            "response_id",
            "pos + 1 AS position",
            "col.href",
            "col.text AS link_text",
            "n_matching",
        )
        .distinct()
    )


def count_tags(pages: DataFrame, tags: Sequence[str] = COUNTED_TAGS) -> DataFrame:
    """Count the occurrences of each of ``tags`` per page."""
    with_tags = pages.withColumn("tags", extract_tag_names("body", tags))
    return with_tags.select(
        "response_id", "url", *_build_tag_count_columns(tags)
    ).distinct()


def flag_scripts(
    pages: DataFrame, keywords: Sequence[str] = layout.SCRIPT_LOGIC_KEYWORDS
) -> DataFrame:
    """Count the scripts on each page and flag those that contain any of ``keywords``."""
    page_scripts = pages.select(
        "response_id", extract_script_texts("body").alias("scripts")
    )
    return (
        page_scripts.withColumn("flagged", _get_flagged_positions("scripts", keywords))
        .selectExpr(
            "response_id",
            "size(scripts) AS n_scripts",
            "size(flagged) AS n_flagged",
            "array_join(CAST(flagged AS ARRAY<STRING>), ',') AS flagged_positions",
        )
        .distinct()
    )


def extract_form_controls(pages: DataFrame, page_key: str = "response_id") -> DataFrame:
    """Return one row per form control. A form without controls gets a single row with ``control_position`` 0.

    Forms, controls and options are parsed as flat lists and nested here, so a control inside several unclosed forms
    produces one row per form.
    """

    def get_first_options(control: Column) -> Column:
        return slice_by_index(
            "page.options",
            control["n_before"],
            F.least(control["n_inside"], F.lit(_MAX_OPTIONS_SHOWN)),
        )

    def estimate_row_size(form: Column, control: Column) -> Column:
        base_size = count_bytes(
            form["action"], form["method"], control["name"], control["type"]
        )
        size_with_options = F.aggregate(
            get_first_options(control),
            base_size,
            lambda acc, option: acc
            + count_bytes(option.value)
            + span_length(option.text),
        )
        return F.when(control["tag"] == "select", size_with_options).otherwise(
            base_size
        )

    def build_control_columns(
        form: Column, control: Column, extract_text: TextExtractor
    ) -> dict[str, Column]:
        def format_option(option: Column) -> Column:
            return F.concat_ws(
                ": ",
                F.coalesce(option["value"], F.lit("No value")),
                extract_text(option["text"]),
            )

        is_select = control["tag"] == "select"
        return {
            "action": F.coalesce(form["action"], F.lit("No action")),
            "method": F.coalesce(form["method"], F.lit("GET")),
            "control_name": F.when(
                F.isnotnull(control), F.coalesce(control["name"], F.lit("No name"))
            ),
            "control_type": F.coalesce(control["type"], control["tag"]),
            "n_options": F.when(is_select, control["n_inside"]),
            "first_options": F.when(
                is_select,
                F.array_join(
                    F.transform(get_first_options(control), format_option), " | "
                ),
            ),
        }

    page = select_elements(
        "body",
        forms=ElementSelector("form", "action method", counting=_CONTROL_TAGS),
        controls=ElementSelector(_CONTROL_TAGS, "tag name type", counting="option"),
        options=ElementSelector("option", "value text"),
    )
    # Most pages have no form, so filter them out in the JVM. The substring checks skip the regex for most of them.
    may_have_form = (
        "(contains(body, '<f') OR contains(body, '<F')) AND body RLIKE '(?i)<form'"
    )
    parsed = deduplicate_by_id(
        pages.filter(may_have_form).select(page_key, page.alias("page")), page_key
    )
    controls = explode_nested_elements(
        parsed, "forms", "controls", estimate_row_size, build_control_columns
    )
    return controls.withColumnsRenamed(
        {"outer_position": "form_position", "inner_position": "control_position"}
    )


def build_structure_report(
    sites: DataFrame, pages: DataFrame, paths: Sequence[str] = AUDITED_PATHS
) -> DataFrame:
    """Return one row per site and path, with a ``captured`` flag and element counts for successfully served pages."""
    arabic_links = F.filter(
        extract_hrefs(), lambda href: href.contains(layout.ARABIC_SECTION)
    )
    page_stats = (
        pages.withColumn("body", F.when(F.expr(SERVED_CONDITION), F.col("body")))
        .withColumns(
            {
                "tags": extract_tag_names("body", COUNTED_TAGS),
                "scripts": extract_script_texts("body"),
                "arabic_links": arabic_links,
            }
        )
        .select(
            "site",
            "path",
            F.lit(True).alias("captured"),
            "status",
            "error",
            *_build_tag_count_columns(COUNTED_TAGS),
            F.array_size("scripts").alias("n_scripts"),
            F.array_size(
                _get_flagged_positions("scripts", layout.SCRIPT_LOGIC_KEYWORDS)
            ).alias("n_logic_scripts"),
            F.when(F.isnotnull("body"), F.size("arabic_links")).alias("n_arabic_links"),
        )
    )
    expected_pages = sites.select("site", F.explode(F.lit(list(paths))).alias("path"))
    return expected_pages.join(page_stats, ["site", "path"], "left").fillna(
        {"captured": False}
    )


def _build_tag_count_columns(tags: Sequence[str]) -> list[Column]:
    return [
        F.expr(
            f"array_size(tags) - array_size(array_remove(tags, '{tag}')) AS n_{tag}s"
        )
        for tag in tags
    ]


def _get_flagged_positions(scripts: str, keywords: Sequence[str]) -> Column:
    keyword_pattern = "|".join(map(re.escape, keywords))
    return F.array_compact(
        F.transform(
            scripts,
            lambda script, index: F.when(script.rlike(keyword_pattern), index + 1),
        )
    )
