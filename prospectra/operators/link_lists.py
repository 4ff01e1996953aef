"""Select sources for, validate and diff the lists of links to fetch. Each list is keyed by site and run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospectra.functions.expressions import first_matching_label
from prospectra.functions.text import UNKNOWN
from prospectra.functions.urls import (
    id_code,
    id_prefix,
    is_programme_code,
    get_query_param,
)
from prospectra.operators.joins import skew_join, add_group_totals
from prospectra.operators.ranking import first_per_key, add_row_numbers
from prospectra.schemas import LINK_FIELDS, RUN_KEY

# A search form that yields fewer links than this is assumed to be broken.
MIN_FORM_LINKS = 100

_SOURCES = ("form", "pattern", "saved")
_LIST_ENTRY_KEY = (*RUN_KEY, "bac_value", "ramz_code")


def union_link_sources(
    form_links: DataFrame, pattern_links: DataFrame, saved_links: DataFrame
) -> DataFrame:
    """Union the three link sources, giving each link a ``part`` (a track or a file) and a ``position`` within it."""
    pattern_window = Window.partitionBy("site").orderBy("bac_value", "ramz_code")
    # A site has at most one pattern link per fixed track and known code.
    pattern_links = pattern_links.withColumn(
        "position", F.row_number().over(pattern_window)
    )
    link_columns = ["site", *LINK_FIELDS, "position"]
    return (
        form_links.selectExpr(
            *link_columns, "'form' AS source", "track_position AS part"
        )
        .unionByName(
            pattern_links.selectExpr(*link_columns, "'pattern' AS source", "1 AS part")
        )
        .unionByName(
            saved_links.selectExpr(*link_columns, "'saved' AS source", "1 AS part")
        )
    )


def choose_link_sources(
    candidate_links: DataFrame, min_form_links: int = MIN_FORM_LINKS
) -> DataFrame:
    """Return each site's link count per source and the single ``source`` to use. Sources are never mixed."""
    counts = candidate_links.groupBy("site").agg(
        *(F.expr(f"count_if(source = '{source}') AS n_{source}") for source in _SOURCES)
    )
    return counts.withColumn("source", _get_preferred_source(min_form_links))


def select_chosen_source_links(
    candidate_links: DataFrame, min_form_links: int = MIN_FORM_LINKS
) -> DataFrame:
    """Return the links from each site's chosen source, numbered per site using cumulative part sizes as offsets."""
    part_counts = candidate_links.groupBy("site", "source", "part").count()
    with_source_counts = part_counts.selectExpr(
        "*",
        *(
            f"sum(IF(source = '{source}', count, 0)) OVER (PARTITION BY site) AS n_{source}"
            for source in _SOURCES
        ),
    )
    part_offsets = with_source_counts.filter(
        F.col("source") == _get_preferred_source(min_form_links)
    ).selectExpr(
        "site",
        "source",
        "part",
        "sum(count) OVER (PARTITION BY site ORDER BY part) - count AS offset",
    )
    links = skew_join(
        candidate_links, part_offsets, ["site", "source", "part"], "inner"
    )
    return links.selectExpr(
        "site", "offset + position AS position", "source", *LINK_FIELDS
    )


def _get_preferred_source(min_form_links: int) -> Column:
    priority_rules = [
        ("form", f"n_form >= {min_form_links}"),
        ("pattern", "n_pattern > 0"),
        ("form", "n_form > 0"),
    ]
    return first_matching_label(
        ((source, F.expr(condition)) for source, condition in priority_rules), "saved"
    )


def sites_without_links(sites: DataFrame, links: DataFrame) -> DataFrame:
    """Return the sites for which no source produced any links."""
    return (
        sites.select("site")
        .distinct()
        .join(links.select("site").distinct(), "site", "left_anti")
    )


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Keep the first link per track and code in each list."""
    return first_per_key(links, _LIST_ENTRY_KEY, ["link_id"]).select(
        *RUN_KEY, "link_id", *LINK_FIELDS
    )


def add_link_positions(links: DataFrame) -> DataFrame:
    """Add each link's ``position`` within its list."""
    return add_row_numbers(links, RUN_KEY, ["link_id"]).select(
        *RUN_KEY, "position", "link_id", *LINK_FIELDS
    )


def link_verdicts(links: DataFrame) -> DataFrame:
    """Validate each link, returning its id prefix and code, and the first failed check or ``ok``."""
    with_first_id = add_group_totals(
        links, _LIST_ENTRY_KEY, F.min("link_id").alias("first_link_id")
    )
    with_id_parts = with_first_id.withColumns(
        {"id_prefix": id_prefix("ramz_id"), "id_code": id_code("ramz_id")}
    )
    error_conditions = [
        (
            "missing_field",
            F.coalesce(F.array_contains(F.array(*LINK_FIELDS), ""), F.lit(True)),
        ),
        ("bad_code", ~is_programme_code("ramz_code")),
        ("code_mismatch", F.expr("id_code <> ramz_code")),
        ("track_mismatch", F.expr("id_prefix NOT IN ('', bac_value)")),
        ("url_mismatch", ~F.equal_null(get_query_param("url", "id"), "ramz_id")),
        ("repeat", F.expr("first_link_id < link_id")),
    ]
    return with_id_parts.select(
        "link_id",
        "id_prefix",
        "id_code",
        first_matching_label(error_conditions, "ok").alias("verdict"),
    )


def links_per_track(links: DataFrame, list_key: tuple[str, ...] = RUN_KEY) -> DataFrame:
    """Count the links per track in each list, and rank the tracks by descending count."""
    track = F.coalesce("bac_text", F.lit(UNKNOWN)).alias("track")
    counts = links.groupBy(*list_key, track).agg(F.count("*").alias("n_links"))
    rank_window = Window.partitionBy(*list_key).orderBy(F.desc("n_links"), "track")
    return counts.withColumn("position", F.row_number().over(rank_window))


def diff_link_lists(links: DataFrame) -> DataFrame:
    """Return the URLs ``added`` or ``removed`` in each list compared with the site's previous list."""
    previous_run_id = F.lag("run_id").over(Window.partitionBy("site").orderBy("run_id"))
    run_pairs = (
        links.select(*RUN_KEY)
        .distinct()
        .withColumn("previous_run_id", previous_run_id)
        .filter("previous_run_id IS NOT NULL")
    )
    # Each list appears in up to two comparisons: once as the current list and once as the previous one.
    exploded_pairs = run_pairs.selectExpr(
        "*", "explode(array(run_id, previous_run_id)) AS listed_in"
    )
    urls = links.filter("url IS NOT NULL").selectExpr(
        "site", "run_id AS listed_in", "url"
    )
    return (
        skew_join(urls, exploded_pairs, ["site", "listed_in"], "inner")
        .groupBy(*RUN_KEY, "url", "previous_run_id")
        .agg(
            F.expr("bool_or(listed_in = run_id) AS is_listed"),
            F.expr("bool_or(listed_in <> run_id) AS was_listed"),
        )
        .filter("is_listed <> was_listed")
        .selectExpr(
            *RUN_KEY,
            "url",
            "previous_run_id",
            "IF(is_listed, 'added', 'removed') AS change",
        )
    )
