"""Jobs that audit the captured sites to detect structural changes that would break the scraper."""

from pyspark.sql import DataFrame, SparkSession

from prospectra import layout
from prospectra.functions.urls import storage_key
from prospectra.operators import captures, link_graph, site_audit
from prospectra.session import checkpoint
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import read_table


def audit_site_structure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the forms, tables, scripts and Arabic links on each site's home page and Arabic entry pages.

    Writes each home page's form controls to ``home_forms``, and each served page with its storage key to ``pages``.
    """
    responses = read_table(spark, data_dir, "responses")
    pages = checkpoint(captures.get_site_pages(responses, site_audit.AUDITED_PATHS))
    home_pages = captures.filter_served_pages(pages).filter(
        pages["path"] == layout.HOME_PATH
    )
    ok_pages = pages.filter("status = 200").select(
        "url", storage_key("url").alias("storage_key"), "body", "fetched_at"
    )
    OutputFolder(spark, out_dir).save_all(
        home_forms=site_audit.extract_form_controls(home_pages, "site"), pages=ok_pages
    )
    return site_audit.build_structure_report(
        captures.get_distinct_sites(responses), pages
    )


def form_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the form controls on each served page, with the first options of each ``<select>``."""
    return site_audit.extract_form_controls(_load_served_pages(spark, data_dir))


def script_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scripts on each served page and flag those that define a function or submit a form."""
    return site_audit.flag_scripts(_load_served_pages(spark, data_dir))


def links_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served page's first five links to the Arabic section and its total count of such links."""
    return site_audit.find_matching_anchors(_load_served_pages(spark, data_dir))


def page_tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``<form>``, ``<table>`` and ``<select>`` tags on each served page."""
    return site_audit.count_tags(_load_served_pages(spark, data_dir))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each anchor on the served pages to an absolute URL and extract its ``id`` parameter."""
    return site_audit.resolve_anchors(_load_served_pages(spark, data_dir))


def link_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from a home page. The depth is null for unreachable pages."""
    return link_graph.compute_click_depths(read_table(spark, data_dir, "responses"))


def page_storage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the storage key (archive file name) of each served URL and flag key collisions."""
    return captures.build_storage_keys(read_table(spark, data_dir, "responses"))


def approx_crawl_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of requested URLs and sites, per day and overall, to size the crawl."""
    return captures.estimate_crawl_cardinalities(
        read_table(spark, data_dir, "responses")
    )


def _load_served_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.filter_served_pages(read_table(spark, data_dir, "responses"))
