"""Compute metrics on the link graph of captured pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.urls import build_site_url
from prospectra.operators.captures import get_latest_captures, filter_served_pages
from prospectra.operators.graphs import compute_shortest_depths
from prospectra.operators.joins import skew_join
from prospectra.operators.site_audit import resolve_link_target, extract_hrefs
from prospectra.session import checkpoint, get_shuffle_partitions


def compute_click_depths(responses: DataFrame, block_links: int = 250_000) -> DataFrame:
    """Compute each current page's minimum click depth from any home page and the number of other pages linking to it."""
    targets = F.transform(
        F.array_distinct("hrefs"), lambda href: resolve_link_target("url", href)
    )
    pages = filter_served_pages(get_latest_captures(responses)).withColumn(
        "hrefs", extract_hrefs()
    )
    adjacency_lists = pages.select(
        "url",
        "site",
        F.array_except(F.array_compact(targets), F.array("url")).alias("targets"),
    )
    pages = checkpoint(_assign_blocks(checkpoint(adjacency_lists), block_links))

    outbound_links = pages.selectExpr(
        "url AS node", "block", "explode(targets) AS target"
    )
    edges = checkpoint(
        skew_join(
            outbound_links,
            pages.selectExpr("url AS target", "block AS target_block"),
            ["target"],
            "inner",
        )
    )
    home_pages = pages.filter(
        F.col("url") == build_site_url("site", F.lit(layout.HOME_PATH))
    ).selectExpr("url AS node", "block")

    depths = compute_shortest_depths(edges, home_pages).withColumnRenamed("node", "url")
    inbound_counts = edges.groupBy(F.col("target").alias("url")).count()
    page_metrics = pages.join(depths, "url", "left").join(inbound_counts, "url", "left")
    return page_metrics.selectExpr(
        "url", "site", "depth", "coalesce(count, 0) AS n_inbound"
    )


def _assign_blocks(pages: DataFrame, block_links: int) -> DataFrame:
    """Hash-partition the pages into blocks of about ``block_links`` links.

    Most links are internal to a site, so a site stays in one block unless it exceeds that size.
    """
    site_sizes = pages.groupBy("site").agg(
        F.sum(F.size("targets") + 1).alias("n_links")
    )
    n_blocks = site_sizes.selectExpr(
        f"greatest(ceil(sum(n_links) / {block_links}), {get_shuffle_partitions(pages.sparkSession)})"
    )
    salt = F.pmod(F.xxhash64("url"), F.ceil(F.col("n_links") / block_links))
    block = F.pmod(F.xxhash64("site", salt), n_blocks.scalar())
    return skew_join(pages, site_sizes, ["site"]).select(
        *pages.columns, block.alias("block")
    )
