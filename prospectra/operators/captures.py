"""Views of the ``responses`` table, which may contain multiple captures per request as well as duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.functions.times import utc_day
from prospectra.functions.urls import split_site_url, storage_key
from prospectra.operators.joins import skew_join, add_group_totals
from prospectra.operators.ranking import last_per_key
from prospectra.session import checkpoint

REQUEST_KEY = ("url", "method", "params")
CAPTURE_ORDER = ("fetched_at", "response_id")
SERVED_CONDITION = "status = 200 AND body IS NOT NULL"

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def newest_captures(responses: DataFrame) -> DataFrame:
    """Return the latest capture of each request, even if it failed and an older one succeeded."""
    return last_per_key(responses, REQUEST_KEY, CAPTURE_ORDER)


def get_latest_captures(responses: DataFrame, method: str = "GET") -> DataFrame:
    """Return the latest capture of each URL requested with ``method`` and no search parameters."""
    filtered_df = responses.filter((F.col("method") == method) & F.isnull("params"))
    return last_per_key(filtered_df, ["url"], CAPTURE_ORDER)


def filter_served_pages(responses: DataFrame) -> DataFrame:
    """Return successful captures with a body. Duplicates remain, as it is cheaper to deduplicate after extraction."""
    return responses.filter(SERVED_CONDITION)


def get_distinct_sites(responses: DataFrame) -> DataFrame:
    """Return the distinct sites."""
    return responses.select("site").distinct()


def match_captures_to_sites(captures: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the captures whose URL belongs to a known site, with ``site`` and ``path`` parsed from the URL.

    Only the few cross-site captures need a site lookup. Captures whose URL matches their own ``site`` use the URL as
    the join key instead, which avoids skew from sending all of a large site's captures to one task.
    """
    site, path = split_site_url("url")
    is_same_site = site == F.col("site")
    lookup_columns = {
        "_at_home": is_same_site,
        "_sought": F.when(is_same_site, F.col("url")).otherwise(site),
    }
    sites_df = get_distinct_sites(responses).selectExpr(
        "site AS _sought", "true AS _found"
    )
    joined_df = skew_join(
        captures.withColumns({"site": site, "path": path, **lookup_columns}),
        sites_df,
        ["_sought"],
    )
    return joined_df.filter("_at_home OR _found").drop("_found", *lookup_columns)


def get_site_pages(responses: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return each site's latest captures of the given paths."""
    filtered_df = responses.filter(split_site_url("url")[1].isin(*paths))
    return match_captures_to_sites(get_latest_captures(filtered_df), responses)


def build_storage_keys(responses: DataFrame) -> DataFrame:
    """Return the storage key (file name) of each URL that served a page, and the number of URLs sharing that key."""
    urls_df = checkpoint(
        filter_served_pages(responses).select("url").distinct()
    ).withColumn("storage_key", storage_key("url"))
    counts_df = add_group_totals(urls_df, ["storage_key"], F.count("*").alias("n_urls"))
    return counts_df.selectExpr(
        "url", "storage_key", "n_urls", "n_urls > 1 AS collides"
    )


def estimate_crawl_cardinalities(responses: DataFrame) -> DataFrame:
    """Estimate distinct URLs, successful URLs and sites per UTC day. The ``all`` row merges the daily HLL sketches."""
    # Hash the values first because HLL sketches ignore empty strings.
    hashed_columns = {
        "n_urls": F.xxhash64("url"),
        "n_ok_urls": F.when(F.col("status") == 200, F.xxhash64("url")),
        "n_sites": F.xxhash64("site"),
    }
    daily_df = responses.groupBy(utc_day("fetched_at").alias("day")).agg(
        *(
            F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in hashed_columns.items()
        )
    )
    periods_df = daily_df.selectExpr(
        "explode(array(CAST(day AS STRING), 'all')) AS period", *hashed_columns
    )
    return periods_df.groupBy("period").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in hashed_columns
        )
    )
