"""Loaders for the input tables and derived views shared across jobs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra.layout import STANDARD_RULES, SiteRules
from prospectra.operators import discovery, harvest, link_lists, records
from prospectra.session import checkpoint, run_concurrently
from prospectra.sources import data_files
from prospectra.sources.tables import read_table


def load_current_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each offering."""
    return records.current_records(load_records(spark, data_dir))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all versions of the enrichment documents, unparsed."""
    return read_table(spark, data_dir, "enrichments")


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the detail records from all runs."""
    return read_table(spark, data_dir, "detail_records")


def load_search_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the search form from each site's home page."""
    return harvest.extract_search_forms(read_table(spark, data_dir, "responses"))


def load_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captured search result pages with their programme links."""
    return harvest.parse_search_results(read_table(spark, data_dir, "responses"))


def load_form_links(
    spark: SparkSession, data_dir: str, rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Load the links found through each site's search form."""
    tracks = harvest.extract_form_tracks(load_search_forms(spark, data_dir))
    return harvest.select_form_links(
        tracks, load_search_results(spark, data_dir), rules.search_paths
    )


def load_pattern_links(
    spark: SparkSession, data_dir: str, rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Load the links found by probing the known codes."""
    hits = discovery.get_probe_hits(
        read_table(spark, data_dir, "responses"), rules.known_codes
    )
    return discovery.select_pattern_links(
        hits, read_table(spark, data_dir, "bac_tracks"), rules.known_codes
    )


def load_latest_snapshot_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the links from each site's latest snapshot."""
    snapshots = data_files.parse_link_snapshots(
        read_table(spark, data_dir, "data_files"), newest_only=True
    )
    return data_files.explode_snapshot_links(snapshots).filter("position > 0")


def load_links_from_all_sources(
    spark: SparkSession, data_dir: str, rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Load the union of each site's links from its search form, pattern discovery and its latest snapshot."""
    form_links = load_form_links(spark, data_dir, rules)
    pattern_links = load_pattern_links(spark, data_dir, rules)
    return link_lists.union_link_sources(
        form_links, pattern_links, load_latest_snapshot_links(spark, data_dir)
    )


def load_preferred_links(
    spark: SparkSession, data_dir: str, rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Load each site's links from its highest-priority available source."""
    return link_lists.select_chosen_source_links(
        checkpoint(load_links_from_all_sources(spark, data_dir, rules))
    )


def load_links_by_rule_set(
    spark: SparkSession, data_dir: str, rule_sets: Sequence[SiteRules]
) -> DataFrame:
    """Load the :func:`load_preferred_links` result for each rule set, indexed by ``rule_set``. Each page is read once."""
    tracks, search_results, snapshot_links = run_concurrently(
        spark,
        lambda: checkpoint(
            harvest.extract_form_tracks(load_search_forms(spark, data_dir))
        ),
        lambda: checkpoint(load_search_results(spark, data_dir)),
        lambda: checkpoint(load_latest_snapshot_links(spark, data_dir)),
    )

    def select_preferred_links(index: int, rules: SiteRules) -> DataFrame:
        form_links = harvest.select_form_links(
            tracks, search_results, rules.search_paths
        )
        all_links = link_lists.union_link_sources(
            form_links, load_pattern_links(spark, data_dir, rules), snapshot_links
        )
        return link_lists.select_chosen_source_links(checkpoint(all_links)).withColumn(
            "rule_set", F.lit(index)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(select_preferred_links, *args) for args in enumerate(rule_sets))
        ),
    )
