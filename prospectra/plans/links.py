"""Jobs that discover programme links and maintain the link lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.urls import get_form_value
from prospectra.operators import captures, discovery, harvest, link_lists
from prospectra.operators.ranking import deduplicate_by_id, top_n_per_key
from prospectra.plans import inputs
from prospectra.schemas import LINK_FIELDS, RUN_KEY
from prospectra.session import checkpoint, run_concurrently
from prospectra.sources import exports
from prospectra.sources.outputs import OutputFolder, resolve_run_id
from prospectra.sources.tables import read_table


def select_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options of every ``<select>`` on each site's home page, including placeholders and duplicates."""
    return harvest.extract_form_options(inputs.load_search_forms(spark, data_dir)).drop(
        "action"
    )


def track_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tracks from each site's search form in page order, excluding placeholders and duplicates."""
    return harvest.extract_form_tracks(inputs.load_search_forms(spark, data_dir)).drop(
        "action"
    )


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every programme link from the search results: popup anchors, coded table cells and direct anchors."""
    return harvest.extract_link_candidates(_load_distinct_searches(spark, data_dir))


def harvest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one link per programme code on each search result, preferring popup, then cell, then direct links."""
    track = get_form_value("params", layout.TRACK_FIELD).alias("bac_value")
    pages = harvest.parse_search_results(
        _load_distinct_searches(spark, data_dir)
    ).select("response_id", "site", track, "links")
    links = harvest.explode_links(pages)
    return links.select(
        "response_id",
        "ramz_code",
        "position",
        "site",
        "bac_value",
        "found_by",
        "ramz_id",
        "url",
    )


def endpoint_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's links from the first search endpoint that yields any, trying GET before POST."""
    return inputs.load_form_links(spark, data_dir)


def candidate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's candidate URLs for pattern discovery: every combination of track, known code and id format."""
    sites = captures.get_distinct_sites(read_table(spark, data_dir, "responses"))
    return discovery.generate_pattern_candidates(
        sites, read_table(spark, data_dir, "bac_tracks")
    )


def discover_links_by_pattern(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Discover programme pages without the search form, using probes of ids built from a track and a known code.

    Writes ``links_per_track`` and, if any links were found, the snapshot ``pattern_discovered_ramz_<run_id>.json``.
    """
    folder = OutputFolder(spark, out_dir)
    snapshot_name = f"pattern_discovered_ramz_{resolve_run_id(run_id)}.json"
    links = checkpoint(inputs.load_pattern_links(spark, data_dir))
    run_concurrently(
        spark,
        lambda: folder.save(
            "links_per_track", link_lists.links_per_track(links, ("site",))
        ),
        lambda: None if links.isEmpty() else folder.save(snapshot_name, links),
    )
    return links


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's link count per source (form, pattern and snapshot) and which source is selected."""
    return link_lists.choose_link_sources(
        inputs.load_links_from_all_sources(spark, data_dir)
    )


def collect_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    *,
    rules: layout.SiteRules = layout.STANDARD_RULES,
) -> DataFrame:
    """Collect each site's links from its search form, falling back to pattern discovery and then its latest snapshot.

    Writes the snapshot ``collected_ramz_links_<run_id>.json``, ``links_per_track`` and ``sites_without_links``. An
    existing snapshot for the same run is reused rather than overwritten.
    """
    folder = OutputFolder(spark, out_dir)
    snapshot = exports.get_collected_links_table(folder, resolve_run_id(run_id))
    links = snapshot.create(lambda: inputs.load_preferred_links(spark, data_dir, rules))
    responses, files = (
        read_table(spark, data_dir, name).select("site")
        for name in ("responses", "data_files")
    )
    folder.save_all(
        links_per_track=link_lists.links_per_track(links, ("site",)),
        sites_without_links=link_lists.sites_without_links(
            responses.union(files), links
        ),
    )
    return links


def group_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed link, id prefix and first code that range expansion starts from for each site and track."""
    return discovery.get_track_seeds(read_table(spark, data_dir, "ramz_links"))


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs to probe next: the 1,000 codes around each track's first link, excluding those already known."""
    return discovery.generate_range_candidates(
        read_table(spark, data_dir, "ramz_links")
    )


def expand_frontier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the known links with the neighbouring codes that were probed successfully, flagged as ``added``.

    Writes ``expansion_counts``: the number of links added and the new total per track, per site and overall.
    """
    links = read_table(spark, data_dir, "ramz_links")
    new_links = checkpoint(
        discovery.find_range_hits(links, read_table(spark, data_dir, "responses"))
    )
    known_links = links.select(
        "link_id", "site", *LINK_FIELDS, F.lit(False).alias("added")
    )
    expanded_links = known_links.unionByName(
        new_links.withColumn("added", F.lit(True)), allowMissingColumns=True
    )
    OutputFolder(spark, out_dir).save(
        "expansion_counts", discovery.expansion_counts(expanded_links)
    )
    return expanded_links


def expand_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of range expansion, starting from every pattern link."""
    hits = checkpoint(
        discovery.get_probe_hits(read_table(spark, data_dir, "responses"))
    )
    return discovery.compute_range_closure(
        discovery.select_pattern_links(hits, read_table(spark, data_dir, "bac_tracks")),
        hits,
    )


def validate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each link's id into track prefix and code, and flag incomplete, inconsistent or duplicate links."""
    return link_lists.link_verdicts(read_table(spark, data_dir, "ramz_links"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each link list by track and code, keeping the first link, so that no offering is fetched twice."""
    return link_lists.deduplicate_links(read_table(spark, data_dir, "ramz_links"))


def ordered_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five links of each link list for manual inspection."""
    first_links = top_n_per_key(
        read_table(spark, data_dir, "ramz_links"), RUN_KEY, ["link_id"], 5
    )
    return first_links.select(*RUN_KEY, "position", "link_id", *LINK_FIELDS)


def link_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each link list's links per track, in descending order of count."""
    return link_lists.links_per_track(read_table(spark, data_dir, "ramz_links"))


def link_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs added or removed between each site's consecutive link lists."""
    return link_lists.diff_link_lists(read_table(spark, data_dir, "ramz_links"))


def write_link_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every deduplicated link list to ``link_snapshots.json`` and return that table's contents."""
    snapshots = exports.get_link_snapshot_table(OutputFolder(spark, out_dir))
    snapshots.append(link_lists.add_link_positions(dedup_keep_first(spark, data_dir)))
    return snapshots.read()


def _load_distinct_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load search pages, deduplicated before parsing because a page's links can be many times larger than the page."""
    searches = captures.filter_served_pages(
        read_table(spark, data_dir, "responses")
    ).filter("params IS NOT NULL")
    return deduplicate_by_id(searches, "response_id")
