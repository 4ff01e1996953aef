"""Jobs that plan and send HTTP requests, capturing the responses that all other jobs read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.urls import build_site_url
from prospectra.operators import captures, discovery, harvest, live_fetch
from prospectra.operators.live_fetch import PolitenessPolicy, Transport, send_request
from prospectra.plans import inputs
from prospectra.session import checkpoint
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import append_to_table, ensure_table, read_table


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scrape's next requests that have no captured response, each with its ``purpose``.

    The purpose is ``home``, ``search``, ``probe`` or ``detail``. A fallback request is listed only after all earlier
    attempts have failed.
    """
    responses, files = (
        read_table(spark, data_dir, name).select("site")
        for name in ("responses", "data_files")
    )
    discovery_requests = _build_discovery_requests(
        spark, data_dir, responses.union(files).distinct()
    )
    return discovery_requests.unionByName(_build_detail_requests(spark, data_dir))


def fetch_live_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    politeness: PolitenessPolicy = PolitenessPolicy(),
    transport: Transport = send_request,
) -> DataFrame:
    """Fetch the listed links over the network and append the captures to ``responses.parquet``.

    A rerun fetches only new links and retries transient failures: network errors, throttling and server errors.
    """
    folder = OutputFolder(spark, out_dir).path
    ensure_table(spark, folder, "responses")
    completed = captures.get_latest_captures(
        read_table(spark, folder, "responses")
    ).filter("status < 500 AND status <> 429")
    requests = live_fetch.filter_uncaptured(
        live_fetch.build_page_requests(read_table(spark, data_dir, "ramz_links")),
        completed,
    )
    append_to_table(
        live_fetch.fetch_requests(requests, politeness, transport), folder, "responses"
    )
    return read_table(spark, folder, "responses")


def crawl_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    sites: Sequence[str] = (),
    politeness: PolitenessPolicy = PolitenessPolicy(),
    transport: Transport = send_request,
) -> DataFrame:
    """Crawl the given sites and those already in the data folder, capturing every response that a scrape needs.

    Captures are appended to that folder's ``responses`` after each batch, so an interrupted crawl can resume. The
    folder may start empty. Returns capture counts by site, method and status.
    """
    ensure_table(spark, data_dir, "responses")
    ensure_table(spark, data_dir, "data_files")
    ensure_table(
        spark,
        data_dir,
        "bac_tracks",
        [(value, text, value) for value, text in layout.DEFAULT_TRACKS.items()],
    )
    requested_sites = spark.createDataFrame([(site,) for site in sites], "site string")
    all_sites = checkpoint(
        requested_sites.union(
            read_table(spark, data_dir, "responses").select("site")
        ).distinct()
    )

    def fetch_and_append(requests: DataFrame) -> None:
        append_to_table(
            live_fetch.fetch_requests(requests, politeness, transport),
            data_dir,
            "responses",
        )

    while not (
        batch := checkpoint(_build_discovery_requests(spark, data_dir, all_sites))
    ).isEmpty():
        fetch_and_append(batch)
    fetch_and_append(_build_detail_requests(spark, data_dir))
    return (
        read_table(spark, data_dir, "responses")
        .groupBy("site", "method", "status")
        .count()
    )


def _build_discovery_requests(
    spark: SparkSession, data_dir: str, sites: DataFrame
) -> DataFrame:
    responses = read_table(spark, data_dir, "responses")
    tracks = read_table(spark, data_dir, "bac_tracks")
    home_requests = live_fetch.build_page_requests(
        sites.withColumn("url", build_site_url("site", F.lit(layout.HOME_PATH)))
    )
    form_tracks = harvest.extract_form_tracks(inputs.load_search_forms(spark, data_dir))
    searches = harvest.get_next_searches(
        form_tracks, inputs.load_search_results(spark, data_dir)
    )
    probes = discovery.get_next_probes(
        discovery.generate_pattern_candidates(sites, tracks), responses
    )
    return (
        live_fetch.filter_uncaptured(home_requests, responses)
        .withColumn("purpose", F.lit("home"))
        .unionByName(searches.withColumn("purpose", F.lit("search")))
        .unionByName(
            live_fetch.build_page_requests(probes, "HEAD").withColumn(
                "purpose", F.lit("probe")
            )
        )
    )


def _build_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = live_fetch.build_page_requests(
        inputs.load_preferred_links(spark, data_dir)
    )
    uncaptured = live_fetch.filter_uncaptured(
        requests, read_table(spark, data_dir, "responses")
    )
    return uncaptured.withColumn("purpose", F.lit("detail"))
