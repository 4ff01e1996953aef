"""Resolve links against captured responses and report fetch outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import first_matching_label
from prospectra.operators.captures import get_latest_captures
from prospectra.operators.joins import salted_lookup, skew_join
from prospectra.operators.parsing import reject_reason
from prospectra.operators.ranking import first_per_key, add_row_numbers
from prospectra.schemas import LINK_FIELDS, RUN_KEY

BATCH_SIZE = 100

_RESPONSE_COLUMNS = ("response_id", "status", "error")

# IDs for resumed pages count down from this value to avoid collisions with scraper-assigned IDs.
_RESUMED_ID_UPPER_BOUND = -(2**62)


def get_link_outcomes(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``response_id``, ``status`` and ``body_bytes`` to each link without shuffling page bodies."""
    captures = get_latest_captures(
        responses.withColumn("body_bytes", F.octet_length("body"))
    )
    joined_df = skew_join(
        links, captures.select("url", "response_id", "status", "body_bytes"), ["url"]
    )
    return joined_df.withColumn("outcome", _classify_outcome(F.isnull("body_bytes")))


def fetch_links(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the links in the archive page schema, with ``outcome``, ``response_id``, ``status`` and ``error``.

    The link fields are nested in ``ramz_info``. ``kind`` is ``archive`` for fetched links and ``failed`` for
    the rest, which have a null ``html_content``.
    """
    captures = get_latest_captures(responses).select(
        "url", *_RESPONSE_COLUMNS, "body", "fetched_at"
    )
    archive_cols = {
        "outcome": _classify_outcome(F.isnull("body")),
        "ramz_info": F.struct(*LINK_FIELDS),
        "html_content": F.when(F.col("status") == 200, F.col("body")),
        "scraped_at": F.col("fetched_at"),
    }
    fetches = (
        salted_lookup(links, captures, "url")
        .withColumns(archive_cols)
        .drop(*LINK_FIELDS, "body", "fetched_at")
    )
    return fetches.selectExpr(
        "*", "IF(outcome = 'fetched', 'archive', 'failed') AS kind"
    )


def detect_archive_changes(
    links: DataFrame, responses: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the links whose stored ``fetches`` differ from what :func:`fetch_links` would return now.

    This covers new links, modified links and links whose capture has changed. Removed links have only ``link_id``
    populated and ``is_listed`` set to false. Page bodies are hashed on read for comparison, so they are never shuffled.
    """
    page_hash = F.xxhash64(F.when(F.col("status") == 200, F.col("body"))).alias(
        "page_hash"
    )
    captures = get_latest_captures(responses.select("*", page_hash)).select(
        "url", *_RESPONSE_COLUMNS, "fetched_at", "page_hash"
    )
    comparison_struct = F.struct(
        *links.columns, *_RESPONSE_COLUMNS, "fetched_at", "page_hash"
    )
    expected_df = skew_join(links, captures, ["url"]).select(
        *links.columns, comparison_struct.alias("wanted")
    )

    stored_hash = F.when(F.isnotnull("response_id"), F.xxhash64("html_content")).alias(
        "page_hash"
    )
    stored_df = fetches.select(
        "*", "ramz_info.*", F.col("scraped_at").alias("fetched_at"), stored_hash
    )
    joined_df = expected_df.join(
        stored_df.select("link_id", comparison_struct.alias("stored")),
        "link_id",
        "full",
    )
    return joined_df.filter("wanted IS DISTINCT FROM stored").select(
        *links.columns, F.isnotnull("wanted").alias("is_listed")
    )


def build_archive_updates(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the archive upserts and delete markers for the output of :func:`detect_archive_changes`."""
    upserts = fetch_links(changes.filter("is_listed").drop("is_listed"), responses)
    deletes = changes.filter("NOT is_listed").selectExpr("link_id", "'removed' AS kind")
    return upserts.unionByName(deletes, allowMissingColumns=True)


def _classify_outcome(is_body_missing: Column) -> Column:
    failures = [
        ("no_response", F.isnull("response_id")),
        ("error", F.isnull("status")),
        ("http_error", F.col("status") != 200),
        ("no_body", is_body_missing),
    ]
    return first_matching_label(failures, "fetched")


def compute_batch_progress(
    outcomes: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute each run's cumulative totals after every batch of links, given :func:`get_link_outcomes` output."""
    flags = outcomes.selectExpr(
        *RUN_KEY, "link_id", "CAST(outcome = 'fetched' AS INT) AS succeeded"
    )
    return (
        add_row_numbers(flags, RUN_KEY, ["link_id"], n_successful=F.col("succeeded"))
        .filter(f"position % {batch_size} = 0 OR position = position_total")
        .selectExpr(
            *RUN_KEY,
            f"(position - 1) DIV {batch_size} + 1 AS batch",
            "position AS n_processed",
            "n_successful",
            "position - n_successful AS n_failed",
            "position_total AS n_total",
        )
    )


def count_stage_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count links by run, stage (``fetch`` or ``parse``) and outcome, given :func:`get_link_outcomes` output."""
    parse_outcome = F.coalesce(
        reject_reason(F.col("body_bytes"), F.struct(*LINK_FIELDS)), F.lit("parsed")
    )
    stages = outcomes.select(
        *RUN_KEY,
        "outcome",
        F.when(F.col("outcome") == "fetched", parse_outcome).alias("parsing"),
    )
    return (
        stages.selectExpr(
            *RUN_KEY, "stack(2, 'fetch', outcome, 'parse', parsing) AS (stage, outcome)"
        )
        .filter("outcome IS NOT NULL")
        .groupBy(*RUN_KEY, "stage", "outcome")
        .agg(F.count("*").alias("n_links"))
    )


def get_resume_states(
    links: DataFrame, archive: DataFrame, responses: DataFrame
) -> DataFrame:
    """Classify the links of every run present in the archive as ``archived``, ``resumed`` or ``failed``."""
    started_run_links = skew_join(
        links, archive.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi"
    )
    pages_by_url = archive.filter("html_content IS NOT NULL").groupBy(
        *RUN_KEY, "ramz_info.url"
    )
    joined_df = skew_join(
        started_run_links,
        pages_by_url.agg(F.min("raw_id").alias("raw_id")),
        [*RUN_KEY, "url"],
    )
    state = first_matching_label(
        [
            ("archived", F.isnotnull("raw_id")),
            ("resumed", F.col("outcome") == "fetched"),
        ],
        "failed",
    )
    return (
        get_link_outcomes(joined_df, responses)
        .withColumn("state", state)
        .selectExpr(
            "link_id",
            *RUN_KEY,
            *LINK_FIELDS,
            "state",
            "outcome",
            "raw_id",
            "IF(state = 'resumed', response_id, NULL) AS response_id",
        )
    )


def get_links_to_resume(states: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the ``resumed`` links that have no archived page, deduplicated by run and URL."""
    archived_urls = (
        archive.filter("html_content IS NOT NULL")
        .select(*RUN_KEY, "ramz_info.url")
        .distinct()
    )
    resumed_links = first_per_key(
        states.filter("state = 'resumed'"), [*RUN_KEY, "url"], ["link_id"]
    )
    return resumed_links.join(archived_urls, [*RUN_KEY, "url"], "left_anti").select(
        *RUN_KEY, *LINK_FIELDS
    )


def build_new_archive_pages(
    links: DataFrame, responses: DataFrame, archive: DataFrame
) -> DataFrame:
    """Build archive rows from the links' captured pages, assigning IDs below every existing ``raw_id``."""
    id_upper_bound = F.least(
        archive.agg(F.min("raw_id")).scalar(), F.lit(_RESUMED_ID_UPPER_BOUND)
    )
    raw_id = id_upper_bound - 1 - F.monotonically_increasing_id()
    fetched_df = fetch_links(links, responses).filter("outcome = 'fetched'")
    return fetched_df.withColumn("raw_id", raw_id).select(*archive.columns)
