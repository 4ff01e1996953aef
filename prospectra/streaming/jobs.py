"""Streaming jobs that incrementally update tables from pages, captures, links, records, documents and job postings."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra.layout import STANDARD_RULES, SiteRules
from prospectra.operators import (
    captures,
    enrichment,
    market,
    monitoring,
    parsing,
    records,
)
from prospectra.operators.ranking import last_per_key
from prospectra.schemas import OFFERING_KEY
from prospectra.session import checkpoint, run_concurrently
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import read_table_stream
from prospectra.streaming.runner import (
    append_to_files,
    deduplicate_stream,
    run_foreach_batch,
)
from prospectra.streaming.state import SiteState


def incremental_parse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SiteRules = STANDARD_RULES,
) -> DataFrame:
    """Parse each archived page once, as its file arrives, into ``parsed_pages/kind=record`` or ``kind=reject``."""
    # Deduplicate after parsing to avoid shuffling the HTML or sending it to Python a second time.
    pages_df = read_table_stream(spark, data_dir, "raw_pages")
    parsed_df = deduplicate_stream(
        parsing.parse_archive(pages_df, F.current_timestamp(), rules.labels), ["raw_id"]
    )
    stored_df = append_to_files(
        parsed_df, OutputFolder(spark, out_dir), "parsed_pages", partition_by="kind"
    )
    return parsing.format_parse_results(stored_df, "raw_id", "reject_reason")


def stream_new_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append newly discovered links to ``fetch_queue``, deduplicated by site and URL."""
    links_df = (
        read_table_stream(spark, data_dir, "ramz_links")
        .filter("url <> ''")
        .select("site", "url", "link_id")
    )
    return append_to_files(
        deduplicate_stream(links_df, ["site", "url"]),
        OutputFolder(spark, out_dir),
        "fetch_queue",
    )


def stream_fetch_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``hourly_outcomes``: request counts by site, method, hour and outcome.

    Each micro-batch appends only its partial counts, which the table sums on read.
    """
    folder = OutputFolder(spark, out_dir)
    responses_df = read_table_stream(spark, data_dir, "responses").drop(
        "url", "params", "error", "body"
    )
    schema = monitoring.count_hourly_outcomes(responses_df).schema
    outcomes_table = folder.table(
        "hourly_outcomes", schema=schema, merge=monitoring.summed_outcomes
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcomes_table.append(monitoring.count_hourly_outcomes(batch_df), batch_id)

    run_foreach_batch(
        deduplicate_stream(responses_df, ["response_id"]),
        folder,
        "hourly_outcomes",
        process_batch,
    )
    return outcomes_table.read()


def stream_current_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``current_captures``: the latest capture of each request, including its body.

    Each micro-batch appends only its own latest captures, which avoids rewriting stored bodies.
    """
    folder = OutputFolder(spark, out_dir)
    responses_df = read_table_stream(spark, data_dir, "responses").withColumn(
        "body_length", F.length("body").cast("long")
    )
    captures_table = folder.table(
        "current_captures", schema=responses_df.schema, merge=captures.newest_captures
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        captures_table.append(captures.newest_captures(batch_df), batch_id)

    run_foreach_batch(responses_df, folder, "current_captures", process_batch)
    return captures_table.read().select(
        "response_id",
        *captures.REQUEST_KEY,
        "status",
        "error",
        "fetched_at",
        "body_length",
    )


def stream_link_fetches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``link_fetches``: each link joined to every request made for it within a day, with the delay.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state. Both sides are stored
    in the ``fetch_events`` table instead, and each micro-batch reads only the day partitions around its own events.
    """
    folder = OutputFolder(spark, out_dir)
    events_df = monitoring.build_fetch_events(
        read_table_stream(spark, data_dir, "ramz_links"),
        read_table_stream(spark, data_dir, "responses"),
    )
    template_df = events_df.withColumn("batch_id", F.lit(0).cast("long"))
    events_table = folder.table(
        "fetch_events",
        schema=template_df.schema,
        partition_by="day",
        merge=_rebalance_by_day,
    )
    fetches_table = folder.table(
        "link_fetches",
        schema=monitoring.find_new_fetch_pairs(events_df, None).schema,
        merge=lambda df: df,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events_df = batch_df.distinct().withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        new_events_df = events_table.append(
            _rebalance_by_day(batch_events_df), batch_id
        )
        previous_events_df = (
            events_table.read().filter(f"batch_id < {batch_id}").drop("batch_id")
            if batch_id
            else None
        )
        fetches_table.append(
            monitoring.find_new_fetch_pairs(
                new_events_df.drop("batch_id"), previous_events_df
            ),
            batch_id,
        )

    run_foreach_batch(events_df, folder, "link_fetches", process_batch)
    return fetches_table.read()


def stream_score_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``open_alerts``: offerings whose cutoff changed by five points or more between their two latest runs.

    Each micro-batch re-evaluates only the affected offerings and upserts one row for each. A row with a null
    ``direction`` is a tombstone that clears any earlier alert.
    """
    folder = OutputFolder(spark, out_dir)
    records_df = read_table_stream(spark, data_dir, "detail_records")
    cutoffs_df = records.filter_valid_cutoffs(records_df).select(
        *OFFERING_KEY, "run_id", "record_id", "cutoff"
    )
    runs_state = SiteState(
        folder, "latest_runs", cutoffs_df, monitoring.two_latest_runs
    )
    alerts_table = folder.table(
        "open_alerts",
        schema=monitoring.detect_score_alerts(cutoffs_df).schema,
        merge=_make_last_write_merge(OFFERING_KEY),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = runs_state.update(batch_df, batch_id, *OFFERING_KEY)
        alerts_df = monitoring.detect_score_alerts(runs_state.rows_of(affected_keys_df))
        alerts_table.append(
            affected_keys_df.join(alerts_df, list(OFFERING_KEY), "left"), batch_id
        )

    run_foreach_batch(cutoffs_df, folder, "open_alerts", process_batch)
    return alerts_table.read().filter("direction IS NOT NULL")


def stream_employment_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``employment_stats``: each site's mean employment rate and starting salary over its current documents.

    Each micro-batch recomputes and upserts only the affected sites. Malformed payloads go to ``malformed_arrivals``.
    """
    folder = OutputFolder(spark, out_dir)
    enrichments_df = read_table_stream(spark, data_dir, "enrichments")
    metrics_df = enrichment.extract_employment_metrics(enrichments_df)
    metrics_state = SiteState(
        folder, "employment_figures", metrics_df, enrichment.newest_versions
    )
    stats_df = enrichment.aggregate_employment_by_site(metrics_df)
    stats_table = folder.table(
        "employment_stats",
        schema=stats_df.schema,
        merge=_make_last_write_merge(["site"]),
    )
    malformed_table = folder.table("malformed_arrivals")

    def update_stats(batch_df: DataFrame, batch_id: int) -> None:
        affected_sites_df = metrics_state.update(
            enrichment.extract_employment_metrics(batch_df), batch_id, "site"
        )
        stats_table.append(
            enrichment.aggregate_employment_by_site(
                metrics_state.rows_of(affected_sites_df)
            ),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: update_stats(batch_df, batch_id),
            lambda: malformed_table.append(
                enrichment.malformed_documents(batch_df), batch_id
            ),
        )

    run_foreach_batch(enrichments_df, folder, "employment_stats", process_batch)
    return stats_table.read()


def stream_market_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``market_flags``: quarters with a large year-over-year change in mentions of a sector or skill.

    Each micro-batch adds its counts to ``quarterly_counts`` and re-evaluates the affected tags, or all tags if it
    extends the observed quarter range. Postings with an invalid date go to ``impossible_dates`` with the reason.
    """
    folder = OutputFolder(spark, out_dir)
    postings_df = deduplicate_stream(
        read_table_stream(spark, data_dir, "job_postings"), ["posting_id"]
    )
    template_df = market.count_postings_by_quarter(postings_df)
    counts_table = folder.table(
        "quarterly_counts", schema=template_df.schema, merge=market.summed_counts
    )
    flags_table = folder.table(
        "market_flags",
        schema=market.flag_year_over_year_changes(template_df, 0, 0).schema,
        merge=_make_last_write_merge(market.TAG_KEY),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(
            batch_df.withColumn("reason", market.get_invalid_date_reason())
        )
        folder.table("impossible_dates").append(
            batch_df.filter("reason IS NOT NULL"), batch_id
        )
        batch_counts_df = counts_table.append(
            market.count_postings_by_quarter(batch_df), batch_id
        )
        if batch_totals := market.collect_quarter_totals(batch_counts_df):
            totals = market.collect_quarter_totals(counts_table.read())
            quarter_range = min(totals), max(totals)
            extends_range = any(
                batch_totals.get(quarter) == totals[quarter]
                for quarter in quarter_range
            )
            affected_tags_df = (
                None
                if extends_range
                else batch_counts_df.select(*market.TAG_KEY).distinct()
            )
            flags_table.append(
                market.flag_year_over_year_changes(
                    counts_table.read(affected_tags_df), *quarter_range
                ),
                batch_id,
            )

    run_foreach_batch(postings_df, folder, "market_flags", process_batch)
    return market.explode_flags(flags_table.read())


def _make_last_write_merge(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda df: last_per_key(df, keys, ["commit"])


def _rebalance_by_day(events: DataFrame) -> DataFrame:
    """Rebalance by day to avoid small files. Spark splits any day that is too large for one task."""
    return events.hint("rebalance", "day")
