"""Transformations for the streaming monitors. Every aggregation is independent of batch boundaries and arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.decimals import literal_digits, distance, digits_to_double
from prospectra.functions.times import SECONDS_PER_DAY, utc_day, utc_hour
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import last_per_key, top_n_per_key
from prospectra.schemas import OFFERING_KEY

ALERT_THRESHOLD_POINTS = 5

# Maximum delay between collecting a link and requesting its URL for the request to count as its fetch.
FETCH_WINDOW_MICROS = SECONDS_PER_DAY * 1_000_000

_HOURLY_KEY = ("site", "method", "hour_start")
_OUTCOME_CONDITIONS = {
    "n_requests": "true",
    "n_ok": "status = 200",
    "n_http_errors": "status <> 200",
    "n_network_errors": "status IS NULL",
    "n_throttled": "status IN (429, 503)",
}


def count_hourly_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests by outcome per site, method and UTC hour. Deduplicate the input first."""
    grouped = responses.withColumn("hour_start", utc_hour("fetched_at")).groupBy(
        *_HOURLY_KEY
    )
    return grouped.agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _OUTCOME_CONDITIONS.items()
        )
    )


def summed_outcomes(counts: DataFrame) -> DataFrame:
    """Sum partial results of :func:`count_hourly_outcomes` per site, method and hour."""
    return counts.groupBy(*_HOURLY_KEY).agg(
        *(F.sum(name).alias(name) for name in _OUTCOME_CONDITIONS)
    )


def two_latest_runs(cutoffs: DataFrame) -> DataFrame:
    """Return each offering's ``cutoff`` in its two latest runs, keeping the highest record ID within a run."""
    latest_per_run = last_per_key(cutoffs, [*OFFERING_KEY, "run_id"], ["record_id"])
    return top_n_per_key(latest_per_run, OFFERING_KEY, [F.desc("run_id")], 2).drop(
        "position"
    )


def detect_score_alerts(
    latest_runs: DataFrame, threshold_points: int = ALERT_THRESHOLD_POINTS
) -> DataFrame:
    """Return offerings whose cutoff changed by at least ``threshold_points`` between their :func:`two_latest_runs`."""
    run_cutoff = F.struct("run_id", "cutoff")
    return (
        latest_runs.groupBy(*OFFERING_KEY)
        .agg(F.max(run_cutoff).alias("newer"), F.min(run_cutoff).alias("older"))
        .filter(
            distance("newer.cutoff", "older.cutoff") >= literal_digits(threshold_points)
        )
        .select(
            *OFFERING_KEY,
            "newer.run_id",
            digits_to_double("newer.cutoff").alias("cutoff"),
            F.expr("older.run_id AS previous_run_id"),
            digits_to_double("older.cutoff").alias("previous_cutoff"),
            F.expr("IF(newer.cutoff > older.cutoff, 'up', 'down') AS direction"),
        )
    )


def build_fetch_events(links: DataFrame, responses: DataFrame) -> DataFrame:
    """Union links and parameterless GET requests into one schema: ``kind``, ``id``, ``url``, ``micros``, ``status``, ``day``."""
    link_events = links.filter("url IS NOT NULL").selectExpr(
        "'link' AS kind", "link_id AS id", "url", "unix_micros(collected_at) AS micros"
    )
    request_events = responses.filter("method = 'GET' AND params IS NULL").selectExpr(
        "'request' AS kind",
        "response_id AS id",
        "url",
        "unix_micros(fetched_at) AS micros",
        "status",
    )
    return link_events.unionByName(request_events, allowMissingColumns=True).withColumn(
        "day", _format_utc_day(F.col("micros"))
    )


def _format_utc_day(micros: Column) -> Column:
    return utc_day(F.timestamp_micros(micros)).cast("string")


def find_new_fetch_pairs(
    batch_events: DataFrame, previous_events: DataFrame | None
) -> DataFrame:
    """Return the link-fetch pairs that the deduplicated ``batch_events`` add to those among ``previous_events``."""
    if previous_events is None:
        return _join_fetch_events(batch_events, batch_events)
    # Filter on a literal list of days so that the scan can prune partitions outside the fetch window.
    window_days = F.explode(
        F.array(
            *(
                _format_utc_day(F.col("micros") + offset * FETCH_WINDOW_MICROS)
                for offset in (-1, 0, 1)
            )
        )
    )
    partition_days = (
        batch_events.select(window_days.alias("day"))
        .agg(F.collect_set("day"))
        .first()[0]
    )
    previous_in_window = previous_events.filter(
        F.col("day").isin(partition_days)
    ).distinct()
    new_events = batch_events.join(previous_in_window, ["kind", "id"], "left_anti")
    return _join_fetch_events(
        new_events, new_events.unionByName(previous_in_window)
    ).unionByName(_join_fetch_events(previous_in_window, new_events))


def _join_fetch_events(link_events: DataFrame, request_events: DataFrame) -> DataFrame:
    # Bucketed range join: time buckets are as long as the window, so a link only joins to its own bucket and the next.
    bucket_start = f"micros - pmod(micros, {FETCH_WINDOW_MICROS})"
    links = link_events.filter("kind = 'link'").selectExpr(
        "id AS link_id",
        "url",
        "micros AS collected",
        f"explode(array({bucket_start}, {bucket_start} + {FETCH_WINDOW_MICROS})) AS span",
    )
    requests = request_events.filter("kind = 'request'").selectExpr(
        "id AS response_id",
        "url",
        "status",
        "micros AS fetched",
        f"{bucket_start} AS span",
    )
    return (
        skew_join(links, requests, ["url", "span"], "inner")
        .filter(f"fetched - collected BETWEEN 0 AND {FETCH_WINDOW_MICROS}")
        .selectExpr(
            "link_id",
            "response_id",
            "status",
            "(fetched - collected) DIV 1000000 AS delay_seconds",
        )
    )
