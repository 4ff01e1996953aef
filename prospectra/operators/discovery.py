"""Discover programme links without the search form by checking pattern- and range-generated IDs against probes.

Candidate IDs far outnumber probed IDs, so the joins start from the successful probes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.expressions import with_pushdown_barrier
from prospectra.functions.urls import (
    build_detail_url,
    id_code,
    id_prefix,
    is_programme_code,
)
from prospectra.operators.captures import get_latest_captures, match_captures_to_sites
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import first_per_key
from prospectra.schemas import LINK_FIELDS
from prospectra.session import repartition_fixed

RANGE_SIZE = 1000

_SITE_TRACK_KEY = ("site", "bac_value")


def get_probe_hits(
    responses: DataFrame, codes: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``site``, ``ramz_id`` and ``url`` of each detail page whose latest HEAD probe returned 200.

    If ``codes`` is given, probes for all other programme codes are filtered out at the scan.
    """
    filtered_df = responses.filter(F.col("url").contains(layout.DETAIL_PATH))
    if codes is not None:
        filtered_df = filtered_df.filter(
            F.array_contains(_build_code_array(codes), id_code("url"))
        )
    probes_df = get_latest_captures(filtered_df, "HEAD")
    hits_df = match_captures_to_sites(probes_df.filter("status = 200"), responses)
    ramz_id = F.substr("path", F.lit(len(layout.DETAIL_PATH) + 1))
    return hits_df.filter(F.col("path").startswith(layout.DETAIL_PATH)).select(
        "site", ramz_id.alias("ramz_id"), "url"
    )


def generate_id_variants(
    tracks: DataFrame, codes: Sequence[str] = layout.KNOWN_CODES
) -> DataFrame:
    """Generate the distinct ID variants for each track and code, with ``form_rank`` 1 for the most likely."""
    track_codes_df = tracks.withColumn("ramz_code", F.explode(_build_code_array(codes)))
    variants_sql = (
        "array_distinct(array(prefix || ramz_code, ramz_code, bac_value || ramz_code))"
    )
    variants_df = track_codes_df.selectExpr(
        "bac_value",
        "bac_text",
        "ramz_code",
        f"posexplode({variants_sql}) AS (form_rank, ramz_id)",
    )
    return variants_df.withColumn("form_rank", F.col("form_rank") + 1)


def generate_pattern_candidates(
    sites: DataFrame, tracks: DataFrame, codes: Sequence[str] = layout.KNOWN_CODES
) -> DataFrame:
    """Generate the URLs for pattern discovery to probe on each site: at most three per fixed track and known code."""
    variants = (
        generate_id_variants(tracks, codes)
        .agg(F.sort_array(F.collect_list(F.struct("*"))))
        .scalar()
    )
    candidates_df = (
        repartition_fixed(sites)
        .select("site", variants.alias("forms"))
        .select("site", F.inline("forms"))
    )
    return candidates_df.withColumn("url", build_detail_url("site", "ramz_id")).select(
        "site", *LINK_FIELDS, "form_rank"
    )


def get_next_probes(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the first unprobed candidate per site, track and code, unless an earlier candidate returned 200.

    ``candidates`` is the output of :func:`generate_pattern_candidates`.
    """
    probes_df = get_latest_captures(responses, "HEAD").select(
        "url", "response_id", "status"
    )
    unprobed_or_hit_df = skew_join(candidates, probes_df, ["url"]).filter(
        "response_id IS NULL OR status = 200"
    )
    top_ranked_df = first_per_key(
        unprobed_or_hit_df, [*_SITE_TRACK_KEY, "ramz_code"], ["form_rank"]
    )
    return top_ranked_df.filter("response_id IS NULL").select("site", "url")


def select_pattern_links(
    hits: DataFrame, tracks: DataFrame, codes: Sequence[str] = layout.KNOWN_CODES
) -> DataFrame:
    """Select the most likely ID among ``hits`` (see :func:`get_probe_hits`) for each site, track and known code."""
    matches_df = hits.join(generate_id_variants(tracks, codes), "ramz_id")
    return first_per_key(
        matches_df, [*_SITE_TRACK_KEY, "ramz_code"], ["form_rank"]
    ).select("site", *LINK_FIELDS)


def get_track_seeds(links: DataFrame) -> DataFrame:
    """Return the first valid link per site and track, with its ID ``prefix`` and the ``start`` of its code range."""
    valid_df = links.filter("bac_value IS NOT NULL AND ramz_id IS NOT NULL").filter(
        is_programme_code("ramz_code")
    )
    return first_per_key(valid_df, _SITE_TRACK_KEY, ["link_id"]).select(
        *_SITE_TRACK_KEY,
        "bac_text",
        "link_id",
        F.replace("ramz_id", "ramz_code").alias("prefix"),
        _get_range_start(F.col("ramz_code").try_cast("int")).alias("start"),
    )


def generate_range_candidates(
    links: DataFrame, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Generate a link for each of the ``range_size`` codes in a track's range that the track does not have yet."""
    ranges_df = repartition_fixed(_build_seed_ranges(links, range_size))
    new_codes_df = ranges_df.selectExpr(
        "*",
        f"explode(array_except(sequence(start, start + {range_size - 1}), known)) AS code",
    )
    candidates_df = new_codes_df.selectExpr(
        "*", "CAST(code AS STRING) AS ramz_code", "prefix || code AS ramz_id"
    )
    return candidates_df.withColumn("url", build_detail_url("site", "ramz_id")).select(
        "site", *LINK_FIELDS
    )


def find_range_hits(
    links: DataFrame, responses: DataFrame, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Return the range candidates whose latest HEAD probe returned 200.

    Equivalent to filtering :func:`generate_range_candidates`, without generating every candidate.
    """
    # Any suffix of a probed URL may be a code. Bucket the codes so the range join is an equi-join on stem and bucket.
    max_code_width = len(str(10**layout.CODE_WIDTH + range_size))
    probe_codes_df = (
        get_latest_captures(responses, "HEAD")
        .filter("status = 200")
        .selectExpr("url", f"explode(sequence(1, {max_code_width})) AS width")
        .select(
            "url",
            F.expr("left(url, length(url) - width) AS stem"),
            _parse_canonical_integer(F.right("url", "width")).alias("code"),
        )
        .selectExpr("*", f"code DIV {range_size} AS stretch")
    )
    ranges_df = _build_seed_ranges(links, range_size).withColumn(
        "stem", build_detail_url("site", "prefix")
    )
    range_buckets_df = ranges_df.selectExpr(
        "*",
        f"explode(sequence(start DIV {range_size}, (start + {range_size - 1}) DIV {range_size})) AS stretch",
    )
    return (
        probe_codes_df.join(range_buckets_df, ["stem", "stretch"])
        .filter(
            f"code - start BETWEEN 0 AND {range_size - 1} AND NOT array_contains(known, code)"
        )
        .selectExpr(
            "*", "CAST(code AS STRING) AS ramz_code", "prefix || code AS ramz_id"
        )
        .select("site", *LINK_FIELDS)
    )


def expansion_counts(expanded_links: DataFrame) -> DataFrame:
    """Count the ``added`` and total links per track, per site and overall."""
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'track' WHEN 1 THEN 'site' ELSE 'all' END AS level"
    )
    return expanded_links.rollup(*_SITE_TRACK_KEY).agg(
        level, F.count_if("added").alias("n_added"), F.count("*").alias("n_links")
    )


def compute_range_closure(
    seeds: DataFrame, hits: DataFrame, range_size: int = RANGE_SIZE
) -> DataFrame:
    """Return the ``hits`` reachable from the seed links by repeated range expansion, with the step as ``found_round``.

    A code's range starts at most one above the code itself, so the codes reachable from a seed form one interval that
    only grows upwards. A single fold over a site's range starts therefore gives the interval's upper bound after
    each step, without iterative joins. Five-digit codes have at most 900 range starts.
    """
    prefix_key = ["site", "prefix"]
    codes_df = _add_code_parts(hits).filter(f"code >= {10 ** (layout.CODE_WIDTH - 1)}")
    starts_df = codes_df.groupBy(*prefix_key, "start").agg(
        F.min("code").alias("first_code")
    )
    sorted_starts_df = starts_df.groupBy(*prefix_key).agg(
        F.sort_array(F.collect_list(F.struct("start", "first_code"))).alias("starts")
    )

    def extend_interval(ends: Column, next_range: Column) -> Column:
        step = _count_steps_to(next_range["first_code"], ends)
        is_reachable = (next_range["first_code"] >= F.col("origin")) & (
            step <= F.size(ends)
        )
        return F.when(
            is_reachable,
            F.array_append(
                F.slice(ends, 1, step), next_range["start"] + (range_size - 1)
            ),
        ).otherwise(ends)

    origins_df = (
        _add_code_parts(seeds)
        .select(*prefix_key, "bac_value", F.col("start").alias("origin"))
        .distinct()
    )
    ends = F.aggregate(
        "starts", F.array(F.col("origin") + (range_size - 1)), extend_interval
    )
    intervals_df = origins_df.join(sorted_starts_df, prefix_key).select(
        *prefix_key, "bac_value", "origin", with_pushdown_barrier(ends).alias("ends")
    )
    reachable_df = skew_join(codes_df, intervals_df, prefix_key, "inner").filter(
        "code BETWEEN origin AND array_max(ends)"
    )

    link_cols = [*_SITE_TRACK_KEY, "ramz_id", "ramz_code", "url"]
    steps_df = reachable_df.select(
        *link_cols, _count_steps_to(F.col("code"), F.col("ends")).alias("step")
    )
    steps_df = steps_df.unionByName(seeds.select(*link_cols, F.lit(0).alias("step")))
    return steps_df.groupBy(*link_cols).agg(F.min("step").alias("found_round"))


def _build_code_array(codes: Sequence[str]) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lit(" ".join(codes)), " ")), "")


def _count_steps_to(code: Column, ends: Column) -> Column:
    return F.size(F.filter(ends, lambda end: end < code)) + 1


def _add_code_parts(df: DataFrame) -> DataFrame:
    parsed_df = df.withColumns(
        {"prefix": id_prefix("ramz_id"), "ramz_code": id_code("ramz_id")}
    )
    valid_df = parsed_df.filter(is_programme_code("ramz_code")).withColumn(
        "code", F.col("ramz_code").try_cast("int")
    )
    return valid_df.withColumn("start", _get_range_start(F.col("code")))


def _build_seed_ranges(links: DataFrame, range_size: int) -> DataFrame:
    """Return the seeds with ``known``, the track's existing codes within the range (at most ``range_size``)."""
    codes_df = links.select(
        *_SITE_TRACK_KEY, _parse_canonical_integer(F.col("ramz_code")).alias("code")
    )
    joined_df = skew_join(codes_df, get_track_seeds(links), _SITE_TRACK_KEY, "inner")
    known_codes = F.expr(
        f"collect_set(IF(code - start BETWEEN 0 AND {range_size - 1}, code, NULL)) AS known"
    )
    return joined_df.groupBy(*_SITE_TRACK_KEY, "bac_text", "prefix", "start").agg(
        known_codes
    )


def _get_range_start(code: Column) -> Column:
    """Return the code with its last two digits set to 01."""
    return code - code % 100 + 1


def _parse_canonical_integer(text: Column) -> Column:
    """Parse a positive integer of up to nine digits with no sign, padding or leading zeros; otherwise return null."""
    return F.when(text.rlike(r"\A[1-9][0-9]{0,8}\z"), text.try_cast("int"))
