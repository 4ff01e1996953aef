"""Admission scores and seats: validation, trends and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectra.functions.decimals import digits_to_double, add_decimals
from prospectra.functions.expressions import with_pushdown_barrier
from prospectra.functions.scores import (
    is_score_year,
    is_valid_entry,
    number,
    parse_capacity,
    is_valid_score_text,
)
from prospectra.functions.text import is_stated, name_key, unknown_if_blank, strip
from prospectra.layout import STANDARD_RULES
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import (
    describe_values,
    last_per_key,
    compute_median_bounds,
    add_running_totals,
)
from prospectra.operators.records import filter_valid_cutoffs
from prospectra.schemas import OFFERING_KEY
from prospectra.session import checkpoint

# Identifies one latest record. Grouping or windowing by these columns needs no additional shuffle.
RECORD_KEY = (*OFFERING_KEY, "record_id")

_FLAT_SLOPE_TOLERANCE = 1e-9

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def checked_scores(
    records: DataFrame, *extra_columns: str, years: range = STANDARD_RULES.years
) -> DataFrame:
    """Explode the score history into one row per entry, with ``extra_columns`` and validation flags."""
    entries = records.select(
        *extra_columns, F.explode("score_history").alias("year_text", "score_text")
    )
    flags = {
        "not_numeric": F.isnull("score"),
        "score_out_of_range": F.isnotnull("score")
        & ~is_valid_score_text("score_text", "score"),
        "year_out_of_range": ~is_score_year("year_text", years),
    }
    flagged = entries.withColumn(
        "score", with_pushdown_barrier(number("score_text"))
    ).withColumns(flags)
    return flagged.withColumn("is_valid", F.expr(f"NOT ({' OR '.join(flags)})"))


def get_valid_scores(
    records: DataFrame, *extra_columns: str, years: range = STANDARD_RULES.years
) -> DataFrame:
    """Return ``extra_columns``, ``score_year`` and ``score`` for each valid score history entry."""
    entries = records.select(*extra_columns, F.explode("score_history")).withColumn(
        "score", with_pushdown_barrier(number("value"))
    )
    valid_entries = entries.filter(
        is_score_year("key", years) & is_valid_score_text("value", "score")
    )
    return valid_entries.selectExpr(
        *extra_columns, "try_cast(key AS INT) AS score_year", "score"
    )


def merge_score_histories(
    offerings: DataFrame, records: DataFrame, years: range
) -> DataFrame:
    """Rebuild each offering's score history from the latest valid score in ``records`` for each of ``years``.

    A later run may be missing scores that an earlier run had. ``n_recovered`` counts the scores backfilled from other
    records. The latest score is selected before the shuffle, so this scales to any number of records per offering.
    """
    valid_history = F.map_filter(
        "score_history", lambda year, score: is_valid_entry(year, score, years)
    )
    entries = records.select(
        *OFFERING_KEY,
        "run_id",
        "record_id",
        F.explode(valid_history).alias("year", "score"),
    )
    latest_scores = last_per_key(
        entries, [*OFFERING_KEY, "year"], ["run_id", "record_id"]
    )
    sorted_scores = F.sort_array(
        F.collect_list(F.struct("year", strip("score").alias("score"), "record_id"))
    )
    merged_columns = {
        "score_history": F.expr(
            "coalesce(map_from_arrays(kept.year, kept.score), map())"
        ),
        "n_recovered": F.expr(
            "zeroifnull(array_size(array_remove(kept.record_id, record_id)))"
        ),
    }
    histories = latest_scores.groupBy(*OFFERING_KEY).agg(sorted_scores.alias("kept"))
    return (
        offerings.join(histories, list(OFFERING_KEY), "left")
        .withColumns(merged_columns)
        .drop("kept")
    )


def compute_score_trends(
    offerings: DataFrame, years: range = STANDARD_RULES.years
) -> DataFrame:
    """Compute each valid score's change from the record's previous score, and the record's least-squares slope."""
    year_window = Window.partitionBy(*RECORD_KEY).orderBy("score_year")
    record_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trends = get_valid_scores(offerings, *RECORD_KEY, years=years).select(
        "record_id",
        "score_year",
        "score",
        F.lag("score_year").over(year_window).alias("previous_year"),
        (F.col("score") - F.lag("score").over(year_window)).alias("change"),
        F.regr_slope("score", "score_year").over(record_window).alias("slope"),
    )
    return trends.withColumn(
        "slope",
        F.when(F.abs("slope") <= _FLAT_SLOPE_TOLERANCE, 0.0).otherwise(F.col("slope")),
    )


def summarize_scores_by_year(
    offerings: DataFrame, years: range = STANDARD_RULES.years
) -> DataFrame:
    """Compute the count, min, max, mean and exact median of the valid scores per track, training field and year."""
    keys = ["bac_type", "training_field"]
    scores = get_valid_scores(
        offerings.withColumn("training_field", unknown_if_blank("training_field")),
        *keys,
        years=years,
    )
    summary = describe_values(
        scores, [*keys, "score_year"], "score", F.floor(F.col("score") / 10)
    )
    statistics = (
        f"{name} AS {name}_score" for name in ("min", "max", "mean", "median")
    )
    return summary.selectExpr(*keys, "score_year", "count AS n_scores", *statistics)


def estimate_score_quantiles(
    offerings: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    years: range = STANDARD_RULES.years,
) -> DataFrame:
    """Estimate percentiles of the valid scores per track and year, using sketches merged across tasks."""
    quantiles = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        get_valid_scores(offerings, "bac_type", years=years)
        .groupBy("bac_type", "score_year")
        .agg(
            F.count("*").alias("n_scores"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def rollup_seats(offerings: DataFrame) -> DataFrame:
    """Count offerings and seats per governorate and training field, with governorate subtotals and a grand total."""
    keys = ["governorate", "training_field"]
    metrics = {
        "n_offerings": F.count("*"),
        "n_with_capacity": F.count(parse_capacity()),
        "total_seats": F.sum(parse_capacity()),
    }
    grouped = offerings.groupBy(*(unknown_if_blank(key).alias(key) for key in keys))
    field_totals = grouped.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )

    def aggregate_level(level: str, *group_by: str) -> DataFrame:
        sums = field_totals.groupBy(*group_by).agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in metrics)
        )
        return sums.selectExpr(
            f"'{level}' AS level",
            *(key if key in group_by else f"'' AS {key}" for key in keys),
            *metrics,
        )

    # Unlike rollup(), this returns a grand total row even for empty input.
    return (
        aggregate_level("field", *keys)
        .union(aggregate_level("governorate", "governorate"))
        .union(aggregate_level("all"))
    )


def rank_by_selectivity(offerings: DataFrame) -> DataFrame:
    """Rank institutions by median cutoff within each training field, and compute their share of its offerings."""
    keys = ["training_field", "site", "institution_key"]
    valid_offerings = filter_valid_cutoffs(offerings).filter(
        is_stated("institution") & is_stated("training_field")
    )
    keyed = valid_offerings.withColumn("institution_key", name_key("institution"))
    median_bounds = compute_median_bounds(
        keyed, keys, "cutoff", F.floor(digits_to_double("cutoff"))
    )
    medians = checkpoint(
        median_bounds.select(
            *keys, "count", add_decimals("lower", "upper").alias("twice_median")
        )
    )

    # Pre-aggregate tied institutions so that each distinct median is a single row in the running totals.
    ties = medians.groupBy("training_field", "twice_median").agg(
        F.count("*").alias("n_tied"),
        F.sum("count").alias("n_offered"),
        (digits_to_double("twice_median") / 2).alias("median"),
    )
    ranks = add_running_totals(
        ties,
        ["training_field"],
        [F.desc("twice_median")],
        -F.floor("median"),
        placed=F.col("n_tied"),
        offered=F.col("n_offered"),
    )
    return skew_join(medians, ranks, ["training_field", "twice_median"]).selectExpr(
        *keys,
        "count AS n_offerings",
        "median AS median_cutoff",
        "placed - n_tied + 1 AS selectivity_rank",
        "placed_total AS n_competitors",
        "count / offered_total AS offering_share",
    )
