"""Admission score and seat capacity jobs. All except validation use each offering's current record."""

from pyspark.sql import DataFrame, SparkSession

from prospectra.layout import STANDARD_RULES, SiteRules
from prospectra.operators import matching, scores
from prospectra.plans.inputs import load_current_offerings
from prospectra.sources.tables import read_table


def validate_scores(
    spark: SparkSession, data_dir: str, *, rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Validate that every score history entry is a number from 0 to 220 for a year in ``rules.years``."""
    return scores.checked_scores(
        read_table(spark, data_dir, "detail_records"), "record_id", years=rules.years
    )


def score_trends(
    spark: SparkSession, data_dir: str, *, rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Compute each offering's year-over-year change in admission score and its slope across all years."""
    return scores.compute_score_trends(
        load_current_offerings(spark, data_dir), rules.years
    )


def yearly_score_summary(
    spark: SparkSession, data_dir: str, *, rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Summarise admission scores by track, training field and year, with exact medians."""
    return scores.summarize_scores_by_year(
        load_current_offerings(spark, data_dir), rules.years
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, *, rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Compute five approximate percentiles of the admission scores per track and year."""
    return scores.estimate_score_quantiles(
        load_current_offerings(spark, data_dir), years=rules.years
    )


def capacity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up offering and seat counts by region and training field, with subtotals, for capacity planning."""
    return scores.rollup_seats(load_current_offerings(spark, data_dir))


def institution_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions by median cutoff within each training field."""
    return scores.rank_by_selectivity(load_current_offerings(spark, data_dir))


def similar_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each offering's three nearest alternatives at other institutions and flag the more selective ones."""
    return matching.find_nearest_alternatives(load_current_offerings(spark, data_dir))


def match_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five most selective offerings within each student's reach, including the regional bonus."""
    students = read_table(spark, data_dir, "student_profiles")
    tracks = read_table(spark, data_dir, "bac_tracks")
    return matching.find_reachable_offerings(
        students, load_current_offerings(spark, data_dir), tracks
    )
