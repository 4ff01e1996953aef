"""Nearest-score matching: alternatives to an offering, and the offerings a student's score qualifies for.

Both reduce their inputs to a few rows per distinct score (``level``) and then look up results in score order within
each match group (``ladder``). This avoids a cross join, so the cost grows with students plus offerings rather than
their product. Scores are compared by their exact digits.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.decimals import (
    literal_digits,
    distance,
    to_digits,
    digits_to_double,
)
from prospectra.functions.expressions import first_matching_label, let
from prospectra.functions.scores import in_score_range
from prospectra.functions.text import is_blank, is_stated, name_key
from prospectra.operators.joins import skew_join
from prospectra.operators.ladders import (
    LEVELS_PER_BAND,
    NearestSelector,
    LeaveOneOutSelector,
    hash_group_keys,
    add_nearest_neighbours,
)
from prospectra.operators.ranking import compute_running_max, top_n_per_key
from prospectra.operators.records import filter_valid_cutoffs
from prospectra.session import checkpoint

# Score multiplier for a student applying to an offering that gives preference to the student's region.
REGIONAL_BONUS = Decimal("1.07")

_LEVEL_KEY = ("ladder", "level")


def find_nearest_alternatives(
    offerings: DataFrame,
    top_n: int = 3,
    similarity_threshold: int = 5,
    band_rungs: int = LEVELS_PER_BAND,
) -> DataFrame:
    """Find each offering's ``top_n`` nearest by cutoff with the same track and programme name at other institutions."""
    group_key = hash_group_keys(
        track=F.col("bac_type"), programme=name_key("specialization")
    )
    # An institution is only compared with a few neighbours, so a 64-bit hash can safely replace its name.
    key_cols = {"ladder": group_key, "owner": F.xxhash64(name_key("institution"))}
    complete_offerings = offerings.filter(
        is_stated("specialization") & is_stated("institution") & is_stated("bac_type")
    )
    keyed_offerings = checkpoint(
        filter_valid_cutoffs(complete_offerings)
        .withColumns(key_cols)
        .selectExpr("record_id", "ladder", "cutoff AS level", "owner")
    )

    top_per_institution = top_n_per_key(
        keyed_offerings, [*_LEVEL_KEY, "owner"], ["record_id"], top_n
    )
    entries = F.expr(
        "sort_array(collect_list(struct(record_id, level, owner))) AS entries"
    )
    candidates = top_n_per_key(
        top_per_institution, _LEVEL_KEY, ["record_id"], 2 * top_n
    )
    levels = candidates.groupBy(*_LEVEL_KEY).agg(entries, F.expr("0 AS step"))
    neighbours = add_nearest_neighbours(
        levels, LeaveOneOutSelector(top_n), "below", "above", band_rungs=band_rungs
    )

    def compute_score_gap(candidate: Column) -> Column:
        gap = distance(candidate["level"], "level").alias("gap")
        return F.struct(
            gap,
            candidate["record_id"].alias("record_id"),
            (candidate["level"] < F.col("level")).alias("is_lower"),
        )

    alternatives = F.expr(
        "filter(concat(entries, below, above), it -> it.owner <> owner)"
    )
    nearest = F.posexplode(
        F.slice(F.sort_array(F.transform(alternatives, compute_score_gap)), 1, top_n)
    ).alias("index", "other")
    difficulty_rules = [
        ("Similar", F.col("other.gap") <= literal_digits(similarity_threshold)),
        ("Lower", F.col("other.is_lower")),
    ]
    return (
        skew_join(keyed_offerings, neighbours, _LEVEL_KEY, "inner")
        .select("record_id", nearest)
        .select(
            "record_id",
            F.expr("index + 1 AS position"),
            F.expr("other.record_id AS other_record_id"),
            (digits_to_double("other.gap") * F.expr("IF(other.is_lower, -1, 1)")).alias(
                "score_gap"
            ),
            first_matching_label(difficulty_rules, "Higher").alias(
                "admission_difficulty"
            ),
        )
    )


def find_reachable_offerings(
    students: DataFrame,
    offerings: DataFrame,
    tracks: DataFrame,
    top_n: int = 5,
    band_rungs: int = LEVELS_PER_BAND,
) -> DataFrame:
    """Find the ``top_n`` offerings with the highest cutoffs that each student meets in their site, track and field.

    A student is matched against two groups: all offerings, using their base score, and offerings that give preference
    to their region, using their score with the regional bonus.
    """
    student_groups = _explode_student_groups(students, tracks)
    # Include every student score as a level, even if no offering has that cutoff. These rows have a null record ID and sort last.
    combined = _explode_offering_groups(offerings).unionByName(
        student_groups.select(*_LEVEL_KEY), allowMissingColumns=True
    )
    entries = "IF(record_id IS NULL, NULL, array(struct(level AS cutoff, record_id))) AS entries"
    top_per_level = top_n_per_key(
        combined, _LEVEL_KEY, [F.asc_nulls_last("record_id")], top_n
    )
    level_entries = top_per_level.selectExpr(*_LEVEL_KEY, "-position AS step", entries)
    # Keep the top-ranked row of each level: all other offerings reachable at that score sort below it.
    top_rows = add_nearest_neighbours(
        level_entries, NearestSelector(top_n), "below", band_rungs=band_rungs
    ).filter("step = -1")
    options_by_level = top_rows.selectExpr(
        *_LEVEL_KEY,
        f"slice(coalesce(concat(entries, below), below), 1, {top_n}) AS options",
    )

    # From here on, each student has at most two short candidate lists. An offering in both uses the bonus score.
    candidates = skew_join(student_groups, options_by_level, _LEVEL_KEY).selectExpr(
        "student_id", "level", "inline_outer(options)"
    )
    candidates_by_student = candidates.filter("record_id IS NOT NULL").repartition(
        "student_id"
    )
    deduplicated = candidates_by_student.groupBy(
        "student_id", "cutoff", "record_id"
    ).agg(F.max("level").alias("score"))
    score_cols = digits_to_double("cutoff").alias("cutoff"), digits_to_double(
        "score"
    ).alias("effective_score")
    top_matches = top_n_per_key(
        deduplicated, ["student_id"], [F.desc("cutoff"), "record_id"], top_n
    )
    return top_matches.select("student_id", "position", "record_id", *score_cols)


def find_best_reachable_offering(
    students: DataFrame, offerings: DataFrame, tracks: DataFrame, metric_col: str
) -> DataFrame:
    """Find each student's reachable offering with the highest ``metric_col``, breaking ties by highest cutoff.

    A running maximum is computed in score order within each match group and joined to students on their score.
    Students with no reachable offering are omitted.
    """
    ranking_struct = F.struct(
        metric_col,
        F.col("level").alias("cutoff"),
        F.bitwise_not("record_id").alias("earliness"),
        "record_id",
    )
    offering_groups = _explode_offering_groups(offerings, metric_col).select(
        *_LEVEL_KEY, ranking_struct.alias("best")
    )
    student_groups = _explode_student_groups(students, tracks)
    combined = offering_groups.unionByName(
        student_groups.select(*_LEVEL_KEY), allowMissingColumns=True
    )
    running_max = compute_running_max(
        combined.groupBy(*_LEVEL_KEY).agg(F.max("best").alias("best")),
        ["ladder"],
        ["level"],
        "best",
    )
    candidates = skew_join(
        student_groups, running_max.filter("best IS NOT NULL"), _LEVEL_KEY, "inner"
    )
    best_matches = candidates.groupBy("student_id").agg(F.max("best").alias("best"))
    return best_matches.select(
        "student_id", "best.record_id", digits_to_double("best.cutoff").alias("cutoff")
    )


def _explode_student_groups(students: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one row per student and match group, with their effective score in that group as ``level``."""
    score = F.round("score", 2).try_cast("decimal(5, 2)")
    effective_score = let(
        F.nvl2("region", score * REGIONAL_BONUS, score).cast("string"), to_digits
    )
    field = F.when(~is_blank("preferred_field"), F.col("preferred_field"))
    return (
        students.filter(in_score_range("score"))
        .join(tracks, "bac_value")
        .withColumn("region", _explode_with_wildcard(F.col("governorate")))
        .select(
            "student_id",
            _build_match_group_key("bac_text", field),
            effective_score.alias("level"),
        )
    )


def _explode_offering_groups(offerings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per offering and match group: its own or any field, combined with its preferred or any region."""
    return (
        filter_valid_cutoffs(offerings)
        .withColumn(
            "field",
            _explode_with_wildcard(
                F.when(~is_blank("training_field"), F.col("training_field"))
            ),
        )
        .withColumn(
            "region",
            _explode_with_wildcard(
                F.when(
                    F.col("geographic_distribution") == layout.YES, F.col("governorate")
                )
            ),
        )
        .select(
            _build_match_group_key("bac_type", F.col("field")),
            F.col("cutoff").alias("level"),
            "record_id",
            *extra_cols,
        )
    )


def _explode_with_wildcard(value: Column) -> Column:
    """Explode to a null row, which acts as a wildcard, plus a row with ``value`` if it is not null."""
    return F.explode(F.array_distinct(F.array(F.lit(None), value)))


def _build_match_group_key(track_col: str, field: Column) -> Column:
    return hash_group_keys(
        site=F.col("site"), track=F.col(track_col), field=field, region=F.col("region")
    ).alias("ladder")
