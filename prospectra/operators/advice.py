"""Decision support: programme attributes, pros and cons, and career path recommendations for students."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.decimals import digits_to_double
from prospectra.functions.expressions import first_matching_label
from prospectra.functions.scores import CUTOFF_FIELD, exact_score, in_score_range
from prospectra.functions.text import UNKNOWN, null_if_blank, is_stated
from prospectra.operators.enrichment import (
    CITY_PROFILE_FIELD,
    ENTRY_POSITIONS_FIELD,
    EMPLOYMENT_RATE_FIELD,
    SALARY_STATS_FIELD,
    PRACTICAL_TRAINING_FIELD,
    current_documents,
    get_valid_employment_rate,
    position_skills,
    get_positive_salary,
)
from prospectra.operators.joins import skew_join
from prospectra.operators.matching import find_best_reachable_offering
from prospectra.schemas import OFFERING_KEY, PROGRAMME_KEY
from prospectra.session import checkpoint

IMPORTANCE_LEVELS = ("Low", "Medium", "High", "Critical")

# Minimum distance from the peer mean, in standard deviations, for a metric to be notable or outstanding.
NOTABLE, OUTSTANDING = 0.5, 1.5

_ADMISSION_FIELDS = (
    "training_field",
    "governorate",
    "geographic_distribution",
    CUTOFF_FIELD,
)
_OFFERING_COLUMNS = ("record_id", *OFFERING_KEY, "specialization", *_ADMISSION_FIELDS)


class Factor(NamedTuple):
    """A metric for comparing programmes with the same ``unit``. Outstanding values raise its importance one level."""

    name: str
    figure: str
    wording: str
    importance: str
    higher_is_better: bool = True
    unit: str | None = None


FACTORS = (
    Factor(
        "Employment rate",
        "employment_rate",
        "%.0f%% of graduates find work within a year",
        "High",
    ),
    Factor(
        "Starting salary",
        "starting_salary",
        "Graduates start on %.0f",
        "High",
        unit="currency",
    ),
    Factor(
        "Industry connections",
        "partner_companies",
        "%.0f companies are partners",
        "Medium",
    ),
    Factor(
        "Practical training",
        "internship",
        "%.0f%% of students must do an internship",
        "Medium",
    ),
    Factor(
        "Ease of admission",
        "mean_cutoff",
        "The cutoff is %.0f points",
        "Medium",
        higher_is_better=False,
    ),
    Factor(
        "Cost of living",
        "cost_of_living",
        "The city's cost index is %.0f",
        "Low",
        higher_is_better=False,
    ),
)


def get_programme_attributes(records: DataFrame) -> DataFrame:
    """Return each programme's latest populated ``training_field`` and its ``mean_cutoff``."""
    recency = F.when(is_stated("training_field"), F.struct("run_id", "record_id"))
    return records.groupBy(*PROGRAMME_KEY).agg(
        F.max_by("training_field", recency).alias("training_field"),
        # Decimal sums are order-independent, which keeps the average deterministic across runs.
        F.avg(digits_to_double(exact_score(CUTOFF_FIELD)).cast("decimal(18, 15)"))
        .cast("double")
        .alias("mean_cutoff"),
    )


def assess_programme_factors(
    records: DataFrame, enrichments: DataFrame, min_peers: int = 5
) -> DataFrame:
    """Return a ``verdict`` for each programme and factor, with an ``importance`` where the deviation is notable.

    The verdict is ``advantage``, ``disadvantage``, ``typical``, ``not_stated``, or ``no_peers`` if no other programme
    reports the metric. ``peers`` is ``field`` if at least ``min_peers`` programmes in the same training field report
    it, and ``all`` otherwise.
    """
    latest_df = current_documents(
        enrichments,
        EMPLOYMENT_RATE_FIELD,
        f"{SALARY_STATS_FIELD}.*",
        f"{PRACTICAL_TRAINING_FIELD}.*",
        f"{CITY_PROFILE_FIELD}.*",
    )
    programmes_df = (
        get_programme_attributes(records)
        .join(latest_df, list(PROGRAMME_KEY), "left")
        .fillna({"training_field": UNKNOWN})
    )
    metric_columns = {
        "employment_rate": get_valid_employment_rate(),
        "starting_salary": get_positive_salary("starting_salary_average"),
        "partner_companies": F.col(f"{PRACTICAL_TRAINING_FIELD}.partner_companies"),
        "internship": F.col(f"{PRACTICAL_TRAINING_FIELD}.internship_required").cast(
            "int"
        )
        * 100,
        "cost_of_living": F.col(f"{CITY_PROFILE_FIELD}.cost_of_living_index"),
        "currency": F.col(f"{SALARY_STATS_FIELD}.currency"),
    }
    metrics_df = checkpoint(
        programmes_df.withColumns(metric_columns).select(
            *PROGRAMME_KEY, "training_field", "mean_cutoff", *metric_columns
        )
    )
    factors_df = metrics_df.select(
        *PROGRAMME_KEY,
        "training_field",
        F.inline(F.array(*map(_build_factor_struct, FACTORS))),
    )

    def compute_peer_stats(scope: str, *keys: str) -> DataFrame:
        stats_sql = f"struct('{scope}' AS peers, count(value) AS n_peers, avg(value) peer_mean, stddev_pop(value) spread)"
        return factors_df.groupBy(*keys, "factor", "unit").agg(
            F.expr(stats_sql).alias(f"in_{scope}")
        )

    field_stats_df = compute_peer_stats("field", "training_field").filter(
        F.col("in_field.n_peers") >= min_peers
    )
    with_field_stats_df = skew_join(
        factors_df, field_stats_df, ["training_field", "factor", "unit"]
    )
    verdict_rules = [
        ("not_stated", "value IS NULL"),
        ("no_peers", "n_peers = 1"),
        ("typical", f"abs(deviation) < {NOTABLE}"),
        ("advantage", "(deviation > 0) = higher_is_better"),
    ]
    importance_sql = f"CASE WHEN size >= {OUTSTANDING} THEN if_outstanding WHEN size >= {NOTABLE} THEN if_notable END"
    template_sql = "wording || ', against %.0f across ' || IF(peers = 'field', 'the field.', 'all programmes.')"
    return (
        skew_join(with_field_stats_df, compute_peer_stats("all"), ["factor", "unit"])
        .withColumn("chosen", F.coalesce("in_field", "in_all"))
        .selectExpr(
            "*",
            "chosen.*",
            "zeroifnull(try_divide(value - chosen.peer_mean, chosen.spread)) AS deviation",
        )
        .withColumn("size", F.abs("deviation"))
        .select(
            *PROGRAMME_KEY,
            "factor",
            first_matching_label(
                ((verdict, F.expr(condition)) for verdict, condition in verdict_rules),
                "disadvantage",
            ).alias("verdict"),
            F.expr(importance_sql).alias("importance"),
            F.expr(
                f"IF(value IS NULL, NULL, printf({template_sql}, value, peer_mean))"
            ).alias("description"),
            "value",
            "peer_mean",
            "peers",
            "n_peers",
        )
    )


def _build_factor_struct(factor: Factor) -> Column:
    return F.struct(
        F.lit(factor.name).alias("factor"),
        F.col(factor.figure).cast("double").alias("value"),
        F.concat_ws("", factor.unit or F.lit("")).alias("unit"),
        F.lit(factor.wording).alias("wording"),
        F.lit(factor.higher_is_better).alias("higher_is_better"),
        F.lit(factor.importance).alias("if_notable"),
        F.lit(IMPORTANCE_LEVELS[IMPORTANCE_LEVELS.index(factor.importance) + 1]).alias(
            "if_outstanding"
        ),
    )


def career_paths(
    students: DataFrame, offerings: DataFrame, tracks: DataFrame, enrichments: DataFrame
) -> DataFrame:
    """Return each student's reachable offering with the highest expected starting salary, and its career path.

    The expected salary is the highest entry-level salary times the programme's employment rate, or the mean rate if
    that is missing. The ``status`` is ``suggested``, ``invalid_score``, ``unknown_track``, ``out_of_reach``, or
    ``no_career_data`` if no reachable offering lists a paid entry-level job, in which case the most selective one is
    returned.
    """
    enriched_offerings_df = checkpoint(
        skew_join(
            offerings.select(*_OFFERING_COLUMNS),
            _get_career_prospects(enrichments),
            PROGRAMME_KEY,
        )
    )
    best_offerings_df = find_best_reachable_offering(
        students, enriched_offerings_df, tracks, "expected_salary"
    )
    career_paths_df = skew_join(
        best_offerings_df,
        enriched_offerings_df.drop("site", "governorate"),
        ["record_id"],
        "inner",
    )
    flagged_students_df = skew_join(
        students,
        tracks.selectExpr("bac_value", "true AS has_track").distinct(),
        ["bac_value"],
    )
    status_rules = [
        ("invalid_score", ~in_score_range("score").eqNullSafe(True)),
        ("unknown_track", F.isnull("has_track")),
        ("out_of_reach", F.isnull("record_id")),
        ("no_career_data", F.isnull("expected_salary")),
    ]
    job_exprs = (
        f"{stage}.{field} AS {stage}_{suffix}"
        for stage in ("entry", "mid", "senior")
        for field, suffix in (("job_title", "job"), ("average_salary", "salary"))
    )
    return (
        flagged_students_df.join(career_paths_df, "student_id", "left")
        .withColumns(
            {
                "status": first_matching_label(status_rules, "suggested"),
                "specialization": null_if_blank("specialization"),
            }
        )
        .selectExpr(
            "student_id",
            "status",
            "record_id",
            "specialization",
            "cutoff",
            "expected_salary",
            *job_exprs,
            "skills",
        )
    )


def _get_career_prospects(enrichments: DataFrame) -> DataFrame:
    """Return each programme's highest-paid job per career stage, with the entry-level skills and expected salary."""
    jobs_df = checkpoint(
        current_documents(enrichments, EMPLOYMENT_RATE_FIELD, "career_paths.*").select(
            *PROGRAMME_KEY,
            get_valid_employment_rate().alias("rate"),
            _get_highest_paid_job(ENTRY_POSITIONS_FIELD).alias("entry"),
            _get_highest_paid_job("career_paths.mid_level_positions").alias("mid"),
            _get_highest_paid_job("career_paths.senior_positions").alias("senior"),
        )
    )
    rate = F.coalesce("rate", jobs_df.agg(F.avg("rate")).scalar(), F.lit(100.0))
    skills = F.array_join(F.sort_array(position_skills(F.col("entry"))), ", ")
    return jobs_df.withColumns(
        {
            "expected_salary": F.col("entry.average_salary") * rate / 100,
            "skills": skills,
        }
    )


def _get_highest_paid_job(positions_col: str) -> Column:
    valid_jobs = F.filter(
        positions_col,
        lambda job: is_stated(job["job_title"]) & (job["average_salary"] > 0),
    )
    return F.array_max(
        F.transform(
            valid_jobs, lambda job: F.struct(job["average_salary"], job.alias("job"))
        )
    )["job"]
