"""Enrichment documents: employment, careers, location and images for each programme."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prospectra.functions.expressions import first_matching_label, size_or_zero
from prospectra.functions.scores import rate
from prospectra.functions.text import UNKNOWN, is_blank, is_filled, strip
from prospectra.functions.times import parse_date
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import last_per_key
from prospectra.schemas import (
    DOCUMENT_SECTIONS,
    ENRICHMENT_DOCUMENT_SCHEMA,
    IMAGE_LISTS,
    OFFERING_KEY,
    PAGE_FIELDS,
    PROGRAMME_KEY,
)
from prospectra.sources.json_text import (
    parse_json_object,
    filter_malformed_objects,
    prune_schema,
)

REPORT_DATE = date(2025, 8, 1)

# The percentage of each group's items that a site's catalogue should have, and of its documents to be verified.
COMPLETENESS_TARGETS = {"essential": 100, "enhanced": 85, "visual": 90, "career": 80}
VERIFIED_TARGET = 95
ESSENTIAL_FIELDS = (
    "ramz_code",
    "bac_type",
    "university",
    "governorate",
    "institution",
    "specialization",
)

EMPLOYMENT_RATE_FIELD = "employment_data.employment_rate_12_months"
SECTORS_FIELD = "employment_data.employment_sectors"
SALARY_STATS_FIELD = "employment_data.salary_statistics"
CITY_PROFILE_FIELD = "location_details.city_profile"
PRACTICAL_TRAINING_FIELD = "program_details.practical_training"
ENTRY_POSITIONS_FIELD = "career_paths.entry_level_positions"


def documents(enrichments: DataFrame, *members: str) -> DataFrame:
    """Every version whose payload is a JSON object, with the named members as columns; ``*`` names them all."""
    decoded = parse_json_object(
        enrichments, "payload", prune_schema(ENRICHMENT_DOCUMENT_SCHEMA, members)
    )
    return decoded.filter("well_formed").drop("payload", "well_formed")


def malformed_documents(enrichments: DataFrame) -> DataFrame:
    """The rows that :func:`documents` leaves out, with the ``reason``."""
    reason = first_matching_label(
        [("no_payload", is_blank("payload"))], "not_one_json_object"
    )
    return filter_malformed_objects(enrichments, "payload").withColumn("reason", reason)


def documents_without_record(enrichments: DataFrame, records: DataFrame) -> DataFrame:
    """The well-formed versions about programmes that the records do not have, unchanged."""
    strays = skew_join(
        enrichments,
        records.select(*PROGRAMME_KEY).distinct(),
        PROGRAMME_KEY,
        "left_anti",
    )
    return (
        parse_json_object(strays, "payload", StructType())
        .filter("well_formed")
        .select(*enrichments.columns)
    )


def newest_versions(
    versions: DataFrame, partitioned_by: Sequence[Column] = ()
) -> DataFrame:
    """The version of each programme's document that was received last.

    Versions that are ``partitioned_by`` values which follow from their programme are not shuffled again.
    """
    return last_per_key(
        versions, [*partitioned_by, *PROGRAMME_KEY], ["received_at", "enrichment_id"]
    )


def current_documents(
    enrichments: DataFrame, *members: str, partitioned_by: Sequence[Column] = ()
) -> DataFrame:
    """Each programme's newest well-formed document, with the named members."""
    return newest_versions(documents(enrichments, *members), partitioned_by)


def get_employment_rate(months: int = 12) -> Column:
    """A document's employment rate that many months after graduation, unchecked."""
    return rate(f"employment_data.employment_rate_{months}_months")


def get_valid_employment_rate() -> Column:
    """A document's twelve-month employment rate if it lies from 0 to 100, else null."""
    stated = get_employment_rate()
    return F.when(stated.between(0, 100), stated)


def get_positive_salary(member: str) -> Column:
    """A member of a document's salary statistics if it is above 0, else null."""
    return F.expr(
        f"IF({SALARY_STATS_FIELD}.{member} > 0, {SALARY_STATS_FIELD}.{member}, NULL)"
    )


def position_skills(position: Column) -> Column:
    """The distinct skills of an entry-level position, stripped and in lower case."""
    skills = F.transform(
        position["skills_required"], lambda skill: F.lower(strip(skill))
    )
    return F.array_distinct(F.filter(skills, lambda skill: skill != ""))


def explode_sectors(enrichments: DataFrame) -> DataFrame:
    """One row per employment sector of every document version, and one numbered 0 for a document that lists none."""
    share_total = F.expr(
        f"aggregate(coalesce({SECTORS_FIELD}.percentage, array()), 0L, (sum, it) -> try_add(sum, ifnull(it, 0)))"
    )
    facts = {
        **{
            f"rate_{months}_months": get_employment_rate(months)
            for months in (6, 12, 24)
        },
        "starting_salary_average": F.col(
            f"{SALARY_STATS_FIELD}.starting_salary_average"
        ),
        "data_year": F.col(f"{SALARY_STATS_FIELD}.data_year").try_cast("int"),
        "share_total": share_total,
    }
    return (
        documents(enrichments, "employment_data.*")
        .filter("employment_data IS NOT NULL")
        .withColumns(facts)
        .selectExpr("*", f"posexplode_outer({SECTORS_FIELD})")
        .selectExpr(
            "enrichment_id",
            "coalesce(pos + 1, 0) AS position",
            "col.*",
            *facts,
            "share_total <=> 100 AS shares_ok",
        )
    )


def aggregate_skills_by_city(enrichments: DataFrame) -> DataFrame:
    """Per city and skill, the entry-level positions that ask for it and what they pay."""
    current = current_documents(
        enrichments, f"{CITY_PROFILE_FIELD}.name", f"{ENTRY_POSITIONS_FIELD}.*"
    )
    city = F.when(is_blank(f"{CITY_PROFILE_FIELD}.name"), UNKNOWN).otherwise(
        F.col(f"{CITY_PROFILE_FIELD}.name")
    )
    return (
        current.select(
            "enrichment_id",
            city.alias("city"),
            F.explode(ENTRY_POSITIONS_FIELD).alias("job"),
        )
        .withColumn("skill", F.explode(position_skills(F.col("job"))))
        .groupBy("city", "skill")
        .agg(
            F.count("*").alias("n_positions"),
            F.count_distinct("enrichment_id").alias("n_programs"),
            F.count_if(F.col("job.demand_level") == "High").alias("n_high_demand"),
            F.avg("job.average_salary").alias("mean_salary"),
        )
    )


def find_stale_programmes(
    records: DataFrame, enrichments: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """The programmes whose document is missing, undated or over a year old, or whose salary figures are."""
    data_year = f"{SALARY_STATS_FIELD}.data_year"
    current = current_documents(enrichments, "last_updated", data_year)
    dated = current.select(
        *PROGRAMME_KEY,
        "enrichment_id",
        parse_date("last_updated").alias("updated"),
        data_year,
    )
    reasons = [
        ("no_document", F.isnull("enrichment_id")),
        ("undated", F.isnull("updated")),
        ("document_old", F.col("updated") < F.add_months(F.lit(report_date), -12)),
        ("no_statistics", F.isnull("data_year")),
        ("statistics_old", F.col("data_year") < report_date.year - 1),
    ]
    age_days = F.datediff(F.lit(report_date), "updated").alias("age_days")
    programmes = (
        records.select(*PROGRAMME_KEY)
        .distinct()
        .join(dated, list(PROGRAMME_KEY), "left")
    )
    overdue = programmes.withColumn("reason", first_matching_label(reasons)).filter(
        "reason IS NOT NULL"
    )
    return overdue.select(*PROGRAMME_KEY, "reason", "enrichment_id", age_days)


def count_populated_fields() -> Column:
    """How many of its page fields a record has."""
    return _count_true(list(map(is_filled, PAGE_FIELDS)))


def enhanced_records(
    offerings: DataFrame, current: DataFrame, n_filled: str | None = None
) -> DataFrame:
    """Each offering with its document's sections nested, ``n_images`` and ``data_completeness`` out of 100.

    Offerings that no longer carry all page fields have their :func:`filled_fields` in the column named ``n_filled``.
    """
    n_images = reduce(add, map(size_or_zero, IMAGE_LISTS))
    joined = skew_join(offerings, current, PROGRAMME_KEY).withColumn(
        "n_images", n_images
    )
    items = [F.col("n_images") > 0, *map(F.isnotnull, DOCUMENT_SECTIONS)]
    n_present = (
        F.col(n_filled) if n_filled else count_populated_fields()
    ) + _count_true(items)
    return joined.withColumn(
        "data_completeness",
        (n_present * 100 / (len(PAGE_FIELDS) + len(items))).cast("int"),
    )


def summarize_enhanced_records(enhanced: DataFrame) -> DataFrame:
    """The headline figures of :func:`enhanced_records` as flat columns."""
    return enhanced.select(
        "record_id",
        *OFFERING_KEY,
        "enrichment_id",
        get_employment_rate().alias("employment_rate"),
        F.col(f"{SALARY_STATS_FIELD}.starting_salary_average").alias("starting_salary"),
        F.col(f"{CITY_PROFILE_FIELD}.name").alias("city"),
        "verification_status",
        "n_images",
        "data_completeness",
    )


def compute_group_completeness(
    offerings: DataFrame, enrichments: DataFrame
) -> DataFrame:
    """For each offering and field group, how many items it should have and how many it has."""
    # The fields are judged before the join, so that it moves flags and not texts.
    essential = {f"has_{field}": is_filled(field) for field in ESSENTIAL_FIELDS}
    current = current_documents(enrichments, *IMAGE_LISTS, *DOCUMENT_SECTIONS)
    enhanced = enhanced_records(offerings.withColumns(essential), current)
    groups = {
        "essential": list(map(F.col, essential)),
        "enhanced": [F.isnotnull("location_details"), F.isnotnull("program_details")],
        "visual": [F.col("n_images") > 0],
        "career": [F.isnotnull("employment_data"), F.isnotnull("career_paths")],
    }
    cells = [
        cell
        for name, items in groups.items()
        for cell in (F.lit(name), F.lit(len(items)), _count_true(items))
    ]
    counts = F.stack(F.lit(len(groups)), *cells).alias(
        "field_group", "n_expected", "n_present"
    )
    return enhanced.select("record_id", "site", counts)


def check_completeness_targets(per_record: DataFrame) -> DataFrame:
    """Whether each site meets the target of each field group, from :func:`group_completeness`."""
    targets = F.map_from_arrays(
        F.lit(list(COMPLETENESS_TARGETS)), F.lit(list(COMPLETENESS_TARGETS.values()))
    )
    sums = (F.sum(name).alias(name) for name in ("n_expected", "n_present"))
    return (
        per_record.groupBy("site", "field_group")
        .agg(targets[F.col("field_group")].alias("target"), *sums)
        .selectExpr(
            "*",
            "100 * n_present / n_expected AS percent",
            "100 * n_present >= target * n_expected AS passed",
        )
    )


def check_verification_target(
    records: DataFrame, enrichments: DataFrame, target: int = VERIFIED_TARGET
) -> DataFrame:
    """Whether at least ``target`` percent of the current documents of each site's programmes are verified."""
    current = current_documents(enrichments, "verification_status")
    programmes = (
        records.select(*PROGRAMME_KEY)
        .distinct()
        .join(current, list(PROGRAMME_KEY), "left")
    )
    counts = programmes.groupBy("site").agg(
        F.count("*").alias("n_programs"),
        F.count("enrichment_id").alias("n_documents"),
        F.count_if(F.col("verification_status") == "Verified").alias("n_verified"),
    )
    passed = f"n_documents > 0 AND 100 * n_verified >= {target} * n_documents AS passed"
    return counts.selectExpr(
        "*", "try_divide(100 * n_verified, n_documents) AS percent", passed
    )


def extract_employment_metrics(enrichments: DataFrame) -> DataFrame:
    """Each document version reduced to what :func:`site_employment` needs."""
    return documents(
        enrichments,
        EMPLOYMENT_RATE_FIELD,
        f"{SALARY_STATS_FIELD}.starting_salary_average",
    ).select(
        *PROGRAMME_KEY,
        "received_at",
        "enrichment_id",
        get_valid_employment_rate().alias("rate"),
        get_positive_salary("starting_salary_average").alias("starting_salary"),
    )


def aggregate_employment_by_site(figures: DataFrame) -> DataFrame:
    """Each site's mean employment rate and starting salary over its programmes."""
    return figures.groupBy("site").agg(
        F.count("*").alias("n_programs"),
        F.count("rate").alias("n_rated"),
        F.avg("rate").alias("mean_rate"),
        F.avg("starting_salary").alias("mean_starting_salary"),
    )


def _count_true(conditions: list[Column]) -> Column:
    return F.size(F.array_remove(F.array(*conditions), False))
