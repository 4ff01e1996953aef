"""Build the published 14-field dataset and report the records and scores excluded from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import first_matching_label
from prospectra.functions.scores import is_valid_entry
from prospectra.functions.text import is_stated, name_key, strip
from prospectra.layout import STANDARD_RULES
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import last_per_key
from prospectra.operators.scores import checked_scores
from prospectra.schemas import OFFERING_KEY, PUBLISHED_FIELDS
from prospectra.session import checkpoint, repartition_fixed

REQUIRED_FIELDS = ("university", "institution", "specialization")

# Maps link and record columns to their names in the published schema.
PUBLISHED_NAMES = {
    "ramz_url": "ramz_link",
    "university": "university_name",
    "bac_value": "bac_type_id",
    "bac_type": "bac_type_name",
    "training_field": "field_of_study",
    "geographic_distribution": "seven_percent",
    "measure": "table_criteria",
    "institution": "table_institution",
    "governorate": "table_location",
    "specialization": "table_specialization",
}


def build_published_offerings(
    offerings: DataFrame,
    links: DataFrame,
    institutions: DataFrame,
    *extra_columns: str,
    years: range = STANDARD_RULES.years,
    partition_by: Column | None = None,
) -> DataFrame:
    """Return the complete offerings with ``extra_columns``, ``site`` and the 14 published fields.

    Historical scores remain strings. If ``partition_by`` is given, the link and university lookups run eagerly on the
    key columns only, and full rows are shuffled only by that expression. This requires a non-null ``partition_by``
    value and a unique ``record_id`` for each offering.
    """
    link_key = ["ramz_url", "bac_type"]
    renamed_links = links.selectExpr(
        "link_id", "url AS ramz_url", "bac_text AS bac_type", "ramz_id", "bac_value"
    )
    latest_links = last_per_key(renamed_links, link_key, ["link_id"])
    universities = institutions.groupBy(
        "site", name_key("university_name").alias("university_key")
    ).agg(F.min("university_id").alias("university_id"))
    valid_history = F.map_filter(
        "score_history", lambda year, score: is_valid_entry(year, score, years)
    )
    scores = F.transform_values(valid_history, lambda _, score: strip(score))
    complete = offerings.filter(F.isnull(_get_missing_field_reason())).withColumns(
        {
            "university_key": name_key("university"),
            "historical_scores": F.coalesce(scores, F.create_map()),
        }
    )

    def lookup_ids(df: DataFrame) -> DataFrame:
        return skew_join(
            skew_join(df, latest_links, link_key),
            universities,
            ["site", "university_key"],
        )

    if partition_by is None:
        enriched = lookup_ids(complete)
    else:
        join_key = ["_part", "record_id"]
        partition_column = {"_part": partition_by}
        ids = checkpoint(
            lookup_ids(complete.withColumns(partition_column)).select(
                *join_key, "ramz_id", "bac_value", "university_id"
            )
        )
        enriched = (
            repartition_fixed(complete, partition_by)
            .withColumns(partition_column)
            .join(ids, join_key, "left")
        )
    return enriched.withColumnsRenamed(PUBLISHED_NAMES).select(
        *extra_columns, "site", *PUBLISHED_FIELDS
    )


def find_incomplete_offerings(offerings: DataFrame) -> DataFrame:
    """Return the offerings excluded from publishing for a missing required field, with the ``reason``."""
    return offerings.withColumn("reason", _get_missing_field_reason()).filter(
        "reason IS NOT NULL"
    )


def nullify_fields_if_complete(records: DataFrame, *fields: str) -> DataFrame:
    """Set ``fields`` to null in complete records. Incomplete ones are left intact for :func:`find_incomplete_offerings`."""
    flagged = records.withColumn(
        "_incomplete", F.isnotnull(_get_missing_field_reason())
    )
    return flagged.withColumns(
        {field: F.when(F.col("_incomplete"), F.col(field)) for field in fields}
    ).drop("_incomplete")


def dropped_scores(
    offerings: DataFrame, years: range = STANDARD_RULES.years
) -> DataFrame:
    """Return the score history entries dropped from published offerings, with the ``reason``."""
    return find_invalid_scores(
        offerings.filter(F.isnull(_get_missing_field_reason())), years
    )


def find_invalid_scores(records: DataFrame, years: range) -> DataFrame:
    """Return the score history entries with an invalid score or a year outside ``years``, with the ``reason``."""
    checked = checked_scores(records, "record_id", *OFFERING_KEY, years=years)
    reason = first_matching_label(
        (flag, F.col(flag))
        for flag in ("not_numeric", "score_out_of_range", "year_out_of_range")
    )
    return checked.filter("NOT is_valid").select(
        "record_id", *OFFERING_KEY, "year_text", "score_text", reason.alias("reason")
    )


def _get_missing_field_reason() -> Column:
    return first_matching_label(
        (f"no_{field}", ~is_stated(field)) for field in REQUIRED_FIELDS
    )
