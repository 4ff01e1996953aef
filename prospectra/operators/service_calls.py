"""Search and LLM calls that enrich institutions: query generation, call log parsing and pending tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.functions.text import null_if_blank, is_stated, name_key, squeeze
from prospectra.functions.times import parse_utc_time
from prospectra.operators.joins import skew_join, add_group_totals
from prospectra.operators.ranking import deduplicate_by_id, last_per_key
from prospectra.schemas import CALL_LOG_SCHEMA, PROGRAMME_KEY, SERVICE_TASKS
from prospectra.sources.json_text import parse_json_object, filter_malformed_objects

_INSTITUTION_KEY = ("site", "name_key")


def build_search_queries(institutions: DataFrame, country: str = "") -> DataFrame:
    """Build one query per institution and search service. Among duplicates, ``is_first`` marks the one to send."""
    query_specs = {
        "image_search": ("university_name", "campus"),
        "university_image_search": ("university_name", "campus building"),
        "institution_image_search": ("table_institution", "building"),
        "web_search": ("table_institution", country),
    }
    query_columns = {
        service: squeeze(F.concat_ws(" ", name_column, "table_location", F.lit(suffix)))
        for service, (name_column, suffix) in query_specs.items()
    }
    queries = institutions.withColumns(query_columns).unpivot(
        "institution_id", list(query_specs), "service", "search_text"
    )
    return add_group_totals(
        queries, ["service", "search_text"], F.min("institution_id").alias("first_id")
    ).selectExpr(
        "institution_id",
        "service",
        "search_text",
        "institution_id = first_id AS is_first",
    )


def parse_call_logs(logs: DataFrame) -> DataFrame:
    """Parse well-formed logs of either schema variant into one row per call, deduplicating by ``log_id``."""
    stack_args = ", ".join(
        f"'{service}', '{task}', {service}" for service, task in SERVICE_TASKS.items()
    )
    institution = F.coalesce(
        "test_university.table_institution", "test_university.institution"
    )
    parsed = parse_json_object(logs, "payload", CALL_LOG_SCHEMA).filter("well_formed")
    normalized = parsed.withColumns(
        {"institution": institution, "called_at": parse_utc_time("timestamp")}
    )
    return (
        deduplicate_by_id(normalized, "log_id")
        .selectExpr(
            "*", f"stack({len(SERVICE_TASKS)}, {stack_args}) AS (service, task, call)"
        )
        .filter("call IS NOT NULL")
        .select(
            "log_id",
            "site",
            "institution",
            name_key("institution").alias("name_key"),
            "called_at",
            "service",
            "task",
            "call.*",
        )
    )


def malformed_logs(logs: DataFrame) -> DataFrame:
    """Return the distinct logs whose payload is not a single JSON object."""
    return filter_malformed_objects(logs, "payload").distinct()


def summarize_service_calls(calls: DataFrame) -> DataFrame:
    """Compute call and success counts, success rate, mean response length and distinct institutions per service."""
    n_calls = F.count("*")
    n_successes = F.count_if("success")
    return calls.groupBy("service").agg(
        n_calls.alias("n_calls"),
        n_successes.alias("n_successes"),
        (n_successes / n_calls).alias("success_rate"),
        F.avg("response_length").alias("mean_response_length"),
        F.count_distinct("institution").alias("n_institutions"),
    )


def find_pending_tasks(institutions: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each institution's tasks that have no successful call yet, with the number of attempts so far."""
    attempts = (
        calls.filter("name_key <> ''")
        .groupBy(*_INSTITUTION_KEY, "task")
        .agg(
            F.count("*").alias("n_attempts"),
            F.bool_or("success").alias("done"),
            F.max("called_at").alias("last_attempt"),
        )
    )
    tasks = _add_name_key(institutions).withColumn(
        "task", F.explode(F.lit(sorted(set(SERVICE_TASKS.values()))))
    )
    return (
        skew_join(tasks, attempts, [*_INSTITUTION_KEY, "task"])
        .filter("done IS NOT TRUE")
        .selectExpr(
            "institution_id",
            "task",
            "IF(n_attempts IS NULL, 'untried', 'retry') AS state",
            "coalesce(n_attempts, 0) AS n_attempts",
            "last_attempt",
        )
    )


def build_institution_profiles(
    institutions: DataFrame, calls: DataFrame, offerings: DataFrame, images: DataFrame
) -> DataFrame:
    """Enrich each institution with the best description from the call logs, its usable image count and a cover image.

    ``state`` is ``full`` for a complete response, ``preview`` if only a preview was logged, and ``none`` otherwise.
    Search-grounded responses take precedence, then full responses, then the most recent. ``images`` lists images by
    programme, and ``offerings`` maps each programme to its institution.
    """
    responses = calls.filter(
        "task = 'description' AND success AND name_key <> ''"
    ).withColumns(
        {
            "description": F.coalesce(
                null_if_blank("response"), null_if_blank("response_preview")
            ),
            "grounded": F.expr("has_grounding IS TRUE"),
            "is_full": is_stated("response"),
        }
    )
    precedence = ["grounded", "is_full", "called_at", "log_id", "service"]
    best_responses = last_per_key(
        responses.filter("description IS NOT NULL"), _INSTITUTION_KEY, precedence
    )

    programme_institutions = (
        offerings.select(
            *PROGRAMME_KEY, name_key(null_if_blank("institution")).alias("name_key")
        )
        .dropna()
        .distinct()
    )
    usable_images = images.filter(
        "image_list = 'institution_images' AND state = 'ok'"
    ).join(programme_institutions, list(PROGRAMME_KEY))
    image_summary = usable_images.groupBy(*_INSTITUTION_KEY).agg(
        F.count_distinct("path").alias("n_images"), F.min("path").alias("cover_image")
    )

    return skew_join(
        skew_join(_add_name_key(institutions), best_responses, _INSTITUTION_KEY),
        image_summary,
        _INSTITUTION_KEY,
    ).selectExpr(
        "institution_id",
        "site",
        "table_institution",
        "CASE is_full WHEN true THEN 'full' WHEN false THEN 'preview' ELSE 'none' END AS state",
        "description",
        "grounded",
        "log_id",
        "service",
        "called_at AS described_at",
        "coalesce(n_images, 0) AS n_images",
        "cover_image",
    )


def find_remaining_calls(profiles: DataFrame, pending_tasks: DataFrame) -> DataFrame:
    """Extend :func:`find_pending_tasks` with an ``incomplete`` task for any other profile without a full description."""
    missing_descriptions = profiles.filter("state <> 'full'").selectExpr(
        "institution_id", "'description' AS task"
    )
    all_tasks = pending_tasks.join(
        missing_descriptions, ["institution_id", "task"], "full"
    )
    return all_tasks.selectExpr(
        "institution_id", "task", "coalesce(state, 'incomplete') AS state"
    )


def _add_name_key(institutions: DataFrame) -> DataFrame:
    return institutions.withColumn("name_key", name_key("table_institution"))
