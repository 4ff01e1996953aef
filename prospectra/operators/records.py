"""Record versioning: latest records, change history and merging parsed pages into the catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectra.functions.expressions import (
    with_pushdown_barrier,
    first_matching_label,
    size_or_zero,
)
from prospectra.functions.scores import (
    CUTOFF_FIELD,
    exact_score,
    format_history,
    is_score_year,
)
from prospectra.functions.text import truncate_text
from prospectra.operators.ranking import first_per_key, last_per_key, top_n_per_key
from prospectra.schemas import OFFERING_KEY, PAGE_FIELDS, RECORD_FIELDS, RUN_KEY

PREVIEW_FIELDS = (
    "university",
    "institution",
    "specialization",
    "bac_type",
    CUTOFF_FIELD,
)

# Precedence among an offering's versions: latest run, then parsed page over stored record, then highest id.
_VERSION_ORDER = ("run_id", "from_page", "source_id")


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each offering. Apply filters afterwards: filtering first can select stale records."""
    return last_per_key(records, OFFERING_KEY, ["run_id", "record_id"])


def filter_valid_cutoffs(records: DataFrame) -> DataFrame:
    """Keep the records with a valid score for the last admitted student, adding its exact digits as ``cutoff``."""
    return records.withColumn(
        "cutoff", with_pushdown_barrier(exact_score(CUTOFF_FIELD))
    ).filter("cutoff IS NOT NULL")


def build_version_history(
    records: DataFrame, fields: Sequence[str] = PAGE_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per range of runs in which an offering's ``fields`` were unchanged."""
    # Deduplicate to one row per offering and run. All later steps reuse the partitioning by offering.
    latest_per_run = last_per_key(records, [*OFFERING_KEY, "run_id"], ["record_id"])
    run_window = Window.partitionBy(*OFFERING_KEY).orderBy("run_id")
    changed_fields_sql = ", ".join(
        f"IF(content.{name} <=> before.{name}, NULL, '{name}')" for name in fields
    )
    compared = (
        latest_per_run.select(
            *OFFERING_KEY, "run_id", "record_id", F.struct(*fields).alias("content")
        )
        .withColumns(
            {
                "before": F.lag("content").over(run_window),
                "run_number": F.row_number().over(run_window),
                "n_all_runs": F.count("*").over(Window.partitionBy(*OFFERING_KEY)),
            }
        )
        .withColumn(
            "changed_fields",
            F.expr(f"IF(run_number = 1, '', concat_ws(',', {changed_fields_sql}))"),
        )
    )
    next_version_start = F.coalesce(
        F.lead("run_number").over(run_window), F.col("n_all_runs") + 1
    )
    return compared.filter("run_number = 1 OR changed_fields <> ''").select(
        *OFFERING_KEY,
        F.row_number().over(run_window).alias("version"),
        "record_id",
        F.col("run_id").alias("valid_from"),
        F.lead("run_id").over(run_window).alias("valid_to"),
        (next_version_start - F.col("run_number")).alias("n_runs"),
        "changed_fields",
    )


def preview_run_records(
    records: DataFrame,
    fields: Sequence[str] = PREVIEW_FIELDS,
    n: int = 3,
    width: int = 60,
) -> DataFrame:
    """Return the first ``n`` records of each run, with ``fields`` truncated for display."""
    first_records = top_n_per_key(records, RUN_KEY, ["record_id"], n)
    return first_records.select(
        *RUN_KEY,
        "position",
        "record_id",
        "ramz_code",
        *(truncate_text(field, width).alias(field) for field in fields),
    )


def records_to_catalogue_entries(records: DataFrame) -> DataFrame:
    """Convert the latest record of each offering to a catalogue entry."""
    return current_records(records).selectExpr(
        *RUN_KEY,
        *RECORD_FIELDS,
        "false AS from_page",
        "record_id AS source_id",
        "true AS was_stored",
    )


def pages_to_catalogue_entries(parsed: DataFrame) -> DataFrame:
    """Convert the latest parsed page of each offering to a catalogue entry."""
    pages = parsed.filter("kind = 'record'")
    entries = pages.selectExpr(
        *RUN_KEY,
        *RECORD_FIELDS,
        "true AS from_page",
        "raw_id AS source_id",
        "false AS was_stored",
    )
    return last_per_key(entries, OFFERING_KEY, _VERSION_ORDER)


def winning_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each offering across merges, regardless of merge order.

    Each merge contributes at most one entry per offering.
    """
    was_stored = F.bool_or("was_stored").over(Window.partitionBy(*OFFERING_KEY))
    return last_per_key(
        entries.withColumn("was_stored", was_stored), OFFERING_KEY, _VERSION_ORDER
    )


def label_merge_actions(catalogue: DataFrame) -> DataFrame:
    """Label each offering in the catalogue with its merge action: ``inserted``, ``updated`` or ``kept``."""
    action = first_matching_label(
        [("inserted", ~F.col("was_stored")), ("updated", F.col("from_page"))], "kept"
    )
    n_scores = size_or_zero("score_history").alias("n_scores")
    return catalogue.select(
        *OFFERING_KEY,
        action.alias("action"),
        "run_id",
        "ramz_url",
        *PAGE_FIELDS,
        n_scores,
    )


def select_first_listed_records(parsed: DataFrame, years: range) -> DataFrame:
    """Return each offering's record with the lowest link ``position``, keeping only the scores for ``years``."""
    history = F.map_filter("score_history", lambda year, _: is_score_year(year, years))
    first_records = first_per_key(parsed, OFFERING_KEY, ["position"])
    return first_records.withColumn("score_history", history).select(
        "site", *RECORD_FIELDS
    )


def diff_catalogues(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per ``added`` or ``removed`` offering, and one per ``changed`` field of the other offerings."""
    field_values = F.array(*PAGE_FIELDS, format_history("score_history"))
    before = old.select(*OFFERING_KEY, field_values.alias("old"))
    after = new.select(*OFFERING_KEY, field_values.alias("new"))
    change = first_matching_label(
        [("added", F.isnull("old")), ("removed", F.isnull("new"))], "changed"
    ).alias("change")
    fields = F.inline_outer(
        F.arrays_zip(F.lit([*PAGE_FIELDS, "score_history"]), "old", "new")
    )
    return (
        before.join(after, list(OFFERING_KEY), "full")
        .filter("old IS DISTINCT FROM new")
        .select(*OFFERING_KEY, change, fields.alias("field", "old_value", "new_value"))
        .filter("field IS NULL OR old_value <> new_value")
        .selectExpr(
            *OFFERING_KEY,
            "coalesce(field, '') AS field",
            "change",
            "old_value",
            "new_value",
        )
    )
