"""Parsers for the files in a site's data folder: link snapshots, code lists and published datasets.

Each file is one row of ``data_files`` and is parsed by a single task. Malformed files never fail the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType

from prospectra.functions.expressions import first_matching_label
from prospectra.functions.scores import in_score_range, is_score_year
from prospectra.layout import STANDARD_RULES
from prospectra.operators.ranking import last_per_key
from prospectra.schemas import LINK_SCHEMA, PUBLISHED_FIELDS
from prospectra.sources.csv_text import parse_csv_records
from prospectra.sources.json_text import parse_json_value

SNAPSHOT_NAME_PATTERN = "%ramz%.json"
CODE_LIST_FILE_NAME = "codes.csv"
PUBLISHED_FILE_NAME = "published.csv"


def parse_link_snapshots(
    data_files: DataFrame, *, newest_only: bool = False
) -> DataFrame:
    """Parse link snapshots, adding ``file_state`` (``ok``, ``empty`` or ``invalid``) and ``links`` (null unless ok).

    With ``newest_only``, only each site's latest snapshot is parsed, regardless of its state.
    """
    snapshots = data_files.filter(F.col("file_name").like(SNAPSHOT_NAME_PATTERN))
    if newest_only:
        snapshots = last_per_key(snapshots, ["site"], ["created_at", "file_id"])
    state_conditions = [
        ("empty", F.array_size("links") == 0),
        ("ok", F.forall("links", F.isnotnull)),
    ]
    return (
        parse_json_value(snapshots, "content", ArrayType(LINK_SCHEMA), "links")
        .withColumn("file_state", first_matching_label(state_conditions, "invalid"))
        .withColumn("links", F.expr("IF(file_state = 'ok', links, NULL)"))
    )


def unusable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the empty and invalid snapshots from :func:`parse_link_snapshots`."""
    return snapshots.filter("file_state <> 'ok'").drop("links")


def explode_snapshot_links(snapshots: DataFrame) -> DataFrame:
    """Explode parsed snapshots into one row per link, numbered from 1. An unusable file yields one row at position 0."""
    links = snapshots.selectExpr(
        "file_id", "site", "file_state", "posexplode_outer(links)"
    )
    return links.selectExpr(
        "file_id", "coalesce(pos + 1L, 0L) AS position", "site", "file_state", "col.*"
    )


def parse_code_lists(data_files: DataFrame) -> DataFrame:
    """Parse code lists into records, keeping the values verbatim and the raw text in ``record``."""
    records = parse_csv_records(
        data_files.filter(F.col("file_name") == CODE_LIST_FILE_NAME)
    )
    return records.withColumn("well_formed", F.size("fields") == 2).selectExpr(
        "file_id",
        "position",
        "site",
        "well_formed",
        "IF(well_formed, get(fields, 0), NULL) AS program_name",
        "IF(well_formed, get(fields, 1), NULL) AS program_code",
        "record",
    )


def parse_published_datasets(
    data_files: DataFrame, years: range = STANDARD_RULES.years
) -> DataFrame:
    """Parse published datasets into records with ``row_state``, score statistics and the raw text in ``record``."""
    records = parse_csv_records(
        data_files.filter(F.col("file_name") == PUBLISHED_FILE_NAME)
    )
    size_checked = records.withColumn(
        "fields", F.when(F.size("fields") == len(PUBLISHED_FIELDS), F.col("fields"))
    )
    flattened = size_checked.selectExpr(
        "*", *(f"get(fields, {i}) AS {name}" for i, name in enumerate(PUBLISHED_FIELDS))
    )
    valid_scores = F.map_filter(
        "scores",
        lambda year, x: is_score_year(year, years) & F.isnotnull(x) & in_score_range(x),
    )
    error_conditions = [
        ("malformed", F.isnull("fields")),
        ("bad_scores", F.isnull("scores")),
    ]
    return (
        parse_json_value(
            flattened,
            "historical_scores",
            MapType(StringType(), DoubleType()),
            "scores",
        )
        .withColumns(
            {
                "row_state": first_matching_label(error_conditions, "ok"),
                "valid": F.map_values(valid_scores),
            }
        )
        .selectExpr(
            "file_id",
            "position",
            "row_state",
            *(name for name in PUBLISHED_FIELDS if name != "historical_scores"),
            "array_size(map_keys(scores)) AS n_scores",
            "array_size(valid) AS n_valid",
            "try_divide(aggregate(valid, 0D, (total, score) -> total + score), array_size(valid)) AS mean_score",
            "record",
        )
    )
