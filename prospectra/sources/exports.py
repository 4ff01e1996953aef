"""JSON and CSV exports for consumers outside Spark, encoded as UTF-8 with Arabic text unescaped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from prospectra.operators.joins import skew_join
from prospectra.schemas import LINK_FIELDS, RUN_KEY
from prospectra.session import run_concurrently
from prospectra.sources.outputs import OutputFolder, StoredTable

_LINK_COLUMNS_DDL = ", ".join(f"{name} string" for name in LINK_FIELDS)


def export_json(
    df: DataFrame, folder: OutputFolder, name: str, *, resume: bool = False
) -> DataFrame:
    """Write JSON Lines, including null fields, and return the data read back. ``resume`` reuses a completed export."""
    return _export(folder.table(f"{name}.json", schema=df.schema), df, resume)


def export_csv(
    df: DataFrame, folder: OutputFolder, name: str, *, resume: bool = False
) -> DataFrame:
    """Write CSV with a header and maps serialized as JSON. Empty input is only written to overwrite an existing export.

    Returns the data read back, in which empty strings become null because CSV does not distinguish the two.
    """
    map_types = {
        field.name: field.dataType
        for field in df.schema
        if isinstance(field.dataType, MapType)
    }
    serialized = df.withColumns({column: F.to_json(column) for column in map_types})
    table = folder.table(f"{name}.csv", schema=serialized.schema)
    if not table.exists() and df.isEmpty():
        return df
    return _export(table, serialized, resume).withColumns(
        {col: F.from_json(col, dtype) for col, dtype in map_types.items()}
    )


def export_json_and_csv(
    df: DataFrame,
    folder: OutputFolder,
    prefix: str,
    run_id: str,
    *,
    resume: bool = False,
) -> list[DataFrame]:
    """Write ``<prefix>_<run_id>.json`` and ``<prefix>_<run_id>.csv``, and return the data read back from each."""
    return run_concurrently(
        folder.spark,
        lambda: export_json(df, folder, f"{prefix}_{run_id}", resume=resume),
        lambda: export_csv(df, folder, f"{prefix}_{run_id}", resume=resume),
    )


def _export(table: StoredTable, df: DataFrame, resume: bool) -> DataFrame:
    return table.create(lambda: df) if resume else table.replace(df)


def get_collected_links_table(folder: OutputFolder, run_id: str) -> StoredTable:
    """Return the JSON snapshot table for the links collected in one run."""
    schema = f"site string, position long, source string, {_LINK_COLUMNS_DDL}"
    return folder.table(f"collected_ramz_links_{run_id}.json", schema=schema)


def get_link_snapshot_table(folder: OutputFolder) -> StoredTable:
    """Return the JSON table of link list snapshots. Appending an existing site and run replaces only that list.

    Lists are identified by key columns rather than partition directories, which would create millions of small files.
    """
    schema = (
        f"site string, run_id string, position long, link_id long, {_LINK_COLUMNS_DDL}"
    )
    return folder.table(
        "link_snapshots.json", schema=schema, merge=_keep_latest_link_lists
    )


def _keep_latest_link_lists(links: DataFrame) -> DataFrame:
    latest_commits = links.groupBy(*RUN_KEY).agg(F.max("commit").alias("commit"))
    return skew_join(links, latest_commits, [*RUN_KEY, "commit"], "left_semi")
