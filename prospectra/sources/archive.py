"""Persisted fetch results: one row per link, kept in sync with the link lists."""

from pyspark.sql import DataFrame

from prospectra.operators.ranking import last_per_key
from prospectra.sources.outputs import OutputFolder, StoredTable


def get_fetch_table(folder: OutputFolder) -> StoredTable:
    """Return the ``fetches`` table, partitioned by ``kind`` and deduplicated to the latest commit per link.

    ``kind`` is ``archive`` for a fetched page, ``failed`` for a failed fetch, and ``removed`` for a delisted link.
    """
    return folder.table(
        "fetches",
        partition_by="kind",
        merge=lambda df: last_per_key(df, ["link_id"], ["commit"]),
    )


def get_current_fetches(table: StoredTable) -> DataFrame:
    """Return the fetch result (page or failure) for each link listed in the latest run."""
    return table.read().filter("kind <> 'removed'")
