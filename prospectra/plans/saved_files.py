"""Jobs that load the files in each site's data folder."""

from pyspark.sql import DataFrame, SparkSession

from prospectra.layout import STANDARD_RULES, SiteRules
from prospectra.schemas import LINK_FIELDS
from prospectra.sources import data_files
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import read_table


def read_link_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each snapshot's links in order. Empty and invalid files are written to ``unusable_snapshots``."""
    snapshots = data_files.parse_link_snapshots(
        read_table(spark, data_dir, "data_files")
    )
    OutputFolder(spark, out_dir).save(
        "unusable_snapshots", data_files.unusable_snapshots(snapshots)
    )
    return data_files.explode_snapshot_links(snapshots)


def latest_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each site's links from its latest snapshot only.

    Falling back to an older snapshot would silently restore stale links, so a site whose latest snapshot is unusable
    returns no links and is reported in ``unusable_newest_snapshots``.
    """
    snapshots = data_files.parse_link_snapshots(
        read_table(spark, data_dir, "data_files"), newest_only=True
    )
    OutputFolder(spark, out_dir).save(
        "unusable_newest_snapshots", data_files.unusable_snapshots(snapshots)
    )
    links = data_files.explode_snapshot_links(snapshots).filter("position > 0")
    return links.select("site", "position", "file_id", *LINK_FIELDS)


def read_code_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load programme codes as strings. Records without exactly two fields are written to ``malformed_codes``."""
    codes = data_files.parse_code_lists(read_table(spark, data_dir, "data_files"))
    malformed = codes.filter("NOT well_formed").select(
        "file_id", "position", "site", "record"
    )
    OutputFolder(spark, out_dir).save("malformed_codes", malformed)
    return codes.drop("record")


def read_published_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Load published 14-field datasets, validate their scores and write invalid records to ``faulty_published_rows``."""
    records = data_files.parse_published_datasets(
        read_table(spark, data_dir, "data_files"), rules.years
    )
    invalid_records = records.filter("row_state <> 'ok'").select(
        "file_id", "position", "row_state", "record"
    )
    OutputFolder(spark, out_dir).save("faulty_published_rows", invalid_records)
    return records.drop("record")
