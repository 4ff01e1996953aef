"""Jobs that store, export and publish the records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra.functions.scores import format_history
from prospectra.layout import STANDARD_RULES, SiteRules
from prospectra.operators import parsing, publishing, records
from prospectra.operators.ranking import deduplicate_by_id
from prospectra.plans.inputs import load_records
from prospectra.schemas import RECORD_FIELDS
from prospectra.session import checkpoint, run_concurrently
from prospectra.sources import exports
from prospectra.sources.outputs import OutputFolder, resolve_run_id
from prospectra.sources.tables import read_table


def export_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    *,
    prefix: str = "records",
) -> DataFrame:
    """Export all records to ``<prefix>_<run_id>.json`` and ``.csv``, and return the rows read back from both formats."""
    records_df = read_table(spark, data_dir, "detail_records").select(
        "record_id", *RECORD_FIELDS
    )
    json_df, csv_df = exports.export_json_and_csv(
        records_df, OutputFolder(spark, out_dir), prefix, resolve_run_id(run_id)
    )
    combined_df = json_df.selectExpr("'json' AS format", "*").unionByName(
        csv_df.selectExpr("'csv' AS format", "*")
    )
    return combined_df.withColumn("score_history", format_history("score_history"))


def upsert_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archived pages into the ``catalogue`` table, keeping the latest version of each offering.

    The catalogue is initialized from the latest records. Each merge appends only the latest page per offering and
    becomes visible only once complete, so it can be interrupted, rerun or split into batches in any order. Rejected
    pages are written to ``rejected_pages``.
    """
    folder = OutputFolder(spark, out_dir)
    catalogue = folder.table("catalogue", merge=records.winning_entries)
    rejected = folder.table(
        "rejected_pages", merge=lambda df: deduplicate_by_id(df, "raw_id")
    )
    parsed = checkpoint(
        parsing.parse_archive(
            read_table(spark, data_dir, "raw_pages"), F.col("scraped_at")
        )
    )

    def merge_pages() -> None:
        catalogue.create(
            lambda: records.records_to_catalogue_entries(load_records(spark, data_dir))
        )
        catalogue.append(records.pages_to_catalogue_entries(parsed))

    run_concurrently(
        spark, merge_pages, lambda: rejected.append(parsing.rejected_pages(parsed))
    )
    return records.label_merge_actions(catalogue.read())


def record_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return ``record_versions``, with the validity range and changed fields of each offering version."""
    history = records.build_version_history(load_records(spark, data_dir))
    return OutputFolder(spark, out_dir).save("record_versions", history)


def publish_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    *,
    rules: SiteRules = STANDARD_RULES,
) -> DataFrame:
    """Publish the complete current offerings, with valid scores only, as ``published_<run_id>.json`` and ``.csv``.

    Excluded records and scores are written to ``incomplete_records`` and ``dropped_scores``, each with a reason.
    """
    folder, run_id = OutputFolder(spark, out_dir), resolve_run_id(run_id)
    offerings = checkpoint(records.current_records(load_records(spark, data_dir)))

    def publish() -> DataFrame:
        links = read_table(spark, data_dir, "ramz_links")
        institutions = read_table(spark, data_dir, "institutions")
        dataset = checkpoint(
            publishing.build_published_offerings(
                offerings, links, institutions, years=rules.years
            )
        )
        scores = F.col("historical_scores").cast("map<string, double>")
        exports.export_json_and_csv(
            dataset.withColumn("historical_scores", scores).drop("site"),
            folder,
            "published",
            run_id,
        )
        return dataset

    dataset, *_ = run_concurrently(
        spark,
        publish,
        lambda: folder.save(
            "incomplete_records", publishing.find_incomplete_offerings(offerings)
        ),
        lambda: folder.save(
            "dropped_scores", publishing.dropped_scores(offerings, rules.years)
        ),
    )
    return dataset.withColumn("historical_scores", format_history("historical_scores"))
