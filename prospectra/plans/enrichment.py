"""Jobs that enrich the catalogue with employment, career, location and image data, and monitor its quality."""

from pyspark.sql import DataFrame, SparkSession

from prospectra.operators import assets, enrichment, service_calls
from prospectra.plans.inputs import load_documents, load_records, load_current_offerings
from prospectra.schemas import PROGRAMME_KEY
from prospectra.session import checkpoint
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import read_table


def build_enriched_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each offering with its latest document, score the result for completeness and return summary metrics.

    Writes the nested ``enhanced_records``, and quarantines ``malformed_documents`` and ``documents_without_record``.
    """
    offerings = load_current_offerings(spark, data_dir)
    documents = load_documents(spark, data_dir)
    enhanced, *_ = OutputFolder(spark, out_dir).save_all(
        enhanced_records=enrichment.enhanced_records(
            offerings, enrichment.current_documents(documents, "*")
        ),
        malformed_documents=enrichment.malformed_documents(documents),
        documents_without_record=enrichment.documents_without_record(
            documents, load_records(spark, data_dir)
        ),
    )
    return enrichment.summarize_enhanced_records(enhanced)


def completeness_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each site against the completeness targets for essential, enhanced, visual and career fields.

    Writes ``record_completeness``, which shows the records that lower a site's completeness.
    """
    record_completeness = enrichment.compute_group_completeness(
        load_current_offerings(spark, data_dir), load_documents(spark, data_dir)
    )
    return enrichment.check_completeness_targets(
        OutputFolder(spark, out_dir).save("record_completeness", record_completeness)
    )


def verification_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each site against the target that 95 percent of its programmes' current documents are verified."""
    return enrichment.check_verification_target(
        load_records(spark, data_dir), load_documents(spark, data_dir)
    )


def flatten_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten every document version into sector rows with numeric rates, and check that the shares sum to 100.

    Quarantines invalid documents in ``malformed_documents``.
    """
    documents = load_documents(spark, data_dir)
    OutputFolder(spark, out_dir).save(
        "malformed_documents", enrichment.malformed_documents(documents)
    )
    return enrichment.explode_sectors(documents)


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the required skills and salaries of entry-level jobs by city."""
    return enrichment.aggregate_skills_by_city(load_documents(spark, data_dir))


def stale_enrichments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the programmes whose enrichment is missing or overdue for its annual update."""
    return enrichment.find_stale_programmes(
        load_records(spark, data_dir), load_documents(spark, data_dir)
    )


def asset_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag downloads that are truncated or do not match their file extension, such as HTML saved as an image."""
    validated_assets = assets.validate_assets(read_table(spark, data_dir, "assets"))
    return validated_assets.select(
        "asset_id", "declared_type", "detected_type", "mismatch", "n_bytes", "truncated"
    )


def image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every image a current document lists is fully downloaded, is an image and is under two years old."""
    return _load_listed_images(spark, data_dir).drop(*PROGRAMME_KEY)


def enrichment_queries(
    spark: SparkSession, data_dir: str, *, country: str = ""
) -> DataFrame:
    """Build web and image search queries for every registered institution, flagging each query's first occurrence."""
    return service_calls.build_search_queries(
        read_table(spark, data_dir, "institutions"), country
    )


def call_log_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report calls, successes and response length per service for both log formats. Quarantines ``malformed_logs``."""
    logs = read_table(spark, data_dir, "call_logs")
    OutputFolder(spark, out_dir).save(
        "malformed_logs", service_calls.malformed_logs(logs)
    )
    return service_calls.summarize_service_calls(service_calls.parse_call_logs(logs))


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending service calls for each institution, so that an interrupted enrichment run can resume."""
    calls = service_calls.parse_call_logs(read_table(spark, data_dir, "call_logs"))
    return service_calls.find_pending_tasks(
        read_table(spark, data_dir, "institutions"), calls
    )


def describe_institutions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a profile of every registered institution from its best logged description and its images.

    Descriptions that are excerpts are flagged. The job reads captured calls and downloads and makes no service calls
    itself. It writes ``calls_used``, the source call of each description, and ``calls_open``: the tasks that are
    ``untried`` or need a ``retry``, and the descriptions that were returned but are ``incomplete`` in the log.
    """
    register = read_table(spark, data_dir, "institutions")
    calls = checkpoint(
        service_calls.parse_call_logs(read_table(spark, data_dir, "call_logs"))
    )
    offerings = load_current_offerings(spark, data_dir)
    images = _load_listed_images(spark, data_dir)
    profiles = checkpoint(
        service_calls.build_institution_profiles(register, calls, offerings, images)
    )
    OutputFolder(spark, out_dir).save_all(
        calls_used=profiles.filter("state <> 'none'").select(
            "institution_id", "log_id", "service", "described_at"
        ),
        calls_open=service_calls.find_remaining_calls(
            profiles, service_calls.find_pending_tasks(register, calls)
        ),
    )
    return profiles


def _load_listed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return assets.validate_listed_images(
        load_documents(spark, data_dir), read_table(spark, data_dir, "assets")
    )
