"""Jobs that compare programmes with each other and with the job market, and publish the combined student guide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra.functions.scores import format_history
from prospectra.layout import REVISED_RULES, STANDARD_RULES, SiteRules
from prospectra.models import admission, careers
from prospectra.models.regression import compute_error_metrics
from prospectra.operators import advice, enrichment, guide, market, publishing, scores
from prospectra.operators.joins import skew_join, repartition_unless_skewed
from prospectra.operators.records import current_records
from prospectra.plans.inputs import load_documents, load_records, load_current_offerings
from prospectra.schemas import (
    ENRICHMENT_DOCUMENT_SCHEMA,
    PROGRAMME_KEY,
    PUBLISHED_FIELDS,
)
from prospectra.session import (
    checkpoint,
    measured_broadcasts,
    reused_partitions,
    run_concurrently,
    repartition_fixed,
)
from prospectra.sources import exports
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import read_table

_DOCUMENT_COLUMNS = (
    "enrichment_id",
    *ENRICHMENT_DOCUMENT_SCHEMA.names,
    "data_completeness",
)
_ADVICE_COLUMNS = (
    "decision_factors",
    "similar_programs",
    "future_trends",
    "failed_gates",
)

# Partition key for joining the sections of a guide record. A programme has at most one offering per track.
_PROGRAMME_HASH_COLUMN = "programme_hash"

# The guide neither shows nor compares these fields.
_UNUSED_COLUMNS = (
    "address",
    "phone",
    "specializations",
    "conditions",
    "study_duration",
    "extraction_timestamp",
)


def compare_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offering with its three nearest alternatives, reporting which of six factors are better or worse."""
    return guide.compare_with_alternatives(
        load_current_offerings(spark, data_dir), load_documents(spark, data_dir)
    )


def project_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each programme's starting salary to 2025, 2027 and 2030 using the advertised salaries in its sectors."""
    return market.compute_salary_projections(
        load_documents(spark, data_dir), read_table(spark, data_dir, "job_postings")
    )


def graduate_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's share of a region's graduates with its share of that region's 2024 job postings."""
    postings = read_table(spark, data_dir, "job_postings")
    return market.compare_supply_and_demand(
        load_current_offerings(spark, data_dir),
        load_documents(spark, data_dir),
        postings,
    )


def benchmark_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each document's entry-level salaries against the job postings for the same job, city and year."""
    return market.validate_salary_claims(
        load_documents(spark, data_dir), read_table(spark, data_dir, "job_postings")
    )


def publish_student_guide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SiteRules = STANDARD_RULES,
) -> DataFrame:
    """Write every published offering with its enrichment, pros and cons, alternatives and outlook.

    Overwrites ``student_guide.json`` with the nested records and returns a summary of each. ``quality_results`` holds
    each site's completeness and verification results; a failing site's records are still published and list the
    failed gates. ``incomplete_records`` and ``malformed_documents`` hold the rejected rows with the reason.
    """
    offerings = checkpoint(
        current_records(_prune_unused_fields(load_records(spark, data_dir)))
    )
    return guide.summarize_guide(
        _write_guide(offerings, data_dir, OutputFolder(spark, out_dir), rules.years)
    )


def annual_score_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: range = REVISED_RULES.years,
) -> DataFrame:
    """Merge all runs' scores for ``years``, forecast the following year, and republish the student guide with both.

    ``predicted_final`` is a backtest: it predicts the final year with all of that year's scores held out.
    ``predicted_next`` uses all years. An offering with fewer than three scores before the final year has neither.
    Besides the outputs of :func:`publish_student_guide`, this writes ``invalid_scores`` with their reason, and
    ``backtest_error``, which compares the model's error with a naive baseline that repeats the previous score.
    """
    folder = OutputFolder(spark, out_dir)
    records = load_records(spark, data_dir)
    final_year = years[-1]
    column_renames = {
        f"predicted_{final_year}": "predicted_final",
        f"predicted_{final_year + 1}": "predicted_next",
    }
    # A programme's records share most of their text, so partitioning by programme improves shuffle compression.
    partitioned_records = repartition_unless_skewed(
        _prune_unused_fields(records), PROGRAMME_KEY
    )
    with measured_broadcasts(spark), reused_partitions(spark):
        merged = scores.merge_score_histories(
            current_records(partitioned_records), partitioned_records, years
        )
        forecasts = admission.predict_admission_scores(
            merged, years, keep_all=True
        ).withColumnsRenamed(column_renames)
    offerings = forecasts.drop("last_score", f"actual_{final_year}")
    extra_columns = ("n_recovered", *column_renames.values())
    guide_records, _ = run_concurrently(
        spark,
        lambda: _write_guide(offerings, data_dir, folder, years, *extra_columns),
        lambda: folder.save(
            "invalid_scores", publishing.find_invalid_scores(records, years)
        ),
    )
    published_forecasts = forecasts.join(guide_records, "record_id", "left_semi")
    with measured_broadcasts(spark):
        folder.save(
            "backtest_error",
            compute_error_metrics(
                published_forecasts,
                f"actual_{final_year}",
                "predicted_final",
                "last_score",
            ),
        )
    history = format_history("historical_scores").alias("historical_scores")
    return guide_records.select("record_id", "enrichment_id", history, *extra_columns)


def _prune_unused_fields(records: DataFrame) -> DataFrame:
    """Count populated fields as ``n_filled``, then null out unused fields of complete records to reduce shuffle size."""
    return publishing.nullify_fields_if_complete(
        records.withColumn("n_filled", enrichment.count_populated_fields()),
        *_UNUSED_COLUMNS,
    )


def _write_guide(
    offerings: DataFrame,
    data_dir: str,
    folder: OutputFolder,
    years: range,
    *extra_columns: str,
) -> DataFrame:
    """Write the guide, including the offerings' ``extra_columns``, and its side outputs. Return the guide as read back."""
    spark = offerings.sparkSession
    records = load_records(spark, data_dir)
    documents = load_documents(spark, data_dir)
    programme_hash = F.xxhash64(*PROGRAMME_KEY)
    join_keys = [_PROGRAMME_HASH_COLUMN, "record_id"]
    keyed_offerings = offerings.withColumn(_PROGRAMME_HASH_COLUMN, programme_hash)

    def run_quality_checks() -> DataFrame:
        completeness = enrichment.check_completeness_targets(
            enrichment.compute_group_completeness(offerings, documents)
        )
        verification = enrichment.check_verification_target(offerings, documents)
        results, *_ = folder.save_all(
            quality_results=guide.evaluate_quality_gates(
                completeness, verification, enrichment.VERIFIED_TARGET
            ),
            incomplete_records=publishing.find_incomplete_offerings(
                offerings.drop("n_filled")
            ),
            malformed_documents=enrichment.malformed_documents(documents),
        )
        return checkpoint(
            skew_join(keyed_offerings, guide.failed_gates(results), ["site"]).select(
                *join_keys, "failed_gates"
            )
        )

    def build_future_trends() -> DataFrame:
        salaries = guide.collect_salary_projections(project_salaries(spark, data_dir))
        outlooks = guide.build_industry_outlook(careers.predict_demand(documents))
        projections = (
            documents.select("enrichment_id", *PROGRAMME_KEY)
            .distinct()
            .join(salaries, "enrichment_id")
        )
        trends = F.struct("salary_projections", "industry_outlook").alias(
            "future_trends"
        )
        return checkpoint(
            projections.join(outlooks, list(PROGRAMME_KEY), "left").select(
                *PROGRAMME_KEY, trends
            )
        )

    def build_alternatives() -> DataFrame:
        comparisons = checkpoint(
            guide.compare_with_alternatives(
                keyed_offerings, documents, _PROGRAMME_HASH_COLUMN
            )
        )
        return guide.similar_programs(
            repartition_fixed(comparisons, _PROGRAMME_HASH_COLUMN),
            _PROGRAMME_HASH_COLUMN,
        )

    def build_published_rows() -> DataFrame:
        links = read_table(spark, data_dir, "ramz_links")
        register = read_table(spark, data_dir, "institutions")
        passthrough_columns = ("record_id", "n_filled", *extra_columns)
        rows = publishing.build_published_offerings(
            offerings,
            links,
            register,
            *passthrough_columns,
            years=years,
            partition_by=programme_hash,
        )
        return rows.withColumn(_PROGRAMME_HASH_COLUMN, programme_hash)

    def select_latest_documents() -> DataFrame:
        partitioned_documents = repartition_unless_skewed(documents, [programme_hash])
        return enrichment.current_documents(
            partitioned_documents, "*", partitioned_by=[programme_hash]
        )

    with measured_broadcasts(spark):
        published, latest_documents, failed_gates, alternatives, trends, factors = (
            run_concurrently(
                spark,
                build_published_rows,
                select_latest_documents,
                run_quality_checks,
                build_alternatives,
                build_future_trends,
                lambda: checkpoint(
                    guide.build_decision_factors(
                        advice.assess_programme_factors(records, documents)
                    )
                ),
            )
        )
        # Each input is shuffled once, and programme-level sections fan out to offerings only in the write stage.
        with reused_partitions(spark):
            offering_sections = published.join(failed_gates, join_keys, "left").join(
                alternatives, join_keys, "left"
            )
            with_advice = skew_join(
                skew_join(offering_sections, factors, PROGRAMME_KEY),
                trends,
                PROGRAMME_KEY,
            )
            enhanced = enrichment.enhanced_records(
                with_advice, latest_documents, "n_filled"
            )
            guide_records = enhanced.select(
                "record_id",
                "site",
                *PUBLISHED_FIELDS,
                *extra_columns,
                *_DOCUMENT_COLUMNS,
                *_ADVICE_COLUMNS,
            )
            return exports.export_json(guide_records, folder, "student_guide")
