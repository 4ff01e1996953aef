"""Data profiling jobs. Records are not deduplicated, so an offering is counted once per export."""

from pyspark.sql import DataFrame, SparkSession

from prospectra.functions.scores import CUTOFF_FIELD
from prospectra.functions.text import is_blank
from prospectra.operators import profiling, records
from prospectra.plans.inputs import load_records
from prospectra.sources.outputs import OutputFolder


def analyze_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report counts, completeness, top universities, tracks and the score distribution in one table.

    The report is written to ``analysis``, partitioned by section for the charts to read.
    """
    table = OutputFolder(spark, out_dir).table("analysis", partition_by="section")
    return table.replace(
        profiling.build_catalogue_report(load_records(spark, data_dir))
    ).select("section", "item", "value")


def dataset_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record and field counts, and exact distinct counts of universities, institutions and tracks."""
    return profiling.compute_cardinalities(load_records(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per track and per university. Blank names are flagged so that consumers can filter them out."""
    return profiling.value_counts(
        load_records(spark, data_dir), ["bac_type", "university"]
    )


def top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten universities by record count, including blanks, with each one's share of the top-ten total."""
    return profiling.get_top_values(load_records(spark, data_dir), "university")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten universities by record count. Blank names are filtered out after ranking."""
    return (
        top_share(spark, data_dir).filter(~is_blank("university")).drop("share_percent")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and non-null count of each record field."""
    return profiling.count_non_nulls(load_records(spark, data_dir))


def completeness_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's non-blank rate, which shows whether the parser extracted it."""
    return profiling.compute_nonblank_completeness(load_records(spark, data_dir))


def completeness_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's completeness with empty values and dashes as missing, to show if the site populated it."""
    return profiling.compute_strict_completeness(load_records(spark, data_dir))


def completeness_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs in which a field's completeness dropped below half of its value in the site's previous run."""
    return profiling.compute_completeness_by_run(load_records(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's 2024 admission score to a number, dropping records without a numeric score."""
    return profiling.filter_numeric_rows(
        load_records(spark, data_dir), CUTOFF_FIELD, "score"
    ).select("record_id", "score")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the 2024 admission scores with 20 equal-width bins."""
    return profiling.compute_histogram(load_records(spark, data_dir))


def record_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three records of each run, with long values truncated, for manual inspection."""
    return records.preview_run_records(load_records(spark, data_dir))
