"""Jobs that parse detail pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra.functions.text import is_blank
from prospectra.layout import STANDARD_RULES, SiteRules
from prospectra.operators import captures, parsing
from prospectra.operators.ranking import deduplicate_by_id, top_k_by_count
from prospectra.schemas import RUN_KEY
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import read_table


def parse_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: SiteRules = STANDARD_RULES
) -> DataFrame:
    """Parse each archived page into a 20-field record, or reject it for missing HTML or an invalid link.

    Writes the ``parsed`` table in one pass, with partitions ``kind=record`` and ``kind=reject``. ``parse_counts`` holds
    the counts per run. Pages are deduplicated first, so each is parsed once. The single shuffle this requires also
    balances the far more expensive parsing across tasks, regardless of the archive's file layout.
    """
    folder = OutputFolder(spark, out_dir)
    pages = deduplicate_by_id(_read_raw_pages(spark, data_dir), "raw_id")
    parsed = parsing.parse_archive(pages, F.current_timestamp(), rules.labels)
    stored = folder.table("parsed", partition_by="kind").replace(parsed)
    folder.save(
        "parse_counts",
        stored.groupBy(*RUN_KEY, "kind", "reject_reason").agg(
            F.count("*").alias("n_pages")
        ),
    )
    return parsing.format_parse_results(stored, "raw_id", "reject_reason")


def top_universities_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten universities by programme count, computed directly from the links and the captured HTML.

    Blank university names are ranked like any other and filtered out only after the top ten are selected.
    """
    links = read_table(spark, data_dir, "ramz_links").filter(
        "ramz_code IS NOT NULL AND bac_text IS NOT NULL"
    )
    programmes = links.select("ramz_code", "url", "bac_text").distinct()
    # Pre-aggregate by URL so each page is parsed once. The merge hint prevents the pages from being broadcast.
    pages = captures.get_latest_captures(
        read_table(spark, data_dir, "responses")
    ).filter("status = 200 AND body <> ''")
    linked_pages = pages.hint("merge").join(programmes.groupBy("url").count(), "url")
    counts = (
        parsing.extract_page_fields(linked_pages, "body")
        .groupBy("university")
        .agg(F.sum("count").alias("n_programs"))
    )
    return (
        top_k_by_count(counts, "university", "n_programs", 10)
        .filter(~is_blank("university"))
        .drop("leaders_total")
    )


def label_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label and value of every row of each archived page's data table."""
    return parsing.extract_label_rows(_read_raw_pages(spark, data_dir))


def split_contact_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each institution cell into name, address and phone number."""
    return parsing.extract_contacts(_read_raw_pages(spark, data_dir))


def script_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw yearly admission scores from each archived page's scripts."""
    return parsing.extract_yearly_scores(_read_raw_pages(spark, data_dir))


def unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that match no parsing rule, since a layout change would otherwise drop fields silently."""
    return parsing.find_unknown_labels(_read_raw_pages(spark, data_dir))


def _read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_pages")
