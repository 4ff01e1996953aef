"""Jobs that resolve links to their captured pages and maintain the page archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra.operators import fetching
from prospectra.operators.joins import skew_join
from prospectra.schemas import RUN_KEY, TABLE_SCHEMAS
from prospectra.session import checkpoint, run_concurrently
from prospectra.sources.archive import get_current_fetches, get_fetch_table
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import read_table


def fetch_and_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join every link to the latest capture of its URL, archive the pages and record the failures.

    Writes the ``fetches`` table in one pass: partition ``kind=archive`` holds the pages, and ``kind=failed`` the other
    links with their failure reason. ``fetch_counts`` holds the counts per run and outcome. Reruns are incremental:
    they write only links that are new or modified, or whose capture has changed, and mark links that are no longer
    listed as deleted. The table therefore reflects exactly the current links.
    """
    links = read_table(spark, data_dir, "ramz_links")
    responses = read_table(spark, data_dir, "responses")
    folder = OutputFolder(spark, out_dir)
    table = get_fetch_table(folder)
    if not table.exists():
        table.append(fetching.fetch_links(links, responses))
    elif not (
        changes := checkpoint(
            fetching.detect_archive_changes(
                links, responses, get_current_fetches(table)
            )
        )
    ).isEmpty():
        table.append(fetching.build_archive_updates(changes, responses))
    fetches = get_current_fetches(table)
    folder.save(
        "fetch_counts",
        fetches.groupBy(*RUN_KEY, "outcome").agg(F.count("*").alias("n_links")),
    )
    html_length = F.length("html_content").cast("long").alias("html_length")
    return fetches.select(
        "link_id",
        *RUN_KEY,
        "ramz_info.url",
        "outcome",
        "response_id",
        "status",
        html_length,
    )


def resume_fetch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume interrupted runs and return the state of each of their links: archived, resumed or failed.

    ``archive`` is a copy of the archived pages. A rerun appends only newly arrived and missing pages, so the job is
    idempotent on unchanged input. ``failed_links`` lists the links that still cannot be fetched.
    """
    links, pages, responses = (
        read_table(spark, data_dir, name)
        for name in ("ramz_links", "raw_pages", "responses")
    )
    folder = OutputFolder(spark, out_dir)
    archive = folder.table("archive", schema=TABLE_SCHEMAS["raw_pages"])

    def copy_pages() -> DataFrame:
        if not archive.exists():
            return archive.replace(pages)
        new_page_ids = checkpoint(
            pages.select("raw_id")
            .distinct()
            .join(archive.read(), "raw_id", "left_anti")
        )
        if not new_page_ids.isEmpty():
            archive.append(skew_join(pages, new_page_ids, ["raw_id"], "left_semi"))
        return archive.read()

    resume_states = fetching.get_resume_states(links, pages, responses)
    archived_pages, states = run_concurrently(
        spark, copy_pages, lambda: checkpoint(resume_states)
    )

    def append_missing_pages() -> None:
        links_to_resume = checkpoint(
            fetching.get_links_to_resume(states, archived_pages)
        )
        if not links_to_resume.isEmpty():
            archive.append(
                fetching.build_new_archive_pages(
                    links_to_resume, responses, archived_pages
                )
            )

    failed_links = states.filter("state = 'failed'").select(
        "link_id", *RUN_KEY, "url", "outcome"
    )
    run_concurrently(
        spark, append_missing_pages, lambda: folder.save("failed_links", failed_links)
    )
    return states.select("link_id", *RUN_KEY, "url", "state", "raw_id", "response_id")


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each link list's running totals of processed, successful and failed links after every batch of 100."""
    return fetching.compute_batch_progress(_load_link_outcomes(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's links by fetch and parse outcome."""
    return fetching.count_stage_outcomes(_load_link_outcomes(spark, data_dir))


def _load_link_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetching.get_link_outcomes(
        read_table(spark, data_dir, "ramz_links"),
        read_table(spark, data_dir, "responses"),
    )
