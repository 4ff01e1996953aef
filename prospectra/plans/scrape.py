"""The restartable end-to-end scrape job, and reprocessing of stored captures under different site rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectra import layout
from prospectra.functions.times import format_iso_timestamp
from prospectra.operators import captures, fetching, parsing, profiling
from prospectra.operators.joins import skew_join
from prospectra.operators.records import diff_catalogues, select_first_listed_records
from prospectra.plans import inputs
from prospectra.plans import links as link_jobs
from prospectra.schemas import RECORD_FIELDS
from prospectra.session import checkpoint, run_concurrently
from prospectra.sources import exports
from prospectra.sources.outputs import OutputFolder, resolve_run_id, parse_run_id
from prospectra.sources.tables import read_table

_LINK_KEY_COLUMNS = ("site", "position", "source")


def scrape_to_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    *,
    rules: layout.SiteRules = layout.STANDARD_RULES,
) -> DataFrame:
    """Collect every site's links, fetch, archive and parse their pages, export the records and report on the run.

    All outputs are written to ``<out_dir>/<run_id>``: the link snapshot, ``fetches`` (with the pages in partition
    ``kind=archive``), ``parsed``, ``quarantine``, the JSON and CSV exports, ``counts`` and ``completeness``. Each stage
    reads the previous stage's output from storage, and a restart with the same run id skips completed stages.

    Returns one row per link, with its outcome and any parsed fields.
    """
    run_id = resolve_run_id(run_id)
    folder = OutputFolder(spark, out_dir).child(run_id)

    def fetch_pages() -> DataFrame:
        links = link_jobs.collect_links(
            spark, data_dir, folder.path, run_id, rules=rules
        )
        return fetching.fetch_links(links, read_table(spark, data_dir, "responses"))

    def parse_pages() -> DataFrame:
        pages = fetches.filter("kind = 'archive'").select(
            *_LINK_KEY_COLUMNS, "ramz_info", "html_content"
        )
        return parsing.parse_archive(pages, F.lit(parse_run_id(run_id)), rules.labels)

    fetches = folder.table("fetches", partition_by="kind").create(fetch_pages)
    parsed = folder.table("parsed", partition_by="kind").create(parse_pages)

    records = parsed.filter("kind = 'record'")
    outcomes = _get_link_outcomes(fetches, parsed)
    failures = outcomes.filter("reason IS NOT NULL")
    quarantine = failures.select(
        *_LINK_KEY_COLUMNS, "ramz_code", "ramz_url", "bac_type", "stage", "reason"
    )
    counts = outcomes.groupBy("site", "source", "outcome", "reason").agg(
        F.count("*").alias("n_links")
    )
    run_concurrently(
        spark,
        lambda: exports.export_json_and_csv(
            records.select(*RECORD_FIELDS), folder, "catalogue", run_id, resume=True
        ),
        lambda: folder.table("quarantine").create(lambda: quarantine),
        lambda: folder.table("counts").create(lambda: counts),
        lambda: folder.table("completeness").create(
            lambda: profiling.compute_nonblank_completeness(records)
        ),
    )
    return parsing.format_parse_results(outcomes, *_LINK_KEY_COLUMNS, "outcome")


def rebuild_with_site_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    old: layout.SiteRules = layout.STANDARD_RULES,
    new: layout.SiteRules = layout.REVISED_RULES,
) -> DataFrame:
    """Rebuild the catalogue from stored captures with the ``new`` rules and diff it against the ``old`` rules' result.

    Writes ``rebuilt_catalogue``, ``changes`` (also returned), and ``change_counts`` per site and field. Each page is
    scanned once, and both rule sets are applied to the extracted content.
    """
    folder = OutputFolder(spark, out_dir)
    links = checkpoint(
        inputs.load_links_by_rule_set(spark, data_dir, [old, new]).dropna(
            subset=["ramz_code", "bac_text"]
        )
    )
    pages = captures.get_latest_captures(
        read_table(spark, data_dir, "responses")
    ).filter("status = 200 AND body <> ''")
    linked_pages = pages.join(links.select("url").distinct(), "url", "left_semi")
    timestamped_pages = linked_pages.select(
        "url", "body", format_iso_timestamp("fetched_at").alias("extraction_timestamp")
    )
    fields = parsing.extract_fields_by_label_sets(
        timestamped_pages, "body", [old.labels, new.labels]
    )
    renames = {"url": "ramz_url", "bac_text": "bac_type"}
    parsed = checkpoint(
        skew_join(
            links, fields.hint("merge"), ["url", "rule_set"], "inner"
        ).withColumnsRenamed(renames)
    )

    old_catalogue = select_first_listed_records(
        parsed.filter("rule_set = 0"), old.years
    )
    new_catalogue = folder.save(
        "rebuilt_catalogue",
        select_first_listed_records(parsed.filter("rule_set = 1"), new.years),
    )
    changes = folder.save("changes", diff_catalogues(old_catalogue, new_catalogue))
    folder.save(
        "change_counts",
        changes.groupBy("site", "field", "change").agg(
            F.count("*").alias("n_offerings")
        ),
    )
    return changes


def _get_link_outcomes(fetches: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return each link's ``outcome``, the ``stage`` that determined it and, for failures, the ``reason``."""
    fetch_failures = fetches.filter("kind = 'failed'").selectExpr(
        *_LINK_KEY_COLUMNS,
        "ramz_info.ramz_code",
        "ramz_info.url AS ramz_url",
        "ramz_info.bac_text AS bac_type",
        "'fetch_failed' AS outcome",
        "'fetch' AS stage",
        "outcome AS reason",
    )
    parse_outcomes = parsed.selectExpr(
        "*",
        "IF(kind = 'record', 'parsed', 'rejected') AS outcome",
        "'parse' AS stage",
        "reject_reason AS reason",
    )
    return parse_outcomes.unionByName(fetch_failures, allowMissingColumns=True)
