"""Job market analytics from postings: salary trends and ranges, regional demand, and year-over-year changes by quarter.

A *tag* is a trimmed, lowercased sector or skill name. Tags are the join key between postings and enrichment documents.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import ColumnOrName, first_matching_label
from prospectra.functions.scores import parse_capacity
from prospectra.functions.text import null_if_blank, unknown_if_blank, strip
from prospectra.functions.times import utc_day
from prospectra.operators.enrichment import (
    CITY_PROFILE_FIELD,
    ENTRY_POSITIONS_FIELD,
    REPORT_DATE,
    SALARY_STATS_FIELD,
    SECTORS_FIELD,
    current_documents,
    get_positive_salary,
)
from prospectra.operators.joins import skew_join, add_group_totals
from prospectra.operators.ranking import deduplicate_by_id, add_row_numbers
from prospectra.schemas import PROGRAMME_KEY
from prospectra.session import checkpoint

MIN_POSTING_DATE = date(2000, 1, 1)
PROJECTION_YEARS = (2025, 2027, 2030)
TAG_KEY = ("kind", "tag")

# Every posting is also counted under this kind, so that the counts show which quarters have data.
_WILDCARD = "any"


def tag(name: ColumnOrName) -> Column:
    """Normalize a sector or skill name to a tag, or null if it is blank."""
    return F.nullif(F.lower(strip(name)), F.lit(""))


def get_invalid_date_reason() -> Column:
    """Return the reason a posting's date is invalid, or null if it is valid."""
    day = utc_day("posted_at")
    return first_matching_label(
        [
            ("undated", F.isnull(day)),
            ("too_early", day < MIN_POSTING_DATE),
            ("in_future", day >= REPORT_DATE),
        ]
    )


def filter_dated_postings(postings: DataFrame) -> DataFrame:
    """Return deduplicated postings with a valid date, adding the UTC ``year`` and the sector ``tag``."""
    derived_cols = {"year": F.year(utc_day("posted_at")), "tag": tag("sector")}
    return deduplicate_by_id(
        postings.filter(F.isnull(get_invalid_date_reason())).withColumns(derived_cols),
        "posting_id",
    )


def compute_salary_projections(
    enrichments: DataFrame, postings: DataFrame, years: Sequence[int] = PROJECTION_YEARS
) -> DataFrame:
    """Project each latest document's starting salary to each of ``years``; ``status`` explains missing projections.

    A sector's trend is the least-squares slope of log advertised salary by year. A document uses the average of its
    sectors' trends, weighted by their percentages, and falls back to the market-wide trend if none of them has one.
    """
    salaried_postings = filter_dated_postings(postings.filter("salary > 0")).selectExpr(
        "*", "explode(array(tag, '')) AS scope"
    )
    slope = F.expr(
        "IF(min(year) < max(year), regr_slope(ln(salary), year), NULL) AS trend"
    )
    trends = checkpoint(
        salaried_postings.groupBy(F.col("scope").alias("tag")).agg(slope).dropna()
    )
    market_trend = (
        trends.filter("tag = ''").selectExpr("zeroifnull(max(trend))").scalar()
    )

    latest_docs = current_documents(
        enrichments, f"{SECTORS_FIELD}.*", f"{SALARY_STATS_FIELD}.*"
    )
    salary_cols = {
        "salary": get_positive_salary("starting_salary_average"),
        "data_year": F.col(f"{SALARY_STATS_FIELD}.data_year"),
    }
    doc_sectors = latest_docs.withColumns(salary_cols).select(
        "enrichment_id", *salary_cols, F.inline_outer(SECTORS_FIELD)
    )
    weight = "IF(percentage > 0 AND trend IS NOT NULL, double(percentage), NULL)"
    trends_by_doc = skew_join(
        doc_sectors.withColumn("tag", tag("sector")), trends, ["tag"]
    ).groupBy("enrichment_id", *salary_cols)
    has_valid_year = (
        F.col("data_year")
        .between(MIN_POSTING_DATE.year, REPORT_DATE.year)
        .eqNullSafe(True)
    )
    return (
        trends_by_doc.agg(F.expr(f"sum({weight} * trend) / sum({weight}) AS trend"))
        .withColumn("annual_factor", F.exp(F.coalesce("trend", market_trend)))
        .withColumn(
            "status",
            first_matching_label(
                [("no_salary", F.isnull("salary")), ("no_year", ~has_valid_year)],
                "projected",
            ),
        )
        .withColumn("projection_year", F.explode(F.lit(list(years))))
        .selectExpr(
            "enrichment_id",
            "projection_year",
            "status",
            "nvl2(trend, 'sectors', 'market') AS basis",
            "annual_factor",
            "IF(status = 'projected', salary * pow(annual_factor, projection_year - data_year), NULL) projected_salary",
        )
    )


def compute_pay_percentiles(postings: DataFrame) -> DataFrame:
    """Compute ``pay`` (salary count and exact 10th and 90th percentiles) per job ``title``, ``year`` and ``city``.

    An empty city denotes the whole market. Equal salaries are pre-aggregated before the shuffle, and cumulative counts
    are computed over range partitions, so the computation tolerates skew on any one title.
    """
    keys = ["title", "year", "city"]
    salaried_postings = postings.withColumn("title", tag("job_title")).filter(
        "salary > 0 AND title IS NOT NULL"
    )
    cities = F.explode(
        F.array_compact(F.array(F.lit(""), null_if_blank("governorate")))
    )
    counts = (
        filter_dated_postings(salaried_postings)
        .withColumn("city", cities)
        .groupBy(*keys, "salary")
        .count()
    )
    cumulative_counts = add_row_numbers(
        counts, keys, ["salary"], through=F.col("count")
    )
    percentiles_sql = ", ".join(
        f"min(IF(100 * through >= {pct} * through_total, salary, NULL)) AS p{pct}"
        for pct in (10, 90)
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.expr(f"struct(sum(count) AS n, {percentiles_sql}) AS pay")
    )


def validate_salary_claims(
    enrichments: DataFrame, postings: DataFrame, min_postings: int = 10
) -> DataFrame:
    """Return each entry-level position in the latest documents with a ``verdict`` on its claimed salary.

    The benchmark is the job title's postings from the latest year that is not after the document's data year. It uses
    the document's city if that has at least ``min_postings``, and the whole market otherwise. A claim outside the
    benchmark's 10th to 90th percentile range is ``low`` or ``high``.
    """
    percentiles = checkpoint(compute_pay_percentiles(postings))
    # The collected list is bounded: a title has at most one entry per valid year.
    market_pay = (
        percentiles.filter("city = ''")
        .groupBy("title")
        .agg(F.collect_list(F.struct("year", "pay")).alias("years"))
    )
    city_pay = percentiles.filter(
        f"city <> '' AND pay.n >= {min_postings}"
    ).withColumnRenamed("pay", "in_city")

    latest_docs = current_documents(
        enrichments,
        f"{ENTRY_POSITIONS_FIELD}.*",
        f"{SALARY_STATS_FIELD}.data_year",
        f"{CITY_PROFILE_FIELD}.name",
    )
    year_and_city = F.col(f"{SALARY_STATS_FIELD}.data_year"), null_if_blank(
        f"{CITY_PROFILE_FIELD}.name"
    ).alias("city")
    claims = latest_docs.select(
        "enrichment_id",
        *year_and_city,
        F.posexplode(ENTRY_POSITIONS_FIELD).alias("index", "job"),
    )
    latest_market = F.expr(
        "array_max(filter(years, it -> it.year <= coalesce(data_year, it.year))) AS market"
    )
    claims_with_market = skew_join(
        claims.withColumn("title", tag("job.job_title")), market_pay, ["title"]
    ).select("*", latest_market)
    verdict_rules = [
        ("no_claim", "zeroifnull(claimed_salary) <= 0"),
        ("no_evidence", "p10 IS NULL"),
        ("low", "claimed_salary < p10"),
        ("high", "claimed_salary > p90"),
    ]
    return (
        skew_join(
            claims_with_market.select("*", "market.year").drop("years"),
            city_pay,
            ["title", "year", "city"],
        )
        .withColumn("used", F.coalesce("in_city", "market.pay"))
        .selectExpr(
            "enrichment_id",
            "index + 1 AS position",
            "job.job_title",
            "job.average_salary AS claimed_salary",
            "year AS market_year",
            "nvl2(in_city, 'city', 'market') AS basis",
            "zeroifnull(used.n) AS n_postings",
            *(
                f"IF(used.n >= {min_postings}, used.{name}, NULL) AS {name}"
                for name in ("p10", "p90")
            ),
        )
        .withColumn(
            "verdict",
            first_matching_label(
                ((label, F.expr(condition)) for label, condition in verdict_rules),
                "plausible",
            ),
        )
    )


def compare_supply_and_demand(
    offerings: DataFrame, enrichments: DataFrame, postings: DataFrame, year: int = 2024
) -> DataFrame:
    """Compare each sector's share of a region's expected graduates (from seats) with its share of postings in ``year``."""
    key_cols = unknown_if_blank("governorate").alias("governorate"), tag(
        "sector"
    ).alias("sector")
    capacities = offerings.select(
        *PROGRAMME_KEY, "governorate", parse_capacity().alias("seats")
    ).filter("seats > 0")
    enriched = skew_join(
        capacities,
        current_documents(enrichments, f"{SECTORS_FIELD}.*"),
        PROGRAMME_KEY,
        "inner",
    )
    sector_shares = enriched.select(
        "governorate", "seats", F.inline(SECTORS_FIELD)
    ).filter("percentage BETWEEN 1 AND 100")
    # Supply is counted in hundredths of a graduate, so that shares can be compared exactly.
    supply = sector_shares.select(
        *key_cols,
        F.expr("CAST(seats * percentage AS DECIMAL(14)) AS supply"),
        F.lit(0).alias("demand"),
    )
    demand = filter_dated_postings(
        postings.filter(F.year(utc_day("posted_at")) == year)
    ).select(*key_cols, F.lit(0), F.lit(1))

    grouped = (
        supply.union(demand)
        .filter("sector IS NOT NULL")
        .groupBy("governorate", "sector")
    )
    sector_totals = checkpoint(
        grouped.agg(F.sum("supply").alias("supply"), F.sum("demand").alias("demand"))
    )
    region_aggs = F.sum("supply").alias("all_supply"), F.sum("demand").alias(
        "all_demand"
    )
    balance_rules = [
        ("unknown", F.expr("all_supply = 0 OR all_demand = 0")),
        ("surplus", F.expr("supply * all_demand > demand * all_supply")),
        ("shortage", F.expr("supply * all_demand < demand * all_supply")),
    ]
    return (
        add_group_totals(sector_totals, ["governorate"], *region_aggs)
        .withColumn("balance", first_matching_label(balance_rules, "even"))
        .selectExpr(
            "governorate",
            "sector",
            "double(supply) / 100 AS graduates",
            "demand AS n_postings",
            "try_divide(double(supply), all_supply) AS supply_share",
            "try_divide(demand, all_demand) AS demand_share",
            "balance",
        )
    )


def count_postings_by_quarter(postings: DataFrame) -> DataFrame:
    """Count postings with a valid date per tag and ``quarter`` (indexed from year 0). Deduplicate the input first."""

    def build_tag_struct(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), name.alias("tag"))

    skill_tags = F.transform(
        F.coalesce("skills", F.array()),
        lambda skill: build_tag_struct("skill", tag(skill)),
    )
    all_tags = F.array_union(
        F.array(
            build_tag_struct(_WILDCARD, F.lit("")),
            build_tag_struct("sector", tag("sector")),
        ),
        skill_tags,
    )
    day = utc_day("posted_at")
    quarter = (F.year(day) * 4 + F.quarter(day) - 1).alias("quarter")
    mentions = postings.filter(F.isnull(get_invalid_date_reason())).select(
        F.inline(all_tags), quarter, F.lit(1).alias("n_postings")
    )
    return summed_counts(mentions.filter("tag IS NOT NULL"))


def summed_counts(counts: DataFrame) -> DataFrame:
    """Sum partial results of :func:`count_postings_by_quarter` per tag and quarter."""
    return counts.groupBy(*TAG_KEY, "quarter").agg(
        F.sum("n_postings").alias("n_postings")
    )


def collect_quarter_totals(counts: DataFrame) -> dict[int, int]:
    """Collect each non-empty quarter's posting count to the driver. Only about a hundred quarters are possible."""
    return dict(
        counts.filter(F.col("kind") == _WILDCARD)
        .select("quarter", "n_postings")
        .collect()
    )


def flag_year_over_year_changes(
    counts: DataFrame,
    first_quarter: int,
    last_quarter: int,
    min_change: int = 5,
    min_change_percent: int = 25,
) -> DataFrame:
    """Return each tag with its ``flags``: the quarters whose year-over-year change meets both thresholds.

    Both compared quarters must lie between ``first_quarter`` and ``last_quarter``, inclusive.
    """
    counts_by_quarter = F.map_from_entries(
        F.collect_list(F.struct("quarter", "n_postings"))
    ).alias("counts")
    quarters = f"filter(sequence({first_quarter}, {last_quarter}), quarter -> quarter - 4 >= {first_quarter})"
    yoy_counts = "struct(quarter, zeroifnull(counts[quarter]) AS now, zeroifnull(counts[quarter - 4]) AS before)"
    meets_thresholds = f"abs(it.now - it.before) >= {min_change} AND 100 * abs(it.now - it.before) >= {min_change_percent} * it.before"
    tag_counts = (
        counts.filter(F.col("kind") != _WILDCARD)
        .groupBy(*TAG_KEY)
        .agg(counts_by_quarter)
    )
    return tag_counts.selectExpr(
        *TAG_KEY,
        f"filter(transform({quarters}, quarter -> {yoy_counts}), it -> {meets_thresholds}) AS flags",
    )


def explode_flags(flagged_tags: DataFrame) -> DataFrame:
    """Explode the output of :func:`flag_year_over_year_changes` to one row per flag."""
    return flagged_tags.select(*TAG_KEY, F.inline("flags")).selectExpr(
        *TAG_KEY,
        "printf('%d-Q%d', quarter DIV 4, quarter % 4 + 1) AS quarter",
        "now AS n_postings",
        "before AS previous_postings",
        "IF(now > before, 'up', 'down') AS direction",
    )
