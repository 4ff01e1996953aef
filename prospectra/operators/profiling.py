"""Column profiling: counts, completeness and value distributions."""

from collections.abc import Mapping, Sequence
from decimal import MAX_EMAX, MIN_EMIN, ROUND_CEILING, Decimal, localcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from prospectra.functions.decimals import order_key
from prospectra.functions.scores import CUTOFF_FIELD, number, extract_number_text
from prospectra.functions.text import is_blank, is_filled
from prospectra.operators.ranking import top_k_by_count
from prospectra.schemas import CONTENT_FIELDS, PAGE_FIELDS, RECORD_FIELDS, RUN_KEY
from prospectra.session import checkpoint, run_concurrently

LEADERS, BINS = 10, 20


def value_counts(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows per field and non-null value, flagging blank values."""
    unpivoted = rows.unpivot([], list(fields), "field", "value").filter(
        "value IS NOT NULL"
    )
    return unpivoted.groupBy("field", "value").agg(
        F.count("*").alias("n_records"), is_blank("value").alias("is_blank")
    )


def get_top_values(rows: DataFrame, field: str, k: int = LEADERS) -> DataFrame:
    """Return the ``k`` most frequent non-null values, including blanks, each with its share of the top-k total."""
    return _rank_top_counts(
        rows.filter(F.isnotnull(field))
        .groupBy(field)
        .agg(F.count("*").alias("n_records")),
        field,
        k,
    )


def _rank_top_counts(counts: DataFrame, field: str, k: int) -> DataFrame:
    top_counts = top_k_by_count(counts, field, "n_records", k)
    return top_counts.selectExpr(
        field,
        "n_records",
        "position",
        "100 * n_records / leaders_total AS share_percent",
    )


def compute_cardinalities(records: DataFrame) -> DataFrame:
    """Return one row with the record and column counts and exact distinct counts of universities, institutions and tracks."""
    return records.agg(
        F.count("*").alias("n_records"),
        F.lit(len(RECORD_FIELDS)).alias("n_columns"),
        F.count_distinct("university").alias("n_universities"),
        F.count_distinct("institution").alias("n_institutions"),
        F.count_distinct("bac_type").alias("n_bac_types"),
    )


def count_non_nulls(
    rows: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return each field's ordinal position, data type and non-null count."""
    data_types = F.lit([rows.schema[field].dataType.simpleString() for field in fields])
    return _count_present_values(
        rows, {field: F.isnotnull(field) for field in fields}
    ).select(
        "field",
        F.col("place").alias("position"),
        F.element_at(data_types, F.col("place")).alias("data_type"),
        F.col("n_present").alias("n_non_null"),
        "n_records",
    )


def compute_nonblank_completeness(
    rows: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Rank fields by completeness, highest first, omitting those with no values.

    Nulls, blank strings and empty maps count as missing. A dash counts as a value.
    """
    is_map = {
        field: isinstance(rows.schema[field].dataType, MapType) for field in fields
    }
    counts = _count_present_values(
        rows,
        {
            field: F.size(field) > 0 if is_map[field] else ~is_blank(field)
            for field in fields
        },
    )
    return counts.filter("n_present > 0").select(
        "field", "n_present", "n_records", "percent", "position"
    )


def compute_strict_completeness(
    rows: DataFrame, fields: Sequence[str] = CONTENT_FIELDS
) -> DataFrame:
    """Rank text fields by completeness, highest first. Empty input returns no rows.

    Nulls, empty strings and dashes count as missing.
    """
    counts = _count_present_values(rows, {field: is_filled(field) for field in fields})
    return counts.filter("n_records > 0").select(
        "field", "n_present", "percent", "position"
    )


def _count_present_values(
    rows: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count matching rows per field in one pass. ``place`` is its order in ``conditions``; ``position`` is its rank by count."""
    totals = rows.agg(
        F.count("*").alias("n_records"),
        F.array(*map(F.count_if, conditions.values())).alias("counts"),
    )
    structs_sql = ", ".join(
        f"struct(-counts[{i}] AS order, {i + 1} AS place, '{field}' AS field, counts[{i}] AS n_present)"
        for i, field in enumerate(conditions)
    )
    ranked = totals.selectExpr(
        "n_records", f"posexplode(sort_array(array({structs_sql})))"
    )
    return ranked.selectExpr(
        "col.*",
        "n_records",
        "try_divide(100 * col.n_present, n_records) AS percent",
        "pos + 1 AS position",
    )


def compute_completeness_by_run(
    records: DataFrame, fields: Sequence[str] = PAGE_FIELDS
) -> DataFrame:
    """Compute each field's completeness per run, flagging drops to less than half that of the site's previous run."""
    filled_counts = F.array(*(F.count_if(is_filled(field)) for field in fields))
    run_counts = records.groupBy(*RUN_KEY).agg(
        F.count("*").alias("n_records"), filled_counts.alias("filled")
    )
    previous_run = F.lag(F.struct("n_records", "filled")).over(
        Window.partitionBy("site").orderBy("run_id")
    )
    per_field = run_counts.withColumn("before", previous_run).select(
        "*", F.posexplode(F.lit(list(fields))).alias("at", "field")
    )
    # Compare ratios by cross-multiplying the counts as decimals, to avoid rounding and overflow.
    is_below_half = (
        "2BD * filled[at] * before.n_records < 1BD * before.filled[at] * n_records"
    )
    return per_field.selectExpr(
        *RUN_KEY,
        "field",
        "n_records",
        "100 * filled[at] / n_records AS percent",
        "100 * before.filled[at] / before.n_records AS previous_percent",
        f"coalesce({is_below_half}, false) AS collapsed",
    )


def filter_numeric_rows(rows: DataFrame, field: str, output_col: str) -> DataFrame:
    """Keep rows whose ``field`` is a plain decimal number, adding it as a double in ``output_col``."""
    return rows.withColumn(output_col, number(field)).filter(F.isnotnull(output_col))


def compute_histogram(
    rows: DataFrame, field: str = CUTOFF_FIELD, n_bins: int = BINS
) -> DataFrame:
    """Count the field's numeric values in equal-width bins from min to max. The last bin includes its upper edge.

    If all values are equal, the range extends 0.5 to either side. Values are compared with the bin edges exactly, at
    arbitrary precision.
    """
    return _count_by_bin(
        checkpoint(rows.groupBy(extract_number_text(field).alias("text")).count()),
        n_bins,
    )


def _count_by_bin(number_counts: DataFrame, n_bins: int) -> DataFrame:
    values = number_counts.filter("text IS NOT NULL").withColumn(
        "key", order_key("text")
    )
    low, high, max_length = values.agg(
        F.min_by("text", "key"), F.max_by("text", "key"), F.max(F.length("text"))
    ).first()
    edges = _compute_bin_edges(low or "0", high or "0", n_bins, max_length or 1)
    edge_keys = F.transform(
        F.split(F.lit(" ".join(f"{edge:f}" for edge in edges[:-1])), " "), order_key
    )
    [lower_edge_keys] = values.sparkSession.sql("VALUES (0)").select(edge_keys).first()
    bin_number = F.expr(
        f"size(filter(split('{' '.join(lower_edge_keys)}', ' '), edge -> edge <= key))"
    )
    non_empty_bins = values.groupBy(bin_number.alias("bin")).agg(
        F.sum("count").alias("n")
    )
    counts = non_empty_bins.agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts")
    )
    all_bins = counts.filter("size(counts) > 0").selectExpr(
        "counts", f"explode(sequence(1, {n_bins})) AS bin"
    )
    return all_bins.withColumn(
        "edges", F.lit([float(edge) for edge in edges])
    ).selectExpr(
        "bin",
        "edges[bin - 1] AS lower_edge",
        "edges[bin] AS upper_edge",
        "zeroifnull(counts[bin]) AS n_scores",
    )


def _compute_bin_edges(
    low: str, high: str, n_bins: int, n_digits: int
) -> list[Decimal]:
    """Compute equal-width bin edges.

    Non-terminating decimals are rounded up with enough precision that no value of ``n_digits`` digits lies between the
    exact and the rounded edge.
    """
    with localcontext(
        prec=2 * n_digits + 40, rounding=ROUND_CEILING, Emin=MIN_EMIN, Emax=MAX_EMAX
    ):
        margin = Decimal("0.5") if Decimal(low) == Decimal(high) else 0
        start = Decimal(low) - margin
        end = Decimal(high) + margin
        return [(start * (n_bins - i) + end * i) / n_bins for i in range(n_bins + 1)]


def build_catalogue_report(records: DataFrame) -> DataFrame:
    """Build summary statistics as ``section``, ``item`` and ``value`` rows. Empty input returns no rows.

    The records are scanned twice: once for completeness, and once for the value counts that all other sections use.
    """
    overview_labels = {
        "university": "universities",
        "institution": "institutions",
        "bac_type": "bac_types",
    }
    counts, completeness = run_concurrently(
        records.sparkSession,
        lambda: checkpoint(
            value_counts(
                records.withColumn("records", F.lit("")),
                ["records", *overview_labels, CUTOFF_FIELD],
            )
        ),
        lambda: checkpoint(compute_strict_completeness(records)),
    )

    def get_field_counts(field: str) -> DataFrame:
        return counts.filter(F.col("field") == field).select("value", "n_records")

    overview_count = F.expr("IF(field = 'records', sum(n_records), count(*)) AS size")
    cutoff_counts = get_field_counts(CUTOFF_FIELD).select(
        extract_number_text("value").alias("text"), F.col("n_records").alias("count")
    )
    sections = {
        "overview": counts.filter(F.col("field") != CUTOFF_FIELD)
        .groupBy("field")
        .agg(overview_count)
        .replace(overview_labels),
        "completeness": completeness.select("field", "percent"),
        "top_universities": _rank_top_counts(
            get_field_counts("university"), "value", LEADERS
        ).select("value", "share_percent"),
        "bac_types": get_field_counts("bac_type"),
        "score_histogram": _count_by_bin(cutoff_counts, BINS).select("bin", "n_scores"),
    }
    section_dfs = (
        df.toDF("item", "value").selectExpr(
            f"'{section}' AS section", "string(item)", "double(value)"
        )
        for section, df in sections.items()
    )
    return reduce(DataFrame.unionByName, section_dfs)
