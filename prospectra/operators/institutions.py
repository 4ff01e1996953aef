"""Match institution and programme names to registers, and cluster their spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import first_matching_label
from prospectra.functions.text import null_if_blank, is_stated, name_key
from prospectra.operators.fuzzy import fuzzy_join
from prospectra.operators.graphs import connected_components
from prospectra.operators.joins import skew_join, add_group_totals
from prospectra.operators.ranking import add_row_numbers
from prospectra.session import checkpoint

PROGRAM_CODE_WIDTH = 3
MIN_PHONE_DIGITS = 8

DIMENSION_FIELDS = {
    "university": "university_name",
    "institution": "table_institution",
    "governorate": "table_location",
}


def get_distinct_institutions(records: DataFrame) -> DataFrame:
    """Return each distinct, fully populated (university, institution, region), numbered in code-point order."""
    columns = list(DIMENSION_FIELDS.values())
    combinations = records.select(*DIMENSION_FIELDS).toDF(*columns).distinct()
    complete_combinations = combinations.filter(F.forall(F.array(*columns), is_stated))
    return add_row_numbers(complete_combinations, [], columns).select(
        *columns, "position"
    )


def match_to_register(records: DataFrame, register: DataFrame) -> DataFrame:
    """Match each record to its site's register by exact spelling, falling back to the normalized name key."""
    min_entry = F.min(F.struct("institution_id", "university_id", "table_location"))
    entries = (
        _add_name_key(register)
        .filter("name_key <> ''")
        .withColumnRenamed("table_institution", "institution")
    )
    by_key = entries.groupBy("site", "name_key").agg(
        min_entry.alias("similar"), F.count("*").alias("n_candidates")
    )
    by_spelling = entries.groupBy("site", "institution").agg(
        min_entry.alias("identical")
    )

    keyed_records = records.select(
        "record_id", "site", "institution", name_key("institution").alias("name_key")
    )
    matched = skew_join(
        skew_join(keyed_records, by_key, ["site", "name_key"]),
        by_spelling,
        ["site", "institution"],
    )
    match_kind = first_matching_label(
        [("exact", F.isnotnull("identical")), ("normalized", F.isnotnull("similar"))],
        "none",
    )
    return matched.withColumn("chosen", F.coalesce("identical", "similar")).select(
        "record_id",
        match_kind.alias("match_kind"),
        F.zeroifnull("n_candidates").alias("n_candidates"),
        "chosen.*",
    )


def fuzzy_match_to_register(records: DataFrame, register: DataFrame) -> DataFrame:
    """For each name whose key is not in its site's register, return the entries with a key at edit distance 1 or 2."""
    entries = _add_name_key(register).select("site", "name_key", "institution_id")
    names = checkpoint(records.select("site", "institution").distinct()).filter(
        is_stated("institution")
    )
    unmatched = names.withColumn("name_key", name_key("institution")).join(
        entries, ["site", "name_key"], "left_anti"
    )
    entries = entries.withColumnRenamed("name_key", "entry_key")
    fuzzy_matches = fuzzy_join(unmatched, entries, ["site"], "name_key", "entry_key")
    suggestions = unmatched.join(fuzzy_matches, ["site", "name_key"]).join(
        entries, ["site", "entry_key"]
    )
    return suggestions.select("site", "institution", "institution_id", "distance")


def cluster_institution_names(records: DataFrame) -> DataFrame:
    """Cluster each site's institution spellings into connected components of shared name keys or phone numbers."""
    # Spellings with the same key map to a single node. Keys contain no spaces, so the node ID is unambiguous.
    node_id = F.concat_ws(" ", "site", name_key("institution"))
    aggregations = [
        F.sum("n_records").alias("n_records"),
        F.min("record_id").alias("record_id"),
    ]
    contacts = (
        records.withColumn("n_records", F.lit(1))
        .groupBy("site", "institution", "phone")
        .agg(*aggregations)
    )
    contacts = checkpoint(contacts.withColumn("node", node_id)).filter(
        is_stated("institution")
    )
    phones = contacts.select(
        "site", "node", F.regexp_replace("phone", "[^0-9]", "").alias("phone")
    )
    valid_phones = phones.filter(F.length("phone") >= MIN_PHONE_DIGITS)
    # Connect nodes that share a phone number to their minimum node instead of generating all pairs.
    edges = add_group_totals(
        valid_phones, ["site", "phone"], F.min("node").alias("b")
    ).selectExpr("node AS a", "b")

    spellings = contacts.groupBy("site", "institution", "node").agg(*aggregations)
    clustered = add_group_totals(
        skew_join(spellings, connected_components(edges), ["node"]).withColumn(
            "root", F.coalesce("root", "node")
        ),
        ["root"],
        F.min("record_id").alias("cluster_id"),
        F.count("*").alias("n_names"),
        F.min_by("institution", F.struct(F.negative("n_records"), "institution")).alias(
            "canonical_name"
        ),
    )
    return clustered.select(
        "site", "institution", "n_records", "cluster_id", "n_names", "canonical_name"
    )


def lookup_official_names(records: DataFrame, program_codes: DataFrame) -> DataFrame:
    """Look up each record's official programme name by its code suffix, and flag whether its page uses that name."""
    records_with_code = records.withColumn(
        "program_code", F.right("ramz_code", F.lit(PROGRAM_CODE_WIDTH))
    )
    names_match = name_key("program_name") == name_key(null_if_blank("specialization"))
    return records_with_code.join(program_codes, "program_code", "left").select(
        "record_id",
        "program_code",
        "program_name",
        F.isnotnull("program_name").alias("found"),
        names_match.alias("name_agrees"),
    )


def _add_name_key(register: DataFrame) -> DataFrame:
    return register.withColumn("name_key", name_key("table_institution"))
