"""Jobs that reconcile scraped names with each other and with the official reference tables."""

from pyspark.sql import DataFrame, SparkSession

from prospectra.operators import institutions
from prospectra.plans.inputs import load_records
from prospectra.sources.outputs import OutputFolder
from prospectra.sources.tables import read_table


def institution_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive the sorted list of universities, institutions and locations, and write it as ``institutions.json``."""
    distinct_institutions = institutions.get_distinct_institutions(
        load_records(spark, data_dir)
    )
    return OutputFolder(spark, out_dir).save(
        "institutions.json", distinct_institutions.orderBy("position")
    )


def normalized_name_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to its site's register by name, normalizing whitespace, alef and ya variants, and tatweel."""
    records = load_records(spark, data_dir)
    register = read_table(spark, data_dir, "institutions")
    return institutions.match_to_register(records, register)


def approx_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched institution names to register entries within an edit distance of one or two."""
    records = load_records(spark, data_dir)
    register = read_table(spark, data_dir, "institutions")
    return institutions.fuzzy_match_to_register(records, register)


def institution_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each institution's spelling variants, typos and aliases under one id and its most frequent name."""
    return institutions.cluster_institution_names(load_records(spark, data_dir))


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's official programme name, and flag unknown codes and name mismatches."""
    records = load_records(spark, data_dir)
    codes = read_table(spark, data_dir, "program_codes")
    return institutions.lookup_official_names(records, codes)
