"""Build input tables from the output files of a single-machine scraper, laid out as ``<root>/<site>/...``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from prospectra.functions.text import name_key
from prospectra.operators.ranking import add_row_numbers
from prospectra.schemas import LINK_SCHEMA, RECORD_FIELDS, TABLE_SCHEMAS, TEXT
from prospectra.sources import files
from prospectra.sources.data_files import (
    CODE_LIST_FILE_NAME,
    PUBLISHED_FILE_NAME,
    SNAPSHOT_NAME_PATTERN,
)
from prospectra.sources.json_text import parse_json_value

# SQL LIKE patterns for the file names of each file type.
ARCHIVE_NAME_PATTERN = "raw_html%.json"
EXPORT_NAME_PATTERN = r"%\_data\_%.json"
REGISTER_NAME_PATTERN = "%institution%.json"

_RUN_ID_PATTERN = "[0-9]{8}_[0-9]{6}"


def read_site_folder_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the site folders into input tables, keyed by name. IDs follow file order, then row order within a file."""
    files_df = _read_site_files(spark, root)
    text_files_df = files_df.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )
    page_schema = (
        StructType()
        .add("ramz_info", LINK_SCHEMA)
        .add("html_content", TEXT)
        .add("scraped_at", TEXT)
    )
    record_schema = StructType(
        [TABLE_SCHEMAS["detail_records"][name] for name in RECORD_FIELDS]
    )
    institution_schema = (
        StructType()
        .add("university_name", TEXT)
        .add("table_institution", TEXT)
        .add("table_location", TEXT)
    )

    file_name = F.col("file_name")
    scraped_at = F.coalesce(F.col("scraped_at").try_cast("timestamp"), "created_at")
    tables = {
        "data_files": text_files_df.filter(
            file_name.like(SNAPSHOT_NAME_PATTERN)
            | file_name.isin(CODE_LIST_FILE_NAME, PUBLISHED_FILE_NAME)
        ),
        "assets": files_df.filter(
            file_name.rlike(r"(?i)\.(jpe?g|png|gif)\z")
        ).withColumnsRenamed({"file_id": "asset_id", "created_at": "downloaded_at"}),
        "ramz_links": explode_json_arrays(
            text_files_df, SNAPSHOT_NAME_PATTERN, LINK_SCHEMA, "link_id"
        ).withColumnRenamed("created_at", "collected_at"),
        "raw_pages": explode_json_arrays(
            text_files_df, ARCHIVE_NAME_PATTERN, page_schema, "raw_id"
        ).withColumn("scraped_at", scraped_at),
        "detail_records": explode_json_arrays(
            text_files_df, EXPORT_NAME_PATTERN, record_schema, "record_id"
        ).fillna("", ["ramz_code", "ramz_url", "bac_type", "extraction_timestamp"]),
        "institutions": explode_json_arrays(
            text_files_df, REGISTER_NAME_PATTERN, institution_schema, "institution_id"
        )
        .fillna("", ["university_name", "table_institution"])
        .withColumn("university_id", F.xxhash64(name_key("university_name"))),
    }
    return {
        table_name: df.select(TABLE_SCHEMAS[table_name].names)
        for table_name, df in tables.items()
    }


def explode_json_arrays(
    text_files_df: DataFrame,
    name_pattern: str,
    element_schema: StructType,
    id_column: str,
) -> DataFrame:
    """Explode each matching JSON array file into one row per object, adding an ID and the file's ``run_id``.

    The run ID is extracted from the file name, falling back to the file's ``created_at`` timestamp.
    """
    parsed_df = parse_json_value(
        text_files_df.filter(F.col("file_name").like(name_pattern)),
        "content",
        ArrayType(element_schema),
        "rows",
    )
    run_id = F.coalesce(
        F.regexp_substr("file_name", F.lit(_RUN_ID_PATTERN)),
        F.date_format("created_at", "yyyyMMdd_HHmmss"),
    )
    return (
        parsed_df.select(
            "file_id",
            "site",
            "created_at",
            run_id.alias("run_id"),
            F.posexplode("rows"),
        )
        .filter("col IS NOT NULL")
        .selectExpr(
            f"shiftleft(file_id, 32) + pos AS {id_column}",
            "site",
            "created_at",
            "run_id",
            "col.*",
        )
    )


def _read_site_files(spark: SparkSession, root: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    # Assign IDs from the paths alone, so file contents are read once and only for the requested file type.
    file_ids_df = add_row_numbers(files_df.select("path"), [], ["path"]).selectExpr(
        "path", "position AS file_id"
    )
    pattern = rf"\A{re.escape(files.qualify_path(spark, root))}/([^/]+)/(.+)"
    return (
        files_df.join(file_ids_df, "path")
        .filter(F.col("path").rlike(pattern))
        .select(
            "file_id",
            F.regexp_extract("path", pattern, 1).alias("site"),
            F.regexp_extract("path", pattern, 2).alias("path"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").alias("created_at"),
            "length",
            "content",
        )
    )
