"""Content type detection for downloaded assets, and validation of the images that documents list."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import first_matching_label
from prospectra.functions.times import utc_day
from prospectra.operators.enrichment import REPORT_DATE, current_documents
from prospectra.operators.joins import skew_join
from prospectra.operators.ranking import last_per_key
from prospectra.schemas import IMAGE_LISTS

# File extension patterns for each type, and the magic bytes of each image format.
EXTENSIONS = {"jpeg": "jpg|jpeg", "png": "png", "gif": "gif", "html": "html|htm"}
IMAGE_SIGNATURES = {
    b"\xff\xd8\xff": "jpeg",
    b"\x89PNG\r\n\x1a\n": "png",
    b"GIF87a": "gif",
    b"GIF89a": "gif",
}

MAX_IMAGE_AGE_MONTHS = 24


def get_type_from_extension(path_col: str) -> Column:
    """Return the file type implied by the path's extension."""
    return first_matching_label(
        (
            (file_type, F.col(path_col).rlike(rf"(?i)\.(?:{pattern})\z"))
            for file_type, pattern in EXTENSIONS.items()
        ),
        "other",
    )


def detected_type(content_col: str) -> Column:
    """Detect the file type from the content's leading bytes."""
    image_rules = (
        (file_type, F.substring(content_col, 1, len(signature)) == F.lit(signature))
        for signature, file_type in IMAGE_SIGNATURES.items()
    )
    is_html = F.decode(content_col, "ISO-8859-1").rlike(
        r"(?i)\A\s*+<(?:html|!doctype html)"
    )
    return first_matching_label(
        [
            ("empty", F.zeroifnull(F.length(content_col)) == 0),
            *image_rules,
            ("html", is_html),
        ],
        "other",
    )


def validate_assets(assets: DataFrame) -> DataFrame:
    """Replace each asset's content with its type and size, and flag extension mismatches and truncated downloads."""
    metadata_columns = {
        "declared_type": get_type_from_extension("path"),
        "detected_type": detected_type("content"),
        "n_bytes": F.zeroifnull(F.length("content")).cast("long"),
    }
    flag_columns = {
        "mismatch": F.expr("declared_type NOT IN ('other', detected_type)"),
        "truncated": F.expr("coalesce(length > n_bytes, false)"),
    }
    return (
        assets.withColumns(metadata_columns).withColumns(flag_columns).drop("content")
    )


def validate_listed_images(
    enrichments: DataFrame, assets: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each image in the latest documents, with its latest download and its first failed check, or ``ok``."""
    latest_df = current_documents(enrichments, *IMAGE_LISTS)
    image_lists_df = latest_df.unpivot(
        ["enrichment_id", "site", "ramz_code"], list(IMAGE_LISTS), "image_list", "paths"
    )
    images_df = image_lists_df.withColumn(
        "path", F.explode(F.array_distinct("paths"))
    ).filter("path IS NOT NULL")
    downloads_df = last_per_key(
        validate_assets(assets), ["site", "path"], ["downloaded_at", "asset_id"]
    )
    validation_rules = [
        ("missing", F.isnull("asset_id")),
        ("not_image", ~F.col("detected_type").isin(*IMAGE_SIGNATURES.values())),
        ("truncated", F.col("truncated")),
        (
            "outdated",
            utc_day("downloaded_at")
            < F.add_months(F.lit(report_date), -MAX_IMAGE_AGE_MONTHS),
        ),
    ]
    return skew_join(images_df, downloads_df, ["site", "path"]).select(
        "enrichment_id",
        "site",
        "ramz_code",
        "image_list",
        "path",
        "asset_id",
        first_matching_label(validation_rules, "ok").alias("state"),
    )
